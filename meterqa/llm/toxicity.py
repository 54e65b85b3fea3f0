"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated.

A lexicon of word stems is learned from labelled texts: stems that toxic ones
use far more often. Features are the density and weight of lexicon words, how
many stand near a second-person pronoun, and the rates of capitals,
punctuation and disguised words. For training, each half of the labelled texts
gets the lexicon of the other half, so that the trees see the lexicon as it
works on new texts. Isotonic regression on texts that the trees have not seen
turns their output into chances.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from meterqa.jobs.standard import new_run_dir
from meterqa.llm.batches import COUNTED_BYTES, TextColumns, add_text_columns, slices, utf8_texts

# Labelled texts that the model is fitted on, at most.
MAX_LABELLED = 20_000
STEM_LENGTHS = (4, 5, 6, 7)
MIN_STEM_TEXTS = 4
MIN_WEIGHT = 1.5
STRONG_WEIGHT = 3.0
# Added to a stem's share of all words, so that rare stems weigh less.
RARE_SHARE = 1e-5

WORDS = re.compile(r"[^\W_]+")
DISGUISED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]|([^\W\d_])\1\1")
CAPITALS = re.compile(r"\b[^\W\d_a-z]{2,}\b")
# You and your, in the languages of the corpus.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vos".split())
NEAR_WORDS = 5


class Lexicon(dict):
    """Weight of each word: that of its heaviest stem, else 0; remembers short words it has seen."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> float:
        weight = max((self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if len(word) >= n), default=0.0)
        if len(self) < 500_000 and len(word) < 40:
            self[word] = weight
        return weight


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """Dense features of one text; all 0 for an empty one."""
    words = WORDS.findall(text.lower())
    n, size = len(words) + 10, len(text) + 50
    weights = np.fromiter(map(lexicon.__getitem__, words), np.float64, len(words))
    hits = np.flatnonzero(weights)
    strong = hits[weights[hits] >= STRONG_WEIGHT]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in strong)
    letters = sum(map(len, words))
    return [
        len(strong) / n,
        float(len(strong)),
        len({words[i] for i in strong}) / n,
        float(weights.sum()) / n,
        float(weights.max(initial=0.0)),
        near / n,
        len(CAPITALS.findall(text)) / n,
        (len(text) - letters - text.count(" ")) / size,
        (text.count("!") + text.count("?")) / size,
        len(DISGUISED.findall(text)) / n,
    ]


def count_stems(labelled: DataFrame) -> DataFrame:
    """(stem, fold, texts, toxic, other): toxic texts with the stem, and its uses by label; stem '' counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2, COUNTED_BYTES):
                uses, texts = Counter(), Counter()
                for label, fold, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), utf8_texts(part.column(2))):
                    words = WORDS.findall(value.decode().lower())
                    stems = Counter(w[:n] for n in STEM_LENGTHS for w in words if len(w) >= n)
                    stems[""] = len(words)
                    for stem, k in stems.items():
                        uses[stem, fold, label] += k
                    if label:
                        texts.update((stem, fold) for stem in stems)
                keys = list({(s, f) for s, f, _ in uses})
                columns = [[s for s, _ in keys], [f for _, f in keys], [texts[k] for k in keys], [uses[*k, 1] for k in keys], [uses[*k, 0] for k in keys]]
                types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["stem", "fold", "texts", "toxic", "other"])

    counted = labelled.select("label", "fold", "text").mapInArrow(count, "stem string, fold int, texts long, toxic long, other long")
    return counted.groupBy("stem", "fold").agg(*(F.sum(c).alias(c) for c in ("texts", "toxic", "other")))


def weigh_stems(counts: DataFrame, folds: list[int]) -> dict[str, float]:
    """Log ratio of each stem's share of toxic words to its share of others in the given halves, where it is large."""
    sums = counts.filter(F.col("fold").isin(folds)).groupBy("stem").agg(*(F.sum(c).alias(c) for c in ("texts", "toxic", "other")))
    words = sums.filter("stem = ''").first()
    toxic, other = (max(words.toxic, 1), max(words.other, 1)) if words else (1, 1)
    weight = F.log(F.col("toxic") / toxic + RARE_SHARE) - F.log(F.col("other") / other + RARE_SHARE)
    heavy = sums.filter((F.col("stem") != "") & (F.col("texts") >= MIN_STEM_TEXTS)).select("stem", weight.alias("weight")).filter(F.col("weight") >= MIN_WEIGHT)
    return {row.stem: row.weight for row in heavy.collect()}


def add_features(df: DataFrame, text: str, lexicons: list[dict[str, float]]) -> DataFrame:
    """Replaces the text by ``features``: those under each lexicon, one after the other."""

    def start() -> TextColumns:
        loaded = [Lexicon(stems) for stems in lexicons]

        def compute(values: list[bytes]) -> list[pa.Array]:
            return [pa.array([[x for lexicon in loaded for x in text_features(v.decode(), lexicon)] for v in values], pa.list_(pa.float64()))]

        return compute

    return add_text_columns(df, text, [StructField("features", ArrayType(DoubleType()))], start, drop=(text,))


def labelled_texts(documents: DataFrame, key: str, text: str, labels: DataFrame, label: str) -> DataFrame:
    """(label, fold, held, text) of at most ``MAX_LABELLED`` documents, those whose ids hash lowest."""
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    spread = F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(10))
    sample = known.orderBy(F.xxhash64(key), key).limit(MAX_LABELLED)
    sample = sample.select(F.col(key).alias("__key"), "label", (spread % 2).cast("int").alias("fold"), (spread >= 8).alias("held"))
    return documents.join(F.broadcast(sample), documents[key] == F.col("__key")).select("label", "fold", "held", F.col(f"`{text}`").alias("text"))


def score_toxicity(documents: DataFrame, key: str, text: str, labels: DataFrame, label: str) -> DataFrame:
    """Every row of ``documents`` without its text, with ``score``: the chance that it is toxic.

    The score depends on the text alone. Null texts score like empty ones, and
    rows with the same text alike. A label counts as toxic if any row of its
    document says so; null labels are none. Without labels of both kinds,
    every score is the share of toxic labels (0 without any). If only texts
    set aside for the calibration have one of the labels, the trees learn from
    all texts, and their output stays as it is.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "toxicity")
    labelled_texts(documents, key, text, labels, label).write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    share = labelled.agg(F.avg("label")).first()[0] or 0.0
    rest = documents.drop("score", "features")
    if share in (0.0, 1.0):
        return rest.drop(text).withColumn("score", F.lit(float(share)))

    count_stems(labelled).write.parquet(f"{folder}/stems")
    lexicons = [weigh_stems(spark.read.parquet(f"{folder}/stems"), folds) for folds in ([1], [0], [0, 1])]

    add_features(labelled, "text", lexicons[:2]).write.parquet(f"{folder}/features")
    width = len(text_features("", Lexicon({})))
    crossed = F.slice("features", F.col("fold") * width + 1, width)
    training = spark.read.parquet(f"{folder}/features").select(F.col("label").cast("double").alias("label"), "held", array_to_vector(crossed).alias("features"))
    if training.filter("not held").select("label").distinct().count() < 2:
        training = training.withColumn("held", F.lit(False))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(training.filter("not held").coalesce(4))
    chance = vector_to_array("probability")[1]
    unseen = trees.transform(training.filter("held")).select("label", chance.alias("features"))
    scored = trees.transform(add_features(rest, text, lexicons[2:]).withColumn("features", array_to_vector("features")))
    scored = scored.withColumn("features", chance).drop("rawPrediction", "probability", "prediction")
    if unseen.select("label").distinct().count() < 2:
        return scored.withColumnRenamed("features", "score")
    scale = IsotonicRegression(predictionCol="score").fit(unseen)
    # The trees' own output breaks ties within a step of the scale.
    return scale.transform(scored).withColumn("score", 0.98 * F.col("score") + 0.02 * F.col("features")).drop("features")
