"""Quality rules: repetition and length rules, then a trusted-against-raw likelihood ratio.

Every text is cut into overlapping runs of ``NGRAM_BYTES`` bytes, hashed into
``BUCKETS`` buckets. Bucket counts over all documents give the raw multinomial,
those over trusted documents the target multinomial. A text's score is the mean
over its n-grams of log(target / raw): near 0 for ordinary prose, well below 0
for text that the trusted documents hardly contain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from meterqa.llm.batches import TextColumns, add_text_columns, slices, utf8_texts

NGRAM_BYTES = 3
BUCKETS = 1 << 16
# Mean log ratio, in nats per n-gram, below which a text reads as unlike the trusted ones.
MIN_SCORE = -0.2

# Labelled documents that the target multinomial is fitted on, at most.
MAX_TRUSTED = 100_000

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

SPACES = b" \t\n\x0b\x0c\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Odd multipliers that mix the words of a window by position.
_WINDOW_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def ngram_buckets(text: bytes) -> np.ndarray:
    """Bucket of every byte n-gram of ``text``, in order."""
    codes = np.frombuffer(text, np.uint8)
    n = max(0, len(codes) - NGRAM_BYTES + 1)
    packed = np.zeros(n, np.uint32)
    for i in range(NGRAM_BYTES):
        packed = (packed << np.uint32(8)) | codes[i : i + n]
    return (packed * np.uint32(2654435761)) >> np.uint32(16)


def repeated_words(words: list[bytes]) -> int:
    """Words inside 5-word windows that the text holds at least twice."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    windows = np.zeros(n, np.uint64)
    for i, mix in enumerate(_WINDOW_MIX):
        windows += hashes[i : i + n] * mix
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(twice), 1)
    np.add.at(covered, np.flatnonzero(twice) + REPEAT_WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The ``COUNTS`` of one text; lines count as repeated from their second copy on."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, SPACES + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def bucket_counts(df: DataFrame, text: str, trusted: str) -> DataFrame:
    """(bucket, raw, target): n-grams of all rows, and of those where ``trusted`` is true."""
    source = df.select(F.coalesce(F.col(f"`{trusted}`"), F.lit(False)).alias("trusted"), F.col(f"`{text}`").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for part in slices(batch, 1):
                flags = part.column(0).to_pylist()
                for wanted in (False, True):
                    grams = [ngram_buckets(t) for t, flag in zip(utf8_texts(part.column(1)), flags) if flag is wanted]
                    if grams:
                        found[int(wanted)] += np.bincount(np.concatenate(grams), minlength=BUCKETS)
        used = np.flatnonzero(found.any(0))
        columns = [used.astype(np.int64), found.sum(0)[used], found[1][used]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "raw", "target"])

    counted = source.mapInArrow(count, "bucket long, raw long, target long")
    return counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """log(target / raw) of each bucket, one added to every count; all 0 without trusted text.

    At most ``BUCKETS`` rows reach the driver.
    """
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in counts.collect():
        raw[row.bucket], target[row.bucket] = row.raw, row.target
    if not target.any():
        return np.zeros(BUCKETS)
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def judge_quality(df: DataFrame, text: str, trusted: str) -> DataFrame:
    """Adds the ``COUNTS``, ``score``, ``base_failed`` and ``kept`` to every row.

    ``trusted`` names a boolean column marking the target documents (null:
    false); without any, the score is 0 and the rules alone decide. A null
    text is an empty one: it has no words and fails the length rule. Repeated
    rows are counted and judged like any other.
    """
    ratios = df.sparkSession.sparkContext.broadcast(log_ratios(bucket_counts(df, text, trusted)))

    def start() -> TextColumns:
        ratio = ratios.value

        def compute(texts: list[bytes]) -> list[pa.Array]:
            counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
            scores = [float(ratio[g].mean()) if len(g) else 0.0 for g in map(ngram_buckets, texts)]
            return [*(pa.array(np.ascontiguousarray(c)) for c in counts.T), pa.array(scores, pa.float64())]

        return compute

    fields = [StructField(name, LongType()) for name in COUNTS] + [StructField("score", DoubleType())]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = add_text_columns(df, text, fields, start).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= MIN_SCORE))


def trusted_documents(documents: DataFrame, labels: DataFrame, most: int = MAX_TRUSTED) -> DataFrame:
    """``documents`` with boolean ``trusted``: labelled as good quality.

    The target multinomial is fitted on at most ``most`` labelled documents,
    those whose ids hash lowest, so that their ids fit a broadcast of a few
    megabytes and no text is shuffled. A document with several labels is
    trusted if all that are not null say so; null ids are never trusted.
    """
    good = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1")
    sample = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", F.lit(True).alias("trusted"))
    marked = documents.drop("trusted").join(F.broadcast(sample), "doc_id", "left")
    return marked.withColumn("trusted", F.coalesce("trusted", F.lit(False)))
