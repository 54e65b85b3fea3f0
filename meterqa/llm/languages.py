"""Language of each text, by error-correcting output codes.

Every language gets a codeword, and any two codewords differ in half of their
bits. For each bit, a binary classifier tells the languages with a 1 from those
with a 0: its margin is the mean log ratio of a text's character n-grams under
both groups, in which all languages weigh alike. Decoding compares the margins
with every codeword, weighs each bit by how often its classifier is right for
that language, and takes the codeword with the least loss. A few wrong bits
thus do no harm. Texts whose second-best codeword is close are marked.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField

from meterqa.jobs.standard import new_run_dir
from meterqa.llm.batches import TextColumns, add_text_columns, slices, utf8_texts

NGRAM_BYTES = (2, 4)
BUCKETS = 1 << 16
# N-grams that are looked up at once.
BLOCK = 1 << 16
# Margins are means over n-grams; this makes a clear text's loss small.
SHARPNESS = 8.0
# A text is ambiguous if the best language is not this much more likely than the next.
CLEAR_LEAD = 0.5
UNDETERMINED = "und"
# Languages whose counts a task holds before it passes them on.
HELD_LANGUAGES = 64

_ASCII_LETTER = re.compile(rb"[A-Za-z]")
_SPACED = bytes(i if i >= 0x80 or chr(i).isalpha() else 0x20 for i in range(256))


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode())


def ngram_buckets(text: bytes) -> np.ndarray:
    """Buckets of the n-grams of all words, with their borders; digits and punctuation count as spaces."""
    codes = np.frombuffer(b" " + b" ".join(text.lower().translate(_SPACED).split()) + b" ", np.uint8).astype(np.uint32)
    found = []
    for n in NGRAM_BYTES:
        size = max(0, len(codes) - n + 1)
        packed = np.full(size, n, np.uint64)
        for i in range(n):
            packed = (packed << np.uint64(8)) | codes[i : i + size]
        found.append((packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64))
    return np.concatenate(found)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 for each language; any two rows differ in half of the columns before repeats go.

    Rows of a Hadamard matrix, first those that together split the languages
    in every way. Columns that are the same for all languages, or that repeat
    another one or its opposite, are left out.
    """
    order = max(ceil(log2(max(languages, 1))), min(languages - 1, 5), 0)
    rows = sorted(range(1 << order), key=lambda i: (i.bit_count() != 1, i))[:languages]
    code = np.array([[(-1) ** (i & j).bit_count() for j in range(1, 1 << order)] for i in rows], int).reshape(languages, (1 << order) - 1)
    split = {tuple(column * column[0]) for column in code.T if len(set(column)) > 1} if languages else set()
    return np.array(sorted(split), int).reshape(len(split), languages).T


def count_ngrams(labelled: DataFrame, lang: str, text: str) -> DataFrame:
    """(lang, bucket, n) over all rows."""

    def rows_of(found: dict[str, np.ndarray]) -> pa.RecordBatch:
        used = {name: np.flatnonzero(counts) for name, counts in found.items()}
        names = [name for name, at in used.items() for _ in range(len(at))]
        buckets = np.concatenate([np.zeros(0, np.int64), *used.values()])
        counts = np.concatenate([np.zeros(0, np.int64), *(found[name][at] for name, at in used.items())])
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(buckets), pa.array(counts)], ["lang", "bucket", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for part in slices(batch, 1):
                for name, value in zip(part.column(0).to_pylist(), utf8_texts(part.column(1))):
                    if name not in found and len(found) == HELD_LANGUAGES:
                        yield rows_of(found)
                        found.clear()
                    grams = ngram_buckets(value)
                    if len(grams) < BUCKETS // 8:
                        np.add.at(found[name], grams, 1)
                    else:
                        found[name] += np.bincount(grams, minlength=BUCKETS)
        yield rows_of(found)

    counted = labelled.select(F.col(f"`{lang}`").cast("string"), F.col(f"`{text}`")).mapInArrow(count, "lang string, bucket long, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train_bits(labelled: DataFrame, lang: str, text: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages, their codewords, and each bucket's log ratio for every bit."""
    folder = new_run_dir(labelled.sparkSession, "languages")
    count_ngrams(labelled, lang, text).write.parquet(folder)
    counts = labelled.sparkSession.read.parquet(folder)
    totals = {row.lang: row.n for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy("lang").collect()}
    languages, code = list(totals), codewords(len(totals))
    table = np.full((BUCKETS, 2, code.shape[1]), 1 / BUCKETS)
    if code.size:
        rows = [(name, float(totals[name]), [int(b) for b in bits]) for name, bits in zip(languages, code)]
        words = counts.sparkSession.createDataFrame(rows, "lang string, total double, bits array<int>")
        share = F.col("n") / F.col("total")
        sums = [F.sum(F.when(F.get("bits", F.lit(b)) == sign, share).otherwise(0.0)).alias(f"b{b}_{sign + 1}") for sign in (-1, 1) for b in range(code.shape[1])]
        # A row for each bucket, whatever the number of texts and languages.
        for row in counts.join(F.broadcast(words), "lang").groupBy("bucket").agg(*sums).collect():
            table[row[0]] += np.reshape(row[1:], (2, -1)) / np.stack([(code == -1).sum(0), (code == 1).sum(0)])
    return languages, code, np.log(table[:, 1]) - np.log(table[:, 0])


def bit_margins(text: bytes, ratios: np.ndarray) -> np.ndarray:
    """Mean log ratio of the text's n-grams for each bit; above 0 for a 1."""
    grams = ngram_buckets(text)
    total = sum((ratios[grams[i : i + BLOCK]].sum(0) for i in range(0, len(grams), BLOCK)), np.zeros(ratios.shape[1]))
    return total / max(len(grams), 1)


def bit_weights(labelled: DataFrame, lang: str, text: str, languages: list[str], code: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """How often each bit is right for the texts of each language, as weights that add up to 1 for a language."""
    sent = labelled.sparkSession.sparkContext.broadcast(ratios)

    def start() -> TextColumns:
        return lambda texts: [pa.array([(bit_margins(t, sent.value) > 0).tolist() for t in texts], pa.list_(pa.bool_()))]

    known = labelled.select(F.col(f"`{lang}`").cast("string").alias("lang"), F.col(f"`{text}`").alias("text"))
    margins = add_text_columns(known, "text", [StructField("ones", ArrayType(BooleanType()))], start, drop=("text",))
    sums = [F.avg(F.get("ones", F.lit(b)).cast("int")).alias(f"b{b}") for b in range(code.shape[1])]
    ones = {row[0]: row[1:] for row in margins.groupBy("lang").agg(F.count("*"), *sums).collect()}
    share = np.array([ones[name][1:] for name in languages], float).reshape(code.shape)
    right = np.where(code == 1, share, 1 - share) + 1e-3
    return right / right.sum(1, keepdims=True)


def identify_languages(df: DataFrame, text: str, lang: str, learn: Column) -> DataFrame:
    """``df`` without its text, with ``lang_pred``, ``score`` and ``ambiguous``.

    Learns from column ``lang`` of the rows where ``learn`` holds and ``lang``
    is not null; predictions depend on the text alone. ``score`` is the chance
    of the predicted language among those learned. Null texts and texts
    without a letter are ``und`` with score 0, and so is everything if there
    is nothing to learn from. Equal losses go to the alphabetically first
    language. Repeated rows count and are judged like any other.
    """
    letters = F.col(f"`{text}`").rlike(r"\p{L}")
    labelled = df.filter(learn & F.col(f"`{lang}`").isNotNull() & letters)
    languages, code, ratios = train_bits(labelled, lang, text)
    weights = bit_weights(labelled, lang, text, languages, code, ratios) if code.size else np.zeros(code.shape)
    sent = df.sparkSession.sparkContext.broadcast((ratios, code, weights))

    def judge(value: bytes, ratios: np.ndarray, code: np.ndarray, weights: np.ndarray) -> tuple[str, float, bool]:
        if not languages or not has_letter(value):
            return UNDETERMINED, 0.0, True
        loss = (weights * np.logaddexp(0, -SHARPNESS * code * bit_margins(value, ratios))).sum(1)
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        best = int(chance.argmax())
        return languages[best], float(chance[best]), bool(np.delete(chance, best).max(initial=0) > CLEAR_LEAD * chance[best])

    def start() -> TextColumns:
        def compute(texts: list[bytes]) -> list[pa.Array]:
            judged = [judge(t, *sent.value) for t in texts]
            return [pa.array([j[i] for j in judged], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]

        return compute

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
    return add_text_columns(df, text, fields, start, drop=(text,))
