"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are scaled to integers, and scores are their exact inner products. To
compute few of them, every vector is rotated and written as a sum of one-bit
codes: the signs of what is left of it, times the stored alignment of those
signs with it. Counting equal bits estimates the score of two vectors, and the
lengths of what the codes leave over bound the error (Cauchy-Schwarz). Only
pairs whose interval reaches the wanted range, and the best scores found so
far, are scored exactly. No row is missed.

Anchors are a stated set of queries. They are taken in blocks of a fixed size,
and each block is compared with all rows where these lie, so no vector is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from meterqa.jobs.standard import new_run_dir

# One-bit codes that a vector is written as; each leaves about half of the length before it.
CODES = 5
# Anchors compared with all rows in one pass, and the tiles that a pass works in.
ANCHORS_AT_ONCE = 16_384
TILE_ANCHORS, TILE_ROWS, TILE_PAIRS = 512, 2_048, 1 << 15


@dataclass
class Vectors:
    """Integer vectors with their ids, labels and codes; one row each."""

    key: np.ndarray
    label: np.ndarray
    whole: np.ndarray
    bits: np.ndarray
    alignment: np.ndarray
    rest: np.ndarray

    def part(self, rows: slice) -> Vectors:
        return Vectors(*(column[rows] for column in vars(self).values()))


def matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """A list column whose lists all have one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def as_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(scale * vectors.astype(np.float64))


def read_vectors(batch: pa.RecordBatch, scale: int) -> Vectors:
    key, label, vector, bits, alignment, rest = batch.columns
    return Vectors(
        key.to_numpy(zero_copy_only=False),
        label.to_numpy(zero_copy_only=False),
        as_integers(matrix(vector, np.float64), scale),
        matrix(bits, np.int64).view(np.uint64),
        matrix(alignment, np.float64),
        rest.to_numpy(zero_copy_only=False),
    )


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation, so that no direction suits the codes badly."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((width, width)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bits of each code (one after the other), its alignment, and the length that is left over."""
    left = np.zeros((len(vectors), len(turn)))
    left[:, : vectors.shape[1]] = vectors
    left = left @ turn
    bits, alignment = [], []
    for _ in range(CODES):
        positive = left >= 0
        aligned = np.abs(left).sum(1) / np.sqrt(left.shape[1])
        left -= np.where(positive, 1.0, -1.0) * (aligned / np.sqrt(left.shape[1]))[:, None]
        bits.append(np.packbits(positive, axis=1).view(np.uint64))
        alignment.append(aligned)
    return np.concatenate(bits, axis=1), np.stack(alignment, axis=1), np.linalg.norm(left, axis=1)


def score_intervals(a: Vectors, b: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of the score of each pair of rows of ``a`` and ``b``."""
    words = a.bits.shape[1] // CODES
    middle = np.zeros((len(a.key), len(b.key)))
    for i in range(CODES):
        for j in range(CODES):
            differ = np.zeros(middle.shape, np.int32)
            for w in range(words):
                differ += np.bitwise_count(a.bits[:, i * words + w, None] ^ b.bits[None, :, j * words + w])
            middle += (1 - differ / (32 * words)) * a.alignment[:, i, None] * b.alignment[None, :, j]
    size_a, size_b = np.linalg.norm(a.whole, axis=1), np.linalg.norm(b.whole, axis=1)
    # <a, b> = <a', b'> + <a - a', b> + <a', b - b'>, where a' and b' are the sums of the codes.
    error = a.rest[:, None] * size_b + (size_a + a.rest)[:, None] * b.rest
    error += 1e-9 * (1 + size_a[:, None] * size_b)
    return middle - error, middle + error


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``a`` with that row of ``b``, as 64-bit integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    return np.array([sum(int(x) * int(y) for x, y in zip(p, q)) for p, q in zip(a, b)], np.int64)


class BestScores:
    """The ``most`` best scores of every slot so far: higher ones first, then smaller keys."""

    def __init__(self, slots: int, most: int):
        self.most = most
        self.worst = np.full(slots, -np.inf)
        self.slot = self.score = self.key = np.zeros(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        slot, score, key = (np.concatenate(c) for c in ((self.slot, slot), (self.score, score), (self.key, key)))
        order = np.lexsort((key, -score, slot))
        slot = slot[order]
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        place = np.arange(len(slot)) - np.repeat(first, np.diff(first, append=len(slot)))
        kept = place < self.most
        self.slot, self.score, self.key = slot[kept], score[order][kept], key[order][kept]
        full = place == self.most - 1
        self.worst[slot[full]] = score[order][full]


def search(anchors: Vectors, ranges: np.ndarray, same_label: bool, most: int, scale: int, batches: Iterator[pa.RecordBatch]) -> BestScores:
    """The best rows for every anchor and range of scores, ``ranges[:, anchor, i]`` being its ends (nan: no such range).

    Takes rows of the anchor's label, but for those with its key, or rows of other labels.
    """
    n_ranges = ranges.shape[2]
    best = BestScores(len(anchors.key) * n_ranges, most)
    for batch in batches:
        rows = read_vectors(batch, scale)
        for r in range(0, len(rows.key), TILE_ROWS):
            tile = rows.part(slice(r, r + TILE_ROWS))
            for a in range(0, len(anchors.key), TILE_ANCHORS):
                part = anchors.part(slice(a, a + TILE_ANCHORS))
                low, high = ranges[:, a : a + TILE_ANCHORS]
                wanted = part.label[:, None] == tile.label
                wanted = wanted & (part.key[:, None] != tile.key) if same_label else ~wanted
                lower, upper = score_intervals(part, tile)
                worst = best.worst[a * n_ranges : (a + len(part.key)) * n_ranges].reshape(-1, n_ranges)
                least = np.where(np.isnan(low), np.inf, np.maximum(low, worst)).min(1)
                if same_label and len(tile.key) >= most:
                    # As many rows score at least as high as the last of the best lower bounds.
                    least = np.maximum(least, np.partition(np.where(wanted, lower, -np.inf), -most, axis=1)[:, -most])
                greatest = np.where(np.isnan(high), -np.inf, high).max(1)
                near, at = np.nonzero(wanted & (upper >= least[:, None]) & (lower <= greatest[:, None]))
                for p in range(0, len(near), TILE_PAIRS):
                    i, j = near[p : p + TILE_PAIRS], at[p : p + TILE_PAIRS]
                    score = exact_scores(part.whole[i], tile.whole[j])
                    for k in range(n_ranges):
                        slot = (a + i) * n_ranges + k
                        fits = (score >= low[i, k]) & (score <= high[i, k]) & (score >= best.worst[slot])
                        best.add(slot[fits], score[fits], tile.key[j[fits]])
    return best


def stored_codes(rows: DataFrame, key: str, vector: str, label: str, anchor: Column, scale: int, folder: str) -> DataFrame:
    """(key, label, vector, bits, alignment, rest, anchor) of every row that takes part, written to ``folder``."""
    values = F.col(f"`{vector}`").cast("array<double>")
    unusable = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = rows.filter(F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull() & values.isNotNull() & ~unusable)
    kept = kept.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{vector}`").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    length = max(1, kept.agg(F.max(F.size("vector"))).first()[0] or 1)
    item = kept.schema["vector"].dataType.elementType
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast(item), F.lit(length) - F.size("vector")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(64 * ceil(length / 64))
        for batch in batches:
            bits, alignment, rest = encode(as_integers(matrix(batch.column(2), np.float64), scale), turn)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(m.ravel()), m.shape[1]).cast(pa.list_(t)) for m, t in ((bits.view(np.int64), pa.int64()), (alignment, pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists, pa.array(rest), batch.column(3)], fields.names)

    fields = StructType([
        StructField("key", LongType()), StructField("label", LongType()), StructField("vector", ArrayType(item)),
        StructField("bits", ArrayType(LongType())), StructField("alignment", ArrayType(DoubleType())), StructField("rest", DoubleType()), kept.schema["anchor"],
    ])
    kept.withColumn("vector", padded).mapInArrow(run, fields).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def mine_hard_negatives(
    rows: DataFrame,
    key: str,
    vector: str,
    label: str,
    anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), scores as integers.

    Each component x counts as floor(``scale`` * x). For every row where
    ``anchor`` holds, the best rows of its label are its positives; a
    negative has another label and scores between the two percentages of a
    positive's score. Equal scores go to the smaller key.

    Rows take no part without a key, label or vector, or if a component is
    null or not finite; shorter vectors are filled up with zeros. Rows that
    repeat a key are separate rows, but never each other's positives.
    Scores must fit 64 bits.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    stored = stored_codes(rows, key, vector, label, anchor, scale, f"{folder}/codes")
    columns = stored.drop("anchor")
    anchors = stored.filter("anchor").drop("anchor")
    anchors.repartition(ceil(anchors.count() / ANCHORS_AT_ONCE) or 1).write.parquet(f"{folder}/anchors")

    def best_rows(block: Vectors, ranges: np.ndarray, same_label: bool, most: int) -> DataFrame:
        """(anchor, range, rank, key, score) over all rows."""
        sent = spark.sparkContext.broadcast((block, ranges))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = search(*sent.value, same_label, most, scale, batches)
            place, which = np.divmod(best.slot, ranges.shape[2])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (place, which, best.key, best.score)], ["anchor", "range", "key", "score"])

        found = columns.mapInArrow(run, "anchor long, range long, key long, score long")
        order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "key")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    outputs = []
    for number, path in enumerate(spark.read.parquet(f"{folder}/anchors").inputFiles()):
        table = spark.read.schema(columns.schema).parquet(path).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        block = read_vectors(table.to_batches()[0], scale)
        n = len(block.key)
        whole = np.stack([np.full((n, 1), -np.inf), np.full((n, 1), np.inf)])
        picked = best_rows(block, whole, True, positives).toArrow().to_pydict()
        chosen = np.zeros((2, n, positives), np.int64)
        ranges = np.full((2, n, positives), np.nan)
        for place, rank, found, score in zip(picked["anchor"], picked["rank"], picked["key"], picked["score"]):
            chosen[:, place, rank - 1] = found, score
            ranges[:, place, rank - 1] = -(-percent[0] * score // 100), percent[1] * score // 100
        pairs = pa.table({
            "anchor": np.repeat(np.arange(n), positives), "range": np.tile(np.arange(positives), n), "anchor_id": np.repeat(block.key, positives),
            "positive_id": chosen[0].ravel(), "positive_score": chosen[1].ravel(),
        })
        named = best_rows(block, ranges, False, negatives).join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "range"])
        outputs.append(f"{folder}/negatives/{number}")
        named.select("anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(outputs[-1])
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.read.schema(schema).parquet(*outputs) if outputs else spark.createDataFrame([], schema)
