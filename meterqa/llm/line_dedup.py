"""Line de-duplication: drops lines that many documents share.

Lines are compared by key: ASCII white space stripped at both ends, A-Z in
lower case, as a 128-bit hash. One pass counts the documents that hold each
key. The keys to drop are dealt into shards, and each shard becomes a minimal
perfect hash over its keys, with an array of fingerprints and one of document
counts behind it. A second pass probes those arrays for each line, so that
neither lines nor texts are shuffled.

The shards are broadcast in groups of at most ``max_index_bytes``; the
documents pass through one group after another, so an index of any size works
in the same memory.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from meterqa.jobs.standard import new_run_dir
from meterqa.llm.batches import COUNTED_BYTES, TextColumns, add_text_columns, slices, utf8_texts

MIN_DOCUMENTS = 10
KEYS_PER_SHARD = 250_000
MAX_INDEX_BYTES = 64 << 20


def line_keys(text: bytes) -> list[bytes]:
    """The key of every line; ``bytes`` methods touch ASCII letters and spaces only."""
    return [line.strip() for line in text.lower().split(b"\n")]


def _mixed(halves: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of each 128-bit key, another one at each level."""
    mixed = (halves[:, 0] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ halves[:, 1]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


class LineIndex:
    """Minimal perfect hash of 128-bit keys with a fingerprint and a count for each.

    A key takes the first level at which no other remaining key shares its
    bit; its slot is the number of set bits before it. About 4 bits a key
    besides the 8-byte fingerprint and the 4-byte count.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys``: distinct, shape (n, 2), unsigned 64-bit halves."""
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, before = keys, 0
        while len(left):
            words = len(left) // 32 + 1
            at = _mixed(left, len(self.levels)) % np.uint64(64 * words)
            alone = np.bincount(at.astype(np.int64), minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            ranks = before + np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            self.levels.append((bits, ranks))
            before += int(alone.sum())
            left = left[~alone[at.astype(np.int64)]]
        self.fingerprints = np.zeros(len(keys), np.uint64)
        self.counts = np.zeros(len(keys), np.uint32)
        slots = self.slots(keys)
        self.fingerprints[slots] = keys[:, 1]
        self.counts[slots] = np.minimum(counts, np.iinfo(np.uint32).max)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; for a key outside the index any slot, or -1."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(self.levels):
            at = _mixed(keys[left], level) % np.uint64(64 * len(bits))
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (bits[word] >> bit) & np.uint64(1) == 1
            below = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (ranks[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return found

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """Document count of each key, 0 for keys outside the index."""
        slots = self.slots(keys)
        known = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1]) if len(self.counts) else np.zeros(len(keys), bool)
        return np.where(known, self.counts[slots] if len(self.counts) else 0, 0)


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def documents_per_line(df: DataFrame, text: str) -> DataFrame:
    """(line, documents): key hash of every line that is not blank, and the rows holding it.

    Each slice of documents is counted before anything is shuffled, so a line
    that is everywhere moves once a slice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, COUNTED_BYTES):
                found: Counter[bytes] = Counter()
                for value in utf8_texts(part.column(0)):
                    found.update(map(xxhash.xxh3_128_digest, filter(None, set(line_keys(value)))))
                columns = [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["line", "documents"])

    counted = df.select(F.col(f"`{text}`")).mapInArrow(count, "line binary, documents long")
    return counted.groupBy("line").agg(F.sum("documents").alias("documents"))


def index_shards(lines: DataFrame, shards: int) -> DataFrame:
    """(shard, bytes, index): one pickled ``LineIndex`` for each shard of ``lines``."""
    head = F.conv(F.substring(F.hex("line"), 1, 8), 16, 10).cast("long")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        index = pickle.dumps(LineIndex(_halves(list(rows["line"])), rows["documents"].to_numpy()))
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "bytes": [len(index)], "index": [index]})

    dealt = lines.withColumn("shard", F.pmod(head, F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(build, "shard long, bytes long, index binary")


def _without_lines(df: DataFrame, text: str, indexes: dict[int, bytes], shards: int) -> DataFrame:
    """``df`` without the lines that ``indexes`` hold; counts are added to those it has."""
    sent = df.sparkSession.sparkContext.broadcast(indexes)

    def start() -> TextColumns:
        loaded = {shard: pickle.loads(index) for shard, index in sent.value.items()}

        def compute(texts: list[bytes]) -> list[pa.Array]:
            keys = [line_keys(t) for t in texts]
            hashes = _halves([xxhash.xxh3_128_digest(k) for doc in keys for k in doc])
            shard = _shard_heads(hashes) % shards
            drop = np.zeros(len(hashes), bool)
            for number, index in loaded.items():
                mine = np.flatnonzero(shard == number)
                drop[mine] = index.documents(hashes[mine]) > 0
            kept, dropped, done = [], [], 0
            for value, doc in zip(texts, keys):
                gone = drop[done : done + len(doc)]
                done += len(doc)
                dropped.append(int(gone.sum()))
                if dropped[-1]:
                    value = b"\n".join(line for line, g in zip(value.split(b"\n"), gone) if not g)
                kept.append(value)
            return [
                pa.array(kept, pa.binary()).cast(pa.string()),
                pa.array([len(doc) for doc in keys], pa.int64()),
                pa.array(dropped, pa.int64()),
            ]

        return compute

    fields = [StructField(text, StringType()), StructField("__lines", LongType()), StructField("__gone", LongType())]
    return add_text_columns(df, text, fields, start)


def _shard_heads(hashes: np.ndarray) -> np.ndarray:
    """First four bytes of each hash as a number, as ``index_shards`` deals by."""
    return hashes[:, 0].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :4].copy().view(">u4").ravel().astype(np.int64)


def drop_common_lines(
    df: DataFrame,
    text: str,
    min_documents: int = MIN_DOCUMENTS,
    max_index_bytes: int = MAX_INDEX_BYTES,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> DataFrame:
    """``df`` without lines that ``min_documents`` rows hold; adds ``n_lines`` and ``n_dropped``.

    A line is compared by its key; blank lines always stay. ``n_lines`` counts
    the lines before dropping: a null text is an empty one and has one empty
    line. Every row counts as a document, repeated rows too. Input columns
    called ``n_lines`` or ``n_dropped`` are replaced.
    """
    spark = df.sparkSession
    common = documents_per_line(df, text).filter(F.col("documents") >= min_documents)
    folder = new_run_dir(spark, "common-lines")
    common.write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    shards = lines.count() // keys_per_shard + 1
    index_shards(lines, shards).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    groups: list[list[int]] = [[]]
    held = 0
    for row in index.select("shard", "bytes").orderBy("shard").collect():
        if groups[-1] and held + row.bytes > max_index_bytes:
            groups.append([])
            held = 0
        groups[-1].append(row.shard)
        held += row.bytes

    clean = df.drop("n_lines", "n_dropped")
    for number, group in enumerate(groups):
        if number:
            clean.write.parquet(f"{folder}/texts-{number}")
            clean = spark.read.parquet(f"{folder}/texts-{number}")
        wanted = index.filter(F.col("shard").isin(group)).select("shard", "index").collect() if group else []
        clean = _without_lines(clean, text, {row.shard: bytes(row["index"]) for row in wanted}, shards)
        if number:
            clean = clean.withColumn("n_dropped", F.col("n_dropped") + F.col("__gone")).drop("__lines", "__gone")
        else:
            clean = clean.withColumnsRenamed({"__lines": "n_lines", "__gone": "n_dropped"})
    return clean
