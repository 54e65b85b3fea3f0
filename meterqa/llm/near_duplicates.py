"""SimHash near-duplicates: documents whose fingerprints differ in a few bits, in groups.

A fingerprint's 64 bits are cut into so few segments that two fingerprints
within the distance agree on one of them up to a single bit. Each fingerprint
is therefore listed under every segment with one bit left out (its deletion
variants). Fingerprints with an equal variant meet in one sorted run, and are
linked there if their distance holds. Equal fingerprints are one throughout.

A run of many near-equal fingerprints yields links that join all of them, not
every pair. Groups are the connected components of the links, found by
repeatedly hanging neighbours on the smallest one they know.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from meterqa.jobs.standard import new_run_dir
from meterqa.llm.batches import TextColumns, add_text_columns

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Longest run whose pairs are compared by shifting; longer ones are searched member by member.
SHORT_RUN = 16

shingle_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``, A-Z in lower case; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(shingle_hash, shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, n // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def add_fingerprints(df: DataFrame, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds ``simhash``, the fingerprint as a signed long; a null text has no words."""

    def start() -> TextColumns:
        def compute(texts: list[bytes]) -> list[pa.Array]:
            return [pa.array(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))]

        return compute

    return add_text_columns(df, text, [StructField("simhash", LongType())], start, drop=(text,))


def variant_masks(max_bits: int) -> list[int]:
    """Bits kept by each deletion variant: one segment without one of its bits."""
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    return [(1 << b) - (1 << a) & ~(1 << bit) for a, b in zip(edges, edges[1:]) for bit in range(a, b)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def deletion_variants(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(variant, mask, simhash): a row for every deletion variant of each fingerprint."""
    masks = F.array(*(F.struct(F.lit(i).alias("mask"), F.lit(_signed(m)).cast("long").alias("bits")) for i, m in enumerate(variant_masks(max_bits))))
    listed = fingerprints.select("simhash", F.explode(masks).alias("m"))
    return listed.select(F.xxhash64("m.mask", F.col("simhash").bitwiseAND(F.col("m.bits"))).alias("variant"), "simhash")


def links_in_run(run: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that join the same members as all pairs of ``run`` within the distance do."""
    found, left, todo = [], run[1:], [run[0]]
    while len(left):
        one = todo.pop() if todo else None
        if one is None:
            one, left = left[0], left[1:]
        near = np.bitwise_count(left ^ one) <= max_bits
        if near.any():
            found.append(np.stack([np.full(near.sum(), one), left[near]]))
            todo.extend(left[near])
            left = left[~near]
    return found


def links_of_sorted(variants: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links among fingerprints that share a variant; both arrays sorted by it. Shape (2, n)."""
    starts = np.flatnonzero(np.diff(variants, prepend=variants[:1] - 1))
    lengths = np.diff(starts, append=len(variants))
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    found = []
    for step in range(1, SHORT_RUN):
        same = (variants[step:] == variants[:-step]) & short[step:]
        if not same.any():
            break
        a, b = prints[:-step][same], prints[step:][same]
        near = np.bitwise_count(a ^ b) <= max_bits
        found.append(np.stack([a[near], b[near]]))
    for run in np.flatnonzero(lengths > SHORT_RUN):
        found.extend(links_in_run(prints[starts[run] : starts[run] + lengths[run]], max_bits))
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.uint64)


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b), a < b: links between distinct fingerprints that connect all within the distance."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variants, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def linked(end: int) -> pa.RecordBatch:
            pairs = np.sort(links_of_sorted(variants[:end], prints[:end], max_bits).view(np.int64), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

        for batch in batches:
            variants = np.concatenate([variants, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if len(variants):
                last = int(np.searchsorted(variants, variants[-1]))  # its run may go on in the next batch
                yield linked(last)
                variants, prints = variants[last:], prints[last:]
        yield linked(len(variants))

    dealt = deletion_variants(fingerprints, max_bits).repartition("variant").sortWithinPartitions("variant", "simhash")
    return dealt.mapInArrow(link, "a long, b long").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, root): the smallest node that each linked node reaches, for links (a, b).

    Alternates two steps until nothing changes: first every node's larger
    neighbours, then its smaller ones, move to the smallest node it knows.
    Each round is written under ``folder``, which cuts the lineage.
    """
    spark = links.sparkSession

    def written(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        """``df`` as stored, with a count and checksum of its rows."""
        df.distinct().write.parquet(f"{folder}/{name}")
        stored = spark.read.parquet(f"{folder}/{name}")
        return stored, tuple(stored.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())

    # Every link points from a node to a smaller one.
    pairs, state = written(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")), "links-0")
    before, step = None, 0
    while state != before:
        before, step = state, step + 1
        larger = pairs.select(F.col("root").alias("at"), F.col("node").alias("other"))
        least = larger.unionByName(pairs.select(F.col("node").alias("at"), F.col("root").alias("other"))).groupBy("at").agg(F.min("other").alias("least"))
        raised = larger.join(least, "at").select(F.col("other").alias("node"), F.least("at", "least").alias("root")).distinct()
        lowest = raised.groupBy("node").agg(F.min("root").alias("least"))
        moved = raised.join(lowest, "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        pairs, state = written(moved.unionByName(lowest.withColumnRenamed("least", "root")), f"links-{step}")
    return pairs


def near_duplicate_groups(df: DataFrame, text: str, key: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, simhash, component_id) for every row of ``df``.

    ``component_id`` is the smallest key that is not null among all rows
    reachable over fingerprints that differ in at most ``max_bits`` bits.
    Texts without words, null ones too, have fingerprint 0 and are linked like
    any other. Repeated rows and keys stay, each with its group.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    add_fingerprints(df.select(F.col(f"`{key}`"), F.col(f"`{text}`")), text, shingle_words).write.parquet(f"{folder}/fingerprints")
    rows = spark.read.parquet(f"{folder}/fingerprints")
    firsts = rows.groupBy("simhash").agg(F.min(F.col(f"`{key}`")).alias("first"))
    roots = connected_components(near_links(firsts.select("simhash"), max_bits), folder)
    rooted = firsts.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    member = rooted.join(groups, "root").select("simhash", "component_id")
    return rows.join(member, "simhash", "left").select(F.col(f"`{key}`"), "simhash", "component_id")
