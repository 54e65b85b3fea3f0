"""Fixity audits of archived records: finds where two replicas differ.

An index tells the file and offset of every record. Each replica hashes its
records where they lie. Record hashes, in offset order, give the hash of a
range of bytes, ranges give larger ranges, and these the root of a file. Two
replicas first compare their roots; below roots that differ they compare the
next ranges, and so on down to the records, so that intact files cost one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterqa.jobs.standard import new_run_dir

# Bytes covered by a node of each level above the records; a file's root covers all.
RANGES = (1 << 20, 64 << 20, 1 << 62)


def _payload_hash(payload: Column) -> Column:
    return F.when(payload.isNull(), "null").otherwise(F.sha2(payload.cast("binary"), 256))


def record_hashes(index: DataFrame, records: DataFrame) -> DataFrame:
    """(file, position, hash) of every indexed record, as the replica ``records`` holds it.

    Columns: index (record_id, file, offset), records (record_id, payload).
    Several rows of one record are summed up by their number and hashes in any
    order; a missing record hashes as none. Rows outside the index are ignored.
    """
    part = F.conv(F.substring(F.md5(F.col("hash")), 1, 15), 16, 10).cast("decimal(38,0)")
    held = records.select("record_id", _payload_hash(F.col("payload")).alias("hash")).groupBy("record_id")
    held = held.agg(F.concat_ws(":", F.count("*"), F.min("hash"), F.max("hash"), F.sum(part)).alias("hash"))
    known = index.filter("record_id is not null").select("record_id", "file", "offset").distinct()
    return known.join(held, "record_id", "left").select("file", "offset", "record_id", F.coalesce("hash", F.lit("missing")).alias("hash"))


def build_tree(index: DataFrame, records: DataFrame, folder: str) -> None:
    """Writes a replica's tree under ``folder``: the records, then one table for each level of ``RANGES``."""
    spark = records.sparkSession
    record_hashes(index, records).write.parquet(f"{folder}/records")
    below = spark.read.parquet(f"{folder}/records")
    for level, size in enumerate(RANGES):
        children = F.array_sort(F.collect_list(F.struct("offset", F.col("record_id" if level == 0 else "hash").cast("string").alias("tie"), "hash")))
        joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c.offset, c.tie, c.hash)), ",")
        start = (F.floor(F.col("offset") / size) * size).cast("long")
        nodes = below.groupBy("file", start.alias("range")).agg(F.sha2(joined, 256).alias("hash")).withColumnRenamed("range", "offset")
        nodes.write.parquet(f"{folder}/level-{level}")
        below = spark.read.parquet(f"{folder}/level-{level}")


def compare_trees(spark, first: str, second: str) -> DataFrame:
    """(file, offset, record_id, damage): records that differ between two written trees.

    ``damage`` is ``missing`` where the second replica lacks the record, ``extra`` where only it has it, else ``changed``.
    """
    suspects = None
    for level in reversed(range(-1, len(RANGES))):
        name = "records" if level < 0 else f"level-{level}"
        keys = ["file", "offset"] if level >= 0 else ["file", "offset", "record_id"]
        one, two = (spark.read.parquet(f"{tree}/{name}") for tree in (first, second))
        if suspects is not None:
            size = RANGES[level + 1]
            under = suspects.withColumnRenamed("offset", "range")
            one, two = (t.withColumn("range", (F.floor(F.col("offset") / size) * size).cast("long")).join(under, ["file", "range"], "left_semi") for t in (one, two))
        both = one.select(*keys, F.col("hash").alias("a")).join(two.select(*keys, F.col("hash").alias("b")), keys, "full")
        differ = both.filter(~F.col("a").eqNullSafe(F.col("b")))
        suspects = differ.select(*keys)
    damage = F.when(F.col("b") == "missing", "missing").when(F.col("a") == "missing", "extra").otherwise("changed")
    return differ.select(*keys, damage.alias("damage"))


def audit_replicas(index: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
    """Records of ``index`` that two replicas hold differently; see ``record_hashes`` for the columns."""
    spark = index.sparkSession
    folder = new_run_dir(spark, "fixity")
    build_tree(index, first, f"{folder}/first")
    build_tree(index, second, f"{folder}/second")
    return compare_trees(spark, f"{folder}/first", f"{folder}/second")
