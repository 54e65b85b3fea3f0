"""Counting and numbering.

Distinct counts per (day, meter) are planned by Spark as a two-level
aggregation: first de-duplicated on (day, meter, time) with a map-side partial
aggregate, then counted per (day, meter). The first shuffle is keyed on the
reading time too, so a meter holding a large share of all rows is spread over
many tasks; the second shuffle carries one partial count per meter-day and
task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterqa.functions.dates import date_spine


def distinct_readings(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Collapse repeated deliveries of a reading."""
    return df.select(*cols).distinct()


def count_per_meter(df: DataFrame, key: str = "mtr_number", name: str = "cnt") -> DataFrame:
    """Rows per meter (after :func:`distinct_readings`, a null time counts once)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_distinct_per_day(
    df: DataFrame,
    slot_col: str,
    name: str,
    day_col: str = "read_date",
    key: str = "mtr_number",
    count_null_slot: bool = False,
) -> DataFrame:
    """Distinct reading times per day and meter, for all days at once.

    Null times are not counted, so a group of only null times gives 0. With
    ``count_null_slot`` a null time counts as one further distinct value.
    """
    slot = F.col(slot_col)
    cnt: Column = F.count_distinct(slot)
    if count_null_slot:
        cnt = cnt + F.max(F.when(slot.isNull(), F.lit(1)).otherwise(F.lit(0)))
    return df.groupBy(day_col, key).agg(cnt.cast("long").alias(name))


def distinct_meter_days(df: DataFrame, day_col: str = "read_date", key: str = "mtr_number") -> DataFrame:
    """One row per day and meter."""
    return df.select(day_col, key).distinct()


def rows_per_day(df: DataFrame, name: str, day_col: str = "read_date") -> DataFrame:
    """Row count per day."""
    return df.groupBy(day_col).agg(F.count(F.lit(1)).alias(name))


def run_summary(
    spark: SparkSession,
    start: dt.date | str,
    end: dt.date | str,
    hes_counts: DataFrame,
    mdm_counts: DataFrame,
    exceptions: DataFrame,
) -> DataFrame:
    """Rows of each output per day of the range, with 0 for empty days."""
    spine = date_spine(spark, start, end)
    out = spine
    for df, name in (
        (hes_counts, "hes_rows"),
        (mdm_counts, "mdm_rows"),
        (exceptions, "exception_rows"),
    ):
        out = out.join(rows_per_day(df, name), "read_date", "left")
    return out.select(
        "read_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("hes_rows", "mdm_rows", "exception_rows")],
    )


def number_rows_per_day(
    df: DataFrame,
    order_col: str = "mtr_number",
    day_col: str = "read_date",
    name: str = "rn",
    partitions: int | None = None,
) -> DataFrame:
    """Number each day's rows from 1 in ascending binary order, restarting per day.

    String order in Spark compares UTF-8 bytes, which equals Unicode code-point
    order. The work is spread even when one day holds most rows: rows are
    range-partitioned on (day, key) and sorted within partitions, so
    ``monotonically_increasing_id`` gives each row its position in its
    partition; a row's number is its position after the day's first row in
    that partition, plus the day's rows in earlier partitions. The offsets
    table has at most partitions x days rows and is broadcast. Keys must be
    unique per day (ties would be numbered arbitrarily).

    Rows and offsets must come from the same range partitions, which holds
    only if both read the same columns. Rows with further columns are
    therefore numbered by day and key alone and joined with their numbers.
    """
    if set(df.columns) != {day_col, order_col}:
        keys = number_rows_per_day(df.select(day_col, order_col), order_col, day_col, name, partitions)
        keys = keys.select(F.col(day_col).alias("_day"), F.col(order_col).alias("_key"), name)
        same = F.col(day_col).eqNullSafe(F.col("_day")) & F.col(order_col).eqNullSafe(F.col("_key"))
        return df.join(keys, same).select(*df.columns, name)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, F.col(day_col).asc(), F.col(order_col).asc())
        .sortWithinPartitions(day_col, order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    per_part = tagged.groupBy("_part", day_col).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(day_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", day_col, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = tagged.join(F.broadcast(offsets), ["_part", day_col], "inner")
    number = F.col("_pos") - F.col("_first") + F.lit(1) + F.col("_offset")
    return joined.select(*df.columns, number.cast("long").alias(name))


def number_rows(df: DataFrame, order_col: str = "mtr_number", name: str = "rn", partitions: int | None = None) -> DataFrame:
    """Number all rows from 1 in ascending binary order of ``order_col``, spread over tasks."""
    tagged = df.withColumn("_all", F.lit(0))
    return number_rows_per_day(tagged, order_col, "_all", name, partitions).drop("_all")
