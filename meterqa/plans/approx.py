"""Approximate and hot-key statistics of the head-end feed.

Distinct meters use HyperLogLog++ (``approx_count_distinct``) and lag
quantiles use Spark's quantile summaries (``percentile_approx``): both are
aggregates whose partial state has a fixed size, merged across tasks.
Heavy hitters use mergeable Misra-Gries summaries computed per partition in
one pass, with a stated error bound.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterqa.functions.dates import as_date, date_spine, ntz_seconds_between
from meterqa.operators.filters import filter_successful, filter_time_range
from meterqa.operators.joins import look_up_meters
from meterqa.rules import ValidationRules

QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
SUMMARY_SIZE = 1_000
# Sketches of 2^14 registers: a standard error of about 0.8%.
SKETCH_BITS = 14


def approx_daily_reporting_meters(
    hes: DataFrame, start: dt.date | str, end: dt.date | str, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct meter numbers heard per day, any status (relative error ~``rsd``)."""
    return (
        filter_time_range(hes, "meter_time", start, end)
        .groupBy(F.to_date("meter_time").alias("read_date"))
        .agg(F.approx_count_distinct("meter_number", rsd).cast("long").alias("meters"))
    )


def daily_meter_sketches(hes: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One HyperLogLog sketch of the meter numbers heard on each day, of some kilobytes whatever the feed holds."""
    rows = filter_time_range(hes, "meter_time", start, end).filter(F.col("meter_number").isNotNull())
    return rows.groupBy(F.to_date("meter_time").alias("read_date")).agg(F.hll_sketch_agg("meter_number", F.lit(SKETCH_BITS)).alias("sketch"))


def meters_in_ranges(spark: SparkSession, sketches: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Estimated distinct meters of every range of days within ``start`` to ``end``, from the daily sketches alone."""
    first, last = date_spine(spark, start, end), F.sequence(F.col("from_date"), F.lit(as_date(end)), F.expr("INTERVAL 1 DAY"))
    ranges = first.select(F.col("read_date").alias("from_date")).select("from_date", F.explode(last).alias("to_date"))
    days = ranges.select("*", F.explode(F.sequence("from_date", "to_date", F.expr("INTERVAL 1 DAY"))).alias("read_date"))
    merged = days.join(sketches, "read_date", "left").groupBy("from_date", "to_date").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("from_date", "to_date", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long").alias("meters"))


def approx_arrival_lag_quantiles(
    hes: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per day, approximate p50/p90/p99 of seconds from reading time to arrival.

    Rank error is about ``1 / accuracy`` of the day's successful rows.
    """
    rows = filter_successful(filter_time_range(hes, "meter_time", start, end), rules).select(
        F.to_date("meter_time").alias("read_date"),
        ntz_seconds_between("meter_time", "received_at").alias("lag"),
    )
    q = F.percentile_approx("lag", list(QUANTILES), accuracy)
    return (
        rows.groupBy("read_date")
        .agg(q.alias("_q"))
        .select(
            "read_date",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary of at most ``k`` counters.

    Each Arrow batch is counted with ``value_counts`` and merged into the
    running summary; when more than ``k`` keys remain, the (k+1)-th largest
    count is subtracted from all. Every estimate undercounts by at most
    rows / (k + 1) of the partition. The partition's row count is emitted as
    one extra row with a null key.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            counts = batch["meter_number"].value_counts()
            rows += len(batch)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        keys = [str(x) for x in counters.index] + [None]
        yield pd.DataFrame({"meter_number": keys, "est": list(counters.values.astype("int64")) + [rows]})

    return summarize


def heavy_hitter_meters(hes: DataFrame, share: float = 0.01, k: int = SUMMARY_SIZE) -> DataFrame:
    """Meter numbers holding at least ``share`` of the non-null head-end rows, in one pass.

    Partition summaries are merged by summing (Misra-Gries summaries are
    mergeable), so a key's merged estimate lies in ``[true - N/(k+1), true]``.
    A key is reported when its estimate reaches ``share * N - N/(k+1)``: every
    key holding ``share`` is found, and none below ``share - 2N/(k+1)``.
    ``rows`` is the estimate plus half the error bound, within ``N/(2(k+1))``
    of the true count. Each task keeps at most ``k`` counters.
    """
    keyed = hes.select("meter_number").filter(F.col("meter_number").isNotNull())
    schema = T.StructType([T.StructField("meter_number", T.StringType()), T.StructField("est", T.LongType())])
    merged = keyed.mapInPandas(_misra_gries(k), schema).groupBy("meter_number").agg(F.sum("est").alias("est"))
    total = F.broadcast(
        merged.filter(F.col("meter_number").isNull()).select(F.col("est").alias("_n"), F.lit(1).alias("_one"))
    )
    err = F.col("_n") / F.lit(k + 1)
    return (
        merged.filter(F.col("meter_number").isNotNull())
        .withColumn("_one", F.lit(1))
        .join(total, "_one")
        .filter(F.col("est") >= F.col("_n") * F.lit(share) - err)
        .select("meter_number", F.round(F.col("est") + err / 2).cast("long").alias("rows"))
    )


def top_reporting_meters(hes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` meter numbers with the most rows, their count and share of keyed rows."""
    from pyspark.sql import Window

    keyed = hes.select("meter_number").filter(F.col("meter_number").isNotNull())
    per_meter = keyed.groupBy("meter_number").agg(F.count(F.lit(1)).alias("rows"))
    top = per_meter.orderBy(F.col("rows").desc(), F.col("meter_number").asc()).limit(n)
    total = per_meter.agg(F.sum("rows").alias("_n")).withColumn("_one", F.lit(1))
    w = Window.orderBy(F.col("rows").desc(), F.col("meter_number").asc())
    return (
        top.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .select(
            F.row_number().over(w).cast("long").alias("rank"),
            "meter_number",
            "rows",
            (F.col("rows") / F.col("_n")).cast("double").alias("share"),
        )
    )


def vendor_lateness_profile(
    hes: DataFrame,
    registry: DataFrame,
    vendors: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per head-end vendor and day: successful rows and approximate p50/p90/p99 arrival lag.

    A meter belongs to the vendor of the smallest vendor id on its registry
    rows; meters outside the registry or with an unknown vendor fall under a
    null vendor code. Quantile summaries merge across tasks, so one vendor
    holding most rows does not concentrate the work.
    """
    known = F.broadcast(vendors.select("vendor_id", "vendor_code").dropDuplicates(["vendor_id"]))
    meter_vendor = (
        registry.filter(F.col("mtr_number").isNotNull())
        .groupBy("mtr_number")
        .agg(F.min("vendor_id").alias("vendor_id"))
        .join(known, "vendor_id", "left")
        .select("mtr_number", "vendor_code")
    )
    rows = filter_successful(filter_time_range(hes, "meter_time", start, end), rules).select(
        "meter_number",
        F.to_date("meter_time").alias("read_date"),
        ntz_seconds_between("meter_time", "received_at").alias("lag"),
    )
    q = F.percentile_approx("lag", list(QUANTILES), accuracy)
    return (
        look_up_meters(rows, meter_vendor, "meter_number")
        .groupBy("read_date", "vendor_code")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "read_date",
            "vendor_code",
            "rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
