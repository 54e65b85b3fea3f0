"""Trends over the exception list: streaks, changes, rates and rankings.

Windows here are partitioned by meter and ordered by day, so a partition
holds at most one row per day of the range, whatever the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterqa.functions.dates import as_date, date_spine
from meterqa.operators.filters import active_condition
from meterqa.rules import ValidationRules


def silent_active_meters(
    active: DataFrame, hes_counts: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Every (day, active meter) with no HES count that day.

    Each active key is expanded to the days of the range with a generator
    (no join of two tables without a key), then anti-joined with the counts.
    """
    lo, hi = as_date(start), as_date(end)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    days = active.select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 day"))).alias("read_date"),
        "mtr_number",
    )
    return days.join(hes_counts.select("read_date", "mtr_number"), ["read_date", "mtr_number"], "left_anti")


def incomplete_streaks(exceptions: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days on which a meter is listed.

    Gaps-and-islands: within a meter, day minus its rank is constant along a
    run of consecutive days.
    """
    w = Window.partitionBy("mtr_number").orderBy("read_date")
    runs = exceptions.select("mtr_number", "read_date").distinct().withColumn(
        "_island", F.date_sub(F.col("read_date"), F.row_number().over(w).cast("int"))
    )
    return (
        runs.groupBy("mtr_number", "_island")
        .agg(F.min("read_date").alias("streak_start"), F.max("read_date").alias("streak_end"))
        .select(
            "mtr_number",
            "streak_start",
            "streak_end",
            (F.datediff("streak_end", "streak_start") + 1).cast("long").alias("days"),
        )
    )


def top_meters_by_exception_days(exceptions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` meters listed on the most days, ties by binary meter order."""
    per_meter = exceptions.groupBy("mtr_number").agg(F.count(F.lit(1)).alias("exception_days"))
    top = per_meter.orderBy(F.col("exception_days").desc(), F.col("mtr_number").asc()).limit(n)
    w = Window.orderBy(F.col("exception_days").desc(), F.col("mtr_number").asc())
    return top.select(
        F.row_number().over(w).cast("long").alias("rank"), "mtr_number", "exception_days"
    )


def day_over_day_changes(exceptions: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Meters that newly enter (``new``) or leave (``resolved``) the list from one day to the next."""
    lo, hi = as_date(start), as_date(end)
    today = exceptions.select("read_date", "mtr_number").withColumn("_today", F.lit(True))
    yesterday = exceptions.select(
        F.date_add("read_date", 1).alias("read_date"), "mtr_number"
    ).withColumn("_yesterday", F.lit(True))
    both = today.join(yesterday, ["read_date", "mtr_number"], "full_outer")
    change = (
        F.when(F.col("_today") & F.col("_yesterday").isNull(), F.lit("new"))
        .when(F.col("_yesterday") & F.col("_today").isNull(), F.lit("resolved"))
    )
    return (
        both.select("read_date", "mtr_number", change.alias("change"))
        .filter(F.col("change").isNotNull())
        .filter((F.col("read_date") > F.lit(lo)) & (F.col("read_date") <= F.lit(hi)))
    )


def rolling_completeness(hes_counts: DataFrame, exceptions: DataFrame, window_days: int = 7) -> DataFrame:
    """Share of a meter's reporting days in the trailing window that passed validation."""
    flagged = hes_counts.select("read_date", "mtr_number").join(
        exceptions.select("read_date", "mtr_number").withColumn("_listed", F.lit(1)),
        ["read_date", "mtr_number"],
        "left",
    )
    w = (
        Window.partitionBy("mtr_number")
        .orderBy(F.unix_date("read_date"))
        .rangeBetween(-(window_days - 1), 0)
    )
    reported = F.count(F.lit(1)).over(w)
    failed = F.count("_listed").over(w)
    return flagged.select(
        "read_date",
        "mtr_number",
        reported.cast("long").alias("reported_days"),
        (reported - failed).cast("long").alias("passed_days"),
        ((reported - failed) / reported).cast("double").alias("ratio"),
    )


def _rate_by_group(hes_counts: DataFrame, exceptions: DataFrame, meter_groups: DataFrame, group_col: str) -> DataFrame:
    flagged = hes_counts.select("read_date", "mtr_number").join(
        exceptions.select("read_date", "mtr_number").withColumn("_listed", F.lit(1)),
        ["read_date", "mtr_number"],
        "left",
    )
    return (
        flagged.join(meter_groups, "mtr_number", "inner")
        .groupBy("read_date", group_col)
        .agg(F.count(F.lit(1)).alias("meters"), F.count("_listed").alias("exceptions"))
        .withColumn("rate", (F.col("exceptions") / F.col("meters")).cast("double"))
    )


def meter_vendor_codes(registry: DataFrame, vendors: DataFrame, rules: ValidationRules) -> DataFrame:
    """Each active meter's distinct vendor codes; a meter with none gets one null code."""
    codes = F.broadcast(vendors.select("vendor_id", "vendor_code").dropDuplicates(["vendor_id"]))
    rows = (
        registry.filter(active_condition(rules) & F.col("mtr_number").isNotNull())
        .select("mtr_number", "vendor_id")
        .join(codes, "vendor_id", "left")
    )
    pairs = rows.select("mtr_number", "vendor_code").distinct()
    coded = pairs.filter(F.col("vendor_code").isNotNull())
    uncoded = pairs.select("mtr_number").distinct().join(
        coded.select("mtr_number"), "mtr_number", "left_anti"
    ).withColumn("vendor_code", F.lit(None).cast("string"))
    return coded.unionByName(uncoded)


def meter_feeders(registry: DataFrame, rules: ValidationRules) -> DataFrame:
    """Each active meter's distinct feeder codes; a null code is a group of its own."""
    return (
        registry.filter(active_condition(rules) & F.col("mtr_number").isNotNull())
        .select("mtr_number", "feeder_code")
        .distinct()
    )


def vendor_daily_completeness(
    hes_counts: DataFrame, exceptions: DataFrame, registry: DataFrame, vendors: DataFrame, rules: ValidationRules
) -> DataFrame:
    """Exception rate per head-end vendor and day."""
    groups = meter_vendor_codes(registry, vendors, rules)
    return _rate_by_group(hes_counts, exceptions, groups, "vendor_code").select(
        "read_date", "vendor_code", "meters", "exceptions", "rate"
    )


def feeder_daily_completeness(
    hes_counts: DataFrame, exceptions: DataFrame, registry: DataFrame, rules: ValidationRules
) -> DataFrame:
    """Exception rate per feeder and day."""
    groups = meter_feeders(registry, rules)
    return _rate_by_group(hes_counts, exceptions, groups, "feeder_code").select(
        "read_date", "feeder_code", "meters", "exceptions", "rate"
    )


def meter_day_count_histogram(mdm_counts: DataFrame) -> DataFrame:
    """Meter-days per (day, stored count)."""
    return mdm_counts.groupBy("read_date", "blp_cnt").agg(F.count(F.lit(1)).alias("meters"))


def exception_band_summary(
    spark,
    start: dt.date | str,
    end: dt.date | str,
    hes_counts: DataFrame,
    mdm_counts: DataFrame,
    exceptions: DataFrame,
    rules: ValidationRules,
) -> DataFrame:
    """Per day: exceptions in the low and the high band, and HES meter-days MDM lacks."""
    counts = sorted({int(c) for c in rules.complete_counts})
    low = counts[0]
    banded = exceptions.join(mdm_counts, ["read_date", "mtr_number"], "inner").groupBy("read_date").agg(
        F.count(F.when(F.col("blp_cnt") < F.lit(low), F.lit(1))).alias("below_48"),
        F.count(F.when(F.col("blp_cnt") > F.lit(low), F.lit(1))).alias("band_49_95"),
    )
    missing = (
        hes_counts.join(mdm_counts, ["read_date", "mtr_number"], "left_anti")
        .groupBy("read_date")
        .agg(F.count(F.lit(1)).alias("missing_mdm"))
    )
    out = date_spine(spark, start, end).join(banded, "read_date", "left").join(missing, "read_date", "left")
    return out.select(
        "read_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("below_48", "band_49_95", "missing_mdm")],
    )


def meter_day_status(
    active: DataFrame,
    hes_counts: DataFrame,
    mdm_counts: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
) -> DataFrame:
    """Status of every active meter on every day of the range, with both counts.

    ``exception`` and ``complete`` need both feeds; ``missing_in_mdm`` is HES
    only, ``mdm_only`` MDM only and ``silent`` neither. Days are generated per
    key (no keyless join) and the counts joined on (read_date, mtr_number).
    """
    from meterqa.operators.filters import incomplete_condition

    lo, hi = as_date(start), as_date(end)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    grid = active.select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 day"))).alias("read_date"), "mtr_number"
    )
    joined = grid.join(hes_counts, ["read_date", "mtr_number"], "left").join(
        mdm_counts, ["read_date", "mtr_number"], "left"
    )
    h, m = F.col("hes_cnt").isNotNull(), F.col("blp_cnt").isNotNull()
    status = (
        F.when(h & m & incomplete_condition(F.col("blp_cnt"), rules.complete_counts), F.lit("exception"))
        .when(h & m, F.lit("complete"))
        .when(h, F.lit("missing_in_mdm"))
        .when(m, F.lit("mdm_only"))
        .otherwise(F.lit("silent"))
    )
    return joined.select("read_date", "mtr_number", "hes_cnt", "blp_cnt", status.alias("status"))


def completeness_rollup(
    hes_counts: DataFrame, exceptions: DataFrame, registry: DataFrame, vendors: DataFrame, rules: ValidationRules
) -> DataFrame:
    """Exception rates for every combination of day, vendor and feeder, with all subtotals.

    ``all_days``, ``all_vendors`` and ``all_feeders`` tell subtotals from null
    groups. A meter-day counts once in a row, however many of its vendors and
    feeders fall into it: it is first reduced to one row per group.
    """
    listed = exceptions.select("read_date", "mtr_number", F.lit(1).alias("_listed"))
    places = meter_vendor_codes(registry, vendors, rules).join(meter_feeders(registry, rules), "mtr_number")
    days = hes_counts.select("read_date", "mtr_number").join(listed, ["read_date", "mtr_number"], "left").join(places, "mtr_number")
    days = days.withColumn("_day", F.col("read_date"))
    columns, meter_day = ("read_date", "vendor_code", "feeder_code"), [F.col("_day"), F.col("mtr_number")]
    subsets = [[F.col(c) for i, c in enumerate(columns) if n >> i & 1] + meter_day for n in range(8)]
    spans = {"all_days": "read_date", "all_vendors": "vendor_code", "all_feeders": "feeder_code"}
    once = days.groupingSets(subsets, *columns, *meter_day).agg(F.max("_listed").alias("_listed"), *((F.grouping(c) == 1).alias(name) for name, c in spans.items()))
    totals = once.groupBy(*columns, *spans).agg(F.count(F.lit(1)).alias("meter_days"), F.count("_listed").alias("exceptions"))
    return totals.withColumn("rate", F.col("exceptions") / F.col("meter_days"))
