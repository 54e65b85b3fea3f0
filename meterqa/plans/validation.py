"""The three validation outputs: HES counts, MDM counts and exceptions.

For every day of a range:

* HES counts: distinct successful reading times per active meter.
* MDM counts: distinct stored reading times per active meter and labelled day.
* Exceptions: meter-days present in both whose MDM count is incomplete,
  numbered per day in meter order.

HES only supplies presence: its count is never compared with MDM's. A meter
missing from either feed is never an exception. Each feed is scanned once for
the whole range and grouped by day, instead of once per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterqa.functions.dates import day_keys, parse_day_key, reading_date
from meterqa.operators.counts import count_distinct_per_day, number_rows_per_day
from meterqa.operators.filters import (
    filter_day_keys,
    filter_incomplete,
    filter_successful,
    filter_time_range,
)
from meterqa.operators.joins import semi_join_active
from meterqa.rules import ValidationRules


def successful_hes_readings(
    hes: DataFrame,
    active: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The HES rows the daily counts count, as ``(read_date, mtr_number, meter_time, *keep)``.

    Successful, in the half-open range and of an active meter; repeats kept.
    """
    rows = filter_successful(filter_time_range(hes, "meter_time", start, end), rules)
    rows = rows.select(
        F.col("meter_number").alias("mtr_number"),
        "meter_time",
        reading_date("meter_time").alias("read_date"),
        *keep,
    )
    return semi_join_active(rows, active).select("read_date", "mtr_number", "meter_time", *keep)


def restrict_to_keys(per_meter_day: DataFrame, active: DataFrame) -> DataFrame:
    """Keep aggregated meter-day rows of active meters.

    An inner join against the de-duplicated key set has semi-join semantics;
    unlike a semi-join, Catalyst does not push it below the aggregation, so
    raw readings are never shuffled by meter (a meter holding a third of all
    rows would land in one task). The join sees one row per meter-day; AQE
    broadcasts the key set when it is measured small and sort-merge joins it
    otherwise.
    """
    return per_meter_day.join(active.select("mtr_number").distinct(), "mtr_number", "inner")


def hes_daily_counts(
    hes: DataFrame, active: DataFrame, start: dt.date | str, end: dt.date | str, rules: ValidationRules
) -> DataFrame:
    """``(read_date, mtr_number, hes_cnt)``: distinct successful times per active meter-day.

    Counted per (day, meter) first (the two-level distinct aggregation is
    keyed on the reading time, so a hot meter spreads), then restricted to
    active meters.
    """
    rows = filter_successful(filter_time_range(hes, "meter_time", start, end), rules).select(
        F.to_date("meter_time").alias("read_date"), F.col("meter_number").alias("mtr_number"), "meter_time"
    )
    counted = count_distinct_per_day(rows.filter(F.col("mtr_number").isNotNull()), "meter_time", "hes_cnt")
    return restrict_to_keys(counted, active).select("read_date", "mtr_number", "hes_cnt")


def labelled_mdm_readings(
    mdm: DataFrame, active: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """MDM rows labelled with a day of the range, of an active meter.

    The stored ``yyyyMMdd`` label decides the day and must match exactly;
    ``lp_time`` is never checked against it. Columns
    ``(read_date, mtr_number, lp_time)``, repeats kept.
    """
    rows = filter_day_keys(mdm, "lp_date", day_keys(start, end))
    rows = semi_join_active(rows.select("mtr_number", "lp_date", "lp_time"), active)
    return rows.select(parse_day_key("lp_date").alias("read_date"), "mtr_number", "lp_time")


def mdm_daily_counts(
    mdm: DataFrame,
    active: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    count_null_slot: bool = False,
) -> DataFrame:
    """``(read_date, mtr_number, blp_cnt)``: distinct stored times per active meter-day.

    A meter-day whose rows all have a null time appears with 0. With
    ``count_null_slot`` a null time counts as one further reading, the older
    rule.
    """
    rows = filter_day_keys(mdm, "lp_date", day_keys(start, end)).filter(F.col("mtr_number").isNotNull())
    rows = rows.select(parse_day_key("lp_date").alias("read_date"), "mtr_number", "lp_time")
    counted = count_distinct_per_day(rows, "lp_time", "blp_cnt", count_null_slot=count_null_slot)
    return restrict_to_keys(counted, active).select("read_date", "mtr_number", "blp_cnt")


def incomplete_mdm_counts(mdm_counts: DataFrame, rules: ValidationRules) -> DataFrame:
    """MDM meter-days whose count falls in an incomplete band, 0 included."""
    return filter_incomplete(mdm_counts, "blp_cnt", rules.complete_counts)


def exception_days(hes_counts: DataFrame, mdm_counts: DataFrame, rules: ValidationRules) -> DataFrame:
    """``(read_date, mtr_number)`` in both counts whose MDM count is incomplete."""
    incomplete = incomplete_mdm_counts(mdm_counts, rules).select("read_date", "mtr_number")
    return hes_counts.select("read_date", "mtr_number").join(incomplete, ["read_date", "mtr_number"], "inner")


def incomplete_meters(hes_counts: DataFrame, mdm_counts: DataFrame, rules: ValidationRules) -> DataFrame:
    """``(read_date, mtr_number, rn)``: the exception list.

    The :func:`exception_days`, numbered per day from 1 in binary meter order.
    The numbering is spread over range partitions, so no day is sorted in a
    single task; use the plain list where the numbers are not needed.
    """
    return number_rows_per_day(exception_days(hes_counts, mdm_counts, rules)).select("read_date", "mtr_number", "rn")


def summary_from_counts(
    spark, start: dt.date | str, end: dt.date | str, hes_counts: DataFrame, mdm_counts: DataFrame, rules: ValidationRules
) -> DataFrame:
    """Run summary straight from the two counts: one join, each feed scanned once.

    A meter-day counts as an exception when both counts have it and its MDM
    count is incomplete, which is exactly when the exception list has a row
    for it; the numbering does not change how many rows a day has.
    """
    from meterqa.functions.dates import date_spine
    from meterqa.operators.filters import incomplete_condition

    both = hes_counts.select("read_date", "mtr_number", F.lit(1).alias("_h")).join(
        mdm_counts.select("read_date", "mtr_number", "blp_cnt", F.lit(1).alias("_m")),
        ["read_date", "mtr_number"],
        "full_outer",
    )
    listed = F.col("_h").isNotNull() & F.col("_m").isNotNull() & incomplete_condition(
        F.col("blp_cnt"), rules.complete_counts
    )
    per_day = both.groupBy("read_date").agg(
        F.count("_h").alias("hes_rows"),
        F.count("_m").alias("mdm_rows"),
        F.count(F.when(listed, F.lit(1))).alias("exception_rows"),
    )
    return date_spine(spark, start, end).join(per_day, "read_date", "left").select(
        "read_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("hes_rows", "mdm_rows", "exception_rows")],
    )
