"""Feed audits: what arrives from the head-end and what MDM stores.

Counts of repeats are computed by first grouping on every column (a distinct
row with its multiplicity) and then summing per day or file. Both steps are
aggregates with map-side combining, and the first is keyed on the reading
time too, so a meter or file holding a large share of rows spreads over many
tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterqa.functions.dates import as_date, ntz_micros, parse_day_key
from meterqa.functions.keys import has_non_ascii, is_clean_key, normal_key
from meterqa.operators.filters import filter_time_range, success_condition
from meterqa.rules import ValidationRules

STALE_AFTER_DAYS = 365
QUARTER_HOUR_MICROS = 15 * 60 * 1_000_000


def status_breakdown(hes: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """HES rows per day and raw (status, status_message), nulls their own value."""
    return (
        filter_time_range(hes, "meter_time", start, end)
        .groupBy(F.to_date("meter_time").alias("read_date"), "status", "status_message")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _row_multiplicity(df: DataFrame) -> DataFrame:
    """Each distinct row (nulls equal to nulls) with the number of copies, ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_delivery_summary(hes: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per day: raw rows, distinct (meter, time) readings and exact duplicate rows."""
    rows = filter_time_range(hes, "meter_time", start, end)
    distinct_rows = _row_multiplicity(rows)
    per_reading = distinct_rows.groupBy("meter_number", "meter_time").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    return (
        per_reading.groupBy(F.to_date("meter_time").alias("read_date"))
        .agg(
            F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("distinct_readings"),
            (F.sum("_rows") - F.sum("_distinct_rows")).alias("exact_duplicate_rows"),
        )
        .select(
            "read_date",
            F.col("rows").cast("long").alias("rows"),
            F.col("distinct_readings").cast("long").alias("distinct_readings"),
            F.col("exact_duplicate_rows").cast("long").alias("exact_duplicate_rows"),
        )
    )


def source_file_audit(hes: DataFrame) -> DataFrame:
    """Per ingested file: rows, meters, covered time span and rows loaded more than once."""
    distinct_rows = _row_multiplicity(hes)
    return distinct_rows.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count_distinct("meter_number").alias("meters"),
        F.min("meter_time").alias("min_meter_time"),
        F.max("meter_time").alias("max_meter_time"),
        F.min("received_at").alias("min_received_at"),
        F.max("received_at").alias("max_received_at"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
    )


def future_or_stale_readings(hes: DataFrame) -> DataFrame:
    """Meters with rows stamped after arrival, or over a year before it."""
    rows = hes.filter(F.col("meter_time").isNotNull())
    future = F.col("meter_time") > F.col("received_at")
    stale = F.col("meter_time") < F.col("received_at") - F.expr(f"INTERVAL {STALE_AFTER_DAYS} DAYS")
    return (
        rows.groupBy("meter_number")
        .agg(
            F.count(F.when(future, F.lit(1))).alias("future_rows"),
            F.count(F.when(stale, F.lit(1))).alias("stale_rows"),
        )
        .filter((F.col("future_rows") > 0) | (F.col("stale_rows") > 0))
    )


def parse_mdm_day_keys(mdm: DataFrame) -> DataFrame:
    """Every distinct MDM day label with the date it names (null if invalid) and its rows."""
    return (
        mdm.groupBy("lp_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("lp_date", parse_day_key("lp_date").alias("read_date"), "rows")
    )


def mdm_day_label_mismatch(mdm: DataFrame) -> DataFrame:
    """Per meter, rows filed under a day other than their reading's own date.

    ``midnight_rows`` are those at exactly 00:00 labelled with the previous
    day, the interval-ending convention of some vendors.
    """
    label = parse_day_key("lp_date")
    rows = mdm.filter(F.col("mtr_number").isNotNull() & F.col("lp_time").isNotNull()).select(
        "mtr_number", "lp_time", label.alias("_label")
    )
    rows = rows.filter(F.col("_label").isNotNull() & (F.col("_label") != F.to_date("lp_time")))
    midnight = (F.col("lp_time") == F.to_date("lp_time").cast("timestamp_ntz")) & (
        F.col("_label") == F.date_sub(F.to_date("lp_time"), 1)
    )
    return rows.groupBy("mtr_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(midnight, F.lit(1))).alias("midnight_rows"),
    )


def off_grid_condition(ts: Column) -> Column:
    """True when a time is not an exact multiple of 15 minutes after midnight."""
    since_midnight = ntz_micros(ts) - ntz_micros(F.to_date(ts).cast("timestamp_ntz"))
    return (since_midnight % F.lit(QUARTER_HOUR_MICROS)) != 0


def off_grid_readings(counted: DataFrame) -> DataFrame:
    """Per meter, counted rows not stamped on a quarter hour, and their distinct times."""
    return (
        counted.filter(off_grid_condition(F.col("meter_time")))
        .groupBy("mtr_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("meter_time").alias("distinct_times"),
        )
    )


def meter_key_anomalies(registry: DataFrame, hes: DataFrame, mdm: DataFrame) -> DataFrame:
    """Raw feed keys malformed by case, spacing or Unicode, with their cleaned form.

    Keys are counted per source first, so normalization runs once per
    distinct key rather than per reading.
    """
    keys = (
        hes.filter(F.col("meter_number").isNotNull())
        .groupBy(F.col("meter_number").alias("raw_key"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("source", F.lit("hes"))
        .unionByName(
            mdm.filter(F.col("mtr_number").isNotNull())
            .groupBy(F.col("mtr_number").alias("raw_key"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("source", F.lit("mdm"))
        )
    )
    normal = keys.withColumn("normal_key", normal_key("raw_key")).filter(
        (F.col("normal_key") != F.col("raw_key")) | has_non_ascii(F.col("normal_key"))
    )
    registered = (
        registry.filter(F.col("mtr_number").isNotNull())
        .select(F.col("mtr_number").alias("normal_key"))
        .distinct()
        .withColumn("_registered", F.lit(True))
    )
    return normal.join(registered, "normal_key", "left").select(
        "source",
        "raw_key",
        "normal_key",
        "rows",
        F.coalesce(F.col("_registered"), F.lit(False)).alias("matches_registry"),
    )


def hes_row_reason(span_start: dt.date | str, span_end: dt.date | str, rules: ValidationRules) -> Column:
    """The first feed rule a HES row breaks, or ``ok``."""
    lo = F.lit(as_date(span_start)).cast("timestamp_ntz")
    hi = F.lit(as_date(span_end) + dt.timedelta(days=1)).cast("timestamp_ntz")
    return (
        F.when(F.col("meter_number").isNull(), F.lit("null_meter"))
        .when(F.col("meter_time").isNull(), F.lit("null_time"))
        .when(~is_clean_key("meter_number"), F.lit("bad_key"))
        .when((F.col("meter_time") < lo) | (F.col("meter_time") >= hi), F.lit("time_out_of_span"))
        .when(~F.coalesce(success_condition(rules), F.lit(False)), F.lit("not_success"))
        .otherwise(F.lit("ok"))
    )


def mdm_row_reason() -> Column:
    """The first feed rule an MDM row breaks, or ``ok``."""
    label = parse_day_key("lp_date")
    return (
        F.when(F.col("mtr_number").isNull(), F.lit("null_meter"))
        .when(~is_clean_key("mtr_number"), F.lit("bad_key"))
        .when(label.isNull(), F.lit("bad_day_key"))
        .when(F.col("lp_time").isNull(), F.lit("null_time"))
        .when(label != F.to_date("lp_time"), F.lit("label_mismatch"))
        .otherwise(F.lit("ok"))
    )


def tag_rows(df: DataFrame, reason: Column) -> DataFrame:
    """Every row with its ``reason``."""
    return df.withColumn("reason", reason)


def quality_report(tagged: DataFrame, key: str) -> DataFrame:
    """Rows and distinct non-null meters per reason."""
    return tagged.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("meters")
    )
