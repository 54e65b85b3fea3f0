"""Registry audits: current records, duplicate keys, coverage of the validation.

The registry is small next to the feeds, but none of these plans assumes it
fits in one task: per-key reductions are aggregates with map-side partial
aggregation, and feed rows are pre-aggregated per meter before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterqa.functions.dates import ntz_micros
from meterqa.operators.filters import active_condition, filter_successful, filter_time_range
from meterqa.operators.joins import look_up_meters
from meterqa.rules import ValidationRules

REGISTRY_COLUMNS = (
    "mtr_number",
    "record_status",
    "mtr_installed_date",
    "mtr_entry_type",
    "vendor_id",
    "feeder_code",
    "updated_at",
)


def tie_order() -> list[Column]:
    """Fields that pick one of several registry rows of a meter with the same update time: the smallest, nulls last."""
    fields = []
    for c in ("record_status", "mtr_installed_date", "mtr_entry_type", "vendor_id", "feeder_code"):
        fields += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}")]
    return fields


def latest_records(registry: DataFrame) -> DataFrame:
    """One current record per non-null meter number: the most recently updated.

    Ties on ``updated_at`` go to the row smallest in (record_status,
    mtr_installed_date, mtr_entry_type, vendor_id, feeder_code), nulls last.
    Expressed as ``min`` over an ordering struct, so a key with many versions
    is reduced by partial aggregation instead of sorted in one task.
    """
    pick = F.struct(
        (-ntz_micros("updated_at")).alias("_newest"),
        *tie_order(),
        *[F.col(c).alias(c) for c in REGISTRY_COLUMNS if c != "mtr_number"],
    )
    best = (
        registry.filter(F.col("mtr_number").isNotNull())
        .groupBy("mtr_number")
        .agg(F.min(pick).alias("_best"))
    )
    return best.select(
        "mtr_number", *[F.col(f"_best.{c}").alias(c) for c in REGISTRY_COLUMNS if c != "mtr_number"]
    )


def duplicate_keys(registry: DataFrame, rules: ValidationRules) -> DataFrame:
    """Meter numbers on two or more registry rows and whether those rows disagree.

    ``versions`` counts distinct rows over all columns, nulls equal to nulls
    (a struct is never null, so ``count_distinct`` of it keeps null fields).
    """
    all_cols = F.struct(*[F.col(c) for c in registry.columns])
    rule_cols = F.struct("record_status", "mtr_installed_date", "mtr_entry_type")
    return (
        registry.filter(F.col("mtr_number").isNotNull())
        .groupBy("mtr_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(all_cols).alias("versions"),
            (F.count_distinct(rule_cols) > 1).alias("conflicting"),
            F.coalesce(F.max(active_condition(rules)), F.lit(False)).alias("active"),
        )
        .filter(F.col("rows") >= 2)
    )


def reporting_rows(
    hes: DataFrame, start: dt.date | str, end: dt.date | str, rules: ValidationRules
) -> DataFrame:
    """Successful HES rows in the range, keyed by the raw meter number."""
    return filter_successful(filter_time_range(hes, "meter_time", start, end), rules).filter(
        F.col("meter_number").isNotNull()
    )


def entry_type_activity(
    registry: DataFrame,
    hes: DataFrame,
    entry_types: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
) -> DataFrame:
    """Registered and successfully reporting meters per entry type name.

    An entry type id found in the lookup takes its name, any other non-null
    value is ``unknown`` and null stays null. The lookup has a fixed size and
    is broadcast.
    """
    types = F.broadcast(
        entry_types.select(F.col("entry_type_id"), F.col("type_name").alias("_type_name")).distinct()
    )
    keys = (
        registry.filter(F.col("mtr_number").isNotNull())
        .join(types, F.col("mtr_entry_type") == F.col("entry_type_id"), "left")
        .select(
            F.when(F.col("mtr_entry_type").isNull(), F.lit(None).cast("string"))
            .when(F.col("entry_type_id").isNotNull(), F.col("_type_name"))
            .otherwise(F.lit("unknown"))
            .alias("type_name"),
            "mtr_number",
        )
        .distinct()
    )
    reporting = (
        reporting_rows(hes, start, end, rules)
        .select(F.col("meter_number").alias("mtr_number"))
        .distinct()
        .withColumn("_reports", F.lit(1))
    )
    return (
        keys.join(reporting, "mtr_number", "left")
        .groupBy("type_name")
        .agg(
            F.count(F.lit(1)).alias("registry_keys"),
            F.count("_reports").alias("reporting_keys"),
        )
    )


def inactive_meters_reporting(
    registry: DataFrame, hes: DataFrame, start: dt.date | str, end: dt.date | str, rules: ValidationRules
) -> DataFrame:
    """Registered but not active keys that report successfully, with the failing condition.

    Each flag is true if any registry row of the key meets it, so all three
    can be true when no single row meets all of them.
    """
    per_key = (
        registry.filter(F.col("mtr_number").isNotNull())
        .groupBy("mtr_number")
        .agg(
            F.coalesce(F.max(F.col("record_status") == F.lit(rules.active_status)), F.lit(False)).alias("status_ok"),
            F.max(F.col("mtr_installed_date").isNotNull()).alias("installed_ok"),
            F.coalesce(F.max(F.col("mtr_entry_type") == F.lit(rules.entry_type)), F.lit(False)).alias("type_ok"),
            F.coalesce(F.max(active_condition(rules)), F.lit(False)).alias("_active"),
        )
        .filter(~F.col("_active"))
        .drop("_active")
    )
    rows = (
        reporting_rows(hes, start, end, rules)
        .groupBy(F.col("meter_number").alias("mtr_number"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return rows.join(per_key, "mtr_number", "inner").select(
        "mtr_number", "rows", "status_ok", "installed_ok", "type_ok"
    )


def unregistered_reporting_meters(
    registry: DataFrame, hes: DataFrame, start: dt.date | str, end: dt.date | str, rules: ValidationRules
) -> DataFrame:
    """Successfully reporting meter numbers with no registry row at all (exact match)."""
    registered = registry.filter(F.col("mtr_number").isNotNull()).select(
        F.col("mtr_number").alias("meter_number")
    ).distinct()
    per_meter = (
        reporting_rows(hes, start, end, rules)
        .groupBy("meter_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("meter_time").alias("first_time"),
            F.max("meter_time").alias("last_time"),
        )
    )
    return per_meter.join(registered, "meter_number", "left_anti")


def readings_before_install(
    registry: DataFrame, hes: DataFrame, start: dt.date | str, end: dt.date | str, rules: ValidationRules
) -> DataFrame:
    """Successful readings dated before the key's earliest install date, per day."""
    installed = (
        registry.filter(F.col("mtr_number").isNotNull() & F.col("mtr_installed_date").isNotNull())
        .groupBy("mtr_number")
        .agg(F.min("mtr_installed_date").alias("installed_date"))
    )
    per_day = (
        reporting_rows(hes, start, end, rules)
        .groupBy(F.col("meter_number").alias("mtr_number"), F.to_date("meter_time").alias("read_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_day.join(installed, "mtr_number", "inner")
        .filter(F.col("read_date") < F.col("installed_date"))
        .select("mtr_number", "read_date", "installed_date", "rows")
    )


def readings_by_record_in_force(
    registry: DataFrame, hes: DataFrame, start: dt.date | str, end: dt.date | str, rules: ValidationRules
) -> DataFrame:
    """Distinct readings per registered meter and day, by what the registry said when they were taken.

    The record in force is the last one updated at or before the reading. A
    meter's records are few and come as one list, so that its readings, of
    which there may be very many, are looked up in several tasks.
    """
    active = F.coalesce(active_condition(rules), F.lit(False))
    records = registry.filter(F.col("mtr_number").isNotNull() & F.col("updated_at").isNotNull())
    records = records.groupBy("mtr_number", "updated_at").agg(F.min(F.struct(*tie_order(), active.alias("active"))).alias("_best"))
    history = records.groupBy("mtr_number").agg(F.sort_array(F.collect_list(F.struct("updated_at", "_best.active"))).alias("history"))
    readings = reporting_rows(hes, start, end, rules).select("meter_number", "meter_time").distinct()
    found = look_up_meters(readings, history, "meter_number").filter(F.col("history").isNotNull())
    before = F.filter("history", lambda r: r.updated_at <= F.col("meter_time"))
    in_force = F.try_element_at(before, F.lit(-1)).active
    return found.groupBy(F.to_date("meter_time").alias("read_date"), F.col("meter_number").alias("mtr_number")).agg(
        F.count_if(in_force).alias("active_cnt"), F.count_if(~in_force).alias("inactive_cnt"), F.count_if(in_force.isNull()).alias("unrecorded_cnt")
    )


def _one_edit_keys(number: str, flipped: bool) -> Column:
    """Keys that two numbers share exactly if one edit turns one into the other; one side must be ``flipped``.

    Both numbers without the character at the same place meet for a
    replacement; a whole number meets those that hold one character more.
    """
    text = F.col(number)
    rest = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.struct(i.alias("place"), F.overlay(text, F.lit(""), i, F.lit(1)).alias("text")))
    rest = F.when(F.length(text) > 0, rest).otherwise(F.filter(F.array(F.struct(F.lit(0).alias("place"), text.alias("text"))), lambda _: F.lit(False)))
    whole, shorter = (F.lit(-1), F.lit(0)) if flipped else (F.lit(0), F.lit(-1))
    return F.concat(rest, F.transform(rest, lambda r: F.struct(shorter.alias("place"), r.text.alias("text"))), F.array(F.struct(whole.alias("place"), text.alias("text"))))


def mistyped_meters(registry: DataFrame, hes: DataFrame, start: dt.date | str, end: dt.date | str, rules: ValidationRules) -> DataFrame:
    """Registered numbers that one inserted, removed or replaced character makes of an unregistered reporting one.

    Each number is listed under the texts that removing a character leaves, so
    that neighbours meet in an equality join; no other pair is formed.
    """
    registered = registry.filter(F.col("mtr_number").isNotNull()).select("mtr_number").distinct()
    per_meter = reporting_rows(hes, start, end, rules).groupBy("meter_number").agg(F.count(F.lit(1)).alias("rows"))
    unknown = per_meter.join(registered, F.col("meter_number") == F.col("mtr_number"), "left_anti")
    left = unknown.select("meter_number", "rows", F.explode(_one_edit_keys("meter_number", False)).alias("key"))
    right = registered.select("mtr_number", F.explode(_one_edit_keys("mtr_number", True)).alias("key"))
    pairs = left.join(right, "key").select("meter_number", "mtr_number", "rows").distinct()
    reports = per_meter.select(F.col("meter_number").alias("mtr_number"), F.lit(True).alias("_reports"))
    return pairs.join(reports, "mtr_number", "left").select("meter_number", "mtr_number", "rows", F.col("_reports").isNotNull().alias("registered_reports"))
