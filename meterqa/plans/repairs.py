"""Repairs of stored data: readings MDM lacks, badly formatted rows, and when late data cleared exceptions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterqa.functions.dates import day_keys, format_day_key, parse_day_key
from meterqa.functions.keys import normal_key
from meterqa.operators.filters import filter_day_keys, filter_successful, filter_time_range, incomplete_condition
from meterqa.plans.validation import incomplete_mdm_counts, restrict_to_keys
from meterqa.rules import ValidationRules
from meterqa.schemas import MDM_READINGS


def exception_history(
    hes: DataFrame, mdm: DataFrame, active: DataFrame, start: dt.date | str, end: dt.date | str, rules: ValidationRules
) -> DataFrame:
    """``(read_date, mtr_number, listed_from, listed_to)``: every period a meter-day was an exception.

    A meter-day can be listed from the midnight after it, once both feeds hold
    it. Its stored times are reduced to their first arrivals, and these to one
    count per moment, before they are added up in order.
    """
    read = filter_successful(filter_time_range(hes, "meter_time", start, end), rules).filter(F.col("meter_number").isNotNull())
    read = read.groupBy(F.to_date("meter_time").alias("read_date"), F.col("meter_number").alias("mtr_number")).agg(F.min("received_at").alias("read_at"))

    stored = filter_day_keys(mdm, "lp_date", day_keys(start, end)).filter(F.col("mtr_number").isNotNull())
    firsts = stored.groupBy("lp_date", "mtr_number", "lp_time").agg(F.min("load_ts").alias("at"))
    arrivals = firsts.groupBy("lp_date", "mtr_number", "at").agg(F.count("lp_time").alias("new"))
    arrivals = arrivals.withColumn("read_date", parse_day_key("lp_date"))

    moment = F.greatest("at", "read_at", F.date_add("read_date", 1).cast("timestamp_ntz"))
    moments = arrivals.join(restrict_to_keys(read, active), ["read_date", "mtr_number"])
    moments = moments.groupBy("read_date", "mtr_number", moment.alias("moment")).agg(F.sum("new").alias("new"))

    day = Window.partitionBy("read_date", "mtr_number").orderBy("moment")
    counted = moments.withColumn("listed", incomplete_condition(F.sum("new").over(day), rules.complete_counts))
    turns = counted.withColumn("before", F.lag("listed", 1, False).over(day)).filter("listed <> before")
    periods = turns.withColumn("listed_to", F.lead("moment").over(day)).filter("listed")
    return periods.select("read_date", "mtr_number", F.col("moment").alias("listed_from"), "listed_to")


def missing_readings(values: DataFrame, mdm_counts: DataFrame, rules: ValidationRules) -> DataFrame:
    """Head-end readings that MDM lacks, on days that are exceptions, as MDM rows with ``read_date``.

    ``values`` has a row for every reading of either feed, see ``profile.feed_values``.
    """
    lost = values.filter(F.col("in_hes") & ~F.col("in_mdm"))
    short = incomplete_mdm_counts(mdm_counts, rules).select("read_date", "mtr_number")
    return lost.join(short, ["read_date", "mtr_number"]).select(
        "read_date", "mtr_number", format_day_key("read_date").alias("lp_date"), F.col("interval_time").alias("lp_time"), F.col("hes_kwh").alias("block_kwh"),
        F.localtimestamp().alias("load_ts"),
    )


def repaired_table(mdm: DataFrame, added: DataFrame) -> DataFrame:
    """All MDM rows, unchanged, and the ``added`` ones, with the date of their reading time as ``read_date``."""
    columns = MDM_READINGS.fieldNames()
    return mdm.select(columns).unionByName(added.select(columns)).withColumn("read_date", F.to_date("lp_time"))


def repair_report(values: DataFrame, mdm_counts: DataFrame, added: DataFrame, rules: ValidationRules) -> DataFrame:
    """Every exception with its count before and after the ``added`` readings.

    Added readings are at times MDM does not hold, so they add to its count one by one.
    """
    keys = ["read_date", "mtr_number"]
    listed = incomplete_mdm_counts(mdm_counts, rules).join(values.filter("in_hes").select(*keys).distinct(), keys)
    per_day = added.groupBy(*keys).agg(F.count(F.lit(1)).alias("added"))
    report = listed.join(per_day, keys, "left").withColumn("added", F.coalesce("added", F.lit(0).cast("long")))
    report = report.withColumn("repaired_cnt", F.col("blp_cnt") + F.col("added"))
    cleared = ~incomplete_condition(F.col("repaired_cnt"), rules.complete_counts)
    return report.select(*keys, "blp_cnt", "added", "repaired_cnt", cleared.alias("cleared"))


def trimmed(text: str) -> Column:
    """Text without white space at its ends."""
    return F.regexp_replace(F.col(text), r"(?U)^\s+|\s+\z", "")


def _marker(text: str, marker: str) -> Column:
    """``marker`` where the trimmed text equals it but for the case of ASCII letters."""
    return F.when(trimmed(text).rlike(rf"(?i)^{marker}\z"), marker).otherwise(trimmed(text))


def hes_repairs(rules: ValidationRules) -> dict[str, Column]:
    """New contents of the head-end columns whose formatting can be repaired."""
    return {
        "meter_number": normal_key("meter_number"),
        "status": _marker("status", rules.success_status),
        "status_message": _marker("status_message", rules.success_message),
    }


def mdm_repairs() -> dict[str, Column]:
    """New contents of the MDM columns whose formatting can be repaired."""
    day = F.regexp_replace(trimmed("lp_date"), r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$1$2$3")
    return {"mtr_number": normal_key("mtr_number"), "lp_date": day}


def repaired_rows(tagged: DataFrame, repairs: dict[str, Column], reason: Column) -> DataFrame:
    """The rows of ``tagged`` that are not ``ok``, repaired where that makes them so.

    Adds ``outcome``: ``repaired``, or ``quarantine`` for rows that still break
    a rule. Those keep their text; for repaired ones ``original`` holds the
    text of the changed columns.
    """
    rejected = tagged.filter(F.col("reason") != "ok").withColumnRenamed("reason", "_reason")
    original = F.struct(*(F.col(name) for name in repairs)).alias("original")
    tried = rejected.select("*", original).withColumns(repairs).withColumn("outcome", F.when(reason == "ok", "repaired").otherwise("quarantine"))
    back = {name: F.when(F.col("outcome") == "repaired", F.col(name)).otherwise(F.col(f"original.{name}")) for name in repairs}
    return tried.withColumns(back).withColumnRenamed("_reason", "reason")


def recovery_report(rejected: DataFrame, tagged: DataFrame, key: str, time: str) -> DataFrame:
    """Per original reason: rejected rows, repaired ones, and the readings only these hold."""
    per_reason = rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("outcome") == "repaired").alias("repaired_rows")
    )
    won = rejected.filter(F.col("outcome") == "repaired").select("reason", key, time).distinct()
    new = won.join(tagged.filter(F.col("reason") == "ok").select(key, time), [key, time], "left_anti")
    new = new.groupBy("reason").agg(F.count(F.lit(1)).alias("new_readings"))
    return per_reason.join(new, "reason", "left").withColumn("new_readings", F.coalesce("new_readings", F.lit(0).cast("long")))
