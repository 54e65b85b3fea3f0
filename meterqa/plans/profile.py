"""Load profiles: the energy of each interval, merged from both feeds and completed by estimates.

Readings are first reduced to one row per meter and time, then to quarter-hour
slots. Work on a whole meter starts only after that, so a meter that reports
every few seconds weighs no more there than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterqa.functions.dates import ntz_micros
from meterqa.operators.filters import filter_time_range
from meterqa.operators.joins import semi_join_active
from meterqa.plans.trends import meter_feeders
from meterqa.plans.validation import successful_hes_readings
from meterqa.rules import ValidationRules

# Reading intervals, in minutes, whose slots can be estimated; the finest is also the first slot size.
SLOT_MINUTES = (15, 30, 60)
# Gaps up to this long are filled along a straight line.
MAX_INTERPOLATED_MINUTES = 120

MEASURED, INTERPOLATED, TYPICAL = "measured", "interpolated", "typical"


def latest_value(arrival: str) -> Column:
    """``(arrival, kwh)`` of a row with an energy value, else null; its maximum is the value to use."""
    value = F.col("block_kwh")
    return F.when(value.isNotNull() & ~F.isnan(value), F.struct(F.col(arrival).alias("arrival"), value.alias("kwh")))


def feed_values(
    hes: DataFrame, mdm: DataFrame, active: DataFrame, start: dt.date | str, end: dt.date | str, rules: ValidationRules
) -> DataFrame:
    """One row per active meter and time found in either feed, with each feed's value.

    Columns ``(read_date, mtr_number, interval_time, in_hes, in_mdm, hes_kwh,
    mdm_kwh)``. Head-end rows must be successful; MDM rows count under any day
    label. A feed's value is the one that arrived last, the largest of ties.
    """
    read = successful_hes_readings(hes, active, start, end, rules, keep=("block_kwh", "received_at")).select(
        "mtr_number", F.col("meter_time").alias("interval_time"), F.lit(True).alias("hes"), latest_value("received_at").alias("value")
    )
    stored = filter_time_range(mdm, "lp_time", start, end).select("mtr_number", "lp_time", "block_kwh", "load_ts")
    stored = semi_join_active(stored, active).select(
        "mtr_number", F.col("lp_time").alias("interval_time"), F.lit(False).alias("hes"), latest_value("load_ts").alias("value")
    )
    merged = read.unionByName(stored).groupBy("mtr_number", "interval_time").agg(
        F.bool_or("hes").alias("in_hes"),
        F.bool_or(~F.col("hes")).alias("in_mdm"),
        F.max(F.when(F.col("hes"), F.col("value"))).alias("_hes"),
        F.max(F.when(~F.col("hes"), F.col("value"))).alias("_mdm"),
    )
    return merged.select(
        F.to_date("interval_time").alias("read_date"),
        "mtr_number",
        "interval_time",
        "in_hes",
        "in_mdm",
        F.col("_hes.kwh").alias("hes_kwh"),
        F.col("_mdm.kwh").alias("mdm_kwh"),
    )


def merged_load_profile(values: DataFrame) -> DataFrame:
    """The profile of :func:`feed_values`: MDM's value where it has one, else the head-end's."""
    source = F.when(F.col("mdm_kwh").isNotNull(), "mdm").when(F.col("hes_kwh").isNotNull(), "hes")
    return values.select(
        "read_date",
        "mtr_number",
        "interval_time",
        F.coalesce("mdm_kwh", "hes_kwh").alias("block_kwh"),
        source.alias("value_source"),
        "in_hes",
        "in_mdm",
    )


def energy_mismatch(values: DataFrame) -> DataFrame:
    """Meter-days on which the two feeds hold different values for the same reading."""
    both = values.filter(F.col("hes_kwh").isNotNull() & F.col("mdm_kwh").isNotNull())
    return (
        both.groupBy("read_date", "mtr_number")
        .agg(
            F.count(F.lit(1)).alias("compared"),
            F.count_if(F.col("hes_kwh") != F.col("mdm_kwh")).alias("differing"),
            F.sum("hes_kwh").alias("hes_kwh"),
            F.sum("mdm_kwh").alias("mdm_kwh"),
        )
        .filter(F.col("differing") > 0)
    )


def measured_slots(profile: DataFrame, cadence: DataFrame) -> DataFrame:
    """``(mtr_number, cadence_min, slot, kwh)``: the first value in each slot of a meter's own interval.

    ``slot`` is in minutes since 1970-01-01 00:00. Meters with another
    interval than ``SLOT_MINUTES`` are left out.
    """
    finest = F.lit(SLOT_MINUTES[0] * 60_000_000)
    time = ntz_micros("interval_time")
    quarters = (
        profile.filter(F.col("block_kwh").isNotNull())
        .groupBy("mtr_number", ((time - F.pmod(time, finest)) / 60_000_000).cast("long").alias("quarter"))
        .agg(F.min(F.struct("interval_time", "block_kwh")).alias("first"))
    )
    known = cadence.filter(F.col("cadence_min").isin(*SLOT_MINUTES)).select("mtr_number", "cadence_min")
    slot = F.col("quarter") - F.pmod("quarter", "cadence_min")
    slots = quarters.join(known, "mtr_number").groupBy("mtr_number", "cadence_min", slot.alias("slot")).agg(F.min("first").alias("first"))
    return slots.select("mtr_number", "cadence_min", "slot", F.col("first.block_kwh").alias("kwh"))


def estimated_slots(measured: DataFrame) -> DataFrame:
    """``(mtr_number, slot, kwh, method)`` for every slot without a value between a meter's first and last.

    Short gaps are interpolated between their neighbours; slots of longer ones
    get the meter's mean at that time of day, null if it has none.
    """
    after = F.lead(F.struct("slot", "kwh")).over(Window.partitionBy("mtr_number").orderBy("slot"))
    step = F.col("cadence_min")
    gaps = measured.withColumn("next", after).filter(F.col("next.slot") > F.col("slot") + step)
    length = F.col("next.slot") - F.col("slot")
    missing = gaps.select(
        "mtr_number",
        F.when(length - step <= MAX_INTERPOLATED_MINUTES, INTERPOLATED).otherwise(TYPICAL).alias("method"),
        F.col("slot").alias("from"),
        F.col("kwh").alias("before"),
        ((F.col("next.kwh") - F.col("kwh")) / length).alias("slope"),
        F.explode(F.sequence(F.col("slot") + step, F.col("next.slot") - step, step)).alias("slot"),
    )
    minute = F.pmod("slot", F.lit(24 * 60)).alias("minute")
    typical = measured.groupBy("mtr_number", minute).agg(F.avg("kwh").alias("mean"))
    line = F.col("before") + F.col("slope") * (F.col("slot") - F.col("from"))
    return missing.withColumn("minute", minute).join(typical, ["mtr_number", "minute"], "left").select(
        "mtr_number", "slot", F.when(F.col("method") == INTERPOLATED, line).otherwise(F.col("mean")).alias("kwh"), "method"
    )


def gapless_profile(measured: DataFrame) -> DataFrame:
    """``(read_date, mtr_number, slot_start, block_kwh, method)``: measured and estimated slots."""
    slots = measured.select("mtr_number", "slot", "kwh", F.lit(MEASURED).alias("method")).unionByName(estimated_slots(measured))
    start = F.timestamp_add("MINUTE", F.col("slot"), F.lit(dt.date(1970, 1, 1)).cast("timestamp_ntz"))
    slots = slots.withColumn("slot_start", start)
    return slots.select(F.to_date("slot_start").alias("read_date"), "mtr_number", "slot_start", F.col("kwh").alias("block_kwh"), "method")


def feeder_load_curve(gapless: DataFrame, registry: DataFrame, rules: ValidationRules) -> DataFrame:
    """Hourly energy per feeder, and how much of it is estimated; slots without a value are left out."""
    estimated = F.when(F.col("method") != MEASURED, F.col("block_kwh")).otherwise(0.0)
    hour = F.timestamp_add("HOUR", F.hour("slot_start"), F.to_date("slot_start").cast("timestamp_ntz"))
    hours = (
        gapless.filter(F.col("block_kwh").isNotNull())
        .groupBy("mtr_number", hour.alias("hour_start"))
        .agg(F.sum("block_kwh").alias("kwh"), F.sum(estimated).alias("estimated_kwh"))
    )
    return hours.join(meter_feeders(registry, rules), "mtr_number").groupBy("feeder_code", "hour_start").agg(
        F.count(F.lit(1)).alias("meters"), F.sum("kwh").alias("kwh"), F.sum("estimated_kwh").alias("estimated_kwh")
    )


def feeder_energy_balance(supplied: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per feeder and day, the energy of two load curves over the hours that both have.

    Null feeder codes match each other, as the curves are grouped and not joined.
    """
    curves = supplied.withColumn("enters", F.lit(True)).unionByName(delivered.withColumn("enters", F.lit(False)))
    hours = curves.groupBy("feeder_code", "hour_start").agg(
        F.sum(F.when(F.col("enters"), F.col("kwh"))).alias("supplied_kwh"),
        F.sum(F.when(~F.col("enters"), F.col("kwh"))).alias("delivered_kwh"),
        F.sum("estimated_kwh").alias("estimated_kwh"),
    )
    both = hours.filter(F.col("supplied_kwh").isNotNull() & F.col("delivered_kwh").isNotNull())
    days = both.groupBy("feeder_code", F.to_date("hour_start").alias("read_date")).agg(
        F.count(F.lit(1)).alias("hours"), *(F.sum(name).alias(name) for name in ("supplied_kwh", "delivered_kwh", "estimated_kwh"))
    )
    loss = (F.col("supplied_kwh") - F.col("delivered_kwh")).alias("loss_kwh")
    return days.select("feeder_code", "read_date", "hours", "supplied_kwh", "delivered_kwh", loss, "estimated_kwh")
