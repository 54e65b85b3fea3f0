"""Comparisons of the two feeds at meter-day and reading level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterqa.operators.filters import filter_time_range
from meterqa.rules import ValidationRules


def meter_day_join(hes_counts: DataFrame, mdm_counts: DataFrame) -> DataFrame:
    """Meter-days present in both counts, with both counts."""
    return hes_counts.join(mdm_counts, ["read_date", "mtr_number"], "inner").select(
        "read_date", "mtr_number", "hes_cnt", "blp_cnt"
    )


def reconciliation(hes_counts: DataFrame, mdm_counts: DataFrame) -> DataFrame:
    """Every meter-day of either count, with presence and ``blp_cnt - hes_cnt``."""
    joined = hes_counts.withColumn("_h", F.lit(True)).join(
        mdm_counts.withColumn("_m", F.lit(True)), ["read_date", "mtr_number"], "full_outer"
    )
    presence = (
        F.when(F.col("_h") & F.col("_m"), F.lit("both"))
        .when(F.col("_h"), F.lit("hes_only"))
        .otherwise(F.lit("mdm_only"))
    )
    return joined.select(
        "read_date",
        "mtr_number",
        "hes_cnt",
        "blp_cnt",
        presence.alias("presence"),
        (F.col("blp_cnt") - F.col("hes_cnt")).alias("diff"),
    )


def hes_slots_missing_in_mdm(
    counted_hes: DataFrame, mdm: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Distinct counted HES readings with no MDM row of the same meter and time.

    The MDM side is matched whatever its day label. With the HES range given,
    MDM rows are first limited to reading times inside it (the only ones that
    can match), a filter that reaches the MDM scan. Both sides are keyed on
    (meter, time), so a meter with many readings spreads across tasks.
    """
    slots = counted_hes.select("read_date", "mtr_number", "meter_time").distinct()
    stored = mdm.filter(F.col("lp_time").isNotNull() & F.col("mtr_number").isNotNull())
    if start is not None and end is not None:
        stored = filter_time_range(stored, "lp_time", start, end)
    stored = stored.select("mtr_number", F.col("lp_time").alias("meter_time"))
    return slots.join(stored, ["mtr_number", "meter_time"], "left_anti").select(
        "read_date", "mtr_number", "meter_time"
    )


def mdm_slots_without_hes(counted_mdm: DataFrame, hes: DataFrame, rules: ValidationRules) -> DataFrame:
    """Distinct counted MDM readings with no successful HES row of the same meter and time.

    The span of the MDM reading times is computed first (two scalars reach
    the driver) and pushed into the HES scan as a time filter, so only HES
    row groups that can match are read.
    """
    slots = (
        counted_mdm.filter(F.col("lp_time").isNotNull())
        .select("read_date", "mtr_number", "lp_time")
        .distinct()
    )
    lo, hi = slots.agg(F.min("lp_time"), F.max("lp_time")).first()
    good = hes.filter(
        (F.col("status") == F.lit(rules.success_status))
        & (F.col("status_message") == F.lit(rules.success_message))
        & F.col("meter_number").isNotNull()
        & F.col("meter_time").isNotNull()
    )
    if lo is not None:
        good = good.filter(
            (F.col("meter_time") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
            & (F.col("meter_time") <= F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz"))
        )
    good = good.select(F.col("meter_number").alias("mtr_number"), F.col("meter_time").alias("lp_time"))
    return slots.join(good, ["mtr_number", "lp_time"], "left_anti").select(
        "read_date", "mtr_number", "lp_time"
    )


def exceptions_with_context(
    exceptions: DataFrame,
    hes_counts: DataFrame,
    mdm_counts: DataFrame,
    registry: DataFrame,
    vendors: DataFrame,
    rules: ValidationRules,
) -> DataFrame:
    """Exceptions with both counts, the failing band and the meter's vendor code.

    The vendor is that of the smallest known vendor id among the meter's
    qualifying registry rows. The vendor lookup has a fixed size and is
    broadcast.
    """
    from meterqa.operators.filters import active_condition

    low = min(int(c) for c in rules.complete_counts)
    known = F.broadcast(vendors.select("vendor_id", "vendor_code").dropDuplicates(["vendor_id"]))
    vendor = (
        registry.filter(active_condition(rules) & F.col("mtr_number").isNotNull())
        .select("mtr_number", "vendor_id")
        .join(known, "vendor_id", "inner")
        .groupBy("mtr_number")
        .agg(F.min(F.struct("vendor_id", "vendor_code")).alias("_v"))
        .select("mtr_number", F.col("_v.vendor_code").alias("vendor_code"))
    )
    return (
        exceptions.join(hes_counts, ["read_date", "mtr_number"], "inner")
        .join(mdm_counts, ["read_date", "mtr_number"], "inner")
        .join(vendor, "mtr_number", "left")
        .select(
            "read_date",
            "mtr_number",
            "rn",
            "hes_cnt",
            "blp_cnt",
            F.when(F.col("blp_cnt") < F.lit(low), F.lit(f"below_{low}"))
            .otherwise(F.lit(f"{low + 1}_to_{max(int(c) for c in rules.complete_counts) - 1}"))
            .alias("band"),
            "vendor_code",
        )
    )


def exception_causes(
    exceptions: DataFrame,
    hes_counts: DataFrame,
    mdm_counts: DataFrame,
    counted_hes: DataFrame,
    mdm: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """Why each exception's stored day is short.

    * ``lost_in_transfer``: distinct successful HES times of the meter-day
      with no MDM row of that meter and time under any label;
    * ``filed_elsewhere``: distinct MDM times falling on the day but stored
      only under other labels (shifted, reformatted or broken ones);
    * ``cause``: ``filed_under_other_day`` when filing explains at least as
      much as loss, ``lost_in_transfer`` when readings were lost, else
      ``not_read`` (the head-end itself holds too few readings).

    Every step is keyed on (day, meter) or (meter, time); only the exception
    meter-days are looked at.
    """
    from meterqa.functions.dates import format_day_key

    keys = exceptions.select("read_date", "mtr_number")
    stored = filter_time_range(
        mdm.filter(F.col("lp_time").isNotNull() & F.col("mtr_number").isNotNull()), "lp_time", start, end
    )
    hes_slots = counted_hes.select("read_date", "mtr_number", "meter_time").distinct().join(
        keys, ["read_date", "mtr_number"], "left_semi"
    )
    lost = (
        hes_slots.join(
            stored.select("mtr_number", F.col("lp_time").alias("meter_time")), ["mtr_number", "meter_time"], "left_anti"
        )
        .groupBy("read_date", "mtr_number")
        .agg(F.count(F.lit(1)).alias("lost_in_transfer"))
    )
    day = F.to_date("lp_time")
    elsewhere = (
        stored.select(
            day.alias("read_date"),
            "mtr_number",
            "lp_time",
            F.coalesce(F.col("lp_date") == format_day_key(day), F.lit(False)).alias("_own_label"),
        )
        .join(keys, ["read_date", "mtr_number"], "left_semi")
        .groupBy("read_date", "mtr_number", "lp_time")
        .agg(F.max("_own_label").alias("_own_label"))
        .filter(~F.col("_own_label"))
        .groupBy("read_date", "mtr_number")
        .agg(F.count(F.lit(1)).alias("filed_elsewhere"))
    )
    out = (
        exceptions.join(hes_counts, ["read_date", "mtr_number"], "inner")
        .join(mdm_counts, ["read_date", "mtr_number"], "inner")
        .join(lost, ["read_date", "mtr_number"], "left")
        .join(elsewhere, ["read_date", "mtr_number"], "left")
        .select(
            "read_date",
            "mtr_number",
            "hes_cnt",
            "blp_cnt",
            F.coalesce(F.col("lost_in_transfer"), F.lit(0)).cast("long").alias("lost_in_transfer"),
            F.coalesce(F.col("filed_elsewhere"), F.lit(0)).cast("long").alias("filed_elsewhere"),
        )
    )
    cause = (
        F.when((F.col("filed_elsewhere") > 0) & (F.col("filed_elsewhere") >= F.col("lost_in_transfer")), F.lit("filed_under_other_day"))
        .when(F.col("lost_in_transfer") > 0, F.lit("lost_in_transfer"))
        .otherwise(F.lit("not_read"))
    )
    return out.withColumn("cause", cause)
