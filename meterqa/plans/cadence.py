"""Reading spacing: cadence, communication sessions, lateness and missing slots.

Ordered per-meter work is split by day first: a window partition is one
meter-day, bounded by the readings of one day. Sessions that cross midnight
are stitched in a second, much smaller pass over per-day session summaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterqa.functions.dates import date_spine, ntz_micros

SESSION_GAP_SECONDS = 2 * 3600
LATE_CUTOFF_HOURS = 2


def distinct_slots(counted: DataFrame) -> DataFrame:
    """Distinct ``(read_date, mtr_number, meter_time)`` of counted HES rows."""
    return counted.select("read_date", "mtr_number", "meter_time").distinct()


def cadence_profile(counted: DataFrame) -> DataFrame:
    """Most frequent gap in whole minutes between consecutive readings of a day.

    Ties go to the smaller gap; ``pairs`` is the number of gaps.
    """
    w = Window.partitionBy("mtr_number", "read_date").orderBy("meter_time")
    gaps = distinct_slots(counted).select(
        "mtr_number",
        F.floor((ntz_micros("meter_time") - ntz_micros(F.lag("meter_time").over(w))) / F.lit(60_000_000))
        .cast("long")
        .alias("gap_min"),
    ).filter(F.col("gap_min").isNotNull())
    per_gap = gaps.groupBy("mtr_number", "gap_min").agg(F.count(F.lit(1)).alias("_n"))
    return per_gap.groupBy("mtr_number").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("gap_min"))).alias("_mode"),
        F.sum("_n").alias("pairs"),
    ).select("mtr_number", F.col("_mode.gap_min").alias("cadence_min"), F.col("pairs").cast("long"))


def comm_sessions(counted: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of readings separated by silences longer than ``gap_seconds``.

    Pass one finds sessions within each meter-day; pass two merges a day's
    first session into the previous day's last one when the silence between
    them is short enough.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    day_w = Window.partitionBy("mtr_number", "read_date").orderBy("meter_time")
    slots = distinct_slots(counted).withColumn("_t", ntz_micros("meter_time"))
    slots = slots.withColumn(
        "_starts", F.coalesce((F.col("_t") - F.lag("_t").over(day_w)) > gap, F.lit(True)).cast("int")
    ).withColumn("_local", F.sum("_starts").over(day_w.rowsBetween(Window.unboundedPreceding, 0)))
    local = slots.groupBy("mtr_number", "read_date", "_local").agg(
        F.min("meter_time").alias("session_start"),
        F.max("meter_time").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
    )
    meter_w = Window.partitionBy("mtr_number").orderBy("session_start")
    local = local.withColumn(
        "_starts",
        F.coalesce(
            (ntz_micros("session_start") - ntz_micros(F.lag("session_end").over(meter_w))) > gap,
            F.lit(True),
        ).cast("int"),
    ).withColumn("_global", F.sum("_starts").over(meter_w.rowsBetween(Window.unboundedPreceding, 0)))
    return local.groupBy("mtr_number", "_global").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("readings").cast("long").alias("readings"),
    ).drop("_global")


def late_arrivals_after_cutoff(
    spark, counted_with_arrival: DataFrame, start: dt.date | str, end: dt.date | str,
    cutoff_hours: int = LATE_CUTOFF_HOURS,
) -> DataFrame:
    """Per day: rows that arrived after the nightly run, their meters, and meters whose count they change.

    The cutoff of day d is d + 1 day + ``cutoff_hours``. Rows are reduced to
    one per reading (its earliest arrival and late-row count) before counting
    per meter, so no distinct aggregate is duplicated.
    """
    cutoff = F.col("read_date").cast("timestamp_ntz") + F.expr(f"INTERVAL 1 DAY {cutoff_hours} HOURS")
    rows = counted_with_arrival.withColumn("_late", (F.col("received_at") >= cutoff).cast("int"))
    per_slot = rows.groupBy("read_date", "mtr_number", "meter_time").agg(
        F.sum("_late").alias("_late_rows"),
        F.min(F.col("_late")).alias("_only_late"),
    )
    per_meter = per_slot.groupBy("read_date", "mtr_number").agg(
        F.sum("_late_rows").alias("_late_rows"),
        F.sum("_only_late").alias("_new_slots"),
    )
    per_day = per_meter.groupBy("read_date").agg(
        F.sum("_late_rows").alias("late_rows"),
        F.count(F.when(F.col("_late_rows") > 0, F.lit(1))).alias("late_meters"),
        F.count(F.when(F.col("_new_slots") > 0, F.lit(1))).alias("changed_meters"),
    )
    return date_spine(spark, start, end).join(per_day, "read_date", "left").select(
        "read_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("late_rows", "late_meters", "changed_meters")],
    )


def missing_slots(
    meter_days: DataFrame,
    cadence: DataFrame,
    held: DataFrame,
) -> DataFrame:
    """Expected interval times of each meter-day that no feed holds.

    ``meter_days`` is ``(read_date, mtr_number)``; ``cadence`` is
    ``(mtr_number, cadence_min, offset_us)``, the interval length and the
    clock offset of the meter's grid from midnight; ``held`` is the
    ``(mtr_number, slot_time)`` pairs either feed holds. Each meter-day expands
    to at most one day of slots.
    """
    day_us = 24 * 3600 * 1_000_000
    grid = meter_days.join(cadence, "mtr_number", "inner").filter(F.col("cadence_min") > 0)
    step = F.col("cadence_min") * F.lit(60_000_000)
    n_slots = F.ceil((F.lit(day_us) - F.col("offset_us")) / step).cast("int")
    slots = grid.select(
        "read_date",
        "mtr_number",
        "cadence_min",
        F.explode(F.sequence(F.lit(0), n_slots - 1)).alias("_k"),
        "offset_us",
    ).select(
        "read_date",
        "mtr_number",
        "cadence_min",
        F.timestamp_add(
            "MICROSECOND",
            F.col("offset_us") + F.col("_k").cast("long") * F.col("cadence_min") * F.lit(60_000_000),
            F.col("read_date").cast("timestamp_ntz"),
        ).alias("slot_time"),
    )
    return slots.join(held, ["mtr_number", "slot_time"], "left_anti").select(
        "read_date", "mtr_number", "slot_time", "cadence_min"
    )


def grid_alignment(counted: DataFrame, cadence: DataFrame) -> DataFrame:
    """The most frequent offset of a meter's readings from its cadence grid.

    Returns ``(mtr_number, cadence_min, offset_us)``: readings of a meter with
    cadence c minutes sit at ``offset_us + k * c`` minutes after midnight.
    """
    slots = distinct_slots(counted).join(cadence.select("mtr_number", "cadence_min"), "mtr_number", "inner")
    since_midnight = ntz_micros("meter_time") - ntz_micros(F.col("read_date").cast("timestamp_ntz"))
    offsets = slots.filter(F.col("cadence_min") > 0).select(
        "mtr_number", "cadence_min", (since_midnight % (F.col("cadence_min") * F.lit(60_000_000))).alias("offset_us")
    )
    per = offsets.groupBy("mtr_number", "cadence_min", "offset_us").agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy("mtr_number", "cadence_min").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("offset_us"))).alias("_m")
    ).select("mtr_number", "cadence_min", F.col("_m.offset_us").alias("offset_us"))


def cadence_completeness(
    meter_days: DataFrame, grid: DataFrame, hes_slots: DataFrame, mdm_slots: DataFrame
) -> DataFrame:
    """Per meter-day: slots expected on the meter's own grid and how many each feed holds.

    ``grid`` is ``(mtr_number, cadence_min, offset_us)``; ``hes_slots`` and
    ``mdm_slots`` are ``(read_date, mtr_number, slot_time)``. A slot counts
    once, and only when it sits on the grid. No slot list is materialized:
    on-grid times are recognised arithmetically.
    """
    day_us = 24 * 3600 * 1_000_000
    step = F.col("cadence_min") * F.lit(60_000_000)
    since_midnight = ntz_micros("slot_time") - ntz_micros(F.col("read_date").cast("timestamp_ntz"))

    def on_grid(slots: DataFrame, name: str) -> DataFrame:
        joined = slots.join(grid, "mtr_number", "inner").filter(F.col("cadence_min") > 0)
        hit = ((since_midnight - F.col("offset_us")) % step == 0) & (since_midnight >= F.col("offset_us"))
        return joined.filter(hit).groupBy("read_date", "mtr_number").agg(
            F.count_distinct("slot_time").alias(name)
        )

    base = meter_days.join(grid, "mtr_number", "inner").filter(F.col("cadence_min") > 0)
    expected = F.ceil((F.lit(day_us) - F.col("offset_us")) / step).cast("long")
    out = (
        base.select("read_date", "mtr_number", F.col("cadence_min").cast("long").alias("cadence_min"), expected.alias("expected_slots"))
        .join(on_grid(hes_slots, "hes_slots"), ["read_date", "mtr_number"], "left")
        .join(on_grid(mdm_slots, "mdm_slots"), ["read_date", "mtr_number"], "left")
    )
    return out.select(
        "read_date",
        "mtr_number",
        "cadence_min",
        "expected_slots",
        F.coalesce(F.col("hes_slots"), F.lit(0)).cast("long").alias("hes_slots"),
        F.coalesce(F.col("mdm_slots"), F.lit(0)).cast("long").alias("mdm_slots"),
        (F.coalesce(F.col("mdm_slots"), F.lit(0)) / F.col("expected_slots")).cast("double").alias("mdm_share"),
    )
