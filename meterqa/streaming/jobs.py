"""Streaming jobs over the feeds: daily counts, exceptions, de-duplication, alerts and upserts."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterqa import schemas
from meterqa.operators.counts import number_rows_per_day
from meterqa.operators.filters import active_keys, filter_successful, filter_time_range, incomplete_condition
from meterqa.operators.sinks import read_days, replace_days
from meterqa.plans.validation import restrict_to_keys
from meterqa.rules import ValidationRules
from meterqa.streaming import daily_counts as dc
from meterqa.streaming.sinks import BATCH_COL, append_to_parquet, merge_batch_by_day, run_available, write_batch_partials

LATE_ALERT_HOURS = 24
UPSERT_SLOTS_SCHEMA = f"mtr_number string, meter_time timestamp_ntz, read_date date, {BATCH_COL} int"
DEDUP_KEYS = ("meter_number", "meter_time", "status", "status_message")


def _follow(events: DataFrame, days: dc.ClosedDays, checkpoint: str, emitted: Callable[[list[dt.date]], None] = lambda days: None) -> None:
    """Runs a stream of ``events`` to its end; ``emitted`` gets the days whenever some were counted."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        emitted(days.fold(batch, batch_id))

    run_available(events.writeStream.foreachBatch(fold), checkpoint)
    emitted(days.finish())


def stream_hes_daily_counts(
    hes_stream: DataFrame,
    registry: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    out: str,
    checkpoint: str,
) -> None:
    """Keep each closed day's HES counts per active meter in ``out``."""
    days = dc.ClosedDays(hes_stream.sparkSession, out, ("hes",), active_keys(registry, rules), start, end)
    _follow(dc.hes_events(hes_stream, start, end, rules), days, checkpoint)


def stream_mdm_daily_counts(
    mdm_stream: DataFrame,
    registry: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    out: str,
    checkpoint: str,
) -> None:
    """Keep each closed day's MDM counts per active meter in ``out``."""
    days = dc.ClosedDays(mdm_stream.sparkSession, out, ("mdm",), active_keys(registry, rules), start, end)
    _follow(dc.mdm_events(mdm_stream, start, end), days, checkpoint)


def read_stream_counts(spark: SparkSession, out: str, column: str) -> DataFrame:
    """The counts a stream has stored: ``column`` is ``hes_cnt`` or ``blp_cnt``."""
    return dc.read_closed_counts(spark, out).filter(F.col(column).isNotNull()).select("read_date", "mtr_number", column)


def stream_incomplete_meters(
    hes_stream: DataFrame,
    mdm_stream: DataFrame,
    registry: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    out: str,
    checkpoint: str,
) -> None:
    """Store each day's exceptions once both feeds have closed it, and again if readings of it turn up later."""
    spark = hes_stream.sparkSession
    events = dc.hes_events(hes_stream, start, end, rules).unionByName(dc.mdm_events(mdm_stream, start, end))

    def list_exceptions(days: list[dt.date]) -> None:
        counts = dc.read_closed_counts(spark, out).filter(F.col("read_date").isin(days) & F.col("hes_cnt").isNotNull())
        listed = counts.filter(incomplete_condition(F.col("blp_cnt"), rules.complete_counts))
        if days:
            replace_days(number_rows_per_day(listed.select("read_date", "mtr_number")), os.path.join(out, "exceptions"), days)

    days = dc.ClosedDays(spark, out, ("hes", "mdm"), active_keys(registry, rules), start, end)
    _follow(events, days, checkpoint, list_exceptions)


def read_stream_exceptions(spark: SparkSession, out: str) -> DataFrame:
    """The exceptions a :func:`stream_incomplete_meters` run has stored."""
    return read_days(spark, os.path.join(out, "exceptions"), schemas.EXCEPTIONS)


def stream_late_reading_alerts(hes_stream: DataFrame, out: str, checkpoint: str, hours: int = LATE_ALERT_HOURS) -> None:
    """Append an alert for every row arriving more than ``hours`` after its interval."""
    late = hes_stream.filter(
        F.col("meter_time").isNotNull()
        & (F.col("received_at") > F.col("meter_time") + F.expr(f"INTERVAL {hours} HOURS"))
    ).select("meter_number", "meter_time", "received_at", "source_file")
    append_to_parquet(late, out, checkpoint)


def _dedup_consolidate(partials: DataFrame) -> DataFrame:
    return partials.groupBy("read_date", *DEDUP_KEYS).agg(
        F.min("first_received_at").alias("first_received_at"),
        F.sum("deliveries").cast("long").alias("deliveries"),
    )


def stream_dedup_hes_readings(hes_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep one stored row per distinct reading and status, with its first arrival and delivery count.

    Each micro-batch is reduced per reading, stored as a partial of its batch
    and folded into ``out/readings``, partitioned by the reading's day.
    """
    partials = os.path.join(out, "partials")
    target = os.path.join(out, "readings")

    def fold(batch: DataFrame, batch_id: int) -> None:
        reduced = (
            batch.filter(F.col("meter_time").isNotNull())
            .groupBy(*DEDUP_KEYS)
            .agg(F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("deliveries"))
            .withColumn("read_date", F.to_date("meter_time"))
        )
        merge_batch_by_day(reduced, batch_id, partials, target, _dedup_consolidate)

    run_available(hes_stream.writeStream.foreachBatch(fold), checkpoint)


def read_dedup_readings(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "readings")).select(*DEDUP_KEYS, "first_received_at", "deliveries")


def stream_upsert_daily_counts(
    hes_stream: DataFrame,
    registry: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    out: str,
    checkpoint: str,
) -> None:
    """Keep the counts in ``out`` equal to the HES daily counts of all rows seen so far.

    Each micro-batch stores its distinct counted readings, then new counts of
    the meter-days it touched; nothing stored before is rewritten. The latest
    count of a meter-day is the valid one, see :func:`read_upserted_counts`.
    """
    partials, keys = os.path.join(out, "slots"), ["read_date", "mtr_number"]
    active = active_keys(registry, rules)

    def fold(batch: DataFrame, batch_id: int) -> None:
        counted = filter_successful(filter_time_range(batch, "meter_time", start, end), rules).select(
            F.to_date("meter_time").alias("read_date"), F.col("meter_number").alias("mtr_number"), "meter_time"
        )
        write_batch_partials(counted.filter(F.col("mtr_number").isNotNull()).distinct(), partials, batch_id)
        slots = batch.sparkSession.read.schema(UPSERT_SLOTS_SCHEMA).parquet(partials)
        touched = restrict_to_keys(slots.filter(F.col(BATCH_COL) == batch_id).select(*keys).distinct(), active)
        days = [row.read_date for row in touched.select("read_date").distinct().collect()]
        counts = slots.filter(F.col("read_date").isin(days)).groupBy(*keys).agg(F.count_distinct("meter_time").alias("hes_cnt"))
        counts.join(touched, keys).write.mode("overwrite").parquet(os.path.join(out, "counts", f"{BATCH_COL}={batch_id}"))

    run_available(hes_stream.writeStream.foreachBatch(fold), checkpoint)


def read_upserted_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest stored count of every meter-day."""
    versions = spark.read.schema(f"read_date date, mtr_number string, hes_cnt long, {BATCH_COL} int").parquet(os.path.join(out, "counts"))
    return versions.groupBy("read_date", "mtr_number").agg(F.max_by("hes_cnt", BATCH_COL).alias("hes_cnt"))
