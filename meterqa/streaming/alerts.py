"""Alerts about readings that fail to come, kept right while feeds stream in.

Every micro-batch stores what it adds to each day, keyed by its id, and the
alerts of the days that it touches are found anew from all that is stored. So
files may come in any order, either feed may be ahead, and a replayed batch
changes nothing. An alert is raised once the feeds have arrived past the time
until which a row could still prevent it; rows read later correct it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterqa.functions.dates import as_date
from meterqa.operators.filters import active_keys
from meterqa.operators.sinks import replace_days
from meterqa.plans.validation import restrict_to_keys
from meterqa.rules import ValidationRules
from meterqa.streaming import daily_counts as dc
from meterqa.streaming.clock import ArrivalClock
from meterqa.streaming.sinks import BATCH_COL, run_available, write_batch_partials

STORAGE_HOURS = 6
SILENCE_HOURS = 24
DAY = dt.timedelta(days=1)

FACTS = {
    "unstored": "mtr_number string, slot timestamp_ntz, first_received_at timestamp_ntz, stored_at timestamp_ntz",
    "silent": "mtr_number string, first_slot timestamp_ntz, last_slot timestamp_ntz",
}
ALERTS = {
    "unstored": "mtr_number string, meter_time timestamp_ntz, first_received_at timestamp_ntz, due timestamp_ntz",
    "silent": "mtr_number string, silent_since timestamp_ntz, due timestamp_ntz",
}


def _follow(
    kind: str,
    events: DataFrame,
    feeds: tuple[str, ...],
    reduce: Callable[[DataFrame], DataFrame],
    find: Callable[[DataFrame], DataFrame],
    out: str,
    checkpoint: str,
    days_after: int = 0,
) -> None:
    """Runs ``events`` to their end, keeping the alerts that ``find`` gets from the facts that ``reduce`` gets from batches.

    The alerts of a day depend on its own facts and those of ``days_after`` days after it.
    """
    facts, clock = os.path.join(out, "facts"), ArrivalClock(events.sparkSession, os.path.join(out, "clock"), feeds)

    def fold(batch: DataFrame, batch_id: int) -> None:
        write_batch_partials(reduce(batch.filter("read_date is not null")), facts, batch_id)
        stored = batch.sparkSession.read.schema(f"{FACTS[kind]}, read_date date, {BATCH_COL} int").parquet(facts)
        touched = {row.read_date for row in stored.filter(F.col(BATCH_COL) == batch_id).select("read_date").distinct().collect()}
        days = {day - i * DAY for day in touched for i in range(days_after + 1)}
        read = {day + i * DAY for day in days for i in range(days_after + 1)}
        found = find(stored.filter(F.col("read_date").isin(sorted(read)))).filter(F.col("read_date").isin(sorted(days)))
        replace_days(found, os.path.join(out, "alerts"), days)
        clock.advance(batch, batch_id)

    run_available(events.writeStream.foreachBatch(fold), checkpoint)


def read_alerts(spark: SparkSession, kind: str, out: str, feeds: tuple[str, ...], ended: bool) -> DataFrame:
    """The alerts raised so far; with ``ended``, nothing more will come, and all are raised."""
    stored = spark.read.schema(f"{ALERTS[kind]}, read_date date").parquet(os.path.join(out, "alerts"))
    if not ended:
        arrived = ArrivalClock(spark, os.path.join(out, "clock"), feeds).read().values()
        stored = stored.filter(F.col("due") < F.lit(min(arrived)).cast("timestamp_ntz") if all(arrived) else F.lit(False))
    return stored.drop("due", "read_date")


def stream_unstored_readings(
    hes_stream: DataFrame, mdm_stream: DataFrame, registry: DataFrame, start: dt.date | str, end: dt.date | str, rules: ValidationRules, out: str, checkpoint: str
) -> None:
    """Keep an alert for every successful reading of an active meter that MDM lacks ``STORAGE_HOURS`` after it first arrived.

    MDM may file the reading under any day. Facts are one row for each meter
    and time of a batch, so no meter's readings meet in one task.
    """
    keys = ["read_date", "mtr_number", "slot"]
    events = dc.hes_events(hes_stream, start, end, rules, None).unionByName(dc.mdm_slot_events(mdm_stream, start, end))

    def arrival(feed: str) -> Column:
        return F.min(F.when(F.col("feed") == feed, F.col("arrival")))

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(arrival("hes").alias("first_received_at"), arrival("mdm").alias("stored_at"))

    def find(facts: DataFrame) -> DataFrame:
        merged = facts.groupBy(*keys).agg(F.min("first_received_at").alias("first_received_at"), F.min("stored_at").alias("stored_at"))
        due = F.col("first_received_at") + F.expr(f"INTERVAL {STORAGE_HOURS} HOURS")
        lacking = merged.withColumn("due", due).filter("first_received_at is not null and (stored_at is null or stored_at > due)")
        return restrict_to_keys(lacking, active_keys(registry, rules)).select("mtr_number", F.col("slot").alias("meter_time"), "first_received_at", "due", "read_date")

    _follow("unstored", events, ("hes", "mdm"), reduce, find, out, checkpoint)


def read_unstored_readings(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    """The alerts of :func:`stream_unstored_readings`: those raised so far, or all once the streams have ended."""
    return read_alerts(spark, "unstored", out, ("hes", "mdm"), ended)


def stream_silent_meters(
    hes_stream: DataFrame, registry: DataFrame, start: dt.date | str, end: dt.date | str, rules: ValidationRules, out: str, checkpoint: str
) -> None:
    """Keep an alert for every reading of an active meter after which none follows for over ``SILENCE_HOURS``.

    Only readings that arrive in time for the daily counts matter. A silence
    of over a day starts with the last reading of a day and can only be ended
    by the first one of the next day, so two times for each meter and day
    decide it, however many readings there are.
    """
    keys, stop = ["read_date", "mtr_number"], as_date(end) + DAY
    silence = F.expr(f"INTERVAL {SILENCE_HOURS} HOURS")

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"))

    def find(facts: DataFrame) -> DataFrame:
        days = facts.groupBy(*keys).agg(F.min("first_slot").alias("first_slot"), F.max("last_slot").alias("last_slot"))
        following = days.select(F.date_sub("read_date", 1).alias("read_date"), "mtr_number", F.col("first_slot").alias("next_slot"))
        until = F.col("last_slot") + silence
        silent = days.join(following, keys, "left").filter((until < F.lit(stop).cast("timestamp_ntz")) & (F.col("next_slot").isNull() | (F.col("next_slot") > until)))
        # The last time at which a reading of the day after would still count.
        due = F.date_add("read_date", 1 + dc.LATENESS_DAYS).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")
        return restrict_to_keys(silent, active_keys(registry, rules)).select("mtr_number", F.col("last_slot").alias("silent_since"), due.alias("due"), "read_date")

    _follow("silent", dc.hes_events(hes_stream, start, end, rules), ("hes",), reduce, find, out, checkpoint, days_after=1)


def read_silent_meters(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    """The alerts of :func:`stream_silent_meters`: those raised so far, or all once the stream has ended."""
    return read_alerts(spark, "silent", out, ("hes",), ended)
