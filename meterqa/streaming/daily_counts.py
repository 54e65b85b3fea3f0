"""Daily counts maintained from the feeds as streams, closing each day after a lateness allowance.

A reading of day d counts if it arrived before d + ``lateness_days``. Its
arrival time alone decides this, so the order in which rows, files or batches
are read does not matter.

Every micro-batch stores its distinct counted readings, keyed by the batch's
id, and the latest arrival it has seen of each feed. A day is counted from
these stored readings when every feed has passed its limit, and again if a
batch brings more of them later. Both tables are written anew when a batch is
replayed, so a restart counts nothing twice. Spark aggregates each day over all
tasks, however large one meter's part of it is.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterqa.functions.dates import as_date, day_bounds, day_keys, days_between, parse_day_key
from meterqa.operators.filters import success_condition
from meterqa.plans.validation import restrict_to_keys
from meterqa.rules import ValidationRules
from meterqa.streaming.clock import ArrivalClock
from meterqa.streaming.sinks import BATCH_COL, replace_partitions, write_batch_partials

LATENESS_DAYS = 2

SLOTS_SCHEMA = f"mtr_number string, feed string, slot timestamp_ntz, read_date date, {BATCH_COL} int"
COUNTS_SCHEMA = "mtr_number string, hes_cnt long, blp_cnt long, read_date date"


def _events(feed: str, rows: DataFrame, meter: str, slot: str, arrival: str, day, counts, lateness_days: int | None) -> DataFrame:
    """Every row of a feed with its arrival; ``read_date`` is null where the row does not count.

    Without ``lateness_days``, rows count however late they arrive.
    """
    in_time = F.lit(True) if lateness_days is None else F.col(arrival) < F.date_add(day, lateness_days).cast("timestamp_ntz")
    return rows.select(
        F.lit(feed).alias("feed"),
        F.col(arrival).alias("arrival"),
        F.when(counts & in_time & F.col(meter).isNotNull(), day).alias("read_date"),
        F.col(meter).alias("mtr_number"),
        F.col(slot).alias("slot"),
    )


def hes_events(
    hes: DataFrame, start: dt.date | str, end: dt.date | str, rules: ValidationRules, lateness_days: int | None = LATENESS_DAYS
) -> DataFrame:
    """HES rows as ``(feed, arrival, read_date, mtr_number, slot)``."""
    lo, hi = day_bounds(start, end)
    counts = success_condition(rules) & (F.col("meter_time") >= lo) & (F.col("meter_time") < hi)
    return _events("hes", hes, "meter_number", "meter_time", "received_at", F.to_date("meter_time"), counts, lateness_days)


def mdm_events(mdm: DataFrame, start: dt.date | str, end: dt.date | str, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """MDM rows as ``(feed, arrival, read_date, mtr_number, slot)``; the stored label gives the day."""
    counts = F.col("lp_date").isin(day_keys(start, end))
    return _events("mdm", mdm, "mtr_number", "lp_time", "load_ts", parse_day_key("lp_date"), counts, lateness_days)


def mdm_slot_events(mdm: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """MDM rows as above, by the day of the reading's own time, whatever its label and however late."""
    lo, hi = day_bounds(start, end)
    counts = (F.col("lp_time") >= lo) & (F.col("lp_time") < hi)
    return _events("mdm", mdm, "mtr_number", "lp_time", "load_ts", F.to_date("lp_time"), counts, None)


class ClosedDays:
    """Counts of closed days under the folder ``out``, kept up to date batch by batch."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        feeds: tuple[str, ...],
        active: DataFrame,
        start: dt.date | str,
        end: dt.date | str,
        lateness_days: int = LATENESS_DAYS,
    ):
        self.spark, self.out, self.active = spark, out, active
        self.clock = ArrivalClock(spark, os.path.join(out, "clock"), feeds)
        self.days, self.lateness = days_between(as_date(start), as_date(end)), dt.timedelta(lateness_days)

    def _closed(self, day: dt.date, clock: dict[str, dt.datetime | None]) -> bool:
        limit = dt.datetime.combine(day + self.lateness, dt.time())
        return all(at is not None and at >= limit for at in clock.values())

    def fold(self, events: DataFrame, batch_id: int) -> list[dt.date]:
        """Stores a batch; counts and returns the days it closes and the closed days it adds to."""
        slots = events.filter("read_date is not null").select("read_date", "mtr_number", "feed", "slot").distinct()
        write_batch_partials(slots, self._slots, batch_id)
        before, now = self.clock.advance(events, batch_id)

        mine = self.spark.read.schema(SLOTS_SCHEMA).parquet(self._slots).filter(F.col(BATCH_COL) == batch_id)
        touched = {row.read_date for row in mine.select("read_date").distinct().collect()}
        return self._count([d for d in self.days if self._closed(d, now) and (d in touched or not self._closed(d, before))])

    def finish(self) -> list[dt.date]:
        """Counts the days that are still open when the stream ends."""
        clock = self.clock.read()
        return self._count([d for d in self.days if not self._closed(d, clock)])

    @property
    def _slots(self) -> str:
        return os.path.join(self.out, "slots")

    def _count(self, days: list[dt.date]) -> list[dt.date]:
        """Replaces the counts of ``days``; a count is null where its feed has no row."""
        slots = self.spark.read.schema(SLOTS_SCHEMA).parquet(self._slots).filter(F.col("read_date").isin(days))
        hes, mdm = (F.col("feed") == feed for feed in ("hes", "mdm"))
        counted = slots.select("read_date", "mtr_number", "feed", "slot").distinct().groupBy("read_date", "mtr_number").agg(
            F.when(F.count_if(hes) > 0, F.count(F.when(hes, F.col("slot")))).alias("hes_cnt"),
            F.when(F.count_if(mdm) > 0, F.count(F.when(mdm, F.col("slot")))).alias("blp_cnt"),
        )
        replace_partitions(restrict_to_keys(counted, self.active), os.path.join(self.out, "counts"))
        return days


def read_closed_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(read_date, mtr_number, hes_cnt, blp_cnt)`` of every counted day."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(os.path.join(out, "counts")).select("read_date", "mtr_number", "hes_cnt", "blp_cnt")
