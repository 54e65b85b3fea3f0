"""Backfills that store the three validation outputs and report their row counts.

A run computes first and writes after: both counts and the exceptions are
checkpointed to the session's shared checkpoint folder (``checkpoint()``
cuts their lineage, so a lost executor re-reads the checkpoint instead of the
feeds), and only then are the stored days replaced, exceptions last. A
failure while computing therefore leaves stored outputs as they were, and a
rerun of the same range converges to the same state.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterqa import schemas
from meterqa.functions.dates import date_spine, day_bounds, day_key, days_between
from meterqa.operators.counts import run_summary
from meterqa.operators.filters import active_keys, filter_day_keys
from meterqa.operators.sinks import day_table_names, read_days, replace_days, route_by_day
from meterqa.plans import validation as v
from meterqa.rules import ValidationRules
from meterqa.sources.tables import MeterTables

HES_TABLE_PATTERN = "day{n}_hes_blp"
MDM_TABLE_PATTERN = "day{n}_mdm_blp"
EXCEPTION_TABLE_PATTERN = "blp_day{n}"


@dataclass(frozen=True)
class OutputStore:
    """Locations of the three day-partitioned outputs under one root."""

    root: str

    @property
    def hes_counts(self) -> str:
        return os.path.join(self.root, "hes_counts")

    @property
    def mdm_counts(self) -> str:
        return os.path.join(self.root, "mdm_counts")

    @property
    def exceptions(self) -> str:
        return os.path.join(self.root, "exceptions")

    def read(self, spark: SparkSession, days=None) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            read_days(spark, self.hes_counts, schemas.HES_COUNTS, days),
            read_days(spark, self.mdm_counts, schemas.MDM_COUNTS, days),
            read_days(spark, self.exceptions, schemas.EXCEPTIONS, days),
        )


def on_days(ts_col: str, days: list[dt.date]) -> Column:
    """Whether a time lies on one of ``days``: a time range for each run of them, by which a scan can skip data."""
    found, first = F.lit(False), None
    for day in sorted(days):
        first = first or day
        if day + dt.timedelta(days=1) not in days:
            lo, hi = day_bounds(first, day)
            found, first = found | ((F.col(ts_col) >= lo) & (F.col(ts_col) < hi)), None
    return found


def compute_outputs(
    tables: MeterTables,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    days: list[dt.date] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checkpointed HES counts, MDM counts and exceptions of the range.

    Each feed is scanned once for the whole range. With ``days`` only those
    days are read (every output is day-local, so other days cannot affect
    them).
    """
    active = active_keys(tables.meter_master, rules)
    readings, stored = tables.hes_readings, tables.mdm_readings
    if days is not None:
        readings = readings.filter(on_days("meter_time", days))
        stored = filter_day_keys(stored, "lp_date", map(day_key, days))
    hes = v.hes_daily_counts(readings, active, start, end, rules)
    mdm = v.mdm_daily_counts(stored, active, start, end)
    hes = hes.checkpoint(eager=True)
    mdm = mdm.checkpoint(eager=True)
    exc = v.incomplete_meters(hes, mdm, rules).checkpoint(eager=True)
    return hes, mdm, exc


def store_days(
    spark: SparkSession, store: OutputStore, days: list[dt.date], hes: DataFrame, mdm: DataFrame, exc: DataFrame
) -> DataFrame:
    """Replace the given days of all three outputs, exceptions last; returns their run summary.

    The summary is computed once from the materialized outputs (at most one
    row per day reaches the driver); it tells which days end empty and is
    what the store holds for those days afterwards.
    """
    summary = run_summary(spark, days[0], days[-1], hes, mdm, exc).filter(F.col("read_date").isin(days))
    rows = summary.collect()
    for df, target, col in (
        (hes, store.hes_counts, "hes_rows"),
        (mdm, store.mdm_counts, "mdm_rows"),
        (exc, store.exceptions, "exception_rows"),
    ):
        replace_days(df, target, days, present=[r.read_date for r in rows if r[col] > 0])
    return spark.createDataFrame(rows, schemas.RUN_SUMMARY)


def stored_summary(spark: SparkSession, store: OutputStore, days: list[dt.date]) -> DataFrame:
    """Run summary of the given days as stored now; days absent count 0."""
    hes, mdm, exc = store.read(spark, days)
    summary = run_summary(spark, days[0], days[-1], hes, mdm, exc)
    return summary.filter(F.col("read_date").isin(days))


def validate_range(
    spark: SparkSession,
    tables: MeterTables,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    store: OutputStore,
) -> DataFrame:
    """Backfill ``[start, end]``: compute, replace every day of the range, return its summary.

    Days outside the range are untouched; a day whose new result is empty
    ends empty. ``start`` after ``end`` raises before anything is read or
    written.
    """
    days = days_between(start, end)
    hes, mdm, exc = compute_outputs(tables, start, end, rules)
    return store_days(spark, store, days, hes, mdm, exc)


def validate_day(
    spark: SparkSession, tables: MeterTables, day: dt.date | str, rules: ValidationRules, store: OutputStore
) -> DataFrame:
    """Recompute and replace one day of the three outputs; returns its summary row."""
    return validate_range(spark, tables, day, day, rules, store)


def restart_range(
    spark: SparkSession,
    tables: MeterTables,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    store: OutputStore,
) -> DataFrame:
    """Finish a range backfill that stopped partway.

    A stopped run may have stored some days whole and one in part. Because a
    backfill replaces every requested day with exactly its new rows, running
    the range again discards the partial day, cannot store a row twice and
    leaves days outside the range alone.
    """
    return validate_range(spark, tables, start, end, rules, store)


def touched_days(
    tables: MeterTables, start: dt.date | str, end: dt.date | str, since: dt.datetime
) -> list[dt.date]:
    """Days of the range that received HES or MDM rows at or after ``since``.

    Only distinct day values reach the driver, at most one per day of the range.
    """
    days = days_between(start, end)
    lo = F.lit(days[0]).cast("timestamp_ntz")
    hi = F.lit(days[-1] + dt.timedelta(days=1)).cast("timestamp_ntz")
    cut = F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    hes_days = (
        tables.hes_readings.filter((F.col("received_at") >= cut) & (F.col("meter_time") >= lo) & (F.col("meter_time") < hi))
        .select(F.to_date("meter_time").alias("read_date"))
    )
    labels = {day_key(d): d for d in days}
    mdm_days = tables.mdm_readings.filter(
        (F.col("load_ts") >= cut) & F.col("lp_date").isin(list(labels))
    ).select(F.to_date(F.col("lp_date"), "yyyyMMdd").alias("read_date"))
    found = hes_days.union(mdm_days).distinct().collect()
    return sorted(r[0] for r in found)


def revalidate_since(
    spark: SparkSession,
    tables: MeterTables,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    store: OutputStore,
    since: dt.datetime,
) -> DataFrame:
    """Replace only the days of the range touched by arrivals at or after ``since``.

    Returns the summary of the touched days (no rows if none was touched).
    """
    days = touched_days(tables, start, end, since)
    if not days:
        return spark.createDataFrame([], schemas.RUN_SUMMARY)
    hes, mdm, exc = compute_outputs(tables, days[0], days[-1], rules, days=days)
    return store_days(spark, store, days, hes, mdm, exc)


def validate_range_day_tables(
    spark: SparkSession,
    tables: MeterTables,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    root: str,
    staging: str,
) -> DataFrame:
    """Backfill into per-day tables ``day{n}_hes_blp``, ``day{n}_mdm_blp`` and ``blp_day{n}``.

    A range in which two days share a day of month is rejected before
    anything is computed. The outputs are first laid out by day in the new
    folder ``staging``. Returns ``(table_name, read_date, rows)`` per table.
    """
    days = days_between(start, end)
    for pattern in (HES_TABLE_PATTERN, MDM_TABLE_PATTERN, EXCEPTION_TABLE_PATTERN):
        day_table_names(days, pattern)
    hes, mdm, exc = compute_outputs(tables, start, end, rules)
    written = []
    for df, pattern in ((hes, HES_TABLE_PATTERN), (mdm, MDM_TABLE_PATTERN), (exc, EXCEPTION_TABLE_PATTERN)):
        route_by_day(df, days, pattern, root, os.path.join(staging, pattern.replace("{n}", "")))
        per_day = df.groupBy("read_date").agg(F.count(F.lit(1)).alias("rows"))
        fmt = pattern.replace("{n}", "%d")
        written.append(
            date_spine(spark, days[0], days[-1])
            .join(per_day, "read_date", "left")
            .select(
                F.format_string(fmt, F.dayofmonth("read_date")).alias("table_name"),
                "read_date",
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            )
        )
    return written[0].unionByName(written[1]).unionByName(written[2])


def split_feed(tagged: DataFrame, quarantine: str, clean: str, key: str) -> DataFrame:
    """Write failing rows with their reason to ``quarantine`` and ``ok`` rows to ``clean``.

    Each write scans the feed once (a columnar re-read is cheaper than
    staging a full copy); the report is computed from what was written.
    """
    staged = tagged
    staged.filter(F.col("reason") != F.lit("ok")).write.mode("overwrite").parquet(quarantine)
    staged.filter(F.col("reason") == F.lit("ok")).drop("reason").write.mode("overwrite").parquet(clean)
    spark = tagged.sparkSession
    written = spark.read.parquet(quarantine).unionByName(
        spark.read.parquet(clean).withColumn("reason", F.lit("ok"))
    )
    return written.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("meters")
    )


@dataclass(frozen=True)
class JdbcTables:
    """Names of the source and target tables in a relational database."""

    meter_master: str = "cdb.meter_master"
    hes_readings: str = "fep.fep_csv_lp"
    mdm_readings: str = "mdms.mdm_loadprofile_data"
    hes_counts: str = "bfd.hes_counts"
    mdm_counts: str = "bfd.mdm_counts"
    exceptions: str = "bfd.exceptions"


def validate_range_jdbc(
    spark: SparkSession,
    conn,
    names: JdbcTables,
    start: dt.date | str,
    end: dt.date | str,
    rules: ValidationRules,
    hes_partitions: int = 200,
) -> DataFrame:
    """Run the range backfill against a database: read there, write the outputs back.

    HES is read in half-open time slices and MDM one day label per partition
    (each source row in the range exactly once); target tables keep their
    definitions. Returns the run summary of what was computed and written.
    """
    from meterqa.sources import jdbc

    days = days_between(start, end)
    tables = MeterTables(
        meter_master=jdbc.scan_jdbc_table(spark, conn, names.meter_master),
        hes_readings=jdbc.scan_jdbc_time_range(spark, conn, names.hes_readings, "meter_time", start, end, hes_partitions),
        mdm_readings=jdbc.scan_jdbc_day_keys(spark, conn, names.mdm_readings, "lp_date", days),
    )
    hes, mdm, exc = compute_outputs(tables, start, end, rules)
    jdbc.replace_days_jdbc(hes, conn, names.hes_counts, days)
    jdbc.replace_days_jdbc(mdm, conn, names.mdm_counts, days)
    jdbc.replace_days_jdbc(exc, conn, names.exceptions, days)
    return run_summary(spark, days[0], days[-1], hes, mdm, exc)
