"""Jobs that store validation outputs and return what they stored.

Outputs go to a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``), so every run starts from an empty store unless a
caller passes one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from meterqa.jobs import standard as std
from meterqa.jobs.audits import HES_FEED_QUALITY_REPORT_SQL, MDM_FEED_QUALITY_REPORT_SQL, hes_quality_tagged, mdm_quality_tagged
from meterqa.jobs.validation import HES_DAILY_COUNTS_SQL, INCOMPLETE_METERS_SQL, MDM_DAILY_COUNTS_SQL, RUN_SUMMARY_SQL
from meterqa.plans import backfill as b

ONE_DAY = dt.date(2024, 2, 29)
DAY_TABLES_START = dt.date(2024, 2, 13)
DAY_TABLES_END = dt.date(2024, 3, 11)
LATE_CUTOFF = dt.datetime(2024, 3, 5, 0, 0)

VALIDATE_RANGE_SQL = RUN_SUMMARY_SQL

VALIDATE_DAY_SQL = f"SELECT * FROM ({RUN_SUMMARY_SQL}) s WHERE read_date = DATE '{ONE_DAY}'"

_DAY_TABLES_RANGE = f"""SELECT CAST(d AS DATE) AS read_date
FROM range(DATE '{DAY_TABLES_START}', DATE '{DAY_TABLES_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)"""

VALIDATE_RANGE_DAY_TABLES_SQL = f"""
WITH d AS ({_DAY_TABLES_RANGE}),
h AS (SELECT read_date, COUNT(*) AS n FROM ({HES_DAILY_COUNTS_SQL}) x GROUP BY 1),
m AS (SELECT read_date, COUNT(*) AS n FROM ({MDM_DAILY_COUNTS_SQL}) x GROUP BY 1),
e AS (SELECT read_date, COUNT(*) AS n FROM ({INCOMPLETE_METERS_SQL}) x GROUP BY 1)
SELECT 'day' || day(d.read_date) || '_hes_blp' AS table_name, d.read_date, COALESCE(h.n, 0)::BIGINT AS rows
FROM d LEFT JOIN h USING (read_date)
UNION ALL
SELECT 'day' || day(d.read_date) || '_mdm_blp', d.read_date, COALESCE(m.n, 0)::BIGINT FROM d LEFT JOIN m USING (read_date)
UNION ALL
SELECT 'blp_day' || day(d.read_date), d.read_date, COALESCE(e.n, 0)::BIGINT FROM d LEFT JOIN e USING (read_date)
"""

HES_FEED_QUALITY_SQL = HES_FEED_QUALITY_REPORT_SQL
MDM_FEED_QUALITY_SQL = MDM_FEED_QUALITY_REPORT_SQL


def store_for(spark: SparkSession, label: str) -> b.OutputStore:
    return b.OutputStore(std.new_run_dir(spark, label))


def validate_day(spark: SparkSession, tables_dir: str, store: b.OutputStore | None = None) -> DataFrame:
    """Recompute and replace 2024-02-29 in the stored outputs; its row counts."""
    store = store or store_for(spark, "validate-day")
    return b.validate_day(spark, std.tables(spark, tables_dir), ONE_DAY, std.RULES, store)


def validate_range(spark: SparkSession, tables_dir: str, store: b.OutputStore | None = None) -> DataFrame:
    """Backfill the standard range into day-partitioned outputs; the run summary."""
    store = store or store_for(spark, "validate-range")
    return b.validate_range(spark, std.tables(spark, tables_dir), std.START, std.END, std.RULES, store)


def validate_range_day_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Backfill 2024-02-13 to 2024-03-11 into per-day tables; one row per table written."""
    root = root or std.new_run_dir(spark, "day-tables")
    return b.validate_range_day_tables(
        spark, std.tables(spark, tables_dir), DAY_TABLES_START, DAY_TABLES_END, std.RULES, root, std.new_run_dir(spark, "day-tables-staging")
    )


def hes_feed_quality_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine failing HES rows, keep clean ones; rows and meters per reason."""
    root = root or std.new_run_dir(spark, "hes-quality")
    return b.split_feed(
        hes_quality_tagged(spark, tables_dir),
        os.path.join(root, "quarantine"),
        os.path.join(root, "clean"),
        "meter_number",
    )


def mdm_feed_quality_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine failing MDM rows, keep clean ones; rows and meters per reason."""
    root = root or std.new_run_dir(spark, "mdm-quality")
    return b.split_feed(
        mdm_quality_tagged(spark, tables_dir),
        os.path.join(root, "quarantine"),
        os.path.join(root, "clean"),
        "mtr_number",
    )
