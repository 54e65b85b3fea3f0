"""Streaming jobs over the tables folder: each runs its stream to the end of the data and returns what it stored.

Every run gets a fresh output and checkpoint folder under the session's
shared checkpoint folder. Rerunning a stream with the same checkpoint
resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterqa import schemas
from meterqa.jobs import standard as std
from meterqa.jobs.validation import ACTIVE_KEYS_SQL, IN_RANGE_SQL, SUCCESS_SQL
from meterqa.streaming import alerts
from meterqa.streaming import jobs as sj
from meterqa.streaming.sources import table_stream

STREAM_HES_DAILY_COUNTS_SQL = f"""
SELECT CAST(meter_time AS DATE) AS read_date, meter_number AS mtr_number,
       CAST(COUNT(DISTINCT meter_time) AS BIGINT) AS hes_cnt
FROM hes_readings
WHERE {SUCCESS_SQL} AND {IN_RANGE_SQL}
  AND meter_number IN ({ACTIVE_KEYS_SQL})
  AND received_at < CAST(CAST(meter_time AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)
GROUP BY 1, 2
"""

STREAM_MDM_DAILY_COUNTS_SQL = f"""
SELECT strptime(lp_date, '%Y%m%d')::DATE AS read_date, mtr_number,
       CAST(COUNT(DISTINCT lp_time) AS BIGINT) AS blp_cnt
FROM mdm_readings
WHERE lp_date IN (
    SELECT strftime(d, '%Y%m%d')
    FROM range(DATE '{std.START}', DATE '{std.END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
  AND mtr_number IN ({ACTIVE_KEYS_SQL})
  AND load_ts < CAST(strptime(lp_date, '%Y%m%d')::DATE + INTERVAL 2 DAY AS TIMESTAMP)
GROUP BY 1, 2
"""

STREAM_INCOMPLETE_METERS_SQL = f"""
WITH h AS ({STREAM_HES_DAILY_COUNTS_SQL}), m AS ({STREAM_MDM_DAILY_COUNTS_SQL})
SELECT h.read_date, h.mtr_number,
       CAST(ROW_NUMBER() OVER (PARTITION BY h.read_date ORDER BY h.mtr_number) AS BIGINT) AS rn
FROM h JOIN m ON h.read_date = m.read_date AND h.mtr_number = m.mtr_number
WHERE m.blp_cnt < 48 OR m.blp_cnt BETWEEN 49 AND 95
"""

STREAM_DEDUP_HES_READINGS_SQL = """
SELECT meter_number, meter_time, status, status_message, MIN(received_at) AS first_received_at,
       COUNT(*)::BIGINT AS deliveries
FROM hes_readings WHERE meter_time IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

STREAM_LATE_READING_ALERTS_SQL = """
SELECT meter_number, meter_time, received_at, source_file FROM hes_readings
WHERE meter_time IS NOT NULL AND received_at > meter_time + INTERVAL 24 HOUR
"""

STREAM_UNSTORED_READINGS_SQL = f"""
WITH pairs AS (
    SELECT meter_number AS mtr_number, meter_time, MIN(received_at) AS first_received_at
    FROM hes_readings
    WHERE {SUCCESS_SQL} AND {IN_RANGE_SQL} AND meter_number IN ({ACTIVE_KEYS_SQL})
    GROUP BY 1, 2)
SELECT p.* FROM pairs p
WHERE NOT EXISTS (
    SELECT 1 FROM mdm_readings m
    WHERE m.mtr_number = p.mtr_number AND m.lp_time = p.meter_time AND m.load_ts <= p.first_received_at + INTERVAL 6 HOUR)
"""

STREAM_SILENT_METERS_SQL = f"""
WITH slots AS (
    SELECT DISTINCT meter_number AS mtr_number, meter_time FROM hes_readings
    WHERE {SUCCESS_SQL} AND {IN_RANGE_SQL} AND meter_number IN ({ACTIVE_KEYS_SQL})
      AND received_at < CAST(CAST(meter_time AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)),
following AS (
    SELECT mtr_number, meter_time AS silent_since,
           LEAD(meter_time, 1, TIMESTAMP '{std.END}' + INTERVAL 1 DAY) OVER (PARTITION BY mtr_number ORDER BY meter_time) AS next_time
    FROM slots)
SELECT mtr_number, silent_since FROM following WHERE next_time > silent_since + INTERVAL 24 HOUR
"""


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = std.new_run_dir(spark, label)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_hes_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily HES counts from the HES feed as a stream, each day closed after two days."""
    out, ck = _dirs(spark, "stream-hes")
    hes = table_stream(spark, tables_dir, "hes_readings", schemas.HES_READINGS)
    sj.stream_hes_daily_counts(hes, std.tables(spark, tables_dir).meter_master, std.START, std.END, std.RULES, out, ck)
    return sj.read_stream_counts(spark, out, "hes_cnt")


def stream_mdm_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily MDM counts from the MDM feed as a stream, each day closed after two days."""
    out, ck = _dirs(spark, "stream-mdm")
    mdm = table_stream(spark, tables_dir, "mdm_readings", schemas.MDM_READINGS)
    sj.stream_mdm_daily_counts(mdm, std.tables(spark, tables_dir).meter_master, std.START, std.END, std.RULES, out, ck)
    return sj.read_stream_counts(spark, out, "blp_cnt")


def stream_incomplete_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's exceptions from both feeds as streams, once both have closed the day."""
    out, ck = _dirs(spark, "stream-exceptions")
    hes = table_stream(spark, tables_dir, "hes_readings", schemas.HES_READINGS)
    mdm = table_stream(spark, tables_dir, "mdm_readings", schemas.MDM_READINGS)
    sj.stream_incomplete_meters(hes, mdm, std.tables(spark, tables_dir).meter_master, std.START, std.END, std.RULES, out, ck)
    return sj.read_stream_exceptions(spark, out)


def stream_dedup_hes_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored row per distinct HES reading and status, with first arrival and deliveries."""
    out, ck = _dirs(spark, "stream-dedup")
    hes = table_stream(spark, tables_dir, "hes_readings", schemas.HES_READINGS)
    sj.stream_dedup_hes_readings(hes, out, ck)
    return sj.read_dedup_readings(spark, out)


def stream_late_reading_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for HES rows arriving more than a day after their interval."""
    out, ck = _dirs(spark, "stream-alerts")
    hes = table_stream(spark, tables_dir, "hes_readings", schemas.HES_READINGS)
    sj.stream_late_reading_alerts(hes, out, ck)
    return spark.read.parquet(out).select("meter_number", "meter_time", "received_at", "source_file")


def stream_upsert_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored HES daily-count table merged with every micro-batch."""
    out, ck = _dirs(spark, "stream-upsert")
    hes = table_stream(spark, tables_dir, "hes_readings", schemas.HES_READINGS)
    sj.stream_upsert_daily_counts(hes, std.tables(spark, tables_dir).meter_master, std.START, std.END, std.RULES, out, ck)
    return sj.read_upserted_counts(spark, out)


def stream_unstored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful readings that MDM lacks six hours after they arrived, from both feeds as streams."""
    out, ck = _dirs(spark, "stream-unstored")
    hes = table_stream(spark, tables_dir, "hes_readings", schemas.HES_READINGS)
    mdm = table_stream(spark, tables_dir, "mdm_readings", schemas.MDM_READINGS)
    alerts.stream_unstored_readings(hes, mdm, std.tables(spark, tables_dir).meter_master, std.START, std.END, std.RULES, out, ck)
    return alerts.read_unstored_readings(spark, out, ended=True)


def stream_silent_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active meters that fall silent for more than a day, from the HES feed as a stream."""
    out, ck = _dirs(spark, "stream-silent")
    hes = table_stream(spark, tables_dir, "hes_readings", schemas.HES_READINGS)
    alerts.stream_silent_meters(hes, std.tables(spark, tables_dir).meter_master, std.START, std.END, std.RULES, out, ck)
    return alerts.read_silent_meters(spark, out, ended=True)
