"""Jobs for the daily validation outputs over the standard range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterqa.jobs import standard as std
from meterqa.operators.filters import active_keys
from meterqa.operators.filters import active_meters as active_meters_plan
from meterqa.plans import validation as v

# Reference SQL over the raw tables (DuckDB dialect) for each job's result.
ACTIVE_KEYS_SQL = f"""
SELECT DISTINCT mtr_number FROM meter_master
WHERE mtr_number IS NOT NULL AND record_status = 1
  AND mtr_installed_date IS NOT NULL
  AND mtr_entry_type = '{std.SMART_ENTRY_TYPE}'
"""

IN_RANGE_SQL = f"""meter_time >= TIMESTAMP '{std.START} 00:00:00'
  AND meter_time < TIMESTAMP '{std.END}' + INTERVAL 1 DAY"""

SUCCESS_SQL = "status = 'Success' AND status_message = 'Successfully Completed'"

COUNTED_HES_ROWS_SQL = f"""
SELECT CAST(meter_time AS DATE) AS read_date, meter_number AS mtr_number, meter_time, received_at, block_kwh
FROM hes_readings
WHERE {SUCCESS_SQL} AND {IN_RANGE_SQL}
  AND meter_number IN ({ACTIVE_KEYS_SQL})
"""

COUNTED_MDM_ROWS_SQL = f"""
SELECT strptime(lp_date, '%Y%m%d')::DATE AS read_date, mtr_number, lp_time
FROM mdm_readings
WHERE lp_date IN (
    SELECT strftime(d, '%Y%m%d')
    FROM range(DATE '{std.START}', DATE '{std.END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
  AND mtr_number IN ({ACTIVE_KEYS_SQL})
"""

HES_DAILY_COUNTS_SQL = f"""
SELECT CAST(meter_time AS DATE) AS read_date, meter_number AS mtr_number,
       CAST(COUNT(DISTINCT meter_time) AS BIGINT) AS hes_cnt
FROM hes_readings
WHERE status = 'Success' AND status_message = 'Successfully Completed'
  AND meter_time >= TIMESTAMP '{std.START} 00:00:00'
  AND meter_time < TIMESTAMP '{std.END}' + INTERVAL 1 DAY
  AND meter_number IN ({ACTIVE_KEYS_SQL})
GROUP BY 1, 2
"""

MDM_DAILY_COUNTS_SQL = f"""
SELECT strptime(lp_date, '%Y%m%d')::DATE AS read_date, mtr_number,
       CAST(COUNT(DISTINCT lp_time) AS BIGINT) AS blp_cnt
FROM mdm_readings
WHERE lp_date IN (
    SELECT strftime(d, '%Y%m%d')
    FROM range(DATE '{std.START}', DATE '{std.END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
  AND mtr_number IN ({ACTIVE_KEYS_SQL})
GROUP BY 1, 2
"""

MDM_DAILY_COUNTS_NULL_SLOT_SQL = f"""
SELECT strptime(lp_date, '%Y%m%d')::DATE AS read_date, mtr_number,
       CAST(COUNT(DISTINCT lp_time) + MAX(CASE WHEN lp_time IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS blp_cnt
FROM mdm_readings
WHERE lp_date IN (
    SELECT strftime(d, '%Y%m%d')
    FROM range(DATE '{std.START}', DATE '{std.END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
  AND mtr_number IN ({ACTIVE_KEYS_SQL})
GROUP BY 1, 2
"""

INCOMPLETE_METERS_SQL = f"""
WITH h AS ({HES_DAILY_COUNTS_SQL}), m AS ({MDM_DAILY_COUNTS_SQL})
SELECT h.read_date, h.mtr_number,
       CAST(ROW_NUMBER() OVER (PARTITION BY h.read_date ORDER BY h.mtr_number) AS BIGINT) AS rn
FROM h JOIN m ON h.read_date = m.read_date AND h.mtr_number = m.mtr_number
WHERE m.blp_cnt < 48 OR m.blp_cnt BETWEEN 49 AND 95
"""

INCOMPLETE_METERS_NULL_SLOT_SQL = f"""
WITH h AS ({HES_DAILY_COUNTS_SQL}), m AS ({MDM_DAILY_COUNTS_NULL_SLOT_SQL})
SELECT h.read_date, h.mtr_number,
       CAST(ROW_NUMBER() OVER (PARTITION BY h.read_date ORDER BY h.mtr_number) AS BIGINT) AS rn
FROM h JOIN m ON h.read_date = m.read_date AND h.mtr_number = m.mtr_number
WHERE m.blp_cnt < 48 OR m.blp_cnt BETWEEN 49 AND 95
"""

INCOMPLETE_MDM_COUNTS_SQL = f"""
SELECT * FROM ({MDM_DAILY_COUNTS_SQL}) m
WHERE m.blp_cnt < 48 OR m.blp_cnt BETWEEN 49 AND 95
"""

ONE_DAY = "2024-02-29"

INCOMPLETE_METERS_ONE_DAY_SQL = f"""
SELECT mtr_number, rn FROM ({INCOMPLETE_METERS_SQL}) x WHERE read_date = DATE '{ONE_DAY}'
"""

RUN_SUMMARY_SQL = f"""
WITH d AS (SELECT CAST(d AS DATE) AS read_date
           FROM range(DATE '{std.START}', DATE '{std.END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
     h AS (SELECT read_date, COUNT(*) AS n FROM ({HES_DAILY_COUNTS_SQL}) x GROUP BY 1),
     m AS (SELECT read_date, COUNT(*) AS n FROM ({MDM_DAILY_COUNTS_SQL}) x GROUP BY 1),
     e AS (SELECT read_date, COUNT(*) AS n FROM ({INCOMPLETE_METERS_SQL}) x GROUP BY 1)
SELECT d.read_date,
       CAST(COALESCE(h.n, 0) AS BIGINT) AS hes_rows,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS mdm_rows,
       CAST(COALESCE(e.n, 0) AS BIGINT) AS exception_rows
FROM d LEFT JOIN h USING (read_date) LEFT JOIN m USING (read_date) LEFT JOIN e USING (read_date)
"""


def _active(spark: SparkSession, tables_dir: str):
    t = std.tables(spark, tables_dir)
    return t, active_keys(t.meter_master, std.RULES)


def active_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter numbers the validation covers."""
    t = std.tables(spark, tables_dir)
    return active_meters_plan(t.meter_master, std.RULES)


def hes_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct successful HES reading times per active meter and day."""
    t, active = _active(spark, tables_dir)
    return v.hes_daily_counts(t.hes_readings, active, std.START, std.END, std.RULES)


def mdm_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored MDM reading times per active meter and labelled day."""
    t, active = _active(spark, tables_dir)
    return v.mdm_daily_counts(t.mdm_readings, active, std.START, std.END)


def mdm_daily_counts_null_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MDM daily counts where a null reading time counts as one reading."""
    t, active = _active(spark, tables_dir)
    return v.mdm_daily_counts(t.mdm_readings, active, std.START, std.END, count_null_slot=True)


def _counts(spark: SparkSession, tables_dir: str, start=std.START, end=std.END, count_null_slot=False):
    t, active = _active(spark, tables_dir)
    hes = v.hes_daily_counts(t.hes_readings, active, start, end, std.RULES)
    mdm = v.mdm_daily_counts(t.mdm_readings, active, start, end, count_null_slot=count_null_slot)
    return t, active, hes, mdm


def incomplete_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exception list of every day of the standard range."""
    _, _, hes, mdm = _counts(spark, tables_dir)
    return v.incomplete_meters(hes, mdm, std.RULES)


def incomplete_meters_null_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exception list under the older null-slot counting rule."""
    _, _, hes, mdm = _counts(spark, tables_dir, count_null_slot=True)
    return v.incomplete_meters(hes, mdm, std.RULES)


def incomplete_mdm_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MDM meter-days with an incomplete count, whether or not HES saw them."""
    t, active = _active(spark, tables_dir)
    mdm = v.mdm_daily_counts(t.mdm_readings, active, std.START, std.END)
    return v.incomplete_mdm_counts(mdm, std.RULES)


def incomplete_meters_one_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exceptions of 2024-02-29, as its per-day table stores them."""
    _, _, hes, mdm = _counts(spark, tables_dir, start=ONE_DAY, end=ONE_DAY)
    return v.incomplete_meters(hes, mdm, std.RULES).select("mtr_number", "rn")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three outputs per day, zero days included."""
    _, _, hes, mdm = _counts(spark, tables_dir)
    return v.summary_from_counts(spark, std.START, std.END, hes, mdm, std.RULES)
