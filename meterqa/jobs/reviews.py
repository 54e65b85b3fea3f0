"""Jobs for follow-up: outages, level shifts, registry corrections and rolled-up rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterqa.jobs import standard as std
from meterqa.jobs.analysis import ACTIVE_ROW_SQL, METER_COMM_SESSIONS_SQL, meter_comm_sessions
from meterqa.jobs.audits import UNREGISTERED_REPORTING_METERS_SQL
from meterqa.jobs.profiles import MERGED_LOAD_PROFILE_SQL, merged_load_profile
from meterqa.jobs.validation import HES_DAILY_COUNTS_SQL, IN_RANGE_SQL, INCOMPLETE_METERS_SQL, SUCCESS_SQL
from meterqa.operators.filters import active_keys
from meterqa.plans import approx, levels, outages, registry, trends
from meterqa.plans import validation as v

# Counts the silent meters and those in service at every moment at which one changes, then joins moments into periods.
FEEDER_OUTAGES_SQL = f"""
WITH s AS ({METER_COMM_SESSIONS_SQL}),
f AS (SELECT DISTINCT mtr_number, COALESCE(feeder_code, '<none>') AS feeder FROM meter_master WHERE {ACTIVE_ROW_SQL} AND mtr_number IS NOT NULL),
service AS (SELECT feeder, MIN(session_start) AS a, MAX(session_end) AS b FROM s JOIN f USING (mtr_number) GROUP BY feeder, mtr_number),
silent AS (SELECT feeder, session_end AS a, LEAD(session_start) OVER (PARTITION BY feeder, mtr_number ORDER BY session_start) AS b FROM s JOIN f USING (mtr_number)),
moments AS (SELECT feeder, a AS moment FROM service UNION SELECT feeder, b FROM service UNION SELECT feeder, a FROM silent UNION SELECT feeder, b FROM silent WHERE b IS NOT NULL),
counted AS (SELECT feeder, moment, (SELECT COUNT(*) FROM silent x WHERE x.feeder = m.feeder AND x.a <= moment AND moment < x.b) AS n,
                   (SELECT COUNT(*) FROM service x WHERE x.feeder = m.feeder AND x.a <= moment AND moment < x.b) AS total FROM moments m),
judged AS (SELECT *, n >= 3 AND 5 * n >= total AS is_out, LEAD(moment) OVER (PARTITION BY feeder ORDER BY moment) AS until FROM counted),
islands AS (SELECT *, SUM((NOT is_out)::INT) OVER (PARTITION BY feeder ORDER BY moment) AS island FROM judged)
SELECT NULLIF(feeder, '<none>') AS feeder_code, MIN(moment) AS outage_start, MAX(until) AS outage_end, MAX(n)::BIGINT AS max_silent
FROM islands WHERE is_out GROUP BY feeder, island
"""

READINGS_BY_REGISTRY_IN_FORCE_SQL = f"""
WITH p AS (SELECT DISTINCT meter_number, meter_time FROM hes_readings
           WHERE {SUCCESS_SQL} AND {IN_RANGE_SQL} AND meter_number IN (SELECT mtr_number FROM meter_master)),
r AS (SELECT p.*, {ACTIVE_ROW_SQL} AS active, m.updated_at FROM p
      LEFT JOIN meter_master m ON m.mtr_number = p.meter_number AND m.updated_at <= p.meter_time
      QUALIFY ROW_NUMBER() OVER (PARTITION BY p.meter_number, p.meter_time ORDER BY updated_at DESC NULLS LAST, record_status NULLS LAST,
          mtr_installed_date NULLS LAST, mtr_entry_type NULLS LAST, vendor_id NULLS LAST, feeder_code NULLS LAST) = 1)
SELECT CAST(meter_time AS DATE) AS read_date, meter_number AS mtr_number, COUNT(*) FILTER (WHERE updated_at IS NOT NULL AND COALESCE(active, FALSE)) AS active_cnt,
       COUNT(*) FILTER (WHERE updated_at IS NOT NULL AND NOT COALESCE(active, FALSE)) AS inactive_cnt, COUNT(*) FILTER (WHERE updated_at IS NULL) AS unrecorded_cnt
FROM r GROUP BY 1, 2
"""

MATCH_MISTYPED_METERS_SQL = f"""
SELECT u.meter_number, m.mtr_number, u.rows,
       m.mtr_number IN (SELECT meter_number FROM hes_readings WHERE {SUCCESS_SQL} AND {IN_RANGE_SQL} AND meter_number IS NOT NULL) AS registered_reports
FROM ({UNREGISTERED_REPORTING_METERS_SQL}) u
JOIN (SELECT DISTINCT mtr_number FROM meter_master WHERE mtr_number IS NOT NULL) m
  ON length(u.meter_number) = length(m.mtr_number)
     AND len([i FOR i IN range(1, length(m.mtr_number) + 1) IF substr(u.meter_number, i, 1) <> substr(m.mtr_number, i, 1)]) = 1
  OR length(u.meter_number) = length(m.mtr_number) + 1
     AND len([i FOR i IN range(1, length(u.meter_number) + 1) IF substr(u.meter_number, 1, i - 1) || substr(u.meter_number, i + 1) = m.mtr_number]) > 0
  OR length(u.meter_number) + 1 = length(m.mtr_number)
     AND len([i FOR i IN range(1, length(m.mtr_number) + 1) IF substr(m.mtr_number, 1, i - 1) || substr(m.mtr_number, i + 1) = u.meter_number]) > 0
"""

# Squared distances to the means of both parts, for every split of each meter's days.
ENERGY_LEVEL_SHIFTS_SQL = f"""
WITH l AS (SELECT mtr_number, read_date, AVG(block_kwh) AS level FROM ({MERGED_LOAD_PROFILE_SQL}) p WHERE isfinite(block_kwh) GROUP BY 1, 2),
s AS (SELECT a.mtr_number, a.read_date AS change_date, AVG(b.level) FILTER (WHERE b.read_date < a.read_date) AS before_kwh,
             AVG(b.level) FILTER (WHERE b.read_date >= a.read_date) AS after_kwh,
             VAR_POP(b.level) FILTER (WHERE b.read_date < a.read_date) * COUNT(*) FILTER (WHERE b.read_date < a.read_date)
             + VAR_POP(b.level) FILTER (WHERE b.read_date >= a.read_date) * COUNT(*) FILTER (WHERE b.read_date >= a.read_date) AS error
      FROM l a JOIN l b USING (mtr_number) GROUP BY 1, 2
      HAVING COUNT(*) FILTER (WHERE b.read_date < a.read_date) >= 7 AND COUNT(*) FILTER (WHERE b.read_date >= a.read_date) >= 7
         AND MAX(b.level) - MIN(b.level) > 1e-9 * MAX(ABS(b.level)))
SELECT mtr_number, change_date, before_kwh, after_kwh, ABS(after_kwh - before_kwh) > 0.5 * GREATEST(ABS(before_kwh), ABS(after_kwh)) AS shifted
FROM s QUALIFY ROW_NUMBER() OVER (PARTITION BY mtr_number ORDER BY error, change_date) = 1
"""

COMPLETENESS_ROLLUP_SQL = f"""
WITH g AS (SELECT DISTINCT m.mtr_number, hv.vendor_code FROM meter_master m LEFT JOIN hes_vendors hv ON hv.vendor_id = m.vendor_id
           WHERE {ACTIVE_ROW_SQL} AND m.mtr_number IS NOT NULL),
vendors AS (SELECT * FROM g WHERE vendor_code IS NOT NULL OR mtr_number NOT IN (SELECT mtr_number FROM g WHERE vendor_code IS NOT NULL)),
feeders AS (SELECT DISTINCT mtr_number, feeder_code FROM meter_master WHERE {ACTIVE_ROW_SQL} AND mtr_number IS NOT NULL),
d AS (SELECT h.read_date, vendor_code, feeder_code, (h.read_date, h.mtr_number) AS meter_day, e.mtr_number IS NOT NULL AS listed
      FROM ({HES_DAILY_COUNTS_SQL}) h JOIN vendors USING (mtr_number) JOIN feeders USING (mtr_number)
      LEFT JOIN ({INCOMPLETE_METERS_SQL}) e ON e.read_date = h.read_date AND e.mtr_number = h.mtr_number)
SELECT read_date, vendor_code, feeder_code, GROUPING(read_date) = 1 AS all_days, GROUPING(vendor_code) = 1 AS all_vendors, GROUPING(feeder_code) = 1 AS all_feeders,
       COUNT(DISTINCT meter_day) AS meter_days, COUNT(DISTINCT meter_day) FILTER (WHERE listed) AS exceptions,
       COUNT(DISTINCT meter_day) FILTER (WHERE listed) / COUNT(DISTINCT meter_day) AS rate
FROM d GROUP BY CUBE (read_date, vendor_code, feeder_code) HAVING COUNT(*) > 0
"""

EXACT_METERS_OF_RANGES_SQL = f"""
WITH m AS (SELECT DISTINCT CAST(meter_time AS DATE) AS day, meter_number FROM hes_readings WHERE {IN_RANGE_SQL} AND meter_number IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '{std.START}', TIMESTAMP '{std.END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT a.day AS from_date, b.day AS to_date, COUNT(DISTINCT m.meter_number) AS meters
FROM days a JOIN days b ON a.day <= b.day LEFT JOIN m ON m.day BETWEEN a.day AND b.day GROUP BY 1, 2
"""


def feeder_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which at least three, and a fifth, of a feeder's meters are silent together."""
    feeders = trends.meter_feeders(std.tables(spark, tables_dir).meter_master, std.RULES)
    return outages.feeder_outages(meter_comm_sessions(spark, tables_dir), feeders)


def readings_by_registry_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per meter-day by the registry record that was in force when they were taken."""
    t = std.tables(spark, tables_dir)
    return registry.readings_by_record_in_force(t.meter_master, t.hes_readings, std.START, std.END, std.RULES)


def match_mistyped_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered numbers one typing error away from reporting ones that the registry lacks."""
    t = std.tables(spark, tables_dir)
    return registry.mistyped_meters(t.meter_master, t.hes_readings, std.START, std.END, std.RULES)


def energy_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each meter's consumption changes level, and whether by more than half."""
    return levels.energy_level_shifts(merged_load_profile(spark, tables_dir))


def completeness_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception rates by vendor, feeder and day with all subtotals."""
    t = std.tables(spark, tables_dir)
    active = active_keys(t.meter_master, std.RULES)
    hes = v.hes_daily_counts(t.hes_readings, active, std.START, std.END, std.RULES)
    exceptions = v.exception_days(hes, v.mdm_daily_counts(t.mdm_readings, active, std.START, std.END), std.RULES)
    return trends.completeness_rollup(hes, exceptions, t.meter_master, t.hes_vendors, std.RULES)


def reporting_meters_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting meters of every range of days, from one stored sketch a day."""
    folder = std.new_run_dir(spark, "meter-sketches")
    approx.daily_meter_sketches(std.tables(spark, tables_dir).hes_readings, std.START, std.END).write.parquet(folder)
    return approx.meters_in_ranges(spark, spark.read.parquet(folder), std.START, std.END)
