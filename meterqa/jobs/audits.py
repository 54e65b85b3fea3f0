"""Jobs auditing the registry and the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterqa.functions.dates import day_keys
from meterqa.jobs import standard as std
from meterqa.jobs.validation import COUNTED_HES_ROWS_SQL, IN_RANGE_SQL, SUCCESS_SQL
from meterqa.operators.filters import active_keys, filter_day_keys, filter_time_range
from meterqa.plans import approx, feeds, registry
from meterqa.plans.validation import successful_hes_readings

E = std.SMART_ENTRY_TYPE
ACTIVE_ROW_SQL = f"(record_status = 1 AND mtr_installed_date IS NOT NULL AND mtr_entry_type = '{E}')"

EXTRACT_START = "2024-02-17"
EXTRACT_END = "2024-02-24"

REGISTRY_LATEST_RECORDS_SQL = """
SELECT mtr_number, record_status, mtr_installed_date, mtr_entry_type, vendor_id, feeder_code, updated_at
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY mtr_number ORDER BY updated_at DESC,
        record_status ASC NULLS LAST, mtr_installed_date ASC NULLS LAST, mtr_entry_type ASC NULLS LAST,
        vendor_id ASC NULLS LAST, feeder_code ASC NULLS LAST) AS r
  FROM meter_master WHERE mtr_number IS NOT NULL) x
WHERE r = 1
"""

REGISTRY_DUPLICATE_KEYS_SQL = f"""
SELECT mtr_number, COUNT(*)::BIGINT AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM meter_master m2 WHERE m2.mtr_number = m.mtr_number))::BIGINT AS versions,
       COUNT(DISTINCT (record_status, mtr_installed_date, mtr_entry_type)) > 1 AS conflicting,
       COALESCE(BOOL_OR({ACTIVE_ROW_SQL}), false) AS active
FROM meter_master m
WHERE mtr_number IS NOT NULL
GROUP BY mtr_number
HAVING COUNT(*) >= 2
"""

ENTRY_TYPE_ACTIVITY_SQL = f"""
WITH k AS (
  SELECT DISTINCT CASE WHEN m.mtr_entry_type IS NULL THEN NULL
                       WHEN t.entry_type_id IS NOT NULL THEN t.type_name ELSE 'unknown' END AS type_name,
         m.mtr_number
  FROM meter_master m LEFT JOIN meter_entry_types t ON m.mtr_entry_type = t.entry_type_id
  WHERE m.mtr_number IS NOT NULL),
r AS (SELECT DISTINCT meter_number FROM hes_readings WHERE {SUCCESS_SQL} AND {IN_RANGE_SQL})
SELECT type_name, COUNT(*)::BIGINT AS registry_keys,
       COUNT(r.meter_number)::BIGINT AS reporting_keys
FROM k LEFT JOIN r ON k.mtr_number = r.meter_number
GROUP BY type_name
"""

INACTIVE_METERS_REPORTING_SQL = f"""
WITH k AS (
  SELECT mtr_number,
         COALESCE(BOOL_OR(record_status = 1), false) AS status_ok,
         BOOL_OR(mtr_installed_date IS NOT NULL) AS installed_ok,
         COALESCE(BOOL_OR(mtr_entry_type = '{E}'), false) AS type_ok,
         COALESCE(BOOL_OR({ACTIVE_ROW_SQL}), false) AS active
  FROM meter_master WHERE mtr_number IS NOT NULL GROUP BY mtr_number),
r AS (SELECT meter_number, COUNT(*)::BIGINT AS rows FROM hes_readings
      WHERE {SUCCESS_SQL} AND {IN_RANGE_SQL} GROUP BY meter_number)
SELECT k.mtr_number, r.rows, k.status_ok, k.installed_ok, k.type_ok
FROM k JOIN r ON k.mtr_number = r.meter_number
WHERE NOT k.active
"""

UNREGISTERED_REPORTING_METERS_SQL = f"""
SELECT meter_number, COUNT(*)::BIGINT AS rows, MIN(meter_time) AS first_time, MAX(meter_time) AS last_time
FROM hes_readings
WHERE {SUCCESS_SQL} AND {IN_RANGE_SQL} AND meter_number IS NOT NULL
  AND meter_number NOT IN (SELECT mtr_number FROM meter_master WHERE mtr_number IS NOT NULL)
GROUP BY meter_number
"""

READINGS_BEFORE_INSTALL_SQL = f"""
WITH i AS (SELECT mtr_number, MIN(mtr_installed_date) AS installed_date FROM meter_master
           WHERE mtr_number IS NOT NULL AND mtr_installed_date IS NOT NULL GROUP BY 1)
SELECT i.mtr_number, CAST(h.meter_time AS DATE) AS read_date, i.installed_date, COUNT(*)::BIGINT AS rows
FROM hes_readings h JOIN i ON h.meter_number = i.mtr_number
WHERE {SUCCESS_SQL} AND {IN_RANGE_SQL} AND CAST(h.meter_time AS DATE) < i.installed_date
GROUP BY 1, 2, 3
"""

HES_STATUS_BREAKDOWN_SQL = f"""
SELECT CAST(meter_time AS DATE) AS read_date, status, status_message, COUNT(*)::BIGINT AS rows
FROM hes_readings WHERE {IN_RANGE_SQL} GROUP BY 1, 2, 3
"""

DUPLICATE_DELIVERY_SUMMARY_SQL = f"""
WITH r AS (SELECT * FROM hes_readings WHERE {IN_RANGE_SQL})
SELECT a.read_date, a.rows, a.distinct_readings, (a.rows - b.distinct_rows)::BIGINT AS exact_duplicate_rows
FROM (SELECT CAST(meter_time AS DATE) AS read_date, COUNT(*)::BIGINT AS rows,
             COUNT(DISTINCT (meter_number, meter_time))::BIGINT AS distinct_readings
      FROM r GROUP BY 1) a
JOIN (SELECT CAST(meter_time AS DATE) AS read_date, COUNT(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM r) d GROUP BY 1) b USING (read_date)
"""

SOURCE_FILE_AUDIT_SQL = """
SELECT a.source_file, a.rows, a.meters, a.min_meter_time, a.max_meter_time, a.min_received_at,
       a.max_received_at, (a.rows - b.distinct_rows)::BIGINT AS duplicate_rows
FROM (SELECT source_file, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT meter_number)::BIGINT AS meters,
             MIN(meter_time) AS min_meter_time, MAX(meter_time) AS max_meter_time,
             MIN(received_at) AS min_received_at, MAX(received_at) AS max_received_at
      FROM hes_readings GROUP BY 1) a
JOIN (SELECT source_file, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM hes_readings) d GROUP BY 1) b
  USING (source_file)
"""

FUTURE_OR_STALE_READINGS_SQL = """
SELECT meter_number,
       COUNT(*) FILTER (WHERE meter_time > received_at)::BIGINT AS future_rows,
       COUNT(*) FILTER (WHERE meter_time < received_at - INTERVAL 365 DAY)::BIGINT AS stale_rows
FROM hes_readings WHERE meter_time IS NOT NULL
GROUP BY 1
HAVING COUNT(*) FILTER (WHERE meter_time > received_at OR meter_time < received_at - INTERVAL 365 DAY) > 0
"""

PARSE_MDM_DAY_KEYS_SQL = """
SELECT lp_date,
       CASE WHEN regexp_full_match(lp_date, '[0-9]{8}') THEN try_strptime(lp_date, '%Y%m%d')::DATE END AS read_date,
       COUNT(*)::BIGINT AS rows
FROM mdm_readings GROUP BY lp_date
"""

MDM_DAY_LABEL_MISMATCH_SQL = """
WITH r AS (
  SELECT mtr_number, lp_time, try_strptime(lp_date, '%Y%m%d')::DATE AS label
  FROM mdm_readings
  WHERE mtr_number IS NOT NULL AND lp_time IS NOT NULL AND regexp_full_match(lp_date, '[0-9]{8}'))
SELECT mtr_number, COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE lp_time = CAST(CAST(lp_time AS DATE) AS TIMESTAMP)
                         AND label = CAST(lp_time AS DATE) - INTERVAL 1 DAY)::BIGINT AS midnight_rows
FROM r WHERE label IS NOT NULL AND label <> CAST(lp_time AS DATE)
GROUP BY 1
"""

OFF_GRID_READINGS_SQL = f"""
SELECT mtr_number, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT meter_time)::BIGINT AS distinct_times
FROM ({COUNTED_HES_ROWS_SQL}) c
WHERE epoch_us(meter_time) % (15 * 60 * 1000000) <> 0
GROUP BY 1
"""

HES_TIME_RANGE_EXTRACT_SQL = f"""
SELECT * FROM hes_readings
WHERE meter_time >= TIMESTAMP '{EXTRACT_START} 00:00:00'
  AND meter_time < TIMESTAMP '{EXTRACT_END}' + INTERVAL 1 DAY
"""

MDM_DAY_KEY_EXTRACT_SQL = f"""
SELECT * FROM mdm_readings
WHERE lp_date IN ({", ".join(repr(k) for k in day_keys(EXTRACT_START, EXTRACT_END))})
"""

HES_QUALITY_REASON_SQL = f"""
CASE WHEN meter_number IS NULL THEN 'null_meter'
     WHEN meter_time IS NULL THEN 'null_time'
     WHEN NOT regexp_full_match(meter_number, '[A-Z0-9]+') THEN 'bad_key'
     WHEN NOT ({IN_RANGE_SQL}) THEN 'time_out_of_span'
     WHEN NOT COALESCE({SUCCESS_SQL}, false) THEN 'not_success'
     ELSE 'ok' END
"""

HES_FEED_QUALITY_REPORT_SQL = f"""
SELECT reason, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT meter_number)::BIGINT AS meters
FROM (SELECT *, {HES_QUALITY_REASON_SQL} AS reason FROM hes_readings) t
GROUP BY reason
"""

MDM_QUALITY_REASON_SQL = """
CASE WHEN mtr_number IS NULL THEN 'null_meter'
     WHEN NOT regexp_full_match(mtr_number, '[A-Z0-9]+') THEN 'bad_key'
     WHEN lp_date IS NULL OR NOT regexp_full_match(lp_date, '[0-9]{8}')
          OR try_strptime(lp_date, '%Y%m%d') IS NULL THEN 'bad_day_key'
     WHEN lp_time IS NULL THEN 'null_time'
     WHEN try_strptime(lp_date, '%Y%m%d')::DATE <> CAST(lp_time AS DATE) THEN 'label_mismatch'
     ELSE 'ok' END
"""

MDM_FEED_QUALITY_REPORT_SQL = f"""
SELECT reason, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT mtr_number)::BIGINT AS meters
FROM (SELECT *, {MDM_QUALITY_REASON_SQL} AS reason FROM mdm_readings) t
GROUP BY reason
"""




def _t(spark, tables_dir):
    return std.tables(spark, tables_dir)


def registry_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current registry record per meter number."""
    return registry.latest_records(_t(spark, tables_dir).meter_master)


def registry_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter numbers recorded more than once and whether the records disagree."""
    return registry.duplicate_keys(_t(spark, tables_dir).meter_master, std.RULES)


def entry_type_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered and reporting meters per entry type."""
    t = _t(spark, tables_dir)
    return registry.entry_type_activity(
        t.meter_master, t.hes_readings, t.meter_entry_types, std.START, std.END, std.RULES
    )


def inactive_meters_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered meters the validation skips although they report."""
    t = _t(spark, tables_dir)
    return registry.inactive_meters_reporting(t.meter_master, t.hes_readings, std.START, std.END, std.RULES)


def unregistered_reporting_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters reporting successfully with no registry record."""
    t = _t(spark, tables_dir)
    return registry.unregistered_reporting_meters(t.meter_master, t.hes_readings, std.START, std.END, std.RULES)


def readings_before_install(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful readings dated before the meter's install date."""
    t = _t(spark, tables_dir)
    return registry.readings_before_install(t.meter_master, t.hes_readings, std.START, std.END, std.RULES)


def hes_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HES rows per day by raw status and message."""
    return feeds.status_breakdown(_t(spark, tables_dir).hes_readings, std.START, std.END)


def duplicate_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows against distinct readings and exact copies, per day."""
    return feeds.duplicate_delivery_summary(_t(spark, tables_dir).hes_readings, std.START, std.END)


def source_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingested HES file: size, coverage and rows loaded twice."""
    return feeds.source_file_audit(_t(spark, tables_dir).hes_readings)


def future_or_stale_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters whose clock is impossible relative to arrival."""
    return feeds.future_or_stale_readings(_t(spark, tables_dir).hes_readings)


def parse_mdm_day_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct MDM day label, parsed."""
    return feeds.parse_mdm_day_keys(_t(spark, tables_dir).mdm_readings)


def mdm_day_label_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, MDM rows filed under another day than their own."""
    return feeds.mdm_day_label_mismatch(_t(spark, tables_dir).mdm_readings)


def off_grid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active meters with counted readings off the quarter-hour grid."""
    t = _t(spark, tables_dir)
    active = active_keys(t.meter_master, std.RULES)
    counted = successful_hes_readings(t.hes_readings, active, std.START, std.END, std.RULES)
    return feeds.off_grid_readings(counted)


def meter_key_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed feed keys and whether their cleaned form is registered."""
    t = _t(spark, tables_dir)
    return feeds.meter_key_anomalies(t.meter_master, t.hes_readings, t.mdm_readings)


def hes_time_range_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw HES rows of 2024-02-17 to 2024-02-24, as the validation reads them."""
    return filter_time_range(_t(spark, tables_dir).hes_readings, "meter_time", EXTRACT_START, EXTRACT_END)


def mdm_day_key_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw MDM rows labelled 20240217 to 20240224."""
    return filter_day_keys(_t(spark, tables_dir).mdm_readings, "lp_date", day_keys(EXTRACT_START, EXTRACT_END))


def hes_quality_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every HES row with the first feed rule it breaks."""
    hes = _t(spark, tables_dir).hes_readings
    return feeds.tag_rows(hes, feeds.hes_row_reason(std.START, std.END, std.RULES))


def mdm_quality_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every MDM row with the first feed rule it breaks."""
    mdm = _t(spark, tables_dir).mdm_readings
    return feeds.tag_rows(mdm, feeds.mdm_row_reason())


TOP_REPORTING_METERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, meter_number) AS BIGINT) AS rank, meter_number, rows,
       rows::DOUBLE / (SELECT COUNT(*) FROM hes_readings WHERE meter_number IS NOT NULL) AS share
FROM (SELECT meter_number, COUNT(*)::BIGINT AS rows FROM hes_readings WHERE meter_number IS NOT NULL GROUP BY 1) x
ORDER BY rows DESC, meter_number LIMIT 10
"""

# Exact counts of every meter holding at least 0.5% of keyed rows: the estimate must list all
# keys from 1% up, none below 0.5%, with counts within 0.5% of all keyed rows.
HEAVY_HITTER_CANDIDATES_SQL = """
SELECT meter_number, COUNT(*)::BIGINT AS rows,
       (SELECT COUNT(*) FROM hes_readings WHERE meter_number IS NOT NULL)::BIGINT AS keyed_rows
FROM hes_readings WHERE meter_number IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 0.005 * (SELECT COUNT(*) FROM hes_readings WHERE meter_number IS NOT NULL)
"""


def top_reporting_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten meter numbers with the most head-end rows."""
    return approx.top_reporting_meters(_t(spark, tables_dir).hes_readings, 10)


def approx_heavy_hitter_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter numbers holding at least 1% of head-end rows, from one pass with bounded summaries."""
    return approx.heavy_hitter_meters(_t(spark, tables_dir).hes_readings, 0.01)


def approx_daily_reporting_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct meter numbers heard per day."""
    return approx.approx_daily_reporting_meters(_t(spark, tables_dir).hes_readings, std.START, std.END)


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 arrival lag per day."""
    return approx.approx_arrival_lag_quantiles(_t(spark, tables_dir).hes_readings, std.START, std.END, std.RULES)


def vendor_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and day, successful rows and estimated p50, p90 and p99 arrival lag."""
    t = _t(spark, tables_dir)
    return approx.vendor_lateness_profile(t.hes_readings, t.meter_master, t.hes_vendors, std.START, std.END, std.RULES)
