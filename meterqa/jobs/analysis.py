"""Jobs analysing the validation outputs: reconciliation, trends and reading spacing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterqa.jobs import standard as std
from meterqa.jobs.validation import (
    ACTIVE_KEYS_SQL,
    COUNTED_HES_ROWS_SQL,
    COUNTED_MDM_ROWS_SQL,
    HES_DAILY_COUNTS_SQL,
    INCOMPLETE_METERS_SQL,
    MDM_DAILY_COUNTS_SQL,
    SUCCESS_SQL,
)
from meterqa.operators.filters import active_keys, active_meters, filter_time_range
from meterqa.plans import cadence, reconciliation, trends
from meterqa.plans import validation as v

E = std.SMART_ENTRY_TYPE
ACTIVE_ROW_SQL = f"(record_status = 1 AND mtr_installed_date IS NOT NULL AND mtr_entry_type = '{E}')"
SPINE_SQL = f"""SELECT CAST(d AS DATE) AS read_date
FROM range(DATE '{std.START}', DATE '{std.END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)"""

HES_MDM_METER_DAY_JOIN_SQL = f"""
SELECT h.read_date, h.mtr_number, h.hes_cnt, m.blp_cnt
FROM ({HES_DAILY_COUNTS_SQL}) h JOIN ({MDM_DAILY_COUNTS_SQL}) m USING (read_date, mtr_number)
"""

HES_MDM_RECONCILIATION_SQL = f"""
SELECT COALESCE(h.read_date, m.read_date) AS read_date, COALESCE(h.mtr_number, m.mtr_number) AS mtr_number,
       h.hes_cnt, m.blp_cnt,
       CASE WHEN h.mtr_number IS NOT NULL AND m.mtr_number IS NOT NULL THEN 'both'
            WHEN h.mtr_number IS NOT NULL THEN 'hes_only' ELSE 'mdm_only' END AS presence,
       m.blp_cnt - h.hes_cnt AS diff
FROM ({HES_DAILY_COUNTS_SQL}) h FULL OUTER JOIN ({MDM_DAILY_COUNTS_SQL}) m
  ON h.read_date = m.read_date AND h.mtr_number = m.mtr_number
"""

HES_SLOTS_MISSING_IN_MDM_SQL = f"""
SELECT DISTINCT c.read_date, c.mtr_number, c.meter_time
FROM ({COUNTED_HES_ROWS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM mdm_readings m WHERE m.mtr_number = c.mtr_number AND m.lp_time = c.meter_time)
"""

MDM_SLOTS_WITHOUT_HES_SQL = f"""
SELECT DISTINCT c.read_date, c.mtr_number, c.lp_time
FROM ({COUNTED_MDM_ROWS_SQL}) c
WHERE c.lp_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hes_readings h WHERE h.meter_number = c.mtr_number
                  AND h.meter_time = c.lp_time AND {SUCCESS_SQL})
"""

EXCEPTIONS_WITH_CONTEXT_SQL = f"""
WITH v AS (
  SELECT m.mtr_number, MIN(m.vendor_id) AS vendor_id
  FROM meter_master m WHERE {ACTIVE_ROW_SQL} AND m.mtr_number IS NOT NULL
    AND m.vendor_id IN (SELECT vendor_id FROM hes_vendors)
  GROUP BY 1)
SELECT e.read_date, e.mtr_number, e.rn, h.hes_cnt, m.blp_cnt,
       CASE WHEN m.blp_cnt < 48 THEN 'below_48' ELSE '49_to_95' END AS band,
       hv.vendor_code
FROM ({INCOMPLETE_METERS_SQL}) e
JOIN ({HES_DAILY_COUNTS_SQL}) h USING (read_date, mtr_number)
JOIN ({MDM_DAILY_COUNTS_SQL}) m USING (read_date, mtr_number)
LEFT JOIN v USING (mtr_number)
LEFT JOIN hes_vendors hv ON hv.vendor_id = v.vendor_id
"""

EXCEPTION_CAUSES_SQL = f"""
WITH e AS ({INCOMPLETE_METERS_SQL}),
stored AS (SELECT mtr_number, lp_time, lp_date FROM mdm_readings
           WHERE lp_time IS NOT NULL AND mtr_number IS NOT NULL
             AND lp_time >= TIMESTAMP '{std.START} 00:00:00' AND lp_time < TIMESTAMP '{std.END}' + INTERVAL 1 DAY),
lost AS (
  SELECT c.read_date, c.mtr_number, COUNT(DISTINCT c.meter_time) AS n
  FROM ({COUNTED_HES_ROWS_SQL}) c JOIN e USING (read_date, mtr_number)
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.mtr_number = c.mtr_number AND s.lp_time = c.meter_time)
  GROUP BY 1, 2),
own AS (
  SELECT CAST(s.lp_time AS DATE) AS read_date, s.mtr_number, s.lp_time,
         BOOL_OR(COALESCE(s.lp_date = strftime(CAST(s.lp_time AS DATE), '%Y%m%d'), false)) AS own_label
  FROM stored s GROUP BY 1, 2, 3),
elsewhere AS (
  SELECT o.read_date, o.mtr_number, COUNT(*) AS n FROM own o JOIN e USING (read_date, mtr_number)
  WHERE NOT o.own_label GROUP BY 1, 2)
SELECT e.read_date, e.mtr_number, h.hes_cnt, m.blp_cnt,
       COALESCE(l.n, 0)::BIGINT AS lost_in_transfer, COALESCE(x.n, 0)::BIGINT AS filed_elsewhere,
       CASE WHEN COALESCE(x.n, 0) > 0 AND COALESCE(x.n, 0) >= COALESCE(l.n, 0) THEN 'filed_under_other_day'
            WHEN COALESCE(l.n, 0) > 0 THEN 'lost_in_transfer' ELSE 'not_read' END AS cause
FROM e JOIN ({HES_DAILY_COUNTS_SQL}) h USING (read_date, mtr_number)
JOIN ({MDM_DAILY_COUNTS_SQL}) m USING (read_date, mtr_number)
LEFT JOIN lost l USING (read_date, mtr_number)
LEFT JOIN elsewhere x USING (read_date, mtr_number)
"""

SILENT_ACTIVE_METERS_SQL = f"""
SELECT s.read_date, a.mtr_number
FROM ({SPINE_SQL}) s, ({ACTIVE_KEYS_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM ({HES_DAILY_COUNTS_SQL}) h WHERE h.read_date = s.read_date AND h.mtr_number = a.mtr_number)
"""

METER_DAY_STATUS_SQL = f"""
SELECT s.read_date, a.mtr_number, h.hes_cnt, m.blp_cnt,
       CASE WHEN h.hes_cnt IS NOT NULL AND m.blp_cnt IS NOT NULL AND (m.blp_cnt < 48 OR m.blp_cnt BETWEEN 49 AND 95) THEN 'exception'
            WHEN h.hes_cnt IS NOT NULL AND m.blp_cnt IS NOT NULL THEN 'complete'
            WHEN h.hes_cnt IS NOT NULL THEN 'missing_in_mdm'
            WHEN m.blp_cnt IS NOT NULL THEN 'mdm_only'
            ELSE 'silent' END AS status
FROM ({SPINE_SQL}) s CROSS JOIN ({ACTIVE_KEYS_SQL}) a
LEFT JOIN ({HES_DAILY_COUNTS_SQL}) h ON h.read_date = s.read_date AND h.mtr_number = a.mtr_number
LEFT JOIN ({MDM_DAILY_COUNTS_SQL}) m ON m.read_date = s.read_date AND m.mtr_number = a.mtr_number
"""

INCOMPLETE_STREAKS_SQL = f"""
WITH e AS (SELECT read_date, mtr_number,
                  read_date - CAST(ROW_NUMBER() OVER (PARTITION BY mtr_number ORDER BY read_date) AS INTEGER) AS g
           FROM ({INCOMPLETE_METERS_SQL}) x)
SELECT mtr_number, MIN(read_date) AS streak_start, MAX(read_date) AS streak_end,
       CAST(MAX(read_date) - MIN(read_date) + 1 AS BIGINT) AS days
FROM e GROUP BY mtr_number, g
"""

TOP_METERS_BY_EXCEPTION_DAYS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY exception_days DESC, mtr_number) AS BIGINT) AS rank, mtr_number, exception_days
FROM (SELECT mtr_number, COUNT(*)::BIGINT AS exception_days FROM ({INCOMPLETE_METERS_SQL}) x GROUP BY 1) y
ORDER BY exception_days DESC, mtr_number LIMIT 20
"""

DAY_OVER_DAY_EXCEPTION_CHANGES_SQL = f"""
WITH e AS ({INCOMPLETE_METERS_SQL})
SELECT t.read_date, t.mtr_number, 'new' AS change FROM e t
WHERE t.read_date > DATE '{std.START}'
  AND NOT EXISTS (SELECT 1 FROM e y WHERE y.mtr_number = t.mtr_number AND y.read_date = t.read_date - INTERVAL 1 DAY)
UNION ALL
SELECT CAST(y.read_date + INTERVAL 1 DAY AS DATE), y.mtr_number, 'resolved' FROM e y
WHERE y.read_date + INTERVAL 1 DAY <= DATE '{std.END}'
  AND NOT EXISTS (SELECT 1 FROM e t WHERE t.mtr_number = y.mtr_number AND t.read_date = y.read_date + INTERVAL 1 DAY)
"""

ROLLING_7DAY_COMPLETENESS_SQL = f"""
WITH h AS ({HES_DAILY_COUNTS_SQL}), e AS ({INCOMPLETE_METERS_SQL})
SELECT h.read_date, h.mtr_number,
       COUNT(*)::BIGINT AS reported_days,
       COUNT(*) FILTER (WHERE e.mtr_number IS NULL)::BIGINT AS passed_days,
       (COUNT(*) FILTER (WHERE e.mtr_number IS NULL))::DOUBLE / COUNT(*) AS ratio
FROM h JOIN h h2 ON h2.mtr_number = h.mtr_number
  AND h2.read_date BETWEEN h.read_date - INTERVAL 6 DAY AND h.read_date
LEFT JOIN e ON e.mtr_number = h2.mtr_number AND e.read_date = h2.read_date
GROUP BY 1, 2
"""

VENDOR_DAILY_COMPLETENESS_SQL = f"""
WITH g AS (
  SELECT DISTINCT m.mtr_number, hv.vendor_code
  FROM meter_master m LEFT JOIN hes_vendors hv ON hv.vendor_id = m.vendor_id
  WHERE {ACTIVE_ROW_SQL} AND m.mtr_number IS NOT NULL),
g2 AS (SELECT * FROM g WHERE vendor_code IS NOT NULL
       UNION ALL
       SELECT DISTINCT mtr_number, NULL FROM g WHERE mtr_number NOT IN (SELECT mtr_number FROM g WHERE vendor_code IS NOT NULL)),
h AS ({HES_DAILY_COUNTS_SQL}), e AS ({INCOMPLETE_METERS_SQL})
SELECT h.read_date, g2.vendor_code, COUNT(*)::BIGINT AS meters, COUNT(e.mtr_number)::BIGINT AS exceptions,
       COUNT(e.mtr_number)::DOUBLE / COUNT(*) AS rate
FROM h JOIN g2 USING (mtr_number)
LEFT JOIN e ON e.read_date = h.read_date AND e.mtr_number = h.mtr_number
GROUP BY 1, 2
"""

FEEDER_DAILY_COMPLETENESS_SQL = f"""
WITH g AS (SELECT DISTINCT mtr_number, feeder_code FROM meter_master WHERE {ACTIVE_ROW_SQL} AND mtr_number IS NOT NULL),
h AS ({HES_DAILY_COUNTS_SQL}), e AS ({INCOMPLETE_METERS_SQL})
SELECT h.read_date, g.feeder_code, COUNT(*)::BIGINT AS meters, COUNT(e.mtr_number)::BIGINT AS exceptions,
       COUNT(e.mtr_number)::DOUBLE / COUNT(*) AS rate
FROM h JOIN g USING (mtr_number)
LEFT JOIN e ON e.read_date = h.read_date AND e.mtr_number = h.mtr_number
GROUP BY 1, 2
"""

METER_DAY_COUNT_HISTOGRAM_SQL = f"""
SELECT read_date, blp_cnt, COUNT(*)::BIGINT AS meters FROM ({MDM_DAILY_COUNTS_SQL}) m GROUP BY 1, 2
"""

EXCEPTION_BAND_SUMMARY_SQL = f"""
WITH h AS ({HES_DAILY_COUNTS_SQL}), m AS ({MDM_DAILY_COUNTS_SQL}), e AS ({INCOMPLETE_METERS_SQL}),
b AS (SELECT e.read_date, COUNT(*) FILTER (WHERE m.blp_cnt < 48) AS below_48,
             COUNT(*) FILTER (WHERE m.blp_cnt BETWEEN 49 AND 95) AS band_49_95
      FROM e JOIN m USING (read_date, mtr_number) GROUP BY 1),
x AS (SELECT h.read_date, COUNT(*) AS missing_mdm FROM h
      WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.read_date = h.read_date AND m.mtr_number = h.mtr_number) GROUP BY 1)
SELECT s.read_date, COALESCE(b.below_48, 0)::BIGINT AS below_48, COALESCE(b.band_49_95, 0)::BIGINT AS band_49_95,
       COALESCE(x.missing_mdm, 0)::BIGINT AS missing_mdm
FROM ({SPINE_SQL}) s LEFT JOIN b USING (read_date) LEFT JOIN x USING (read_date)
"""

METER_CADENCE_PROFILE_SQL = f"""
WITH s AS (SELECT DISTINCT read_date, mtr_number, meter_time FROM ({COUNTED_HES_ROWS_SQL}) c),
g AS (SELECT mtr_number,
             CAST(FLOOR((epoch_us(meter_time) - epoch_us(LAG(meter_time) OVER (PARTITION BY mtr_number, read_date ORDER BY meter_time))) / 60000000.0) AS BIGINT) AS gap
      FROM s),
n AS (SELECT mtr_number, gap, COUNT(*) AS k FROM g WHERE gap IS NOT NULL GROUP BY 1, 2)
SELECT mtr_number, arg_min(gap, (-k, gap)) AS cadence_min, SUM(k)::BIGINT AS pairs FROM n GROUP BY 1
"""

METER_COMM_SESSIONS_SQL = f"""
WITH s AS (SELECT DISTINCT mtr_number, meter_time FROM ({COUNTED_HES_ROWS_SQL}) c),
f AS (SELECT mtr_number, meter_time,
             CASE WHEN LAG(meter_time) OVER w IS NULL OR meter_time - LAG(meter_time) OVER w > INTERVAL 2 HOUR
                  THEN 1 ELSE 0 END AS starts
      FROM s WINDOW w AS (PARTITION BY mtr_number ORDER BY meter_time)),
g AS (SELECT *, SUM(starts) OVER (PARTITION BY mtr_number ORDER BY meter_time ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT mtr_number, MIN(meter_time) AS session_start, MAX(meter_time) AS session_end, COUNT(*)::BIGINT AS readings
FROM g GROUP BY mtr_number, sid
"""

LATE_ARRIVALS_AFTER_CUTOFF_SQL = f"""
WITH c AS (SELECT *, received_at >= CAST(read_date AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 2 HOUR AS late
           FROM ({COUNTED_HES_ROWS_SQL}) x),
m AS (SELECT read_date, mtr_number, COUNT(*) FILTER (WHERE late) AS late_rows,
             COUNT(DISTINCT meter_time) AS all_slots,
             COUNT(DISTINCT meter_time) FILTER (WHERE NOT late) AS early_slots
      FROM c GROUP BY 1, 2),
d AS (SELECT read_date, SUM(late_rows) AS late_rows, COUNT(*) FILTER (WHERE late_rows > 0) AS late_meters,
             COUNT(*) FILTER (WHERE all_slots > early_slots) AS changed_meters FROM m GROUP BY 1)
SELECT s.read_date, COALESCE(d.late_rows, 0)::BIGINT AS late_rows, COALESCE(d.late_meters, 0)::BIGINT AS late_meters,
       COALESCE(d.changed_meters, 0)::BIGINT AS changed_meters
FROM ({SPINE_SQL}) s LEFT JOIN d USING (read_date)
"""


def _base(spark: SparkSession, tables_dir: str):
    t = std.tables(spark, tables_dir)
    keys = active_keys(t.meter_master, std.RULES)
    hes = v.hes_daily_counts(t.hes_readings, keys, std.START, std.END, std.RULES)
    mdm = v.mdm_daily_counts(t.mdm_readings, keys, std.START, std.END)
    return t, active_meters(t.meter_master, std.RULES), hes, mdm


def _with_exceptions(spark: SparkSession, tables_dir: str):
    t, active, hes, mdm = _base(spark, tables_dir)
    return t, active, hes, mdm, v.exception_days(hes, mdm, std.RULES)


def hes_mdm_meter_day_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both counts of meter-days present in both feeds."""
    _, _, hes, mdm = _base(spark, tables_dir)
    return reconciliation.meter_day_join(hes, mdm)


def hes_mdm_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full comparison of both counts per meter-day."""
    _, _, hes, mdm = _base(spark, tables_dir)
    return reconciliation.reconciliation(hes, mdm)


def hes_slots_missing_in_mdm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted HES readings that never reached MDM."""
    t = std.tables(spark, tables_dir)
    active = active_keys(t.meter_master, std.RULES)
    counted = v.successful_hes_readings(t.hes_readings, active, std.START, std.END, std.RULES)
    return reconciliation.hes_slots_missing_in_mdm(counted, t.mdm_readings, std.START, std.END)


def mdm_slots_without_hes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted MDM readings with no successful HES reading behind them."""
    t = std.tables(spark, tables_dir)
    active = active_keys(t.meter_master, std.RULES)
    counted = v.labelled_mdm_readings(t.mdm_readings, active, std.START, std.END)
    return reconciliation.mdm_slots_without_hes(counted, t.hes_readings, std.RULES)


def exceptions_with_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions with both counts, the band and the vendor code."""
    t, _, hes, mdm = _base(spark, tables_dir)
    exc = v.incomplete_meters(hes, mdm, std.RULES)
    return reconciliation.exceptions_with_context(exc, hes, mdm, t.meter_master, t.hes_vendors, std.RULES)


def exception_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exception with readings lost in transfer, readings filed under other days, and the dominant cause."""
    t, _, hes, mdm, exc = _with_exceptions(spark, tables_dir)
    keys = active_keys(t.meter_master, std.RULES)
    counted = v.successful_hes_readings(t.hes_readings, keys, std.START, std.END, std.RULES)
    return reconciliation.exception_causes(exc, hes, mdm, counted, t.mdm_readings, std.START, std.END)


def silent_active_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active meters with no successful HES reading, per day."""
    _, active, hes, _ = _base(spark, tables_dir)
    return trends.silent_active_meters(active, hes, std.START, std.END)


def meter_day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every active meter on every day: complete, exception, missing_in_mdm, mdm_only or silent."""
    _, active, hes, mdm = _base(spark, tables_dir)
    return trends.meter_day_status(active, hes, mdm, std.START, std.END, std.RULES)


def incomplete_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive exception days per meter."""
    *_, exc = _with_exceptions(spark, tables_dir)
    return trends.incomplete_streaks(exc)


def top_meters_by_exception_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 meters listed on the most days."""
    *_, exc = _with_exceptions(spark, tables_dir)
    return trends.top_meters_by_exception_days(exc, 20)


def day_over_day_exception_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters entering or leaving the exception list day to day."""
    *_, exc = _with_exceptions(spark, tables_dir)
    return trends.day_over_day_changes(exc, std.START, std.END)


def rolling_7day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the trailing seven reporting days that passed, per meter-day."""
    _, _, hes, _, exc = _with_exceptions(spark, tables_dir)
    return trends.rolling_completeness(hes, exc, 7)


def vendor_daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception rate per vendor and day."""
    t, _, hes, _, exc = _with_exceptions(spark, tables_dir)
    return trends.vendor_daily_completeness(hes, exc, t.meter_master, t.hes_vendors, std.RULES)


def feeder_daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception rate per feeder and day."""
    t, _, hes, _, exc = _with_exceptions(spark, tables_dir)
    return trends.feeder_daily_completeness(hes, exc, t.meter_master, std.RULES)


def meter_day_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter-days per stored MDM count, per day."""
    _, _, _, mdm = _base(spark, tables_dir)
    return trends.meter_day_count_histogram(mdm)


def exception_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions per band and HES meter-days missing from MDM, per day."""
    _, _, hes, mdm, exc = _with_exceptions(spark, tables_dir)
    return trends.exception_band_summary(spark, std.START, std.END, hes, mdm, exc, std.RULES)


def _counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = std.tables(spark, tables_dir)
    active = active_keys(t.meter_master, std.RULES)
    return v.successful_hes_readings(t.hes_readings, active, std.START, std.END, std.RULES)


def meter_cadence_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active meter's reading interval inferred from its reading gaps."""
    return cadence.cadence_profile(_counted(spark, tables_dir))


def meter_comm_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communication sessions split by silences over two hours."""
    return cadence.comm_sessions(_counted(spark, tables_dir))


def late_arrivals_after_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, readings that arrived after the nightly run and the meters they change."""
    t = std.tables(spark, tables_dir)
    active = active_keys(t.meter_master, std.RULES)
    counted = v.successful_hes_readings(
        t.hes_readings, active, std.START, std.END, std.RULES, keep=("received_at",)
    )
    return cadence.late_arrivals_after_cutoff(spark, counted, std.START, std.END)


def _meter_grid(t, active, counted):
    """Each meter's interval and clock offset, inferred from its readings or its vendor's default."""
    inferred = cadence.cadence_profile(counted).filter(F.col("cadence_min") > 0)
    aligned = cadence.grid_alignment(counted, inferred)
    vendor_default = (
        t.meter_master.filter(F.col("mtr_number").isNotNull())
        .join(F.broadcast(t.hes_vendors.select("vendor_id", "default_cadence_min")), "vendor_id", "inner")
        .groupBy("mtr_number")
        .agg(F.min("default_cadence_min").cast("long").alias("cadence_min"))
        .withColumn("offset_us", F.lit(0).cast("long"))
        .join(aligned.select("mtr_number"), "mtr_number", "left_anti")
    )
    return aligned.unionByName(vendor_default)


def _slot_inputs(spark: SparkSession, tables_dir: str):
    t = std.tables(spark, tables_dir)
    active = active_keys(t.meter_master, std.RULES)
    counted = v.successful_hes_readings(t.hes_readings, active, std.START, std.END, std.RULES)
    hes = v.hes_daily_counts(t.hes_readings, active, std.START, std.END, std.RULES)
    mdm = v.mdm_daily_counts(t.mdm_readings, active, std.START, std.END)
    meter_days = hes.select("read_date", "mtr_number").unionByName(mdm.select("read_date", "mtr_number")).distinct()
    hes_slots = counted.select("read_date", "mtr_number", F.col("meter_time").alias("slot_time"))
    mdm_slots = (
        v.labelled_mdm_readings(t.mdm_readings, active, std.START, std.END)
        .filter(F.col("lp_time").isNotNull())
        .select("read_date", "mtr_number", F.col("lp_time").alias("slot_time"))
    )
    return t, active, counted, meter_days, hes_slots, mdm_slots


def missing_slots_by_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected intervals of reporting meter-days that neither feed holds.

    A meter's interval and clock offset are inferred from its own readings;
    where they cannot be inferred its vendor's default interval is used on
    the midnight grid. Meter-days are those either feed counts; a slot is
    held when either feed has that meter at that exact time, in MDM under
    any day label.
    """
    t, active, counted, meter_days, hes_slots, _ = _slot_inputs(spark, tables_dir)
    stored = filter_time_range(t.mdm_readings, "lp_time", std.START, std.END)
    held = (
        hes_slots.select("mtr_number", "slot_time")
        .unionByName(stored.select("mtr_number", F.col("lp_time").alias("slot_time")))
        .distinct()
    )
    return cadence.missing_slots(meter_days, _meter_grid(t, active, counted), held)


def cadence_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting meter-day: slots expected on the meter's own grid and those each feed holds."""
    t, active, counted, meter_days, hes_slots, mdm_slots = _slot_inputs(spark, tables_dir)
    return cadence.cadence_completeness(meter_days, _meter_grid(t, active, counted), hes_slots, mdm_slots)
