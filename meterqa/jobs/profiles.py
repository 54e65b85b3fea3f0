"""Jobs on energy values: merged and gapless load profiles, and repairs of what MDM stores.

Each stores its tables in a fresh folder under the session's shared checkpoint
folder, unless a caller passes one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterqa.functions.dates import days_between
from meterqa.jobs import standard as std
from meterqa.jobs.analysis import ACTIVE_ROW_SQL, METER_CADENCE_PROFILE_SQL
from meterqa.jobs.audits import hes_quality_tagged, mdm_quality_tagged
from meterqa.jobs.validation import ACTIVE_KEYS_SQL, COUNTED_HES_ROWS_SQL, INCOMPLETE_METERS_SQL, MDM_DAILY_COUNTS_SQL
from meterqa.operators.filters import active_keys
from meterqa.operators.sinks import replace_days, replace_found_days, sink_append
from meterqa.plans import cadence, feeds, profile, repairs
from meterqa.plans import validation as v
from meterqa.rules import ValidationRules

FEED_VALUES_SQL = f"""
WITH h AS (SELECT mtr_number, meter_time AS t,
                  arg_max(block_kwh, (received_at, block_kwh)) FILTER (WHERE block_kwh IS NOT NULL AND NOT isnan(block_kwh)) AS hes_kwh
           FROM ({COUNTED_HES_ROWS_SQL}) c GROUP BY 1, 2),
m AS (SELECT mtr_number, lp_time AS t,
             arg_max(block_kwh, (load_ts, block_kwh)) FILTER (WHERE block_kwh IS NOT NULL AND NOT isnan(block_kwh)) AS mdm_kwh
      FROM mdm_readings
      WHERE lp_time >= TIMESTAMP '{std.START} 00:00:00' AND lp_time < TIMESTAMP '{std.END}' + INTERVAL 1 DAY
        AND mtr_number IN ({ACTIVE_KEYS_SQL})
      GROUP BY 1, 2)
SELECT CAST(t AS DATE) AS read_date, mtr_number, t AS interval_time, h.mtr_number IS NOT NULL AS in_hes,
       m.mtr_number IS NOT NULL AS in_mdm, hes_kwh, mdm_kwh
FROM h FULL JOIN m USING (mtr_number, t)
"""

MERGED_LOAD_PROFILE_SQL = f"""
SELECT read_date, mtr_number, interval_time, COALESCE(mdm_kwh, hes_kwh) AS block_kwh,
       CASE WHEN mdm_kwh IS NOT NULL THEN 'mdm' WHEN hes_kwh IS NOT NULL THEN 'hes' END AS value_source, in_hes, in_mdm
FROM ({FEED_VALUES_SQL}) x
"""

HES_MDM_ENERGY_MISMATCH_SQL = f"""
SELECT read_date, mtr_number, COUNT(*)::BIGINT AS compared, COUNT(*) FILTER (WHERE hes_kwh <> mdm_kwh)::BIGINT AS differing,
       SUM(hes_kwh) AS hes_kwh, SUM(mdm_kwh) AS mdm_kwh
FROM ({FEED_VALUES_SQL}) x WHERE hes_kwh IS NOT NULL AND mdm_kwh IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE hes_kwh <> mdm_kwh) > 0
"""

# Lays out every slot between a meter's first and last, then looks for the nearest values on both sides.
GAPLESS_PROFILE_SQL = f"""
WITH s AS (SELECT p.mtr_number, c.cadence_min AS c, time_bucket(to_minutes(c.cadence_min), interval_time) AS slot,
                  arg_min(block_kwh, interval_time) AS v
           FROM ({MERGED_LOAD_PROFILE_SQL}) p JOIN ({METER_CADENCE_PROFILE_SQL}) c USING (mtr_number)
           WHERE block_kwh IS NOT NULL AND c.cadence_min IN (15, 30, 60) GROUP BY 1, 2, 3),
grid AS (SELECT mtr_number, c, unnest(generate_series(MIN(slot), MAX(slot), to_minutes(c))) AS slot FROM s GROUP BY 1, 2),
f AS (SELECT grid.mtr_number, grid.c, grid.slot, s.v, CASE WHEN s.v IS NOT NULL THEN grid.slot END AS held
      FROM grid LEFT JOIN s ON s.mtr_number = grid.mtr_number AND s.slot = grid.slot),
n AS (SELECT *, last_value(held IGNORE NULLS) OVER b AS t0, last_value(v IGNORE NULLS) OVER b AS v0,
             first_value(held IGNORE NULLS) OVER a AS t1, first_value(v IGNORE NULLS) OVER a AS v1
      FROM f WINDOW b AS (PARTITION BY mtr_number ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    a AS (PARTITION BY mtr_number ORDER BY slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
typical AS (SELECT mtr_number, CAST(slot AS TIME) AS tod, AVG(v) AS mean FROM s GROUP BY 1, 2)
SELECT n.mtr_number, n.slot AS slot_start,
       CASE WHEN v IS NOT NULL THEN v WHEN t1 - t0 - to_minutes(c) <= INTERVAL 2 HOUR
            THEN v0 + (v1 - v0) * epoch(slot - t0) / epoch(t1 - t0) ELSE mean END AS block_kwh,
       CASE WHEN v IS NOT NULL THEN 'measured' WHEN t1 - t0 - to_minutes(c) <= INTERVAL 2 HOUR THEN 'interpolated' ELSE 'typical' END AS method
FROM n LEFT JOIN typical t ON t.mtr_number = n.mtr_number AND t.tod = CAST(n.slot AS TIME)
"""

ESTIMATE_MISSING_READINGS_SQL = f"SELECT * FROM ({GAPLESS_PROFILE_SQL}) g WHERE method <> 'measured'"

FEEDER_LOAD_CURVE_SQL = f"""
SELECT feeder_code, date_trunc('hour', slot_start) AS hour_start, COUNT(DISTINCT mtr_number)::BIGINT AS meters,
       SUM(block_kwh) AS kwh, COALESCE(SUM(block_kwh) FILTER (WHERE method <> 'measured'), 0) AS estimated_kwh
FROM ({GAPLESS_PROFILE_SQL}) g
JOIN (SELECT DISTINCT mtr_number, feeder_code FROM meter_master WHERE {ACTIVE_ROW_SQL}) f USING (mtr_number)
WHERE block_kwh IS NOT NULL GROUP BY 1, 2
"""

# Counts anew at every moment something arrived.
EXCEPTION_HISTORY_SQL = f"""
WITH h AS (SELECT read_date, mtr_number, MIN(received_at) AS at FROM ({COUNTED_HES_ROWS_SQL}) c GROUP BY 1, 2),
m AS (SELECT h.read_date, mtr_number, lp_time, load_ts, h.at AS read_at
      FROM mdm_readings JOIN h USING (mtr_number) WHERE lp_date = strftime(h.read_date, '%Y%m%d')),
t AS (SELECT DISTINCT read_date, mtr_number, GREATEST(load_ts, read_at, read_date + INTERVAL 1 DAY) AS moment FROM m),
s AS (SELECT t.read_date, t.mtr_number, t.moment, COUNT(DISTINCT lp_time) AS n
      FROM t JOIN m ON m.read_date = t.read_date AND m.mtr_number = t.mtr_number AND m.load_ts <= t.moment GROUP BY 1, 2, 3),
l AS (SELECT *, n < 48 OR n BETWEEN 49 AND 95 AS listed FROM s),
c AS (SELECT *, LAG(listed, 1, false) OVER (PARTITION BY read_date, mtr_number ORDER BY moment) AS was FROM l),
p AS (SELECT *, LEAD(moment) OVER (PARTITION BY read_date, mtr_number ORDER BY moment) AS until FROM c WHERE listed <> was)
SELECT read_date, mtr_number, moment AS listed_from, until AS listed_to FROM p WHERE listed
"""

REPAIR_MDM_FROM_HES_SQL = f"""
WITH lost AS (SELECT DISTINCT read_date, mtr_number, meter_time FROM ({COUNTED_HES_ROWS_SQL}) c
              WHERE NOT EXISTS (SELECT 1 FROM mdm_readings m WHERE m.mtr_number = c.mtr_number AND m.lp_time = c.meter_time)),
a AS (SELECT read_date, mtr_number, COUNT(*) AS n FROM lost GROUP BY 1, 2),
r AS (SELECT e.read_date, e.mtr_number, m.blp_cnt, COALESCE(a.n, 0)::BIGINT AS added
      FROM ({INCOMPLETE_METERS_SQL}) e JOIN ({MDM_DAILY_COUNTS_SQL}) m USING (read_date, mtr_number)
      LEFT JOIN a USING (read_date, mtr_number))
SELECT *, blp_cnt + added AS repaired_cnt, NOT (blp_cnt + added < 48 OR blp_cnt + added BETWEEN 49 AND 95) AS cleared FROM r
"""


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """``df``, written by day and read again."""
    sink_append(df, folder, ["read_date"])
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def _feed_values(spark: SparkSession, tables_dir: str, rules: ValidationRules = std.RULES) -> DataFrame:
    t = std.tables(spark, tables_dir)
    return profile.feed_values(t.hes_readings, t.mdm_readings, active_keys(t.meter_master, rules), std.START, std.END, rules)


def merged_load_profile(spark: SparkSession, tables_dir: str, root: str | None = None, rules: ValidationRules = std.RULES) -> DataFrame:
    """One clean load profile from both feeds, stored by day."""
    root = root or std.new_run_dir(spark, "load-profile")
    return _stored(profile.merged_load_profile(_feed_values(spark, tables_dir, rules)), f"{root}/merged")


def hes_mdm_energy_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter-days on which MDM stores other energy values than the head-end delivered."""
    return profile.energy_mismatch(_feed_values(spark, tables_dir))


def gapless_load_profile(spark: SparkSession, tables_dir: str, root: str | None = None, rules: ValidationRules = std.RULES) -> DataFrame:
    """Measured and estimated slots of every meter with a regular interval, stored by day."""
    root = root or std.new_run_dir(spark, "gapless-profile")
    merged = merged_load_profile(spark, tables_dir, root, rules)
    read = merged.filter("in_hes").select("read_date", "mtr_number", F.col("interval_time").alias("meter_time"))
    profile.measured_slots(merged, cadence.cadence_profile(read)).write.parquet(f"{root}/measured")
    return _stored(profile.gapless_profile(spark.read.parquet(f"{root}/measured")), f"{root}/gapless")


def estimate_missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated energy of every interval that neither feed holds; the whole profile is stored."""
    gapless = gapless_load_profile(spark, tables_dir)
    return gapless.filter(F.col("method") != profile.MEASURED).drop("read_date")


def feeder_load_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly energy per feeder from measured and estimated slots."""
    registry = std.tables(spark, tables_dir).meter_master
    return profile.feeder_load_curve(gapless_load_profile(spark, tables_dir), registry, std.RULES)


def exception_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each meter-day was on the exception list, over all arrivals."""
    t = std.tables(spark, tables_dir)
    return repairs.exception_history(t.hes_readings, t.mdm_readings, active_keys(t.meter_master, std.RULES), std.START, std.END, std.RULES)


def repair_mdm_from_hes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Adds successful head-end readings to incomplete MDM days; the exceptions before and after.

    ``root/mdm_readings`` gets the repaired table, partitioned by day of
    reading: every MDM row as it was, repeats included, and the added readings.
    These are also stored by themselves, under ``root/added``. A rerun replaces
    both, and a run on the repaired table finds nothing to add.
    """
    root = root or std.new_run_dir(spark, "mdm-repair")
    t = std.tables(spark, tables_dir)
    run = std.new_run_dir(spark, "mdm-repair-values")
    values = _stored(_feed_values(spark, tables_dir).filter("in_hes"), f"{run}/values")
    v.mdm_daily_counts(t.mdm_readings, active_keys(t.meter_master, std.RULES), std.START, std.END).write.parquet(f"{run}/counts")
    counts = spark.read.parquet(f"{run}/counts")
    added = repairs.missing_readings(values, counts, std.RULES)
    replace_days(added, f"{root}/added", days_between(std.START, std.END))
    stored = spark.read.schema(added.schema).parquet(f"{root}/added")
    replace_found_days(repairs.repaired_table(t.mdm_readings, stored), f"{root}/mdm_readings")
    return repairs.repair_report(values, counts, stored, std.RULES)


def recover_rejected_rows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Repairs rejected rows of both feeds that only their formatting spoils.

    Rows go to ``root/<feed>``, partitioned by ``outcome``: ``repaired`` ones
    with their original text, the others in ``quarantine`` with their reason.
    """
    root = root or std.new_run_dir(spark, "recovered-rows")
    reports = []
    for feed, tagged, fixes, reason, key, time in (
        ("hes", hes_quality_tagged(spark, tables_dir), repairs.hes_repairs(std.RULES), feeds.hes_row_reason(std.START, std.END, std.RULES), "meter_number", "meter_time"),
        ("mdm", mdm_quality_tagged(spark, tables_dir), repairs.mdm_repairs(), feeds.mdm_row_reason(), "mtr_number", "lp_time"),
    ):
        rejected = repairs.repaired_rows(tagged, fixes, reason)
        rejected.write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/{feed}")
        stored = spark.read.schema(rejected.schema).parquet(f"{root}/{feed}")
        reports.append(repairs.recovery_report(stored, tagged, key, time).select(F.lit(feed).alias("feed"), "reason", "rows", "repaired_rows", "new_readings"))
    return reports[0].unionByName(reports[1])
