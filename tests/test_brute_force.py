"""Checks of queries without SQL against small brute-force computations."""

import datetime as dt
import os
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from meterqa.jobs import analysis, audits
from meterqa.plans import cadence
from tests.oracle import normalise


def _brute_key_anomalies(tables_dir):
    mm = pd.read_parquet(os.path.join(tables_dir, "meter_master.parquet"))
    registered = set(mm["mtr_number"].dropna())
    out = []
    for source, table, col in (("hes", "hes_readings", "meter_number"), ("mdm", "mdm_readings", "mtr_number")):
        df = pd.read_parquet(os.path.join(tables_dir, f"{table}.parquet"), columns=[col])
        for key, rows in df[col].dropna().value_counts().items():
            n = unicodedata.normalize("NFKC", key).strip().upper()
            if n != key or not n.isascii():
                out.append((source, key, n, int(rows), n in registered))
    return normalise(out)


def test_meter_key_anomalies(spark, sf001, odd):
    for tables_dir in (sf001, odd):
        got = normalise(tuple(r) for r in audits.meter_key_anomalies(spark, tables_dir).collect())
        assert got == _brute_key_anomalies(tables_dir)
        assert got, "the tables hold malformed keys"


def test_missing_slots_brute_force(spark):
    # Made-up meter-days: a 15-minute meter offset by 7 minutes, and a 30-minute one.
    day = dt.date(2024, 2, 29)
    meter_days = spark.createDataFrame([(day, "A1"), (day, "B2")], "read_date date, mtr_number string")
    grid = spark.createDataFrame(
        [("A1", 15, 7 * 60_000_000), ("B2", 30, 0)], "mtr_number string, cadence_min long, offset_us long"
    )
    midnight = dt.datetime(2024, 2, 29)
    held_rows = [("A1", midnight + dt.timedelta(minutes=7 + 15 * k)) for k in range(96) if k % 3]
    held_rows += [("B2", midnight + dt.timedelta(minutes=30 * k)) for k in range(48) if k != 5]
    held_rows += [("B2", midnight + dt.timedelta(minutes=31))]
    held = spark.createDataFrame(held_rows, "mtr_number string, slot_time timestamp_ntz")
    got = {(r.mtr_number, r.slot_time) for r in cadence.missing_slots(meter_days, grid, held).collect()}
    expected = {("A1", midnight + dt.timedelta(minutes=7 + 15 * k)) for k in range(96) if k % 3 == 0}
    expected |= {("B2", midnight + dt.timedelta(minutes=150))}
    assert got == expected


def test_missing_slots_job_runs(spark, sf001):
    df = analysis.missing_slots_by_cadence(spark, sf001)
    assert df.columns == ["read_date", "mtr_number", "slot_time", "cadence_min"]
    rows = df.filter(F.col("read_date") == F.lit(dt.date(2024, 2, 29))).count()
    assert rows > 0
    stored = spark.read.parquet(f"{sf001}/mdm_readings.parquet").withColumnRenamed("lp_time", "slot_time")
    assert df.join(stored, ["mtr_number", "slot_time"], "left_semi").isEmpty(), "MDM holds the slot under some label"


def test_cadence_completeness_brute_force(spark):
    # Made-up meter-days on a 15-minute grid offset by 7 minutes, with off-grid and repeated slots.
    day = dt.date(2024, 2, 29)
    midnight = dt.datetime(2024, 2, 29)
    meter_days = spark.createDataFrame([(day, "A1")], "read_date date, mtr_number string")
    grid = spark.createDataFrame([("A1", 15, 7 * 60_000_000)], "mtr_number string, cadence_min long, offset_us long")
    on = [midnight + dt.timedelta(minutes=7 + 15 * k) for k in range(96)]
    hes_rows = [(day, "A1", t) for t in on[:50]] + [(day, "A1", on[0])] + [(day, "A1", midnight + dt.timedelta(minutes=8))]
    mdm_rows = [(day, "A1", t) for t in on[10:40]] + [(day, "A1", midnight + dt.timedelta(minutes=3))]
    schema = "read_date date, mtr_number string, slot_time timestamp_ntz"
    out = cadence.cadence_completeness(
        meter_days, grid, spark.createDataFrame(hes_rows, schema), spark.createDataFrame(mdm_rows, schema)
    ).collect()
    assert [tuple(r) for r in out] == [(day, "A1", 15, 96, 50, 30, 30 / 96)]


def test_cadence_completeness_job(spark, sf001):
    rows = analysis.cadence_completeness(spark, sf001).collect()
    assert rows
    assert all(0 <= r.mdm_slots <= r.expected_slots and 0 <= r.hes_slots <= r.expected_slots for r in rows)
