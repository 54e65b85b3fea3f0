"""Streams fed over several files, in and out of arrival order, stopped and resumed from their checkpoint."""

import datetime as dt
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from meterqa import schemas
from meterqa.jobs import standard as std
from meterqa.jobs import streams
from meterqa.jobs.validation import HES_DAILY_COUNTS_SQL
from meterqa.streaming import alerts
from meterqa.streaming import jobs as sj
from meterqa.streaming.sources import read_feed_stream
from tests.oracle import assert_matches_sql

CHUNKS = 4


def _stage(tables_dir, folder, name, order_col, first, last, shuffled=False):
    df = pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet")).sort_values(order_col, kind="stable")
    parts = [df.iloc[i * len(df) // CHUNKS:(i + 1) * len(df) // CHUNKS] for i in range(CHUNKS)]
    for i in [(k + 1) % CHUNKS if shuffled else k for k in range(first, last)]:
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        parts[i].to_parquet(path, index=False)
        t = time.time() + i
        os.utime(path, (t, t))


@pytest.mark.parametrize("kind", ["hes_counts", "hes_counts_out_of_order", "exceptions_out_of_order", "upsert", "dedup", "unstored_out_of_order", "silent_out_of_order"])
def test_resume_from_checkpoint(spark, sf001, scratch_dir, kind):
    feed = os.path.join(scratch_dir, "feed")
    mdm_feed = os.path.join(scratch_dir, "mdm")
    os.makedirs(feed)
    os.makedirs(mdm_feed)
    shuffled = kind.endswith("out_of_order")
    out = os.path.join(scratch_dir, "out")
    ck = os.path.join(scratch_dir, "ck")
    registry = std.tables(spark, sf001).meter_master

    def run():
        hes = read_feed_stream(spark, feed, schemas.HES_READINGS, max_files_per_trigger=1)
        if kind.startswith("hes_counts"):
            sj.stream_hes_daily_counts(hes, registry, std.START, std.END, std.RULES, out, ck)
        elif kind.startswith("exceptions"):
            mdm = read_feed_stream(spark, mdm_feed, schemas.MDM_READINGS, max_files_per_trigger=1)
            sj.stream_incomplete_meters(hes, mdm, registry, std.START, std.END, std.RULES, out, ck)
        elif kind.startswith("unstored"):
            mdm = read_feed_stream(spark, mdm_feed, schemas.MDM_READINGS, max_files_per_trigger=1)
            alerts.stream_unstored_readings(hes, mdm, registry, std.START, std.END, std.RULES, out, ck)
        elif kind.startswith("silent"):
            alerts.stream_silent_meters(hes, registry, std.START, std.END, std.RULES, out, ck)
        elif kind == "upsert":
            sj.stream_upsert_daily_counts(hes, registry, std.START, std.END, std.RULES, out, ck)
        else:
            sj.stream_dedup_hes_readings(hes, out, ck)

    _stage(sf001, feed, "hes_readings", "received_at", 0, 2, shuffled)
    _stage(sf001, mdm_feed, "mdm_readings", "load_ts", 0, 2, shuffled)
    run()
    _stage(sf001, feed, "hes_readings", "received_at", 2, CHUNKS, shuffled)
    _stage(sf001, mdm_feed, "mdm_readings", "load_ts", 2, CHUNKS, shuffled)
    run()
    run()
    if kind.startswith("hes_counts"):
        result, sql = sj.read_stream_counts(spark, out, "hes_cnt"), streams.STREAM_HES_DAILY_COUNTS_SQL
    elif kind.startswith("exceptions"):
        result, sql = sj.read_stream_exceptions(spark, out), streams.STREAM_INCOMPLETE_METERS_SQL
    elif kind.startswith("unstored"):
        result, sql = alerts.read_unstored_readings(spark, out, ended=True), streams.STREAM_UNSTORED_READINGS_SQL
    elif kind.startswith("silent"):
        result, sql = alerts.read_silent_meters(spark, out, ended=True), streams.STREAM_SILENT_METERS_SQL
    elif kind == "upsert":
        result, sql = sj.read_upserted_counts(spark, out), HES_DAILY_COUNTS_SQL
    else:
        result, sql = sj.read_dedup_readings(spark, out), streams.STREAM_DEDUP_HES_READINGS_SQL
    assert_matches_sql(result, sql, sf001)


def _rows(folder, number, name, rows, schema, spark):
    """A file of made-up rows, later than those before."""
    frame = spark.createDataFrame(rows, schema).toPandas()
    path = os.path.join(folder, f"{name}-{number}.parquet")
    pq.write_table(pa.Table.from_pandas(frame, to_arrow_schema(schema), preserve_index=False), path)
    os.utime(path, (number, number))


def _reading(meter, day, hour, arrived, status="Success"):
    return (meter, dt.datetime(2024, 2, day, hour), status, "Successfully Completed", 1.0, arrived, 1, "f")


REGISTRY = [("M1", 1, dt.date(2020, 1, 1), std.SMART_ENTRY_TYPE, 1, "F", dt.datetime(2020, 1, 1)), ("M2", 1, dt.date(2020, 1, 1), std.SMART_ENTRY_TYPE, 1, "F", dt.datetime(2020, 1, 1))]


def test_batches_without_a_countable_row(spark, scratch_dir):
    """Empty files and files of failed reads, first and between others; the stream ends, resumes and counts right."""
    feed, out, ck = (os.path.join(scratch_dir, n) for n in ("feed", "out", "ck"))
    os.makedirs(feed)
    registry = spark.createDataFrame(REGISTRY, schemas.METER_MASTER)
    at = dt.datetime(2024, 2, 13, 1)
    files = [[], [_reading("M1", 13, 0, at, "Failed")], [_reading("M1", 13, 0, at), _reading("M1", 13, 1, at)], [], [_reading("M2", 13, 5, at, "Failed")], [_reading("M1", 13, 2, at), _reading("M1", 13, 1, at)]]
    for last in (3, len(files)):
        for i in range(0 if last == 3 else 3, last):
            _rows(feed, i, "part", files[i], schemas.HES_READINGS, spark)
        hes = read_feed_stream(spark, feed, schemas.HES_READINGS, max_files_per_trigger=1)
        sj.stream_hes_daily_counts(hes, registry, std.START, std.END, std.RULES, out, ck)
        counts = [(r.mtr_number, r.hes_cnt) for r in sj.read_stream_counts(spark, out, "hes_cnt").collect()]
        assert counts == [("M1", 2 if last == 3 else 3)]


def test_alerts_are_raised_while_the_streams_run(spark, scratch_dir):
    feed, mdm_feed, out, ck, silent, silent_ck = (os.path.join(scratch_dir, n) for n in ("feed", "mdm", "out", "ck", "silent", "silent-ck"))
    os.makedirs(feed)
    os.makedirs(mdm_feed)
    registry = spark.createDataFrame(REGISTRY, schemas.METER_MASTER)

    def run():
        hes = read_feed_stream(spark, feed, schemas.HES_READINGS, max_files_per_trigger=1)
        mdm = read_feed_stream(spark, mdm_feed, schemas.MDM_READINGS, max_files_per_trigger=1)
        alerts.stream_unstored_readings(hes, mdm, registry, std.START, std.END, std.RULES, out, ck)
        alerts.stream_silent_meters(hes, registry, std.START, std.END, std.RULES, silent, silent_ck)
        unstored = {(r.mtr_number, r.meter_time.hour) for r in alerts.read_unstored_readings(spark, out).collect()}
        return unstored, {(r.mtr_number, r.silent_since.day) for r in alerts.read_silent_meters(spark, silent).collect()}

    at = dt.datetime(2024, 2, 13, 8)
    _rows(feed, 0, "part", [_reading("M1", 13, 1, at), _reading("M1", 13, 2, at), _reading("M2", 13, 3, at)], schemas.HES_READINGS, spark)
    _rows(mdm_feed, 0, "part", [("M1", "odd label", dt.datetime(2024, 2, 13, 1), 1.0, at)], schemas.MDM_READINGS, spark)
    assert run() == (set(), set())
    # Only one feed has passed the deadline.
    _rows(feed, 1, "part", [_reading("M1", 17, 3, dt.datetime(2024, 2, 17, 4))], schemas.HES_READINGS, spark)
    assert run() == (set(), {("M1", 13), ("M2", 13)})
    _rows(mdm_feed, 1, "part", [("M1", "20240213", dt.datetime(2024, 2, 13, 9), 1.0, dt.datetime(2024, 2, 14))], schemas.MDM_READINGS, spark)
    assert run() == ({("M1", 2), ("M2", 3)}, {("M1", 13), ("M2", 13)})
    # Rows read later correct both, and a stop loses and repeats nothing.
    _rows(mdm_feed, 2, "part", [("M2", None, dt.datetime(2024, 2, 13, 3), 1.0, at)], schemas.MDM_READINGS, spark)
    _rows(feed, 2, "part", [_reading("M2", 14, 3, dt.datetime(2024, 2, 14, 4))], schemas.HES_READINGS, spark)
    assert run() == ({("M1", 2)}, {("M1", 13), ("M2", 14)})
    assert run() == ({("M1", 2)}, {("M1", 13), ("M2", 14)})
