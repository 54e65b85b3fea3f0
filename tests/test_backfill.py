import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterqa import schemas
from meterqa.jobs import backfill as jobs
from meterqa.jobs import standard as std
from meterqa.jobs.validation import HES_DAILY_COUNTS_SQL, INCOMPLETE_METERS_SQL, MDM_DAILY_COUNTS_SQL, RUN_SUMMARY_SQL
from meterqa.operators.sinks import read_days
from meterqa.plans import backfill as b
from meterqa.sources.tables import MeterTables, read_tables
from tests.oracle import assert_matches_sql, normalise, spark_rows


def _store(scratch_dir):
    return b.OutputStore(os.path.join(scratch_dir, "store"))


def _snapshot(spark, store):
    hes, mdm, exc = store.read(spark)
    return [normalise(spark_rows(df)[1]) for df in (hes, mdm, exc)]


def test_validate_range_stores_exact_outputs(spark, sf001, scratch_dir):
    store = _store(scratch_dir)
    summary = jobs.validate_range(spark, sf001, store)
    assert_matches_sql(summary, RUN_SUMMARY_SQL, sf001)
    hes, mdm, exc = store.read(spark)
    assert_matches_sql(hes.select("read_date", "mtr_number", "hes_cnt"), HES_DAILY_COUNTS_SQL, sf001)
    assert_matches_sql(mdm.select("read_date", "mtr_number", "blp_cnt"), MDM_DAILY_COUNTS_SQL, sf001)
    assert_matches_sql(exc.select("read_date", "mtr_number", "rn"), INCOMPLETE_METERS_SQL, sf001)
    days = [r.read_date for r in summary.collect()]
    stored = b.stored_summary(spark, store, days)
    assert normalise(spark_rows(stored)[1]) == normalise(spark_rows(summary)[1])
    before = _snapshot(spark, store)
    jobs.validate_range(spark, sf001, store).collect()
    assert _snapshot(spark, store) == before


def test_validate_day_replaces_only_that_day_and_clears_it(spark, sf001, scratch_dir):
    store = _store(scratch_dir)
    tables = read_tables(spark, sf001)
    b.validate_range(spark, tables, std.START, std.END, std.RULES, store).collect()
    before = _snapshot(spark, store)
    day = dt.date(2024, 2, 29)
    # The day's readings vanish from both feeds: the stored day must end empty.
    emptied = MeterTables(
        meter_master=tables.meter_master,
        hes_readings=tables.hes_readings.filter(F.to_date("meter_time") != F.lit(day)),
        mdm_readings=tables.mdm_readings.filter(F.col("lp_date") != F.lit("20240229")),
    )
    rows = b.validate_day(spark, emptied, day, std.RULES, store).collect()
    assert [tuple(r) for r in rows] == [(day, 0, 0, 0)]
    after = _snapshot(spark, store)
    for old, new in zip(before, after):
        assert [r for r in new if r[0] == day] == []
        assert [r for r in new if r[0] != day] == [r for r in old if r[0] != day]
    # Recomputing the day from the full tables restores the original state.
    b.validate_day(spark, tables, day, std.RULES, store).collect()
    assert _snapshot(spark, store) == before


def test_validate_day_job_matches_summary(spark, sf001, scratch_dir):
    store = _store(scratch_dir)
    assert_matches_sql(jobs.validate_day(spark, sf001, store), jobs.VALIDATE_DAY_SQL, sf001)


def test_start_after_end_writes_nothing(spark, sf0001, scratch_dir):
    store = _store(scratch_dir)
    tables = read_tables(spark, sf0001)
    with pytest.raises(ValueError):
        b.validate_range(spark, tables, "2024-03-02", "2024-03-01", std.RULES, store)
    assert not os.path.exists(store.root)


def test_day_tables(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    out = jobs.validate_range_day_tables(spark, sf001, root)
    assert_matches_sql(out, jobs.VALIDATE_RANGE_DAY_TABLES_SQL, sf001)
    rows = out.collect()
    assert len(rows) == 84
    assert len({r.table_name for r in rows}) == 84
    by_name = {r.table_name: r for r in rows}
    exc = spark.read.parquet(os.path.join(root, "blp_day29"))
    assert exc.columns == ["mtr_number", "rn"]
    assert exc.count() == by_name["blp_day29"].rows
    hes = spark.read.parquet(os.path.join(root, "day13_hes_blp"))
    assert hes.columns == ["mtr_number", "hes_cnt"]
    assert hes.count() == by_name["day13_hes_blp"].rows
    tables = read_tables(spark, sf001)
    with pytest.raises(ValueError):
        b.validate_range_day_tables(spark, tables, std.START, std.END, std.RULES, os.path.join(scratch_dir, "x"), os.path.join(scratch_dir, "y"))
    assert not os.path.exists(os.path.join(scratch_dir, "x"))


@pytest.mark.parametrize("job,sql,key", [
    (jobs.hes_feed_quality_report, jobs.HES_FEED_QUALITY_SQL, "meter_number"),
    (jobs.mdm_feed_quality_report, jobs.MDM_FEED_QUALITY_SQL, "mtr_number"),
])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_feed_quality_split(spark, request, scratch_dir, tables, job, sql, key):
    tables_dir = request.getfixturevalue(tables)
    root = os.path.join(scratch_dir, "q")
    report = job(spark, tables_dir, root)
    assert_matches_sql(report, sql, tables_dir)
    quarantine = spark.read.parquet(os.path.join(root, "quarantine"))
    clean = spark.read.parquet(os.path.join(root, "clean"))
    assert quarantine.filter(F.col("reason") == "ok").count() == 0
    assert "reason" not in clean.columns
    total = spark.read.parquet(os.path.join(tables_dir, "hes_readings.parquet" if key == "meter_number" else "mdm_readings.parquet")).count()
    assert quarantine.count() + clean.count() == total


def test_read_days_prunes_partitions(spark, sf0001, scratch_dir):
    store = _store(scratch_dir)
    jobs.validate_range(spark, sf0001, store).collect()
    df = read_days(spark, store.exceptions, schemas.EXCEPTIONS, [dt.date(2024, 2, 29)])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "read_date" in plan


def test_only_the_named_days_are_read(spark):
    days = [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 4)]
    times = [dt.datetime(2024, 2, 27, 23, 59), dt.datetime(2024, 2, 28), dt.datetime(2024, 2, 29, 23, 59), dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 4, 12), None]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert sorted(r.t for r in rows.filter(b.on_days("t", days)).collect()) == [times[1], times[2], times[4]]
