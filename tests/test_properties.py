"""Laws of the validation: repeats and partitioning change nothing, days are independent, plans stay JVM-side."""

import datetime as dt

from pyspark.sql import functions as F

from meterqa.jobs import analysis
from meterqa.jobs import standard as std
from meterqa.operators.filters import active_meters, incomplete_condition
from meterqa.plans import validation as v
from meterqa.sources.tables import MeterTables
from tests.oracle import normalise, spark_rows


def _outputs(tables, start=std.START, end=std.END):
    active = active_meters(tables.meter_master, std.RULES)
    hes = v.hes_daily_counts(tables.hes_readings, active, start, end, std.RULES)
    mdm = v.mdm_daily_counts(tables.mdm_readings, active, start, end)
    return hes, mdm, v.incomplete_meters(hes, mdm, std.RULES)


def _rows(df):
    return normalise(spark_rows(df)[1])


def test_duplicated_and_reshuffled_inputs_change_nothing(spark, sf001):
    t = std.tables(spark, sf001)
    doubled = MeterTables(
        meter_master=t.meter_master.unionByName(t.meter_master),
        hes_readings=t.hes_readings.unionByName(t.hes_readings).repartition(13),
        mdm_readings=t.mdm_readings.unionByName(t.mdm_readings).repartition(7, "lp_time"),
    )
    for a, b in zip(_outputs(t), _outputs(doubled)):
        assert _rows(a) == _rows(b)


def test_range_is_union_of_days(spark, sf001):
    t = std.tables(spark, sf001)
    whole = _outputs(t)
    for day in (dt.date(2024, 2, 12), dt.date(2024, 2, 29), dt.date(2024, 3, 12)):
        single = _outputs(t, day, day)
        for a, b in zip(whole, single):
            assert _rows(a.filter(F.col("read_date") == F.lit(day))) == _rows(b)


def test_rn_runs_from_one_without_gaps(spark, sf001, odd):
    for d in (sf001, odd):
        _, _, exc = _outputs(std.tables(spark, d))
        per_day = exc.groupBy("read_date").agg(
            F.min("rn").alias("lo"), F.max("rn").alias("hi"), F.count(F.lit(1)).alias("n"),
            F.count_distinct("rn").alias("k"),
        ).collect()
        assert per_day
        assert all(r.lo == 1 and r.hi == r.n == r.k for r in per_day)


def test_incomplete_bands_match_literal_rule(spark):
    df = spark.range(0, 201).select(F.col("id").alias("c"))
    got = {r.c for r in df.filter(incomplete_condition(F.col("c"), (48, 96))).collect()}
    assert got == {c for c in range(201) if c < 48 or 49 <= c <= 95}


def _plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_filters_reach_the_scan_and_no_python(spark, sf001):
    hes, mdm, exc = _outputs(std.tables(spark, sf001))
    plan = _plan(hes)
    assert "PushedFilters: [IsNotNull(meter_time), IsNotNull(status)" in plan
    assert "EqualTo(status,Success)" in plan and "EqualTo(status_message,Successfully Completed)" in plan
    assert "GreaterThanOrEqual(meter_time" in plan
    assert "block_kwh" not in plan and "source_file" not in plan
    assert "In(lp_date" in _plan(mdm)
    for df in (hes, mdm, exc):
        p = _plan(df)
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
        assert "MapInPandas" not in p and "PythonMapInArrow" not in p


def test_each_feed_scanned_once_per_output(spark, sf001):
    hes, mdm, _ = _outputs(std.tables(spark, sf001))
    assert _plan(hes).count("hes_readings.parquet") == 1
    assert _plan(mdm).count("mdm_readings.parquet") == 1


def test_large_registry_plan_joins_after_aggregating(spark, sf001):
    # Without a broadcast, the meter join must run on aggregated meter-days, never on raw readings.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hes, mdm, exc = _outputs(std.tables(spark, sf001))
        for df in (hes, mdm, exc):
            plan = _plan(df)
            assert "LeftSemi" not in plan
            assert plan.index("SortMergeJoin") < plan.index("count(distinct")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_only_numbered_lists_are_sorted_across_tasks(spark, sf001):
    assert "rangepartitioning" in _plan(analysis.exceptions_with_context(spark, sf001))
    for job in (analysis.incomplete_streaks, analysis.feeder_daily_completeness, analysis.exception_band_summary):
        assert "rangepartitioning" not in _plan(job(spark, sf001))
