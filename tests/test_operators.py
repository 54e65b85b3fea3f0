"""Building blocks on small rows built here, with nulls, repeats and keys that differ only by case or spaces."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterqa.functions import dates
from meterqa.operators import counts, filters, joins, sinks

D1, D2 = dt.date(2024, 2, 28), dt.date(2024, 2, 29)


@pytest.fixture
def registry(spark):
    rows = [
        ("A1", 1, D1, "smart"),
        ("A1", 1, D1, "smart"),
        ("B2", 1, None, "smart"),
        ("C3", 0, D1, "smart"),
        ("D4", 1, D1, "SMART"),
        ("E5", 1, D1, "smart "),
        ("F6", 2, D1, "smart"),
        ("F6", 1, D2, "smart"),
        (None, 1, D1, "smart"),
        ("a1", 1, D1, "smart"),
    ]
    return spark.createDataFrame(rows, "mtr_number string, record_status int, mtr_installed_date date, mtr_entry_type string")


@pytest.fixture
def readings(spark):
    t = dt.datetime(2024, 2, 29, 10, 0)
    rows = [("A1", t), ("A1", t), ("A1", None), ("F6", t), ("a1", t), (" A1", t), (None, t), ("Z9", t)]
    return spark.createDataFrame(rows, "mtr_number string, meter_time timestamp_ntz")


def test_active_meters_exact_and_distinct(spark, registry):
    from meterqa.rules import ValidationRules

    rules = ValidationRules(entry_type="smart")
    got = sorted(r[0] for r in filters.active_meters(registry, rules).collect())
    assert got == ["A1", "F6", "a1"]
    assert sorted(r[0] for r in filters.active_keys(registry, rules).collect()) == ["A1", "A1", "F6", "a1"]


def test_semi_and_broadcast_joins_agree_and_never_multiply(spark, registry, readings):
    from meterqa.rules import ValidationRules

    keys = filters.active_keys(registry, ValidationRules(entry_type="smart"))
    semi = sorted(map(tuple, joins.semi_join_active(readings, keys).collect()), key=str)
    bcast = sorted(map(tuple, joins.broadcast_join_active(readings, keys).collect()), key=str)
    assert semi == bcast
    assert semi == sorted(map(tuple, joins.broadcast_join_active(readings, keys, most=1).collect()), key=str)
    assert [r[0] for r in semi].count("A1") == 3
    assert {r[0] for r in semi} == {"A1", "F6", "a1"}
    renamed = readings.withColumnRenamed("mtr_number", "meter_number")
    assert joins.semi_join_active(renamed, keys, key="meter_number").count() == len(semi)


def test_meter_lookup_keeps_every_reading(spark):
    readings = spark.createDataFrame([("A1", 1), ("A1", 1), ("a1", 2), (None, 3)], "mtr_number string, n int")
    vendors = spark.createDataFrame([("A1", "x"), ("B2", None)], "mtr_number string, vendor string")
    found = sorted(map(tuple, joins.look_up_meters(readings.withColumnRenamed("mtr_number", "m"), vendors, "m").collect()), key=str)
    assert found == [("A1", 1, "x"), ("A1", 1, "x"), ("a1", 2, None), (None, 3, None)]


def test_large_registry_spreads_a_hot_meter(spark):
    # Without a broadcast, one meter's readings must not all meet in one task.
    hot = spark.range(2000).select(F.lit("A1").alias("mtr_number"), "id")
    keys = spark.createDataFrame([("A1",)], "mtr_number string")
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = joins.semi_join_active(hot, keys).groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in rows) == 2000
        assert max(r["count"] for r in rows) < 1000
    finally:
        for k, value in old.items():
            spark.conf.set(k, value)


def test_join_on_day_and_meter_parses_labels(spark):
    hes = spark.createDataFrame([(D2, "A1", 48), (D1, "A1", 10)], "read_date date, mtr_number string, hes_cnt long")
    mdm = spark.createDataFrame(
        [("20240229", "A1", 47), ("2024-02-28", "A1", 3), (None, "A1", 1)], "lp_date string, mtr_number string, blp_cnt long"
    )
    out = joins.join_on_day_and_meter(hes, mdm, mdm_day_col="lp_date").collect()
    assert [(r.read_date, r.mtr_number, r.hes_cnt, r.blp_cnt) for r in out] == [(D2, "A1", 48, 47)]


def test_distinct_and_counts(spark, readings):
    distinct = counts.distinct_readings(readings, ["mtr_number", "meter_time"])
    assert distinct.count() == 7
    per_meter = {r.mtr_number: r.cnt for r in counts.count_per_meter(distinct).collect()}
    # A null time counts as one reading once repeats are collapsed.
    assert per_meter["A1"] == 2 and per_meter[None] == 1
    days = readings.withColumn("read_date", dates.reading_date("meter_time"))
    by_day = {(r.read_date, r.mtr_number): r.n for r in counts.count_distinct_per_day(days, "meter_time", "n").collect()}
    assert by_day[(D2, "A1")] == 1 and by_day[(None, "A1")] == 0
    nulls = {(r.read_date, r.mtr_number): r.n for r in counts.count_distinct_per_day(days, "meter_time", "n", count_null_slot=True).collect()}
    assert nulls[(None, "A1")] == 1
    assert counts.distinct_meter_days(days).count() == 7


def test_numbering_binary_order(spark):
    keys = ["b", "B", "a", "Ä", "A1", "a1"]
    df = spark.createDataFrame([(D2, k) for k in keys] + [(D1, "z")], "read_date date, mtr_number string")
    per_day = {r.mtr_number: r.rn for r in counts.number_rows_per_day(df).filter(F.col("read_date") == D2).collect()}
    assert [k for k, _ in sorted(per_day.items(), key=lambda kv: kv[1])] == sorted(keys)
    assert sorted(per_day.values()) == list(range(1, 7))
    whole = {r.mtr_number: r.rn for r in counts.number_rows(df).collect()}
    assert whole["A1"] == 1 and whole["z"] == 6 and whole["Ä"] == 7


def test_filters_and_projection(spark):
    df = spark.createDataFrame(
        [("A1", dt.datetime(2024, 2, 29, 0, 0), "Success", "Successfully Completed", "20240229", 47),
         ("A1", dt.datetime(2024, 3, 1, 0, 0), "Success", "Successfully Completed", "20240301", 48),
         ("A1", dt.datetime(2024, 2, 29, 23, 59, 59, 999999), "Success ", "Successfully Completed", " 20240229", 95),
         ("A1", None, None, None, None, 96)],
        "meter_number string, meter_time timestamp_ntz, status string, status_message string, lp_date string, blp_cnt long",
    )
    assert filters.filter_time_range(df, "meter_time", D2, D2).count() == 2
    from meterqa.rules import ValidationRules

    assert filters.filter_successful(df, ValidationRules(entry_type="x")).count() == 2
    assert filters.filter_day_keys(df, "lp_date", dates.day_keys(D2, D2)).count() == 1
    assert sorted(r.blp_cnt for r in filters.filter_incomplete(df, "blp_cnt", (48, 96)).collect()) == [47, 95]
    assert filters.project_columns(df, {"meter_number": "mtr_number", "blp_cnt": "n"}).columns == ["mtr_number", "n"]
    days = df.withColumn("read_date", dates.reading_date("meter_time"))
    assert filters.day_slice(days, D2).count() == 2 and "read_date" not in filters.day_slice(days, D2).columns


def test_date_functions(spark):
    df = spark.createDataFrame([("20240229",), ("20240230",), (" 20240229",), ("2024-02-29",), (None,), ("2024022",)], "k string")
    parsed = [r.d for r in df.select(dates.parse_day_key("k").alias("d")).collect()]
    assert parsed == [D2, None, None, None, None, None]
    one = spark.createDataFrame([(D2,)], "d date")
    assert one.select(dates.format_day_key("d")).first()[0] == "20240229"
    assert one.select(dates.format_day_key("d", "yyyy-MM-dd")).first()[0] == "2024-02-29"
    assert dates.day_table_name("2024-03-07", "day{n}_hes_blp") == "day7_hes_blp"
    assert [r.read_date for r in dates.date_spine(spark, D1, "20240301").collect()] == [D1, D2, dt.date(2024, 3, 1)]
    with pytest.raises(ValueError):
        dates.date_spine(spark, D2, D1)
    lo, hi = dates.day_bounds(D2, D2)
    assert one.select(lo.alias("lo"), hi.alias("hi")).first() == (dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1))


def test_generic_sinks(spark, scratch_dir):
    df = spark.createDataFrame([(D1, "A1", 1), (D2, "A1", 2)], "read_date date, mtr_number string, n long")
    target = os.path.join(scratch_dir, "t")
    sinks.sink_append(df, target, ["read_date"])
    sinks.sink_append(df.filter(F.col("read_date") == D2), target, ["read_date"])
    assert spark.read.parquet(target).count() == 3
    whole = os.path.join(scratch_dir, "w")
    sinks.sink_overwrite(df, whole, writers=1)
    sinks.sink_overwrite(df.filter(F.col("read_date") == D1), whole, writers=1)
    assert spark.read.parquet(whole).count() == 1
    with pytest.raises(ValueError):
        sinks.day_table_names([dt.date(2024, 2, 12), dt.date(2024, 3, 12)], "blp_day{n}")


def test_numbering_spreads_a_hot_day(spark):
    import random

    rng = random.Random(5)
    keys = [f"K{rng.randrange(10**8):08d}" for _ in range(6000)]
    keys = sorted(set(keys))
    rows = [(D2 if i % 5 else D1, k) for i, k in enumerate(keys)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "read_date date, mtr_number string").repartition(11)
    got = {(r.read_date, r.mtr_number): r.rn for r in counts.number_rows_per_day(df, partitions=7).collect()}
    expected = {}
    for day in (D1, D2):
        for i, k in enumerate(sorted(k for d, k in rows if d == day), start=1):
            expected[(day, k)] = i
    assert got == expected
    whole = {r.mtr_number: r.rn for r in counts.number_rows(df.select("mtr_number"), partitions=5).collect()}
    assert whole == {k: i for i, k in enumerate(sorted(k for _, k in rows), start=1)}


def test_key_with_a_final_line_break_is_not_clean(spark):
    from meterqa.functions.keys import is_clean_key

    df = spark.createDataFrame([("KV1",), ("KV1\n",)], "k string")
    assert [r[0] for r in df.select(is_clean_key("k")).collect()] == [True, False]


def test_stream_sources_find_folders_by_any_path(spark, tmp_path):
    from meterqa.streaming.sources import is_folder

    (tmp_path / "file").touch()
    assert is_folder(spark, str(tmp_path)) and is_folder(spark, f"file://{tmp_path}")
    assert not is_folder(spark, f"file://{tmp_path}/file") and not is_folder(spark, str(tmp_path / "none"))


def test_numbers_stay_unique_with_further_columns(spark):
    rows = spark.range(400_000).selectExpr("cast(id * 7919 % 400009 as string) as mtr_number", "id % 3 as read_date", "repeat('x', 40) as note").repartition(9)
    out = counts.number_rows_per_day(rows, partitions=12).groupBy("read_date").agg(F.count("*").alias("n"), F.count_distinct("rn").alias("d"), F.max("rn").alias("m"))
    assert all(r.n == r.d == r.m for r in out.collect())
