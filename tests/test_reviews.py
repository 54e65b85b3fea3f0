import datetime as dt
import os
import random

import pytest

from meterqa import schemas
from meterqa.jobs import reviews
from meterqa.jobs import standard as std
from meterqa.plans.levels import energy_level_shifts
from meterqa.plans.outages import feeder_outages
from meterqa.plans.registry import mistyped_meters, readings_by_record_in_force
from tests.oracle import assert_matches_sql, duckdb_rows

JOBS = {
    "feeder_outages": reviews.FEEDER_OUTAGES_SQL,
    "readings_by_registry_in_force": reviews.READINGS_BY_REGISTRY_IN_FORCE_SQL,
    "match_mistyped_meters": reviews.MATCH_MISTYPED_METERS_SQL,
    "energy_level_shifts": reviews.ENERGY_LEVEL_SHIFTS_SQL,
    "completeness_rollup": reviews.COMPLETENESS_ROLLUP_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", JOBS)
def test_equals_sql(spark, sf001, name, scale):
    tables_dir = os.path.join(os.path.dirname(sf001), scale)
    assert_matches_sql(getattr(reviews, name)(spark, tables_dir), JOBS[name], tables_dir)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_estimates_lie_near_the_exact_counts(spark, sf001, scale):
    tables_dir = os.path.join(os.path.dirname(sf001), scale)
    exact = {row[:2]: row[2] for row in duckdb_rows(reviews.EXACT_METERS_OF_RANGES_SQL, tables_dir)[1]}
    found = {(r.from_date, r.to_date): r.meters for r in reviews.reporting_meters_any_range(spark, tables_dir).collect()}
    assert found.keys() == exact.keys() and len(exact) == 465
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def _minute(text):
    return dt.datetime.fromisoformat(f"2024-02-12 {text}:00")


def test_outages_equal_a_minute_by_minute_count(spark):
    """Made-up sessions of many meters on two feeders; a meter may hang on both, and one feeder has no code."""
    draw = random.Random(4)
    sessions, feeders = [], []
    for meter in range(60):
        times = sorted(draw.sample(range(0, 1400), 2 * draw.randint(1, 5)))
        if meter % 4 == 0:
            times = sorted({*times, 300, 420})[: len(times) // 2 * 2]
        sessions += [(f"M{meter}", a, b) for a, b in zip(times[::2], times[1::2])]
        feeders += [(f"M{meter}", code) for code in (["A"], [None], ["A", None])[meter % 3]]
    midnight = dt.datetime(2024, 2, 12)
    df = spark.createDataFrame([(m, midnight + dt.timedelta(minutes=a), midnight + dt.timedelta(minutes=b)) for m, a, b in sessions], "mtr_number string, session_start timestamp_ntz, session_end timestamp_ntz")
    found = sorted(((r.feeder_code or "", r.outage_start, r.outage_end, r.max_silent) for r in feeder_outages(df, spark.createDataFrame(feeders, "mtr_number string, feeder_code string")).collect()))
    expected = []
    for feeder in (None, "A"):
        mine = [sorted((a, b) for m, a, b in sessions if m == meter) for meter, code in feeders if code == feeder]
        since = most = None
        for minute in range(1500):
            service = sum(s[0][0] <= minute < s[-1][1] for s in mine)
            silent = sum(b <= minute < a for s in mine for (_, b), (a, _) in zip(s, s[1:]))
            if silent >= 3 and 5 * silent >= service:
                since, most = (minute, silent) if since is None else (since, max(most, silent))
            elif since is not None:
                expected.append((feeder or "", *(midnight + dt.timedelta(minutes=x) for x in (since, minute)), most))
                since = None
    assert found == sorted(expected) and len(found) > 3


def test_registry_record_in_force(spark):
    """Made-up records: a tie, a null that fails, and a reading before the first record."""
    def record(meter, status, hour, installed=dt.date(2020, 1, 1)):
        return (meter, status, installed, std.SMART_ENTRY_TYPE, 1, "F", _minute(hour))

    registry = [record("M1", 1, "06:00"), record("M1", 0, "12:00"), record("M1", 1, "12:00"), record("M1", 1, "18:00", None), record("M2", 1, "00:00"), record(None, 1, "00:00")]
    readings = [("M1", "05:59"), ("M1", "06:00"), ("M1", "06:00"), ("M1", "11:59"), ("M1", "12:00"), ("M1", "19:00"), ("M2", "00:00"), ("M3", "09:00"), (None, "09:00")]
    hes = [(m, _minute(t), "Success", "Successfully Completed", 1.0, _minute(t), 1, "f") for m, t in readings]
    out = readings_by_record_in_force(spark.createDataFrame(registry, schemas.METER_MASTER), spark.createDataFrame(hes, schemas.HES_READINGS), std.START, std.END, std.RULES)
    assert sorted((r.mtr_number, r.active_cnt, r.inactive_cnt, r.unrecorded_cnt) for r in out.collect()) == [("M1", 2, 2, 1), ("M2", 1, 0, 0)]


def test_mistyped_numbers_equal_the_edit_distance(spark):
    """Short made-up numbers, so that there are many neighbours, repeated letters and an empty text."""
    draw = random.Random(9)
    words = sorted({"".join(draw.choices("AAB1é", k=draw.randint(0, 4))) for _ in range(150)})
    known, unknown = words[::2], words[1::2]

    def one_edit(a, b):
        replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return replaced or len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    registry = [(w, 1, None, None, 1, "F", _minute("00:00")) for w in known + known[:5]]
    hes = [(w, _minute("09:00"), "Success", "Successfully Completed", 1.0, _minute("09:00"), 1, "f") for w in unknown + unknown + known[:9]]
    out = mistyped_meters(spark.createDataFrame(registry, schemas.METER_MASTER), spark.createDataFrame(hes, schemas.HES_READINGS), std.START, std.END, std.RULES)
    expected = sorted((u, k, 2, k in known[:9]) for u in unknown for k in known if one_edit(u, k))
    assert sorted(map(tuple, out.collect())) == expected and len(expected) > 50


def test_level_shifts(spark):
    """Made-up meters: a drop by two thirds, a small step, flat values, and too few days."""
    def rows(meter, levels):
        return [(std.START + dt.timedelta(days=d), meter, kwh) for d, level in enumerate(levels) for kwh in (level - 0.1, level + 0.1)]

    data = rows("drop", [3.0] * 12 + [1.0] * 15) + rows("step", [2.0] * 20 + [2.2] * 8) + rows("flat", [0.7] * 30) + rows("few", [1.0] * 6 + [9.0] * 7)
    data += [(std.START, "drop", None), (std.START, "drop", float("nan")), (std.START + dt.timedelta(days=28), "drop", float("inf"))]
    for factor in (1.0, 1e-3, 700.0):
        df = spark.createDataFrame([(d, m, k and k * factor) for d, m, k in data], "read_date date, mtr_number string, block_kwh double")
        found = {r.mtr_number: (r.change_date, r.shifted) for r in energy_level_shifts(df).collect()}
        assert found == {"drop": (std.START + dt.timedelta(days=12), True), "step": (std.START + dt.timedelta(days=20), False)}
