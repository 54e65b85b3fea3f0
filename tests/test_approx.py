import math
import os

import numpy as np
import pandas as pd

from meterqa.jobs import audits
from tests.oracle import assert_matches_sql, duckdb_rows


def _hes(tables_dir):
    return pd.read_parquet(os.path.join(tables_dir, "hes_readings.parquet"))


def _in_range(df):
    lo, hi = pd.Timestamp("2024-02-12"), pd.Timestamp("2024-03-13")
    return df[(df.meter_time >= lo) & (df.meter_time < hi)]


def test_top_reporting_meters(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(audits.top_reporting_meters(spark, d), audits.TOP_REPORTING_METERS_SQL, d)


def _check_heavy_hitters(got, tables_dir):
    _, rows = duckdb_rows(audits.HEAVY_HITTER_CANDIDATES_SQL, tables_dir)
    exact = {r[0]: r[1] for r in rows}
    n = rows[0][2] if rows else 0
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert set(got) <= set(exact)
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * n


def test_heavy_hitters_within_bounds(spark, sf001, odd):
    for d in (sf001, odd):
        got = {r.meter_number: r.rows for r in audits.approx_heavy_hitter_meters(spark, d).collect()}
        _check_heavy_hitters(got, d)


def test_heavy_hitters_with_tiny_summaries(spark, sf001):
    from meterqa.plans.approx import heavy_hitter_meters

    hes = spark.read.parquet(os.path.join(sf001, "hes_readings.parquet")).repartition(16)
    got = {r.meter_number: r.rows for r in heavy_hitter_meters(hes, 0.01, k=400).collect()}
    _check_heavy_hitters(got, sf001)


def test_daily_reporting_meters_within_error(spark, sf001, odd):
    for d in (sf001, odd):
        got = {r.read_date: r.meters for r in audits.approx_daily_reporting_meters(spark, d).collect()}
        df = _in_range(_hes(d))
        exact = df.groupby(df.meter_time.dt.date).meter_number.nunique()
        assert set(got) == set(exact.index)
        for day, value in exact.items():
            assert abs(got[day] - value) <= 0.05 * value


def test_lag_quantiles_within_rank_error(spark, sf001, odd):
    for d in (sf001, odd):
        got = {r.read_date: r for r in audits.approx_arrival_lag_quantiles(spark, d).collect()}
        df = _in_range(_hes(d))
        df = df[(df.status == "Success") & (df.status_message == "Successfully Completed")]
        lags = (df.received_at - df.meter_time).dt.total_seconds()
        for day, group in lags.groupby(df.meter_time.dt.date):
            values = np.sort(group.to_numpy())
            n = len(values)
            for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                v = getattr(got[day], name)
                lo = np.searchsorted(values, v, side="left") + 1
                hi = np.searchsorted(values, v, side="right")
                target = math.ceil(q * n)
                slack = max(1, 0.01 * n)
                assert lo - slack <= target <= hi + slack, (day, name, v, lo, hi, target)


def test_vendor_lateness_profile_within_rank_error(spark, sf001, odd):
    for d in (sf001, odd):
        got = {(r.read_date, r.vendor_code): r for r in audits.vendor_lateness_profile(spark, d).collect()}
        mm = pd.read_parquet(os.path.join(d, "meter_master.parquet"))
        vendors = pd.read_parquet(os.path.join(d, "hes_vendors.parquet")).drop_duplicates("vendor_id")
        first = mm.dropna(subset=["mtr_number"]).groupby("mtr_number").vendor_id.min()
        code = first.map(dict(zip(vendors.vendor_id, vendors.vendor_code)))
        df = _in_range(_hes(d))
        df = df[(df.status == "Success") & (df.status_message == "Successfully Completed")].copy()
        df["vendor_code"] = df.meter_number.map(code)
        df["lag"] = (df.received_at - df.meter_time).dt.total_seconds()
        df["day"] = df.meter_time.dt.date
        groups = df.groupby(["day", df.vendor_code.fillna("<none>")])
        assert len(got) == groups.ngroups
        for (day, vc), group in groups:
            r = got[(day, None if vc == "<none>" else vc)]
            assert r.rows == len(group)
            values = np.sort(group.lag.to_numpy())
            n = len(values)
            for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                v = getattr(r, name)
                lo = np.searchsorted(values, v, side="left") + 1
                hi = np.searchsorted(values, v, side="right")
                assert lo - max(1, 0.01 * n) <= math.ceil(q * n) <= hi + max(1, 0.01 * n)
