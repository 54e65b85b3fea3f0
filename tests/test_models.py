import datetime as dt

import numpy as np
import pytest
import pandas as pd
from meterqa.jobs.validation import INCOMPLETE_METERS_SQL, HES_DAILY_COUNTS_SQL
from meterqa.operators.filters import active_meters
from meterqa.plans import scoring
from tests.oracle import duckdb_rows


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    s, y = np.asarray(scores)[order], np.asarray(labels)[order]
    ranks = pd.Series(s).rank(method="average").to_numpy()
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def _labels(tables_dir):
    _, hes = duckdb_rows(HES_DAILY_COUNTS_SQL, tables_dir)
    _, exc = duckdb_rows(INCOMPLETE_METERS_SQL, tables_dir)
    listed = {(r[0], r[1]) for r in exc}
    return {(r[0], r[1]): int((r[0], r[1]) in listed) for r in hes}


def test_features_use_only_earlier_days(spark):
    # Made-up meter-days: the features of a day must not change when later days change.
    days = [dt.date(2024, 2, 12) + dt.timedelta(days=i) for i in range(6)]
    hes = spark.createDataFrame([(d, m, 48) for d in days for m in ("M1", "M2")], "read_date date, mtr_number string, hes_cnt long")
    peers = spark.createDataFrame([("M1", 7), ("M2", 7)], "mtr_number string, peer int")
    exc1 = spark.createDataFrame([(days[1], "M1", 1)], "read_date date, mtr_number string, rn long")
    exc2 = spark.createDataFrame([(days[1], "M1", 1), (days[4], "M1", 1), (days[4], "M2", 1)], "read_date date, mtr_number string, rn long")
    f1 = {(r.read_date, r.mtr_number): r for r in scoring.next_day_features(hes, exc1, peers).collect()}
    f2 = {(r.read_date, r.mtr_number): r for r in scoring.next_day_features(hes, exc2, peers).collect()}
    for d in days[:5]:
        for m in ("M1", "M2"):
            a, b = f1[(d, m)].asDict(), f2[(d, m)].asDict()
            a.pop("label"), b.pop("label")
            assert a == b
    r = f1[(days[2], "M1")]
    assert r.prev_listed == 1.0 and r.smoothed_rate == (1 + 1) / (2 + 4) and r.recent_rate == 0.5
    assert r.peer_rate == (1 + 1) / (4 + 4)
    assert f1[(days[0], "M1")].smoothed_rate == 0.25 and f1[(days[0], "M1")].peer_rate == 0.25
