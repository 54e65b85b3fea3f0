"""The validation rule on made-up meters that each pin one behaviour of a single day."""

import datetime as dt

import pytest

from meterqa.operators.filters import active_meters
from meterqa.plans import validation as v
from meterqa.rules import ValidationRules

DAY = dt.date(2024, 1, 17)
MIDNIGHT = dt.datetime(2024, 1, 17)
RULES = ValidationRules(entry_type="smart")
OK = ("Success", "Successfully Completed")


def slot(i):
    """Slots 0-47 on the half hours, 48-95 at quarter past and to, 96 at 00:07."""
    if i < 48:
        return MIDNIGHT + dt.timedelta(minutes=30 * i)
    if i < 96:
        return MIDNIGHT + dt.timedelta(minutes=15 + 30 * (i - 48))
    return MIDNIGHT + dt.timedelta(minutes=7)


# case: (hes slots, hes status, mdm slots, mdm extra null times, registry rows)
ACTIVE = [(1, DAY, "smart")]
CASES = {
    "E01": (48, OK, 48, 0, ACTIVE),
    "E02": (96, OK, 96, 0, ACTIVE),
    "E03": (48, OK, 47, 0, ACTIVE),
    "E04": (48, OK, 1, 0, ACTIVE),
    "E05": (96, OK, 49, 0, ACTIVE),
    "E06": (96, OK, 95, 0, ACTIVE),
    "E07": (96, OK, 97, 0, ACTIVE),
    "E08": (96, OK, 48, 0, ACTIVE),
    "E09": (48, OK, None, 0, ACTIVE),
    "E10": (None, OK, 10, 0, ACTIVE),
    "E11": (1, OK, 48, 0, ACTIVE),
    "E12": (10, OK, 10, 0, ACTIVE),
    "E14": (48, ("Failed", "Successfully Completed"), 10, 0, ACTIVE),
    "E15": (48, ("Success", "Timeout"), 10, 0, ACTIVE),
    "E16": (48, OK, 10, 0, [(0, DAY, "smart")]),
    "E17": (48, OK, 10, 0, [(1, None, "smart")]),
    "E18": (48, OK, 10, 0, [(1, DAY, "amr")]),
    "E19": (48, OK, 10, 0, []),
    "E20": (48, OK, 47, 0, ACTIVE * 2),
    "E21": (48, OK, 47, 1, ACTIVE),
    "E22": (48, OK, 48, 1, ACTIVE),
    "E23": (48, OK, 0, 1, ACTIVE),
}


@pytest.fixture(scope="module")
def tables(spark):
    registry, hes, mdm = [], [], []
    label = "20240117"
    for key, (h, status, m, nulls, reg) in CASES.items():
        registry += [(key, s, d, e) for s, d, e in reg]
        if h is not None:
            hes += [(key, slot(i), *status) for i in range(h)]
        if m is not None:
            mdm += [(key, label, slot(i)) for i in range(m)]
            mdm += [(key, label, None)] * nulls
    # E13: every delivery twice. E24: the half-open day bounds.
    registry.append(("E13", 1, DAY, "smart"))
    hes += [("E13", slot(i), *OK) for i in range(48)] * 2
    mdm += [("E13", label, slot(i)) for i in range(47)] * 2
    registry.append(("E24", 1, DAY, "smart"))
    hes += [("E24", t, *OK) for t in (MIDNIGHT, MIDNIGHT + dt.timedelta(days=1, microseconds=-1), MIDNIGHT + dt.timedelta(days=1))]
    mdm += [("E24", label, slot(i)) for i in range(10)]
    # E25: null keys everywhere never match.
    registry.append((None, 1, DAY, "smart"))
    hes += [(None, slot(i), *OK) for i in range(48)]
    mdm += [(None, label, slot(i)) for i in range(10)]
    reg_df = spark.createDataFrame(registry, "mtr_number string, record_status int, mtr_installed_date date, mtr_entry_type string")
    hes_df = spark.createDataFrame(hes, "meter_number string, meter_time timestamp_ntz, status string, status_message string")
    mdm_df = spark.createDataFrame(mdm, "mtr_number string, lp_date string, lp_time timestamp_ntz")
    return reg_df, hes_df, mdm_df


def _run(tables, count_null_slot=False):
    reg, hes, mdm = tables
    active = active_meters(reg, RULES)
    h = v.hes_daily_counts(hes, active, DAY, DAY, RULES)
    m = v.mdm_daily_counts(mdm, active, DAY, DAY, count_null_slot=count_null_slot)
    e = v.incomplete_meters(h, m, RULES)
    hc = {r.mtr_number: r.hes_cnt for r in h.collect()}
    mc = {r.mtr_number: r.blp_cnt for r in m.collect()}
    ec = {r.mtr_number: r.rn for r in e.collect()}
    return hc, mc, ec


def test_counts_and_exceptions(tables):
    hc, mc, ec = _run(tables)
    assert ec == {"E03": 1, "E04": 2, "E05": 3, "E06": 4, "E12": 5, "E13": 6, "E20": 7, "E21": 8, "E23": 9, "E24": 10}
    assert hc["E13"] == 48 and mc["E13"] == 47
    assert hc["E24"] == 2 and hc["E11"] == 1 and mc["E11"] == 48
    assert mc["E23"] == 0 and mc["E21"] == 47 and mc["E22"] == 48
    assert "E09" in hc and "E09" not in mc
    assert "E10" in mc and "E10" not in hc
    for key in ("E14", "E15"):
        assert key not in hc and mc[key] == 10
    for key in ("E16", "E17", "E18", "E19"):
        assert key not in hc and key not in mc
    assert None not in hc and None not in mc


def test_null_slot_rule(tables):
    hc, mc, ec = _run(tables, count_null_slot=True)
    assert mc["E21"] == 48 and mc["E22"] == 49 and mc["E23"] == 1
    assert ec == {"E03": 1, "E04": 2, "E05": 3, "E06": 4, "E12": 5, "E13": 6, "E20": 7, "E22": 8, "E23": 9, "E24": 10}
