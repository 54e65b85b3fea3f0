import datetime as dt
import os

import pytest

from meterqa.jobs import profiles as pr
from meterqa.jobs import standard as std
from meterqa.operators.filters import active_keys
from meterqa.plans import repairs
from meterqa.plans.feeds import hes_row_reason, mdm_row_reason, tag_rows
from meterqa.plans.validation import mdm_daily_counts
from tests.oracle import assert_matches_sql

CASES = [
    (pr.merged_load_profile, pr.MERGED_LOAD_PROFILE_SQL),
    (pr.hes_mdm_energy_mismatch, pr.HES_MDM_ENERGY_MISMATCH_SQL),
    (pr.estimate_missing_readings, pr.ESTIMATE_MISSING_READINGS_SQL),
    (pr.feeder_load_curve, pr.FEEDER_LOAD_CURVE_SQL),
    (pr.exception_history, pr.EXCEPTION_HISTORY_SQL),
    (pr.repair_mdm_from_hes, pr.REPAIR_MDM_FROM_HES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_rejected_rows_are_recovered(spark):
    # Readings made up for the test, with broken keys, markers and labels.
    noon, one = dt.datetime(2024, 2, 20, 12), dt.datetime(2024, 2, 20, 13)
    good = ("Success", "Successfully Completed")
    hes = [
        ("AB1", noon, *good),
        (" ab1", noon, *good),  # repaired, but held already
        ("ab1 ", one, *good),  # two rows of one new reading
        ("ＡB1", one, " SUCCESS", "successfully completed "),
        ("АB1", one, *good),  # a Cyrillic letter stays
        ("AB1", one, "success\t", good[1]),
        ("AB1", one, "Failed ", good[1]),
        (None, one, *good),
        ("ab1", None, *good),
    ]
    hes = spark.createDataFrame(hes, "meter_number string, meter_time timestamp_ntz, status string, status_message string")
    reason = hes_row_reason(std.START, std.END, std.RULES)
    tagged = tag_rows(hes, reason)
    rejected = repairs.repaired_rows(tagged, repairs.hes_repairs(std.RULES), reason)
    report = {tuple(r) for r in repairs.recovery_report(rejected, tagged, "meter_number", "meter_time").collect()}
    assert report == {("bad_key", 4, 3, 1), ("not_success", 2, 1, 1), ("null_meter", 1, 0, 0), ("null_time", 1, 0, 0)}
    kept = {(r.status, r.original.status) for r in rejected.filter("outcome = 'quarantine'").collect()}
    assert ("Failed ", "Failed ") in kept

    mdm = [("AB1", " 20240220", noon), ("AB1", "2024-02-20", one), ("ab1", "20240220", one), ("AB1", "20240230", one), ("AB1", "2024-02-19", one), ("AB1", None, one)]
    tagged = tag_rows(spark.createDataFrame(mdm, "mtr_number string, lp_date string, lp_time timestamp_ntz"), mdm_row_reason())
    rejected = repairs.repaired_rows(tagged, repairs.mdm_repairs(), mdm_row_reason())
    report = {tuple(r) for r in repairs.recovery_report(rejected, tagged, "mtr_number", "lp_time").collect()}
    assert report == {("bad_key", 1, 1, 1), ("bad_day_key", 5, 2, 2)}


def test_repaired_table_holds_old_and_added_rows(spark, sf001, scratch_dir):
    first = f"{scratch_dir}/first"
    pr.repair_mdm_from_hes(spark, sf001, first)
    n_added = spark.read.parquet(f"{first}/added").count()
    report = pr.repair_mdm_from_hes(spark, sf001, first)
    added = spark.read.parquet(f"{first}/added")
    assert added.count() == n_added > 0

    t = std.tables(spark, sf001)
    repaired = spark.read.parquet(f"{first}/mdm_readings").select(t.mdm_readings.columns)
    assert t.mdm_readings.exceptAll(repaired).isEmpty()
    assert repaired.count() == t.mdm_readings.count() + n_added
    counts = mdm_daily_counts(repaired, active_keys(t.meter_master, std.RULES), std.START, std.END)
    differing = report.join(counts.withColumnRenamed("blp_cnt", "now"), ["read_date", "mtr_number"], "left").filter("not now <=> repaired_cnt")
    assert differing.count() == 0

    # The same tables, with the repaired one in place of the old.
    tables_dir = f"{scratch_dir}/tables"
    os.mkdir(tables_dir)
    for name in ("meter_master", "hes_readings"):
        os.symlink(f"{sf001}/{name}.parquet", f"{tables_dir}/{name}.parquet")
    os.symlink(f"{first}/mdm_readings", f"{tables_dir}/mdm_readings.parquet")
    again = pr.repair_mdm_from_hes(spark, tables_dir, f"{scratch_dir}/second")
    assert again.filter("added > 0 or cleared").isEmpty()
    stored = spark.read.parquet(f"{scratch_dir}/second/mdm_readings").select(repaired.columns)
    assert stored.exceptAll(repaired).isEmpty() and repaired.exceptAll(stored).isEmpty()
