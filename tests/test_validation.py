import pytest

from meterqa.jobs import validation as jobs
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.active_meters, jobs.ACTIVE_KEYS_SQL),
    (jobs.hes_daily_counts, jobs.HES_DAILY_COUNTS_SQL),
    (jobs.mdm_daily_counts, jobs.MDM_DAILY_COUNTS_SQL),
    (jobs.mdm_daily_counts_null_slot, jobs.MDM_DAILY_COUNTS_NULL_SLOT_SQL),
    (jobs.incomplete_meters, jobs.INCOMPLETE_METERS_SQL),
    (jobs.incomplete_meters_null_slot, jobs.INCOMPLETE_METERS_NULL_SLOT_SQL),
    (jobs.incomplete_mdm_counts, jobs.INCOMPLETE_MDM_COUNTS_SQL),
    (jobs.incomplete_meters_one_day, jobs.INCOMPLETE_METERS_ONE_DAY_SQL),
    (jobs.run_summary, jobs.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    n = assert_matches_sql(job(spark, tables_dir), sql, tables_dir)
    assert n >= 0
