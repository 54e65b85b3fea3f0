import pytest

from meterqa.jobs import streams
from meterqa.jobs.validation import HES_DAILY_COUNTS_SQL
from tests.oracle import assert_matches_sql

CASES = [
    (streams.stream_hes_daily_counts, streams.STREAM_HES_DAILY_COUNTS_SQL),
    (streams.stream_mdm_daily_counts, streams.STREAM_MDM_DAILY_COUNTS_SQL),
    (streams.stream_incomplete_meters, streams.STREAM_INCOMPLETE_METERS_SQL),
    (streams.stream_dedup_hes_readings, streams.STREAM_DEDUP_HES_READINGS_SQL),
    (streams.stream_late_reading_alerts, streams.STREAM_LATE_READING_ALERTS_SQL),
    (streams.stream_upsert_daily_counts, HES_DAILY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)
