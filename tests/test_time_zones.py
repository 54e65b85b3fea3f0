"""Zoneless readings must land on the same day and keep their spacing under any session time zone."""

import pytest

from meterqa.jobs import analysis, audits, validation
from tests.oracle import normalise, spark_rows

JOBS = [
    validation.hes_daily_counts,
    validation.mdm_daily_counts,
    audits.off_grid_readings,
    audits.mdm_day_label_mismatch,
    analysis.meter_cadence_profile,
    analysis.meter_comm_sessions,
    analysis.late_arrivals_after_cutoff,
    audits.registry_latest_records,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_any_session_zone(spark, sf001, job):
    base = normalise(spark_rows(job(spark, sf001))[1])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 2024-03-10 02:00 does not exist in New York: a zone-dependent plan would shift it.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = normalise(spark_rows(job(spark, sf001))[1])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == base
