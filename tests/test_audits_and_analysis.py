import pytest

from meterqa.jobs import analysis as an
from meterqa.jobs import audits as au
from tests.oracle import assert_matches_sql

CASES = [
    (au.registry_latest_records, au.REGISTRY_LATEST_RECORDS_SQL),
    (au.registry_duplicate_keys, au.REGISTRY_DUPLICATE_KEYS_SQL),
    (au.entry_type_activity, au.ENTRY_TYPE_ACTIVITY_SQL),
    (au.inactive_meters_reporting, au.INACTIVE_METERS_REPORTING_SQL),
    (au.unregistered_reporting_meters, au.UNREGISTERED_REPORTING_METERS_SQL),
    (au.readings_before_install, au.READINGS_BEFORE_INSTALL_SQL),
    (au.hes_status_breakdown, au.HES_STATUS_BREAKDOWN_SQL),
    (au.duplicate_delivery_summary, au.DUPLICATE_DELIVERY_SUMMARY_SQL),
    (au.source_file_audit, au.SOURCE_FILE_AUDIT_SQL),
    (au.future_or_stale_readings, au.FUTURE_OR_STALE_READINGS_SQL),
    (au.parse_mdm_day_keys, au.PARSE_MDM_DAY_KEYS_SQL),
    (au.mdm_day_label_mismatch, au.MDM_DAY_LABEL_MISMATCH_SQL),
    (au.off_grid_readings, au.OFF_GRID_READINGS_SQL),
    (au.hes_time_range_extract, au.HES_TIME_RANGE_EXTRACT_SQL),
    (au.mdm_day_key_extract, au.MDM_DAY_KEY_EXTRACT_SQL),
    (an.hes_mdm_meter_day_join, an.HES_MDM_METER_DAY_JOIN_SQL),
    (an.hes_mdm_reconciliation, an.HES_MDM_RECONCILIATION_SQL),
    (an.hes_slots_missing_in_mdm, an.HES_SLOTS_MISSING_IN_MDM_SQL),
    (an.mdm_slots_without_hes, an.MDM_SLOTS_WITHOUT_HES_SQL),
    (an.exceptions_with_context, an.EXCEPTIONS_WITH_CONTEXT_SQL),
    (an.exception_causes, an.EXCEPTION_CAUSES_SQL),
    (an.silent_active_meters, an.SILENT_ACTIVE_METERS_SQL),
    (an.meter_day_status, an.METER_DAY_STATUS_SQL),
    (an.incomplete_streaks, an.INCOMPLETE_STREAKS_SQL),
    (an.top_meters_by_exception_days, an.TOP_METERS_BY_EXCEPTION_DAYS_SQL),
    (an.day_over_day_exception_changes, an.DAY_OVER_DAY_EXCEPTION_CHANGES_SQL),
    (an.rolling_7day_completeness, an.ROLLING_7DAY_COMPLETENESS_SQL),
    (an.vendor_daily_completeness, an.VENDOR_DAILY_COMPLETENESS_SQL),
    (an.feeder_daily_completeness, an.FEEDER_DAILY_COMPLETENESS_SQL),
    (an.meter_day_count_histogram, an.METER_DAY_COUNT_HISTOGRAM_SQL),
    (an.exception_band_summary, an.EXCEPTION_BAND_SUMMARY_SQL),
    (an.meter_cadence_profile, an.METER_CADENCE_PROFILE_SQL),
    (an.meter_comm_sessions, an.METER_COMM_SESSIONS_SQL),
    (an.late_arrivals_after_cutoff, an.LATE_ARRIVALS_AFTER_CUTOFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)
