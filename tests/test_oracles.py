"""Each job against its expected-result SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tracklane.plans import cleaning, reports, state_jobs

CASES = {
    "clean_events_batch": (cleaning.clean_events_batch, cleaning.CLEAN_EVENTS_BATCH_SQL),
    "rejected_events": (cleaning.rejected_events, cleaning.REJECTED_EVENTS_SQL),
    "clean_null_audit": (cleaning.clean_null_audit, cleaning.CLEAN_NULL_AUDIT_SQL),
    "unknown_status_count": (cleaning.unknown_status_count, cleaning.UNKNOWN_STATUS_COUNT_SQL),
    "clean_duplicate_shipments": (cleaning.clean_duplicate_shipments, cleaning.CLEAN_DUPLICATE_SHIPMENTS_SQL),
    "region_counts": (cleaning.region_counts, cleaning.REGION_COUNTS_SQL),
    "status_normalization_counts": (cleaning.status_normalization_counts, cleaning.STATUS_NORMALIZATION_COUNTS_SQL),
    "per_file_reconciliation": (cleaning.per_file_reconciliation, cleaning.PER_FILE_RECONCILIATION_SQL),
    "raw_preview": (cleaning.raw_preview, cleaning.RAW_PREVIEW_SQL),
    "clean_preview": (cleaning.clean_preview, cleaning.CLEAN_PREVIEW_SQL),
    "table_row_counts": (cleaning.table_row_counts, cleaning.TABLE_ROW_COUNTS_SQL),
    "latest_event_per_shipment": (state_jobs.latest_event_per_shipment, state_jobs.LATEST_EVENT_PER_SHIPMENT_SQL),
    "new_shipment_inserts": (state_jobs.new_shipment_inserts, state_jobs.NEW_SHIPMENT_INSERTS_SQL),
    "guarded_updates": (state_jobs.guarded_updates, state_jobs.GUARDED_UPDATES_SQL),
    "upsert_batch": (state_jobs.upsert_batch, state_jobs.UPSERT_BATCH_SQL),
    "state_table_validation": (state_jobs.state_table_validation, state_jobs.STATE_TABLE_VALIDATION_SQL),
    "sla_monitor": (reports.sla_monitor, reports.SLA_MONITOR_SQL),
    "sla_status_counts": (reports.sla_status_counts, reports.SLA_STATUS_COUNTS_SQL),
    "carrier_risk_counts": (reports.carrier_risk_counts, reports.CARRIER_RISK_COUNTS_SQL),
    "expiring_next_hour": (reports.expiring_next_hour, reports.EXPIRING_NEXT_HOUR_SQL),
    "active_shipment_hours": (reports.active_shipment_hours, reports.ACTIVE_SHIPMENT_HOURS_SQL),
    "carrier_performance": (reports.carrier_performance, reports.CARRIER_PERFORMANCE_SQL),
    "status_distribution": (reports.status_distribution, reports.STATUS_DISTRIBUTION_SQL),
    "state_duplicate_keys": (reports.state_duplicate_keys, reports.STATE_DUPLICATE_KEYS_SQL),
    "shipment_lookup": (reports.shipment_lookup, reports.SHIPMENT_LOOKUP_SQL),
    "shipments_with_status": (reports.shipments_with_status, reports.SHIPMENTS_WITH_STATUS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


def test_added_reports(spark):
    from tracklane.plans import operations

    for folder in ("sf0.001", "odd"):
        path = data_dir(folder)
        con = duck(path)
        assert_same_rows(operations.stale_active_shipments(spark, path), con, operations.STALE_ACTIVE_SHIPMENTS_SQL)
        delay = operations.carrier_landing_delay(spark, path)
        assert_same_rows(
            delay.select("week", "carrier_id", "events", "landed_after_1h"), con,
            operations.CARRIER_LANDING_DELAY_COUNTS_SQL,
        )
        for r in delay.collect():
            assert r["p50_delay_min"] <= r["p90_delay_min"] <= r["p99_delay_min"]
