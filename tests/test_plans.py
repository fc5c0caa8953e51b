"""Plan-shape checks: scans read only the columns a job needs, NULL checks
reach the Parquet reader, and no job plans a cross product or a nested-loop
join (which would pair up rows)."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import data_dir
from tracklane.plans import cleaning, common, history, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _event_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "ReadSchema" in line and "event_timestamp" in line]


def test_fold_reads_only_needed_columns(spark):
    plan = _plan(common.final_state(spark, data_dir("sf0.001")))
    scans = _event_scans(plan)
    assert scans, plan
    for line in scans:
        assert "dims" not in line and "region" not in line
    assert re.search(r"PushedFilters: \[IsNotNull\(shipment_id\), IsNotNull\(event_id\)", plan)


def test_lookup_pushes_the_key_into_the_scan(spark):
    plan = _plan(reports.shipment_lookup(spark, data_dir("sf0.001"), "e0000000cafe"))
    assert "EqualTo(shipment_id,e0000000cafe)" in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.sla_report_frame,
        cleaning.per_file_reconciliation,
        history.late_events_ignored,
        history.dispute_state_lookup,
        history.sla_backtest_hourly,
        history.state_at_time,
    ],
)
def test_no_pairing_joins(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "job", [history.expire_state_history, history.breach_warnings, history.sla_backtest_hourly]
)
def test_changes_read_once_are_stored_as_computed(spark, monkeypatch, job):
    """No shuffle deals them out to one partition per batch first."""
    stored, materialize = {}, common.materialize
    monkeypatch.setattr(
        common, "materialize", lambda df, name, by=None: stored.update({name: by}) or materialize(df, name, by)
    )
    job(spark, data_dir("sf0.001"))
    assert stored["changes"] is None
