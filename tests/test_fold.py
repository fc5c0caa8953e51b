"""The distributed state fold against a literal file-by-file fold."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests import bruteforce as bf
from tests.conftest import data_dir
from tracklane.operators import state as state_ops
from tracklane.plans import common, history, reports

FOLDERS = ["sf0.001", "odd"]


def _rows_by_key(df, key="shipment_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def _same_state(spark_rows: dict, expected: dict):
    assert set(spark_rows) == set(expected)
    for sid, exp in expected.items():
        got = spark_rows[sid]
        for col in ["status", "carrier_id", "event_timestamp_parsed", "estimated_delivery_ts_parsed", "_last_updated", "customer_id"]:
            assert got[col] == exp[col], (sid, col, got[col], exp[col])


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = data_dir(request.param)
    raw = bf.load_events(os.path.join(folder, "shipment_events.parquet"))
    initial = bf.load_state(os.path.join(folder, "shipment_state.parquet"))
    snapshots, changes = bf.fold(initial, raw)
    return folder, raw, initial, snapshots, changes


def test_final_state_matches_sequential_fold(spark, case):
    folder, _, _, snapshots, _ = case
    _same_state(_rows_by_key(common.final_state(spark, folder)), snapshots[-1])


def test_change_feed_matches_sequential_fold(spark, case):
    folder, _, _, _, changes = case
    got = {(r["batch_id"], r["shipment_id"]): r for r in common.changes(spark, folder).collect()}
    exp = {(b, row["shipment_id"]): (t, row) for b, t, row in changes}
    assert set(got) == set(exp)
    for k, (t, row) in exp.items():
        assert got[k]["change_type"] == t
        assert got[k]["event_timestamp_parsed"] == row["event_timestamp_parsed"]
        assert got[k]["_last_updated"] == row["_last_updated"]


@pytest.mark.parametrize("n", [0, 1, 2, 7])
def test_state_at_version(spark, case, n):
    folder, _, _, snapshots, _ = case
    expected = snapshots[min(n, len(snapshots) - 1)]
    _same_state(_rows_by_key(history.state_at_version(spark, folder, n)), expected)


def test_state_at_time(spark, case):
    folder, raw, _, snapshots, _ = case
    t = dt.datetime(2025, 6, 30)
    k = sum(1 for _, landed in bf.files_in_order(raw) if landed <= t)
    _same_state(_rows_by_key(history.state_at_time(spark, folder, "2025-06-30 00:00:00")), snapshots[k])


def test_history_counts(spark, case):
    folder, raw, _, _, changes = case
    got = {r["batch_id"]: (r["inserts"], r["updates"]) for r in history.state_history(spark, folder).collect()}
    files = bf.files_in_order(raw)
    assert set(got) == set(range(1, len(files) + 1))
    for b in got:
        ins = sum(1 for bb, t, _ in changes if bb == b and t == "insert")
        upd = sum(1 for bb, t, _ in changes if bb == b and t == "update")
        assert got[b] == (ins, upd)


def test_sla_monitor_matches_fold(spark, case):
    folder, raw, _, snapshots, _ = case
    as_of = max(r["landed_at"] for r in raw)
    exp = bf.sla_rows(snapshots[-1], as_of)
    got = {r["shipment_id"]: (r["hours_until_sla"], r["sla_status"]) for r in reports.sla_report_frame(spark, folder).collect()}
    assert got == exp


def test_backtest_matches_hourly_replay(spark, case):
    folder, raw, _, snapshots, _ = case
    files = bf.files_in_order(raw)
    got = {r["as_of"]: (r["overdue_count"], r["at_risk_count"]) for r in history.sla_backtest_hourly(spark, folder).collect()}
    assert len(got) == 1344
    start = dt.datetime(2025, 6, 2)
    for i in list(range(1, 1345, 37)) + [1344]:
        h = start + dt.timedelta(hours=i)
        k = sum(1 for _, landed in files if landed <= h)
        rows = bf.sla_rows(snapshots[k], h)
        od = sum(1 for v in rows.values() if v[1] == "OVERDUE")
        assert got[h] == (od, len(rows) - od), h


def test_dispute_lookup(spark, case):
    folder, raw, _, snapshots, _ = case
    import pandas as pd

    files = bf.files_in_order(raw)
    disputes = pd.read_parquet(os.path.join(folder, "disputes.parquet")).to_dict("records")
    got = {r["dispute_id"]: r for r in history.dispute_state_lookup(spark, folder).collect()}
    assert len(got) == len(disputes)
    for d in disputes:
        sid, as_of = bf._none(d["shipment_id"]), bf.naive_utc(d["as_of"])
        g = got[d["dispute_id"]]
        if sid is None or as_of is None:
            assert g["found"] is False
            continue
        k = sum(1 for _, landed in files if landed <= as_of)
        row = snapshots[k].get(sid)
        assert g["found"] == (row is not None)
        if row is not None:
            assert g["status"] == row["status"]
            assert g["_last_updated"] == row["_last_updated"]


def test_late_events_ignored(spark, case):
    folder, raw, initial, _, _ = case
    cleaned = bf.clean(raw)
    state = {k: v["event_timestamp_parsed"] for k, v in initial.items()}
    by_file = {}
    for r in cleaned:
        by_file.setdefault(r["landing_file"], []).append(r)
    expected = set()
    for name, _ in bf.files_in_order(raw):
        rows = by_file.get(name, [])
        for r in rows:
            sid = r["shipment_id"]
            if sid in state and (state[sid] is None or r["event_timestamp_parsed"] <= state[sid]):
                expected.add((name, r["line_no"]))
        for r in rows:
            sid = r["shipment_id"]
            if sid not in state:
                state[sid] = r["event_timestamp_parsed"]
            elif state[sid] is not None and r["event_timestamp_parsed"] > state[sid]:
                state[sid] = r["event_timestamp_parsed"]
    got = {(r["landing_file"], r["line_no"]) for r in history.late_events_ignored(spark, folder).collect()}
    assert got == expected


def test_watermark_late_filter(spark, case):
    folder, raw, _, _, _ = case
    cleaned = bf.clean(raw)
    expected, seen_max = set(), None
    by_file = {}
    for r in cleaned:
        by_file.setdefault(r["landing_file"], []).append(r)
    for name, _ in bf.files_in_order(raw):
        rows = by_file.get(name, [])
        if seen_max is not None:
            mark = seen_max.replace(microsecond=seen_max.microsecond // 1000 * 1000) - dt.timedelta(minutes=30)
            expected |= {(name, r["line_no"]) for r in rows if r["event_timestamp_parsed"] <= mark}
        if rows:
            m = max(r["event_timestamp_parsed"] for r in rows)
            seen_max = m if seen_max is None else max(seen_max, m)
    got = {(r["landing_file"], r["line_no"]) for r in history.watermark_late_filter(spark, folder).collect()}
    assert got == expected


def test_number_files_is_dense_in_landing_order(spark, case):
    folder, raw, _, _, _ = case
    got = {r["landing_file"]: r["batch_id"] for r in common.numbered_files(spark, folder).collect()}
    files = bf.files_in_order(raw)
    assert got == {name: i for i, (name, _) in enumerate(files, start=1)}


def test_state_validation_rejects_duplicates(spark):
    from pyspark.sql import Row

    rows = [Row(shipment_id="a"), Row(shipment_id="a")]
    df = spark.createDataFrame(rows).select("shipment_id", *[f"null as {c}" for c in []])
    from pyspark.sql import functions as F

    for c in state_ops.STATE_COLUMNS[1:]:
        df = df.withColumn(c, F.lit(None))
    with pytest.raises(Exception, match="duplicate"):
        state_ops.enforce_state_schema(df).collect()


def test_single_shipment_lookups_equal_full_state(spark, case):
    folder, _, _, snapshots, _ = case
    final = snapshots[-1]
    sample = sorted(final)[:3] + ["e0000000cafe", "no-such-shipment"]
    for sid in sample:
        got = [r.asDict() for r in reports.shipment_lookup(spark, folder, sid).collect()]
        assert len(got) == (1 if sid in final else 0)
        if got:
            _same_state({sid: got[0]}, {sid: final[sid]})
        at_v = [r.asDict() for r in history.shipment_at_version(spark, folder, 2, sid).collect()]
        assert len(at_v) == (1 if sid in snapshots[2] else 0)
        if at_v:
            _same_state({sid: at_v[0]}, {sid: snapshots[2][sid]})


def test_sla_breach_outcomes_match_plain_scan(spark, case):
    from collections import Counter

    from tracklane.plans import operations

    folder, raw, initial, _, _ = case
    cleaned = bf.clean(raw)
    timeline = {}
    for sid, r in initial.items():
        if r["estimated_delivery_ts_parsed"] is not None and r["event_timestamp_parsed"] is not None:
            timeline.setdefault(sid, []).append((r["event_timestamp_parsed"], 0, dt.datetime.min, -1, None, r["estimated_delivery_ts_parsed"]))
    for r in cleaned:
        timeline.setdefault(r["shipment_id"], []).append(
            (r["event_timestamp_parsed"], 1, r["landed_at"], r["line_no"], r, r["estimated_delivery_ts_parsed"])
        )
    exp = Counter()
    for rows in timeline.values():
        known = None
        for t, src, _, _, r, deadline in sorted(rows, key=lambda x: x[:4]):
            if deadline is not None:
                known = deadline
            if src == 1 and r["status"] == "DELIVERED":
                week = (t - dt.timedelta(days=t.weekday())).replace(hour=0, minute=0, second=0, microsecond=0)
                k = (week, r["carrier_id"], r["service_level"])
                exp[k + ("deliveries",)] += 1
                if known is None:
                    exp[k + ("no_deadline",)] += 1
                elif t > known:
                    exp[k + ("late",)] += 1
                else:
                    exp[k + ("on_time",)] += 1
    got = Counter()
    for r in operations.sla_breach_outcomes(spark, folder).collect():
        k = (r["week"], r["carrier_id"], r["service_level"])
        for c in ("deliveries", "no_deadline", "late", "on_time"):
            if r[c]:
                got[k + (c,)] = r[c]
    assert got == exp


def test_restored_state_continues_the_fold(spark, case):
    from pyspark.sql import functions as F

    folder, raw, _, snapshots, _ = case
    n = 2
    restored = history.restore_state(spark, folder, n)
    files = common.numbered_files(spark, folder).filter(F.col("batch_id") > n).select("landing_file")
    later = common.clean_log(spark, folder).join(files, "landing_file", "left_semi")
    resumed = state_ops.fold_final_state(later, restored)
    _same_state(_rows_by_key(resumed), snapshots[-1])


def test_pick_shipment_is_repeatable_and_varies_with_seed(spark):
    folder = data_dir("sf0.001")
    candidates = {r["shipment_id"] for r in reports.shipments_with_status(spark, folder, "CREATED").collect()}
    picks = {}
    for seed in range(6):
        rows = reports.pick_shipment_by_status(spark, folder, "CREATED", seed).collect()
        assert len(rows) == 1 and rows[0]["status"] == "CREATED"
        assert rows[0]["shipment_id"] in candidates
        again = reports.pick_shipment_by_status(spark, folder, "CREATED", seed).collect()
        assert again[0]["shipment_id"] == rows[0]["shipment_id"]
        picks[seed] = rows[0]["shipment_id"]
    assert len(set(picks.values())) > 1
    assert reports.pick_shipment_by_status(spark, folder, "NO_SUCH_STATUS", 0).count() == 0


def test_history_from_a_stored_change_table(spark, case, scratch):
    folder, raw, _, snapshots, _ = case
    path = f"{scratch}/changes_{os.path.basename(folder)}"
    common.store_changes(spark, folder, path)
    _same_state(_rows_by_key(history.state_at_version(spark, folder, 2, changes_path=path)), snapshots[2])
    t = dt.datetime(2025, 6, 30)
    k = sum(1 for _, landed in bf.files_in_order(raw) if landed <= t)
    _same_state(_rows_by_key(history.state_at_time(spark, folder, "2025-06-30 00:00:00", changes_path=path)), snapshots[k])
    a = {tuple(r) for r in history.sla_backtest_hourly(spark, folder, changes_path=path).collect()}
    b = {tuple(r) for r in history.sla_backtest_hourly(spark, folder).collect()}
    assert a == b
