"""Warnings before missed deadlines against a plain replay of the monitor."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import bruteforce as bf
from tests.conftest import data_dir
from tracklane.plans import history

START = dt.datetime(2025, 6, 2)


def _replayed(folder: str) -> dict:
    raw, initial = bf.load_events(f"{folder}/shipment_events.parquet"), bf.load_state(f"{folder}/shipment_state.parquet")
    snapshots, _ = bf.fold(initial, raw)
    landed = [at for _, at in bf.files_in_order(raw)]
    end = landed[-1]
    delivered = {}
    for r in [*bf.clean(raw), *initial.values()]:
        if r["status"] == "DELIVERED" and r["event_timestamp_parsed"] is not None:
            delivered.setdefault(r["shipment_id"], []).append(r["event_timestamp_parsed"])
    out = {}
    for n, state in enumerate(snapshots):
        begins = max(START, landed[n - 1]) if n else START
        ends = landed[n] if n < len(landed) else end + dt.timedelta(microseconds=1)
        if begins >= ends:
            continue
        nights = [START + dt.timedelta(days=d) for d in range((end - START).days + 2)]
        nights = [t for t in nights if begins <= t < ends]
        for sid, row in state.items():
            deadline = row["estimated_delivery_ts_parsed"]
            if deadline is None or not START < deadline <= end or any(t <= deadline for t in delivered.get(sid, [])):
                continue
            # the monitor's rule changes only at whole seconds near its horizon
            near = deadline.replace(microsecond=0) - dt.timedelta(hours=4)
            moments = [begins, *(near + dt.timedelta(seconds=s) for s in range(-30, 30)), *nights]
            listed = [t for t in moments if begins <= t < min(ends, deadline) and sid in bf.sla_rows({sid: row}, t)]
            found = out.setdefault((sid, deadline), [[], []])
            found[0] += listed
            found[1] += [t for t in listed if t in nights]
    return {k: tuple(min(x, default=None) for x in v) for k, v in out.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_warnings_match_a_replay_of_the_monitor(spark, name):
    rows = history.breach_warnings(spark, data_dir(name)).collect()
    want = _replayed(data_dir(name))
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows} == want and len(rows) == len(want)
    assert any(live and not nightly for live, nightly in want.values())
