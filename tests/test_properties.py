"""Property checks on generated events: the distributed fold equals a
literal file-by-file fold, whatever the times, ties and file layout."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import bruteforce as bf
from tracklane.operators import clean as clean_ops
from tracklane.operators import state as state_ops

COLUMNS = (
    "event_id string, shipment_id string, carrier_id string, status string, event_timestamp string, "
    "origin_city string, destination_city string, service_level string, estimated_delivery_ts string, "
    "weight_kg float, customer_id string, region string, landing_file string, line_no int, landed_at timestamp"
)
BASE = dt.datetime(2025, 6, 2)
STATUSES = ["created", "in_transit", "delivered", "lost", " Picked_Up "]

# Made-up events for the test: few shipments, coarse times so ties are common.
event = st.tuples(
    st.sampled_from(["a", "b", "c", "A"]),
    st.integers(min_value=0, max_value=5),
    st.sampled_from(["e1", "e2", "e3"]),
    st.sampled_from(STATUSES),
    st.integers(min_value=0, max_value=3),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25))
def test_fold_matches_sequential_fold(spark, events):
    rows, lines = [], {}
    for sid, hour, eid, status, file_no in events:
        name = f"f{file_no}.json"
        lines[name] = lines.get(name, 0) + 1
        ts = (BASE + dt.timedelta(hours=hour)).isoformat(timespec="microseconds")
        rows.append(
            (eid, sid, "c1", status, ts, "o", "d", "express", ts, 1.0, "k", None, name, lines[name],
             BASE + dt.timedelta(days=10, hours=file_no))
        )
    raw = spark.createDataFrame(rows, COLUMNS)
    expected, changes = bf.fold({}, [r.asDict() for r in raw.collect()])
    got = {
        r["shipment_id"]: (r["status"], r["event_timestamp_parsed"], r["_last_updated"])
        for r in state_ops.fold_final_state(clean_ops.clean_events(raw), state_ops.empty_state(spark)).collect()
    }
    want = {k: (v["status"], v["event_timestamp_parsed"], v["_last_updated"]) for k, v in expected[-1].items()}
    assert got == want
    feed = state_ops.change_feed(clean_ops.clean_events(raw), state_ops.empty_state(spark), state_ops.number_files(raw))
    assert {(r["batch_id"], r["shipment_id"], r["change_type"]) for r in feed.collect()} == {
        (b, row["shipment_id"], t) for b, t, row in changes
    }
