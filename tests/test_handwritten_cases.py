"""Hand-written boundary cases: three landing files with ties, late and
resent events, bad rows and deadlines on the rounding edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracklane.operators import clean as clean_ops
from tracklane.plans.common import as_literal

COLUMNS = (
    "event_id string, shipment_id string, carrier_id string, status string, event_timestamp string, "
    "origin_city string, destination_city string, service_level string, estimated_delivery_ts string, "
    "weight_kg float, customer_id string, region string, landing_file string, line_no int, landed_at timestamp"
)

# Made-up events for the test: (batch, event_id, shipment_id, status, event time, deadline).
EVENTS = [
    (0, "e01", "A", "created", "2024-03-03T08:00:00.000001", "2024-03-04T14:00:00.000001"),
    (0, "e02", "A", " Picked_Up ", "2024-03-03T09:00:00.000001", "2024-03-04T14:00:00.000001"),
    (0, "e03", "B", "created", "2024-03-03T08:00:00.000001", "2024-03-04T11:00:00.000001"),
    (0, "e04", "C", "lost", "2024-03-03T08:00:00", "2024-03-04T11:59:42"),
    (0, "e05", None, "created", "2024-03-03T08:00:00.000001", None),
    (0, None, "D", "created", "2024-03-03T08:00:00.000001", None),
    (0, "e07", "D", "created", "not-a-time", None),
    (0, "e08", "E", "failed_delivery", "2024-03-03T23:59:59.999999", None),
    (0, "e09", "F", "created", "2024-03-03T08:00:00.000001", "2024-03-04T16:00:17.000000"),
    (0, "e10", "F", "in_transit", "2024-03-03T08:00:00.000001", "2024-03-04T16:00:17.000000"),
    (1, "e11", "B", "delivered", "2024-03-03T20:00:00.000001", None),
    (1, "e12", "A", "in_transit", "2024-03-03T09:00:00.000001", "2024-03-04T14:00:00.000001"),
    (1, "e13", "G", "created", "2024-03-03T21:00:00.000001", None),
    (2, "e14", "B", "in_transit", "2024-03-03T14:00:00.000001", None),
    (2, "e11", "B", "delivered", "2024-03-03T20:00:00.000001", None),
    (2, "e15", "H", "delivered", "2024-03-04T00:00:00.000000", None),
]
AS_OF = "2024-03-04 12:00:00"


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    line = {}
    for batch, eid, sid, status, ts, deadline in EVENTS:
        line[batch] = line.get(batch, 0) + 1
        rows.append(
            (eid, sid, "carrier_001", status, ts, "x", "y", "express", deadline, 1.0, "c1",
             "North" if batch == 2 else None, f"batch_{batch}.json", line[batch],
             dt.datetime(2024, 3, 3, 22) + dt.timedelta(hours=batch))
        )
    return spark.createDataFrame(rows, COLUMNS)


def test_cleaning_keeps_thirteen_rows_one_unknown(raw):
    clean = clean_ops.clean_events(raw)
    assert clean.count() == 13
    assert clean.filter(F.col("status") == "UNKNOWN").count() == 1
    reasons = sorted(r["reason"] for r in clean_ops.rejected_events(raw).collect())
    assert reasons == ["bad_event_timestamp", "missing_event_id", "missing_shipment_id"]


def test_parse_time_accepts_only_the_strict_form(spark):
    from tracklane.functions import parse_time

    texts = ["2025-06-02T07:17:09.249167", "2025-06-02T07:17:09", "2025-06-02T07:17:09.249",
             "2025-06-02 07:17:09", "2025-06-02T07:17:09Z", "junk", "2025-02-30T00:00:00",
             " 2025-06-02T07:17:09", "2025-06-02T07:17:09.2491670", "2025-06-02T07:17:09\n", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time("t")).collect()]
    assert got[0] == dt.datetime(2025, 6, 2, 7, 17, 9, 249167)
    assert got[1] == dt.datetime(2025, 6, 2, 7, 17, 9)
    assert got[2:] == [None] * (len(texts) - 2)


def test_status_rules(spark):
    from tracklane.functions import normalize_status

    texts = ["created", " Picked_Up ", "IN_TRANSIT\t", "lost", None, "", "Delivered"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(normalize_status("t")).collect()]
    assert got == ["CREATED", "PICKED_UP", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "DELIVERED"]


def test_report_table_is_replaced(spark, scratch):
    from tracklane.plans.reports import write_replacing

    path = scratch + "/report_replaced"
    write_replacing(spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string"), path)
    second = write_replacing(spark.createDataFrame([(3,)], "z int"), path)
    assert [tuple(r) for r in second.collect()] == [(3,)]
    assert spark.read.parquet(path).columns == ["z"]
