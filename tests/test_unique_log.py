"""Events stand once in the unique log, however files are split and whatever runs again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.landed import land
from tracklane import session
from tracklane.operators.clean import clean_events
from tracklane.sources import tables
from tracklane.streaming import unique_log

PLACE = ["landing_file", "line_no"]


def _expected(events) -> set:
    """First landed copy of every event, by plain Python."""
    best = {}
    for r in clean_events(events).collect():
        name = tuple("NaN" if r[c] != r[c] else r[c] for c in unique_log.IDENTITY)
        place = (r.landed_at, r.landing_file, r.line_no)
        best[name] = min(best.get(name, place), place)
    return {p[1:] for p in best.values()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_log_however_files_are_split(spark, folder):
    events = tables.shipment_events(spark, data_dir(folder))
    want = _expected(events)
    root = session.scratch_dir(spark, "unique")
    land(events, f"{root}/raw", 6, range(2))
    # one file per batch, then a stop, then the rest in one batch
    unique_log.run_unique_log(spark, f"{root}/raw", f"{root}/log", f"{root}/ckpt", max_files_per_trigger=1)
    land(events, f"{root}/raw", 6, range(2, 6))
    for _ in range(2):
        unique_log.run_unique_log(spark, f"{root}/raw", f"{root}/log", f"{root}/ckpt")
    got = [tuple(r) for r in unique_log.read_log(spark, f"{root}/log").select(*PLACE).collect()]
    assert len(got) == len(want) and set(got) == want


def test_late_copies_corrections_and_replays(spark):
    """Made-up rows: a copy weeks later with more columns, a correction under the same id, missing and NaN values."""
    ddl = (
        "event_id string, shipment_id string, carrier_id string, status string, event_timestamp string, origin_city string, "
        "destination_city string, service_level string, estimated_delivery_ts string, weight_kg float, customer_id string, "
        "region string, landing_file string, line_no int, landed_at timestamp"
    )
    row = lambda key, city, weight, region, file, line: (
        key, "s", None, "created", "2025-06-02T10:00:00", city, None, None, None, weight, None, region, file, line, None
    )
    batches = [
        [row("a", "X", 0.0, None, "f1", 1), row("a", "X", -0.0, None, "f1", 2), row("b", None, float("nan"), None, "f1", 3)],
        [row("a", "X", 0.0, "North", "f2", 1), row("a", "Y", 0.0, None, "f2", 2), row("b", None, float("nan"), None, "f2", 3)],
        [],
    ]
    log = session.scratch_dir(spark, "unique")
    for turn in (0, 1, 1, 2):  # batch 1 runs again after a failure
        stamp = F.lit(f"2025-06-{10 + 10 * min(turn, 1)} 00:00:00").cast("timestamp")
        frame = spark.createDataFrame(batches[turn], ddl).withColumn("landed_at", stamp)
        unique_log.append_batch(spark, log, clean_events(frame), turn)
    rows = unique_log.read_log(spark, log).collect()
    assert sorted((r.landing_file, r.line_no, r.region) for r in rows) == [("f1", 1, None), ("f1", 3, None), ("f2", 2, None)]


def test_only_the_days_of_the_batch_are_read(spark):
    log = session.scratch_dir(spark, "unique")
    events = clean_events(tables.shipment_events(spark, data_dir("sf0.001")))
    unique_log.append_batch(spark, log, events, 0)
    read = unique_log._known(spark, log, ["2025-06-10", "1999-01-01"], 1)
    assert read.inputFiles() and all("event_day=2025-06-10" in f for f in read.inputFiles())
