"""Replayed quarantine: outcomes, stored tables, and a second replay that finds nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.conftest import data_dir
from tracklane import session
from tracklane.plans import cleaning, common, repair


def _repaired(text: str | None):
    if text is None:
        return None
    text = text[:-1] if text.endswith("Z") else text
    return bf.parse_time(text[:10] + "T" + text[11:] if text[10:11] == " " and text[11:12] != " " else text)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_quarantined_row_has_an_outcome(spark, folder):
    path = data_dir(folder)
    root = session.scratch_dir(spark, "repair")
    found = {(r.landing_file, r.line_no): r for r in repair.quarantine_replay(spark, path, root).collect()}
    rejected = {(r.landing_file, r.line_no): r for r in cleaning.rejected_events(spark, path).collect()}
    assert set(found) == set(rejected)

    state = {r.shipment_id: r.event_timestamp_parsed for r in common.final_state(spark, path).collect()}
    best, times = {}, {}
    for r in bf.load_events(os.path.join(path, "shipment_events.parquet")):
        place = r["landing_file"], r["line_no"]
        if place in rejected and r["shipment_id"] is not None and r["event_id"] is not None and _repaired(r["event_timestamp"]):
            times[place] = _repaired(r["event_timestamp"])
            rank = times[place], r["event_id"], r["landed_at"], *place
            best[r["shipment_id"]] = max(best.get(r["shipment_id"], rank), rank)
    winners = {rank[-2:]: key for key, rank in best.items()}
    for place, r in found.items():
        assert r.event_timestamp_parsed == times.get(place)
        want = "unchanged" if place in times else "rejected"
        if place in winners:
            key = winners[place]
            want = "insert" if key not in state else "update" if state[key] and times[place] > state[key] else "unchanged"
        assert r.outcome == want, place
    assert times

    # clean, repaired and rejected rows are the input, and another replay does nothing
    read = lambda name, n: spark.read.parquet(repair.table(root, name, n))
    assert sum(read("clean", n).count() for n in (0, 1)) + read("quarantine", 1).count() == common.raw_events(spark, path).count()
    again = repair.replay(spark, root, 2)
    assert again.filter("outcome != 'rejected'").isEmpty() and again.count() == read("quarantine", 1).count()
    assert read("clean", 2).isEmpty() and read("state", 2).exceptAll(read("state", 1)).isEmpty()


def test_only_one_z_and_one_space_are_forgiven(spark):
    texts = ["2025-06-02T10:00:00Z", "2025-06-02 10:00:00", "2025-06-02 10:00:00.123456Z", "2025-06-02T10:00:00ZZ",
             "2025-06-02  10:00:00", "2025-06-02T10:00:00Z\n", "2025-06-02T10:00:00z", "soon", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    from tracklane.functions import parse_time

    found = [r[0] for r in frame.select(parse_time(repair.repaired_time(F.col("t"))).isNotNull()).collect()]
    assert found == [True, True, True, False, False, False, False, False, False]
