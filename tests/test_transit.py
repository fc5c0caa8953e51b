"""Transit times, adjusted carrier hours and journeys against plain Python."""

from __future__ import annotations

import collections
import itertools
import os
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.conftest import data_dir
from tracklane.operators import journeys
from tracklane.plans import common, operations

FOLDERS = ["sf0.001", "odd"]
LANE = ["origin_city", "destination_city", "service_level"]


def _clean(folder: str) -> dict[str, list[dict]]:
    found = collections.defaultdict(list)
    for r in bf.clean(bf.load_events(os.path.join(data_dir(folder), "shipment_events.parquet"))):
        found[r["shipment_id"]].append(r)
    return found


def _transits(folder: str) -> list[tuple]:
    name = lambda x: None if x is None else unicodedata.normalize("NFC", x.strip(" ").upper())
    out = []
    for rows in _clean(folder).values():
        created = [r for r in rows if r["status"] == "CREATED"]
        if not created:
            continue
        first = min(r["event_timestamp_parsed"] for r in created)
        ties = [r for r in created if r["event_timestamp_parsed"] == first]
        start = max(ties, key=lambda r: (r["event_id"], r["landed_at"], r["landing_file"], r["line_no"]))
        ends = [r["event_timestamp_parsed"] for r in rows if r["status"] == "DELIVERED" and r["event_timestamp_parsed"] >= first]
        if ends:
            out.append((start["carrier_id"], *[name(start[c]) for c in LANE], (min(ends) - first).total_seconds() / 3600))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_lane_times(spark, folder):
    groups = collections.defaultdict(list)
    for _, a, b, c, hours in _transits(folder):
        groups[a, b, c].append(hours)
    found = operations.lane_transit_times(spark, data_dir(folder)).collect()
    assert {(r.origin_city, r.destination_city, r.service_level): r.shipments for r in found} == {k: len(v) for k, v in groups.items()}
    for r in found:
        values = np.array(groups[r.origin_city, r.destination_city, r.service_level])
        for share, value in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            assert np.abs(values - value).min() < 1e-9
            assert (values < value - 1e-9).sum() <= (share + 0.001) * len(values)
            assert (values <= value + 1e-9).sum() >= (share - 0.001) * len(values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_adjusted_hours(spark, folder):
    rows = _transits(folder)
    names = sorted({(k, r[k]) for r in rows for k in range(4)}, key=str)
    x = np.array([[1.0] + [float(r[k] == v) for k, v in names] for r in rows])
    y = np.array([r[4] for r in rows])
    effects = np.linalg.solve(x.T @ x + np.diag([0.0] + [1.0] * len(names)), x.T @ y)
    for r in operations.adjusted_carrier_hours(spark, data_dir(folder)).collect():
        swapped = x.copy()
        for i, (k, v) in enumerate(names, 1):
            if k == 0:
                swapped[:, i] = v == r.carrier_id
        mine = [row[4] for row in rows if row[0] == r.carrier_id]
        assert r.shipments == len(mine) and abs(r.mean_hours - np.mean(mine)) < 1e-6
        assert abs(r.adjusted_hours - (swapped @ effects).mean()) < 1e-6


def _steps(folder: str) -> set[tuple]:
    out = set()
    low = lambda x: (x is not None, x or "")
    for key, rows in _clean(folder).items():
        rows.sort(key=lambda r: (r["event_timestamp_parsed"], r["event_id"], r["status"], low(r["carrier_id"])))
        for n, (what, run) in enumerate(itertools.groupby(rows, key=lambda r: (r["status"], r["carrier_id"])), 1):
            run = list(run)
            out.add((key, n, *what, run[0]["event_timestamp_parsed"], run[-1]["event_timestamp_parsed"]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_journeys(spark, folder):
    want = _steps(folder)
    found = [tuple(r) for r in operations.shipment_journeys(spark, data_dir(folder)).collect()]
    assert len(found) == len(want) and set(found) == want
    # events sent again change nothing, nor does the size of the blocks
    clean = common.clean_log(spark, data_dir(folder))
    again = journeys.steps(clean.unionByName(clean.withColumn("landed_at", F.current_timestamp())), block_micros=3_600_000_000 * 24 * 30)
    assert {tuple(r) for r in again.collect()} == want
