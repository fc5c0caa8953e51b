"""No line, value or order is lost: blank landing lines, long common prefixes, past states, duplicate keys."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path

import pytest

from tests.conftest import data_dir
from tracklane import session
from tracklane.operators import layout
from tracklane.plans import common, history
from tracklane.streaming import ingest


def test_blank_and_malformed_lines_are_rows(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up lines
    (landing / "a.json").write_text('{"event_id": "1", "dims": {"h": 1}}\n\n{"event_id": \n{"event_id": "2"}\n  \n')
    paths = [str(tmp_path / name) for name in ("raw", "checkpoint", "schema")]
    ingest.ingest(spark, str(landing), *paths)
    rows = ingest.read_raw(spark, paths[0]).collect()
    assert sorted(r.event_id for r in rows if r.event_id) == ["1", "2"]
    assert sorted(r._corrupt_record for r in rows if r._corrupt_record is not None) == ["", "  ", '{"event_id": ']


def test_fields_that_differ_only_by_case_keep_their_values(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = [str(tmp_path / name) for name in ("raw", "checkpoint", "schema")]
    # made-up lines
    (landing / "a.json").write_text('{"Status": "b", "status": "a", "dims": {"H": 2, "h": 1}}\n')
    ingest.ingest(spark, str(landing), *paths)
    (landing / "b.json").write_text('{"STATUS": "c", "status": "d"}\n')
    ingest.ingest(spark, str(landing), *paths)
    first, second = ingest.read_raw(spark, paths[0]).orderBy("status").collect()
    assert (first.status, first.Status_2, first.STATUS_3, first.dims.asDict()) == ("a", "b", None, {"h": 1, "H_2": 2})
    assert (second.status, second.Status_2, second.STATUS_3, second.dims) == ("d", None, "c", None)


def test_ids_with_a_long_common_prefix_are_clustered(spark):
    ids = spark.range(20_000).selectExpr("concat('shipment-of-2025-', lpad(id * 7919 % 20000, 6, '0')) AS k", "id")
    path = session.scratch_dir(spark, "prefix")
    layout.cluster(ids, path, ["k"], 8)
    spans = spark.read.parquet(path).groupBy("_metadata.file_path").agg({"k": "min", "id": "count"}).collect()
    ranges = (
        spark.read.parquet(path).selectExpr("_metadata.file_path AS f", "int(right(k, 6)) AS n")
        .groupBy("f").agg({"n": "max"}).collect()
    )
    assert len(spans) == 8 and sum(r["count(id)"] for r in spans) == 20_000
    lows = sorted(int(r["min(k)"][-6:]) for r in spans)
    assert all(high < low for high, low in zip(sorted(r["max(n)"] for r in ranges), lows[1:]))


@pytest.mark.parametrize("job", [history.state_at_time, history.state_at_version])
def test_past_states_read_only_their_files_and_match_the_change_table(spark, job):
    folder = data_dir("sf0.001")
    found = job(spark, folder)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        found.explain("formatted")
    assert any("PushedFilters" in line and "landed_at" in line for line in out.getvalue().splitlines())
    stored = str(Path(session.scratch_dir(spark, "stored-changes")))
    common.store_changes(spark, folder, stored)
    expected = job(spark, folder, changes_path=stored)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.select(*found.columns).collect()))


def test_times_stay_text_when_numbers_come_first(spark, tmp_path):
    """Made-up landing files: the first has only numeric times, the second text."""
    landing, paths = tmp_path / "landing", [str(tmp_path / p) for p in ("raw", "ckpt", "schema")]
    landing.mkdir()
    (landing / "a.json").write_text('{"event_id": "1", "event_timestamp": 1750000000}\n')
    ingest.ingest(spark, str(landing), *paths)
    (landing / "b.json").write_text('{"event_id": "2", "event_timestamp": "2025-06-02T10:00:00"}\n')
    ingest.ingest(spark, str(landing), *paths)
    rows = ingest.read_raw(spark, paths[0]).orderBy("event_id").collect()
    assert [r.event_timestamp for r in rows] == ["1750000000", "2025-06-02T10:00:00"]


def test_a_file_that_lands_while_the_schema_is_resolved_keeps_its_fields(spark, tmp_path, monkeypatch):
    """Made-up landing files: the second, with a new field, lands right after the first look at the schema."""
    landing, paths = tmp_path / "landing", [str(tmp_path / p) for p in ("raw", "ckpt", "schema")]
    landing.mkdir()
    (landing / "a.json").write_text('{"event_id": "1"}\n')
    resolve = ingest.resolve_schema

    def slow(*args):
        schema = resolve(*args)
        (landing / "b.json").write_text('{"event_id": "2", "note": "new"}\n')
        return schema

    monkeypatch.setattr(ingest, "resolve_schema", slow)
    ingest.ingest(spark, str(landing), *paths)
    monkeypatch.undo()
    ingest.ingest(spark, str(landing), *paths)
    rows = ingest.read_raw(spark, paths[0]).orderBy("event_id").collect()
    assert [(r.event_id, r.note) for r in rows] == [("1", None), ("2", "new")]
