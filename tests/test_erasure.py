"""Erased customers leave no trace in any table, and nobody else loses a row."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracklane import session
from tracklane.plans import erasure
from tracklane.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rows_of_customers_are_erased_once(spark, folder):
    path = data_dir(folder)
    frames = {n: pd.read_parquet(f"{path}/{n}.parquet") for n in ("shipment_events", "landing_lines", "shipment_state", "disputes")}
    ids = [*erasure.DEFAULT_CUSTOMERS, frames["shipment_state"]["customer_id"].dropna().iloc[3]]
    norm = lambda s: s.fillna("").str.strip(" ").str.upper()
    theirs = set()
    for n in ("shipment_events", "shipment_state"):
        theirs |= set(norm(frames[n].loc[frames[n]["customer_id"].isin(ids), "shipment_id"]))
    theirs -= {""}
    contains = lambda s: s.fillna("").map(lambda t: any(i in t for i in ids))
    gone = {
        "shipment_events": frames["shipment_events"]["customer_id"].isin(ids) | norm(frames["shipment_events"]["shipment_id"]).isin(theirs),
        "shipment_state": frames["shipment_state"]["customer_id"].isin(ids) | norm(frames["shipment_state"]["shipment_id"]).isin(theirs),
        "disputes": norm(frames["disputes"]["shipment_id"]).isin(theirs) | contains(frames["disputes"]["note"]),
        "landing_lines": contains(frames["landing_lines"]["line"]),
    }
    out = session.scratch_dir(spark, "erased")
    found = {r.table_name: (r.rows_before, r.rows_erased) for r in erasure.erase_customers(spark, path, ids, out).collect()}
    assert found == {n: (len(frames[n]), int(g.sum())) for n, g in gone.items()} and found["shipment_events"][1]
    for n in frames:  # what is left is unchanged, repeated rows included
        source, left = tables.read_table(spark, path, n), tables.read_table(spark, out, n)
        assert left.columns == source.columns and left.select(F.to_json(F.struct("*"))).exceptAll(source.select(F.to_json(F.struct("*")))).isEmpty()
    assert all(r.rows_erased == 0 for r in erasure.erase_customers(spark, out, ids).collect())


def test_many_ids_are_found_in_one_pass(spark):
    """Made-up notes; ids hold characters that mean something in a pattern."""
    ids = [f"K{n:09d}" for n in range(2500)] + ["a.b", "(x"]
    notes = [None, "", "K00000249", "see K000002499!", "axb", "a.b", "f(x)", "k000000001"]
    frame = spark.createDataFrame([(n,) for n in notes], "note string").coalesce(1)
    assert [r[0] for r in frame.select(erasure.mentions("note", ids)).collect()] == [False, False, False, True, False, True, True, False]
    assert frame.filter(erasure.mentions("note", [])).isEmpty()
