"""The two-level ordered scans against plain Python, with keys spread over
several blocks, probes in blocks without sources, and reversed order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tracklane.operators import scan
from tracklane.operators.scan import carry_last, prior_extreme


def test_prior_extreme_forward_and_reverse(spark):
    rng = random.Random(7)
    rows = [(k, t, rng.randint(0, 50)) for k in ("a", "b", "c") for t in rng.sample(range(200), 40)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    block = F.floor(F.col("t") / F.lit(17))
    fwd = {(r["k"], r["t"]): r["p"] for r in prior_extreme(df, "k", "t", "v", block, "p").collect()}
    rev = {
        (r["k"], r["t"]): r["p"]
        for r in prior_extreme(df, "k", "t", "v", block, "p", largest=False, reverse=True).collect()
    }
    for k, t, _ in rows:
        before = [v for kk, tt, v in rows if kk == k and tt < t]
        after = [v for kk, tt, v in rows if kk == k and tt > t]
        assert fwd[(k, t)] == (max(before) if before else None)
        assert rev[(k, t)] == (min(after) if after else None)


def test_prior_extreme_splits_only_crowded_keys(spark, monkeypatch):
    """The same values whether no key, one key or every key is split into blocks."""
    rng = random.Random(5)
    rows = [(k, t, rng.randint(0, 50)) for k, n in (("busy", 90), ("calm", 9)) for t in rng.sample(range(200), n)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    for crowded in (1_000, 50, 1):
        monkeypatch.setattr(scan, "CROWDED", crowded)
        got = prior_extreme(df, "k", "t", "v", F.floor(F.col("t") / F.lit(17)), "p")
        for r in got.collect():
            assert r["p"] == max((v for k, t, v in rows if k == r["k"] and t < r["t"]), default=None)


def test_carry_last_as_of_lookup(spark):
    rng = random.Random(11)
    sources = [(k, t, 0, f"{k}{t}") for k in ("a", "b") for t in rng.sample(range(0, 300), 15)]
    probes = [(k, t, 1, None) for k in ("a", "b", "z") for t in rng.sample(range(0, 400), 20)]
    df = spark.createDataFrame(sources + probes, "k string, t long, kind int, v string")
    out = carry_last(df, "k", ["t", "kind"], "v", F.floor(F.col("t") / F.lit(25)), "found")
    got = {(r["k"], r["t"]): r["found"] for r in out.filter("kind = 1").collect()}
    for k, t, _, _ in probes:
        earlier = sorted((tt, v) for kk, tt, _, v in sources if kk == k and tt <= t)
        assert got[(k, t)] == (earlier[-1][1] if earlier else None)
