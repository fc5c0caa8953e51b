"""Importance resampling against a plain Python version."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracklane.llm import importance, storage

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _texts() -> list[str | None]:
    """Made-up texts: ordinary, missing, empty, repeated, with very long words."""
    rng = random.Random(11)
    pool = ["Ba", "ne", "to7", "ÜL", "mo", "san", "x" * 300, "y" * 2000, "中文", "I"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choice(pool) for _ in range(rng.choice([0, 1, 2, 3, 19, 20, 60]))) for _ in range(150)]
    return [None, "", " .. ", *texts, *texts[:30]]


def _features(text: str | None) -> tuple[list[int], int]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % importance.BUCKETS for r in runs], len(words)


def test_buckets_equal_checksums_of_whole_runs():
    found, n_features, n_words = importance.buckets(pa.array(_texts()))
    parts = np.split(found, np.cumsum(n_features)[:-1])
    for text, part, n in zip(_texts(), parts, n_words, strict=True):
        want, words = _features(text)
        assert sorted(part.tolist()) == sorted(want) and n == words


def _expected(rows: list[tuple], target: list[str | None], percent: int) -> dict:
    everywhere = collections.Counter(b for _, t in rows for b in _features(t)[0])
    wanted = collections.Counter(b for t in target for b in _features(t)[0])
    s_all, t_all = sum(everywhere.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((everywhere[b] + 1) * (t_all + 10000))))
    out = {}
    for key, text in rows:
        found, n_words = _features(text)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        out[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words]
    able = sorted((k for k in out if out[k][4] >= 20), key=lambda k: (-out[k][2], k))
    for n, key in enumerate(able[: percent * len(able) // 100], 1):
        out[key][3] = n
    return out


@pytest.mark.parametrize("percent", [5, 40, 100])
def test_draw_equals_a_full_sort(spark, percent):
    storage.ship(spark)
    rows, target = list(enumerate(_texts())), ["Ba ne to7 mo", None, "san san san"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in rows], "doc_id long, text string, weight string").repartition(5)
    want = _expected(rows, target, percent)
    found = importance.draw(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [r.n_features, r.weight, r.score, r["rank"]] == want[r.doc_id][:4]


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    storage.ship(spark)
    text = "a b c d e f g h i j k l m n o p q r s t"
    rows = [(None, text)] * 3 + [(7, text)] * 90 + [(8, text)] * 7
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = importance.draw(docs, docs, percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 51)) and len(found) == 100
    assert importance.draw(docs.limit(0), docs).count() == importance.draw(docs.limit(0), docs.limit(0)).count() == 0


def test_every_place_is_found_among_ties(spark):
    values = sorted(random.Random(2).choices(range(40), k=500))
    rows = spark.createDataFrame([(-v, v, i) for i, v in enumerate(values)], "score long, id long, _row long")
    rows = rows.withColumn("key", importance._key("score", "id")).repartition(3)
    for place in (1, 17, 250, 500):
        pivot = importance.key_at(rows, place)
        assert rows.select(F.max(pivot["id"])).first()[0] == values[place - 1]
