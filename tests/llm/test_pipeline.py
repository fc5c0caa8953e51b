"""The whole chain of corpus stages on made-up, empty and odd tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.conftest import data_dir
from tracklane.llm import storage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"


def _write(spark, folder: str, documents: list[tuple], labels: list[tuple], benchmark: list[tuple]) -> str:
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect(spark, tmp_path):
    """Made-up documents: "vilword" stands for an insult, one document copies another, one quotes the benchmark."""
    rng = random.Random(1)
    say = lambda n: " ".join(f"{rng.choice('bdfglm')}{rng.choice('aeiou')}{rng.randrange(400)}" for _ in range(n))
    texts = {i: say(70) for i in range(120)}
    insulting = [i for i in texts if i % 6 == 0]
    for i in insulting:
        texts[i] = " ".join(w if k % 9 else "vilword" for k, w in enumerate(texts[i].split()))
    texts[200] = texts[1] + " and"
    question = say(12)
    texts[201] = f"{say(40)} {question} {say(40)}"
    texts |= {202: "too short", 203: "", 204: None}
    rows = [(i, t, "en", f"host{i % 4}", len(t or ""), "clash", None) for i, t in texts.items()]
    folder = _write(spark, str(tmp_path), [*rows, (None,) * 7], [(i, 1, int(i in insulting)) for i in range(120)], [("q", question), (None, None)])

    docs, seen = storage.read(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        after = storage.store(stage(spark, docs, folder), "stage")
        if name != "packing":
            assert after.columns == docs.columns
            seen[name] = {r.doc_id: r.text for r in after.collect()}
        docs = after
    good = set(texts) - {202, 203, 204}
    assert set(seen["quality rules"]) == good
    assert set(seen["toxicity"]) == good - set(insulting)
    assert set(seen["near duplicates"]) | {1, 200} == good - set(insulting) and len({1, 200} & set(seen["near duplicates"])) == 1
    assert set(seen["decontamination"]) == set(seen["near duplicates"])
    assert question not in seen["decontamination"][201] and len(seen["decontamination"][201].split()) >= 80
    assert {r.doc_id for r in docs.collect()} == set(seen["decontamination"])


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, str(tmp_path), [], [], [])).count() == 0


@pytest.mark.parametrize("name", ["odd"])
def test_odd_tables(spark, name):
    packed = corpus_pipeline.run(spark, data_dir(name))
    assert 0 < packed.select("doc_id").distinct().count() < storage.read(spark, data_dir(name), "documents").count()
