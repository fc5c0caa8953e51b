"""Word-by-word SentencePiece encoding against the library's own encoding of whole texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tracklane.llm import piece_encoding, storage

# made-up scraps: runs of spaces, markers, control characters, other scripts
SCRAPS = ["a", "b", " ", "  ", "▁", "\n", "\t", "é", "é", "the", "ing", "中", "😀", "\x00", " ", "<s>"]


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts = ["".join(rng.choice(SCRAPS) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    return [None, "", " ", "▁", "x" * 5000, " " * 70, "word " * 20_000, texts[0], *texts]


@pytest.fixture(scope="module")
def docs(spark):
    storage.ship(spark)
    rows = [(i, t, "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None)], "doc_id long, text string, ids string")


def test_ids_and_texts_equal_the_library(docs):
    model = piece_encoding.codec(piece_encoding.model_path()).model
    rows = piece_encoding.round_trip(docs, piece_encoding.model_path()).select("doc_id", "text", "ids", "decoded").collect()
    assert len(rows) == len(_texts()) + 2
    for r in rows:
        want = model.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.decoded == model.decode(want)


def test_decode_column(docs, spark):
    path = piece_encoding.model_path()
    ids = docs.select("text", piece_encoding.encode("text", path).alias("ids"))
    back = ids.select("text", piece_encoding.decode("ids", path).alias("back")).collect()
    assert all(r.back == (r.text or "").replace("▁", " ") for r in back)
    missing = spark.createDataFrame([(None,)], "ids binary").select(piece_encoding.decode("ids", path).alias("t"))
    assert missing.first().t == ""


def test_each_distinct_word_is_segmented_once(monkeypatch):
    import pyarrow as pa

    codec = piece_encoding.Codec(piece_encoding.model_path())
    seen = []

    class Counting:
        def encode(self, texts, num_threads):
            seen.extend(texts)
            return codec_model.encode(texts, num_threads=num_threads)

    codec_model, codec.model = codec.model, Counting()
    codec.encode(pa.array(["one two one", "two  two one"]))
    assert sorted(seen) == [" two", "one", "two"]


def test_no_documents(spark, tmp_path):
    storage.ship(spark)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert piece_encoding.round_trip(empty, piece_encoding.model_path()).count() == 0
    path = str(tmp_path)
    spark.createDataFrame([(7, "so it is"), (8, None)], "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    rows = {r.doc_id: r for r in piece_encoding.encoded_documents(spark, path).collect()}
    assert rows[8].n_tokens == 2 and rows[7].decoded_sha256 == hashlib.sha256(b"so it is").hexdigest()
