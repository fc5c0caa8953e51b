"""The corpus operators on small made-up documents, against plain Python versions."""

from __future__ import annotations

import collections
import gzip
import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tracklane import session
from tracklane.llm import (
    attention_model,
    binary_packing,
    html_blocks,
    language_scores,
    near_duplicates,
    page_text,
    pattern_packing,
    phrase_index,
    quality,
    sharding,
    storage,
    tokens,
    toxicity,
    web_archive,
)

SCHEMA = "doc_id long, text string, source string, n_words string, found string"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def _documents() -> list[tuple]:
    """Made-up texts: ordinary, empty, missing, long, repeated, nearly repeated."""
    rng = random.Random(3)
    syllables = ["ba", "ne", "TO", "rix", "ül", "mo", "san", "de"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 3)))
    texts = [" ".join(word() for _ in range(rng.choice([3, 12, 80, 200]))) for _ in range(40)]
    base = [word() for _ in range(120)]
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(120)] = word()
        texts.append(" ".join(copy))
    texts += ["", None, " \n\t ", "one two three", "one  two\nthree", texts[0], texts[0], "x# $y " * 60, "line a\nline a\n" * 20]
    texts.append(" ".join(word() for _ in range(6000)))
    rows = [(i, t, f"host{i % 3}" if i % 7 else None, "clash", None) for i, t in enumerate(texts)]
    return rows + [rows[5], (None, "a text without an id", "host1", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    storage.ship(spark)
    return storage.store(spark.createDataFrame(_documents(), SCHEMA), "made-up")


@pytest.fixture(scope="module")
def none(spark):
    storage.ship(spark)
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_quality_measures(docs, none):
    found = {r["_row"]["doc_id"]: r for r in quality.judge(docs, keep=["doc_id"]).collect()}
    for key, text, *_ in _documents():
        words = SPACE.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
        if key is not None:
            r = found[key]
            assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
            assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(none).count() == 0


def test_other_measures_and_verdicts(docs):
    for r in quality.judge(docs, keep=["text"]).collect():
        text = r["_row"].text or ""
        assert r.word_chars == len("".join(SPACE.findall(text))) and r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.kept == (not r.base_failed and r.soft_failures <= (0 if r.host_rate > 0.5 else 1))


def test_the_host_decides_about_doubtful_documents(spark):
    """The same text, with one soft failure, is kept on an ordinary host and dropped on a bad one."""
    storage.ship(spark)
    fine, doubtful = " ".join(f"word{i}" for i in range(80)), " ".join(f"word{i} #" for i in range(60))
    rows = [(f"host{h}", fine) for h in range(6) for _ in range(40)] + [("bad", "short")] * 40
    frame = spark.createDataFrame([*rows, ("host1", doubtful), ("bad", doubtful), ("new", doubtful)], "source string, text string")
    found = {r.host: r for r in quality.judge(frame).collect() if r["_row"].text == doubtful}
    assert found["host1"].kept and not found["bad"].kept and not found["bad"].base_failed
    assert 0 < found["host1"].host_rate < 0.1 and found["bad"].host_rate > 0.9
    assert found["new"].host_rate < 1  # one document is little evidence


def test_hosts_that_only_differ_by_chance_share_one_rate():
    # made-up failures: every host draws from the same rate
    draws = np.random.default_rng(3).binomial(10, 0.3, 5000) / 10
    assert quality.prior(5000, draws.mean(), draws.var(), 0.1) > 100
    rates = np.random.default_rng(3).beta(2, 3, 20000)
    mixed = np.random.default_rng(4).binomial(50, rates) / 50
    assert 4 < quality.prior(20000, mixed.mean(), mixed.var(), 1 / 50) < 6


def test_shards_are_gapless_and_stable(docs, none):
    rows = sharding.assign(docs, shards=5).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert len(rows) == len(_documents()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    weighted = collections.Counter(
        r.shard for r in sharding.assign(docs.sparkSession.range(4000).selectExpr("id AS doc_id", "'' AS text"), weights=[1, 3]).collect()
    )
    assert 2.5 < weighted[1] / weighted[0] < 3.6
    assert sharding.assign(none).count() == 0


def test_near_duplicates_match_all_pairs(docs, none):
    sets, texts = {}, {}
    for key, text, *_ in _documents():
        words = SPACE.findall(_lower(text))
        grams = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
        if key is not None:
            sets[key], texts[key] = grams, text
    root = {k: k for k in sets}
    for _ in sets:  # spread the least id along the links
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[k]] == root[k] for k in root):
            break
    for r in near_duplicates.near_duplicate_groups(docs).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root[r.doc_id]) if r.doc_id is not None else r.component_id is None
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted(k for k in sets if root[k] == k)
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_phrases_are_found_and_cut_out(docs, none, monkeypatch):
    spark, texts = docs.sparkSession, {k: t for k, t, *_ in _documents() if k is not None}
    passage = " ".join(texts[45].split()[20:45])
    items = [(1, passage), (2, "two, THREE"), (3, None), (4, "..."), (5, passage)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = word.findall(_lower(text))
        for i in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    for block in (phrase_index.BLOCK_BYTES, 100):
        monkeypatch.setattr(phrase_index, "BLOCK_BYTES", block)
        for r in phrase_index.find_phrases(docs.select("doc_id", "text"), benchmark).collect():
            words, hit, found = word.findall(_lower(r.text)), set(), set()
            for i in range(len(words)):
                for size in (2, 10):
                    if (window := tuple(words[i : i + size])) in windows and len(window) == size:
                        hit |= set(range(i, i + size))
                        found |= windows[window]
            assert (r.found.n_words, r.found.n_hit, r.found["items"]) == (len(words), len(hit), sorted(found))
    assert phrase_index.find_phrases(docs, benchmark).columns.count("found") == 1  # docs has a column of that name
    cleaned = phrase_index.remove_benchmark(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert not any(passage in (r.text or "") for r in cleaned.collect())
    assert phrase_index.find_phrases(none, benchmark).count() == 0


def test_packing_keeps_every_token(docs, none):
    path = tokens.vocabulary_path()
    tokenizer = Tokenizer.from_file(path)
    odd = [" a", "a  b", "it's\n\n 'tis", "x <|endoftext|> y", "é b   c", "日本 12 3"]
    assert [np.frombuffer(x, "<u4").tolist() for x in tokens.Encoder(path).encode(odd)] == [
        tokenizer.encode(x, add_special_tokens=False).ids for x in odd
    ]
    ids = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for k, t, *_ in _documents() if k is not None}
    places, total = collections.defaultdict(list), 0
    for r in pattern_packing.pack(docs, path).collect():
        places[r.sequence_id].append((r.offset, r.length))
        total += r.length
        if r.doc_id is not None:
            piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
            assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
    for place in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(place)])]
        assert [at for at, _ in sorted(place)] == ends[:-1] and ends[-1] <= 1024
    assert len(places) <= 1.1 * total / 1024 + 1
    back = collections.defaultdict(dict)
    for r in binary_packing.pack_rows(docs, path).collect():
        assert len(r.ids) == binary_packing.ROW_LENGTH and set(r.ids[r.cumulative_lengths[-1] :]) <= {tokens.END_OF_TEXT}
        for key, start, a, b in zip(r.doc_ids, r.starts, r.cumulative_lengths, r.cumulative_lengths[1:]):
            back[key][start] = r.ids[a:b]
    assert all([i for start in sorted(back[k]) for i in back[k][start]] == ids[k] for k in ids)
    rows = storage.store(binary_packing.pack_rows(docs, path), "packed-rows")
    matrix = binary_packing.write_matrix(rows, session.scratch_dir(docs.sparkSession, "matrix")).orderBy("doc_ids", "pieces").toArrow()
    assert binary_packing.matrix_of(matrix["ids"]).tolist() == [r.ids for r in rows.orderBy("doc_ids", "pieces").collect()]
    assert matrix["cumulative_lengths"].to_pylist() == [r.cumulative_lengths for r in rows.orderBy("doc_ids", "pieces").collect()]
    assert binary_packing.write_matrix(rows.limit(0), session.scratch_dir(docs.sparkSession, "matrix")).count() == 0
    assert pattern_packing.pack(none, path).count() == binary_packing.pack_rows(none, path).count() == 0


def test_toxic_words_are_learned(spark, none):
    storage.ship(spark)
    rng = random.Random(5)
    # made-up texts; "vilword" stands for an insult with many endings
    rows = []
    for i in range(600):
        words = [rng.choice(["sun", "moon", "river", "stone", "tree", "bird"]) for _ in range(40)]
        if i % 5 == 0:
            for _ in range(4):
                words[rng.randrange(40)] = "vilword" + rng.choice(["", "en", "ish", "s"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame)
    scored = toxicity.score(frame, model).collect()
    assert all((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored)
    r = next(r for r in scored if r.toxic)
    assert all(r.text.encode()[s.start : s.end].startswith(b"vilword") for s in r.spans) and r.spans
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(r.score < 0.3 and r.spans == [] for r in toxicity.score(empty, model).collect())
    unlabelled = toxicity.fit(frame.drop("toxic"), frame.select("doc_id", "toxic").limit(0))
    assert toxicity.score(frame, unlabelled).filter("score >= 0.3").count() == 0


def test_marginals_equal_all_ways_to_label():
    """Odds of the chain against sums over every labelling of two short texts."""
    rng = np.random.default_rng(2)
    emission, transition = rng.normal(0, 1, 5), rng.normal(0, 1, 4)
    first, last = np.array([0, 6]), np.array([5, 9])
    inputs = toxicity._inputs(rng.uniform(0, 2, 10) * (rng.random(10) < 0.5), first, last)
    found = toxicity._marginals(*toxicity._chain(inputs, first, last, emission, transition))
    start, enter, leave, stay = transition
    for a, b in zip(first, last + 1):
        total, toxic = 0.0, np.zeros(b - a)
        for ways in itertools.product([0, 1], repeat=int(b - a)):
            value = ways[0] * start + sum(y * (emission @ inputs[:, a + t]) for t, y in enumerate(ways))
            value += sum({(0, 1): enter, (1, 0): leave, (1, 1): stay}.get(pair, 0.0) for pair in zip(ways, ways[1:]))
            total += np.exp(value)
            toxic += np.exp(value) * np.array(ways)
        assert np.allclose(found[a:b], toxic / total)


def test_language_scores(docs, none):
    rows = language_scores.score(docs, tokens.vocabulary_path()).collect()
    assert len(rows) == len(_documents()) and all(r.score < 0 and r.base_score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id == 5} == {len(SPACE.findall(_documents()[5][1])) + 1}
    assert language_scores.score(none, tokens.vocabulary_path()).count() == 0


def test_word_baseline_equals_a_plain_count(docs):
    held_out = lambda key: key is not None and zlib.crc32(str(key).encode()) % 10 == 0
    words = {(k, t): [*SPACE.findall(_lower(t)), None] for k, t, *_ in _documents()}
    count = collections.Counter(w for k, t, *_ in _documents() if not held_out(k) for w in words[k, t])
    total, distinct = sum(count.values()), len(count)
    want = sorted(
        (str(k), held_out(k), len(words[k, t]), sum(count[w] > 0 for w in words[k, t]), total,
         round(sum(np.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words[k, t]), 6))
        for k, t, *_ in _documents()
    )
    rows = language_scores.score(docs, tokens.vocabulary_path()).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want


def test_texts_come_back_from_their_ids():
    texts = [t or "" for _, t, *_ in _documents()] + ["<|endoftext|> in a text", "e\u0301 \U0001F600\u200d \u00a0\x00 \r\n\t", "  "]
    path = tokens.vocabulary_path()
    ids = [np.frombuffer(x, "<u4") for x in tokens.encoder(path).encode(texts)]
    assert tokens.texts_of(path, np.concatenate(ids), np.array([len(x) for x in ids])).to_pylist() == texts


def test_every_id_pair_counts():
    # made-up counts: each id of a class, after an id that has no slot of its own
    rng = np.random.default_rng(1)
    stream, top = rng.integers(0, 40, 3000), np.arange(10)
    keys = attention_model.context_keys(stream, np.array([0]), top, 300)
    model = attention_model.begin(np.bincount(keys, minlength=300 * 22).reshape(300, 22), stream)
    model.slots[:] = 0
    keys, n = np.unique(attention_model.class_keys(model, stream, np.array([0])), return_counts=True)
    attention_model.set_counts(model, keys, n)
    one, two = np.full(300, 7), np.arange(300)
    together = np.bincount(stream[1:][stream[:-1] == 7], minlength=300)
    after = np.bincount(model.classes, together)[model.classes]
    inside = 10 ** attention_model.in_class(model, one, two, together, after)
    used = np.unique(model.classes)
    assert np.allclose(np.bincount(model.classes, inside)[used], 1, atol=1e-4)


def test_every_text_gives_windows_to_learn_from():
    lengths = np.array([2, 30, 33, 1000])
    at = attention_model.windows(np.cumsum(lengths) - lengths, lengths)
    owner = np.searchsorted(np.cumsum(lengths), at, side="right")
    assert set(owner) == {0, 1, 2, 3} and (owner == 3).sum() == 1 + (1000 - 2) // attention_model.SPAN
    learnt = set((at[:, None] + np.arange(1, attention_model.SPAN + 1)).ravel().tolist())
    assert learnt >= set(range(sum(lengths))) - set((np.cumsum(lengths) - lengths).tolist())


def test_learning_lowers_the_loss():
    """Made-up ids in which every third one repeats the one before last: more steps predict them better."""
    rng = np.random.default_rng(6)
    stream = rng.integers(0, 30, 6000)
    stream[2::3] = stream[0::3]
    keys = attention_model.context_keys(stream, np.array([0]), np.arange(30), 30)
    model = attention_model.begin(np.bincount(keys, minlength=30 * 62).reshape(30, 62), stream)
    loss = lambda m: -attention_model.score(m, stream, np.array([0]), np.array([len(stream)]))[0]
    assert loss(attention_model.warm_up(model, stream, 200)) < 0.95 * loss(model)


def test_every_run_of_words_is_dealt():
    """Made-up pages: all runs of both leave the slice, each with its page."""
    words = [" ".join(f"w{k}" for k in range(n)) for n in (40, 60)]
    pages = pa.RecordBatch.from_pydict({"host": [1, 1], "page": [7, 9], "blocks": [page_text._squeeze(w) for w in words]})
    found = pa.Table.from_batches(page_text._deal(5)(iter([pages]))).to_pandas()
    places = np.concatenate([np.frombuffer(x, np.uint8) for x in found["places"]])
    assert np.bincount(places).tolist() == [40 - page_text.RUN_WORDS + 1, 60 - page_text.RUN_WORDS + 1]


def test_page_text_keeps_the_article(spark):
    storage.ship(spark)
    # made-up pages
    marked = "<body><nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two</p><div class='comments'>me too</div></article>"
    around = "<div>all our pages carry this very long line of site text</div>"
    plain = [f"<p>{' '.join(f'word{i}x{k}' for k in range(12))}</p>" for i in range(4)]
    rows = [(0, "http://a.example/0", marked), (1, None, None), (2, "http://a.example/2", "")]
    rows += [(10 + i, f"http://b.example/{i}", f"<body>{around}{p}") for i, p in enumerate(plain)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "A & B\none two" and found[1] == found[2] == ""
    assert [found[10 + i] for i in range(4)] == [p[3:-4] for p in plain]


def test_archived_bodies_are_decoded_and_headers_kept():
    # made-up responses: chunked and compressed, with repeated fields and digests in several notations
    page = "<p>grüße</p>".encode()
    packed = gzip.compress(page)
    chunks = b"5\r\n" + packed[:5] + b"\r\n%x;note\r\n" % len(packed[5:]) + packed[5:] + b"\r\n0\r\n\r\n"
    fields = "Content-Type: text/html\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\nSet-Cookie: a\r\nSet-Cookie: b"
    for body in (chunks, packed, page):
        for claimed in ("sha256:" + hashlib.sha256(body).hexdigest(), web_archive.digest(body).lower(), "other:1", "md5:0"):
            head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: {claimed}\r\n\r\nHTTP/1.1 200 OK\r\n{fields}\r\n\r\n"
            metadata, conversion = web_archive.derive_record(head.encode() + body)
            assert conversion["content"] == "grüße" and conversion["refers_to"] is None
            assert metadata["content"].count("source-set-cookie: ") == 2
            assert f"source-warc-payload-digest: {claimed}\r\n" in metadata["content"]
            assert ("fault: digest-mismatch" in metadata["content"]) == (claimed == "md5:0")
    odd = "WARC/1.0\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: text/plain; charset={}\r\n\r\n\\ud800 a"
    found = [web_archive.derive_record(odd.format(x).encode())[1] for x in ("idna", "unicode_escape", "none-such")]
    assert all(r["content"].endswith(" a") for r in found) and len({r["record_id"] for r in found}) == 3


def test_archive_records_refer_to_their_response(spark, scratch):
    # made-up archive records
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<p>café</p>".encode("latin-1")
    head = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: {}\r\n\r\n"
    records = [head.format("response", len(http)).encode() + http, head.format("request", 0).encode(), b"", None, b"junk"]
    frame = spark.createDataFrame(list(enumerate(records)), "id long, record binary")
    derived = web_archive.derive(frame, "id")
    rows = {r.record_type: r for r in derived.collect()}
    assert set(rows) == {"metadata", "conversion"} and {r.refers_to for r in rows.values()} == {"<urn:uuid:1>"}
    assert rows["conversion"].content == "café" and "source-status: HTTP/1.1 200 OK" in rows["metadata"].content
    assert rows["conversion"].digest == web_archive.digest("café".encode())
    web_archive.write_archive(derived, scratch + "/archive")
    text = "".join(r.value for r in spark.read.text(scratch + "/archive", wholetext=True).collect())
    assert text.count("WARC/1.1\r\n") == 2 and text.endswith("\r\n\r\n")


def test_marked_elements_end_without_closing_tags():
    # made-up pages; HTML lets these elements stay open
    article = "<article><p>Hello<p>world</article>"
    for before in (
        "<p class='notice'>old", "<ul><li class='share'>a<li>b</ul>", "<dl><dt class='ad'>a<dd>b</dl>", "<div><p class='ad'>a</div>",
        "<table><tr><td class='ad'>a<td>b<tr><td>c</table>", "<div><span class='ad'>a</div>", "<head><title>t</title><body>",
    ):
        found = html_blocks.blocks(before + article)
        assert [b.text for b in found if b.in_article and not b.marked] == ["Hello", "world"], before
    found = html_blocks.blocks("<ul><li class='share'>a<ul><li>b</ul>c<li>d</ul><div class='ad'><div>e</div>f</div>g<article hidden>h</article>i")
    assert [(b.text, b.marked) for b in found] == [(x, x in "abcefh") for x in "abcdefghi"]


def test_site_text_is_found_on_large_hosts(spark):
    storage.ship(spark)
    # made-up pages: a notice on 30 of 3,000 pages of a host, and one page that stands there 600 times
    notice, copied = " ".join(f"notice{k}" for k in range(12)), " ".join(f"copied{k}" for k in range(12))
    own = [" ".join(f"own{i}x{k}" for k in range(12)) for i in range(3000)]
    rows = [(i, f"http://a.example/{i}", f"<div>{notice}</div><p>{x}" if i % 100 == 0 else f"<p>{x}") for i, x in enumerate(own)]
    rows += [(3000 + i, f"http://a.example/copy/{i}", f"<p>{copied}") for i in range(600)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(8)
    found = {r.page_id: r.text for r in page_text.extract(frame).collect()}
    assert found == {i: x for i, x in enumerate([*own, *[copied] * 600])}


def test_articles_are_found_without_their_tags(spark):
    """The same pages with plain containers instead of article and main give the same text."""
    pages = storage.read(spark, data_dir("sf0.01"), "pages")
    plain = pages.withColumn("html", F.regexp_replace("html", r"<(/?)(article|main)\b", "<$1div"))
    assert plain.filter("html LIKE '%<article%'").isEmpty()
    texts = lambda frame: {r.page_id: r.text for r in page_text.extract(frame).collect()}
    found = texts(pages)
    assert texts(plain) == found and any(found.values())


def test_ids_that_name_a_topic_stay_in_the_article():
    page = "<article><h2 id='search-trees'>A</h2><section id='related-work'><p>B</section><div id='related-posts'>C</div><p id='share'>D</article>"
    assert [(b.text, b.marked) for b in html_blocks.blocks(page)] == [("A", False), ("B", False), ("C", True), ("D", True)]


def test_no_pages(spark):
    storage.ship(spark)
    assert page_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_repeated_passages_equal_a_plain_count(spark):
    """Made-up pages without marked articles: blocks drawn from a pool of own, quoted and site-wide passages."""
    storage.ship(spark)
    rng = random.Random(9)
    passage = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(9, 30)))
    site = [passage() for _ in range(12)]
    pages = {}
    for k in range(120):
        around = rng.sample(site, 2)
        pages[k] = [around[0], *[passage() for _ in range(3)], rng.choice(site), passage(), around[1]]
    rows = [(k, f"http://{'ab'[k % 2]}.example/{k}", "".join(f"<div>{b}</div>" for b in blocks)) for k, blocks in pages.items()]
    seen = collections.defaultdict(set)
    for k, blocks in pages.items():
        for b in blocks:
            seen[k % 2, b].add(k)
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    for r in page_text.extract(frame).collect():
        own = [i for i, b in enumerate(pages[r.page_id]) if len(seen[r.page_id % 2, b]) < page_text.MIN_PAGES]
        assert r.text == "\n".join(pages[r.page_id][own[0] : own[-1] + 1])


def test_bodies_in_parts_without_header_or_unreadable():
    """Made-up responses: gzip in two parts, deflate with and without its header, and bytes that are no text."""
    page, bare = "<p>grüße</p>".encode() * 3, zlib.compressobj(wbits=-15)
    cases = [
        ("gzip", gzip.compress(page[:9]) + gzip.compress(page[9:]), True), ("deflate", zlib.compress(page), True),
        ("deflate", bare.compress(page) + bare.flush(), True), ("gzip", page, True), ("br", page, True), ("br", b"\x8b\x02\x80\xff\x00", False),
    ]
    for encoding, body, readable in cases:
        head = f"WARC/1.0\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: {encoding}\r\n\r\n"
        metadata, conversion = web_archive.derive_record(head.encode() + body)
        assert conversion["content"] == ("grüße\ngrüße\ngrüße" if readable else "")
        assert ("unreadable-encoding" in metadata["content"]) == (not readable)
