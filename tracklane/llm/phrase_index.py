"""Full-text index of one shard of documents, and benchmark decontamination with it.

Each shard of documents gets its own FM-index over word numbers.  Benchmark
phrases are found in it by backward search: the ranks come from a wavelet
matrix, the places from sampled suffix positions.  Only words that occur in
some phrase get a number; any other word separates two runs of text, and runs
shorter than every phrase are left out, as no phrase fits into them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tracklane.llm import storage, text_hash

WINDOW = 10
SHARD_BYTES = 4_000_000
SAMPLE = 8
BLOCK_BYTES = 16_000_000


class WaveletMatrix:
    """Rank and symbol queries on a sequence, for many places at once."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.bits = max(1, int(n_symbols).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (symbols >> level & 1).astype(bool)
            self.ones.append(np.append(0, np.cumsum(bit)))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the place beside it."""
        start = np.zeros_like(places)
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            bit = symbols >> (self.bits - 1 - k) & 1 == 1
            start = np.where(bit, zeros + ones[start], start - ones[start])
            places = np.where(bit, zeros + ones[places], places - ones[places])
        return places - start

    def at(self, places: np.ndarray) -> np.ndarray:
        """The symbols at the places."""
        out = np.zeros_like(places)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[places + 1] > ones[places]
            out = out * 2 + bit
            places = np.where(bit, zeros + ones[places], places - ones[places])
        return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes by prefix doubling.  Each 0 differs from every other, by place."""
    n = len(text)
    stops = text == 0
    rank = np.where(stops, np.cumsum(stops) - 1, text.astype(np.int64) + int(stops.sum()))
    step = 1
    order = np.argsort(rank, kind="stable")
    while True:
        ranked = rank[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        rank = rank * (n + 1) + np.append(rank[step:], np.zeros(min(step, n), np.int64))
        order = np.argsort(rank, kind="stable")
        step *= 2


class PhraseIndex:
    """FM-index of a text of numbers; 0 ends a run and is part of no phrase."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        suffixes = suffix_array(text)
        self.n = len(text)
        before = text[suffixes - 1]
        self.ranks = WaveletMatrix(before.astype(np.int64), n_symbols)
        self.less = np.append(0, np.cumsum(np.bincount(text, minlength=n_symbols + 1)))
        sampled = (suffixes % SAMPLE == 0) | (before == 0)
        self.sampled, self.known = sampled, np.append(0, np.cumsum(sampled))
        self.positions = suffixes[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of every row of ``phrases``, which are filled up with 0 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for column in phrases.T[::-1]:
            go = np.flatnonzero((column > 0) & (low < high))
            c = column[go]
            low[go] = self.less[c] + self.ranks.rank(c, low[go])
            high[go] = self.less[c] + self.ranks.rank(c, high[go])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to the next sampled one."""
        out, steps = np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows]
            out[left[done]] = self.positions[self.known[rows[done]]] + steps
            left, rows = left[~done], rows[~done]
            c = self.ranks.at(rows)
            rows = self.less[c] + self.ranks.rank(c, rows)
            steps += 1
        return out


@dataclass
class Phrases:
    """Distinct phrases as word numbers, and the items each belongs to."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    owner_starts: np.ndarray
    owners: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> Phrases:
        hashes, _, _, first = text_hash.words(texts, text_hash.PUNCTUATION)
        vocabulary = np.unique(hashes)
        numbers = np.searchsorted(vocabulary, hashes) + 1
        rows, items = [np.zeros((0, WINDOW), np.int64)], [np.zeros(0, np.int64)]
        for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
            if b > a:
                size = min(WINDOW, b - a)
                found = np.lib.stride_tricks.sliding_window_view(numbers[a:b], size)
                rows.append(np.pad(found, ((0, 0), (WINDOW - size, 0))))
                items.append(np.full(len(found), k))
        rows, items = np.concatenate(rows), np.concatenate(items)
        windows, which = np.unique(rows, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.reshape(-1), items], axis=1), axis=0)
        starts = np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1))
        return cls(vocabulary, windows, (windows > 0).sum(axis=1), starts, pairs[:, 1], [str(i) for i in ids])


FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("items", ArrayType(StringType())),
        StructField("spans", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))),
    ]
)


def search_shard(phrases: Phrases, texts: pa.Array) -> list[dict]:
    """Per text: its words, the words inside any phrase, those phrases' items, and merged byte spans to remove."""
    hashes, begin, end, first = text_hash.words(texts, text_hash.PUNCTUATION)
    n_words = np.diff(first)
    out = [{"n_words": int(n), "n_hit": 0, "items": [], "spans": []} for n in n_words]
    if not len(hashes) or not len(phrases.windows):
        return out
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    numbers = np.where(phrases.vocabulary[at] == hashes, at + 1, 0)
    heads = np.zeros(len(hashes), bool)
    heads[first[:-1][n_words > 0]] = True
    cuts = np.flatnonzero(heads | (numbers == 0) | (np.append(0, numbers[:-1]) == 0))
    sizes = np.diff(np.append(cuts, len(hashes)))
    kept = (numbers[cuts] > 0) & (sizes >= phrases.lengths.min())
    cuts, sizes = cuts[kept], sizes[kept]
    if not len(cuts):
        return out
    # every run keeps its words in order and ends with a 0
    places = np.arange((sizes + 1).sum()) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    word = np.repeat(cuts, sizes + 1) + places
    text = np.where(places < np.repeat(sizes, sizes + 1), numbers[np.minimum(word, len(numbers) - 1)], 0)
    index = PhraseIndex(text, len(phrases.vocabulary))

    low, high = index.search(phrases.windows)
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    starts = word[index.locate(rows)]
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + phrases.lengths[which], -1)
    hit = np.cumsum(change[:-1]) > 0

    docs = np.searchsorted(first, starts, side="right") - 1
    for doc, phrase in np.unique(np.stack([docs, which], axis=1), axis=0):
        out[doc]["items"].extend(phrases.owners[phrases.owner_starts[phrase] : phrases.owner_starts[phrase + 1]])
    _, offsets = text_hash.text_buffer(texts)
    opens = np.flatnonzero(hit & (heads | ~np.append(False, hit[:-1])))
    closes = np.flatnonzero(hit & np.append(heads[1:] | ~hit[1:], True))
    for a, b in zip(opens, closes):
        doc = int(np.searchsorted(first, a, side="right")) - 1
        out[doc]["n_hit"] += int(b - a + 1)
        out[doc]["spans"].append({"start": int(begin[a] - offsets[doc]), "end": int(end[b] - offsets[doc])})
    for doc in np.unique(docs):
        out[doc]["items"] = sorted({phrases.names[k] for k in out[doc]["items"]})
    return out


def _found(rows: list[dict]) -> pa.Array:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kind = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]
    return pa.array(rows, pa.struct(kind))


def _searcher(phrases: Phrases):
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        shards = text_hash.slices(texts, SHARD_BYTES)
        return _found([row for a, b in shards for row in search_shard(phrases, texts.slice(a, b - a))])

    return search


def find_phrases(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``found``: words, hit words, items and removal spans of ``text``.

    Phrases are the windows of ten words of every benchmark item; an item of
    fewer words is one phrase, one without words none.  Benchmark tables over
    BLOCK_BYTES are searched block by block, each against all documents, and
    the spans of the blocks are merged.  Missing texts have no words.  A
    column of ``docs`` that is itself named ``found`` is replaced.
    """
    blocks = storage.text_bytes(benchmark) // BLOCK_BYTES + 1
    out = docs.drop("found")
    for block in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        table = part.select(F.col("item_id").cast("string").alias("id"), "text").orderBy("id", "text").toArrow()
        phrases = Phrases.of(table.column("id").to_pylist(), table.column("text"))
        out = out.withColumn(f"_found_{block}", _searcher(phrases)("text"))
        if blocks > 1:
            out = storage.store(out, "phrase-block")
    if blocks == 1:
        return out.withColumnRenamed("_found_0", "found")
    return _merge(out, [f"_found_{b}" for b in range(blocks)])


def _merge(found: DataFrame, columns: list[str]) -> DataFrame:
    """Unite what several blocks of phrases found in the same texts."""

    def unite(texts: pa.Array, *parts: pa.Array) -> pa.Array:
        rows = []
        for text, *hits in zip(texts.to_pylist(), *(p.to_pylist() for p in parts)):
            covered = np.zeros(len((text or "").encode()) + 1, bool)
            for span in (s for h in hits for s in h["spans"]):
                covered[span["start"] : span["end"]] = True
            _, begin, end, _ = text_hash.words([text], text_hash.PUNCTUATION)
            hit, spans = covered[begin], []
            for k in np.flatnonzero(hit):
                if k and hit[k - 1]:
                    spans[-1]["end"] = int(end[k])
                else:
                    spans.append({"start": int(begin[k]), "end": int(end[k])})
            items = sorted({i for h in hits for i in h["items"]})
            rows.append({"n_words": len(begin), "n_hit": int(hit.sum()), "items": items, "spans": spans})
        return _found(rows)

    return found.withColumn("found", F.arrow_udf(unite, FOUND)("text", *columns)).drop(*columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark phrases found in every document."""
    docs = storage.read(spark, folder, "documents").select("doc_id", "text")
    found = find_phrases(docs, storage.read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.col("found.n_hit").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        F.col("found.spans").alias("spans"),
    )


@F.arrow_udf(StringType())
def _cut_out(texts: pa.Array, found: pa.Array) -> pa.Array:
    out = []
    for text, hits in zip(texts, found):
        spans = hits["spans"]
        if len(spans):
            raw, at, parts = text.as_py().encode(), 0, []
            for span in spans.as_py():
                parts.append(raw[at : span["start"]])
                at = span["end"]
            out.append(b"".join([*parts, raw[at:]]).decode())
        else:
            out.append(text.as_py())
    return pa.array(out, pa.string())


def remove_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark phrase cut out of ``text``; ``n_chars`` follows if there is one."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    cut = find_phrases(rows, benchmark).select("_row", _cut_out("text", "found").alias("_text"))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return cut.select(*(changed.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))
