"""Draw the documents that look most like a target set.

Runs of one to three words fall into buckets.  A bucket's gain is the log ratio
of its share in the target texts to its share in all documents, and the gains
of a document's runs add up to its weight.  With a random number per document
added, taking the highest scores draws documents in proportion to their
weights, without replacement.

The lowest score that is drawn is found without sorting: random pivot keys cut
the rows that may hold it, exact counts tell which cut does, and so on until a
pivot is the key itself.  Only the rows that are drawn are sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tracklane.llm import storage, text_hash

BUCKETS = 10_000
RUN = 3
SEED = 42
MIN_WORDS = 20
PERCENT = 5
PIVOTS = 16
KEY = ("minus_score", "no_id", "id")
SLICE_BYTES = 2_000_000
# appending this many bytes to a checksum is one look-up
STEP = 256

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@lru_cache(maxsize=1)
def _appended() -> np.ndarray:
    """``[n, k, b]``: what byte ``b`` at place ``k`` of a CRC-32 becomes after ``n`` more zero bytes."""
    byte = np.arange(256, dtype=np.uint32)
    one = byte.copy()
    for _ in range(8):
        one = np.where(one & 1, np.uint32(0xEDB88320) ^ (one >> 1), one >> 1).astype(np.uint32)
    table = np.empty((STEP, 4, 256), np.uint32)
    table[0] = [byte << np.uint32(8 * k) for k in range(4)]
    for n in range(1, STEP):
        table[n] = one[table[n - 1] & 0xFF] ^ (table[n - 1] >> np.uint32(8))
    return table.reshape(-1)


def _append(crc: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The checksums ``crc`` after ``n`` more zero bytes each."""
    table, crc = _appended(), crc.copy()
    far = np.flatnonzero(n >= STEP)
    if len(far):
        n = n.copy()
    while len(far):
        crc[far] = _append(crc[far], np.full(len(far), STEP - 1))
        n[far] -= STEP - 1
        far = far[n[far] >= STEP]
    row = n * 1024
    out = table[row + (crc & 0xFF)]
    for k in (1, 2, 3):
        out ^= table[row + (256 * k) + ((crc >> np.uint32(8 * k)) & 0xFF)]
    return out


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of words, each text's number of them, and of its words.

    The checksum of a run follows from those of its words, so only distinct
    words are read byte by byte.
    """
    raw, inside, begin, end, first = text_hash.word_edges(texts, text_hash.PUNCTUATION)
    n_words = np.diff(first)
    if not len(begin):
        return np.zeros(0, np.int64), n_words, n_words
    lower = _LOWER[raw[inside]]  # words lie end to end once all else is left out
    offsets = np.append(0, np.cumsum(end - begin))
    words = pa.Array.from_buffers(
        pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(lower.tobytes())]
    ).dictionary_encode()
    distinct, which = words.dictionary.to_pylist(), words.indices.to_numpy()
    alone = np.array([zlib.crc32(w) for w in distinct], np.uint32)[which]
    behind = np.array([zlib.crc32(b" " + w) for w in distinct], np.uint32)[which]
    length = end - begin + 1
    # places of a word's runs: first the word alone, then the runs that end with it
    number = np.arange(len(begin)) - np.repeat(first[:-1], n_words)
    sizes = np.minimum(number + 1, RUN)
    at = np.cumsum(sizes) - sizes
    found, runs = np.empty(int(sizes.sum()), np.uint32), alone
    found[at] = alone
    for k in range(1, RUN):
        runs = _append(runs[:-1], length[k:]) ^ behind[k:]
        inside = number[k:] >= k
        found[at[k:][inside] + k] = runs[inside]
    n_features = np.diff(np.append(at, len(found))[first])
    return (found % np.uint32(BUCKETS)).astype(np.int64), n_features, n_words


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs of words fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for a, b in text_hash.slices(batch.column(0), SLICE_BYTES):
                total += np.bincount(buckets(batch.column(0).slice(a, b - a))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    # one row per bucket reaches the driver, however large the corpus
    for bucket, n in texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of the smoothed shares of each bucket, rounded down."""
    size, wanted = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [math.floor(1000 * math.log((t + 1) * size / ((s + 1) * wanted))) for s, t in zip(documents.tolist(), target.tolist())],
        np.int64,
    )


def weigh(docs: DataFrame, gain: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's runs of words."""
    kind = StructType([StructField(n, LongType()) for n in ("n_words", "n_features", "weight")])

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        rows = [np.zeros((3, 0), np.int64)]
        for a, b in text_hash.slices(texts, SLICE_BYTES):
            found, n_features, n_words = buckets(texts.slice(a, b - a))
            running = np.append(0, np.cumsum(gain[found]))
            ends = np.cumsum(n_features)
            rows.append(np.stack([n_words, n_features, running[ends] - running[ends - n_features]]))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(rows, axis=1)], names=kind.names)

    return docs.withColumn("_found", run(text)).select("*", "_found.*").drop("_found")


def _key(score: str, key: str) -> Column:
    """Ascending order of this is the order of the draw; a missing id comes last."""
    parts = -F.col(score), F.col(key).isNull(), F.coalesce(key, F.lit(0))
    return F.struct(*[p.alias(n) for p, n in zip(parts, KEY)])


def key_at(rows: DataFrame, place: int, seed: int = SEED) -> Column:
    """The ``key`` that stands at ``place`` (from 1) in ascending order, by random pivots and exact counts.

    ``rows`` has a unique ``_row``.  Every turn sends PIVOTS keys and their
    counts to the driver, and what is left shrinks about PIVOTS times.  Equal
    keys count each, so a key that very many rows share is found as well.
    """
    left, turn = rows, 0
    while True:
        turn += 1
        draws = left.orderBy(F.xxhash64("_row", F.lit(seed + turn)), "_row").limit(PIVOTS).select("key.*").collect()
        pivots = [F.struct(*[F.lit(v).alias(n) for n, v in zip(KEY, d)]).cast(rows.schema["key"].dataType) for d in sorted(set(draws))]
        counts = left.agg(*[F.count_if(F.col("key") < p) for p in pivots], *[F.count_if(F.col("key") <= p) for p in pivots]).first()
        low, passed = None, 0
        for pivot, below, upto in zip(pivots, counts[: len(pivots)], counts[len(pivots) :]):
            if below < place <= upto:
                return pivot
            if place <= below:
                left = left.filter(F.col("key") < pivot)
                break
            low, passed = pivot, upto
        if low is not None:
            left, place = left.filter(F.col("key") > low), place - passed


def rank(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3, ... in ascending order of a column, without one task for all.

    Rows are dealt by ranges, numbered inside their task, and start where the
    ranges before end.
    """
    dealt = rows.repartitionByRange(F.col(order)).sortWithinPartitions(order)
    dealt = storage.store(dealt.withColumn("_at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_at", 33)
    sizes = dealt.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    found = dealt.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return found.withColumn("rank", F.col("_start") + inside + 1).drop("_part", "_start", "_at")


def draw(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """One row per document: its ``key``, features, weight, score, and its rank if it is drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn.
    A missing text has no words; equal scores go by the smaller id, and
    documents without an id come after all that have one.  Of repeated rows
    each is drawn for itself.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    rows = weigh(docs.select(F.col(key).cast("long").alias("id"), "text"), gain).drop("text")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    rows = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))).cast("long"))
    rows = storage.store(rows.withColumns({"key": _key("score", "id"), "_row": F.monotonically_increasing_id()}), "weights")
    able = rows.filter(F.col("n_words") >= min_words)
    wanted = percent * able.count() // 100
    ranks = rows.limit(0).select("_row", F.lit(0).cast("long").alias("rank"))
    if wanted:
        last = key_at(able, wanted, seed)
        # rows equal to the last one may be more than are wanted; the rank settles it
        ranks = rank(able.filter(F.col("key") <= last).select("key", "_row"), "key").filter(F.col("rank") <= wanted)
    return rows.join(ranks.select("_row", "rank"), "_row", "left").select(
        F.col("id").alias(key), "n_features", "weight", "score", "rank"
    )


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document, drawn to look like the benchmark."""
    return draw(storage.read(spark, folder, "documents"), storage.read(spark, folder, "benchmark"))
