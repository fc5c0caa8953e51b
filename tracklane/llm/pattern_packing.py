"""Pack documents into sequences by patterns of lengths.

Only the histogram of piece lengths decides how to pack, and it has as many
entries as a sequence has tokens.  Patterns of two or three lengths that fill
a sequence are enumerated, non-negative least squares finds how often to use
each so that together they use up the histogram, and the rounded counts are
taken.  What is left is packed best fit first, again pattern by pattern.  The
pieces are then dealt to the planned places by their number among the pieces
of their length, in parallel.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tracklane.llm import numbering, storage, tokens

CAPACITY = 1024
FIT_ROUNDS = 300

PIECES = ArrayType(
    StructType(
        [
            StructField("piece", IntegerType()),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("ids_crc32", LongType()),
        ]
    )
)
PLACE = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])


def cuts(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document begin: all are full but the first."""
    head = length % capacity
    return ([0] if head else []) + list(range(head, length, capacity))


def piece_rows(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """``docs`` with ``pieces`` of each text's ids and its closing id."""

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        encoder, rows, end = tokens.encoder(vocabulary), [], np.array([tokens.END_OF_TEXT], "<u4").tobytes()
        for at in range(0, len(texts), 512):
            for ids in encoder.encode(texts.slice(at, 512).to_pylist()):
                ids += end
                starts = cuts(len(ids) // 4, capacity)
                stops = [*starts[1:], len(ids) // 4]
                rows.append(
                    [
                        {"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])}
                        for k, (a, b) in enumerate(zip(starts, stops))
                    ]
                )
        kind = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        return pa.array(rows, pa.list_(pa.struct(kind)))

    return docs.withColumn("pieces", cut("text"))


def candidate_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of up to three lengths, as rows, that fill a sequence exactly (0: no third piece)."""
    capacity, rows = len(counts) - 1, []
    lengths = np.flatnonzero(counts[:capacity])
    common = lengths[np.argsort(-counts[lengths], kind="stable")]
    for a in lengths:
        if 2 * a >= capacity and counts[capacity - a]:
            rows.append((a, capacity - a, 0))
        third = capacity - a - common
        fits = (third > 0) & (third <= common) & (common <= a)
        fits[fits] = counts[third[fits]] > 0
        rows.extend((a, b, capacity - a - b) for b in common[fits][:24])
    return np.array(rows, np.int64).reshape(-1, 3)


def fit_counts(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares by projected gradient steps with momentum."""
    target = counts.astype(float).copy()
    target[0] = 0
    x = np.zeros(len(patterns))
    total = lambda v: np.bincount(patterns.ravel(), np.repeat(v, 3), len(counts)) * (np.arange(len(counts)) > 0)
    probe = np.ones(len(patterns))
    for _ in range(20):  # largest eigenvalue, for the step size
        probe = total(probe)[patterns].sum(axis=1)
        size = np.linalg.norm(probe)
        probe /= size
    ahead, momentum = x, 1.0
    for _ in range(FIT_ROUNDS):
        step = np.maximum(0, ahead - (total(ahead) - target)[patterns].sum(axis=1) / size)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, x, momentum = step + (momentum - 1) / after * (step - x), step, after
    return x


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and how often each is used, for ``counts[length]`` pieces; every piece gets a place."""
    left, out, capacity = counts.astype(np.int64).copy(), [], len(counts) - 1
    left[0] = 0

    def use(pattern: tuple[int, ...], most: int | None = None) -> None:
        lengths, times = np.unique(pattern, return_counts=True)
        n = int((left[lengths] // times).min())
        n = n if most is None else min(n, most)
        if n:
            left[lengths] -= n * times
            out.append((pattern, n))

    use((capacity,))
    patterns = candidate_patterns(left)
    if len(patterns):
        wanted = fit_counts(patterns, left)
        for k in np.argsort(-wanted, kind="stable"):
            if wanted[k] < 0.5:
                break
            use(tuple(int(x) for x in patterns[k] if x), int(round(wanted[k])))
    while left.any():
        pattern, room, free = [], capacity, left.copy()
        while room and free[: room + 1].any():
            best = int(np.flatnonzero(free[: room + 1])[-1])
            pattern.append(best)
            free[best] -= 1
            room -= best
        use(tuple(pattern))
    return out


def places(planned: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """For each range of pieces of one length: length, first number, first sequence, offset in it."""
    used, rows, sequence = {}, [], 0
    for pattern, times in planned:
        offset = 0
        for length in pattern:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, vocabulary: str, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: where it begins, how long it is, and its place in a sequence.

    A document is its token ids and a closing id, so an empty or missing text
    is one token long.  Only documents longer than a sequence are cut.
    Repeated rows and rows without a key are packed like any other.
    """
    # every document has a piece; a plain explode would filter on the pieces first and encode each text twice
    rows = piece_rows(docs.select(key, "text"), vocabulary, capacity).select(key, F.explode_outer("pieces").alias("p"))
    rows = storage.store(rows.select(key, "p.*", F.monotonically_increasing_id().alias("_row")), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in rows.groupBy("length").count().collect():
        counts[length] = n
    table = places(plan(counts))

    @F.arrow_udf(PLACE)
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        at = np.searchsorted(table[:, 0] * 2**44 + table[:, 1], length.to_numpy() * 2**44 + number.to_numpy(), side="right") - 1
        sequence = table[at, 2] + number.to_numpy() - table[at, 1]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(table[at, 3])], names=["sequence_id", "offset"])

    numbered = numbering.number(rows, "length", "_number").withColumn("_place", place("length", "_number"))
    return numbered.select(key, "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens."""
    return pack(storage.read(spark, folder, "documents"), tokens.vocabulary_path())
