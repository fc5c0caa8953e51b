"""Pack token ids into rows of a fixed length, ready to be read as a matrix.

Each task packs the documents it reads, a buffer at a time, so no ids are
shuffled.  Pieces go longest first into the row with the least room that still
holds them; a segment tree over the amounts of room finds that row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tracklane import session
from tracklane.llm import storage, tokens
from tracklane.llm.pattern_packing import cuts

ROW_LENGTH = 2048
BUFFER_TOKENS = 4_000_000

SCHEMA = (
    "doc_ids array<long>, pieces array<int>, starts array<long>, cumulative_lengths array<int>, "
    "position_resets array<int>, ids array<int>"
)
_KINDS = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32())


class RoomTree:
    """Rows by the room they have left; finds the least room that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node:
            self.filled[node] += 1
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``needed``, or None."""
        node = needed + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.filled[node] -= 1
            node >>= 1
        return room, self.rows[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pieces of each row, packed best fit in order of decreasing length."""
    tree, rows = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable"):
        length = int(lengths[piece])
        found = tree.take(length)
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(int(piece))
        if room > length:
            tree.add(room - length, row)
    return rows


def _pack_buffer(keys: list, ids: list[np.ndarray], capacity: int) -> Iterator[pa.RecordBatch]:
    pieces = [(d, k, a, min(a + capacity, len(x)) if k or len(x) % capacity == 0 else len(x) % capacity)
              for d, x in enumerate(ids) for k, a in enumerate(cuts(len(x), capacity))]
    rows = best_fit(np.array([b - a for _, _, a, b in pieces], np.int64), capacity)
    for at in range(0, len(rows), 256):
        out = [[] for _ in _KINDS]
        for row in rows[at : at + 256]:
            chosen = [pieces[p] for p in row]
            ends = np.cumsum([b - a for _, _, a, b in chosen])
            values = (
                [keys[d] for d, _, _, _ in chosen],
                [k for _, k, _, _ in chosen],
                [a for _, _, a, _ in chosen],
                [0, *ends.tolist()],
                [0, *ends[:-1].tolist()],
                np.concatenate([*[ids[d][a:b] for d, _, a, b in chosen], np.full(capacity - ends[-1], tokens.END_OF_TEXT, np.int32)]),
            )
            for column, value in zip(out, values):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.list_(k)) for c, k in zip(out, _KINDS)], names=[f.split()[0] for f in SCHEMA.split(", ")]
        )


def pack_rows(docs: DataFrame, vocabulary: str, key: str = "doc_id", capacity: int = ROW_LENGTH) -> DataFrame:
    """Rows of ``capacity`` ids with what is in them; the rest of a row is filled up with closing ids.

    ``doc_ids``, ``pieces`` and ``starts`` name each segment's document, the
    number of the piece and its first token there, so a cut document can be
    put together again.  ``cumulative_lengths`` bounds the segments, and
    positions start anew at ``position_resets``.  An empty or missing text is
    its closing id alone; a missing key stays missing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, ids, size = tokens.encoder(vocabulary), [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                for name, found in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    keys.append(name)
                    ids.append(np.append(np.frombuffer(found, "<u4"), tokens.END_OF_TEXT).astype(np.int32))
                    size += len(ids[-1])
                if size >= BUFFER_TOKENS:
                    yield from _pack_buffer(keys, ids, capacity)
                    keys, ids, size = [], [], 0
        if ids:
            yield from _pack_buffer(keys, ids, capacity)

    return docs.select(docs[key].cast("long"), "text").mapInArrow(run, SCHEMA)


@F.arrow_udf(BinaryType())
def _as_bytes(rows: pa.Array) -> pa.Array:
    widths = rows.value_lengths().to_numpy(zero_copy_only=False)
    places = np.append(0, np.cumsum(widths * 4)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(places), pa.py_buffer(rows.flatten().to_numpy().astype("<u4").tobytes())]
    )


def write_matrix(rows: DataFrame, path: str) -> DataFrame:
    """Store packed rows at ``path`` with their ids as fixed-width binary, and return the stored table.

    Each row's ``ids`` become little-endian unsigned 32-bit numbers, equally
    many in all rows, so the joined bytes of any rows are a matrix that a
    trainer can map into memory (see :func:`matrix_of`).  Segment lengths and
    position resets stay beside them.  An existing ``path`` is an error.
    """
    return session.write_read_back(rows.withColumn("ids", _as_bytes("ids")), path)


def matrix_of(ids: pa.ChunkedArray | pa.Array, capacity: int = ROW_LENGTH) -> np.ndarray:
    """The id matrix of a column that :func:`write_matrix` stored, one row each."""
    return np.frombuffer(b"".join(ids.to_pylist()), "<u4").reshape(-1, capacity)


def packed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids in rows of 2048."""
    return pack_rows(storage.read(spark, folder, "documents"), tokens.vocabulary_path())
