"""Bring equal items of all documents together without shuffling the texts.

The items of a document (shingles, words) are hashes.  They are dealt to parts
by hash, so equal items meet in one part whatever document they come from,
and no single document or source fills a part.  A part looks at its items and
answers every document; the answers of all parts are joined per batch of
documents.  Only packed arrays are shuffled, a few bytes per distinct item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tracklane.llm import text_hash

BYTES_PER_PART = 24_000_000
MIN_PARTS = 48
SLICE_BYTES = 2_000_000

DEALT = "part int, batch long, facts binary, lengths binary, items binary, weights binary"


def parts_for(total_bytes: int) -> int:
    return max(MIN_PARTS, total_bytes // BYTES_PER_PART + 1)


def deal(docs: DataFrame, items_of: Callable, parts: int, item_type: type) -> DataFrame:
    """Pack and deal the items of ``docs``, which has a column ``text``.

    ``items_of(batch)`` returns the items of all documents in a row, a byte
    of weight for each (or None), each document's number of items, and a
    record array of facts, which part 0 carries along.  A 32-bit item keeps
    the hash's low bits above those that chose the part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in text_hash.slices(batch.column("text"), SLICE_BYTES):
                items, weights, counts, facts = items_of(batch.slice(a, b - a))
                part = (items % np.uint64(parts)).astype(np.uint32)
                order = np.argsort(part, kind="stable")
                doc = np.repeat(np.arange(b - a), counts)[order]
                rest = (items[order] // np.uint64(parts)).astype(item_type)
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                weights = None if weights is None else weights[order]
                rows = []
                for p in range(parts):
                    x, y = cuts[p], cuts[p + 1]
                    if p and x == y:
                        continue
                    lengths = np.bincount(doc[x:y], minlength=b - a).astype(np.uint32)
                    rows.append(
                        {
                            "part": p,
                            "batch": (task << 32) | number,
                            "facts": None if p else facts.tobytes(),
                            "lengths": lengths.tobytes(),
                            "items": rest[x:y].tobytes(),
                            "weights": None if weights is None else weights[x:y].tobytes(),
                        }
                    )
                number += 1
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], t) for k, t in zip(rows[0], kinds)], names=list(rows[0])
                )

    return docs.mapInArrow(run, DEALT)


def by_part(items: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings the items of each part together, and where each part begins."""
    part = (items % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def frequencies(items: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """For every item, how often (or with what total weight) it stands in ``items``."""
    order = np.argsort(items)
    ranked = items[order]
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(items) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(heads, len(items)))
    totals = sizes if weights is None or not len(items) else np.add.reduceat(weights[order].astype(np.int64), heads)
    out = np.empty(len(items), np.int64)
    out[order] = np.repeat(totals, sizes)
    return out


def per_document(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive runs of the given lengths."""
    running = np.append(0.0, np.cumsum(values, dtype=np.float64))
    ends = np.cumsum(lengths.astype(np.int64))
    return running[ends] - running[ends - lengths]
