"""Hashes of whole words for large batches of text, computed on raw UTF-8 bytes.

A word's hash is a polynomial over its bytes modulo 2**64, taken from running
sums over the batch, so no Python string is made per word.  A-Z count as a-z.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
WHITE_SPACE = tuple(range(0x09, 0x0E)) + (0x20,)
# ASCII bytes that are neither digits nor letters
PUNCTUATION = tuple(b for b in range(0x80) if not (chr(b).isdigit() or chr(b).isalpha()))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    up, down = np.full(n, BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=4)
def _tables(separators: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    values = np.random.Generator(np.random.PCG64(20250602)).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
    for b in range(ord("A"), ord("Z") + 1):
        values[b] = values[b + 32]
    in_word = np.ones(256, dtype=bool)
    in_word[list(separators)] = False
    return values, in_word


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(texts) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one more entry than texts)."""
    column = pa.array(texts, type=pa.large_string()) if not isinstance(texts, pa.Array | pa.ChunkedArray) else texts
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def word_edges(texts, separators: tuple[int, ...] = WHITE_SPACE) -> tuple:
    """The batch's bytes, which of them are in words, first and end byte of every word, and each text's first word."""
    raw, starts = text_buffer(texts)
    if not len(raw):
        none = np.zeros(0, np.int64)
        return raw, np.zeros(0, bool), none, none, np.zeros(len(starts), np.int64)
    inside = _tables(separators)[1][raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < len(raw)]
    begins[heads] = inside[heads]
    first = np.flatnonzero(begins)
    stops = ~inside
    stops[heads] = True
    stops = np.append(np.flatnonzero(stops), len(raw))
    end = stops[np.searchsorted(stops, first, side="right")]
    return raw, inside, first, end, np.searchsorted(first, starts)


def words(texts, separators: tuple[int, ...] = WHITE_SPACE, beginnings: tuple[int, ...] = ()) -> tuple:
    """Hash, first byte and end byte of every word, and each text's first word.

    ``beginnings`` asks for a fifth result: for each number of bytes, the hash
    of that much of every word's beginning (of the whole word if it is shorter).

    Byte places count from the start of the batch; the last array has one more
    entry than there are texts.
    """
    raw, _, first, end, text_first = word_edges(texts, separators)
    if not len(raw):
        empty = np.zeros(0, np.uint64), first, end, text_first
        return (*empty, [empty[0]] * len(beginnings)) if beginnings else empty
    values = _tables(separators)[0]
    up, down = _powers(1 << max(20, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values[raw] * up[: len(raw)], out=sums[1:])
    hashes = mix((sums[end] - sums[first]) * down[first])
    out = hashes, first, end, text_first
    if beginnings:
        cut = [mix((sums[np.minimum(first + k, end)] - sums[first]) * down[first] + np.uint64(k)) for k in beginnings]
        return (*out, cut)
    return out


def slices(column, limit: int):
    """Cut a batch of texts into runs of about ``limit`` bytes; one long text stays whole."""
    _, starts = text_buffer(column)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, side="right")) - 1)
        yield at, min(stop, len(column))
        at = stop


def shingles(texts, width: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct word shingles; fewer words make one shingle, none make none."""
    hashes, _, _, first = words(texts)
    n = len(hashes)
    rolled = np.zeros(max(0, n - width + 1), np.uint64)
    if len(rolled):
        for k in range(width):
            rolled = rolled * BASE + hashes[k : n - width + 1 + k]
        rolled = mix(rolled)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            part = np.sort(rolled[a : b - width + 1])
            out.append(part[np.append(True, part[1:] != part[:-1])])
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                short = mix(short * BASE + hashes[k : k + 1])
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
