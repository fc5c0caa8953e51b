"""Main text of web pages, without what their site repeats around it.

Pages are laid end to end as numbered words, and a suffix array names the runs
of RUN_WORDS words.  All runs are dealt by hash, so each is counted over the
whole site, however large.  The article is
the stretch from the first to the last block that is the page's own: what the
site repeats before and behind it goes, while a repeated passage inside it is a
quotation and stays.  The page's own structure is the second opinion: menus,
forms, adverts and the like go even if they are unique, and a marked article
bounds the stretch.

Only the runs and the answers to them are moved before the pages meet
their answers; pages are parsed again for that instead of being stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane.llm import corpus_counts, html_blocks, storage, text_hash

RUN_WORDS = 8
MIN_PAGES = 3
REPEATED = 0.6
SLICE_PAGES = 256


class Runs(NamedTuple):
    """The runs of a slice of pages: each page's distinct ones in a row, and where they stand."""

    names: np.ndarray  # hash of host and words
    page: np.ndarray
    starts: np.ndarray  # first word of every run, repeats included
    which: np.ndarray  # its place in ``names``
    first: np.ndarray  # first word of every block


def site_runs(streams: list[list[str]], hosts: np.ndarray, run: int = RUN_WORDS) -> Runs:
    """Order all suffixes by their first ``run`` words; a suffix does not run past its page."""
    hashes, _, _, first = text_hash.words([block for page in streams for block in page] or [""])
    edges = first[np.cumsum([0, *map(len, streams)])]
    page = np.repeat(np.arange(len(streams)), np.diff(edges))
    rank = np.unique(hashes, return_inverse=True)[1].astype(np.int64) + 1
    n, length = len(rank), 1
    stop = edges[page + 1]
    while length < run:
        ahead = np.arange(n) + length
        following = np.where(ahead < stop, rank[np.minimum(ahead, n - 1)], 0)
        rank = np.unique(rank * (n + 2) + following, return_inverse=True)[1].astype(np.int64) + 1
        length *= 2
    starts = np.flatnonzero(np.arange(n) + length <= stop)
    _, one, which = np.unique(page[starts] * (n + 2) + rank[starts], return_index=True, return_inverse=True)
    one = starts[one]
    names = hosts.astype(np.int64).view(np.uint64)[page[one]]
    for k in range(length):
        names = names * text_hash.BASE + hashes[one + k]
    return Runs(text_hash.mix(names), page[one], starts, which, first)


def repeated_shares(runs: Runs, repeated: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """For every block, the share of its runs that the site repeats; of a block
    shorter than a run, the share of its words that repeated runs cover."""
    first, n = runs.first, int(runs.first[-1])
    hit = repeated[runs.which]
    block = np.searchsorted(first, runs.starts, side="right") - 1
    whole = runs.starts + run <= first[np.minimum(block + 1, len(first) - 1)]
    total = np.bincount(block[whole], minlength=len(first) - 1)
    hits = np.bincount(block[whole & hit], minlength=len(first) - 1)
    starts = runs.starts[hit]
    change = np.bincount(starts, minlength=n + run + 1) - np.bincount(starts + run, minlength=n + run + 1)
    covered = np.append(0, np.cumsum(np.cumsum(change)[:n] > 0))
    words = (covered[first[1:]] - covered[first[:-1]]) / np.maximum(np.diff(first), 1)
    return np.where(total > 0, hits / np.maximum(total, 1), words)


def article(marked: list[int], containers: list[int], shares: list[float]) -> list[int]:
    """The blocks of the article: for each block of a page, whether the page marks it as article, its
    container, and the share of it that the site repeats.

    A repeated block at the edge of the article belongs to it if it stands in
    the same container as the nearest own block.  A page without a block of
    its own is a copy and keeps all.
    """
    if any(marked):
        return [k for k, m in enumerate(marked) if m]
    own = [k for k, share in enumerate(shares) if share < REPEATED] or list(range(len(shares)))
    edges = {containers[own[0]], containers[own[-1]]} if own else set()
    return [k for k in range(len(shares)) if own[0] <= k <= own[-1] or containers[k] in edges]


def _squeeze(text: str) -> bytes:
    """Packed text: about a third smaller than what a shuffle makes of it."""
    data = text.encode()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unsqueeze(data: bytes) -> str:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True).decode()


def _pack(steps: np.ndarray) -> bytes:
    """32-bit numbers, most of them small: equal bytes of all numbers stand together and pack well."""
    data = steps.view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's blocks but the marked surroundings, as lines, whether each is in a marked article, and its container."""
    for batch in batches:
        texts, places, containers = [], [], []
        for page in batch.column("html").to_pylist():
            found = [b for b in html_blocks.blocks(page or "") if not b.marked]
            texts.append(_squeeze("\n".join(b.text for b in found)))
            places.append(bytes(b.in_article for b in found))
            containers.append(np.array([b.container for b in found], np.int32).tobytes())
        columns = [batch.column(k) for k in ("page_id", "url", "host", "page")]
        columns += [pa.array(texts, pa.binary()), pa.array(places, pa.binary()), pa.array(containers, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "host", "page", "blocks", "places", "containers"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[str]], Runs]]:
    for batch in batches:
        for at in range(0, len(batch), SLICE_PAGES):
            part = batch.slice(at, SLICE_PAGES)
            streams = [x.split("\n") if x else [] for x in map(_unsqueeze, part.column("blocks").to_pylist())]
            yield part, streams, site_runs(streams, part.column("host").to_numpy())


def _codes(names: np.ndarray, parts: int) -> np.ndarray:
    """What is left of runs' names once they were dealt to ``parts`` with 32 bits each."""
    n = np.uint64(parts)
    return (names // n & np.uint64(0xFFFFFFFF)) * n + names % n


def _deal(parts: int):
    """Deal the runs by hash, each with its page; equal pages count as one.

    A part's runs are sorted and stored by their distances, and pages by their place in the slice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages, _, runs in _slices(batches):
            part, names = runs.names % np.uint64(parts), (runs.names // np.uint64(parts)).astype(np.uint32)
            order = np.lexsort((names, part))
            cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
            names, page = names[order], runs.page[order].astype(np.uint8)
            used = np.flatnonzero(np.diff(cuts))
            steps = [_pack(np.diff(names[cuts[p] : cuts[p + 1]], prepend=np.uint32(0))) for p in used]
            places = [page[cuts[p] : cuts[p + 1]].tobytes() for p in used]
            table = pages.column("page").to_numpy().astype(np.uint32).tobytes()
            columns = [pa.array(used, pa.int32()), pa.array(steps, pa.binary()), pa.array(places, pa.binary()), pa.array([table] * len(used), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "names", "places", "pages"])

    return run


def _find_repeated(parts: int):
    def run(part: pd.DataFrame) -> pd.DataFrame:
        """The runs of one part that stand on MIN_PAGES distinct pages of their host, for each of these pages."""
        names = np.concatenate([np.cumsum(_unpack(x), dtype=np.uint32) for x in part["names"]]).astype(np.uint64)
        pages = np.concatenate([np.frombuffer(x, np.uint32)[np.frombuffer(k, np.uint8)] for x, k in zip(part["pages"], part["places"])])
        pairs = np.unique(names << np.uint64(32) | pages)
        names, pages = pairs >> np.uint64(32), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        _, which, count = np.unique(names, return_inverse=True, return_counts=True)
        hit = count[which] >= MIN_PAGES
        codes = names[hit] * np.uint64(parts) + np.uint64(part["part"].iloc[0])
        found = pd.DataFrame({"page": pages[hit], "code": codes.view(np.int64)}).groupby("page")["code"].apply(lambda x: x.to_numpy().tobytes())
        return found.reset_index().rename(columns={"code": "codes"})

    return run


def _choose(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages, streams, runs in _slices(batches):
            answers = [np.frombuffer(b"".join(x or []), np.uint64) for x in pages.column("answers").to_pylist()]
            # a run that the site repeats is repeated on every page
            repeated = np.isin(_codes(runs.names, parts), np.concatenate(answers))
            shares, kept = iter(repeated_shares(runs, repeated).tolist()), []
            for page, places, containers in zip(streams, pages.column("places").to_pylist(), pages.column("containers").to_pylist()):
                chosen_blocks = article(list(places), np.frombuffer(containers, np.int32).tolist(), [next(shares) for _ in page])
                kept.append("\n".join(page[k] for k in chosen_blocks))
            yield pa.RecordBatch.from_arrays([pages.column("page_id"), pages.column("url"), pa.array(kept, pa.string())], names=["page_id", "url", "text"])

    return run


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page (page_id, url, html); a missing page has an empty text.

    Pages without a host form one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.xxhash64(host).alias("host"), "html")
    # 32 bits name a page: pages that share a name only share answers, which hold for all pages of a host
    rows = rows.withColumn("page", F.xxhash64("host", "html").bitwiseAND(F.lit(0xFFFFFFFF)))
    parsed = rows.mapInArrow(_parse, "page_id long, url string, host long, page long, blocks binary, places binary, containers binary")
    parts = corpus_counts.parts_for(storage.text_bytes(rows, "html"))
    dealt = parsed.mapInArrow(_deal(parts), "part int, names binary, places binary, pages binary")
    found = dealt.groupBy("part").applyInPandas(_find_repeated(parts), "page long, codes binary")
    answers = storage.store(found.groupBy("page").agg(F.collect_list("codes").alias("answers")), "repeated-runs")
    return parsed.join(answers, "page", "left").mapInArrow(_choose(parts), "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract(storage.read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
