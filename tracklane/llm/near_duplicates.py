"""Near-duplicate documents by an exact Jaccard join of word shingles.

The global order of shingles is cut into fragments by hash.  A first pass over
the fragments finds which shingles more than one document has, and the sums
per document show which documents can have a partner at all: three quarters of
their shingles must be shared.  Only those go on, one per distinct set.

Pairs are then judged by vertical partitioning: overlaps are counted fragment
by fragment and summed per pair.  First every set is compared with the most
ordinary set (fewest shingles of its own) around each of its sketch keys, which
joins most of a large group of copies at once.  Then the join is completed
inside families of sets that share rare shingles, block against block, and only
links that connect two components are written.  Every pair at or over the limit
ends up in one component.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from tracklane.llm import corpus_counts, graph, numbering, storage, text_hash

SHINGLE = 5
PERCENT = 75
FRAGMENTS = 4
SKETCH_KEYS = 8
BLOCK_SETS = 128
FRAGMENT_ITEMS = 8192

_FACTS = np.dtype([("id", np.int64), ("known", np.bool_), ("n", np.int32), ("high", np.uint64), ("low", np.uint64)])


def _sets(batch) -> tuple:
    sets = text_hash.shingles(batch.column("text"), SHINGLE)
    counts = np.array([len(s) for s in sets], np.int64)
    items = np.concatenate(sets)
    facts = np.zeros(len(sets), _FACTS)
    ids = batch.column("id")
    facts["known"] = ids.is_valid().to_numpy(zero_copy_only=False)
    facts["id"] = ids.fill_null(0).to_numpy(zero_copy_only=False)
    facts["n"] = counts
    # the sum of a set's hashes does not depend on their order: equal sets get equal names
    starts = np.append(0, np.cumsum(counts))
    for name, salt in (("high", 0x5851F42D4C957F2D), ("low", 0x14057B7EF767814F)):
        sums = np.append(np.zeros(1, np.uint64), np.cumsum(text_hash.mix(items ^ np.uint64(salt)), dtype=np.uint64))
        facts[name] = sums[starts[1:]] - sums[starts[:-1]]
    return items, None, counts, facts


def _shared_items(part: pd.DataFrame) -> pd.DataFrame:
    """Per batch, the shingles of this fragment that more than one document has."""
    items = np.concatenate([np.frombuffer(x, np.uint32) for x in part["items"]])
    found = corpus_counts.frequencies(items)
    rows, at = [], 0
    for batch, facts, lengths, own in zip(part["batch"], part["facts"], part["lengths"], part["items"]):
        n = len(own) // 4
        df = found[at : at + n]
        shared, counts = df > 1, np.frombuffer(lengths, np.uint32)
        at += n
        doc = np.repeat(np.arange(len(counts)), counts)[shared]
        spread = np.minimum(255, 16 * np.log2(df[shared])).astype(np.uint8)
        rows.append(
            (part["part"].iloc[0], batch, facts, np.bincount(doc, minlength=len(counts)).astype(np.uint32).tobytes(),
             np.frombuffer(own, np.uint32)[shared].tobytes(), spread.tobytes())
        )
    return pd.DataFrame(rows, columns=["part", "batch", "facts", "lengths", "items", "weights"])


def _documents(parts: int):
    def run(answers: pd.DataFrame) -> pd.DataFrame:
        """One row per document of a batch, with the shared shingles, rarest first, of those that can have a partner."""
        facts = np.frombuffer(next(x for x in answers["facts"] if x is not None), _FACTS)
        docs, items, spread = [], [], []
        for part, lengths, own, weights in zip(answers["part"], answers["lengths"], answers["items"], answers["weights"]):
            docs.append(np.repeat(np.arange(len(facts)), np.frombuffer(lengths, np.uint32)))
            items.append(np.frombuffer(own, np.uint32).astype(np.uint64) * np.uint64(parts) + np.uint64(part))
            spread.append(np.frombuffer(weights, np.uint8))
        docs, items, spread = np.concatenate(docs), np.concatenate(items), np.concatenate(spread)
        order = np.lexsort((items, spread, docs))
        items = items[order]
        cuts = np.searchsorted(docs[order], np.arange(len(facts) + 1))
        shared = np.diff(cuts)
        suspect = (100 * shared >= PERCENT * facts["n"].astype(np.int64)) & (facts["n"] > 0) & facts["known"]
        return pd.DataFrame(
            {
                "id": pd.array(np.where(facts["known"], facts["id"], 0), "Int64").copy(),
                "known": facts["known"],
                "n": facts["n"],
                "own": facts["n"] - shared,
                "node": [h.tobytes() + l.tobytes() for h, l in zip(facts["high"], facts["low"])],
                "items": [items[a:b].tobytes() if s else None for a, b, s in zip(cuts[:-1], cuts[1:], suspect)],
            }
        )

    return run


def document_sets(docs: DataFrame) -> DataFrame:
    """``id, known, n, own, node, items`` of every document of ``docs`` (id, text), stored."""
    parts = corpus_counts.parts_for(storage.text_bytes(docs))
    dealt = corpus_counts.deal(docs, _sets, parts, np.uint32)
    shared = dealt.groupBy("part").applyInPandas(_shared_items, corpus_counts.DEALT)
    rows = shared.groupBy("batch").applyInPandas(
        _documents(parts), "id long, known boolean, n int, own int, node binary, items binary"
    )
    return storage.store(rows, "document-sets")


@F.pandas_udf(ArrayType(BinaryType()))
def _fragments(items: pd.Series) -> pd.Series:
    """Cut a set into the fragments of the global order."""

    def cut(x: bytes) -> list[bytes]:
        values = np.frombuffer(x, np.uint64)
        place = text_hash.mix(values) >> np.uint64(64 - FRAGMENTS.bit_length() + 1)
        return [np.sort(values[place == f]).tobytes() for f in range(FRAGMENTS)]

    return items.map(cut)


@F.pandas_udf(LongType())
def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """How many shingles two fragments share."""
    return pd.Series(
        [
            len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            for a, b in zip(left, right)
        ],
        dtype="int64",
    )


@F.pandas_udf(ArrayType(LongType()))
def _sketch(items: pd.Series) -> pd.Series:
    """One key per sketch fragment: the least hash among the set's shingles there."""

    def keys(x: bytes) -> list[int]:
        h = text_hash.mix(np.frombuffer(x, np.uint64) ^ np.uint64(0xA0761D6478BD642F))
        group = h % np.uint64(SKETCH_KEYS)
        return [int(h[group == g].min().view(np.int64)) for g in range(SKETCH_KEYS) if (group == g).any()]

    return items.map(keys)


@F.pandas_udf(ArrayType(LongType()))
def _prefix(items: pd.Series, n: pd.Series, own: pd.Series) -> pd.Series:
    """The rarest shared shingles; a partner must have one of them among its own rarest."""
    needed = -(-PERCENT * n // 100)
    return pd.Series([np.frombuffer(x, np.int64)[: max(0, k)] for x, k in zip(items, n - needed + 1 - own)])


def linked(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets reach the limit, by summing the overlaps of their fragments."""
    one, two = (
        fragments.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), "fragment", F.col("part").alias(f"part_{x}"))
        for x in "ab"
    )
    counted = pairs.join(one, "a").join(two, ["b", "fragment"]).withColumn("overlap", _overlap("part_a", "part_b"))
    sums = counted.groupBy("a", "b").agg(
        F.sum("overlap").alias("o"), (F.first("n_a") + F.first("n_b")).alias("both")
    )
    return sums.filter(100 * F.col("o") >= PERCENT * (F.col("both") - F.col("o"))).select("a", "b")


def link_sets(sets: DataFrame) -> DataFrame:
    """``node, root`` of every set that reaches the limit with another, for distinct sets (node, n, own, items)."""
    fragments = storage.store(
        sets.select("node", "n", F.posexplode(_fragments("items")).alias("fragment", "part")), "set-fragments"
    )
    keys = storage.store(sets.select("node", "n", "own", F.explode(_sketch("items")).alias("key")), "set-keys")
    centres = keys.groupBy("key").agg(F.min(F.struct(F.col("own") / F.col("n"), "node")).getField("node").alias("b"))
    near = keys.join(centres, "key").filter("node <> b").select(F.col("node").alias("a"), "b").distinct()
    links = storage.store(linked(near, fragments), "near-links")
    roots = storage.store(graph.components(links), "near-roots")

    rare = (
        sets.select("node", F.explode(_prefix("items", "n", "own")).alias("item"))
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    rare = storage.store(rare, "rare-shingles")
    mixed = rare.groupBy("item").agg(
        F.min("root").alias("x"), F.max("root").alias("y"), F.min("node").alias("b")
    ).filter("x <> y")
    edges = rare.join(mixed.select("item", "b"), "item").select(F.col("node").alias("a"), "b").distinct()
    more = storage.store(link_families(sets, roots, graph.components(edges)), "family-links")
    if not more.isEmpty():
        star = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        roots = storage.store(graph.components(star.union(more)), "near-roots")
    return roots


def _spanning_links(block: pd.DataFrame) -> pd.DataFrame:
    """Links between sets of two blocks, as few as connect all that reach the limit."""
    sets = [np.frombuffer(x, np.uint64) for x in block["items"]]
    items, doc = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = corpus_counts.frequencies(items) > 1
    column, doc = np.unique(items[shared], return_inverse=True)[1], doc[shared]
    order = np.argsort(column, kind="stable")
    column, doc = column[order], doc[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, FRAGMENT_ITEMS):
        a, b = np.searchsorted(column, (start, start + FRAGMENT_ITEMS))
        fragment = np.zeros((len(sets), FRAGMENT_ITEMS), np.float32)
        fragment[doc[a:b], column[a:b] - start] = 1
        overlap += fragment @ fragment.T
    n = block["n"].to_numpy(np.float32)
    near = 100 * overlap >= PERCENT * (n[:, None] + n[None, :] - overlap)
    group, nodes, links = {}, list(block["node"]), []

    def top(x: bytes) -> bytes:
        while group.get(x, x) != x:
            x = group[x]
        return x

    roots = list(block["root"])
    for i, j in zip(*np.nonzero(np.triu(near, 1))):
        a, b = top(roots[i]), top(roots[j])
        if a != b:
            group[b] = a
            links.append((nodes[i], nodes[j]))
    return pd.DataFrame(links, columns=["a", "b"])


def link_families(sets: DataFrame, roots: DataFrame, families: DataFrame) -> DataFrame:
    """Complete the join inside each family of sets that share rare shingles.

    A family is cut into blocks, and every two blocks are compared in one
    task: overlaps are counted by fragments and summed, and only links that
    connect two components leave the task.
    """
    members = families.select("node", F.col("root").alias("family")).join(sets, "node").join(roots, "node", "left")
    members = members.select("family", "node", "n", "items", F.coalesce("root", "node").alias("root"))
    members = storage.store(members.withColumn("_row", F.monotonically_increasing_id()), "family-members")
    members = numbering.number(members, "family", "_number").withColumn("_at", F.floor(F.col("_number") / BLOCK_SETS))
    last = F.floor((F.col("_number_of") - 1) / BLOCK_SETS)
    dealt = members.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    dealt = dealt.select(
        "family", F.least("_at", "_other").alias("i"), F.greatest("_at", "_other").alias("j"), "node", "root", "n", "items"
    )
    return dealt.groupBy("family", "i", "j").applyInPandas(_spanning_links, "a binary, b binary")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``<key>, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more; a text of fewer words is one shingle.  The
    component id is the least key that links reach.  Empty and missing texts
    link with nothing.  Rows without a key stay alone and have no component
    id.  Repeated rows are copies of each other; each gets its row.
    """
    rows = document_sets(docs.select(F.col(key).cast("long").alias("id"), "text"))
    sets = rows.filter("items IS NOT NULL").groupBy("node").agg(
        F.first("n").alias("n"), F.first("own").alias("own"), F.first("items").alias("items")
    )
    roots = link_sets(storage.store(sets, "distinct-sets"))
    named = rows.filter("known AND n > 0").groupBy("node").agg(F.min("id").alias("first_id"))
    named = named.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = storage.store(named, "named-sets")
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = storage.store(named.join(least, "root").select("node", "component_id"), "set-components")
    alone = F.when(F.col("known"), F.col("id"))
    return rows.join(classes, "node", "left").select(
        alone.alias(key),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("known") & (F.col("n") > 0), F.col("component_id")).otherwise(alone).alias("component_id"),
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, the one with the least id.

    Rows that repeat both id and text count once.  Empty texts and rows
    without an id stay.
    """
    groups = storage.store(near_duplicate_groups(docs).filter("n_shingles > 0 AND doc_id IS NOT NULL"), "groups")
    copies = storage.store(groups.filter("component_id <> doc_id").select("doc_id").distinct(), "copies")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = storage.store(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_groups(storage.read(spark, folder, "documents"))
