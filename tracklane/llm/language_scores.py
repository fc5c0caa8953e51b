"""Log probability of every text under a language model of the corpus.

A self-attention model reads subword ids.  It starts from a small sample and
then learns from windows of every training document: each task takes steps on
its own part of the corpus, and the weights of all tasks are averaged.  The
counts of id pairs that complete the model are taken over all training
documents as well, and so are the word counts of the plain baseline.  One
document in ten is held out of all of it.  Pairs and words are dealt by hash, so
their tables grow with the corpus.

Texts are read once and stored as packed slices of ids; their words are read
back from the ids.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane.llm import attention_model, corpus_counts, storage, text_hash, tokens

# the first weights come from so many documents; all others then correct them
SAMPLE_DOCUMENTS = 2_000
VOCABULARY_SIZE = 50_257
END_WORD = np.uint64(0x2545F4914F6CDD1D)
# words have this bit, pairs of ids do not, and pairs of an id and a class have GROUP
WORD, GROUP = np.uint64(1 << 63), np.uint64(1 << 32)
# weights of so many tasks are added up at a time
ADDED_AT_ONCE = 64

_FACTS = np.dtype([("id", np.int64), ("known", np.bool_), ("held_out", np.bool_), ("n_ids", np.int64)])


def _squeeze(value) -> bytes:
    data = value.tobytes() if isinstance(value, np.ndarray) else pickle.dumps(value)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unsqueeze(data: bytes, dtype=None):
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return pickle.loads(raw) if dtype is None else np.frombuffer(raw, dtype)


def _pack(vocabulary: str) -> Callable:
    """Slices of documents, each packed into one row: facts, and ids between two closing ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, encoder = TaskContext.get().partitionId(), 0, tokens.encoder(vocabulary)
        end = np.array([tokens.END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            for a, b in text_hash.slices(batch.column("text"), corpus_counts.SLICE_BYTES):
                part = batch.slice(a, b - a)
                ids = [end + x + end for x in encoder.encode(part.column("text").to_pylist())]
                facts = np.zeros(len(part), _FACTS)
                facts["known"] = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
                facts["id"] = part.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
                facts["held_out"] = part.column("held_out").to_numpy(zero_copy_only=False)
                facts["n_ids"] = [len(x) // 4 for x in ids]
                stream = np.frombuffer(b"".join(ids), "<u4").astype(np.uint16)
                packed = _squeeze((facts, stream))
                columns = [pa.array([(task << 32) | number]), pa.array([len(stream)]), pa.array([packed], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["slice", "n_ids", "docs"])
                number += 1

    return run


def _open(data: bytes, training: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a slice in a row, and where each text begins and how long it is; optionally of training texts only."""
    facts, ids = _unsqueeze(data)
    if training:
        ids, facts = ids[np.repeat(~facts["held_out"], facts["n_ids"])], facts[~facts["held_out"]]
    return ids.astype(np.int64), np.cumsum(facts["n_ids"]) - facts["n_ids"], facts["n_ids"]


def _count(slices: DataFrame, keys_of: Callable, size: int) -> DataFrame:
    """How often each key (below ``size``) stands in the training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int32)
        for batch in batches:
            for docs in batch.column(0).to_pylist():
                ids, starts, _ = _open(docs, training=True)
                if len(ids):
                    found, n = np.unique(keys_of(ids, starts), return_counts=True)
                    total[found] += n.astype(np.int32)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found].astype(np.int64))], names=["key", "n"])

    return slices.select("docs").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _table(rows: pa.Table | None, size: int) -> np.ndarray:
    out = np.zeros(size, np.int64)
    if rows is not None:
        out[rows.column("key").to_numpy()] = rows.column("n").to_numpy()
    return out


def _learn(slices: DataFrame, shared: Broadcast) -> dict[str, np.ndarray]:
    """Let every training document correct the weights; each task's result counts by its number of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, n = attention_model.Trainer(shared.value, 0.002), 0
        for batch in batches:
            for docs in batch.column(0).to_pylist():
                ids, starts, lengths = _open(docs, training=True)
                at = attention_model.windows(starts, lengths)
                for k in range(0, len(at), attention_model.BATCH):
                    trainer.learn(ids, at[k : k + attention_model.BATCH])
                n += len(at)
        weighed = pickle.dumps({k: v.astype(np.float64) * n for k, v in trainer.weights.items()})
        row = [pa.array([TaskContext.get().partitionId()]), pa.array([n]), pa.array([weighed], pa.binary())]
        yield pa.RecordBatch.from_arrays(row, names=["task", "n", "weights"])

    def add(rows) -> tuple[int, bytes]:
        total, sums = 0, None
        for n, weights in rows:
            found, total = pickle.loads(weights), total + n
            sums = found if sums is None else {k: sums[k] + v for k, v in found.items()}
        return total, pickle.dumps(sums)

    def add_some(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([add(zip(part["n"], part["weights"]))], columns=["n", "weights"])

    learned = slices.select("docs").mapInArrow(run, "task long, n long, weights binary")
    some = learned.groupBy((F.col("task") / ADDED_AT_ONCE).cast("long")).applyInPandas(add_some, "n long, weights binary")

    def average(rows: pa.Table | None) -> dict[str, np.ndarray]:
        n, sums = add(zip(rows.column("n").to_pylist(), rows.column("weights").to_pylist())) if rows is not None else (0, b"")
        return {k: (v / n).astype(np.float32) for k, v in pickle.loads(sums).items()} if n else shared.value.weights

    return storage.in_one_task(some, average)


def fit(docs: DataFrame, slices: DataFrame, vocabulary: str) -> attention_model.Model:
    """Learn from all training documents: classes of ids, weights, and the counts that complete them."""
    context = docs.sparkSession.sparkContext
    sample = docs.filter("NOT held_out").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).select("text")

    def encode(rows: pa.Table | None) -> np.ndarray:
        end = np.array([tokens.END_OF_TEXT], "<u4").tobytes()
        found = [] if rows is None else tokens.encoder(vocabulary).encode(rows.column("text").to_pylist())
        return np.frombuffer(end + b"".join(x + end for x in found), "<u4").astype(np.int64)

    stream = storage.in_one_task(sample, encode)
    top = np.argsort(-np.bincount(stream, minlength=VOCABULARY_SIZE), kind="stable")[: attention_model.NEIGHBOURS]
    width = 2 * (len(top) + 1)
    contexts = _count(slices, lambda ids, starts: attention_model.context_keys(ids, starts, top, VOCABULARY_SIZE), VOCABULARY_SIZE * width)

    def start(rows: pa.Table | None) -> attention_model.Model:
        counts = _table(rows, VOCABULARY_SIZE * width).reshape(VOCABULARY_SIZE, width)
        return attention_model.warm_up(attention_model.begin(counts, stream), stream)

    model = storage.in_one_task(contexts, start)
    model.weights = _learn(slices, context.broadcast(model))
    size = attention_model.CLASSES * VOCABULARY_SIZE
    counts = _count(slices, lambda ids, starts: attention_model.class_keys(model, ids, starts), size)

    def complete(rows: pa.Table | None) -> attention_model.Model:
        found = _table(rows, size)
        attention_model.set_counts(model, np.flatnonzero(found), found[found > 0])
        return model

    return storage.in_one_task(counts, complete)


def _words(vocabulary: str, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word of a slice, each text's closing word included, and how many each text has."""
    inner = np.ones(len(ids), bool)
    inner[starts] = inner[starts + lengths - 1] = False
    hashes, _, _, first = text_hash.words(tokens.texts_of(vocabulary, ids[inner], lengths - 2))
    return np.insert(hashes, first[1:], END_WORD) | WORD, np.diff(first) + 1


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values below 2**32, ascending, and where each value stands among them.

    Values are sorted together with their places, which is several times faster than sorting places by value.
    """
    ranked = np.sort(values.astype(np.uint64) << np.uint64(32) | np.arange(len(values), dtype=np.uint64))
    value, place = (ranked >> np.uint64(32)).astype(np.int64), (ranked & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.append(True, value[1:] != value[:-1])[: len(value)]
    at = np.empty(len(values), np.int64)
    at[place] = np.cumsum(new) - 1
    return value[new], at


def _items(data: bytes, classes: np.ndarray, vocabulary: str) -> dict:
    """The distinct words and id pairs of a slice, where they stand, and how often training documents have them."""
    facts, ids = _unsqueeze(data)
    ids, lengths = ids.astype(np.int64), facts["n_ids"]
    starts = np.cumsum(lengths) - lengths
    words, n_words = _words(vocabulary, ids, starts, lengths)
    words, word_at = np.unique(words, return_inverse=True)
    one, two = attention_model.pairs(ids, starts)
    pairs, pair_at = _distinct(one << 16 | two)
    # every pair also needs the count of its second id's class after the first id
    groups, group_at = _distinct((pairs >> 16) * attention_model.CLASSES + classes[pairs & 0xFFFF])
    word_n = np.bincount(word_at[np.repeat(~facts["held_out"], n_words)], minlength=len(words))
    pair_n = np.bincount(pair_at[np.repeat(~facts["held_out"], lengths - 1)], minlength=len(pairs))
    return {
        "facts": facts, "ids": ids, "starts": starts, "n_words": n_words, "word_at": word_at, "pairs": pairs, "pair_at": pair_at, "group_at": group_at,
        "items": np.concatenate([words, pairs.astype(np.uint64), groups.astype(np.uint64) | GROUP]),
        "trained": np.concatenate([word_n, pair_n, np.bincount(group_at, pair_n, len(groups))]).astype(np.uint32),
        "cuts": [len(words), len(words) + len(pairs)],
    }


def _by_part(items: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that brings the items of each part together, ascending; the parts in use, and where each begins."""
    part = (text_hash.mix(items) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((items, part))
    used, begins = np.unique(part[order], return_index=True)
    return order, used, np.append(begins, len(items))


def _deal(shared: Broadcast, vocabulary: str, parts: int) -> Callable:
    """Deal each slice's distinct items by hash, with their training counts; only parts in use get a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs in zip(batch.column("slice").to_pylist(), batch.column("docs").to_pylist()):
                found = _items(docs, shared.value.classes, vocabulary)
                order, used, cuts = _by_part(found["items"], parts)
                items, trained = found["items"][order], found["trained"][order]
                # ascending items are stored by their distances, which take few bytes
                steps = [_squeeze(np.diff(items[i:j], prepend=np.uint64(0))) for i, j in zip(cuts, cuts[1:])]
                counts = [_squeeze(trained[i:j]) for i, j in zip(cuts, cuts[1:])]
                columns = [pa.array(used, pa.int64()), pa.array([number] * len(used), pa.int64()), pa.array(steps, pa.binary()), pa.array(counts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "slice", "items", "trained"])

    return run


def _look_up(part: pd.DataFrame) -> pd.DataFrame:
    """The training count of every item of one part, and the part's training words."""
    slices = [np.cumsum(_unsqueeze(x, np.uint64), dtype=np.uint64) for x in part["items"]]
    items, trained = np.concatenate(slices), np.concatenate([_unsqueeze(x, np.uint32) for x in part["trained"]])
    count = corpus_counts.frequencies(items, trained)
    word = items >= WORD
    cuts = np.cumsum([len(x) for x in slices])[:-1]
    return pd.DataFrame(
        {
            "part": part["part"], "slice": part["slice"], "counts": [_squeeze(x) for x in np.split(count, cuts)],
            "distinct": len(np.unique(items[word & (count > 0)])), "total": int(trained[word].sum(dtype=np.int64)),
        }
    )


def _add_up(shared: Broadcast, vocabulary: str, parts: int) -> Callable:
    """Score the ids of a slice and spread the counts over its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, answers in zip(batch.column("docs").to_pylist(), batch.column("answers").to_pylist()):
                found = _items(docs, shared.value.classes, vocabulary)
                order, used, cuts = _by_part(found["items"], parts)
                count, place = np.zeros(len(order), np.int64), dict(zip(used.tolist(), zip(cuts, cuts[1:])))
                for answer in answers:
                    i, j = place[answer["part"]]
                    count[order[i:j]] = _unsqueeze(answer["counts"], np.int64)
                words, together, after = np.split(count, found["cuts"])
                facts, pairs = found["facts"], found["pairs"]
                detail = attention_model.in_class(shared.value, pairs >> 16, pairs & 0xFFFF, together, after[found["group_at"]])
                known = words[found["word_at"]]
                classes = attention_model.score(shared.value, found["ids"], found["starts"], facts["n_ids"])
                columns = {
                    "doc_id": pa.array(facts["id"], mask=~facts["known"]),
                    "held_out": pa.array(facts["held_out"]),
                    "n_tokens": pa.array(found["n_words"]),
                    "n_known": pa.array(corpus_counts.per_document(known > 0, found["n_words"]).astype(np.int64)),
                    "logs": pa.array(corpus_counts.per_document(np.log10(known + 0.1), found["n_words"])),
                    "score": pa.array(classes + corpus_counts.per_document(detail[found["pair_at"]], facts["n_ids"] - 1)),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def score(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: its words, how many of them training documents have, and both log10 probabilities.

    A missing text counts as empty: one closing token.  Rows without an id are
    scored and train like any other.  Repeated rows score alike.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    slices = storage.store(rows.mapInArrow(_pack(vocabulary), "slice long, n_ids long, docs binary"), "slices")
    shared = docs.sparkSession.sparkContext.broadcast(fit(rows, slices, vocabulary))  # its size is fixed by SLOTS, CLASSES and the vocabulary
    # an id stands for about three bytes of text
    parts = corpus_counts.parts_for(3 * (slices.agg(F.sum("n_ids")).first()[0] or 0))
    dealt = slices.select("slice", "docs").mapInArrow(_deal(shared, vocabulary, parts), "part long, slice long, items binary, trained binary")
    counted = dealt.groupBy("part").applyInPandas(_look_up, "part long, slice long, counts binary, distinct long, total long")
    counted = storage.store(counted, "counts")
    sizes = counted.groupBy("part").agg(F.max("distinct").alias("v"), F.max("total").alias("n"))
    found = sizes.agg(F.sum("v").alias("v"), F.sum("n").alias("n")).first()
    distinct, total = found["v"] or 0, found["n"] or 0
    answers = counted.groupBy("slice").agg(F.collect_list(F.struct("part", "counts")).alias("answers"))
    sums = slices.join(answers, "slice").select("docs", "answers").mapInArrow(
        _add_up(shared, vocabulary, parts), "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double"
    )
    base = F.col("logs") - F.col("n_tokens") * float(np.log10(total + 0.1 * (distinct + 1)))
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model and baseline scores of every document."""
    return score(storage.read(spark, folder, "documents"), tokens.vocabulary_path())
