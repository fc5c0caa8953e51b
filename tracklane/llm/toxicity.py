"""Toxic spans and document scores from a linear-chain conditional random field.

The corpus is labelled per document only.  A bounded sample of labelled
documents shows which words and word beginnings stand almost only in toxic
documents; these give the tokens of toxic documents their labels.  A two-state
chain (clean, toxic) is trained on them by gradient ascent.  Forward-backward
marginals then tag every token of every document, and their sums give the
document's score.

The chain over a whole batch of texts runs in numpy: the batch is cut into
columns that advance together, and exact 2x2 products carry the state from
one column to the next.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tracklane.llm import storage, text_hash

THRESHOLD = 0.3
HELD_OUT = 2
TOXIC_SAMPLE = 2_500
CLEAN_SAMPLE = 5_000
BEGINNINGS = (4, 5, 6)
SLICE_BYTES = 2_000_000
SPAN_PROBABILITY = 0.5

RESULT = StructType(
    [
        StructField("score", DoubleType()),
        StructField(
            "spans", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
        ),
    ]
)


@dataclass
class Model:
    """Strength of each telling word or beginning, the chain's weights and the document scorer's."""

    keys: np.ndarray
    strengths: np.ndarray
    emission: np.ndarray
    transition: np.ndarray
    document: np.ndarray


def _strengths(hashes: np.ndarray, cuts: list[np.ndarray], keys: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    """The strongest evidence each token carries; 0 for an ordinary word."""
    best = np.zeros(len(hashes))
    if len(keys):
        for h in (hashes, *cuts):
            at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            np.maximum(best, np.where(keys[at] == h, strengths[at], 0), out=best)
    return best


def _inputs(strength: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """What the chain sees of each token: a constant, its own evidence and its neighbours'."""
    before, after = np.roll(strength, 1), np.roll(strength, -1)
    before[first], after[last] = 0, 0
    return np.stack([np.ones_like(strength), strength, strength > 0, before, after])


def _sweep(odds: np.ndarray, resets: np.ndarray, start: float, p: float, q: float, u: float) -> np.ndarray:
    """r[t] = odds[t] * (p + q r[t-1]) / (1 + u r[t-1]), or odds[t] * start where a text begins."""
    n = len(odds)
    steps = max(1, int(np.sqrt(n / 8)))
    width = -(-n // steps)
    fill = lambda x, v: np.append(x, np.full(steps * width - n, v)).reshape(width, steps).T.copy()
    e, go = fill(odds, 1.0), 1.0 - fill(resets, True)
    add, keep, down = p * go + start * (1 - go), q * go, u * go
    a, b, c, d = np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)
    for t in range(steps):
        a, b, c, d = (
            e[t] * (keep[t] * a + add[t] * c),
            e[t] * (keep[t] * b + add[t] * d),
            down[t] * a + c,
            down[t] * b + d,
        )
        scale = 1 / (a + b + c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
    state, states = 0.0, np.empty(width)
    for w in range(width):
        states[w] = state
        state = (a[w] * state + b[w]) / (c[w] * state + d[w])
    out, r = np.empty((steps, width)), states
    for t in range(steps):
        r = e[t] * (add[t] + keep[t] * r) / (1 + down[t] * r)
        out[t] = r
    return out.T.reshape(-1)[:n]


def _chain(inputs: np.ndarray, first: np.ndarray, last: np.ndarray, emission: np.ndarray, transition: np.ndarray):
    """Forward and backward odds (toxic to clean) and each token's own odds."""
    own = np.exp(np.clip(emission @ inputs, -30, 30))
    start, enter, leave, stay = np.exp(transition)
    begins, ends = np.zeros(len(own), bool), np.zeros(len(own), bool)
    begins[first], ends[last] = True, True
    forward = _sweep(own, begins, start, enter, stay, leave)
    backward = _sweep(own[::-1], ends[::-1], 1.0, leave, stay, enter)[::-1]
    return forward, backward, own


def _marginals(forward: np.ndarray, backward: np.ndarray, own: np.ndarray) -> np.ndarray:
    odds = forward * backward / own
    return odds / (1 + odds)


def _pair_sums(labels: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often a span begins, ends and goes on inside a text."""
    one, two = labels[at - 1], labels[at]
    return np.array([((1 - one) * two).sum(), (one * (1 - two)).sum(), (one * two).sum()])


def _expected(inputs: np.ndarray, first: np.ndarray, last: np.ndarray, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sums that the weights predict for one slice of texts."""
    forward, backward, own = _chain(inputs, first, last, weights[:5], weights[5:])
    p = _marginals(forward, backward, own)
    a, g = forward[at - 1], backward[at]
    enter, leave, stay = np.exp(weights[6:])
    total = 1 + enter * g + leave * a + stay * a * g
    return np.concatenate([inputs @ p, [p[first].sum(), (enter * g / total).sum(), (leave * a / total).sum(), (stay * a * g / total).sum()]])


def _fit_chain(slices: list[tuple], rounds: int = 40):
    """Gradient ascent on the likelihood of the token labels, added up slice by slice.

    A slice is the strength and label of its tokens and each text's first and last one.
    """
    weights = np.array([-4.0, 1.0, 0.0, 0.0, 0.0, -1.0, -1.0, -1.0, 0.0])
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    observed, marked, follows = np.zeros_like(weights), 0.0, []
    for strength, labels, first, last in slices:
        after = np.ones(len(labels), bool)
        after[first] = False
        follows.append(np.flatnonzero(after))
        sums = _inputs(strength, first, last) @ labels, [labels[first].sum()], _pair_sums(labels, follows[-1])
        observed += np.concatenate(sums)
        marked += labels.sum()
    for step in range(1, rounds + 1):
        expected = np.zeros_like(weights)
        for (strength, _, first, last), at in zip(slices, follows):
            expected += _expected(_inputs(strength, first, last), first, last, at, weights)
        gradient = (observed - expected) / max(1.0, marked) - 0.01 * weights
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights = weights + 0.2 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:5], weights[5:]


def _telling(docs_of: list[tuple[np.ndarray, bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Features that stand in toxic documents far more often than in clean ones, with their log ratio."""
    found = {}
    for toxic in (True, False):
        seen = [d for d, t in docs_of if t == toxic]
        found[toxic] = (*np.unique(np.concatenate(seen) if seen else np.zeros(0, np.uint64), return_counts=True), len(seen))
    keys, hits, n_toxic = found[True]
    others, counts, n_clean = found[False]
    at = np.minimum(np.searchsorted(others, keys), max(0, len(others) - 1))
    misses = np.where(others[at] == keys, counts[at], 0) if len(others) else np.zeros(len(keys))
    ratio = np.log((hits + 0.1) / (n_toxic + 1)) - np.log((misses + 0.5) / (n_clean + 1))
    good = (hits >= max(3, 0.004 * n_toxic)) & (ratio > 2.0)
    return keys[good], ratio[good]


def _document_inputs(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.append(0.0, np.cumsum(p))
    total, n = sums[first[1:]] - sums[first[:-1]], np.diff(first)
    return np.stack([np.ones(len(n)), np.log1p(total), np.log1p(100 * total / np.maximum(n, 1)), np.minimum(total, 1.0)])


def _fit_document(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps; the weights restore the labels' true share."""
    w = np.zeros(len(x))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        hessian = (x * (weight * p * (1 - p))) @ x.T + np.eye(len(x))
        w = w + np.linalg.solve(hessian, x @ (weight * (y - p)) - w)
    return w


def is_held_out(key: str = "doc_id"):
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == HELD_OUT


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on at most TOXIC_SAMPLE + CLEAN_SAMPLE labelled documents outside the held-out part.

    The sample follows a hash of the document id, so it is the same on every
    run; its size bounds both the broadcast and the one task that trains.
    Without toxic labels every document scores near zero.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").filter(~is_held_out()).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    pick = lambda t, n: known.filter(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = pick(1, TOXIC_SAMPLE).union(pick(0, CLEAN_SAMPLE)).dropDuplicates(["doc_id"])
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    return storage.in_one_task(sample, lambda rows: _train(rows, counts))


def _train(rows: pa.Table | None, counts: dict[int, int]) -> Model:
    """The model of a sample (text, toxic) whose labels have the given counts in the corpus."""
    if rows is None:
        return Model(np.zeros(0, np.uint64), np.zeros(0), np.array([-4.0, 0, 0, 0, 0]), np.zeros(4), np.array([-4.0, 0, 0, 0]))
    toxic = rows.column("toxic").to_numpy().astype(bool)
    texts = rows.column("text")

    parts, features = [], []
    for a, b in text_hash.slices(texts, SLICE_BYTES):
        hashes, _, _, first, cuts = text_hash.words(texts.slice(a, b - a), text_hash.PUNCTUATION, BEGINNINGS)
        parts.append((hashes, cuts, first, toxic[a:b]))
        for k, (x, y) in enumerate(zip(first[:-1], first[1:])):
            features.append((np.unique(np.concatenate([h[x:y] for h in (hashes, *cuts)])), toxic[a + k]))
    keys, strengths = _telling(features)

    del features
    slices = []
    for hashes, cuts, first, label in parts:
        s = _strengths(hashes, cuts, keys, strengths)
        starts = first[:-1][np.diff(first) > 0]
        if len(s):
            marks = (s > 0) & np.repeat(label, np.diff(first))
            slices.append((s, marks.astype(float), starts, np.append(starts[1:], len(s)) - 1))
    if not slices:
        return Model(keys, strengths, np.array([-4.0, 0, 0, 0, 0]), np.zeros(4), np.array([-4.0, 0, 0, 0]))
    emission, transition = _fit_chain(slices)
    model = Model(keys, strengths, emission, transition, np.zeros(4))
    x = np.concatenate([_document_inputs(_tag(model, h, c, f), f) for h, c, f, _ in parts], axis=1)
    share = {t: counts.get(int(t), 0) / max(1, (toxic == t).sum()) for t in (True, False)}
    weight = np.where(toxic, share[True], share[False])
    model.document = _fit_document(x, toxic.astype(float), weight / max(weight.mean(), 1e-9))
    return model


def _tag(model: Model, hashes: np.ndarray, cuts: list[np.ndarray], first: np.ndarray) -> np.ndarray:
    """Probability of every token to be part of a toxic span."""
    if not len(hashes):
        return np.zeros(0)
    strength = _strengths(hashes, cuts, model.keys, model.strengths)
    starts = first[:-1][np.diff(first) > 0]
    ends = np.append(starts[1:], len(hashes)) - 1
    return _marginals(*_chain(_inputs(strength, starts, ends), starts, ends, model.emission, model.transition))


def score_texts(model: Model, texts: pa.Array) -> pa.Array:
    """Score and toxic spans (byte offsets) of each text; a missing text counts as empty."""
    scores, spans = [], []
    for a, b in text_hash.slices(texts, SLICE_BYTES):
        part = texts.slice(a, b - a)
        hashes, begin, end, first, cuts = text_hash.words(part, text_hash.PUNCTUATION, BEGINNINGS)
        p = _tag(model, hashes, cuts, first)
        scores.append(1 / (1 + np.exp(-np.clip(model.document @ _document_inputs(p, first), -30, 30))))
        found = [[] for _ in range(b - a)]
        _, starts = text_hash.text_buffer(part)
        hits = np.flatnonzero(p >= SPAN_PROBABILITY)
        for t, doc in zip(hits, np.searchsorted(first, hits, side="right") - 1):
            x, y = int(begin[t] - starts[doc]), int(end[t] - starts[doc])
            if found[doc] and t and hits_follow(t, p, first, doc):
                found[doc][-1]["end"] = y
            else:
                found[doc].append({"start": x, "end": y})
        spans.extend(found)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    score = np.concatenate(scores) if scores else np.zeros(0)
    return pa.StructArray.from_arrays([pa.array(score, pa.float64()), pa.array(spans, kind)], names=["score", "spans"])


def hits_follow(t: int, p: np.ndarray, first: np.ndarray, doc: int) -> bool:
    """Whether the token before is in the same text and the same span."""
    return t > first[doc] and p[t - 1] >= SPAN_PROBABILITY


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``spans``, the toxic byte ranges of the text.

    Columns of ``docs`` with these names are replaced.
    """

    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        return score_texts(model, texts)

    return docs.withColumn("_judged", judge("text")).withColumns(
        {"score": F.col("_judged.score"), "spans": F.col("_judged.spans")}
    ).drop("_judged")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, verdict and toxic spans of every document."""
    docs = storage.read(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, storage.read(spark, folder, "labels"))
    return score(docs, model).select(
        "doc_id",
        F.coalesce(is_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with their own columns."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    return score(rows, fit(docs, labels)).filter(F.col("score") < THRESHOLD).select("_row.*")
