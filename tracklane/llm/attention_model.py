"""A small causal self-attention language model in numpy.

The model reads subword ids and predicts the class of the next one; the id
within its class comes from counts of all pairs of ids in the training corpus.
The product is a proper probability of every id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH = 16
CLASSES = 48
SPAN = 32
OVERLAP = 8
SLOTS = 1500
PRIOR = 5.0
NEIGHBOURS = 64
BATCH = 192


@dataclass
class Model:
    """Weights, the class and slot of every id, and probabilities of ids in their class, given the class before.

    Frequent ids have a slot of their own, all others share slot 0.
    """

    classes: np.ndarray
    slots: np.ndarray
    weights: dict[str, np.ndarray]
    inside: np.ndarray | None = None


def context_keys(ids: np.ndarray, begins: np.ndarray, top: np.ndarray, vocabulary: int) -> np.ndarray:
    """What to count of each id of a stream of texts: which of the ``top`` ids stand after and before it."""
    place = np.full(vocabulary, len(top))
    place[top] = np.arange(len(top))
    one, two = pairs(ids, begins)
    width = 2 * (len(top) + 1)
    return np.concatenate([one * width + place[two], two * width + len(top) + 1 + place[one]])


def classes_of(contexts: np.ndarray) -> np.ndarray:
    """Group ids that stand beside the same frequent neighbours, by k-means on their counts (one row per id)."""
    counts = contexts.sum(axis=1)
    used = np.flatnonzero(counts)
    out = np.zeros(len(contexts), np.int64)
    if not len(used):
        return out
    seen, weight = np.sqrt(contexts[used] / counts[used, None]).astype(np.float32), counts[used].astype(float)
    centres = seen[np.argsort(-weight, kind="stable")[:CLASSES]]
    for _ in range(12):
        group = np.argmax(seen @ centres.T - 0.5 * (centres**2).sum(axis=1), axis=1)
        for c in range(len(centres)):
            if (group == c).any():
                centres[c] = np.average(seen[group == c], axis=0, weights=weight[group == c])
    out[used] = group
    return out


def _forward(w: dict[str, np.ndarray], slots: np.ndarray, query_from: int = 0):
    x = w["embed"][slots] + w["place"][: slots.shape[1]]
    q = x[:, query_from:] @ w["q"]
    k, v = x @ w["k"], x @ w["v"]
    n = slots.shape[1]
    mask = np.triu(np.full((n, n), -1e9, np.float32), 1)[query_from:]
    a = np.matmul(q, k.transpose(0, 2, 1))
    a += mask
    np.minimum(a, 60, out=a)  # exp must not overflow
    np.exp(a, out=a)
    a /= a.sum(axis=2, keepdims=True)
    h = np.matmul(a, v)
    logits = (x[:, query_from:] + h) @ w["out"]
    logits += w["pair"][slots[:, query_from:]]
    np.minimum(logits, 60, out=logits)
    return x, q, k, v, a, h, logits


def begin(contexts: np.ndarray, ids: np.ndarray) -> Model:
    """Classes and slots from the counts of the whole corpus; weights that know only which class
    follows which slot in the stream ``ids``."""
    classes, counts = classes_of(contexts), contexts.sum(axis=1)
    slots = np.zeros(len(contexts), np.int64)
    frequent = np.sort(np.argsort(-counts, kind="stable")[: SLOTS - 1])
    frequent = frequent[counts[frequent] >= 3]
    slots[frequent] = np.arange(1, len(frequent) + 1)
    rng, n_slots = np.random.default_rng(7), len(frequent) + 1
    draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    follow = np.bincount(slots[ids[:-1]] * CLASSES + classes[ids[1:]], minlength=n_slots * CLASSES).reshape(n_slots, -1)
    share = follow.sum(axis=0) / max(1, follow.sum())
    pair = np.log((follow + 20 * share + 1e-3) / (follow.sum(axis=1, keepdims=True) + 20)).astype(np.float32)
    weights = {
        "embed": draw(n_slots, WIDTH), "place": draw(SPAN, WIDTH) * 0.1, "q": draw(WIDTH, WIDTH), "k": draw(WIDTH, WIDTH),
        "v": draw(WIDTH, WIDTH), "out": draw(WIDTH, CLASSES), "pair": pair,
    }
    return Model(classes, slots, weights)


def _sum_by_slot(slots: np.ndarray, *rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Sums of the rows that belong to each slot; sorted runs add up several times faster than single rows."""
    order = np.argsort(slots, kind="stable")
    ranked = slots[order]
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    out = [np.zeros((size, r.shape[1]), r.dtype) for r in rows]
    for total, r in zip(out, rows):
        total[ranked[heads]] = np.add.reduceat(r[order], heads, axis=0)
    return out


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum over all places of the outer products of two arrays of vectors."""
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


def _gradient(w: dict[str, np.ndarray], s: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean loss over windows of slots ``s`` and the classes after them."""
    x, q, k, v, a, h, logits = _forward(w, s)
    p = np.exp(logits - logits.max(axis=2, keepdims=True))
    p /= p.sum(axis=2, keepdims=True)
    np.put_along_axis(p, target[..., None], np.take_along_axis(p, target[..., None], 2) - 1, 2)
    p /= target.size
    g = {"out": _product(x + h, p)}
    dx = p @ w["out"].T
    da = np.matmul(dx, v.transpose(0, 2, 1))
    dv = np.matmul(a.transpose(0, 2, 1), dx)
    ds = a * (da - (da * a).sum(axis=2, keepdims=True))
    dq, dk = np.matmul(ds, k), np.matmul(ds.transpose(0, 2, 1), q)
    for name, d in (("q", dq), ("k", dk), ("v", dv)):
        g[name] = _product(x, d)
        dx = dx + d @ w[name].T
    g["place"] = dx.sum(axis=0)
    g["embed"], g["pair"] = _sum_by_slot(s.ravel(), dx.reshape(-1, WIDTH), p.reshape(-1, CLASSES), size=len(w["embed"]))
    return g


class Trainer:
    """Adam steps on the weights of a model, from any number of windows of ids."""

    def __init__(self, model: Model, rate: float):
        self.model, self.rate, self.step = model, rate, 0
        self.weights = {k: v.copy() for k, v in model.weights.items()}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}

    def learn(self, ids: np.ndarray, starts: np.ndarray, rate: float = 1.0) -> None:
        """One step on the windows of SPAN ids that begin at ``starts``."""
        window = ids[np.minimum(starts[:, None] + np.arange(SPAN + 1), len(ids) - 1)]
        self.step += 1
        for name, grad in _gradient(self.weights, self.model.slots[window[:, :-1]], self.model.classes[window[:, 1:]]).items():
            m, n = self.moments[name]
            m += 0.1 * (grad - m)
            n += 0.01 * (grad**2 - n)
            change = (m / (1 - 0.9**self.step)) / (np.sqrt(n / (1 - 0.99**self.step)) + 1e-8)
            self.weights[name] = (self.weights[name] - rate * self.rate * change).astype(np.float32)


def warm_up(model: Model, ids: np.ndarray, steps: int = 500) -> Model:
    """First weights from a bounded stream of ids; the same stream gives the same weights."""
    trainer, rng = Trainer(model, 0.01), np.random.default_rng(7)
    for step in range(steps if len(ids) > SPAN else 0):
        trainer.learn(ids, rng.integers(0, len(ids) - SPAN, BATCH), min(1.0, 2 * (1 - step / steps)))
    return Model(model.classes, model.slots, trainer.weights)


def windows(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where the windows of training begin: one behind the other, so that every id of a text is learnt after those before it."""
    n = 1 + np.maximum(lengths - 2, 0) // SPAN
    number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(starts, n) + number * SPAN


def pairs(ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id of a stream of texts but their first ones, after the id before it."""
    follows = np.ones(len(ids), bool)
    follows[begins] = False
    at = np.flatnonzero(follows)
    return ids[at - 1], ids[at]


def class_keys(model: Model, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """What to count in a stream of texts: each id with the class before it."""
    one, two = pairs(ids, begins)
    return model.classes[one] * len(model.classes) + two


def set_counts(model: Model, keys: np.ndarray, counts: np.ndarray) -> None:
    """Fill in the probabilities of ids in their class; ids never seen keep a share."""
    classes = model.classes
    table = np.zeros(CLASSES * len(classes))
    table[keys] = counts
    table = table.reshape(CLASSES, -1)
    single = table.sum(axis=0) + 0.01
    single /= np.bincount(classes, single, CLASSES)[classes]
    total = np.stack([np.bincount(classes, row, CLASSES)[classes] for row in table])
    model.inside = ((table + PRIOR * single) / (total + PRIOR)).astype(np.float32)


def in_class(model: Model, one: np.ndarray, two: np.ndarray, together: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Log10 probability of ids ``two`` in their class, right after ids ``one``.

    ``together`` counts the pair, ``after`` all ids of that class after the same id.
    """
    return np.log10((together + PRIOR * model.inside[model.classes[one], two].astype(np.float64)) / (after + PRIOR))


def score(model: Model, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log10 probability of the classes of each text's ids after its first one.

    Windows of SPAN ids overlap by OVERLAP, which only serve as context; every
    id is scored once.
    """
    out = np.zeros(len(starts))
    step = SPAN - OVERLAP
    n_windows = np.maximum(1, -(-(lengths - 1 - OVERLAP) // step))
    doc = np.repeat(np.arange(len(starts)), n_windows)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    slot, kind = model.slots[ids].astype(np.int32), model.classes[ids]
    for at in range(0, len(doc), 1024):
        d, first = doc[at : at + 1024], number[at : at + 1024] * step
        place = first[:, None] + np.arange(SPAN)
        position = starts[d][:, None] + np.minimum(place, lengths[d][:, None] - 1)
        fresh = first == 0
        for rows, skip in ((~fresh, OVERLAP), (fresh, 0)):
            if not rows.any():
                continue
            logits = _forward(model.weights, slot[position[rows]], skip)[-1]
            after = np.minimum(position[rows][:, skip:] + 1, len(ids) - 1)
            chosen = np.take_along_axis(logits, kind[after][..., None], 2)[..., 0]
            np.exp(logits, out=logits)
            value = chosen - np.log(logits.sum(axis=2))
            value *= place[rows][:, skip:] < lengths[d[rows]][:, None] - 1
            out += np.bincount(d[rows], value.sum(axis=1), len(out))
    return out / np.log(10)
