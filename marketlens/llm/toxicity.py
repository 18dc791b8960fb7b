"""Toxicity scores from a small recurrent network, trained and run in numpy.

A word enters as the embedding of its own hash next to the mean embedding of
its character four-grams, so unseen inflections of a known stem still count.
Gated recurrent units read each window of words in both directions, attention
weighs their states, and a logistic unit scores the pooled state.  A
document's score is that of its most toxic window; windows overlap and cover
the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.merging import ragged, split_words

WINDOW, STRIDE = 64, 48
SLICE = 2500  # documents scored at once
WORD_ROWS, GRAM_ROWS = 1 << 15, 1 << 16
WIDTH, STATE = 8, 8
HOLD = 30.0  # opens the update gate wholly, so padding leaves the state as it is
EDGE = ".,;:!?\"'()[]{}<>|*%&$#@~_-+=/\\"

_MIX = np.random.default_rng(7).integers(1, 2**63, (32, 256), dtype=np.uint64)


def word_inputs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its row in the word table, its number of four-grams, and the rows of all four-grams."""
    raw = np.frombuffer("".join(f"^{w.strip(EDGE).lower()}$\0\0" for w in words).encode(), np.uint8)
    ends = np.flatnonzero((raw[1:] == 0) & (raw[:-1] == 0)) + 2
    ends = ends[np.diff(ends, prepend=0) > 1] if len(ends) != len(words) else ends
    lengths = np.diff(ends, prepend=0)
    starts = ends - lengths
    place = ragged(lengths, np.zeros(len(lengths), np.int64))
    word = np.add.reduceat(_MIX[place % 32, raw], starts) if len(words) else np.empty(0, np.uint64)
    wide = np.concatenate([raw, np.zeros(3, np.uint8)]).astype(np.uint64)
    gram = wide[:-3] | wide[1:-2] << np.uint64(8) | wide[2:-1] << np.uint64(16) | wide[3:] << np.uint64(24)
    gram = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    n_grams = np.maximum(lengths - 4, 1)
    return (word >> np.uint64(49)).astype(np.int64), n_grams, gram[ragged(n_grams, starts)].astype(np.int64)


def windows(codes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows of texts given as word codes, 0 for padding, and the text of each window."""
    count = np.maximum(1, -(-(numbers - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(numbers)), count)
    ends = np.cumsum(numbers)[text]
    at = (ends - numbers[text] + ragged(count, np.zeros(len(count), np.int64)) * STRIDE)[:, None] + np.arange(WINDOW)
    padded = np.append(codes + 1, 0)
    return padded[np.where(at < ends[:, None], at, len(codes))], text


class Network:
    """Weights by name, with forward pass and gradients."""

    def __init__(self, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.w = {"words": draw(WORD_ROWS, WIDTH, scale=0.01), "grams": draw(GRAM_ROWS, WIDTH, scale=0.01), "attend": draw(2 * STATE, scale=0.3), "out": draw(2 * STATE, scale=0.3), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.w |= {f"in_{way}": draw(2 * WIDTH, 3 * STATE, scale=0.5), f"state_{way}": draw(STATE, 3 * STATE, scale=0.3), f"bias_{way}": np.zeros(3 * STATE, np.float32)}

    def inputs(self, word: np.ndarray, n_grams: np.ndarray, grams: np.ndarray) -> np.ndarray:
        starts = np.cumsum(n_grams) - n_grams
        mean = np.add.reduceat(self.w["grams"][grams], starts, axis=0) / np.sqrt(n_grams)[:, None] if len(word) else np.empty((0, WIDTH))
        return np.concatenate([self.w["words"][word], mean], 1).astype(np.float32)

    def gates(self, x: np.ndarray, way: str) -> np.ndarray:
        """What every word adds to the gates, after a first row for padding."""
        hold = np.zeros((1, 3 * STATE), np.float32)
        hold[:, :STATE] = HOLD
        return np.concatenate([hold, x @ self.w[f"in_{way}"] + self.w[f"bias_{way}"]])

    def read(self, gates: np.ndarray, ids: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States (time, window, unit) of one direction."""
        steps, u = range(len(ids)), self.w[f"state_{way}"]
        states, h = np.empty((*ids.shape, STATE), np.float32), np.zeros((ids.shape[1], STATE), np.float32)
        for t in steps if way == "f" else reversed(steps):
            x, g = gates[ids[t]], h @ u
            a = np.tanh((x[:, :2 * STATE] + g[:, :2 * STATE]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            z, r = a[:, :STATE], a[:, STATE:]
            n = np.tanh(x[:, 2 * STATE:] + r * g[:, 2 * STATE:])
            if trace is not None:
                trace.append((t, h, z, r, n, g[:, 2 * STATE:]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def pool(self, states: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention weights, pooled state and logit of every window."""
        a = states @ self.w["attend"]
        a[(ids == 0) & (np.arange(len(ids)) > 0)[:, None]] = -1e9
        a = np.exp(a - a.max(0))
        a /= a.sum(0)
        pooled = np.einsum("tb,tbh->bh", a, states)
        return a, pooled, pooled @ self.w["out"] + self.w["bias"]

    def logits(self, gates: tuple[np.ndarray, np.ndarray], ids: np.ndarray) -> np.ndarray:
        ids = np.ascontiguousarray(ids.T)
        return self.pool(np.concatenate([self.read(g, ids, way) for g, way in zip(gates, "fb")], 2), ids)[2]

    def gradients(self, features: tuple, ids: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over a batch of windows; ``features`` are those of its words 1, 2, ..."""
        word, n_grams, grams = features
        w, ids, x = self.w, np.ascontiguousarray(ids.T), self.inputs(*features)
        traces: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self.read(self.gates(x, way), ids, way, traces[way]) for way in "fb"], 2)
        a, pooled, logit = self.pool(states, ids)
        d = ((1 / (1 + np.exp(-logit)) - target) / len(target)).astype(np.float32)
        out = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * w["out"]
        to_a = np.einsum("tbh,bh->tb", states, d_pooled)
        d_a = a * (to_a - (a * to_a).sum(0))
        out["attend"] = np.einsum("tb,tbh->h", d_a, states)
        d_states = a[:, :, None] * d_pooled + d_a[:, :, None] * w["attend"]
        d_x = np.zeros_like(x)
        for way, part in (("f", slice(0, STATE)), ("b", slice(STATE, None))):
            u, d_h, d_u = w[f"state_{way}"], 0.0, 0.0
            d_in = np.empty((*ids.shape, 3 * STATE), np.float32)
            for t, h, z, r, n, g in reversed(traces[way]):
                d_h = d_h + d_states[t][:, part]
                d_n = d_h * (1 - z) * (1 - n * n)
                d_gate = np.concatenate([d_h * (h - n) * z * (1 - z), d_n * g * r * (1 - r), d_n * r], 1)
                d_in[t] = d_gate
                d_in[t][:, 2 * STATE:] = d_n
                d_u = d_u + h.T @ d_gate
                d_h = d_h * z + d_gate @ u.T
            flat, size = ids.ravel(), len(word) + 1
            by_word = np.stack([np.bincount(flat, c, size) for c in d_in.reshape(-1, 3 * STATE).T], 1)[1:].astype(np.float32)
            out |= {f"state_{way}": d_u, f"in_{way}": x.T @ by_word, f"bias_{way}": by_word.sum(0)}
            d_x += by_word @ w[f"in_{way}"].T
        out["words"] = np.stack([np.bincount(word, c, WORD_ROWS) for c in d_x[:, :WIDTH].T], 1)
        spread = np.repeat(d_x[:, WIDTH:] / np.sqrt(n_grams)[:, None], n_grams, axis=0)
        out["grams"] = np.stack([np.bincount(grams, c, GRAM_ROWS) for c in spread.T], 1)
        return out


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 300, batch: int = 192, rate: float = 0.01, seed: int = 1) -> Network:
    """Fit the network on all windows of texts with labels 0 and 1, by Adam on random batches.

    A label belongs to a whole document, and not every window of a toxic one
    shows it.  Halfway, windows labelled toxic that score like the clean ones
    are taken for clean.
    """
    net, rng = Network(seed), np.random.default_rng(seed)
    if not len(texts):
        return net
    codes, numbers, words = split_words(texts)
    ids, text = windows(codes, numbers)
    word, n_grams, grams = word_inputs(words)
    first = np.cumsum(n_grams) - n_grams
    mean, square = ({k: np.zeros_like(v) for k, v in net.w.items()} for _ in range(2))
    target = toxic[text].astype(np.float32)

    def scored() -> np.ndarray:
        x = net.inputs(word, n_grams, grams)
        gates = net.gates(x, "f"), net.gates(x, "b")
        return np.concatenate([net.logits(gates, ids[i:i + 4096]) for i in range(0, len(ids), 4096)])

    for step in range(1, steps + 1):
        if step == steps // 2 and 0 < target.mean() < 1:
            logits = scored()
            target *= logits > np.quantile(logits[target == 0], 0.995)
        own = rng.integers(0, len(ids), batch)
        shown = np.where(rng.random((batch, WINDOW)) < 0.1, 0, ids[own])  # some words hidden, so that none decides alone
        used, local = np.unique(shown, return_inverse=True)
        local = local.reshape(len(own), -1)
        if used[0] == 0:
            used = used[1:]
        else:
            local = local + 1
        features = word[used - 1], n_grams[used - 1], grams[ragged(n_grams[used - 1], first[used - 1])]
        for k, g in net.gradients(features, local, target[own]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net.w[k] -= (rate * (1 - 0.9 * step / steps) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    if 0 < target.mean() < 1:
        # a document is as toxic as its worst window: centre the scores between the highest clean and the lower toxic ones
        logits = scored()
        net.w["bias"] -= np.float32((np.quantile(logits[target == 0], 0.9995) + np.quantile(logits[target == 1], 0.1)) / 2)
    return net


def fit(docs: DataFrame, labels: DataFrame, per_class: tuple[int, int] = (5_000, 2_500)) -> Network:
    """Train on a bounded sample of labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``;
    rows without a label are left out.  ``per_class`` bounds the clean and the
    toxic documents, drawn by the hash of their id.  Only these ids are sent
    to the scan and only their texts return, whatever the size of the tables.
    Each text is learnt from in all its windows; of rows that share an id, one
    is.  Without labelled text the network stays untrained.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).distinct()
    ids = [r for y, most in enumerate(per_class) for r in labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()]
    sample = F.broadcast(spark.createDataFrame(ids, "doc_id long, toxic int"))
    drawn = docs.select(F.col("doc_id").cast("long"), "text").join(sample, "doc_id")
    rows = drawn.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(np.float32))


def highest(texts: pa.Array, net: Network) -> np.ndarray:
    """The score of every text, which is that of its most toxic window."""
    codes, numbers, words = split_words(texts)
    slices = [word_inputs(words[i:i + 50_000]) for i in range(0, len(words), 50_000)]
    x = np.concatenate([net.inputs(*s) for s in slices] or [np.empty((0, 2 * WIDTH), np.float32)])
    gates = net.gates(x, "f"), net.gates(x, "b")
    best = np.full(len(numbers), -np.inf, np.float32)
    # groups of documents, so that windows of one batch never lie in memory together
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(numbers) // 200_000)) + 1), len(numbers)]
    ends = np.concatenate([[0], np.cumsum(numbers)])
    for a, b in zip(cuts, cuts[1:]):
        ids, text = windows(codes[ends[a]:ends[b]], numbers[a:b])
        for i in range(0, len(ids), 4096):
            np.maximum.at(best, text[i:i + 4096] + a, net.logits(gates, ids[i:i + 4096]))
    return 1 / (1 + np.exp(-best.astype(np.float64)))


def score(docs: DataFrame, net: Network, keep: str = "doc_id") -> DataFrame:
    """The column ``keep`` and the toxicity ``score`` (0 to 1) of every row.

    Only ``text`` enters the score; if ``keep`` is a struct, it is the text in
    there.  A null or empty text is one window of padding and gets the
    network's resting score; repeated rows are scored each.
    """
    kind = docs.schema[keep].dataType
    whole = isinstance(kind, StructType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (full.slice(at, SLICE) for full in batches for at in range(0, len(full), SLICE)):
            kept = batch.column("kept")
            found = pa.array(highest(kept.field("text") if whole else batch.column("text"), net))
            pa.default_memory_pool().release_unused()
            yield pa.RecordBatch.from_arrays([kept, found], [keep, "score"])

    sent = docs.select(F.col(keep).alias("kept"), *[] if whole else ["text"])
    return sent.mapInArrow(run, StructType([StructField(keep, kind), StructField("score", DoubleType())]))
