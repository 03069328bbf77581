"""Toxicity scores from a small bidirectional recurrent network.

Each word enters as a few numbers that describe the word itself and its
character n-grams.  Gated recurrent units read a window of words in both
directions, attention pools their states, and a logistic unit gives the score.
The network is trained in numpy.  A text scores as its most toxic window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake.llm.sampling import draw
from repolake.llm.text import Lexicon, blocks, letter_runs, lower, span_hashes

# Words in a window, and from the start of one window to the next.
WINDOW, STRIDE = 32, 16
STATE, INPUTS = 8, 4
GRAMS = (3, 4, 5, 6)
# Labelled texts that a model is fitted on.
MAX_ROWS = 3_000
# Distinct words that a task remembers before it starts anew, to bound its memory.
MEMORY = 1_000_000
_WORD = re.compile(r"[^\W\d_]+")


def _grams(word: str) -> set[str]:
    marked = f"<{word}>"
    return {marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1)}


@dataclass
class Features:
    """Log odds of words and of character n-grams."""
    words: dict[str, float]
    grams: dict[str, float]

    def of(self, word: str) -> tuple[float, float, float, float]:
        known = self.words.get(word)
        odds = [self.grams[g] for g in _grams(word) if g in self.grams]
        return (known or 0.0, float(known is not None), max(odds, default=0.0), sum(odds) / len(odds) if odds else 0.0)


def _odds(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Log odds of a toxic text for each column of counts in clean and toxic texts."""
    clean, toxic = (np.log((n + 0.5) / (of + 1)) for n, of in zip(counts, texts, strict=True))
    return np.where(counts.sum(axis=0) > 1, toxic - clean, 0).astype(np.float32)


class Sample:
    """Labelled texts as word numbers, with the n-grams of each distinct word."""

    def __init__(self, texts: list[list[str]], labels: np.ndarray, folds: int):
        codes: dict[str, int] = {}
        self.texts = [np.fromiter((codes.setdefault(w, len(codes)) for w in t), np.int64, len(t)) for t in texts]
        self.words, self.folds = list(codes), folds
        grams: dict[str, int] = {}
        lists = [[grams.setdefault(g, len(grams)) for g in sorted(_grams(w))] for w in self.words]
        self.sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        self.grams, self.of_word = list(grams), np.fromiter((g for found in lists for g in found), np.int64)
        self.counts = np.zeros((folds, 2, len(codes)))
        self.rows = np.zeros((folds, 2))
        for i, (text, label) in enumerate(zip(self.texts, labels.astype(int), strict=True)):
            self.counts[i % folds, label, np.unique(text)] += 1
            self.rows[i % folds, label] += 1

    def odds(self, without: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Odds of words and n-grams, and which words are known, from all folds but one."""
        used = [k for k in range(self.folds) if k != without]
        counts, rows = self.counts[used].sum(axis=0), self.rows[used].sum(axis=0)
        by_gram = np.stack([np.bincount(self.of_word, np.repeat(n, self.sizes), len(self.grams)) for n in counts])
        return _odds(counts, rows), _odds(by_gram, rows), counts.sum(axis=0) > 1

    def inputs(self, without: int) -> np.ndarray:
        """What describes each word to the network, as in ``Features``."""
        words, grams, known = self.odds(without)
        odds, starts = grams[self.of_word], np.cumsum(self.sizes) - self.sizes
        seen = np.maximum(np.add.reduceat((odds != 0).astype(np.float32), starts), 1)
        highest = np.maximum.reduceat(np.where(odds != 0, odds, -np.inf), starts)
        return np.stack((words, known, np.where(np.isfinite(highest), highest, 0), np.add.reduceat(odds, starts) / seen),
                        axis=1).astype(np.float32)

    def features(self) -> Features:
        words, grams, _ = self.odds()
        pick = lambda names, odds: {names[i]: float(odds[i]) for i in np.flatnonzero(odds).tolist()}
        return Features(pick(self.words, words), pick(self.grams, grams))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"attend": (2 * STATE,), "out": (2 * STATE,), "bias": (1,)}
    for way in ("forward", "back"):
        shapes |= {f"{way}_in": (INPUTS, 3 * STATE), f"{way}_state": (STATE, 3 * STATE), f"{way}_bias": (3 * STATE,)}
    return {k: (rng.normal(0, 0.4, shape) * (not k.endswith("bias"))).astype(np.float32) for k, shape in shapes.items()}


def _read(w: dict, way: str, x: np.ndarray, filled: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction for inputs (time, window, input).  ``keep`` gathers what learning needs."""
    inputs = x @ w[f"{way}_in"] + w[f"{way}_bias"]
    states = np.zeros((*x.shape[:2], STATE), np.float32)
    state = np.zeros((x.shape[1], STATE), np.float32)
    for t in range(len(x)) if way == "forward" else reversed(range(len(x))):
        from_state = state @ w[f"{way}_state"]
        gates = _sigmoid(inputs[t, :, :2 * STATE] + from_state[:, :2 * STATE])
        hold, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(inputs[t, :, 2 * STATE:] + reset * from_state[:, 2 * STATE:])
        if keep is not None:
            keep.append((t, state, hold, reset, new, from_state[:, 2 * STATE:]))
        state = np.where(filled[t, :, None], new + hold * (state - new), state)
        states[t] = state
    return states


def forward(w: dict, x: np.ndarray, filled: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Score of each window."""
    kept = {way: [] if keep is not None else None for way in ("forward", "back")}
    states = np.concatenate([_read(w, way, x, filled, kept[way]) for way in kept], axis=2)
    logits = np.where(filled, states @ w["attend"], np.float32(-1e9))
    share = np.exp(logits - logits.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    if keep is not None:
        keep |= {**kept, "states": states, "share": share, "pooled": pooled}
    return _sigmoid(pooled @ w["out"] + w["bias"])


def gradients(w: dict, x: np.ndarray, filled: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean logistic loss by back-propagation through time."""
    kept: dict = {}
    error = (forward(w, x, filled, kept) - labels) / len(labels)
    states, share = kept["states"], kept["share"]
    d_pooled = error[:, None] * w["out"]
    d_share = np.einsum("tbh,bh->tb", states, d_pooled)
    d_logit = share * (d_share - (share * d_share).sum(axis=0))
    d_states = share[:, :, None] * d_pooled + d_logit[:, :, None] * w["attend"]
    g = {"out": kept["pooled"].T @ error, "bias": error.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", d_logit, states)}
    for way, part in (("forward", slice(0, STATE)), ("back", slice(STATE, None))):
        g |= {f"{way}_{k}": np.zeros_like(w[f"{way}_{k}"]) for k in ("in", "state", "bias")}
        carried = np.zeros((x.shape[1], STATE), np.float32)
        for t, before, hold, reset, new, from_state in reversed(kept[way]):
            total = carried + d_states[t, :, part]
            inner = total * filled[t, :, None]
            d_new = inner * (1 - hold) * (1 - new ** 2)
            d_hold = inner * (before - new) * hold * (1 - hold)
            d_reset = d_new * from_state * reset * (1 - reset)
            into = np.concatenate((d_hold, d_reset, d_new), axis=1)
            recurrent = np.concatenate((d_hold, d_reset, d_new * reset), axis=1)
            g[f"{way}_in"] += x[t].T @ into
            g[f"{way}_bias"] += into.sum(axis=0)
            g[f"{way}_state"] += before.T @ recurrent
            carried = total - inner + inner * hold + recurrent @ w[f"{way}_state"].T
    return g


def fit(x: np.ndarray, filled: np.ndarray, labels: np.ndarray, epochs: int = 40, batch: int = 128,
        rate: float = 0.01, seed: int = 0) -> dict[str, np.ndarray]:
    """Train new weights by Adam on windows (time, window, input)."""
    w, rng, step = new_weights(seed), np.random.default_rng(seed), 0
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for i in range(0, len(order), batch):
            these, step = order[i:i + batch], step + 1
            for k, g in gradients(w, x[:, these], filled[:, these], labels[these]).items():
                g = g + 1e-4 * w[k]
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g ** 2 - square[k])
                w[k] = (w[k] - rate * mean[k] / (1 - 0.9 ** step)
                        / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return w


def _windows(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows of rows of words: positions (time, window), which
    of them hold a word, and each window's row."""
    counts = np.diff(firsts)
    each = np.where(counts > WINDOW, -(-(counts - WINDOW) // STRIDE) + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), each)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    at = nth * STRIDE + np.arange(WINDOW)[:, None]
    filled = at < counts[row]
    return np.where(filled, at + firsts[:-1][row], 0), filled, row


@dataclass
class Model:
    features: Features
    weights: dict[str, np.ndarray]


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, folds: int = 5) -> Model:
    """Fit a model on the texts of ``docs`` whose doc_id has a label ``toxic`` (0 or 1) in ``labels``.

    At most ``max_rows`` different texts are used, chosen by their hash before any text is moved; the
    driver holds only these.  Null texts, labels and ids are ignored.  The odds that
    describe a text while the network learns come from the other ``folds``,
    so it learns how far to trust them.  Of each text it learns the most suspicious window.
    """
    marked = docs.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("mark"))
    known = marked.select("doc_id", "mark").join(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna(), "doc_id")
    chosen = draw(known.select("mark", "toxic"), max_rows).orderBy(F.xxhash64("mark", "toxic")).limit(max_rows).toPandas()
    marks = docs.sparkSession.createDataFrame([(m,) for m in set(chosen["mark"].tolist())], "mark long")
    texts = marked.select("mark", "text").join(F.broadcast(marks), "mark").dropDuplicates(["mark"]).toPandas()
    sample = chosen.merge(texts, on="mark").sort_values(["text", "toxic"])
    labels = sample["toxic"].to_numpy(np.float32)
    texts = [_WORD.findall(t.lower()) for t in sample["text"]]
    if not any(texts):
        return Model(Features({}, {}), new_weights())
    known, chosen, filled, wanted = Sample(texts, labels, folds), [], [], []
    for k in range(folds):
        inputs = known.inputs(without=k)
        for i in range(k, len(texts), folds):
            if texts[i]:
                x = inputs[known.texts[i]]
                at, full, _ = _windows(np.array([0, len(x)]))
                worst = np.argmax(np.where(full, np.maximum(x[at, 0], x[at, 2]), 0).max(axis=0))
                chosen.append(np.where(full[:, worst, None], x[at[:, worst]], 0))
                filled.append(full[:, worst])
                wanted.append(labels[i])
    weights = fit(np.stack(chosen, axis=1), np.stack(filled, axis=1), np.array(wanted, np.float32))
    return Model(known.features(), weights)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add toxicity (0 to 1) to every row of ``docs``, from all windows of its whole text.

    It replaces a column of that name, and all other columns stay.  A text that is
    null or has no letter scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def worst(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, lexicon, table = shared.value, Lexicon(), np.zeros((0, INPUTS), np.float32)
        for column in texts:
            scores = [np.zeros(0)]
            for _, block in blocks(column):
                if len(lexicon.known) > MEMORY:
                    lexicon, table = Lexicon(), table[:0]
                starts, ends, firsts = letter_runs(block)
                codes, fresh = lexicon.codes(span_hashes(lower(block.chars), starts, ends))
                new = [model.features.of(block.text[a:b].lower())
                       for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist(), strict=True)]
                if new:
                    table = np.concatenate((table, np.array(new, np.float32)))
                at, filled, row = _windows(firsts)
                found = np.zeros(block.rows())
                for i in range(0, len(row), 4096):
                    part = slice(i, i + 4096)
                    x = table[codes[at[:, part]]] * filled[:, part, None]
                    np.maximum.at(found, row[part], forward(model.weights, x, filled[:, part]))
                scores.append(found)
            yield pa.array(np.concatenate(scores))

    return docs.withColumn("toxicity", worst(F.coalesce("text", F.lit(""))))
