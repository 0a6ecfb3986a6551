"""Toxic spans and document scores by a linear-chain conditional random field.

Documents are labelled as a whole; the field needs labelled words.  Stems (whole words, or
beginnings that several words share) that explain why documents are labelled toxic are found
first: from those that occur mostly in toxic documents, the most telling one is taken, then
the most telling one for the rest, and so on.  In toxic documents words with a
listed stem carry label 1, all others 0.

The field has two states, clean and toxic, a weight for each listed stem, one for all
other words, and weights for moving between states.  Forward-backward gives each
word's probability of being toxic in its context.  Between listed words
every step is the same, so a stretch of other words is one matrix power and whole texts are
scored exactly at the cost of their listed words.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import lean, stored, text_by_text, text_slices
from salesmart.llm.words import word_spans, words

SAMPLE = 10_000  # labelled documents learned from, at most about so many
SHORTEST, LONGEST = 4, 10  # bytes of a stem that is not a whole word
REACH = 8  # words on either side of a listed word that the field learns from
FULL = 50  # listed words from which on a text weighs no more when the field learns
SCORES = "score double, spans array<struct<start: long, end: long, probability: double>>"


def stems(word: bytes) -> set[bytes]:
    """The word itself and its beginnings that may tell its meaning."""
    return {word, *(word[:n] for n in range(SHORTEST, LONGEST + 1) if n <= len(word))}


def marginals(steps: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Probabilities of the states after each of ``steps`` (matrices), given the states' ``start`` weights."""
    forward = np.empty((len(steps), 2))
    backward = np.ones((len(steps), 2))
    state = start
    for i, step in enumerate(steps):
        state = state @ step
        state = state / state.sum()
        forward[i] = state
    for i in range(len(steps) - 1, 0, -1):
        state = steps[i] @ backward[i]
        backward[i - 1] = state / state.sum()
    joint = forward * backward
    return joint / joint.sum(axis=1, keepdims=True)


@dataclass
class ToxicityModel:
    """Scores texts.  Without listed words every text has the score ``base``."""

    base: float = 0.0
    lexicon: dict[bytes, int] = field(default_factory=dict)
    emission: np.ndarray = field(default_factory=lambda: np.zeros(1))  # toxic against clean; the last is for other words
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    scale: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def __post_init__(self):
        self._heads = {stem[:SHORTEST] for stem in self.lexicon}
        self._power = functools.lru_cache(100_000)(self._stretch)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def _step(self, word: int) -> np.ndarray:
        return np.exp(self.moves + np.array([0.0, self.emission[word]]))

    def _stretch(self, n: int) -> np.ndarray:
        """The product of ``n`` steps over other words."""
        step = self._step(-1)
        return np.linalg.matrix_power(step / np.abs(np.linalg.eigvals(step)).max(), n)

    def tag(self, n_words: int, places: list[int], found: list[int]) -> np.ndarray:
        """The toxic probability of each listed word, at ``places`` in a text of ``n_words``."""
        gaps = np.diff([-1, *places]) - 1
        steps = [self._power(int(g)) @ self._step(w) for g, w in zip(gaps, found, strict=True)]
        steps.append(self._power(n_words - 1 - places[-1]))
        return marginals(np.array(steps), np.array([1.0, 0.0]))[:-1, 1]

    def listed(self, word: bytes) -> int | None:
        """The number of the longest listed stem of a word."""
        found = (self.lexicon.get(word[:n]) for n in (len(word), *range(min(LONGEST, len(word)), SHORTEST - 1, -1)))
        return next((i for i in found if i is not None), None)

    def features(self, n_words: int, probabilities: np.ndarray) -> np.ndarray:
        """A constant, and how surely, how much and how densely a text is toxic."""
        total = probabilities.sum()
        return np.array([1.0, 1 - np.prod(1 - probabilities), np.log1p(total), np.log(total / n_words + 1e-5) + 5])

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The probability that a text is toxic, and where its toxic words are, in characters."""
        found = words(text)
        heads = self._heads
        tagged = [(i, self.listed(found[i])) for i, w in enumerate(found) if w[:SHORTEST] in heads]
        tagged = [(i, stem) for i, stem in tagged if stem is not None]
        if not tagged:
            return self.base, []
        places = [i for i, _ in tagged]
        p = self.tag(len(found), places, [stem for _, stem in tagged])
        spans = word_spans(text)
        return float(1 / (1 + np.exp(-self.features(len(found), p) @ self.scale))), [
            (*spans[i], float(x)) for i, x in zip(places, p, strict=True) if x >= 0.5
        ]


def choose_stems(rows: list[tuple[int, set[int]]], least: int, depth: int = 3) -> list[int]:
    """Stems that explain the toxic rows ``(toxic, stems)``.

    Each occurs in ``least`` toxic rows or more that fewer than ``depth`` earlier ones explain.
    """
    total = Counter(toxic for toxic, _ in rows)
    clean = Counter(w for toxic, found in rows if not toxic for w in found)
    dirty = Counter(w for toxic, found in rows if toxic for w in found)
    telling = {w: np.log(dirty[w] / total[1] * total[0] / (clean[w] + 0.5)) for w in dirty}
    open_rows = [(0, found) for toxic, found in rows if toxic]
    chosen: list[int] = []
    while True:
        gain = Counter(w for _, found in open_rows for w in found if w not in chosen)
        best = max((w for w in gain if gain[w] >= least), key=lambda w: (gain[w] * telling[w], -w), default=None)
        if best is None:
            return chosen
        chosen.append(best)
        open_rows = [(n + (best in found), found) for n, found in open_rows if n + (best in found) < depth]


def fit_field(
    windows: np.ndarray, labels: np.ndarray, size: int, weights: np.ndarray | None = None, rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Emissions and moves that make the labelled word windows likely, by gradient ascent.

    ``windows`` holds word numbers below ``size``, ``labels`` their states, one row for each window,
    which counts as often as ``weights`` says.
    """
    n, length = windows.shape
    weights = np.ones(n) if weights is None else weights
    each = np.repeat(weights, length)
    emission, moves = np.zeros(size), np.zeros((2, 2))
    seen = np.maximum(np.bincount(windows.ravel(), each, size), 1)
    truth = np.bincount(windows.ravel(), labels.ravel() * each, size)
    moved = np.array([[weights @ ((labels[:, :-1] == a) & (labels[:, 1:] == b)).sum(axis=1) for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        weight = np.exp(np.stack([np.zeros((n, length)), emission[windows]], axis=2))
        step = np.exp(moves)
        forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
        state = np.tile([1.0, 0.0], (n, 1))
        for i in range(length):
            state = state @ step * weight[:, i]
            state /= state.sum(axis=1, keepdims=True)
            forward[i] = state
        for i in range(length - 1, 0, -1):
            state = (backward[i] * weight[:, i]) @ step.T
            backward[i - 1] = state / state.sum(axis=1, keepdims=True)
        joint = forward * backward
        toxic = (joint / joint.sum(axis=2, keepdims=True))[:, :, 1].T
        pairs = forward[:-1, :, :, None] * step * (weight.transpose(1, 0, 2)[1:] * backward[1:])[:, :, None, :]
        pairs = np.einsum("n,lnab->ab", weights, pairs / pairs.sum(axis=(2, 3), keepdims=True))
        emission += 2.0 * ((truth - np.bincount(windows.ravel(), toxic.ravel() * each, size)) / seen - 0.002 * emission)
        moves += 2.0 * ((moved - pairs) / np.maximum(moved.sum(axis=1, keepdims=True), 1) - 0.002 * moves)
    return emission, moves


def word_windows(texts: list[tuple[int, list[tuple[int, int]]]], other: int) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """What ``fit_field`` learns from: the words around every listed word ``(place, stem)`` of the texts.

    Equal windows are one row.  A text with more than ``FULL`` listed words weighs as much as one with ``FULL``.
    """
    weights: Counter[tuple[int, tuple[int, ...]]] = Counter({(0, (other,) * (2 * REACH + 1)): 1.0})
    for toxic, found in texts:
        at = dict(found)
        for place in at:
            weights[toxic, tuple(at.get(place + k, other) for k in range(-REACH, REACH + 1))] += min(1.0, FULL / len(at))
    windows = np.array([window for _, window in weights])
    labels = np.array([[toxic] for toxic, _ in weights]) * (windows != other)
    return windows, labels, other + 1, np.array(list(weights.values()))


def fit_scale(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a small logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weights))
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.5 * np.eye(weights.size)
        weights += np.linalg.solve(curve, features.T @ (toxic - p) - 0.5 * weights)
    return weights


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from ``documents`` with a row in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    ``sample`` bounds the labelled documents used, drawn by a hash of their ids.  Without toxic
    or without clean documents the model gives every text their share.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    drawn = labels.orderBy(F.xxhash64("_id"), "_id").limit(sample)
    texts = stored(
        documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(drawn), "_id").select("toxic", "text"),
        "labelled",
    )
    totals = dict(texts.groupBy("toxic").count().collect())
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel(base=float(n_toxic > 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            for toxic, rows in part.to_pandas().groupby("toxic"):
                found = Counter(s for t in rows["text"] for s in set().union(*map(stems, set(words(t)))))
                yield pa.record_batch(
                    [pa.array(found, pa.binary()), pa.array([toxic] * len(found), pa.int32()), pa.array(found.values(), pa.int64())],
                    names=["stem", "toxic", "n"],
                )

    least = max(2, n_toxic // 200)
    share = (F.col("t") / n_toxic) / ((F.col("c") + 0.5) / n_clean)
    candidates = (
        texts.mapInArrow(lean(count), "stem binary, toxic int, n long")
        .groupBy("stem")
        .agg(F.sum(F.expr("if(toxic = 1, n, 0)")).alias("t"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("c"))
        .where((F.col("t") >= least) & (share >= 5))
        .orderBy(F.desc("t"), "stem")  # the size of the sample bounds their number
    )
    known = {bytes(r.stem): i for i, r in enumerate(candidates.collect())}

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            rows = [
                (len(found), [(i, known[s]) for i, w in enumerate(found) for s in sorted(stems(w) & known.keys(), key=len)])
                for found in map(words, part.column(1).to_pylist())
            ]
            columns = [pa.array([[x[k] for x in r[1]] for r in rows], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.record_batch(
                [part.column(0), pa.array([r[0] for r in rows], pa.int64()), *columns], names=["toxic", "n", "places", "found"]
            )

    rows = texts.mapInArrow(lean(locate), "toxic int, n long, places array<int>, found array<int>").collect()
    chosen = {w: i for i, w in enumerate(choose_stems([(r.toxic, set(r.found)) for r in rows], least))}
    other = len(chosen)
    kept = [  # of a word's stems, the longest counts
        (r.toxic, r.n, list({p: chosen[w] for p, w in zip(r.places, r.found, strict=True) if w in chosen}.items()))
        for r in rows
    ]
    silent = [toxic for toxic, _, found in kept if not found]
    base = (sum(silent) + 0.5) / (len(silent) + 1)
    emission, moves = fit_field(*word_windows([(toxic, found) for toxic, _, found in kept], other))
    names = {i: w for w, i in known.items()}
    model = ToxicityModel(base, {names[w]: i for w, i in chosen.items()}, emission, moves)
    marked = [(toxic, model.features(n, model.tag(n, *map(list, zip(*found, strict=True))))) for toxic, n, found in kept if found]
    if marked:
        model.scale = fit_scale(np.array([f for _, f in marked]), np.array([t for t, _ in marked]))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans`` (start, end and probability of each toxic word, in characters).

    Null and empty texts have the score of a text without listed words and no spans.
    """

    def scored(text: str | None) -> dict[str, object]:
        score, spans = model.score(text)
        return {"score": score, "spans": [dict(zip(("start", "end", "probability"), s, strict=True)) for s in spans]}

    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])
    result = pa.struct([("score", pa.float64()), ("spans", pa.list_(span))])
    return F.arrow_udf(SCORES)(text_by_text(scored, result))(text)
