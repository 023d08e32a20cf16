"""Text quality by a generalised additive model with pairwise interactions.

Measures of a whole text (word lengths, capitals, symbols, repetition, lines)
are cut into bins.  Boosting goes round the measures in turn and adds a
shallow tree on one measure at a time, which in the end is a lookup table per
measure; then it does the same for the few pairs of measures that explain
most of what is left.  A score is a sum of table entries, so each measure's
part in it can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.llm import textarrays as ta
from screenwise.llm.labelled import learning_rows

BINS = 32
ROUNDS = 60
RATE = 0.15
PAIRS = 6
#: Added to a leaf's curvature, so that small leaves stay near zero.
PRIOR = 2.0

MEASURES = ("words", "word_bytes", "capitals", "symbols", "digits", "stops", "lines",
            "wordless", "repeats", "near_repeats", "odd_ends")

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_SMALL = (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, [ord(c) for c in ".,;:?"])
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_CAPITAL & ~_SMALL & ~_DIGIT & ~_STOP
_LINE = _BYTES == 10


def measures(texts: ta.Texts) -> np.ndarray:
    """One row per text, one column per entry of ``MEASURES``; zeros without words."""
    out = np.zeros((len(texts), len(MEASURES)))
    starts, ends, owner = texts.words()
    if not len(starts):
        return out
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    has = owner[first]
    words = np.diff(np.append(first, len(owner)))

    def share(of_words: np.ndarray) -> np.ndarray:
        return np.add.reduceat(of_words.astype(float), first) / words

    filled = np.flatnonzero(np.diff(texts.offsets))  # a text of white space alone has bytes but no words
    sums = np.zeros((len(texts), 6))
    for k, kind in enumerate((_CAPITAL, _SMALL, _SYMBOL, _DIGIT, _STOP, _LINE)):
        sums[filled, k] = np.add.reduceat(kind[texts.data].astype(np.int64), texts.offsets[filled])
    capital, small, symbol, digit, stop, line = sums[has].T
    hashes = ta.span_hashes(texts.running(), starts, ends)
    lag = [np.append(np.zeros(k, bool), (hashes[k:] == hashes[:-k]) & (owner[k:] == owner[:-k]))[:len(hashes)]
           for k in (1, 2, 3)]
    total = (ends - starts).astype(float)
    size = np.add.reduceat(total, first)
    begins, last = texts.data[starts], texts.data[ends - 1]
    out[has] = np.stack([
        np.log1p(words), size / words, capital / (capital + small + 1), symbol / size, digit / size,
        stop / words, line / words, share(_SYMBOL[begins] & _SYMBOL[last]), share(lag[0]),
        share(lag[1] | lag[2]), share(_SYMBOL[last])], axis=1)
    return out


@dataclass
class AdditiveModel:
    """Bin edges, a lookup table per measure and one per chosen pair."""

    edges: list[np.ndarray]
    tables: np.ndarray
    base: float
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(self.edges)])

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.base)
        for table, b in zip(self.tables, bins):
            total += table[b]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[i], bins[j]]
        return total

    def score(self, texts: ta.Texts) -> np.ndarray:
        """Between 0 and 1 for each text; texts without words score as the model rates empty ones."""
        return 1 / (1 + np.exp(-self.margin(self.bins(measures(texts)))))


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins with gradient and curvature sums."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = (left_g ** 2 / (left_h + PRIOR) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + PRIOR)
            - g.sum() ** 2 / (h.sum() + PRIOR))
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Leaf value of every bin under a tree of two cuts (three leaves)."""
    cuts = [0, _split(g, h)[1], len(g)]
    parts = [(_split(g[a:b], h[a:b]) if b - a > 1 else (-1.0, 0), a) for a, b in zip(cuts, cuts[1:])]
    (_, at), begin = max(parts)
    cuts = sorted({*cuts, begin + at})
    out = np.empty(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + PRIOR)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts the first measure, then each side by the second."""
    _, at = _split(g.sum(axis=1), h.sum(axis=1))
    out, gain = np.empty_like(g), -g.sum() ** 2 / (h.sum() + PRIOR)
    for side in (slice(None, at), slice(at, None)):
        of_g, of_h = g[side].sum(axis=0), h[side].sum(axis=0)
        cut = _split(of_g, of_h)[1]
        for part in (slice(None, cut), slice(cut, None)):
            leaf = of_g[part].sum() / (of_h[part].sum() + PRIOR)
            gain += leaf * of_g[part].sum()
            out[side, part] = leaf
    return gain, out


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables on rows of measures.  Labels of one kind give that kind's constant score."""
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(c, cuts)) if len(c) else np.zeros(0) for c in rows.T]
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, np.zeros((rows.shape[1], BINS + 1)), float(np.log(positive / (1 - positive))))
    if len(set(labels.tolist())) < 2:
        return model
    bins = model.bins(rows)
    margin = model.margin(bins)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, b in enumerate(bins):
            g, h = (np.bincount(b, weights=w, minlength=BINS + 1) for w in slopes())
            step = RATE * _tree(g, h)
            model.tables[k] += step
            margin += step[b]

    def grid(i: int, j: int) -> list[np.ndarray]:
        at = bins[i] * (BINS + 1) + bins[j]
        return [np.bincount(at, weights=w, minlength=(BINS + 1) ** 2).reshape(BINS + 1, -1) for w in slopes()]

    gains = sorted(((_pair_tree(*grid(i, j))[0], i, j) for i, j in combinations(range(len(bins)), 2)), reverse=True)
    model.pairs = [(i, j) for _, i, j in gains[:PAIRS]]
    model.pair_tables = [np.zeros((BINS + 1, BINS + 1)) for _ in model.pairs]
    for _ in range(ROUNDS // 2):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            step = RATE * _pair_tree(*grid(i, j))[1]
            table += step
            margin += step[bins[i], bins[j]]
    return model


def measured_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[np.ndarray, np.ndarray]:
    """Measures and labels to learn from.  Texts are measured where they lie; only numbers come back."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in ta.slices(batch.column("text")):
                part = batch.slice(at, len(texts))
                yield pa.record_batch(
                    [part.column("doc_id").cast(pa.int64()), part.column("label").cast(pa.float64()),
                     pa.array(measures(texts).tolist(), pa.list_(pa.float64()))],
                    names=["doc_id", "label", "measures"])

    chosen = learning_rows(docs, labels, "quality", per_class)
    rows = chosen.mapInArrow(run, "doc_id long, label double, measures array<double>").collect()
    rows.sort(key=lambda r: (r.doc_id, r.measures))
    return (np.array([r.measures for r in rows]).reshape(len(rows), len(MEASURES)),
            np.array([r.label for r in rows], dtype=float))


def quality_scores(docs: DataFrame, labels: DataFrame, per_class: int = 1500,
                   threshold: float = 0.5) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` and ``predicted``.

    The model is trained on the driver with at most ``per_class`` rows of each
    value in ``labels`` (``doc_id``, ``quality``).  A null text counts as
    empty; other columns are ignored, repeated rows repeat.
    """
    rows, values = measured_sample(docs, labels, per_class)
    model = fit(rows, values)
    return ta.scored(docs, model.score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def of_good_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500,
                    threshold: float = 0.5) -> DataFrame:
    """The documents that the model does not reject."""
    rejected = quality_scores(docs, labels, per_class, threshold).where("predicted = 0")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
