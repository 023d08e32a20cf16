"""Languages of a text as a mixture, by expectation-maximisation.

N-gram counts of labelled texts say how likely each word is in each language.
For a document the proportions of its languages are then estimated: every
word is shared out among them by likelihood and current proportion, and the
shares give new proportions.  A further language is only admitted if it
raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from screenwise.llm import textarrays as ta
from screenwise.llm.labelled import learning_sample
from screenwise.llm.subwords import vocabulary

SIZES = (1, 2, 3, 4)
BITS = 16
#: N-grams of a word overlap, so each counts as this much of an independent one.
EVIDENCE = 0.3
ITERATIONS = 6
#: Log-likelihood that a further language must add, per logarithm of the number of words.
PENALTY = 3.0

UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log-likelihood of each n-gram bucket (rows) in each language (columns)."""

    names: list[str]
    logs: np.ndarray

    def mixtures(self, texts: ta.Texts) -> np.ndarray:
        """Proportion of each language in each text; zeros for texts without words."""
        out = np.zeros((len(texts), len(self.names)))
        words = vocabulary(texts)
        if not len(words.word) or not self.names:
            return out
        grams, of = words.grams(SIZES, BITS)
        each = EVIDENCE * np.stack([np.bincount(of, weights=c[grams]) for c in self.logs.T])
        each -= each.max(axis=0)
        first = np.flatnonzero(np.append(True, words.owner[1:] != words.owner[:-1]))
        count = np.diff(np.append(first, len(words.owner)))
        alone = np.add.reduceat(each[:, words.word], first, axis=1)
        likely = np.exp(each)[:, words.word]
        shares = self._shared(likely, first, count, np.full(alone.shape, 1 / len(self.names)))[0]
        order = np.argsort(-(shares + 1e-9 * alone / count), axis=0, kind="stable")
        rank = np.argsort(order, axis=0)
        best = alone.max(axis=0)
        chosen = (np.arange(len(self.names))[:, None] == alone.argmax(axis=0)).astype(float)
        for size in range(2, len(self.names) + 1):
            begin = np.where(rank < size, shares + 1e-3, 0)
            mixed, fit = self._shared(likely, first, count, begin / begin.sum(axis=0))
            fit -= PENALTY * (size - 1) * np.log1p(count)
            better = fit > best
            best[better], chosen[:, better] = fit[better], mixed[:, better]
        out[words.owner[first]] = chosen.T
        return out

    @staticmethod
    def _shared(likely: np.ndarray, first: np.ndarray, count: np.ndarray, shares: np.ndarray,
                ) -> tuple[np.ndarray, np.ndarray]:
        """Proportions after some rounds of sharing out words, and the log-likelihood of the texts."""
        for _ in range(ITERATIONS):
            parts = likely * np.repeat(shares, count, axis=1)
            total = parts.sum(axis=0) + 1e-300
            shares = np.add.reduceat(parts / total, first, axis=1) / count
        return shares, np.add.reduceat(np.log(total), first)


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Count the n-grams of labelled texts."""
    names = sorted(set(languages))
    number = np.array([names.index(v) for v in languages], dtype=np.int64)
    counts = np.zeros((1 << BITS, len(names)))
    words = vocabulary(ta.texts_of(texts))
    if len(words.word):
        grams, of = words.grams(SIZES, BITS)
        for k in range(len(names)):
            uses = np.bincount(words.word[number[words.owner] == k], minlength=len(words.starts))
            counts[:, k] = np.bincount(grams, weights=uses[of], minlength=1 << BITS)
    smooth = counts + 0.5
    return LanguageModel(names, np.log(smooth / smooth.sum(axis=0)))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def languages_of(docs: DataFrame, labels: DataFrame, per_language: int = 500) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` and ``languages``.

    ``lang_pred`` has the largest proportion, ``score``; ``languages`` are all
    that the text is found to mix, largest first.  A null text, or one without
    any letter, is "und" with score 0.  The counts are made on the driver from
    at most ``per_language`` rows of each value in ``labels`` (``doc_id``, ``lang``).
    """
    model = fit(*learning_sample(docs, labels, "lang", per_language))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in ta.slices(batch.column(1)):
                shares = model.mixtures(texts)
                rows = batch.column(1).slice(at, len(texts))
                found = [[model.names[k] for k in np.argsort(-s, kind="stable") if s[k] > 0]
                         if s.any() and has_letter(t.as_py()) else [] for s, t in zip(shares, rows)]
                top = shares.max(axis=1, initial=0)
                yield pa.record_batch([
                    batch.column(0).slice(at, len(texts)).cast(pa.int64()),
                    pa.array([f[0] if f else UNKNOWN for f in found], pa.string()),
                    pa.array([float(s) if f else 0.0 for s, f in zip(top, found)], pa.float64()),
                    pa.array(found, pa.list_(pa.string())),
                ], names=["doc_id", "lang_pred", "score", "languages"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, languages array<string>")
