"""Toxicity scores from subword-bag embeddings under a linear softmax.

A word is the average of the embeddings of its character n-grams, and a
linear softmax tells toxic words from others; embeddings and softmax are
trained together.  Only documents have labels, so a document's gradient goes
to the words that look most toxic, more sharply as training goes on, and a
document is as toxic as its worst word.  A misspelt or unseen word shares
most n-grams with its relatives and scores like them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.llm import textarrays as ta
from screenwise.llm.labelled import learning_sample
from screenwise.llm.subwords import vocabulary

#: Bytes per n-gram, and the number of hash buckets as a power of two.
SIZES = (3, 4, 5, 6)
BITS = 18
DIMENSIONS = 6
STEPS = 40
#: N-grams in fewer documents teach only those documents by heart, and stay at zero.
LEAST_USES = 5
#: Length of a training step for the embeddings, the softmax and its bias.
RATES = (4.0, 0.05, 0.05)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _uses(word: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The different words of each text, in the order of the texts."""
    pairs = np.unique(owner * (int(word.max(initial=0)) + 1) + word)
    return pairs % (int(word.max(initial=0)) + 1), pairs // (int(word.max(initial=0)) + 1)


@dataclass
class ToxicityModel:
    """What each n-gram adds to the toxic side of the softmax."""

    weights: np.ndarray
    bias: float

    def score(self, texts: ta.Texts) -> np.ndarray:
        """Between 0 and 1 for each text, higher for toxic ones; texts without words get 0."""
        scores = np.zeros(len(texts))
        words = vocabulary(texts)
        if len(words.word):
            grams, of = words.grams(SIZES, BITS)
            each = np.bincount(of, weights=self.weights[grams]) / np.bincount(of) + self.bias
            first = np.flatnonzero(np.append(True, words.owner[1:] != words.owner[:-1]))
            scores[words.owner[first]] = _sigmoid(np.maximum.reduceat(each[words.word], first))
        return scores


def fit(texts: list[str], toxic: list[int], seed: int = 1) -> ToxicityModel:
    """Train on labelled texts.  Without examples of both kinds every score is the kind there is."""
    labels = np.array(toxic, dtype=float)
    if len(set(toxic)) < 2 or not any(t.split() for t in texts):
        return ToxicityModel(np.zeros(1 << BITS), 30.0 if labels.any() and labels.all() else -30.0)
    words = vocabulary(ta.texts_of(texts))
    grams, of = words.grams(SIZES, BITS)
    size = np.bincount(of)
    word, owner = _uses(words.word, words.owner, len(texts))
    kept = (np.bincount(grams, weights=np.bincount(word)[of]) >= LEAST_USES)[grams]
    grams, of = grams[kept], of[kept]
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    present, count = owner[first], np.diff(np.append(first, len(owner)))
    labels = labels[present]
    balance = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.001, (DIMENSIONS, 1 << BITS))
    softmax = rng.normal(0, 1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    speeds = [np.zeros_like(p) for p in (vectors, softmax, bias)]
    for step in range(1, STEPS + 1):
        means = np.stack([np.bincount(of, weights=v[grams], minlength=len(size)) / size for v in vectors])
        logits = softmax.T @ means + bias[:, None]
        side = (logits[1] - logits[0])[word]
        share = np.exp((side - np.repeat(np.maximum.reduceat(side, first), count)) * 4 * step / STEPS)
        share /= np.repeat(np.add.reduceat(share, first), count)
        error = (_sigmoid(np.add.reduceat(share * side, first)) - labels) * balance
        slope = np.bincount(word, weights=np.repeat(error, count) * share, minlength=len(size))
        to_logits = np.stack([-slope, slope])
        to_words = softmax @ to_logits / size
        gradients = (
            np.stack([np.bincount(grams, weights=w[of], minlength=1 << BITS) for w in to_words]),
            means @ to_logits.T, to_logits.sum(axis=1))
        for p, g, speed, rate in zip((vectors, softmax, bias), gradients, speeds, RATES):
            speed *= 0.8
            speed -= rate * g / (np.linalg.norm(g) + 1e-12)
            p += speed
    return ToxicityModel((softmax[:, 1] - softmax[:, 0]) @ vectors, float(bias[1] - bias[0]))


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_class: int = 1000,
                    threshold: float = 0.7) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` and ``predicted``.

    The model is trained on the driver with at most ``per_class`` toxic and as
    many other documents of ``labels`` (``doc_id``, ``toxic``).  Null and empty
    texts score 0; other columns are ignored, repeated rows repeat.
    """
    model = fit(*learning_sample(docs, labels, "toxic", per_class))
    return ta.scored(docs, model.score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
