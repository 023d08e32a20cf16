"""The different words of some texts and their character n-grams, as numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from screenwise.llm import textarrays as ta

_U = np.uint64


@dataclass
class Vocabulary:
    """Words of a slice of texts: where each different word first stands, and who uses it."""

    running: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: For every word in reading order: which of the different words it is, and its text.
    word: np.ndarray
    owner: np.ndarray

    def grams(self, sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the n-grams of each different word (its own hash too), and their word.

        N-grams are of UTF-8 bytes.  The result is sorted by word.
        """
        lengths = self.ends - self.starts
        counts = np.stack([np.maximum(lengths - n + 1, 0) for n in sizes] + [np.ones_like(lengths)])
        per_word = counts.sum(axis=0)
        begin = np.cumsum(per_word) - per_word
        out = np.empty(int(per_word.sum()), dtype=np.int64)
        for n, count in zip(sizes, counts):
            which = np.repeat(np.arange(len(lengths)), count)
            step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            at = self.starts[which] + step
            out[begin[which] + step] = ta.span_hashes(self.running, at, at + n) >> _U(64 - bits)
            begin = begin + count
        out[begin] = self.hashes >> _U(64 - bits)
        return out, np.repeat(np.arange(len(lengths)), per_word)


def vocabulary(texts: ta.Texts) -> Vocabulary:
    """The words of ``texts``, with A-Z as a-z."""
    texts = texts.lowered()
    starts, ends, owner = texts.words()
    running = texts.running()
    hashes, first, word = np.unique(
        ta.span_hashes(running, starts, ends), return_index=True, return_inverse=True)
    return Vocabulary(running, starts[first], ends[first], hashes, word, owner)
