"""Texts as flat byte arrays, so that words and n-grams are hashed in numpy.

A column of texts becomes one array of UTF-8 bytes with the offset of each
text.  Words are found by their boundaries, and the hash of any span comes
from running sums: with an odd base P, the sum of ``code[byte] * P**position``
over a span, divided by ``P**start``, does not depend on where the span lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text worked on at a time; a longer text is worked on alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_CODE = mixed(np.arange(1, 257, dtype=np.uint64) * _U(_BASE)) | _U(1)


@lru_cache(maxsize=1)
def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``size`` positions."""
    return _powers_to(max(SLICE_BYTES * 2, 1 << (size - 1).bit_length()))


@dataclass
class Texts:
    """Some texts: their bytes end to end, and where each one begins (one offset more)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        return Texts(LOWER[self.data], self.offsets)

    def running(self) -> np.ndarray:
        """Running sums from which ``span_hashes`` takes the hash of any span."""
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_CODE[self.data] * _powers(len(self.data) + 1)[0][:len(self.data)], out=sums[1:])
        return sums

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each run of bytes without ASCII white space."""
        if not len(self.data):
            return (np.zeros(0, dtype=np.int64),) * 3
        inside = ~SPACE[self.data]
        filled = self.offsets[1:] > self.offsets[:-1]
        goes_on = np.empty_like(inside)
        goes_on[1:] = inside[:-1]
        goes_on[self.offsets[:-1][filled]] = False
        starts = np.flatnonzero(inside & ~goes_on)
        goes_on[:-1] = inside[1:]
        goes_on[self.offsets[1:][filled] - 1] = False
        ends = np.flatnonzero(inside & ~goes_on) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, equal for equal bytes."""
    return mixed((running[ends] - running[starts]) * _powers(len(running))[1][starts])


def slices(column: pa.Array) -> Iterator[tuple[int, Texts]]:
    """Cut a text column (null: empty) into pieces of bounded size: first row and texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        yield at, Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def texts_of(texts: list[str]) -> Texts:
    """A list of texts as one ``Texts``, whatever its size."""
    parts = [t.encode("utf-8") for t in texts]
    return Texts(np.frombuffer(b"".join(parts), dtype=np.uint8),
                 np.cumsum([0, *map(len, parts)], dtype=np.int64))


def scored(docs: DataFrame, score: Callable[[Texts], np.ndarray], id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """``doc_id`` and the ``score`` that the function gives to each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(texts)).cast(pa.int64()),
                     pa.array(score(texts), pa.float64())], names=["doc_id", "score"])

    return docs.select(id_column, text_column).mapInArrow(run, "doc_id long, score double")
