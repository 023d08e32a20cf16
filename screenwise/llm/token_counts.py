"""Token counts of byte-level BPE by rank-synchronous merging.

Texts are cut into pre-tokens, and those not met before are merged together
as ragged arrays (``bpe``).  A worker remembers the counts of the words it has
seen, so most of a text is a sum of known counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.llm import textarrays as ta
from screenwise.llm.bpe import MergeTable, tokenizer_file

#: What counts as one pre-token in this family of vocabularies.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Marks the word that begins a text, as no space precedes it.
FIRST = " "

#: Words whose counts a worker remembers; beyond that it starts afresh.
REMEMBERED = 500_000


class TokenCounter:
    """Counts the tokens of texts and remembers the counts of words."""

    def __init__(self, path: str):
        self.table = MergeTable(path)
        self.counts: dict[str, int | None] = {}

    def count(self, sequences: list[bytes]) -> list[int]:
        return np.bincount(self.table.merge(sequences)[1], minlength=len(sequences)).tolist()

    def learn(self, words: set[str]) -> None:
        """Remember the token counts of ``words``; None where the words beside it matter."""
        plain, mixed = [], {}
        for w in words:
            if w.isalpha():
                plain.append(w)
                continue
            text = w[1:] if w[:1] == FIRST else " " + w
            if text[-1:].isspace() or text[:2].isspace() or not text:
                self.counts[w] = None
            else:
                mixed[w] = PRE_TOKEN.findall(text)
        self.counts.update(zip(plain, self.count([b" " + w.encode() for w in plain])))
        known = self._count_distinct(p for found in mixed.values() for p in found)
        for w, found in mixed.items():
            self.counts[w] = sum(map(known.__getitem__, found))

    def _count_distinct(self, pre_tokens: Iterable[str]) -> dict[str, int]:
        distinct = list(set(pre_tokens))
        return dict(zip(distinct, self.count([p.encode() for p in distinct])))

    def token_counts(self, texts: list[str]) -> list[int]:
        """Token counts of whole texts; special strings inside a text are one token each."""
        parts, owner, totals = [], [], [0] * len(texts)
        for i, text in enumerate(texts):
            found = self.table.special.split(text) if self.table.special else [text]
            totals[i] = len(found) - 1
            for part in found:
                if part:
                    words = part.split(" ")
                    words[0] = FIRST + words[0]
                    parts.append(words)
                    owner.append(i)
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        new = set().union(*parts).difference(self.counts)
        if new:
            self.learn(new)
        for i, words in zip(owner, parts):
            try:
                totals[i] += sum(map(self.counts.__getitem__, words))
            except TypeError:  # white space beside a space: cut the text as a whole
                found = PRE_TOKEN.findall(" ".join(words)[1:])
                known = self._count_distinct(found)
                totals[i] += sum(map(known.__getitem__, found))
        return totals


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int, folder: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the name of a byte-level BPE file; every machine finds it
    in ``folder`` or TOKENIZER_DIR.  Null texts are empty and have no token.
    Repeated rows give repeated results, other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file(tokenizer, folder))
        for batch in batches:
            for at, texts in ta.slices(batch.column(1)):
                rows = batch.column(1).slice(at, len(texts)).fill_null("").to_pylist()
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(texts)).cast(pa.int64()),
                     pa.array(np.diff(texts.offsets)), pa.array(counter.token_counts(rows), pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(id_column, text_column).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
