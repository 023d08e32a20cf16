"""Packing tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the
sum of squared lengths, as attention stays within a document).  Each piece of
a document goes to the open sequence that has room in all three and fits it
best, by the norm of what would be left or by the dot product of demand and
room.  Pieces are placed from the longest to the shortest, in groups small
enough for one task; a group closes thousands of sequences, so that its one
unfilled end does not count.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.llm import textarrays as ta
from screenwise.llm.bpe import MergeTable, tokenizer_file
from screenwise.sources.scratch import stored

#: Pieces that are packed together in one task.
GROUP_PIECES = 20_000

#: What counts as one pre-token in this family of vocabularies.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

#: The last character of the Latin blocks, none of which composes with another.
LATIN_END = "\u024f"

#: Words whose tokens a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_500_000


class WordTokenizer:
    """Token ids as the tokenizers library gives them, worked out once for each new word.

    For lower-casing tokenizers whose tokens never reach over white space.
    Words in Latin script are merged here, all new ones at once; any other
    word, where normal forms and cases are intricate, goes to the library.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.table = MergeTable(path)
        self.ids: dict[str, bytes] = {}

    def _merged(self, pre_tokens: list[str]) -> dict[str, bytes]:
        tokens, owner = self.table.merge([p.encode() for p in pre_tokens])
        flat = tokens[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pre_tokens)))).tolist()
        return {p: flat[a:b] for p, a, b in zip(pre_tokens, [0, *ends], ends)}

    def learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``."""
        plain, mixed, other = {}, {}, []
        for w in words:
            if "|>" in w or not w.isascii() and max(w) > LATIN_END:
                other.append(w)
                continue
            lower = w.lower()
            if lower.isalpha():
                plain[w] = lower
            else:
                mixed[w] = PRE_TOKEN.findall(lower)
        distinct = {*plain.values(), *(p for found in mixed.values() for p in found)}
        # A pre-token is a word of its own, so it may be known without the comma beside it.
        known = {p: self.ids[p] for p in distinct if p in self.ids}
        known |= self._merged(list(distinct.difference(known)))
        self.ids.update(known)
        self.ids.update((w, known[p]) for w, p in plain.items())
        self.ids.update((w, b"".join([known[p] for p in found])) for w, found in mixed.items())
        for w, e in zip(other, self.library.encode_batch_fast(other, add_special_tokens=False)):
            self.ids[w] = np.array(e.ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        parts = [t.split(" ") for t in texts]
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        new = set().union(*parts).difference(self.ids)
        if new:
            self.learn(new)
        return [b"".join(map(self.ids.__getitem__, words)) for words in parts]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, tokens: int, end_id: int = 0,
                 folder: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Tokenize, add ``end_id`` to each document, and cut what is longer than ``tokens``.

    A null text is empty: one piece with the end id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer_file(tokenizer, folder))
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at, texts in ta.slices(batch.column(1)):
                names = batch.column(0).slice(at, len(texts)).to_pylist()
                rows = batch.column(1).slice(at, len(texts)).fill_null("").to_pylist()
                out = []
                for name, ids in zip(names, encoder.encode(rows)):
                    ids += end
                    for k, begin in enumerate(range(0, len(ids), 4 * tokens)):
                        piece = ids[begin:begin + 4 * tokens]
                        out.append((name, k, begin // 4, len(piece) // 4, zlib.crc32(piece)))
                doc, k, start, length, crc = zip(*out)
                yield pa.record_batch(
                    [pa.array(doc, pa.int64()), pa.array(k, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(id_column, text_column).mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, tokens: int, documents: int, attention: int,
             choose: str = "norm", weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
             ) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must be descending.

    ``choose`` is "norm" (least room left) or "dot" (demand and room most alike).
    """
    if len(lengths) and (lengths[0] > tokens or lengths[0] ** 2 > attention or documents < 1):
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    capacity = np.array([tokens, documents, attention], dtype=float)
    demands = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / capacity[:, None]
    scale = np.array(weights)[:, None]
    room = np.empty((3, 1024))
    number = np.empty(1024, dtype=np.int64)
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    used = np.zeros(len(lengths), dtype=np.int64)
    count = made = 0
    smallest = demands[:, -1:] if len(lengths) else None
    slack = 1e-12
    for i in range(len(lengths)):
        demand = demands[:, i:i + 1]
        at = -1
        if count:
            left = room[:, :count] - demand
            fits = (left >= -slack).all(axis=0)
            score = ((left * left * scale).sum(axis=0) if choose == "norm"
                     else -(room[:, :count] * demand * scale).sum(axis=0))
            score[~fits] = np.inf
            at = int(np.argmin(score))
            if not fits[at]:
                at = -1
        if at < 0:
            if count == len(number):
                room = np.concatenate([room, np.empty_like(room)], axis=1)
                number = np.concatenate([number, np.empty_like(number)])
            at, count = count, count + 1
            room[:, at], number[at] = 1.0, made
            made += 1
        room[:, at] -= demand[:, 0]
        sequence[i] = number[at]
        offset[i] = used[number[at]]
        used[number[at]] += lengths[i]
        if (room[:, at:at + 1] < smallest - slack).any():  # nothing that follows fits
            count -= 1
            room[:, at], number[at] = room[:, count], number[count]
    return sequence, offset


def pack(pieces: DataFrame, tokens: int, documents: int | None = None,
         attention: int | None = None, choose: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Without ``documents`` or ``attention`` the token capacity alone binds.
    The result is the same whatever the order of the rows.
    """
    documents = documents or tokens
    attention = attention or tokens * tokens
    pieces = stored(pieces, "pieces")
    groups = pieces.count() // GROUP_PIECES + 1

    def run(key: tuple, group: pa.Table) -> pa.Table:
        group = group.drop_columns(["_group"]).sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(
            group.column("length").to_numpy(), tokens, documents, attention, choose)
        sequence += key[0].as_py() << 32
        return group.append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(run, schema + ", sequence_id long, offset long")
