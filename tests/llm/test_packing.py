from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from screenwise.llm import packing, queries
from screenwise.llm.bpe import tokenizer_file


def test_documents(spark, folder):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    ids = {d.doc_id: library.encode(d.text or "", add_special_tokens=False).ids + [0] for d in docs}
    rows = queries.packed_sequences(spark, folder).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4").tobytes()
        assert zlib.crc32(piece) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    for doc, tokens in ids.items():
        want = [(k, k * 2048, min(2048, len(tokens) - k * 2048))
                for k in range(math.ceil(len(tokens) / 2048))]
        assert sorted(pieces[doc]) == want
    least = math.ceil(sum(map(len, ids.values())) / 2048)
    assert len(sequences) <= least * 1.01 + 1


@pytest.mark.parametrize("choose", ["norm", "dot"])
def test_every_capacity_holds(choose):
    rng = np.random.default_rng(3)
    lengths = np.sort(rng.integers(1, 101, 3000))[::-1]
    sequence, offset = packing.best_fit(lengths, 100, 4, 10_000, choose)
    assert np.bincount(sequence, weights=lengths).max() <= 100
    assert np.bincount(sequence).max() <= 4
    assert np.bincount(sequence, weights=lengths ** 2).max() <= 10_000
    ends = sorted(zip(sequence, offset, lengths))
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(ends, ends[1:]))


def test_attention_capacity_binds():
    sequence, _ = packing.best_fit(np.array([5, 5, 5, 5]), 20, 20, 50)
    assert sorted(np.bincount(sequence)) == [2, 2]
    with pytest.raises(ValueError):
        packing.best_fit(np.array([30]), 20, 20, 400)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "a b", 9), (3, "a b", 9)],
                                 "doc_id long, text string, length int")
    cut = packing.token_pieces(docs, "word_bpe_49k.json", 2)
    rows = sorted((r.doc_id, r.piece, r.length) for r in packing.pack(cut, 2).collect())
    assert rows == [(1, 0, 1), (2, 0, 1), (3, 0, 2), (3, 0, 2), (3, 1, 1), (3, 1, 1)]
    assert packing.pack(packing.token_pieces(docs.limit(0), "word_bpe_49k.json", 2), 2).count() == 0


def test_words_alone_give_the_ids_of_the_text():
    path = tokenizer_file("word_bpe_49k.json")
    texts = ["ΑΣ ΑΣ. a\x1cb  c d", " é ́x", "I'LL <|endoftext|>it's 12 3\n\n4", "İI ß\x85y", "a" * 3000]
    library = Tokenizer.from_file(path)
    want = [np.array(library.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert packing.WordTokenizer(path).encode(texts) == want
