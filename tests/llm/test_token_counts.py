from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from screenwise.llm import queries
from screenwise.llm.bpe import tokenizer_file
from screenwise.llm.token_counts import TokenCounter, token_counts

FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(FILE))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_file(FILE))


def expected(library, texts):
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


ODD = ["", " ", "  a", "a  b", "a \n b", "\n\n", "aaaaaaaaaaa", "it's I'LL we'd", "x<|endoftext|>y <|endoftext|>",
       "<|endoftext|>", "é é  x y", "a\x1cb \x1c c", "a \x85 b", "漢字 かな 👩‍👩‍👧 1234567 ½",
       "tab\tsep \t x", "trailing   ", "word " * 3000, "z" * 5000, "\x00 ﻿", "don' t 's"]


def test_odd_texts(library, counter):
    assert counter.token_counts(ODD) == expected(library, ODD)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab 's\n\t é1.!\x1f　漢Zll"), max_size=40))
def test_any_text(library, counter, text):
    assert counter.token_counts([text]) == expected(library, [text])


def test_documents(spark, folder, library):
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    want = dict(zip([r.doc_id for r in rows], expected(library, [r.text or "" for r in rows])))
    got = queries.token_counts(spark, folder).collect()
    assert {r.doc_id: r.n_tokens for r in got} == want
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got)
    sizes = {r.doc_id: len((r.text or "").encode()) for r in rows}
    assert {r.doc_id: r.n_bytes for r in got} == sizes


def test_null_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "a b", 5), (2, "a b", 5)],
                                 "doc_id int, text string, n_tokens int")
    got = sorted(tuple(r) for r in token_counts(docs, FILE, 1).collect())
    assert got == [(1, 0, 0, False), (2, 3, 2, True), (2, 3, 2, True)]
    assert token_counts(docs.limit(0), FILE, 1).count() == 0
