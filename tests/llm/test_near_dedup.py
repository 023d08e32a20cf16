from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from screenwise.llm import near_dedup, queries
from screenwise.operators.components import components

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_force(rows, width, percent):
    """Compare every two sets; the group of a document is its smallest reachable id."""
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} \
            if words else set()
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = len(sets[a]), len(sets[b])
            if 100 * min(x, y) >= percent * max(x, y):
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (x + y - common):
                    p, q = sorted((find(a), find(b)))
                    top[q] = p
    return {i: (len(sets[i]), find(i)) for i in sets}


def as_dict(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_matches_brute_force(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert as_dict(queries.near_duplicates(spark, folder)) == brute_force(rows, 3, 85)


def drifting_copies(n):
    """Made-up copies of one text with 0 to 30 changed words each, and odd rows."""
    rnd = random.Random(5)
    base = [f"w{rnd.randrange(5000)}" for _ in range(200)]
    rows = []
    for i in range(n):
        words = list(base)
        for _ in range(rnd.randrange(31)):
            words[rnd.randrange(200)] = f"x{rnd.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    return rows + [(n, None), (n + 1, ""), (n + 2, "One two"), (n + 3, "one\ttwo"), (n + 4, "two one"),
                   (n + 5, "  "), (n + 6, "one")]


@pytest.mark.parametrize("unit", [2_000_000, 20_000])
def test_large_group(spark, monkeypatch, unit):
    """Also when a group is too large for one task and is compared part by part."""
    monkeypatch.setattr(near_dedup, "UNIT_SHINGLES", unit)
    rows = drifting_copies(400)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(1))
    assert as_dict(near_dedup.near_duplicates(docs, 3, 85)) == brute_force(rows, 3, 85)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.without_near_duplicates(docs).count() == 0


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(3, 3)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 230)]}
    assert {r.node: r.component for r in got} == want


def test_forest_links_all_that_is_connected():
    sets = [np.arange(0, 100), np.arange(5, 105), np.arange(10, 110), np.arange(500, 600),
            np.arange(503, 603), np.arange(900, 1000)]
    values = np.concatenate(sets).astype(np.uint64)
    pairs = near_dedup.linked_pairs(values, np.cumsum([0] + [len(s) for s in sets]), 85)
    assert {frozenset(p) for p in pairs.tolist()} in (
        {frozenset((0, 1)), frozenset((1, 2)), frozenset((3, 4))},)


@pytest.mark.parametrize("percent, common, only_a, only_b", [(80, 8, 1, 1), (85, 17, 1, 2)])
def test_few_pairs_at_the_limit_miss_all_tables(percent, common, only_a, only_b):
    pairs = 20_000
    texts = []
    for i in range(pairs):
        shared = [f"s{i}x{k}" for k in range(common)]
        texts += [" ".join(shared + [f"a{i}x{k}" for k in range(only_a)]),
                  " ".join(shared + [f"b{i}x{k}" for k in range(only_b)])]
    batch = pa.record_batch([pa.array(range(2 * pairs), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    signed = near_dedup._signatures(1, near_dedup.collections_for(percent))([batch])
    parts = np.array([p for b in signed for p in b.column(4).to_pylist()])
    missed = ((parts[::2] == parts[1::2]).sum(axis=1) < 2).mean()
    assert missed < 0.0005
