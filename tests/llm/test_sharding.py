"""Shards: whole groups, gapless slots, nearly equal sizes, and few shards of a given capacity."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from screenwise.llm.sharding import best_fit_decreasing, into_shards, sharded


def plain_best_fit(sizes, capacity):
    rooms, out = [], []
    for size in sizes:
        fits = [(room, k) for k, room in enumerate(rooms) if room >= size]
        k = min(fits)[1] if fits else len(rooms)
        if not fits:
            rooms.append(capacity)
        rooms[k] -= size
        out.append(k)
    return out, len(rooms)


@pytest.mark.parametrize("seed", range(5))
def test_the_tree_finds_the_tightest_shard(seed):
    rng = random.Random(seed)
    sizes = sorted((rng.choice([rng.randrange(1, 30), rng.randrange(1, 500)]) for _ in range(800)), reverse=True)
    assert best_fit_decreasing(sizes, 500) == plain_best_fit(sizes, 500)


def test_a_huge_group_has_a_shard_of_its_own():
    shards = into_shards([1000] + [10] * 90, 4)
    assert shards[0] not in shards[1:]
    assert sorted(shards[1:].count(s) for s in set(shards[1:])) == [30, 30, 30]


def check(rows, shards=None):
    by_shard, by_text = defaultdict(list), defaultdict(set)
    for r in rows:
        by_shard[r.shard].append(r)
        by_text[r.text_crc32, r.size].add(r.shard)
    for held in by_shard.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
    assert all(len(s) == 1 for s in by_text.values())
    return {s: sum(r.size for r in held) for s, held in by_shard.items()}


def test_documents_of_the_tables(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    rows = sharded(docs, shards=6).collect()
    assert len(rows) == docs.count()
    sizes = check(rows)
    assert len(sizes) == 6
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 6


def test_odd_rows_and_fixed_capacity(spark):
    texts = [None, "", "é" * 50_000] + ["same text"] * 40 + [f"text {k}" for k in range(200)]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(7, "same text", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = sharded(docs, shards=3).collect()
    assert len(got) == len(rows)
    sizes = check(got)
    assert sizes[next(r.shard for r in got if r.size == 100_008)] == 100_008
    small = docs.where("doc_id <> 2")
    sizes = check(sharded(small, capacity=1000).collect())
    assert max(sizes.values()) <= 1000 and len(sizes) <= -(-sum(sizes.values()) // 1000) + 1
    with pytest.raises(ValueError):
        sharded(docs, capacity=1000)
    assert sharded(docs.limit(0), shards=3).isEmpty()
