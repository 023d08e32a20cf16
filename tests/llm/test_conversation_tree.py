"""The prefix tree against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import pytest

from screenwise.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn int, role string, text string, place string"


def brute(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, said in conversations.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv)
    below = {}
    for path in sorted(members, key=len, reverse=True):
        next_ones = [p for p in members if len(p) == len(path) + 1 and p[:-1] == path]
        chars = len(path[-1][1]) if path else 0
        below[path] = (len(next_ones), sum(below[p][1] for p in next_ones) or 1,
                       (len(members[path]) - 1) * chars + sum(below[p][2] for p in next_ones))
    out = set()
    for path, convs in members.items():
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        out.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                 *below[path], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def tree(spark, conversations, **options) -> set[tuple]:
    rows = [(c, k, r or None, t or None, "x") for c, said in conversations.items()
            for k, (r, t) in enumerate(said)]
    random.Random(5).shuffle(rows)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_tree(spark.createDataFrame(rows, SCHEMA), every, **options).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


@pytest.mark.parametrize("size", [3, 40, 100_000])
def test_equals_a_dictionary_of_prefixes(spark, size):
    """Made-up turns: shared beginnings, copies, empty turns and conversations without turns."""
    rng = random.Random(2)
    said = [("user", "a"), ("bot", "a"), ("user", "längere Frage"), ("", ""), ("user", "b c")]
    conversations = {c: [rng.choice(said[:2 + d]) for d in range(rng.randrange(5))] for c in range(-3, 120)}
    conversations |= {c: [said[2]] * 30 for c in range(200, 230)}  # one common conversation
    assert tree(spark, conversations, container_turns=size) == brute(conversations)


def test_a_common_end_is_hashed_over_all_its_conversations(spark):
    conversations = {c: [("user", "hello")] for c in range(2500)}
    got = tree(spark, conversations, container_turns=10)
    assert got == brute(conversations)


def test_repeated_rows_null_turns_and_empty_tables(spark):
    rows = [(1, None, "user", "first", ""), (1, 2, "user", "then", ""), (1, 2, "user", "then", ""),
            (None, 1, "user", "nobody", "")]
    got = conversation_tree(spark.createDataFrame(rows, SCHEMA))
    assert {(r.depth, r.saved_tokens) for r in got.collect()} == {(0, 0), (1, 0), (2, 0), (3, 0)}
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_a_very_long_conversation_spreads_over_heads(spark):
    conversations = {1: [("user", str(k)) for k in range(300)], 2: [("user", "0"), ("user", "x" * 100_000)]}
    assert tree(spark, conversations, container_turns=20) == brute(conversations)


def test_conversations_of_the_tables(spark, folder):
    turns = spark.read.parquet(os.path.join(folder, "conversations.parquet"))
    small = conversation_tree(turns, container_turns=30)
    assert sorted(small.collect(), key=str) == sorted(conversation_tree(turns).collect(), key=str)
