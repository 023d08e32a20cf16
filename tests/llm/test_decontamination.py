from __future__ import annotations

import re
from collections import Counter

from screenwise.llm import decontamination, queries

WORD = re.compile(r"[^\W_]+")


def brute_force(docs, items):
    """Best similarity of every item and document over all windows of the item's size."""
    found = {}

    def bag(words):
        return Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))

    bags = {doc: bag(words).keys() for doc, words in docs.items()}
    for item, text in items:
        want = WORD.findall((text or "").lower())
        if len(want) < 5:
            continue
        of_item = bag(want)
        for doc, words in docs.items():
            if of_item.keys().isdisjoint(bags[doc]):
                continue
            for at in range(max(1, len(words) - len(want) + 1)):
                window = bag(words[at:at + len(want)])
                alike = sum((window & of_item).values()) / sum((window | of_item).values())
                if alike >= 0.8:
                    found[doc, item] = max(alike, found.get((doc, item), 0))
    return found


def as_dict(df):
    rows = df.collect()
    assert len(rows) == len({(r.doc_id, r.item_id) for r in rows})
    return {(r.doc_id, r.item_id): round(r.similarity, 9) for r in rows}


def rounded(found):
    return {k: round(v, 9) for k, v in found.items()}


def test_matches_brute_force(spark, folder):
    docs = {r.doc_id: WORD.findall((r.text or "").lower())
            for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = brute_force(docs, items)
    assert want
    assert as_dict(queries.benchmark_passages(spark, folder)) == rounded(want)


def test_edited_passages_and_odd_rows(spark):
    """Made-up passages with one changed word, cut ends, repeats and other letter case."""
    item = " ".join(f"word{i}" for i in range(60))
    edited = item.replace("word30 ", "other ")
    rows = [(1, f"before {edited} after"), (2, item.upper().replace(" ", ", ")), (3, item[:420]), (4, item[60:]),
            (5, None), (6, ""), (7, "a b c d e a b c d e a b c d e"), (8, "a b c d e a b c d e"), (9, "nothing here"),
            (2, item.upper().replace(" ", ", ")), (10, item[:200] + " " + "x " * 50 + item[200:])]
    items = [(1, item), (2, "a b c d e a b c d e"), (3, None), (4, "the end"), (1, item)]
    docs = spark.createDataFrame([r + (0,) for r in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force({i: WORD.findall((t or "").lower()) for i, t in rows}, items)
    assert as_dict(decontamination.benchmark_passages(docs, bench)) == rounded(want)
    kept = decontamination.without_benchmark(docs, bench).select("doc_id").collect()
    assert {r.doc_id for r in kept} == {r[0] for r in rows} - {d for d, _ in want}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontamination.benchmark_passages(docs.limit(0), bench).count() == 0
    assert decontamination.benchmark_passages(docs, bench.limit(0)).count() == 0


def test_only_items_with_a_shared_shingle_are_compared(spark, monkeypatch):
    """Made-up items of equal length: each document holds one, so pairs grow with documents alone."""
    texts = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(300)]
    seen = {}
    store = decontamination.stored
    monkeypatch.setattr(decontamination, "stored", lambda df, name: seen.setdefault(name, store(df, name)))
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.benchmark_passages(docs, docs.withColumnRenamed("doc_id", "item_id"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(300)}
    assert seen["likely"].count() == 300
