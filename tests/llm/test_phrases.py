"""Collocations against counts by plain dictionaries."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from screenwise.llm import phrases
from screenwise.llm.phrases import collocations

SCHEMA = "text string, lang string, words string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def brute(rows, least, top=2000, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + longest, len(words)) + 1):
                    counts[lang or "und"][tuple(words[i:j])] += 1
    out = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        n, scored = totals[lang], []
        for p, a in often.items():
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.mark.parametrize("limit", [3, 50_000])
def test_equals_plain_counts(spark, limit):
    """Made-up texts of few words, so that phrases overlap, repeat and contain each other."""
    rng = random.Random(3)
    words = ["a", "B", "c\x01", "ä", "the", "The", "of", "x-y", "|"]
    ends = [" ", "  ", "\t", " ", " ", ". ", "\n", ",", "\x0b"]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None]))
            for _ in range(300)]
    rows += [(None, "en"), ("", None), ("one very common passage of many words " * 5, "en")] * 30
    docs = spark.createDataFrame([(t, lang, "x") for t, lang in rows], SCHEMA)
    got = collocations(docs, least=20, top=40, suffixes_per_prefix=limit).collect()
    assert {tuple(r) for r in got} == brute(rows, 20, 40)


def test_documents_of_the_tables(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    assert {tuple(r) for r in collocations(docs, least=30).collect()} == brute(rows, 30)


def test_no_words_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert collocations(spark.createDataFrame([(None, None, ""), ("  \n", "en", "")], SCHEMA)).isEmpty()


def test_a_very_long_text(spark):
    docs = spark.createDataFrame([("two words, " * 400_000, "en", "")], SCHEMA)
    assert [tuple(r)[1:6] for r in collocations(docs).collect()] == [(1, "two words", 400_000, 400_000, 400_000)]


def test_more_partitions_send_no_more_counts(spark):
    """Each core sends a phrase once, however many partitions hold it."""
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(40 * cores, numPartitions=4 * cores).selectExpr("'en' AS lang", "'one two three' AS text")
    marks = []
    for _ in range(3):
        marks.append(phrases._frequent(docs, 20, marks))
    sent = phrases._suffixes(docs, marks, 3).collect()
    totals = Counter()
    for row in sent:
        totals[row.suffix] += row.n
    n = 40 * cores
    assert totals == {"": 3 * n, "one two three": n, "two three": n, "three": n}
    assert len(sent) <= len(totals) * cores
