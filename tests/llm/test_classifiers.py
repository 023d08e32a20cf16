"""Held-out accuracy of the three classifiers, and what they give for odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from screenwise.llm import languages, quality, queries, toxicity
from screenwise.llm import textarrays as ta
from tests.conftest import data_root

ODD = [(1, None, 0.5), (2, "", 0.5), (3, " \n\t ", 0.5), (4, "12 -- ½", 0.5), (5, "x" * 3_000_000, 0.5),
       (6, "the end", 0.5), (6, "the end", 0.5)]


def held_out_rate(spark, query, label):
    """Share of held-out labelled documents that are predicted as labelled."""
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = query(spark, folder)
    assert scored.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert len(rows) > 800
    return np.mean([r.predicted == r[label] for r in rows])


def test_quality_held_out(spark):
    assert held_out_rate(spark, queries.quality_scores, "quality") > 0.98


def test_toxicity_held_out(spark):
    assert held_out_rate(spark, queries.toxicity_scores, "toxic") > 0.95


def test_language_held_out(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98


@pytest.mark.parametrize("name", ["quality_scores", "toxicity_scores", "document_languages"])
def test_all_rows_of_both_folders(spark, folder, name):
    got = getattr(queries, name)(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score double")
    labels = spark.createDataFrame(
        [(3, 1, 0, "a"), (4, 0, 1, "b"), (6, 1, None, None)],
        "doc_id long, quality int, toxic int, lang string")
    for got in (quality.quality_scores(docs, labels), toxicity.toxicity_scores(docs, labels)):
        rows = got.collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    found = {r.doc_id: r for r in languages.languages_of(docs, labels).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1, 2, 3, 4))
    assert found[5].lang_pred in ("a", "b")


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score double")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int, lang string")
    assert {r.predicted for r in toxicity.toxicity_scores(docs, labels).collect()} == {0}
    assert quality.quality_scores(docs, labels).count() == len(ODD)
    assert {r.lang_pred for r in languages.languages_of(docs, labels).collect()} == {"und"}
    assert quality.of_good_quality(docs.limit(0), labels).count() == 0


def test_mixed_text_has_both_languages():
    a, b = "this is the house that we have", "das ist ein haus und wir haben"
    model = languages.fit([a, b], ["en", "de"])
    shares = model.mixtures(ta.texts_of([a * 5, b * 5, (a + " ") * 10 + (b + " ") * 10]))
    assert shares[0].tolist() == [0, 1] and shares[1].tolist() == [1, 0]
    assert np.allclose(shares[2], 0.5, atol=0.1)


def test_mixed_text_has_all_its_languages():
    texts = ["this is the house that we have", "das ist ein haus und wir haben", "il y a une maison que nous avons",
             "kuka tulee taloon joka on meidän", "ktoś przyszedł czyli dom jest nasz"]
    model = languages.fit(texts, ["en", "de", "fr", "fi", "pl"])
    shares = model.mixtures(ta.texts_of([" ".join((t + " ") * 10 for t in texts[:n]) for n in (3, 4, 5)]))
    assert (shares > 0.1).sum(axis=1).tolist() == [3, 4, 5]


def test_unseen_misspelling_scores_like_its_relatives():
    rng = np.random.default_rng(2)
    plain = [" ".join(rng.choice(["house", "river", "green", "walk", "seven", "cloud"], 20)) for _ in range(200)]
    model = toxicity.fit([p + " horrible" * (i % 2) for i, p in enumerate(plain)], [i % 2 for i in range(200)])
    clean, bad = model.score(ta.texts_of(["walk to the river", "walk to the horribble river"]))
    assert clean < 0.5 and bad > 0.7


def test_only_measures_of_long_texts_leave_the_executors(spark):
    docs = spark.createDataFrame([(k, f"word{k} " * 150_000) for k in range(4)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(4)], "doc_id long, quality int")
    rows, values = quality.measured_sample(docs, labels, per_class=10)
    assert rows.shape == (4, len(quality.MEASURES)) and values.tolist() == [0, 1, 0, 1]
    np.testing.assert_allclose(rows, quality.measures(ta.texts_of([f"word{k} " * 150_000 for k in range(4)])))
