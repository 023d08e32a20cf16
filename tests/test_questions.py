"""Question tagging, logs and rating totals against their SQL statements."""

from __future__ import annotations

import pytest

from screenwise.operators import questions
from screenwise.plans import ingest_jobs, queries
from screenwise.sources.tables import Tables
from tests.conftest import assert_same, duck, store

STORES = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", STORES)
def test_tag_questions(spark, name):
    assert_same(queries.tag_questions(spark, store(name)), duck(store(name)),
                questions.TAG_QUESTIONS_SQL)


@pytest.mark.parametrize("name", STORES)
def test_feedback_stats(spark, name):
    assert_same(queries.feedback_stats(spark, store(name)), duck(store(name)),
                questions.FEEDBACK_STATS_SQL)


@pytest.mark.parametrize("name", STORES)
def test_log_questions(spark, name):
    assert_same(ingest_jobs.log_questions(spark, store(name)), duck(store(name)),
                questions.LOG_QUESTIONS_SQL)


def test_tag_rules_on_made_up_questions(spark):
    # Made-up questions for the test.
    rows = [
        (1, '{"query": "High risk employees"}'),
        (2, '{"query": "abnormal bp in 3 visits"}'),
        (3, '{"query": "CONSECUTIVE12 abnormal weight"}'),
        (4, '{"query": "report for port users, all time"}'),
        (5, '{"query": "show healthy dependants"}'),
        (6, '{"query": "consecutive visits"}'),
        (7, '{"query": "headcount'),
        (8, '{"query": "consecutive 3 elevated bp"}'),
    ]
    subs = spark.createDataFrame(
        [(s, "question", b) for s, b in rows], "seq long, kind string, body string")
    got = {r.seq: r for r in questions.tag_questions(Tables(spark, None), subs).collect()}
    assert got[1].intent == "risk_query" and got[1].category == "EMPLOYEE"
    assert got[1].abnormal_only is True
    assert got[2].intent == "health_query" and got[2].risk_level == "LOW"
    assert got[2].condition == "BP" and got[2].min_visits == 3
    # 'abnormal' contains 'normal', so the health intent outranks the consecutive one.
    assert got[3].consecutive_count == 12 and got[3].intent == "health_query"
    assert got[8].consecutive_count == 3 and got[8].intent == "consecutive_abnormal"
    assert got[3].condition == "BMI"
    assert got[4].category == "PORT USER" and got[4].period == "all"
    assert got[5].intent == "health_query" and got[5].category == "DEPENDENT"
    assert got[6].consecutive_count == 2 and got[6].min_visits is None
    assert 7 not in got
