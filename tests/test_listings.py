"""Listings and searches against their SQL statements; identifier matching by brute force."""

from __future__ import annotations

import datetime as dt

import pytest

from screenwise.operators import listings
from screenwise.plans import queries
from screenwise.sources.tables import Tables
from tests.conftest import assert_same, duck, store

STORES = ["sf0.01", "odd"]

CASES = [
    ("list_stations_categories", listings.LIST_STATIONS_CATEGORIES_SQL),
    ("lookup_values", listings.LOOKUP_VALUES_SQL),
    ("staff_by_role", listings.STAFF_BY_ROLE_SQL),
    ("field_agents", listings.FIELD_AGENTS_SQL),
    ("staff_profiles", listings.STAFF_PROFILES_SQL),
    ("staff_role_lists", listings.STAFF_ROLE_LISTS_SQL),
    ("audit_trail", listings.AUDIT_TRAIL_SQL),
    ("failed_login_attempts", listings.FAILED_LOGIN_ATTEMPTS_SQL),
    ("person_profiles", listings.PERSON_PROFILES_SQL),
    ("has_visits", listings.HAS_VISITS_SQL),
    ("search_persons", listings.SEARCH_PERSONS_SQL),
    ("suggest_persons", listings.SUGGEST_PERSONS_SQL),
    ("person_directory", listings.PERSON_DIRECTORY_SQL),
    ("visit_history", listings.VISIT_HISTORY_SQL),
    ("recent_hypertension", listings.RECENT_HYPERTENSION_SQL),
    ("recent_overweight", listings.RECENT_OVERWEIGHT_SQL),
    ("visit_preview", listings.VISIT_PREVIEW_SQL),
]


@pytest.mark.parametrize("name", STORES)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, query, sql):
    base = store(name)
    df = getattr(queries, query)(spark, base)
    assert_same(df, duck(base), sql)


def test_unknown_lookup_is_an_error(spark):
    with pytest.raises(ValueError):
        queries.lookup_values(spark, store("sf0.01"), test="cholesterol")


def test_short_suggest_term_gives_nothing(spark):
    assert queries.suggest_persons(spark, store("sf0.01"), term=" m ").count() == 0


def test_resolve_identifiers_brute_force(spark):
    as_of = dt.datetime(2025, 7, 1)
    # Made-up staff rows for the test: mixed-case e-mail, a shared phone, a
    # locked and an inactive member.
    staff = [
        (1, "a@x.org", "ann", "0700", True, None),
        (2, "B@x.org", "bob", "0700", True, None),
        (3, "c@x.org", "cat", "0711", True, dt.datetime(2026, 1, 1)),
        (4, "d@x.org", "dan", "0722", False, None),
        (5, "e@x.org", "eve", "0733", None, dt.datetime(2020, 1, 1)),
        (6, "f@x.org", "fay", None, True, dt.datetime(2020, 1, 1)),
    ]
    sdf = spark.createDataFrame(staff, "id long, email string, user_name string, "
                                "phone_number string, status boolean, lockout_end timestamp_ntz")
    idents = ["a@x.org", "A@X.ORG", "b@x.org", "B@x.org", "0700", "cat", "dan", "FAY", "nobody",
              "F@X.ORG", "eve"]
    idf = spark.createDataFrame([(i,) for i in idents], "identifier string")
    got = {r.identifier: r.user_id for r in
           listings.resolve_identifiers(Tables(spark, None, {"staff": sdf}), idf,
                                        as_of.isoformat(sep=" ")).collect()}
    want = {}
    for i in set(idents):
        ids = [s[0] for s in staff
               if i.lower() in (s[1], s[2], s[3]) and s[4] is True
               and (s[5] is None or s[5] < as_of)]
        want[i] = min(ids) if ids else None
    assert got == want


def test_ranks_within_split_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from screenwise.operators.ids import ranks_within

    # Made-up rows: key 1 holds most rows, so range partitioning splits it.
    rows = [(1 if i % 5 else 2 + i % 7, i % 13, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, t long, id long")
    order = [F.col("t").desc(), F.col("id").desc()]
    got = ranks_within(df, "k", order, partitions=16)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(tuple(r) for r in got.select("k", "t", "id", "rank").collect()) == \
        sorted(tuple(r) for r in want.select("k", "t", "id", "rank").collect())
