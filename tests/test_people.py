"""Health records, cohorts, duplicates, keys, look-ups and exports about people."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from screenwise.operators import cohorts, duplicates, health_record, listings, quality, risk
from screenwise.operators.ids import previous_within, running_within
from screenwise.plans import maintenance, queries
from screenwise.plans.store import StoreWriter
from screenwise.sources.tables import load_tables
from tests.conftest import assert_same, duck, store

CASES = [
    (queries.latest_test_results, health_record.LATEST_TEST_RESULTS_SQL),
    (queries.result_progression, health_record.RESULT_PROGRESSION_SQL),
    (queries.yearly_return_rates, cohorts.YEARLY_RETURN_RATES_SQL),
    (queries.possible_duplicate_persons, duplicates.POSSIBLE_DUPLICATE_PERSONS_SQL),
    (queries.persons_by_id, listings.PERSONS_BY_ID_SQL),
    (queries.audit_trail_by_user, listings.AUDIT_TRAIL_BY_USER_SQL),
    (queries.audit_trail_by_action, listings.AUDIT_TRAIL_BY_ACTION_SQL),
    (queries.audit_trail_by_date_range, listings.AUDIT_TRAIL_BY_DATE_RANGE_SQL),
    (maintenance.enforce_table_keys, quality.ENFORCE_TABLE_KEYS_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, name, query, sql):
    assert_same(query(spark, store(name)), duck(store(name)), sql)


def altered(spark, table, rows, **defaults):
    """Rows made up for the test in the columns of a stored table."""
    schema = load_tables(spark, store("sf0.001")).table(table).schema
    base = {"deleted": False, "status": True} | defaults
    return spark.createDataFrame([tuple((base | r).get(f.name) for f in schema) for r in rows], schema)


def person(k, **more):
    return {"id": k, "gender_id": 1, "category_id": 1, "station_id": 1} | more


def test_a_visit_loaded_twice_counts_once(spark):
    when = F.lit("2024-01-01").cast("timestamp_ntz")
    db = load_tables(spark, store("sf0.001"))
    visit = {"id": 7, "client_id": 1, "bp_id": 1, "bmi_id": 1, "rbs_id": 1}
    db = db.replace(persons=altered(spark, "persons", [person(1)]),
                    visits=altered(spark, "visits", [visit, visit]).withColumn("posted_on", when))
    row = risk.person_risk(db).first()
    assert row.total_visits == 1 and row.risk_score in (0, 35, 70, 100)


def test_long_chains_and_a_common_phone_form_one_group_each(spark):
    chain = [person(k, id_number=f"0{k // 2} ", phone_number=f"+25470000{(k + 1) // 2:04d}") for k in range(2, 200)]
    common = [person(1000 + k, phone_number="0722-111-222") for k in range(500)]
    single = [person(5000, id_number=" 0 ", phone_number="12345"), person(5001, id_number="000", phone_number="12345")]
    db = load_tables(spark, store("sf0.001"))
    db = db.replace(persons=altered(spark, "persons", chain + common + single))
    got = duplicates.possible_duplicate_persons(db).collect()
    assert Counter((r.group_id, r.group_size) for r in got) == {(2, 198): 198, (1000, 500): 500}


def test_latest_result_with_ties_copies_and_tests_not_done(spark):
    db = load_tables(spark, store("sf0.001"))
    labels = spark.createDataFrame(
        [("bp", 1, "NORMAL "), ("bp", 2, "NOT DONE"), ("bp", 3, "HIGH"), ("bp", 4, " ")], "test string, id bigint, title string")
    visits = [{"id": 1, "client_id": 1, "bp_id": 1}] * 2 + [{"id": 2, "client_id": 1, "bp_id": 3}]
    visits += [{"id": k, "client_id": 1, "bp_id": b} for k, b in ((3, 2), (4, 4), (5, 9), (6, None))]
    none = {t: db.table(t).limit(0) for t in ("lab_findings", "oncology_findings")}
    db = db.replace(result_labels=labels, persons=altered(spark, "persons", [person(1)]),
                    visits=altered(spark, "visits", visits), **none)
    assert [tuple(r) for r in health_record.latest_test_results(db).collect()] == [(1, "bp", "HIGH", None, 2)]
    assert [tuple(r) for r in health_record.result_progression(db).collect()] == [("bp", "NORMAL", "HIGH", 1, 1)]


def test_tasks_of_health_records_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(health_record, "ROWS_PER_TASK", 100, raising=False)
    db = load_tables(spark, store("sf0.001"))
    visits = [{"id": k, "client_id": 1 if k % 2 else k, "bp_id": 1} for k in range(1, 5001)]
    none = {t: db.table(t).limit(0) for t in ("lab_findings", "oncology_findings")}
    db = db.replace(visits=altered(spark, "visits", visits), persons=altered(spark, "persons", [person(k) for k in range(1, 5001)]), **none)
    got = health_record.latest_test_results(db)
    assert got.rdd.getNumPartitions() >= 50
    assert Counter(r.results for r in got.collect()) == {2500: 1, 1: 2500}


def test_a_year_without_returners_has_a_row(spark):
    db = load_tables(spark, store("sf0.001"))
    times = spark.createDataFrame([(1, "2020-02-01"), (1, "2023-05-05"), (2, "2021-03-03")], "client_id bigint, t string")
    visits = altered(spark, "visits", [{"id": 1}]).drop("client_id", "posted_on").crossJoin(
        times.select("client_id", F.col("t").cast("timestamp_ntz").alias("posted_on")))
    got = cohorts.yearly_return_rates(db.replace(visits=visits, persons=altered(spark, "persons", [person(1), person(2)])))
    assert {tuple(r) for r in got.collect()} == {
        (2020, 2020, 1, 1, 100.0), (2020, 2021, 1, 0, 0.0), (2020, 2022, 1, 0, 0.0), (2020, 2023, 1, 1, 100.0),
        (2021, 2021, 1, 1, 100.0), (2021, 2022, 1, 0, 0.0), (2021, 2023, 1, 0, 0.0)}


def test_rare_traits_are_left_out_and_keys_need_the_secret(spark):
    db = load_tables(spark, store("sf0.001"))
    people = [person(k, gender_id=1) for k in range(4)] + [person(k, gender_id=2) for k in range(10, 15)]
    visits = [{"id": k, "client_id": p["id"], "bp_id": None} for k, p in enumerate(people * 2)]
    db = db.replace(persons=altered(spark, "persons", people), visits=altered(spark, "visits", visits))
    got = cohorts.deidentified_visits(db, secret=b"made up for the test").collect()
    keys = [hmac.new(b"made up for the test", str(k).encode(), hashlib.sha256).hexdigest() for k in range(10, 15)]
    assert Counter(r.person_key for r in got) == dict.fromkeys(keys, 2)
    assert not {r.person_key for r in cohorts.deidentified_visits(db).collect()} & set(keys)


def test_written_tables_keep_their_keys(spark, monkeypatch):
    runs = []
    finish = StoreWriter.finish
    monkeypatch.setattr(StoreWriter, "finish", lambda self: runs.append(finish(self)) or runs[-1])
    maintenance.enforce_table_keys(spark, store("odd"))
    before, after = load_tables(spark, store("odd")), runs[0]
    assert quality.orphan_report(after).where("table_name IN ('persons', 'visits', 'lab_findings', 'oncology_findings')"
                                              " AND orphans > 0").isEmpty()
    for table in ("persons", "visits", "lab_findings", "oncology_findings"):
        kept = after.table(table)
        assert kept.groupBy("id").count().where("count > 1").isEmpty()
        assert kept.exceptAll(before.table(table)).isEmpty()


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_sums_and_previous_values_cross_partitions(spark, partitions):
    rows = [("hot", k) for k in range(500)] + [(f"k{k % 40}", k) for k in range(200)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    want, last, total = set(), {}, Counter()
    for k, v in sorted(rows):
        total[k] += v
        want.add((k, v, total[k], last.get(k)))
        last[k] = v
    sums = running_within(df, "k", [F.col("v")], {"total": F.col("v")}, partitions)
    assert {tuple(r) for r in previous_within(sums, "k", [F.col("v")], "v", partitions=partitions).collect()} == want
