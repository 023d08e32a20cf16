"""Physical plans: no Python UDFs, no Cartesian or nested-loop joins, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from screenwise.functions.filters import Filters
from screenwise.plans import queries
from tests.conftest import store

READ_ONLY = [name for name, fn in inspect.getmembers(queries, inspect.isfunction)
             if fn.__module__ == queries.__name__]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_or_cartesian_operators(spark, name):
    plan = _plan(getattr(queries, name)(spark, store("sf0.01")))
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


def test_date_bounds_reach_the_visit_scan(spark):
    df = queries.visits_by_category(spark, store("sf0.01"), "2021-01-01", "2021-06-30")
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line
             and "posted_on" in line]
    assert scans and all("PushedFilters" in s and "posted_on" in s.split("PushedFilters")[1]
                         for s in scans)


def test_scans_read_only_needed_columns(spark):
    df = queries.daily_participation(spark, store("sf0.01"), Filters(category="EMPLOYEE"))
    plan = _plan(df)
    visit_scans = [line for line in plan.splitlines() if "FileScan parquet" in line
                   and "visits.parquet" in line]
    assert visit_scans
    for line in visit_scans:
        schema = line.split("ReadSchema:")[1]
        assert "weight" not in schema and "bmi_value" not in schema


def test_results_do_not_depend_on_partitioning(spark):
    base = store("sf0.01")
    first = sorted(map(tuple, queries.person_risk(spark, base).collect()), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, queries.person_risk(spark, base).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == again


def test_month_layout_prunes_partitions_and_keeps_results(spark):
    from screenwise.operators import reports
    from screenwise.plans.store import StoreWriter
    from screenwise.sources.tables import load_tables

    db = load_tables(spark, store("sf0.01"))
    writer = StoreWriter(spark, db, "month_layout_test", month_layout=True)
    writer.replace("visits", db.visits)
    by_month = writer.finish()
    assert "posted_month" in by_month.visits.columns
    flat = reports.visits_by_category(db, "2021-03-01", "2021-05-31")
    pruned = reports.visits_by_category(by_month, "2021-03-01", "2021-05-31")
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, pruned.collect()))
    scans = [line for line in _plan(pruned).splitlines() if "FileScan parquet" in line
             and "posted_month" in line]
    assert scans and "PartitionFilters: [isnotnull(posted_month" in scans[0]
    all_rows = sorted(map(tuple, reports.dashboard_overview(db).collect()))
    assert all_rows == sorted(map(tuple, reports.dashboard_overview(by_month).collect()))


def test_last_visits_are_limited_before_the_shuffle(spark):
    plan = _plan(queries.person_risk(spark, store("sf0.01")))
    lines = plan.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(client_id" in line]
    # A limit below (after, in the printed tree) some exchange: the partial limit runs map-side.
    assert len(limits) >= 2 and any(e < lim for e in exchanges for lim in limits)


def _ancestors(lines: list[str], i: int) -> list[str]:
    """Operators above line ``i`` of a printed plan, nearest first."""
    def depth(line: str) -> int:
        return next((k for k, c in enumerate(line) if c not in " :+-"), len(line))
    found, at = [], depth(lines[i])
    for line in reversed(lines[:i]):
        if depth(line) < at:
            found.append(line)
            at = depth(line)
    return found


@pytest.mark.parametrize("name", [
    "person_risk", "abnormal_reading_counts", "population_health", "recent_abnormal_pattern",
    "vital_status_history", "persons_by_station", "persons_by_category", "persons_by_gender",
    "daily_participation", "daily_summary", "summary_metrics", "participation_periods"])
def test_visits_are_reduced_before_persons_join(spark, name):
    """With persons too large to broadcast, no join brings one person's visits together."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12000")
    try:
        lines = _plan(getattr(queries, name)(spark, store("sf0.01"))).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "visits.parquet" in line]
    assert scans
    for i in scans:
        above = _ancestors(lines, i)
        joins = [k for k, line in enumerate(above) if "SortMergeJoin" in line or "ShuffledHashJoin" in line]
        assert joins, "persons were broadcast"
        assert any("Aggregate" in line or "WindowGroupLimit" in line for line in above[:joins[0]])


def test_distinct_person_counts_aggregate_map_side(spark):
    plan = _plan(queries.persons_by_station(spark, store("sf0.01")))
    assert "partial_count" in plan or "HashAggregate(keys=[station" in plan
    lines = [line for line in plan.splitlines() if "HashAggregate" in line]
    assert len(lines) >= 3


def test_appends_follow_the_month_layout(spark):
    from screenwise.operators import ingest
    from screenwise.plans.store import StoreWriter
    from screenwise.sources.tables import load_tables

    db = load_tables(spark, store("sf0.01"))
    writer = StoreWriter(spark, db, "month_layout_append_test", month_layout=True)
    writer.replace("visits", db.visits)
    by_month = writer.finish()
    result = ingest.ingest_visits(by_month)
    writer2 = StoreWriter(spark, by_month, "month_layout_append_test")
    writer2.commit(result)
    after = writer2.finish()
    added = result.rows.count()
    assert after.visits.count() == db.visits.count() + added
    assert "posted_month" in after.visits.columns
    months = after.visits.where("posted_month IS NULL AND posted_on IS NOT NULL").count()
    assert months == 0
