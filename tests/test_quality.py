"""Integrity checks and corrections against their SQL statements."""

from __future__ import annotations

import pytest

from screenwise.operators import quality
from screenwise.plans import maintenance, queries
from screenwise.sources.tables import load_tables
from tests.conftest import assert_same, duck, store

STORES = ["sf0.01", "odd"]

CASES = [
    (queries.orphan_report, quality.ORPHAN_REPORT_SQL),
    (queries.key_report, quality.KEY_REPORT_SQL),
    (queries.label_band_check, quality.LABEL_BAND_CHECK_SQL),
    (maintenance.purge_deleted_persons, quality.PURGE_DELETED_PERSONS_SQL),
    (maintenance.correct_visit_stations, quality.CORRECT_VISIT_STATIONS_SQL),
    (maintenance.correct_person_stations, quality.CORRECT_PERSON_STATIONS_SQL),
]


@pytest.mark.parametrize("name", STORES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, name, job, sql):
    assert_same(job(spark, store(name)), duck(store(name)), sql)


def test_purge_leaves_no_new_orphans(spark):
    base = store("sf0.01")
    db = load_tables(spark, base)
    before = {(r.table_name, r.column_name): r.orphans
              for r in quality.orphan_report(db).collect()}
    versions, _ = quality.purge_deleted_persons(db)
    after = {(r.table_name, r.column_name): r.orphans
             for r in quality.orphan_report(db.replace(**versions)).collect()}
    for key, n in after.items():
        assert n <= before[key], key


def test_corrected_stations_change_only_the_window(spark):
    base = store("sf0.01")
    db = load_tables(spark, base)
    version, matched = quality.correct_visit_stations(db, 7, year=2021, month=3, day=10, op="lt")
    hit = quality.entry_window(year=2021, month=3, day=10, op="lt")
    old = db.visits.select("id", "station_id", "updated_on", hit.alias("hit")).collect()
    new = version.select("id", "station_id", "updated_on").collect()
    assert len(old) == len(new)
    by_old = sorted((o.id, o.updated_on, 7 if o.hit else o.station_id) for o in old)
    by_new = sorted((n.id, n.updated_on, n.station_id) for n in new)
    assert by_old == by_new
    assert matched.first().matched == sum(1 for o in old if o.hit)


def test_cascade_delete_staff_by_brute_force(spark):
    import pandas as pd

    base = store("sf0.001")
    db = load_tables(spark, base)
    gone_staff = {1, 2, 3}
    ids = spark.createDataFrame([(i,) for i in gone_staff], "id long")
    versions, report = quality.cascade_delete(db, "staff", ids)

    def pdf(t):
        return pd.read_parquet(f"{base}/{t}.parquet")
    persons = pdf("persons")
    gone_persons = set(persons[persons.user_id.isin(gone_staff)].id)
    assert {r.id for r in versions["persons"].collect()} == set(persons.id) - gone_persons
    for fact in ("visits", "lab_findings", "oncology_findings"):
        f = pdf(fact)
        keep = f[~f.client_id.isin(gone_persons) & ~f.user_id.isin(gone_staff)]
        assert versions[fact].count() == len(keep), fact
    roles = pdf("staff_roles")
    assert versions["staff_roles"].count() == int((~roles.user_id.isin(gone_staff)).sum())
    removed = {r.table_name: r.removed for r in report.collect()}
    assert removed["staff"] == len(gone_staff & set(pdf("staff").id))
