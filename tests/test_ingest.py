"""Ingest operators against a row-by-row Python replay of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd
import pytest

from screenwise.operators import ingest
from screenwise.plans import ingest_jobs
from screenwise.sources import submissions as sb
from screenwise.sources.tables import Tables, load_tables
from tests.conftest import store

STORES = ["sf0.01", "odd"]


def _pd(base, table):
    return pd.read_parquet(f"{base}/{table}.parquet")


def _body(text):
    try:
        m = json.loads(text)
    except (ValueError, TypeError):
        return None
    return m if isinstance(m, dict) else None


def _txt(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def _isnum(v):
    if v is None:
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    try:
        float(str(v))
        return True
    except ValueError:
        return False


def _whole(v):
    t = _txt(v)
    return int(t) if t is not None and re.fullmatch(r"-?[0-9]+", t) else None


def _na(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def _subs(base, kinds):
    s = _pd(base, "submissions")
    return s[s.kind.isin(kinds)].sort_values("seq")


def brute_register(base):
    persons = _pd(base, "persons")
    idns = set(persons.id_number.dropna())
    phones = set(persons.phone_number.dropna())
    next_id = int(persons.id.max())
    out = {}
    for r in _subs(base, ["client"]).itertuples():
        m = _body(r.body)
        if m is None:
            out[r.seq] = ("rejected", "bad_json", None)
            continue
        vals = {k: _txt(m.get(k)) for k in ("IDNumber", "FirstName", "LastName", "DateOfBirth",
                                            "PhoneNumber")}
        if any(v is None or v == "" for v in vals.values()):
            out[r.seq] = ("rejected", "missing_fields", None)
        elif vals["IDNumber"] in idns or vals["PhoneNumber"] in phones:
            out[r.seq] = ("rejected", "duplicate", None)
        else:
            next_id += 1
            idns.add(vals["IDNumber"])
            phones.add(vals["PhoneNumber"])
            out[r.seq] = ("accepted", None, next_id)
    return out


def _outcome_map(df):
    return {r.seq: (r.outcome, r.reason, r.new_id) for r in df.collect()}


@pytest.mark.parametrize("name", STORES)
def test_register_persons(spark, name):
    got = _outcome_map(ingest.register_persons(load_tables(spark, store(name))).outcomes)
    assert got == brute_register(store(name))


def test_register_conflict_chain(spark):
    # Made-up registrations: B conflicts with A on the ID number, so B is
    # rejected and C, which only shares B's phone, is accepted.
    persons = spark.createDataFrame(
        [(10, "X1", "0100")], "id long, id_number string, phone_number string")
    bodies = [
        (1, {"IDNumber": "1", "FirstName": "A", "LastName": "A", "DateOfBirth": "1990-01-01",
             "PhoneNumber": "p1"}),
        (2, {"IDNumber": "1", "FirstName": "B", "LastName": "B", "DateOfBirth": "1990-01-01",
             "PhoneNumber": "p2"}),
        (3, {"IDNumber": "2", "FirstName": "C", "LastName": "C", "DateOfBirth": "1990-01-01",
             "PhoneNumber": "p2"}),
        (4, {"IDNumber": "3", "FirstName": "D", "LastName": "D", "DateOfBirth": "1990-01-01",
             "PhoneNumber": "p2"}),
        (5, {"IDNumber": "X1", "FirstName": "E", "LastName": "E", "DateOfBirth": "1990-01-01",
             "PhoneNumber": "p5"}),
        (6, {"IDNumber": "6", "FirstName": "", "LastName": "F", "DateOfBirth": "1990-01-01",
             "PhoneNumber": "p6"}),
    ]
    subs = spark.createDataFrame(
        [(s, dt.datetime(2024, 1, s), "client", None, None, "::1", "agent", json.dumps(b))
         for s, b in bodies],
        "seq long, received_at timestamp_ntz, kind string, user_id long, target_id long, "
        "ip_address string, user_agent string, body string")
    db = Tables(spark, None, {"persons": persons, "submissions": subs})
    got = _outcome_map(ingest.register_persons(db).outcomes)
    assert got == {1: ("accepted", None, 11), 2: ("rejected", "duplicate", None),
                   3: ("accepted", None, 12), 4: ("rejected", "duplicate", None),
                   5: ("rejected", "duplicate", None), 6: ("rejected", "missing_fields", None)}


def _measures_ok(m, fields):
    return all(_isnum(m.get(k)) for k in fields)


def brute_facts(base, kind):
    table = {"visit": "visits", "lab": "lab_findings", "oncology": "oncology_findings"}[kind]
    fields = {"visit": sb.VISIT_MEASURES, "lab": sb.LAB_MEASURES,
              "oncology": sb.ONCOLOGY_MEASURES}[kind]
    persons = _pd(base, "persons")
    live_persons = set(persons[persons.deleted.eq(False).fillna(False)].id)
    visits = _pd(base, "visits")
    seen = set(visits[visits.deleted.eq(False).fillna(False)].client_id.dropna().astype(int))
    next_id = int(_pd(base, table).id.max())
    out = {}
    for r in _subs(base, [kind]).itertuples():
        m = _body(r.body)
        if m is None:
            out[r.seq] = ("rejected", "bad_json", None)
            continue
        c = _whole(m.get("ClientId"))
        if kind == "visit" and (c is None or c not in live_persons):
            out[r.seq] = ("rejected", "unknown_client", None)
        elif kind != "visit" and (c is None or c not in seen):
            out[r.seq] = ("rejected", "no_field_findings", None)
        elif not _measures_ok(m, fields):
            out[r.seq] = ("rejected", "bad_value", None)
        else:
            next_id += 1
            out[r.seq] = ("accepted", None, next_id)
    return out


@pytest.mark.parametrize("name", STORES)
@pytest.mark.parametrize("kind", ["visit", "lab", "oncology"])
def test_ingest_facts(spark, name, kind):
    got = _outcome_map(ingest.ingest_facts(load_tables(spark, store(name)), kind).outcomes)
    assert got == brute_facts(store(name), kind)


def test_ingested_visit_rows(spark):
    base = store("sf0.01")
    result = ingest.ingest_visits(load_tables(spark, base))
    rows = {r.id: r for r in result.rows.collect()}
    persons = _pd(base, "persons").set_index("id")
    subs = _subs(base, ["visit"]).set_index("seq")
    for o in result.outcomes.where("outcome = 'accepted'").collect():
        row = rows[o.new_id]
        sub = subs.loc[o.seq]
        m = json.loads(sub.body)
        p = persons.loc[m["ClientId"]]
        assert row.client_id == m["ClientId"]
        assert row.gender_id == (None if _na(p.gender_id) else p.gender_id)
        assert row.station_id == m.get("StationId")
        assert row.posted_on == sub.received_at.to_pydatetime()
        assert row.status is True and row.deleted is False and row.synced is False
        assert row.bmd is False
        assert row.ecg == bool(m.get("ECG", False))
        dob = p.date_of_birth
        if _na(dob):
            assert row.age == 40
        else:
            t = sub.received_at
            age = t.year - dob.year - ((t.month, t.day) < (dob.month, dob.day))
            assert row.age == (40 if age == 0 else age)
    assert result.rows.count() == len(rows)


def brute_patches(base):
    out = {}
    for kind, table in sb.PATCH_KINDS.items():
        t = _pd(base, table)
        live_ids = set(t[t.deleted.eq(False).fillna(False)].id)
        fields = sb.PATCH_FIELDS[table]
        for r in _subs(base, [kind]).itertuples():
            m = _body(r.body)
            if _na(r.target_id) or int(r.target_id) not in live_ids:
                out[r.seq] = ("rejected", "not_found")
            elif m is None:
                out[r.seq] = ("rejected", "bad_json")
            elif any(k not in fields for k in m if k not in sb.PATCH_IGNORED_KEYS):
                out[r.seq] = ("rejected", "unknown_column")
            elif any(not _isnum(m[k]) for k in m if k in fields
                     and fields[k][1] not in ("boolean", "timestamp_ntz", "string")):
                out[r.seq] = ("rejected", "bad_value")
            else:
                out[r.seq] = ("accepted", None)
    return out


@pytest.mark.parametrize("name", STORES)
def test_apply_fact_patches(spark, name):
    results = ingest.apply_fact_patches(load_tables(spark, store(name)))
    got = {}
    for r in results.values():
        got.update({x.seq: (x.outcome, x.reason) for x in r.outcomes.collect()})
    assert got == brute_patches(store(name))


def test_patch_values_follow_seq_order(spark):
    # Made-up visits and patches: the later patch wins per key, an explicit
    # null clears, an absent key keeps its value.
    visits = spark.createDataFrame(
        [(1, 5, 70.0, 120, 2, False, dt.datetime(2020, 1, 1)),
         (1, 5, 70.0, 120, 2, False, dt.datetime(2020, 1, 1)),
         (2, 6, 80.0, 130, 3, True, dt.datetime(2020, 1, 1))],
        "id long, client_id long, weight double, systolic int, bp_id long, deleted boolean, "
        "updated_on timestamp_ntz")
    visits = visits.selectExpr("id", "client_id", "CAST(weight AS DECIMAL(18,4)) AS weight",
                               "CAST(systolic AS SMALLINT) AS systolic", "bp_id", "deleted",
                               "updated_on")
    patches = [
        (1, 1, {"Weight": 71.5, "Systolic": 121, "ClientId": 9}),
        (2, 1, {"Weight": None}),
        (3, 1, {"Systolic": "high"}),
        (4, 2, {"Weight": 90}),
        (5, 1, {"NoSuchColumn": 1}),
        (6, 1, {"BPINTValueId": "4"}),
    ]
    subs = spark.createDataFrame(
        [(s, dt.datetime(2024, 2, s), "visit_patch", 7, t, "1.2.3.4", "ua", json.dumps(b))
         for s, t, b in patches],
        "seq long, received_at timestamp_ntz, kind string, user_id long, target_id long, "
        "ip_address string, user_agent string, body string")
    empty = spark.createDataFrame([], "id long, deleted boolean")
    db = Tables(spark, None, {"visits": visits, "submissions": subs, "lab_findings": empty,
                              "oncology_findings": empty})
    result = ingest.apply_fact_patches(db)["visits"]
    outcomes = {r.seq: r.reason for r in result.outcomes.collect()}
    assert outcomes == {1: None, 2: None, 3: "bad_value", 4: "not_found", 5: "unknown_column",
                        6: None}
    rows = result.version.where("id = 1").collect()
    assert len(rows) == 2
    for r in rows:
        assert r.weight is None and r.systolic == 121 and r.bp_id == 4 and r.client_id == 5
        assert r.updated_on == dt.datetime(2024, 2, 6)


def test_replace_persons(spark):
    base = store("sf0.01")
    result = ingest.replace_persons(load_tables(spark, base))
    persons = _pd(base, "persons")
    live_ids = set(persons[persons.deleted.eq(False).fillna(False)].id)
    latest = {}
    for r in _subs(base, ["client_update"]).itertuples():
        ok = not _na(r.target_id) and int(r.target_id) in live_ids
        m = _body(r.body)
        if ok and m is not None:
            latest[int(r.target_id)] = (m, r.received_at)
    got = {r.id: r for r in result.version.collect()}
    assert len(got) == len(persons)
    for pid, (m, t) in latest.items():
        row = got[pid]
        assert row.first_name == m.get("FirstName") and row.phone_number == m.get("PhoneNumber")
        assert row.id_number == m.get("IDNumber")
        st = m.get("Status", True)
        assert row.status == (st is True or st == 1 or st in ("1", "true"))
        assert row.updated_on == t.to_pydatetime()


def test_soft_delete_visits_job(spark):
    base = store("sf0.01")
    out = ingest_jobs.soft_delete_visits(spark, base).collect()
    visits = _pd(base, "visits")
    ids = set(visits.id)
    stamps = {}
    for r in _subs(base, ["visit_delete"]).itertuples():
        if not _na(r.target_id) and int(r.target_id) in ids:
            t = int(r.target_id)
            stamps[t] = max(stamps.get(t, r.received_at), r.received_at)
    want = sorted((i, True, stamps[i].to_pydatetime()) for i in visits.id if i in stamps)
    assert sorted((r.visit_id, r.deleted, r.updated_on) for r in out) == want


def test_register_job_writes_and_reads_back(spark):
    base = store("sf0.01")
    out = ingest_jobs.register_persons(spark, base)
    got = _outcome_map(out)
    assert got == brute_register(base)
