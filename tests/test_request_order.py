"""Requests are judged by what earlier ones left, and changes rewrite only their months."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from screenwise.plans import changes, replay
from screenwise.sources.submissions import SUBMISSION_SCHEMA, VISIT_MEASURES
from screenwise.sources.tables import load_tables
from tests.conftest import store
from tests.test_ingest import _body, _isnum, _txt, _whole


def _log(spark, rows):
    """A made-up log of (seq, kind, target, body)."""
    return spark.createDataFrame(
        [(s, dt.datetime(2025, 7, 1) + dt.timedelta(seconds=s), k, 1, t, "1.1.1.1", "test",
          b if isinstance(b, str) else json.dumps(b)) for s, k, t, b in rows], SUBMISSION_SCHEMA)


def _one_by_one(persons, subs):
    """The rules applied request by request to a dict of persons."""
    people = {p.id: p.asDict() for p in persons}
    numbers = [(p, "id_number") for p in people.values()], [(p, "phone_number") for p in people.values()]
    taken = [{}, {}]
    for used, held in zip(taken, numbers):
        for p, column in held:
            used[p[column]] = used.get(p[column], 0) + 1
    out = {}
    for s in sorted(subs, key=lambda r: r.seq):
        body, reason, copied = _body(s.body), None, (None, None)
        if s.kind == "client_delete":
            if s.target_id in people:
                people[s.target_id]["deleted"] = True
            else:
                reason = "not_found"
        elif body is None:
            reason = "bad_json"
        elif s.kind == "client":
            keys = [_txt(body.get("IDNumber")), _txt(body.get("PhoneNumber"))]
            if not all(_txt(body.get(k)) for k in ("IDNumber", "FirstName", "LastName", "DateOfBirth", "PhoneNumber")):
                reason = "missing_fields"
            elif any(used.get(k, 0) > 0 for used, k in zip(taken, keys)):
                reason = "duplicate"
            else:
                for used, k in zip(taken, keys):
                    used[k] = used.get(k, 0) + 1
        elif s.kind == "client_update":
            p = people.get(s.target_id)
            if p is None or p["deleted"] is not False:
                reason = "not_found"
            else:
                for used, column, key in zip(taken, ("id_number", "phone_number"), ("IDNumber", "PhoneNumber")):
                    used[p[column]] -= 1
                    p[column] = _txt(body.get(key))
                    used[p[column]] = used.get(p[column], 0) + 1
                p["gender_id"], p["category_id"] = _whole(body.get("GenderId")), _whole(body.get("CategoryId"))
        else:
            p = people.get(_whole(body.get("ClientId")))
            if p is None or p["deleted"] is not False:
                reason = "unknown_client"
            elif not all(_isnum(body.get(k)) for k in VISIT_MEASURES):
                reason = "bad_value"
            else:
                copied = p["gender_id"], p["category_id"]
        out[s.seq] = (s.kind, "rejected" if reason else "accepted", reason, *copied)
    return out


def test_person_requests_equal_a_replay_one_by_one(spark):
    db = load_tables(spark, store("sf0.001"))
    kinds = ("client", "client_update", "client_delete", "visit")
    real = db.submissions.where(F.col("kind").isin(*kinds))
    a, b = db.persons.where("deleted = false AND id > 1 AND length(phone_number) > 3").orderBy("id").limit(2).collect()
    new = {"IDNumber": "made-up-1", "FirstName": "A", "LastName": "B", "DateOfBirth": "1990-01-01",
           "PhoneNumber": "made-up-2"}
    n = real.agg(F.max("seq")).first()[0]
    # Made-up requests: numbers are freed and taken, snapshots change, and a deleted person stays deleted.
    made_up = _log(spark, [
        (n + 1, "client", None, new | {"IDNumber": "made-up-3", "PhoneNumber": "made-up-4"}),
        (n + 2, "client_update", a.id, {"IDNumber": "made-up-1", "PhoneNumber": "made-up-5", "GenderId": 2, "CategoryId": "x"}),
        (n + 3, "client", None, new), (n + 4, "visit", None, {"ClientId": a.id}),
        (n + 5, "client_update", a.id, {"GenderId": 1.5, "CategoryId": 3}),
        (n + 6, "client", None, new), (n + 7, "client", None, new | {"IDNumber": "made-up-6"}),
        (n + 8, "visit", None, {"ClientId": a.id, "Weight": "70"}), (n + 9, "client_delete", b.id, "no json"),
        (n + 10, "client_update", b.id, {"PhoneNumber": "made-up-7"}), (n + 11, "client_update", b.id, "[1]"),
        (n + 12, "visit", None, {"ClientId": b.id}), (n + 13, "client_delete", b.id, "{}"),
        (n + 14, "client_delete", None, "{}"), (n + 15, "visit", None, {"ClientId": None})])
    subs = real.unionByName(made_up.select(*real.columns)).checkpoint()
    out, after = replay.replay_persons(spark, db.replace(submissions=subs))
    got = {r.seq: tuple(r)[1:] for r in out.select("seq", "kind", "outcome", "reason", "gender_id", "category_id").collect()}
    want = _one_by_one(db.persons.collect(), subs.collect())
    assert got == want
    assert got[n + 3][2] == "duplicate" and got[n + 6][1] == "accepted" and got[n + 7][2] == "duplicate"
    kept = {p.id: p for p in after.persons.where(F.col("id").isin(a.id, b.id)).collect()}
    assert kept[a.id].id_number is None and kept[a.id].category_id == 3
    assert kept[b.id].deleted is True and kept[b.id].phone_number == b.phone_number


def test_changes_rewrite_only_the_months_of_changed_rows(spark):
    real = load_tables(spark, store("sf0.001"))
    # Made-up visits: ids 0 to 8 in January to March, 9 without a time; id 1 is stored twice.
    row = real.visits.limit(1).drop("id", "posted_on", "deleted")
    month = F.when(F.col("id") < 9, F.make_timestamp_ntz(*[F.lit(2024), (F.col("id") % 3 + 1).cast("int"), *[F.lit(5)] * 4]))
    visits = spark.range(10).union(spark.range(1, 2)).withColumn("posted_on", month).withColumn(
        "deleted", F.lit(False)).crossJoin(F.broadcast(row)).select(*real.visits.columns)
    log = _log(spark, [
        (1, "visit_patch", 0, {"PostedOn": "2024-04-09 10:00:00", "Weight": 71}),
        (2, "visit_delete", 3, "{}"), (3, "visit_patch", 3, {"Weight": 72}),
        (4, "visit_patch", 9, {"Deleted": True}), (5, "visit_patch", 9, {"Weight": 73}),
        (6, "visit_patch", 1, {"Colour": 1}), (7, "visit_delete", 99, "{}")])
    db = real.replace(visits=visits.checkpoint(), submissions=log, lab_findings=real.lab_findings.limit(3),
                      oncology_findings=real.oncology_findings.limit(0))
    report, after = changes.change_months(spark, db)
    got = {r.month: (r.rows, r.changed, r.rewritten) for r in report.where("table_name = 'visits'").collect()}
    assert got == {dt.date(2024, 1, 1): (2, 1, True), dt.date(2024, 2, 1): (4, 0, False),
                   dt.date(2024, 3, 1): (3, 0, False), dt.date(2024, 4, 1): (1, 1, True), None: (1, 1, True)}
    rejected = {r.seq: r.reason for r in after.rejected_submissions.collect()}
    assert rejected == {3: "not_found", 5: "not_found", 6: "unknown_column", 7: "not_found"}
    rows = {r.id: r for r in after.visits.collect()}
    assert float(rows[0].weight) == 71 and rows[0].posted_on.month == 4 and rows[3].deleted and rows[9].deleted
    # Months without changes are still read from the folders of the first layout.
    folders = {p.rpartition("=")[2]: p.split("/")[-2] for p in after.paths_of("visits")}
    assert folders["2024-02-01"] == folders["2024-03-01"] != folders["2024-01-01"] == folders["2024-04-01"]
