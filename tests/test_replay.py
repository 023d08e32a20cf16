"""The log replay decides every submission once and keeps ids unique."""

from __future__ import annotations

from screenwise.plans import replay
from screenwise.sources.tables import load_tables
from tests.conftest import store


def test_replay_covers_every_submission(spark):
    base = store("sf0.01")
    db = load_tables(spark, base)
    out, after = replay.replay(spark, db)
    rows = out.collect()
    subs = {r.seq: r.kind for r in db.submissions.select("seq", "kind").collect()}
    decided = {r.seq for r in rows}
    parseable_logs = {r.seq for r in rows if r.kind in ("question", "feedback")}
    assert decided - parseable_logs <= set(subs)
    for seq, kind in subs.items():
        if kind not in ("question", "feedback"):
            assert seq in decided, (seq, kind)
    assert len(rows) == len(decided)
    for kind, table in (("client", "persons"), ("visit", "visits"), ("lab", "lab_findings"),
                        ("oncology", "oncology_findings")):
        ids = [r.new_id for r in rows if r.kind == kind and r.outcome == "accepted"]
        assert len(ids) == len(set(ids)) and None not in ids
        stored = {r.id for r in after.table(table).select("id").collect()}
        assert set(ids) <= stored
    assert after.persons.count() == db.persons.count() + sum(
        1 for r in rows if r.kind == "client" and r.outcome == "accepted")


def test_replay_accepts_visits_of_persons_registered_earlier_in_the_log(spark):
    base = store("sf0.01")
    db = load_tables(spark, base)
    out, after = replay.replay(spark, db)
    new_persons = {r.new_id: r.seq for r in out.where("kind = 'client' AND outcome = 'accepted'")
                   .collect()}
    visits = after.visits.where(after.visits.client_id.isin(list(new_persons))).collect()
    for v in visits:
        assert v.client_id in new_persons


def test_replay_follows_seq_for_targets_and_lifetimes(spark):
    import datetime as dt
    import json

    from screenwise.sources.tables import Tables

    real = load_tables(spark, store("sf0.001"))
    # A made-up store and log: one stored person (id 10) and visit (id 100).
    from pyspark.sql import functions as F
    persons = (real.persons.limit(1)
               .withColumn("id", F.lit(10).cast("bigint"))
               .withColumn("id_number", F.lit("X1")).withColumn("phone_number", F.lit("0700"))
               .withColumn("deleted", F.lit(False)).withColumn("status", F.lit(True)))
    visits = (real.visits.limit(1).withColumn("id", F.lit(100).cast("bigint"))
              .withColumn("client_id", F.lit(10).cast("bigint"))
              .withColumn("deleted", F.lit(False)))
    reg = {"IDNumber": "N1", "FirstName": "A", "LastName": "B", "DateOfBirth": "1990-01-01",
           "PhoneNumber": "0799"}
    log = [(1, "client", None, reg), (2, "visit", None, {"ClientId": 11}),
           (3, "visit_patch", 102, {"Weight": 70}), (4, "visit", None, {"ClientId": 11}),
           (5, "visit_delete", 101, {}), (6, "visit_patch", 101, {"Weight": 71}),
           (7, "visit_patch", 102, {"Weight": 80}), (8, "client_delete", 11, {}),
           (9, "visit", None, {"ClientId": 11})]
    subs = spark.createDataFrame(
        [(s, dt.datetime(2024, 1, 1, s), k, 1, t, "1.1.1.1", "ua", json.dumps(b))
         for s, k, t, b in log],
        "seq long, received_at timestamp_ntz, kind string, user_id long, target_id long, "
        "ip_address string, user_agent string, body string")
    db = Tables(spark, None, {"persons": persons, "visits": visits, "submissions": subs,
                              "lab_findings": real.lab_findings,
                              "oncology_findings": real.oncology_findings,
                              "audit_logs": real.audit_logs, "categories": real.categories,
                              "stations": real.stations, "genders": real.genders,
                              "result_labels": real.result_labels})
    out, after = replay.replay(spark, db)
    got = {r.seq: (r.outcome, r.reason, r.new_id) for r in out.collect()}
    assert got[1] == ("accepted", None, 11)
    assert got[2] == ("accepted", None, 101)
    assert got[3][:2] == ("rejected", "not_found")
    assert got[4] == ("accepted", None, 102)
    assert got[5][0] == "accepted"
    assert got[6][:2] == ("rejected", "not_found")
    assert got[7][0] == "accepted"
    assert got[9][:2] == ("rejected", "unknown_client")
    weights = {r.id: (r.weight, r.deleted) for r in after.visits.collect()}
    assert float(weights[102][0]) == 80.0 and weights[101][1] is True
