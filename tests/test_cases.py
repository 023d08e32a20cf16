"""Hand-worked cases: risk levels, patterns, periods, bounds, quirks, ingest edge cases.

Every store here is made up for the test: a few persons and visits written with
the real tables' schemas, with only the columns a case needs filled in.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from screenwise.functions.filters import Filters
from screenwise.operators import ingest, periods, questions, quality, reports, risk, sync
from screenwise.sources.tables import Tables, load_tables
from tests.conftest import store

N, A = "N", "A"
LABEL_IDS = {"bp": {N: 2, A: 4, "pad": 6}, "bmi": {N: 2, A: 3}, "rbs": {N: 2, A: 4}}
T0 = dt.datetime(2020, 1, 1, 9, 0)


@pytest.fixture(scope="module")
def real(spark):
    return load_tables(spark, store("sf0.001"))


def frame(spark, like, rows):
    """Rows (dicts) as a DataFrame with the schema of ``like``; missing columns null."""
    names = like.columns
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, like.schema)


def person(pid, **kw):
    base = {"id": pid, "full_name": f"P{pid}", "id_number": f"ID{pid}", "phone_number": f"07{pid}",
            "category_id": 1, "station_id": 1, "gender_id": 1, "deleted": False, "status": True,
            "date_of_birth": dt.date(1980, 5, 5)}
    return {**base, **kw}


def visit(vid, pid, when, bp=N, bmi=N, rbs=N, **kw):
    base = {"id": vid, "client_id": pid, "posted_on": when, "deleted": False, "status": True,
            "bp_id": LABEL_IDS["bp"].get(bp, bp), "bmi_id": LABEL_IDS["bmi"].get(bmi, bmi),
            "rbs_id": LABEL_IDS["rbs"].get(rbs, rbs)}
    return {**base, **kw}


def mini(spark, real, persons, visits, **extra):
    frames = {"persons": frame(spark, real.persons, persons),
              "visits": frame(spark, real.visits, visits)}
    for name in ("categories", "stations", "genders", "result_labels"):
        frames[name] = real.table(name)
    frames.update(extra)
    return Tables(spark, None, frames)


def histories(spark, real, cases):
    """One person per case; each case is (bp, bmi, rbs) histories, newest first."""
    persons, visits, vid = [], [], 1
    for pid, (bp, bmi, rbs) in enumerate(cases, start=1):
        persons.append(person(pid))
        n = len(bp)
        for i in range(n):
            visits.append(visit(vid, pid, T0 - dt.timedelta(days=i), bp[i], bmi[i], rbs[i]))
            vid += 1
    return mini(spark, real, persons, visits)


RISK_CASES = [
    (("N", "N", "N"), None, "LOW", 0),
    (("A", "N", "N"), "LOW", "MEDIUM", 35),
    (("A", "A", "N"), "MEDIUM", "HIGH", 70),
    (("A", "A", "A"), "HIGH", "HIGH", 100),
    (("AN", "NA", "AN"), "HIGH", "MEDIUM", 55),
    (("AA", "AA", "NN"), "HIGH", "HIGH", 80),
    (("AA", "NN", "AA"), "MEDIUM", "HIGH", 80),
    (("NAA", "NNN", "NNN"), "LOW", "MEDIUM", 45),
    (("NNAAA", "NNAAA", "NNNNN"), "HIGH", "LOW", 10),
]


def test_both_risk_models(spark, real):
    db = histories(spark, real, [c[0] for c in RISK_CASES])
    cumulative = {r.client_id: r.risk_level for r in risk.cumulative_risk(db).collect()}
    recent = {r.client_id: (r.risk_level, r.risk_score) for r in risk.person_risk(db).collect()}
    for pid, (_, level_a, level_b, score) in enumerate(RISK_CASES, start=1):
        assert cumulative.get(pid) == level_a, pid
        assert recent[pid] == (level_b, score), pid


@pytest.mark.parametrize("n,cases,expected", [
    (2, ["AA", "AN", "NA", "NN", "A"],
     ["CONFIRMED_ABNORMAL", "MONITORING", "MONITORING", None, None]),
    (3, ["AAA", "ANA", "ANN"], ["CONFIRMED_ABNORMAL", "LIKELY_ABNORMAL", None]),
])
def test_recent_abnormal_pattern(spark, real, n, cases, expected):
    db = histories(spark, real, [("N" * len(c), "N" * len(c), c) for c in cases])
    got = {r.client_id: r.pattern for r in risk.recent_abnormal_pattern(db, n=n).collect()}
    for pid, want in enumerate(expected, start=1):
        assert got.get(pid) == want, pid


def _period_store(spark, real, rbs=N):
    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 21), dt.date(2020, 2, 11),
            dt.date(2020, 3, 30), dt.date(2020, 4, 2)]
    visits = [visit(i + 1, 1, dt.datetime.combine(d, dt.time(9)), rbs=rbs)
              for i, d in enumerate(days)]
    return mini(spark, real, [person(1)], visits)


def test_periods_split_after_more_than_20_days(spark, real):
    rows = periods.participation_periods(_period_store(spark, real)).collect()
    got = {r.period_id: (r.period_label, r.total_unique_clients) for r in rows}
    assert got == {1: ("Jan 2020", 2), 3: ("Mar 2020 - Apr 2020", 2)}


def test_latest_period_drops_most_of_its_last_day(spark, real):
    rows = periods.latest_period_abnormal(_period_store(spark, real, rbs=A)).collect()
    assert [(r.client_id, r.visits_in_period) for r in rows] == [(1, 1)]
    whole = periods.latest_period_abnormal(_period_store(spark, real, rbs=A),
                                           whole_last_day=True).collect()
    assert whole[0].visits_in_period == 2


def test_date_only_end_means_midnight(spark, real):
    visits = [visit(1, 1, dt.datetime(2020, 1, 21, 0, 0)), visit(2, 1, dt.datetime(2020, 1, 21, 9))]
    db = mini(spark, real, [person(1)], visits)
    rows = reports.visits_by_category(db, end="2020-01-21").collect()
    assert [(r.category, r["count"]) for r in rows] == [("EMPLOYEE", 1)]


def test_gender_total_ignores_dates(spark, real):
    visits = [visit(1, 1, dt.datetime(2020, 1, 5)), visit(2, 1, dt.datetime(2021, 1, 5))]
    db = mini(spark, real, [person(1)], visits)
    rows = {r.gender: r.total for r in reports.category_by_gender(db, "2020-01-01",
                                                                  "2020-12-31").collect()}
    assert rows == {"Male": 1, "TOTAL": 2}


def test_trend_counts_pre_hypertension_as_hypertension(spark, real):
    db = mini(spark, real, [person(1)], [visit(1, 1, T0, bp=3, bmi=5)])
    r = reports.health_trends(db, Filters(start="2019-01-01")).first()
    assert (r.pre_hypertension, r.hypertension, r.obese) == (1, 1, 0)


def test_deleted_person_counts_only_in_visit_scopes(spark, real):
    db = mini(spark, real, [person(1, deleted=True)], [visit(1, 1, T0)])
    assert reports.visits_by_category(db).count() == 0
    assert risk.abnormal_reading_counts(db).count() == 0
    assert reports.daily_summary(db).first().total_readings == 1
    summary = {(r.section, r.label): r["count"] for r in reports.summary_metrics(db).collect()}
    assert summary[("total", "visits")] == 1


def test_population_without_labels(spark, real):
    db = mini(spark, real, [person(1)], [visit(1, 1, T0, rbs=None)])
    r = risk.population_health(db).first()
    assert (r.total_clients, r.total_visits, r.high_risk_pct) == (0, 1, 0.0)


def test_padded_normal_differs_between_models(spark, real):
    db = mini(spark, real, [person(1)], [visit(1, 1, T0, bp="pad")])
    assert risk.abnormal_reading_counts(db).first().abnormal_bp == 1
    assert risk.person_risk(db).first().bp_class == "NORMAL"


def test_tied_times_rank_higher_id_first(spark, real):
    db = mini(spark, real, [person(1)], [visit(5, 1, T0, rbs=A), visit(9, 1, T0, rbs=N)])
    r = risk.recent_abnormal_pattern(db, n=2).first()
    assert (r.latest_status, r.previous_status) == ("NORMAL", "DIABETIC")


def test_leap_day_birthdays(spark):
    from screenwise.functions.expressions import age_at
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2021, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2021, 3, 1))], "b date, t date")
    assert [r.a for r in df.select(age_at("b", "t").alias("a")).collect()] == [20, 21]


def test_question_tags_keep_keyword_collisions(spark):
    # A made-up logged question.
    subs = spark.createDataFrame([(1, "question",
                                   '{"query": "consecutive 3 abnormal bp report"}')],
                                 "seq long, kind string, body string")
    r = questions.tag_questions(Tables(spark, None), subs).first()
    assert (r.intent, r.condition, r.consecutive_count, r.category) == \
        ("health_query", "BP", 3, "PORT USER")


def _subs(spark, rows):
    return spark.createDataFrame(
        [(s, dt.datetime(2024, 6, 1, 10), k, 1, t, "::1", "ua", json.dumps(b))
         for s, k, t, b in rows],
        "seq long, received_at timestamp_ntz, kind string, user_id long, target_id long, "
        "ip_address string, user_agent string, body string")


def test_visit_age_defaults_to_40(spark, real):
    persons = [person(1, date_of_birth=dt.date(2023, 12, 1)), person(2, date_of_birth=None)]
    db = mini(spark, real, persons, [], audit_logs=real.audit_logs)
    subs = _subs(spark, [(1, "visit", None, {"ClientId": 1}), (2, "visit", None, {"ClientId": 2})])
    rows = ingest.ingest_visits(db, subs).rows.collect()
    assert sorted(r.age for r in rows) == [40, 40]


def test_lab_needs_a_live_visit(spark, real):
    db = mini(spark, real, [person(1), person(2)],
              [visit(1, 1, T0, deleted=True), visit(2, 2, T0)],
              audit_logs=real.audit_logs, lab_findings=real.lab_findings)
    subs = _subs(spark, [(1, "lab", None, {"ClientId": 1}), (2, "lab", None, {"ClientId": 2})])
    got = {r.seq: r.reason for r in ingest.ingest_lab_findings(db, subs).outcomes.collect()}
    assert got == {1: "no_field_findings", 2: None}


def test_station_correction_before_a_time(spark, real):
    visits = [visit(1, 1, T0, user_id=1, updated_on=dt.datetime(2021, 3, 5, 10, 29, 59)),
              visit(2, 1, T0, user_id=1, updated_on=dt.datetime(2021, 3, 5, 10, 30, 0))]
    db = mini(spark, real, [person(1)], visits)
    version, matched = quality.correct_visit_stations(db, 9, hh=10, mm=30)
    assert matched.first().matched == 1
    assert {r.id: r.station_id for r in version.collect()} == {1: 9, 2: None}


def test_push_updates_phone_but_not_category(spark, real):
    local = frame(spark, real.persons, [person(1, phone_number="0700", category_id=2,
                                               synced=False)])
    remote = frame(spark, real.persons, [person(1, phone_number="0711", category_id=1)])
    new_remote, _ = sync.push_persons(local, remote)
    r = new_remote.first()
    assert (r.phone_number, r.category_id) == ("0700", 1)


def test_feedback_totals_without_feedback(spark):
    subs = spark.createDataFrame([], "seq long, kind string, body string")
    r = questions.feedback_stats(Tables(spark, None), subs).first()
    assert (r.total, r.positive, r.negative) == (0, None, None)


def test_label_bands_take_the_lowest_id_on_overlap(spark, real):
    labels = spark.createDataFrame(
        [("bp", 1, "LOW", 0, 100, False), ("bp", 2, "ALSO", 50, 150, False),
         ("bp", 3, "HIGH", 150, 300, True)],
        "test string, id long, title string, start_index int, stop_index int, deleted boolean")
    labels = labels.select("test", "id", "title", F.col("start_index").cast("decimal(18,4)"),
                           F.col("stop_index").cast("decimal(18,4)"), "deleted")
    visits = [visit(1, 1, T0, systolic=60, bp=1), visit(2, 1, T0, systolic=150, bp=2),
              visit(3, 1, T0, systolic=400, bp=3)]
    db = mini(spark, real, [person(1)], visits, result_labels=labels)
    got = {r.visit_id: (r.band_id, r.agrees) for r in quality.label_band_check(db).collect()
           if r.test == "bp"}
    assert got == {1: (1, True), 2: (3, False), 3: (None, False)}


def _class_by_hand(history: str) -> str:
    """The last-three-visits vote, written out case by case (newest first)."""
    if not history:
        return "NORMAL"
    if len(history) == 1:
        return "NORMAL" if history == N else "ABNORMAL"
    if len(history) == 2:
        if history == N + N:
            return "NORMAL"
        if history == A + A:
            return "ABNORMAL"
        return "MIXED"
    last3 = history[:3]
    if last3.count(N) >= 2:
        return "NORMAL"
    if last3.count(A) >= 2:
        return "ABNORMAL"
    return "MIXED"


def test_vote_over_every_history_up_to_five_visits(spark, real):
    import itertools
    cases = ["".join(h) for n in range(1, 6) for h in itertools.product(N + A, repeat=n)]
    db = histories(spark, real, [(h, N * len(h), N * len(h)) for h in cases])
    got = {r.client_id: (r.bp_class, r.bp_status) for r in risk.person_risk(db).collect()}
    for pid, h in enumerate(cases, start=1):
        want = _class_by_hand(h)
        status = "STAGE I HYPERTENSION" if want == "ABNORMAL" else want
        assert got[pid] == (want, status), h
