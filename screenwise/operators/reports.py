"""Population reports: visits, people and results by category, station, gender and day.

Every report is one lazy plan: scan, filter, joins to the small dimension
tables, then a partial-plus-final aggregation.  Distinct person counts are
taken after a de-duplicating aggregation on (group, person), so a person or
day holding a large share of rows is pre-aggregated on the map side.

Each ``*_SQL`` constant states the same result in DuckDB SQL over tables
registered under their own names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.functions.expressions import DEFAULT_AS_OF, date_label, live, ts_lit
from screenwise.functions.filters import Filters, apply_dates, given, in_lists
from screenwise.operators.scopes import (
    CLIENT_ACTIVE, CLIENT_LIVE, EMPLOYEE, LAB_TESTS, ONCOLOGY_TESTS, REPORT, TREND, VISIT_ACTIVE,
    VISIT_TESTS, Scope, attach_persons, facts_in_scope, label_column, labels, scoped_facts,
    scoped_persons, with_labels)
from screenwise.sources.tables import Tables

_CATEGORY_COLUMNS = (("EMPLOYEE", "employees"), ("DEPENDENT", "dependants"),
                     ("PORT USER", "port_users"))


def _category_counts(cond=None):
    out = []
    for title, name in _CATEGORY_COLUMNS:
        c = F.col("category") == title
        if cond is not None:
            c = c & cond
        out.append(F.count_if(c).alias(name))
    return out


# ---------------------------------------------------------------- visit counts

def visits_by_category(db: Tables, start=None, end=None) -> DataFrame:
    """Eligible visits per category title (report scope), count descending."""
    v = scoped_facts(db, REPORT, f=Filters(start, end))
    return (v.groupBy("category").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), "category"))


VISITS_BY_CATEGORY_SQL = """
SELECT c.title AS category, count(*) AS count
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN categories c ON c.id = p.category_id
WHERE v.deleted = false AND p.deleted = false AND c.deleted = false
  AND c.title IN ('EMPLOYEE', 'DEPENDENT', 'PORT USER')
GROUP BY c.title
"""


def category_by_gender(db: Tables, start=None, end=None, filter_total: bool = False) -> DataFrame:
    """Visit cross-tab of gender by category with a TOTAL row.

    The TOTAL row counts every eligible Male and Female visit with the dates
    ignored (unless ``filter_total``), so it may exceed the sum of the rows.
    One scan serves both: the date bound becomes a flag inside the aggregate.
    """
    scope = Scope(fact="live", person="live", category="report", station=None, gender="report")
    v = scoped_facts(db, scope, need_gender=True)
    from screenwise.functions.filters import date_filter
    in_range = date_filter("posted_on", start, end)
    v = v.withColumn("in_range", F.coalesce(in_range, F.lit(False)))
    if filter_total:
        v = v.where(F.col("in_range"))
    per_gender = v.groupBy("gender").agg(
        *_category_counts(F.col("in_range")),
        *[F.count_if(F.col("category") == t).alias(f"all_{n}") for t, n in _CATEGORY_COLUMNS])
    rows = (per_gender.withColumn("total", F.col("employees") + F.col("dependants")
                                  + F.col("port_users"))
            .where(F.col("total") > 0)
            .select("gender", "employees", "dependants", "port_users", "total"))
    total = per_gender.agg(*[F.coalesce(F.sum(f"all_{n}"), F.lit(0)).cast("bigint").alias(n)
                             for _, n in _CATEGORY_COLUMNS])
    total = total.select(F.lit("TOTAL").alias("gender"), "employees", "dependants", "port_users",
                         (F.col("employees") + F.col("dependants") + F.col("port_users"))
                         .alias("total"))
    return rows.unionByName(total)


CATEGORY_BY_GENDER_SQL = """
WITH e AS (
  SELECT g.title AS gender, c.title AS category, v.posted_on
  FROM visits v JOIN persons p ON p.id = v.client_id
  JOIN categories c ON c.id = p.category_id
  JOIN genders g ON g.id = p.gender_id
  WHERE v.deleted = false AND p.deleted = false AND c.deleted = false
    AND c.title IN ('EMPLOYEE', 'DEPENDENT', 'PORT USER')
    AND g.deleted = false AND g.title IN ('Male', 'Female'))
SELECT gender,
  sum(CASE WHEN category = 'EMPLOYEE' THEN 1 ELSE 0 END)::BIGINT AS employees,
  sum(CASE WHEN category = 'DEPENDENT' THEN 1 ELSE 0 END)::BIGINT AS dependants,
  sum(CASE WHEN category = 'PORT USER' THEN 1 ELSE 0 END)::BIGINT AS port_users,
  count(*)::BIGINT AS total
FROM e GROUP BY gender
UNION ALL
SELECT 'TOTAL',
  coalesce(sum(CASE WHEN category = 'EMPLOYEE' THEN 1 ELSE 0 END), 0)::BIGINT,
  coalesce(sum(CASE WHEN category = 'DEPENDENT' THEN 1 ELSE 0 END), 0)::BIGINT,
  coalesce(sum(CASE WHEN category = 'PORT USER' THEN 1 ELSE 0 END), 0)::BIGINT,
  count(*)::BIGINT
FROM e
"""


def category_by_station(db: Tables, start=None, end=None) -> DataFrame:
    """Visit cross-tab of station title by category (report scope, live stations)."""
    scope = Scope(fact="live", person="live", category="report", station="live", gender=None)
    v = scoped_facts(db, scope, f=Filters(start, end))
    out = v.groupBy("station").agg(*_category_counts())
    return (out.withColumn("total", F.col("employees") + F.col("dependants") + F.col("port_users"))
            .orderBy("station"))


CATEGORY_BY_STATION_SQL = """
SELECT s.title AS station,
  count(*) FILTER (WHERE c.title = 'EMPLOYEE') AS employees,
  count(*) FILTER (WHERE c.title = 'DEPENDENT') AS dependants,
  count(*) FILTER (WHERE c.title = 'PORT USER') AS port_users,
  count(*) AS total
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN categories c ON c.id = p.category_id
JOIN stations s ON s.id = p.station_id
WHERE v.deleted = false AND p.deleted = false AND c.deleted = false
  AND c.title IN ('EMPLOYEE', 'DEPENDENT', 'PORT USER') AND s.deleted = false
GROUP BY s.title
"""


# ---------------------------------------------------------- result distributions

# The tests of the employee result report, by fact table.
RESULT_REPORT_TESTS = {
    "visits": VISIT_TESTS,
    "lab_findings": ("fbs", "hba1c", "lipid", "microalbumin", "psa", "bmd"),
    "oncology_findings": ONCOLOGY_TESTS,
}


def _stacked_labels(db: Tables, fact: str, tests, scope: Scope, f: Filters,
                    names: dict | None = None) -> DataFrame:
    """One row per (fact row, test) with the test name and label id.

    ``unpivot`` turns the label columns of one scan into rows, so one join to
    the lookup and one aggregate serve all tests of a fact table.
    """
    rows = scoped_facts(db, scope, fact=fact, f=f)
    stacked = rows.select(*[F.col(label_column(t)) for t in tests]).unpivot(
        [], [label_column(t) for t in tests], "column", "label_id")
    mapping = F.create_map(*[x for t in tests for x in (F.lit(label_column(t)),
                                                         F.lit((names or {}).get(t, t)))])
    return stacked.select(mapping[F.col("column")].alias("test"), "label_id")


def _live_labels(db: Tables, tests, names: dict | None = None) -> DataFrame:
    lab = db.result_labels.where(F.col("test").isin(*tests) & (F.col("deleted") == F.lit(False)))
    if names:
        mapping = F.create_map(*[x for t in tests for x in (F.lit(t), F.lit(names[t]))])
        lab = lab.withColumn("test", mapping[F.col("test")])
    return lab.select("test", F.col("id").alias("label_id"), F.col("title").alias("result"))


def result_distribution(db: Tables, start=None, end=None, tests=None) -> DataFrame:
    """Employee records per result label for each of the 13 report tests.

    Records are dated by their own time; a null, unknown or deleted label drops.
    """
    f = Filters(start, end)
    parts = []
    for fact, fact_tests in RESULT_REPORT_TESTS.items():
        chosen = [t for t in fact_tests if tests is None or t in tests]
        if chosen:
            parts.append(_stacked_labels(db, fact, chosen, EMPLOYEE, f))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    all_tests = [t for ts in RESULT_REPORT_TESTS.values() for t in ts
                 if tests is None or t in tests]
    joined = stacked.join(_live_labels(db, all_tests), ["test", "label_id"], "inner")
    return (joined.groupBy("test", "result").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("test", F.desc("count"), "result"))


def _result_distribution_sql() -> str:
    parts = []
    for fact, tests in RESULT_REPORT_TESTS.items():
        for t in tests:
            parts.append(f"""
SELECT '{t}' AS test, l.title AS result
FROM {fact} x JOIN persons p ON p.id = x.client_id
JOIN categories c ON c.id = p.category_id AND c.title = 'EMPLOYEE'
JOIN result_labels l ON l.test = '{t}' AND l.id = x.{t}_id AND l.deleted = false
WHERE x.deleted = false AND p.deleted = false""")
    return ("SELECT test, result, count(*) AS count FROM (" + " UNION ALL ".join(parts)
            + ") GROUP BY test, result")


RESULT_DISTRIBUTION_SQL = _result_distribution_sql()

_HEPATITIS_NAMES = {"hepatitis_b": "Hepatitis B", "hepatitis_c": "Hepatitis C"}


def hepatitis_results(db: Tables, start=None, end=None) -> DataFrame:
    """Employee lab records per hepatitis B and C label, stacked by test type."""
    tests = ("hepatitis_b", "hepatitis_c")
    stacked = _stacked_labels(db, "lab_findings", tests, EMPLOYEE, Filters(start, end),
                              names=_HEPATITIS_NAMES)
    joined = stacked.join(_live_labels(db, tests, _HEPATITIS_NAMES), ["test", "label_id"])
    return (joined.groupBy(F.col("test").alias("test_type"), "result")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("test_type", F.desc("count"), "result"))


HEPATITIS_RESULTS_SQL = """
SELECT test_type, result, count(*) AS count FROM (
  SELECT 'Hepatitis B' AS test_type, l.title AS result
  FROM lab_findings x JOIN persons p ON p.id = x.client_id
  JOIN categories c ON c.id = p.category_id AND c.title = 'EMPLOYEE'
  JOIN result_labels l ON l.test = 'hepatitis_b' AND l.id = x.hepatitis_b_id AND l.deleted = false
  WHERE x.deleted = false AND p.deleted = false
  UNION ALL
  SELECT 'Hepatitis C', l.title
  FROM lab_findings x JOIN persons p ON p.id = x.client_id
  JOIN categories c ON c.id = p.category_id AND c.title = 'EMPLOYEE'
  JOIN result_labels l ON l.test = 'hepatitis_c' AND l.id = x.hepatitis_c_id AND l.deleted = false
  WHERE x.deleted = false AND p.deleted = false)
GROUP BY test_type, result
"""


# ---------------------------------------------------------------- dashboard

def dashboard_overview(db: Tables, start=None, end=None) -> DataFrame:
    """Headline counts as (section, label, count) rows.

    total_clients: live persons with a live visit in range; total_tallies: live
    visits in range (no person join); by_category: the category visit report.
    The date bounds apply before any grouping.
    """
    v = apply_dates(db.visits.where(live()), "posted_on", start, end)
    tallies = v.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("overview").alias("section"), F.lit("total_tallies").alias("label"), "count")
    people = (v.select("client_id").distinct()
              .join(db.persons.where(live()).select(F.col("id").alias("client_id")), "client_id")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.lit("overview").alias("section"), F.lit("total_clients").alias("label"),
                      "count"))
    by_cat = visits_by_category(db, start, end).select(
        F.lit("by_category").alias("section"), F.col("category").alias("label"), "count")
    return people.unionByName(tallies).unionByName(by_cat)


DASHBOARD_OVERVIEW_SQL = """
SELECT 'overview' AS section, 'total_clients' AS label,
  (SELECT count(DISTINCT p.id) FROM visits v JOIN persons p ON p.id = v.client_id
   WHERE v.deleted = false AND p.deleted = false) AS count
UNION ALL
SELECT 'overview', 'total_tallies', (SELECT count(*) FROM visits WHERE deleted = false)
UNION ALL
SELECT 'by_category', category, count FROM (""" + VISITS_BY_CATEGORY_SQL + ")"


# ------------------------------------------------------- distinct person counts

def _distinct_persons_by(db: Tables, key: str, f: Filters, drop_null: bool) -> DataFrame:
    screened = facts_in_scope(db, CLIENT_ACTIVE, f=f).select("client_id").distinct()
    persons = scoped_persons(db, CLIENT_ACTIVE, f.without(key), gender_like=True,
                             need_station=key == "station", need_gender=key == "gender")
    if drop_null:
        persons = persons.where(F.col(key).isNotNull())
    per = screened.join(persons, "client_id").select(key, "client_id").distinct()
    out = per.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    if key == "station":
        out = out.select(F.coalesce(F.col(key), F.lit("Unknown")).alias(key), "count")
        out = out.groupBy(key).agg(F.sum("count").cast("bigint").alias("count"))
    return out.orderBy(F.desc("count"), key)


def persons_by_station(db: Tables, f: Filters = Filters()) -> DataFrame:
    """Distinct active screened people per station title (null shown as Unknown)."""
    return _distinct_persons_by(db, "station", f, drop_null=False)


def persons_by_category(db: Tables, f: Filters = Filters()) -> DataFrame:
    """Distinct active screened people per category title."""
    return _distinct_persons_by(db, "category", f, drop_null=False)


def persons_by_gender(db: Tables, f: Filters = Filters()) -> DataFrame:
    """Distinct active screened people per gender title; unknown gender dropped."""
    return _distinct_persons_by(db, "gender", f, drop_null=True)


_CLIENT_ACTIVE_FROM = """
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN categories c ON c.id = p.category_id
LEFT JOIN stations s ON s.id = p.station_id
LEFT JOIN genders g ON g.id = p.gender_id
WHERE v.deleted = false AND v.status = true AND p.deleted = false AND p.status = true
"""

PERSONS_BY_STATION_SQL = ("SELECT coalesce(s.title, 'Unknown') AS station, count(DISTINCT p.id) AS count"
                          + _CLIENT_ACTIVE_FROM + "GROUP BY 1")
PERSONS_BY_CATEGORY_SQL = ("SELECT c.title AS category, count(DISTINCT p.id) AS count"
                           + _CLIENT_ACTIVE_FROM + "GROUP BY 1")
PERSONS_BY_GENDER_SQL = ("SELECT g.title AS gender, count(DISTINCT p.id) AS count"
                         + _CLIENT_ACTIVE_FROM + "AND g.title IS NOT NULL GROUP BY 1")


def daily_participation(db: Tables, f: Filters = Filters()) -> DataFrame:
    """Visits and distinct people per screening day, ascending; no gap filling."""
    persons = scoped_persons(db, CLIENT_ACTIVE, f, gender_like=True, need_station=False,
                             need_gender=False)
    per_person = (facts_in_scope(db, CLIENT_ACTIVE, f=f)
                  .groupBy(F.to_date("posted_on").alias("screening_date"), "client_id")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .join(persons, "client_id"))
    days = per_person.where(F.col("screening_date").isNotNull()).groupBy("screening_date").agg(
        F.sum("n").cast("bigint").alias("tally_count"),
        F.count(F.lit(1)).alias("unique_clients"))
    return days.select("screening_date", date_label("screening_date").alias("date_label"),
                       "tally_count", "unique_clients").orderBy("screening_date")


DAILY_PARTICIPATION_SQL = ("""
SELECT CAST(v.posted_on AS DATE) AS screening_date,
  strftime(CAST(v.posted_on AS DATE), '%m/%d/%y') AS date_label,
  count(*) AS tally_count, count(DISTINCT p.id) AS unique_clients""" + _CLIENT_ACTIVE_FROM
                           + "AND v.posted_on IS NOT NULL GROUP BY 1, 2")


# ---------------------------------------------------------------- daily trends

def _bp_bmi_day_counts(df: DataFrame) -> list:
    return [
        F.count_if(F.col("bp") == "NORMAL").alias("normal_bp"),
        F.count_if(F.col("bp") == "PRE-HYPERTENSION").alias("pre_hypertension"),
        F.count_if(F.col("bp").contains("HYPERTENSION")).alias("hypertension"),
        F.count_if(F.col("bmi") == "NORMAL").alias("normal_bmi"),
        F.count_if(F.col("bmi") == "OVERWEIGHT").alias("overweight"),
        F.count_if(F.col("bmi") == "OBESE").alias("obese"),
        F.count(F.lit(1)).alias("total_readings"),
    ]


def health_trends(db: Tables, f: Filters = Filters(), as_of: str = DEFAULT_AS_OF,
                  days: int = 100) -> DataFrame:
    """Daily BP and BMI result counts for the latest ``days`` screening days.

    Without both bounds the window defaults to the six months before
    ``as_of``, with no upper bound.  No gender filter applies.
    """
    f = Filters(f.start, f.end, f.category, f.station, None)
    v = scoped_facts(db, TREND, f=f, need_gender=False)
    if not (given(f.start) or given(f.end)):
        v = v.where(F.col("posted_on") >= ts_lit(as_of) - F.expr("INTERVAL 6 MONTHS"))
    v = with_labels(db, v, ("bp", "bmi"))
    daily = v.groupBy(F.to_date("posted_on").alias("date")).agg(*_bp_bmi_day_counts(v))
    return daily.orderBy(F.desc("date")).limit(days)


HEALTH_TRENDS_SQL = """
SELECT CAST(v.posted_on AS DATE) AS date,
  count(*) FILTER (WHERE b.title = 'NORMAL') AS normal_bp,
  count(*) FILTER (WHERE b.title = 'PRE-HYPERTENSION') AS pre_hypertension,
  count(*) FILTER (WHERE b.title LIKE '%HYPERTENSION%') AS hypertension,
  count(*) FILTER (WHERE m.title = 'NORMAL') AS normal_bmi,
  count(*) FILTER (WHERE m.title = 'OVERWEIGHT') AS overweight,
  count(*) FILTER (WHERE m.title = 'OBESE') AS obese,
  count(*) AS total_readings
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN categories c ON c.id = p.category_id AND c.deleted = false
JOIN stations s ON s.id = p.station_id AND s.deleted = false
JOIN result_labels b ON b.test = 'bp' AND b.id = v.bp_id
JOIN result_labels m ON m.test = 'bmi' AND m.id = v.bmi_id
WHERE v.deleted = false AND v.posted_on IS NOT NULL AND p.deleted = false
  AND v.posted_on >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 6 MONTH
GROUP BY 1 ORDER BY 1 DESC LIMIT 100
"""


def daily_summary(db: Tables, start=None, end=None) -> DataFrame:
    """Per-day BP and BMI results and distinct patients, newest first, all days.

    Visits join any persons row (deleted persons count) and both labels.
    """
    v = db.visits.where(live() & F.col("posted_on").isNotNull())
    v = apply_dates(v, "posted_on", start, end)
    v = with_labels(db, v, ("bp", "bmi"))
    per_person = v.groupBy(F.to_date("posted_on").alias("date"), "client_id").agg(
        *_bp_bmi_day_counts(v))
    per_person = per_person.join(
        db.persons.select(F.col("id").alias("client_id")), "client_id", "left_semi")
    names = ["normal_bp", "pre_hypertension", "hypertension", "normal_bmi", "overweight", "obese",
             "total_readings"]
    daily = per_person.groupBy("date").agg(
        *[F.sum(n).cast("bigint").alias(n) for n in names],
        F.count(F.lit(1)).alias("unique_patients"))
    return daily.orderBy(F.desc("date"))


DAILY_SUMMARY_SQL = """
SELECT CAST(v.posted_on AS DATE) AS date,
  count(*) FILTER (WHERE b.title = 'NORMAL') AS normal_bp,
  count(*) FILTER (WHERE b.title = 'PRE-HYPERTENSION') AS pre_hypertension,
  count(*) FILTER (WHERE b.title LIKE '%HYPERTENSION%') AS hypertension,
  count(*) FILTER (WHERE m.title = 'NORMAL') AS normal_bmi,
  count(*) FILTER (WHERE m.title = 'OVERWEIGHT') AS overweight,
  count(*) FILTER (WHERE m.title = 'OBESE') AS obese,
  count(*) AS total_readings,
  count(DISTINCT v.client_id) AS unique_patients
FROM visits v
JOIN result_labels b ON b.test = 'bp' AND b.id = v.bp_id
JOIN result_labels m ON m.test = 'bmi' AND m.id = v.bmi_id
WHERE v.deleted = false AND v.posted_on IS NOT NULL
  AND v.client_id IN (SELECT id FROM persons)
GROUP BY 1
"""


# ---------------------------------------------------------------- summaries

def summary_metrics(db: Tables, f: Filters = Filters()) -> DataFrame:
    """Totals, visits per station and persons per category and gender.

    The scoped visits are first reduced to one row per person (each person has
    one current category, station and gender) with its visit count; the four
    sections are then small aggregates over that frame.
    """
    counts = facts_in_scope(db, VISIT_ACTIVE, f=f).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_person = attach_persons(counts, db, VISIT_ACTIVE, f).select(
        "category", F.coalesce("station", F.lit("Unknown")).alias("station"),
        F.coalesce("gender", F.lit("Unknown")).alias("gender"), "n")
    totals = per_person.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("visits"),
                            F.count(F.lit(1)).alias("clients"))
    totals = totals.select(F.lit("total").alias("section"), F.expr(
        "stack(2, 'visits', visits, 'clients', clients) AS (label, count)"))
    station = per_person.groupBy(F.col("station").alias("label")).agg(
        F.sum("n").cast("bigint").alias("count")).select(F.lit("station").alias("section"), "*")
    category = per_person.groupBy(F.col("category").alias("label")).agg(
        F.count(F.lit(1)).alias("count")).select(F.lit("category").alias("section"), "*")
    gender = per_person.groupBy(F.col("gender").alias("label")).agg(
        F.count(F.lit(1)).alias("count")).select(F.lit("gender").alias("section"), "*")
    return totals.unionByName(station).unionByName(category).unionByName(gender)


_VISIT_ACTIVE_FROM = """
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN categories c ON c.id = p.category_id
LEFT JOIN stations s ON s.id = p.station_id
LEFT JOIN genders g ON g.id = p.gender_id
WHERE v.deleted = false AND v.status = true
"""

SUMMARY_METRICS_SQL = (
    "SELECT 'total' AS section, 'visits' AS label, count(*) AS count" + _VISIT_ACTIVE_FROM
    + " UNION ALL SELECT 'total', 'clients', count(DISTINCT v.client_id)" + _VISIT_ACTIVE_FROM
    + " UNION ALL SELECT 'station', coalesce(s.title, 'Unknown'), count(*)" + _VISIT_ACTIVE_FROM
    + " GROUP BY 2 UNION ALL SELECT 'category', c.title, count(DISTINCT v.client_id)"
    + _VISIT_ACTIVE_FROM + " GROUP BY 2 UNION ALL SELECT 'gender', coalesce(g.title, 'Unknown'),"
    " count(DISTINCT v.client_id)" + _VISIT_ACTIVE_FROM + " GROUP BY 2")

# Buckets of the reading report, per vital, in display order.
READING_BUCKETS = {
    "bp": ("NORMAL", "PRE-HYPERTENSION", "STAGE I HYPERTENSION", "STAGE II HYPERTENSION",
           "HYPOTENSION"),
    "bmi": ("UNDERWEIGHT", "NORMAL", "OVERWEIGHT", "OBESE", "VERY OBESE"),
    "rbs": ("NORMAL", "HYPOGLYCEMIA", "PRE-DIABETIC", "DIABETIC"),
}


def reading_distribution(db: Tables, f: Filters = Filters()) -> DataFrame:
    """Zero-filled counts of active visits per listed label of each vital, plus totals.

    Each vital's label is joined on its own (left), then one global aggregate
    computes every bucket; ``stack`` turns the single row into (vital, bucket).
    """
    v = scoped_facts(db, VISIT_ACTIVE, f=f, gender_like=False)
    v = with_labels(db, v, VISIT_TESTS, how="left")
    aggs, entries = [], []
    for vital, buckets in READING_BUCKETS.items():
        for i, b in enumerate(buckets):
            name = f"{vital}_{i}"
            aggs.append(F.count_if(F.col(vital) == b).alias(name))
            entries.append(f"'{vital}', '{b}', {name}")
        aggs.append(F.count(F.lit(1)).alias(f"{vital}_total"))
        entries.append(f"'{vital}', 'total', {vital}_total")
    one = v.agg(*aggs)
    return one.select(F.expr(f"stack({len(entries)}, {', '.join(entries)}) AS (vital, bucket, count)"))


def _reading_distribution_sql() -> str:
    scoped = ("WITH r AS (SELECT b.title AS bp, m.title AS bmi, r.title AS rbs"
              + _VISIT_ACTIVE_FROM.replace(
                  "WHERE",
                  "LEFT JOIN result_labels b ON b.test = 'bp' AND b.id = v.bp_id "
                  "LEFT JOIN result_labels m ON m.test = 'bmi' AND m.id = v.bmi_id "
                  "LEFT JOIN result_labels r ON r.test = 'rbs' AND r.id = v.rbs_id WHERE")
              + ")")
    parts = []
    for vital, buckets in READING_BUCKETS.items():
        for b in buckets:
            parts.append(f"SELECT '{vital}' AS vital, '{b}' AS bucket, "
                         f"count(*) FILTER (WHERE {vital} = '{b}') AS count FROM r")
        parts.append(f"SELECT '{vital}', 'total', count(*) FROM r")
    return scoped + " " + " UNION ALL ".join(parts)


READING_DISTRIBUTION_SQL = _reading_distribution_sql()


def rbs_distribution(db: Tables, f: Filters = Filters()) -> DataFrame:
    """RBS result counts of active visits of live persons, any category title."""
    v = scoped_facts(db, CLIENT_LIVE, f=f, gender_like=False)
    v = v.join(labels(db, "rbs", live_only=False, title="result"), "rbs_id")
    return v.groupBy("result").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"),
                                                                           "result")


RBS_DISTRIBUTION_SQL = """
SELECT l.title AS result, count(*) AS count
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN categories c ON c.id = p.category_id
JOIN result_labels l ON l.test = 'rbs' AND l.id = v.rbs_id
WHERE v.deleted = false AND v.status = true AND p.deleted = false
GROUP BY 1
"""


def visit_date_range(db: Tables) -> DataFrame:
    """Earliest and latest live visit time and the number of live visits."""
    return db.visits.where(live()).agg(F.min("posted_on").alias("earliest"),
                                       F.max("posted_on").alias("latest"),
                                       F.count(F.lit(1)).alias("total_records"))


VISIT_DATE_RANGE_SQL = """
SELECT min(posted_on) AS earliest, max(posted_on) AS latest, count(*) AS total_records
FROM visits WHERE deleted = false
"""


def person_daily_trends(db: Tables, days: int = 30) -> DataFrame:
    """Daily mean vitals per person over their latest ``days`` days with visits.

    The aggregate to (person, day) comes first; the per-person limit then runs
    as a window group limit, which Spark also applies before the shuffle.
    """
    from pyspark.sql import Window
    v = db.visits.where(live() & F.col("client_id").isNotNull() & F.col("posted_on").isNotNull())
    daily = v.groupBy("client_id", F.to_date("posted_on").alias("date")).agg(
        F.avg(F.col("systolic").cast("double")).alias("avg_systolic"),
        F.avg(F.col("diastolic").cast("double")).alias("avg_diastolic"),
        F.avg(F.col("bmi_value").cast("double")).alias("avg_bmi"),
        F.avg(F.col("rbs_value").cast("double")).alias("avg_rbs"),
        F.count(F.lit(1)).alias("reading_count"))
    w = Window.partitionBy("client_id").orderBy(F.desc("date"))
    return (daily.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= days)
            .drop("_rn"))


PERSON_DAILY_TRENDS_SQL = """
SELECT client_id, date, avg_systolic, avg_diastolic, avg_bmi, avg_rbs, reading_count FROM (
  SELECT client_id, CAST(posted_on AS DATE) AS date,
    avg(CAST(systolic AS DOUBLE)) AS avg_systolic, avg(CAST(diastolic AS DOUBLE)) AS avg_diastolic,
    avg(CAST(bmi_value AS DOUBLE)) AS avg_bmi, avg(CAST(rbs_value AS DOUBLE)) AS avg_rbs,
    count(*) AS reading_count,
    row_number() OVER (PARTITION BY client_id ORDER BY CAST(posted_on AS DATE) DESC) AS rn
  FROM visits WHERE deleted = false AND client_id IS NOT NULL AND posted_on IS NOT NULL
  GROUP BY 1, 2) WHERE rn <= 30
"""


def headcount(db: Tables) -> DataFrame:
    """Live persons of every category and status."""
    return db.persons.where(live()).agg(F.count(F.lit(1)).alias("total"))


HEADCOUNT_SQL = "SELECT count(*) AS total FROM persons WHERE deleted = false"


def multi_value_visit_counts(db: Tables, categories=("EMPLOYEE", "DEPENDENT"),
                             stations=()) -> DataFrame:
    """Live visits per (category, station) under list filters; an empty list disables one."""
    scope = Scope(fact="live", person="live", category="live", station="live", gender=None)
    v = in_lists(scoped_facts(db, scope), category=categories, station=stations)
    return v.groupBy("category", "station").agg(F.count(F.lit(1)).alias("count"))


MULTI_VALUE_VISIT_COUNTS_SQL = """
SELECT c.title AS category, s.title AS station, count(*) AS count
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN categories c ON c.id = p.category_id AND c.deleted = false
JOIN stations s ON s.id = p.station_id AND s.deleted = false
WHERE v.deleted = false AND p.deleted = false AND c.title IN ('EMPLOYEE', 'DEPENDENT')
GROUP BY 1, 2
"""


def data_date_range(db: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Earliest and latest live visit time; ``as_of`` for both when there is none."""
    r = visit_date_range(db)
    return r.select(F.coalesce("earliest", ts_lit(as_of)).alias("earliest"),
                    F.coalesce("latest", ts_lit(as_of)).alias("latest"))


DATA_DATE_RANGE_SQL = """
SELECT coalesce(min(posted_on), TIMESTAMP '2025-07-01 00:00:00') AS earliest,
  coalesce(max(posted_on), TIMESTAMP '2025-07-01 00:00:00') AS latest
FROM visits WHERE deleted = false
"""


def lab_results_by_month(db: Tables) -> DataFrame:
    """Lab records per month, test and result label, for following results over time.

    Live lab records of live persons (any category); each of the eight lab
    tests is read from its own label column and matched to a live label of
    that test.  One scan: the label columns are unpivoted and joined to the
    lookup once.
    """
    scope = Scope(fact="live", person="live", category="any", station=None, gender=None)
    rows = scoped_facts(db, scope, fact="lab_findings")
    columns = [label_column(t) for t in LAB_TESTS]
    stacked = rows.select(F.trunc("posted_on", "month").alias("month"), *columns).unpivot(
        "month", columns, "column", "label_id")
    mapping = F.create_map(*[x for t in LAB_TESTS for x in (F.lit(label_column(t)), F.lit(t))])
    stacked = stacked.select("month", mapping[F.col("column")].alias("test"), "label_id")
    joined = stacked.join(_live_labels(db, LAB_TESTS), ["test", "label_id"])
    return joined.groupBy("month", "test", "result").agg(F.count(F.lit(1)).alias("count"))


def _lab_results_by_month_sql() -> str:
    parts = [f"""
SELECT CAST(date_trunc('month', x.posted_on) AS DATE) AS month, '{t}' AS test, l.title AS result
FROM lab_findings x JOIN persons p ON p.id = x.client_id
JOIN categories c ON c.id = p.category_id
JOIN result_labels l ON l.test = '{t}' AND l.id = x.{t}_id AND l.deleted = false
WHERE x.deleted = false AND p.deleted = false""" for t in LAB_TESTS]
    return ("SELECT month, test, result, count(*) AS count FROM (" + " UNION ALL ".join(parts)
            + ") GROUP BY 1, 2, 3")


LAB_RESULTS_BY_MONTH_SQL = _lab_results_by_month_sql()
