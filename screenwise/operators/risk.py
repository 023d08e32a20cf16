"""Risk stratification: a cumulative model and a last-three-visits model.

The cumulative model counts every abnormal reading in range.  The recent model
votes on each person's last three visits per vital.  Both need all three vital
labels on a visit.  Neither collects a person's history: counts come from a
two-level aggregate, and the last visits from a ranked window whose limit
filter Spark also applies before the shuffle (window group limit).  Persons
join only the reduced rows, so a person holding a large share of visits costs
one small group per map task, however large the persons table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.functions.expressions import NORMAL
from screenwise.functions.filters import Filters
from screenwise.operators.scopes import (
    CLIENT_ACTIVE, CLIENT_LIVE, VISIT_TESTS, attach_persons, facts_in_scope,
    scoped_persons, with_labels)
from screenwise.sources.tables import Tables

PERSON_COLUMNS = ("full_name", "id_number", "phone_number", "category", "station", "gender")


# Columns that break ties between visits with equal time and id (repeated
# rows), so that ranks are the same on every run and partitioning.
TIE_BREAK_COLUMNS = ("bp_id", "bmi_id", "rbs_id", "systolic", "diastolic", "weight", "height",
                     "bmi_value", "rbs_value")


def recency_order(columns=TIE_BREAK_COLUMNS) -> list[Column]:
    """Newest visit first: time descending with unknown times first, then id descending.

    The remaining ``columns`` (ascending, nulls first) break ties between
    repeated rows.
    """
    return ([F.col("posted_on").desc_nulls_first(), F.col("id").desc()]
            + [F.col(c).asc_nulls_first() for c in columns])


def ranked(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Number each person's visits from the newest (``rank``), optionally keeping the first ``limit``."""
    ties = [c for c in TIE_BREAK_COLUMNS if c in df.columns]
    w = Window.partitionBy("client_id").orderBy(*recency_order(ties))
    out = df.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        out = out.where(F.col("rank") <= limit)
    return out


# ---------------------------------------------------------------- cumulative model

def abnormal_reading_counts(db: Tables, f: Filters = Filters()) -> DataFrame:
    """Per person: distinct visits, distinct abnormal visits per vital, latest visit time.

    Titles are compared untrimmed, so a padded 'NORMAL ' counts as abnormal.
    Visits are first reduced to one row per (person, visit id), which makes
    the distinct counts plain counts and keeps the aggregation map-side.
    """
    v = facts_in_scope(db, CLIENT_LIVE, f=f)
    v = with_labels(db, v, VISIT_TESTS)
    per_visit = v.groupBy("client_id", "id").agg(
        *[F.max(F.col(t) != NORMAL).alias(f"a_{t}") for t in VISIT_TESTS],
        F.max("posted_on").alias("posted_on"))
    per_person = per_visit.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("total_visits"),
        *[F.count_if(F.col(f"a_{t}")).alias(f"abnormal_{t}") for t in VISIT_TESTS],
        F.max("posted_on").alias("last_visit_date"))
    return attach_persons(per_person, db, CLIENT_LIVE, f).select(
        "client_id", *PERSON_COLUMNS, "total_visits", *[f"abnormal_{t}" for t in VISIT_TESTS],
        "last_visit_date")


_CLIENT_LIVE_LABELLED = """
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN categories c ON c.id = p.category_id
LEFT JOIN stations s ON s.id = p.station_id
LEFT JOIN genders g ON g.id = p.gender_id
JOIN result_labels b ON b.test = 'bp' AND b.id = v.bp_id
JOIN result_labels m ON m.test = 'bmi' AND m.id = v.bmi_id
JOIN result_labels r ON r.test = 'rbs' AND r.id = v.rbs_id
WHERE v.deleted = false AND v.status = true AND p.deleted = false
"""

ABNORMAL_READING_COUNTS_SQL = """
SELECT p.id AS client_id, p.full_name, p.id_number, p.phone_number, c.title AS category,
  s.title AS station, g.title AS gender, count(DISTINCT v.id) AS total_visits,
  count(DISTINCT CASE WHEN b.title <> 'NORMAL' THEN v.id END) AS abnormal_bp,
  count(DISTINCT CASE WHEN m.title <> 'NORMAL' THEN v.id END) AS abnormal_bmi,
  count(DISTINCT CASE WHEN r.title <> 'NORMAL' THEN v.id END) AS abnormal_rbs,
  max(v.posted_on) AS last_visit_date""" + _CLIENT_LIVE_LABELLED + " GROUP BY 1, 2, 3, 4, 5, 6, 7"

_ARC_COLUMNS = ("client_id",) + PERSON_COLUMNS + ("total_visits", "abnormal_bp", "abnormal_bmi",
                                                  "abnormal_rbs")


def cumulative_risk(db: Tables, f: Filters = Filters(), limit: int = 100) -> DataFrame:
    """Top people by number of vitals ever abnormal, with a cumulative risk level.

    HIGH with all three vitals, or at least two abnormal BP and two abnormal
    BMI visits; else MEDIUM with two, LOW with one; none is dropped.
    """
    c = abnormal_reading_counts(db, f)
    conditions = sum((F.col(f"abnormal_{t}") > 0).cast("int") for t in VISIT_TESTS)
    c = c.withColumn("conditions_count", conditions.cast("int"))
    level = (F.when((F.col("conditions_count") == 3)
                    | ((F.col("abnormal_bp") >= 2) & (F.col("abnormal_bmi") >= 2)), "HIGH")
             .when(F.col("conditions_count") == 2, "MEDIUM")
             .when(F.col("conditions_count") == 1, "LOW"))
    return (c.where(F.col("conditions_count") > 0).withColumn("risk_level", level)
            .orderBy(F.desc("conditions_count"), F.desc("total_visits"), "client_id")
            .limit(limit)
            .select(*_ARC_COLUMNS, "last_visit_date", "conditions_count", "risk_level"))


CUMULATIVE_RISK_SQL = """
WITH a AS (""" + ABNORMAL_READING_COUNTS_SQL + """),
k AS (SELECT *, CAST((abnormal_bp > 0)::INT + (abnormal_bmi > 0)::INT + (abnormal_rbs > 0)::INT
                     AS INTEGER) AS conditions_count FROM a)
SELECT *, CASE WHEN conditions_count = 3 OR (abnormal_bp >= 2 AND abnormal_bmi >= 2) THEN 'HIGH'
               WHEN conditions_count = 2 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM k WHERE conditions_count > 0
ORDER BY conditions_count DESC, total_visits DESC, client_id LIMIT 100
"""


def multi_visit_persons(db: Tables, f: Filters = Filters(), min_visits: int = 2,
                        limit: int = 100) -> DataFrame:
    """Top people with at least ``min_visits`` visits (0 means 2), whatever their results."""
    if not min_visits:
        min_visits = 2
    c = abnormal_reading_counts(db, f)
    return (c.where(F.col("total_visits") >= min_visits)
            .orderBy(F.desc("total_visits"), "client_id").limit(limit)
            .select(*_ARC_COLUMNS))


MULTI_VISIT_PERSONS_SQL = """
SELECT client_id, full_name, id_number, phone_number, category, station, gender, total_visits,
  abnormal_bp, abnormal_bmi, abnormal_rbs
FROM (""" + ABNORMAL_READING_COUNTS_SQL + """) WHERE total_visits >= 2
ORDER BY total_visits DESC, client_id LIMIT 100
"""


# ---------------------------------------------------------------- recent model

def _abnormal_trimmed(c: str) -> Column:
    """Trimmed title differs from NORMAL; a null title is abnormal."""
    return ~F.coalesce(F.trim(F.col(c)) == NORMAL, F.lit(False))


def majority_class(a: Column, m: Column) -> Column:
    """Class of a vital with ``a`` abnormal results among the last ``m``."""
    return (F.when(a * 2 > m, "ABNORMAL").when((a * 2 == m) & (m > 0), "MIXED")
            .otherwise(NORMAL))


def level_and_score(classes: list[Column], returned: Column) -> tuple[Column, Column]:
    """Risk level and score from the class of each vital and whether the person came twice."""
    abnormal = sum((c == "ABNORMAL").cast("int") for c in classes)
    mixed = sum((c == "MIXED").cast("int") for c in classes)
    level = (F.when(abnormal >= 2, "HIGH").when((abnormal == 1) | (mixed >= 1), "MEDIUM")
             .otherwise("LOW"))
    score = F.least(F.lit(100), abnormal * 35 + mixed * 15 + F.when(returned, 10).otherwise(0))
    return level, score.cast("int")


def person_risk(db: Tables, f: Filters = Filters()) -> DataFrame:
    """Per-person class, status, risk level and score from the last three visits.

    With m = min(visits, 3) and a abnormal among them: 2a > m ABNORMAL,
    2a = m MIXED, else NORMAL.  HIGH with two ABNORMAL vitals, MEDIUM with
    one or any MIXED, else LOW.  Score = min(100, 35A + 15M + 10 if two or
    more visits).  The status of an ABNORMAL vital is its newest abnormal
    title ('ABNORMAL' when that is null or empty).

    A visit loaded twice counts once in ``total_visits``, while each of its rows has a vote.

    Totals and last visits each scan the visits, since both shrink on the map
    side; one shared pass would have to shuffle every visit.
    """
    v = facts_in_scope(db, CLIENT_ACTIVE, f=f)
    v = with_labels(db, v, VISIT_TESTS)
    totals = (v.groupBy("client_id", "id").agg(F.max("posted_on").alias("posted_on"))
              .groupBy("client_id").agg(F.count(F.lit(1)).alias("total_visits"),
                                        F.max("posted_on").alias("last_visit_date")))
    last3 = ranked(v.select("client_id", "id", "posted_on", "bp_id", "bmi_id", "rbs_id",
                            *VISIT_TESTS), limit=3)
    aggs = [F.count(F.lit(1)).alias("m")]
    for t in VISIT_TESTS:
        abn = _abnormal_trimmed(t)
        aggs.append(F.count_if(abn).alias(f"a_{t}"))
        newest = F.min(F.when(abn, F.struct(F.col("rank"),
                                            F.coalesce(F.trim(F.col(t)), F.lit("")).alias("t"))))
        aggs.append(newest.getField("t").alias(f"n_{t}"))
    votes = last3.groupBy("client_id").agg(*aggs)
    out = attach_persons(totals.join(votes, "client_id"), db, CLIENT_ACTIVE, f, gender_like=True)
    for t in VISIT_TESTS:
        out = out.withColumn(f"{t}_class", majority_class(F.col(f"a_{t}"), F.col("m")))
        out = out.withColumn(f"{t}_status", F.when(
            F.col(f"{t}_class") == "ABNORMAL",
            F.when(F.col(f"n_{t}") == "", "ABNORMAL").otherwise(F.col(f"n_{t}")))
            .otherwise(F.col(f"{t}_class")))
    classes = [F.col(f"{t}_class") for t in VISIT_TESTS]
    level, score = level_and_score(classes, F.col("total_visits") >= 2)
    conditions = F.filter(F.array(*[F.when(F.col(f"{t}_class") != NORMAL, F.lit(t.upper()))
                                    for t in VISIT_TESTS]), lambda x: x.isNotNull())
    return out.select(
        "client_id", "full_name", "id_number", "phone_number", "category",
        F.coalesce("station", F.lit("Unknown")).alias("station"),
        F.coalesce("gender", F.lit("Unknown")).alias("gender"),
        "total_visits", "last_visit_date",
        *[f"{t}_class" for t in VISIT_TESTS], *[f"{t}_status" for t in VISIT_TESTS],
        conditions.alias("abnormal_conditions"),
        F.size(conditions).cast("int").alias("conditions_count"),
        (F.size(conditions) == 0).alias("is_healthy"),
        level.alias("risk_level"), score.alias("risk_score"))


_CLIENT_ACTIVE_LABELLED = """
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN categories c ON c.id = p.category_id
LEFT JOIN stations s ON s.id = p.station_id
LEFT JOIN genders g ON g.id = p.gender_id
JOIN result_labels b ON b.test = 'bp' AND b.id = v.bp_id
JOIN result_labels m ON m.test = 'bmi' AND m.id = v.bmi_id
JOIN result_labels r ON r.test = 'rbs' AND r.id = v.rbs_id
WHERE v.deleted = false AND v.status = true AND p.deleted = false AND p.status = true
"""


def _person_risk_sql() -> str:
    # Lists ordered newest first; the vote reads the first three entries.
    lists = ", ".join(
        f"list(trim({a}.title) ORDER BY v.posted_on DESC NULLS FIRST, v.id DESC, "
        "v.bp_id ASC NULLS FIRST, v.bmi_id ASC NULLS FIRST, v.rbs_id ASC NULLS FIRST)"
        f" AS {t}_list" for a, t in (("b", "bp"), ("m", "bmi"), ("r", "rbs")))
    h = f"""
WITH h AS (
  SELECT p.id AS client_id, any_value(p.full_name) AS full_name, any_value(p.id_number) AS id_number,
    any_value(p.phone_number) AS phone_number, any_value(c.title) AS category,
    coalesce(any_value(s.title), 'Unknown') AS station, coalesce(any_value(g.title), 'Unknown') AS gender,
    count(DISTINCT v.id) AS total_visits, max(v.posted_on) AS last_visit_date, {lists}
  {_CLIENT_ACTIVE_LABELLED} GROUP BY p.id),
k AS (SELECT *,"""
    cols = []
    for t in VISIT_TESTS:
        top = f"{t}_list[1:3]"
        abn = f"len(list_filter({top}, lambda x: x IS NULL OR x <> 'NORMAL'))"
        cols.append(f"""
    CASE WHEN 2 * {abn} > len({top}) THEN 'ABNORMAL'
         WHEN 2 * {abn} = len({top}) THEN 'MIXED' ELSE 'NORMAL' END AS {t}_class,
    list_filter({top}, lambda x: x IS NULL OR x <> 'NORMAL')[1] AS {t}_first""")
    k = ",".join(cols) + " FROM h),"
    z = """
z AS (SELECT *,
    (bp_class = 'ABNORMAL')::INT + (bmi_class = 'ABNORMAL')::INT + (rbs_class = 'ABNORMAL')::INT AS na,
    (bp_class = 'MIXED')::INT + (bmi_class = 'MIXED')::INT + (rbs_class = 'MIXED')::INT AS nm
  FROM k)
SELECT client_id, full_name, id_number, phone_number, category, station, gender, total_visits,
  last_visit_date, bp_class, bmi_class, rbs_class,"""
    st = ",".join(f"""
  CASE WHEN {t}_class = 'ABNORMAL' THEN
    CASE WHEN {t}_first IS NULL OR {t}_first = '' THEN 'ABNORMAL' ELSE {t}_first END
  ELSE {t}_class END AS {t}_status""" for t in VISIT_TESTS)
    tail = """,
  list_filter(['BP', 'BMI', 'RBS'], lambda x, i: [bp_class, bmi_class, rbs_class][i] <> 'NORMAL')
    AS abnormal_conditions,
  CAST(3 - (bp_class = 'NORMAL')::INT - (bmi_class = 'NORMAL')::INT - (rbs_class = 'NORMAL')::INT
    AS INTEGER) AS conditions_count,
  na + nm = 0 AS is_healthy,
  CASE WHEN na >= 2 THEN 'HIGH' WHEN na = 1 OR nm >= 1 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
  CAST(least(100, 35 * na + 15 * nm + CASE WHEN total_visits >= 2 THEN 10 ELSE 0 END) AS INTEGER)
    AS risk_score
FROM z"""
    return h + k + z + st + tail


PERSON_RISK_SQL = _person_risk_sql()


def population_health(db: Tables, f: Filters = Filters(), levels: DataFrame | None = None) -> DataFrame:
    """Counts and shares of people per risk level, plus the visit volume.

    ``levels`` is a stored result of ``person_risk`` over the same tables and filters, if there is one.
    The person rows and the visits per person are stacked and counted by one
    global aggregate, so the two one-row results need no cross join.
    """
    levels = person_risk(db, f) if levels is None else levels
    risk = levels.select(F.lit(True).alias("is_person"), "risk_level")
    risk = risk.withColumn("visits", F.lit(0).cast("bigint"))
    visits = facts_in_scope(db, CLIENT_LIVE, f=f).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("visits"))
    persons = scoped_persons(db, CLIENT_LIVE, f, gender_like=True, need_station=False,
                             need_gender=False)
    visits = visits.join(persons, "client_id").select(
        F.lit(False).alias("is_person"), F.lit(None).cast("string").alias("risk_level"), "visits")
    both = risk.unionByName(visits)
    one = both.agg(
        F.count_if(F.col("is_person")).alias("total_clients"),
        F.coalesce(F.sum("visits"), F.lit(0)).cast("bigint").alias("total_visits"),
        F.count_if(F.col("risk_level") == "LOW").alias("healthy"),
        F.count_if(F.col("risk_level") == "MEDIUM").alias("intermediate"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_risk"))

    def pct(c):
        return F.coalesce(F.try_divide(F.col(c) * F.lit(100.0), F.col("total_clients")),
                          F.lit(0.0)).alias(f"{c}_pct")
    return one.select("total_clients", "total_visits", "healthy", "intermediate", "high_risk",
                      pct("healthy"), pct("intermediate"), pct("high_risk"))


POPULATION_HEALTH_SQL = """
WITH r AS (""" + PERSON_RISK_SQL + """),
t AS (SELECT count(*) AS total_visits FROM visits v JOIN persons p ON p.id = v.client_id
      JOIN categories c ON c.id = p.category_id
      WHERE v.deleted = false AND v.status = true AND p.deleted = false)
SELECT count(*) AS total_clients, (SELECT total_visits FROM t) AS total_visits,
  count(*) FILTER (WHERE risk_level = 'LOW') AS healthy,
  count(*) FILTER (WHERE risk_level = 'MEDIUM') AS intermediate,
  count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk,
  coalesce(100.0 * count(*) FILTER (WHERE risk_level = 'LOW') / nullif(count(*), 0), 0) AS healthy_pct,
  coalesce(100.0 * count(*) FILTER (WHERE risk_level = 'MEDIUM') / nullif(count(*), 0), 0)
    AS intermediate_pct,
  coalesce(100.0 * count(*) FILTER (WHERE risk_level = 'HIGH') / nullif(count(*), 0), 0)
    AS high_risk_pct
FROM r
"""

# Display buckets of each vital's status and the statuses each one takes.
STATUS_BUCKETS = {
    "bp": (("NORMAL", ("NORMAL",)), ("PRE-HYPERTENSION", ("PRE-HYPERTENSION",)),
           ("STAGE I HYPERTENSION", ("STAGE I HYPERTENSION", "STAGE 1 HYPERTENSION")),
           ("STAGE II HYPERTENSION", ("STAGE II HYPERTENSION", "STAGE 2 HYPERTENSION",
                                      "HYPERTENSION")),
           ("HYPOTENSION", ("HYPOTENSION",))),
    "bmi": tuple((b, (b,)) for b in ("UNDERWEIGHT", "NORMAL", "OVERWEIGHT", "OBESE", "VERY OBESE")),
    "rbs": tuple((b, (b,)) for b in ("NORMAL", "HYPOGLYCEMIA", "PRE-DIABETIC", "DIABETIC")),
}


def status_distribution(db: Tables, f: Filters = Filters()) -> DataFrame:
    """Persons per displayed status bucket of each vital, zero-filled, with mixed and total."""
    r = person_risk(db, f)
    aggs, entries = [], []
    for vital, buckets in STATUS_BUCKETS.items():
        status = F.col(f"{vital}_status")
        for i, (bucket, statuses) in enumerate(buckets):
            aggs.append(F.count_if(status.isin(*statuses)).alias(f"{vital}_{i}"))
            entries.append(f"'{vital}', '{bucket}', {vital}_{i}")
        aggs.append(F.count_if(status == "MIXED").alias(f"{vital}_mixed"))
        entries.append(f"'{vital}', 'mixed', {vital}_mixed")
        aggs.append(F.count(F.lit(1)).alias(f"{vital}_total"))
        entries.append(f"'{vital}', 'total', {vital}_total")
    return r.agg(*aggs).select(
        F.expr(f"stack({len(entries)}, {', '.join(entries)}) AS (vital, bucket, count)"))


def _status_distribution_sql() -> str:
    parts = []
    for vital, buckets in STATUS_BUCKETS.items():
        for bucket, statuses in buckets:
            values = ", ".join(f"'{s}'" for s in statuses)
            parts.append(f"SELECT '{vital}' AS vital, '{bucket}' AS bucket, count(*) FILTER "
                         f"(WHERE {vital}_status IN ({values})) AS count FROM r")
        parts.append(f"SELECT '{vital}', 'mixed', count(*) FILTER (WHERE {vital}_status = 'MIXED') FROM r")
        parts.append(f"SELECT '{vital}', 'total', count(*) FROM r")
    return "WITH r AS (" + PERSON_RISK_SQL + ") " + " UNION ALL ".join(parts)


STATUS_DISTRIBUTION_SQL = _status_distribution_sql()


def high_risk_persons(db: Tables, f: Filters = Filters()) -> DataFrame:
    """Every HIGH-risk person, by conditions then visits descending; no limit."""
    return (person_risk(db, f).where(F.col("risk_level") == "HIGH")
            .orderBy(F.desc("conditions_count"), F.desc("total_visits"), "client_id")
            .select("client_id", *PERSON_COLUMNS, "total_visits", "conditions_count",
                    "risk_score", "abnormal_conditions"))


HIGH_RISK_PERSONS_SQL = """
SELECT client_id, full_name, id_number, phone_number, category, station, gender, total_visits,
  conditions_count, risk_score, abnormal_conditions
FROM (""" + PERSON_RISK_SQL + """) WHERE risk_level = 'HIGH'
"""


def risk_cohort(db: Tables, level: str = "HIGH", category: str | None = None) -> DataFrame:
    """Every person at one risk level, optionally of one category title."""
    r = person_risk(db).where(F.col("risk_level") == level)
    if category:
        r = r.where(F.col("category") == category)
    return r.select("client_id", *PERSON_COLUMNS, "risk_level", "risk_score", "conditions_count")


RISK_COHORT_SQL = """
SELECT client_id, full_name, id_number, phone_number, category, station, gender, risk_level,
  risk_score, conditions_count
FROM (""" + PERSON_RISK_SQL + """) WHERE risk_level = 'HIGH'
"""


# ---------------------------------------------------------------- patterns and histories

def recent_abnormal_pattern(db: Tables, f: Filters = Filters(), vital: str = "rbs",
                            n: int = 2) -> DataFrame:
    """People abnormal in at least half of their last ``n`` visits (0 means 2).

    k = abnormal (trimmed title not NORMAL) among ranks 1..n; kept when the
    person has at least n visits and k >= ceil(n/2).  k = n is
    CONFIRMED_ABNORMAL, else k >= 2 LIKELY_ABNORMAL, else MONITORING.
    """
    if vital not in VISIT_TESTS:
        raise ValueError(f"unknown vital {vital!r}")
    if not n:
        n = 2
    v = facts_in_scope(db, CLIENT_ACTIVE, f=f)
    v = with_labels(db, v, VISIT_TESTS)
    totals = v.groupBy("client_id").agg(F.count(F.lit(1)).alias("total_visits"))
    top = ranked(v.select("client_id", "id", "posted_on", "bp_id", "bmi_id", "rbs_id", vital),
                 limit=max(n, 3))
    title = F.trim(F.col(vital))
    votes = top.groupBy("client_id").agg(
        F.count_if((F.col("rank") <= n) & (title != NORMAL)).alias("consecutive_abnormal_count"),
        F.max(F.when(F.col("rank") == 1, F.struct("posted_on"))).getField("posted_on")
        .alias("last_visit"),
        *[F.max(F.when(F.col("rank") == i, F.struct(title.alias("t")))).getField("t").alias(name)
          for i, name in ((1, "latest_status"), (2, "previous_status"), (3, "two_visits_ago"))])
    k = F.col("consecutive_abnormal_count")
    pattern = (F.when(k == n, "CONFIRMED_ABNORMAL").when(k >= 2, "LIKELY_ABNORMAL")
               .otherwise("MONITORING"))
    need = -(-n // 2)
    out = totals.join(votes, "client_id").where((F.col("total_visits") >= n) & (k >= need))
    out = attach_persons(out, db, CLIENT_ACTIVE, f, gender_like=True)
    return (out.select("client_id", "full_name", "id_number", "phone_number", "category",
                       F.coalesce("station", F.lit("Unknown")).alias("station"), "gender",
                       "total_visits", "last_visit", "consecutive_abnormal_count",
                       "latest_status", "previous_status", "two_visits_ago",
                       pattern.alias("pattern"))
            .orderBy(F.desc("consecutive_abnormal_count"), F.desc("total_visits"), "client_id"))


RECENT_ABNORMAL_PATTERN_SQL = """
WITH s AS (
  SELECT p.id AS client_id, p.full_name, p.id_number, p.phone_number, c.title AS category,
    coalesce(s.title, 'Unknown') AS station, g.title AS gender, v.posted_on, trim(r.title) AS t,
    row_number() OVER (PARTITION BY p.id ORDER BY v.posted_on DESC NULLS FIRST, v.id DESC,
                       v.bp_id ASC NULLS FIRST, v.bmi_id ASC NULLS FIRST,
                       v.rbs_id ASC NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY p.id) AS total_visits
  """ + _CLIENT_ACTIVE_LABELLED + """)
SELECT client_id, any_value(full_name), any_value(id_number), any_value(phone_number),
  any_value(category), any_value(station), any_value(gender), any_value(total_visits),
  max(posted_on) FILTER (WHERE rn = 1) AS last_visit,
  count(*) FILTER (WHERE rn <= 2 AND t <> 'NORMAL') AS k,
  max(t) FILTER (WHERE rn = 1), max(t) FILTER (WHERE rn = 2), max(t) FILTER (WHERE rn = 3),
  CASE WHEN count(*) FILTER (WHERE rn <= 2 AND t <> 'NORMAL') = 2 THEN 'CONFIRMED_ABNORMAL'
       WHEN count(*) FILTER (WHERE rn <= 2 AND t <> 'NORMAL') >= 2 THEN 'LIKELY_ABNORMAL'
       ELSE 'MONITORING' END
FROM s GROUP BY client_id
HAVING any_value(total_visits) >= 2 AND count(*) FILTER (WHERE rn <= 2 AND t <> 'NORMAL') >= 1
"""


def vital_status_history(db: Tables, vital: str = "bp") -> DataFrame:
    """Per person, every visit's trimmed ``vital`` title, newest first, full length.

    The list of a person is one row by definition, so its size grows with
    that person's visits; entries are (order key, title) structs sorted once.
    """
    if vital not in VISIT_TESTS:
        raise ValueError(f"unknown vital {vital!r}")
    v = with_labels(db, facts_in_scope(db, CLIENT_ACTIVE), (vital,))
    entry = F.struct(F.col("posted_on").isNull().alias("k0"), F.col("posted_on").alias("k1"),
                     F.col("id").alias("k2"), F.trim(F.col(vital)).alias("t"))
    grouped = v.groupBy("client_id").agg(F.sort_array(F.collect_list(entry), asc=False)
                                         .alias("entries"))
    persons = scoped_persons(db, CLIENT_ACTIVE, need_station=False, need_gender=False)
    return grouped.join(persons, "client_id").select("client_id", F.transform("entries", lambda e: e.getField("t"))
                          .alias("statuses"))


VITAL_STATUS_HISTORY_SQL = """
SELECT p.id AS client_id,
  list(trim(b.title) ORDER BY v.posted_on IS NULL DESC, v.posted_on DESC, v.id DESC,
       trim(b.title) DESC) AS statuses
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN categories c ON c.id = p.category_id
JOIN result_labels b ON b.test = 'bp' AND b.id = v.bp_id
WHERE v.deleted = false AND v.status = true AND p.deleted = false AND p.status = true
GROUP BY p.id
"""


def station_risk_profile(db: Tables, f: Filters = Filters()) -> DataFrame:
    """Persons per risk level of the last-three-visits model, per station.

    Shows where follow-up screening is most needed: for each station title
    (null shown as 'Unknown') the persons at LOW, MEDIUM and HIGH risk, their
    total and the HIGH share in percent (two decimals).
    """
    r = person_risk(db, f)
    out = r.groupBy("station").agg(
        F.count_if(F.col("risk_level") == "LOW").alias("low"),
        F.count_if(F.col("risk_level") == "MEDIUM").alias("medium"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high"),
        F.count(F.lit(1)).alias("persons"))
    return out.withColumn("high_pct", F.round(F.col("high") * 100.0 / F.col("persons"), 2))


STATION_RISK_PROFILE_SQL = """
SELECT station, count(*) FILTER (WHERE risk_level = 'LOW') AS low,
  count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium,
  count(*) FILTER (WHERE risk_level = 'HIGH') AS high, count(*) AS persons,
  round(count(*) FILTER (WHERE risk_level = 'HIGH') * 100.0 / count(*), 2) AS high_pct
FROM (""" + PERSON_RISK_SQL + """) GROUP BY station
"""
