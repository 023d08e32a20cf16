"""Screening periods: campaigns found as runs of screening days.

Days are aggregated first (one row per calendar day, a number bounded by the
calendar span, not by the data volume); only then does an ordered window over
all days number the periods.  That window runs in one partition by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise.functions.expressions import active, month_label
from screenwise.functions.filters import Filters
from screenwise.operators.scopes import (
    CLIENT_ACTIVE, VISIT_TESTS, attach_persons, facts_in_scope, scoped_persons, with_labels)
from screenwise.sources.tables import Tables

# A new period starts after a gap of strictly more than this many days.
PERIOD_GAP_DAYS = 20


def number_periods(days: DataFrame, day_col: str = "day", gap_days: int = PERIOD_GAP_DAYS) -> DataFrame:
    """Add ``period_id`` to one-row-per-day input: 1 on the first day, +1 after each gap."""
    w = Window.orderBy(day_col)
    prev = F.lag(day_col).over(w)
    starts = days.withColumn("_start", F.when(prev.isNull() | (F.datediff(F.col(day_col), prev)
                                                                > gap_days), 1).otherwise(0))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("period_id", F.sum("_start").over(running).cast("bigint")).drop("_start")


def participation_periods(db: Tables, f: Filters = Filters(), min_days: int = 2,
                          gap_days: int = PERIOD_GAP_DAYS) -> DataFrame:
    """Campaign periods over the filtered screening days, with totals.

    total_unique_clients sums the daily distinct counts, so a person screened
    on two days of one period counts twice.  Periods with fewer than
    ``min_days`` screening days are dropped but keep their ids.  The label
    shows one month when start and end share the month number (ignoring the
    year), else a range.
    """
    persons = scoped_persons(db, CLIENT_ACTIVE, f, gender_like=True, need_station=False,
                             need_gender=False)
    per_person = (facts_in_scope(db, CLIENT_ACTIVE, f=f).where(F.col("posted_on").isNotNull())
                  .groupBy(F.to_date("posted_on").alias("day"), "client_id")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .join(persons, "client_id"))
    days = per_person.groupBy("day").agg(F.sum("n").alias("tallies"),
                                         F.count(F.lit(1)).alias("clients"))
    numbered = number_periods(days, "day", gap_days)
    per = numbered.groupBy("period_id").agg(
        F.min("day").alias("period_start"), F.max("day").alias("period_end"),
        F.sum("tallies").cast("bigint").alias("total_tallies"),
        F.sum("clients").cast("bigint").alias("total_unique_clients"),
        F.count(F.lit(1)).alias("screening_days"))
    label = F.when(F.month("period_start") == F.month("period_end"), month_label("period_start")
                   ).otherwise(F.concat(month_label("period_start"), F.lit(" - "),
                                        month_label("period_end")))
    avg = F.round(F.col("total_tallies").cast("decimal(38,6)") / F.col("screening_days"), 1)
    return (per.where(F.col("screening_days") >= min_days)
            .select("period_id", "period_start", "period_end", label.alias("period_label"),
                    "total_tallies", "total_unique_clients", "screening_days",
                    avg.cast("double").alias("avg_daily_tallies"),
                    F.year("period_start").alias("year"))
            .orderBy("period_start"))


PARTICIPATION_PERIODS_SQL = """
WITH d AS (
  SELECT CAST(v.posted_on AS DATE) AS day, count(*) AS tallies, count(DISTINCT p.id) AS clients
  FROM visits v JOIN persons p ON p.id = v.client_id
  JOIN categories c ON c.id = p.category_id
  WHERE v.deleted = false AND v.status = true AND p.deleted = false AND p.status = true
    AND v.posted_on IS NOT NULL
  GROUP BY 1),
g AS (SELECT *, CASE WHEN day - lag(day) OVER (ORDER BY day) <= 20 THEN 0 ELSE 1 END AS s FROM d),
n AS (SELECT *, sum(s) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS period_id FROM g)
SELECT CAST(period_id AS BIGINT) AS period_id, min(day) AS period_start, max(day) AS period_end,
  CASE WHEN month(min(day)) = month(max(day)) THEN strftime(min(day), '%b %Y')
       ELSE strftime(min(day), '%b %Y') || ' - ' || strftime(max(day), '%b %Y') END AS period_label,
  sum(tallies)::BIGINT AS total_tallies, sum(clients)::BIGINT AS total_unique_clients,
  count(*) AS screening_days,
  CAST(round(CAST(sum(tallies) AS DECIMAL(38, 6)) / count(*), 1) AS DOUBLE) AS avg_daily_tallies,
  CAST(year(min(day)) AS INTEGER) AS year
FROM n GROUP BY period_id HAVING count(*) >= 2
"""


def latest_period(db: Tables, gap_days: int = PERIOD_GAP_DAYS) -> DataFrame:
    """The last period over all active visits: no person join, no filters, no minimum."""
    days = (db.visits.where(active() & F.col("posted_on").isNotNull())
            .select(F.to_date("posted_on").alias("day")).distinct())
    numbered = number_periods(days, "day", gap_days)
    per = numbered.groupBy("period_id").agg(F.min("day").alias("period_start"),
                                            F.max("day").alias("period_end"))
    return per.orderBy(F.desc("period_id")).limit(1)


LATEST_PERIOD_SQL = """
WITH d AS (SELECT DISTINCT CAST(posted_on AS DATE) AS day FROM visits
           WHERE deleted = false AND status = true AND posted_on IS NOT NULL),
g AS (SELECT day, CASE WHEN day - lag(day) OVER (ORDER BY day) <= 20 THEN 0 ELSE 1 END AS s FROM d),
n AS (SELECT day, sum(s) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS period_id FROM g)
SELECT CAST(period_id AS BIGINT) AS period_id, min(day) AS period_start, max(day) AS period_end
FROM n GROUP BY period_id ORDER BY period_id DESC LIMIT 1
"""

_PERSON_COLUMNS = ("client_id", "full_name", "id_number", "phone_number", "category", "station",
                   "gender")


def latest_period_abnormal(db: Tables, vital: str = "rbs", category: str | None = None,
                           whole_last_day: bool = False) -> DataFrame:
    """Persons with an abnormal ``vital`` inside the latest period.

    The period bounds are one scalar subquery.  The end bound is the last day's
    midnight, so most of that day is excluded unless ``whole_last_day``.
    Titles are compared untrimmed, so a padded 'NORMAL ' is abnormal.
    """
    if vital not in VISIT_TESTS:
        raise ValueError(f"unknown vital {vital!r}")
    end_day = F.col("period_end")
    if whole_last_day:
        end_day = F.date_add(end_day, 1)
    period = latest_period(db).select(F.struct(
        F.col("period_start").cast("timestamp_ntz").alias("start"),
        end_day.cast("timestamp_ntz").alias("end"))).scalar()
    start, end = period.getField("start"), period.getField("end")
    v = with_labels(db, facts_in_scope(db, CLIENT_ACTIVE), VISIT_TESTS)
    v = v.where((F.col("posted_on") >= start)
                & ((F.col("posted_on") < end) if whole_last_day else (F.col("posted_on") <= end)))
    per_visit = v.groupBy("client_id", "id").agg(
        *[F.max(F.col(t) != "NORMAL").alias(f"a_{t}") for t in VISIT_TESTS])
    per = per_visit.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("visits_in_period"),
        *[F.count_if(F.col(f"a_{t}")).alias(f"abnormal_{t}") for t in VISIT_TESTS])
    per = attach_persons(per.where(F.col(f"abnormal_{vital}") > 0), db, CLIENT_ACTIVE,
                         Filters(category=category))
    return (per
            .select(*[F.coalesce("station", F.lit("Unknown")).alias("station") if c == "station"
                      else c for c in _PERSON_COLUMNS],
                    "visits_in_period", *[f"abnormal_{t}" for t in VISIT_TESTS])
            .orderBy(F.desc("visits_in_period"), "client_id"))


LATEST_PERIOD_ABNORMAL_SQL = """
WITH lp AS (""" + LATEST_PERIOD_SQL + """)
SELECT p.id AS client_id, p.full_name, p.id_number, p.phone_number, c.title AS category,
  coalesce(s.title, 'Unknown') AS station, g.title AS gender,
  count(DISTINCT v.id) AS visits_in_period,
  count(DISTINCT CASE WHEN b.title <> 'NORMAL' THEN v.id END) AS abnormal_bp,
  count(DISTINCT CASE WHEN m.title <> 'NORMAL' THEN v.id END) AS abnormal_bmi,
  count(DISTINCT CASE WHEN r.title <> 'NORMAL' THEN v.id END) AS abnormal_rbs
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN categories c ON c.id = p.category_id
LEFT JOIN stations s ON s.id = p.station_id
LEFT JOIN genders g ON g.id = p.gender_id
JOIN result_labels b ON b.test = 'bp' AND b.id = v.bp_id
JOIN result_labels m ON m.test = 'bmi' AND m.id = v.bmi_id
JOIN result_labels r ON r.test = 'rbs' AND r.id = v.rbs_id
WHERE v.deleted = false AND v.status = true AND p.deleted = false AND p.status = true
  AND v.posted_on >= (SELECT CAST(period_start AS TIMESTAMP) FROM lp)
  AND v.posted_on <= (SELECT CAST(period_end AS TIMESTAMP) FROM lp)
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING count(DISTINCT CASE WHEN r.title <> 'NORMAL' THEN v.id END) > 0
"""


def period_station_coverage(db: Tables, f: Filters = Filters(),
                            gap_days: int = PERIOD_GAP_DAYS) -> DataFrame:
    """Distinct persons screened per station in each campaign period.

    Periods are numbered over the scoped screening days as in the period
    report (all periods, whatever their length).  The day-to-period table
    has one row per screening day, so it is bounded by the calendar.
    """
    v = facts_in_scope(db, CLIENT_ACTIVE, f=f).where(F.col("posted_on").isNotNull())
    persons = scoped_persons(db, CLIENT_ACTIVE, f, gender_like=True, need_station=True,
                             need_gender=False)
    per_day = (v.select(F.to_date("posted_on").alias("day"), "client_id").distinct()
               .join(persons, "client_id")
               .select("day", "client_id", F.coalesce("station", F.lit("Unknown")).alias("station")))
    days = number_periods(per_day.select("day").distinct(), "day", gap_days)
    bounds = days.groupBy("period_id").agg(F.min("day").alias("period_start"),
                                           F.max("day").alias("period_end"))
    per = (per_day.join(days, "day").select("period_id", "station", "client_id").distinct()
           .groupBy("period_id", "station").agg(F.count(F.lit(1)).alias("persons")))
    return per.join(bounds, "period_id").select("period_id", "period_start", "period_end",
                                                "station", "persons")


PERIOD_STATION_COVERAGE_SQL = """
WITH s AS (
  SELECT CAST(v.posted_on AS DATE) AS day, p.id AS client_id,
    coalesce(st.title, 'Unknown') AS station
  FROM visits v JOIN persons p ON p.id = v.client_id
  JOIN categories c ON c.id = p.category_id
  LEFT JOIN stations st ON st.id = p.station_id
  WHERE v.deleted = false AND v.status = true AND p.deleted = false AND p.status = true
    AND v.posted_on IS NOT NULL),
d AS (SELECT DISTINCT day FROM s),
g AS (SELECT day, CASE WHEN day - lag(day) OVER (ORDER BY day) <= 20 THEN 0 ELSE 1 END AS x FROM d),
n AS (SELECT day, sum(x) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS period_id FROM g),
b AS (SELECT period_id, min(day) AS period_start, max(day) AS period_end FROM n GROUP BY 1)
SELECT CAST(n.period_id AS BIGINT), any_value(b.period_start), any_value(b.period_end), s.station,
  count(DISTINCT s.client_id) AS persons
FROM s JOIN n ON n.day = s.day JOIN b ON b.period_id = n.period_id
GROUP BY n.period_id, s.station
"""
