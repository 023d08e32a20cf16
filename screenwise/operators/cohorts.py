"""People over the years, and visit results that can leave the programme without identities."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.functions.expressions import active
from screenwise.operators.scopes import VISIT_TESTS, with_labels
from screenwise.sources.tables import Tables


def _active_persons(db: Tables) -> DataFrame:
    return db.persons.where(active()).withColumnRenamed("id", "client_id")


def yearly_return_rates(db: Tables) -> DataFrame:
    """Of the people first screened in each year, how many came back in each later year.

    Every cohort has a row for each year up to the last one with visits, also
    for years in which nobody returned.
    """
    years = (db.visits.where(active()).where("posted_on IS NOT NULL")
             .select("client_id", F.year("posted_on").alias("year")).distinct()
             .join(_active_persons(db).select("client_id"), "client_id", "left_semi"))
    first = F.min("year").over(Window.partitionBy("client_id"))  # one row per person and year
    counts = years.withColumn("first_year", first).groupBy("first_year", "year").agg(
        F.count(F.lit(1)).alias("persons"))
    cohorts = counts.where("year = first_year").select("first_year", F.col("persons").alias("cohort_size"))
    grid = cohorts.withColumn("year", F.explode(F.sequence("first_year", counts.agg(F.max("year")).scalar())))
    persons = F.coalesce("persons", F.lit(0))
    return grid.join(counts, ["first_year", "year"], "left").select(
        "first_year", "year", "cohort_size", persons.alias("persons"),
        (persons * F.lit(100.0) / F.col("cohort_size")).alias("return_pct"))


YEARLY_RETURN_RATES_SQL = """
WITH came AS (
  SELECT DISTINCT v.client_id, year(v.posted_on) AS year FROM visits v JOIN persons p ON p.id = v.client_id
  WHERE v.deleted = false AND v.status AND p.deleted = false AND p.status AND v.posted_on IS NOT NULL),
firsts AS (SELECT client_id, min(year) AS first_year FROM came GROUP BY 1),
cohorts AS (SELECT first_year, count(*) AS cohort_size FROM firsts GROUP BY 1),
grid AS (SELECT *, unnest(range(first_year, (SELECT max(year) + 1 FROM came))) AS year FROM cohorts)
SELECT CAST(g.first_year AS INT), CAST(g.year AS INT), g.cohort_size, count(c.client_id) AS persons,
  count(c.client_id) * 100.0::DOUBLE / g.cohort_size AS return_pct
FROM grid g LEFT JOIN firsts f ON f.first_year = g.first_year
LEFT JOIN came c ON c.client_id = f.client_id AND c.year = g.year
GROUP BY g.first_year, g.year, g.cohort_size
"""

TRAITS = ("birth_decade", "gender", "category", "station")


def pseudonym(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a value's text: without the secret, ids can't be tried one by one."""
    key = secret.ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(
        F.concat(inner, value.cast("string").cast("binary")), 256))), 256)


def deidentified_visits(db: Tables, least: int = 5, secret: bytes | None = None) -> DataFrame:
    """Visit results with the person's traits, for research outside the programme.

    People who share decade of birth, gender, category and station with fewer
    than ``least`` people (themselves included) are left out; a missing trait is
    a value of its own.  ``person_key`` links the visits of a person.  Without a
    ``secret`` (at most 64 bytes) each call draws a new one and forgets it, so
    the keys of two exports can't be matched.
    """
    secret = secret or secrets.token_bytes(32)
    if len(secret) > 64:
        raise ValueError("a secret has at most 64 bytes")
    visits = db.visits.where(active()).select("client_id", "posted_on", *[f"{t}_id" for t in VISIT_TESTS])
    people = _active_persons(db).join(visits.select("client_id").distinct(), "client_id", "left_semi")
    for trait, table in (("gender", "genders"), ("category", "categories"), ("station", "stations")):
        titles = db.table(table).select(F.col("id").alias(f"{trait}_id"), F.col("title").alias(trait))
        people = people.join(titles, f"{trait}_id", "left")
    decade = (F.floor(F.year("date_of_birth") / 10) * 10).cast("int")
    people = people.select("client_id", decade.alias("birth_decade"), *TRAITS[1:])

    common = people.groupBy(*TRAITS).count().where(F.col("count") >= least).select(
        *[F.col(t).alias(f"_{t}") for t in TRAITS])
    alike = F.lit(True)
    for t in TRAITS:
        alike = alike & F.col(t).eqNullSafe(F.col(f"_{t}"))
    people = people.join(common, alike, "left_semi")
    return with_labels(db, visits.join(people, "client_id"), how="left").select(
        pseudonym(F.col("client_id"), secret).alias("person_key"), *TRAITS,
        F.trunc("posted_on", "month").alias("month"), *VISIT_TESTS)
