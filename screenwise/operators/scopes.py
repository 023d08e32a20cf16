"""Row-eligibility scopes: which facts, persons and dimension rows count.

Reports differ in how strictly they treat soft-deleted and inactive rows and
in which dimension joins are inner or left.  The rules are data here, so one
builder serves every report.  Category, station and gender always come from
the person's current row, never from the snapshot stored on the fact.

The dimension and lookup tables are small and fixed; Spark's size-checked
automatic broadcast (``spark.sql.autoBroadcastJoinThreshold``) turns those
joins into broadcast hash joins.  The fact-to-person join is left to the
planner and adaptive execution, which splits skewed person keys.  Reports per
person reduce the facts first (``facts_in_scope``) and join persons to the
reduced rows (``attach_persons``), so a person with a large share of all
visits never has them gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.functions.expressions import active, is_false, live
from screenwise.functions.filters import Filters, apply_dates, title_filter
from screenwise.sources.tables import Tables

# Category titles that reports break visits down by, in display order.
REPORT_CATEGORIES = ("EMPLOYEE", "DEPENDENT", "PORT USER")
# Gender titles of the gender cross-tab.
REPORT_GENDERS = ("Male", "Female")

# The result tests, the fact table that holds each and its label column.
VISIT_TESTS = ("bp", "bmi", "rbs")
LAB_TESTS = ("fbs", "hba1c", "microalbumin", "bmd", "psa", "lipid", "hepatitis_b", "hepatitis_c")
ONCOLOGY_TESTS = ("breast_exam", "pap_smear", "via_villi")
ALL_TESTS = VISIT_TESTS + LAB_TESTS + ONCOLOGY_TESTS
TEST_FACT = {**{t: "visits" for t in VISIT_TESTS}, **{t: "lab_findings" for t in LAB_TESTS},
             **{t: "oncology_findings" for t in ONCOLOGY_TESTS}}


def label_column(test: str) -> str:
    return f"{test}_id"


@dataclass(frozen=True)
class Scope:
    """One row-eligibility rule.

    fact, person: 'any', 'live' (not deleted) or 'active' (live and status true).
    category: 'report' (live, one of the report titles), 'live', 'any' or
    'employee' (titled EMPLOYEE, flags unchecked); always an inner join.
    station, gender: 'left' (title or null), 'live' (inner, not deleted),
    'report' (gender only: live and Male or Female) or None (not joined).
    """

    fact: str
    person: str
    category: str
    station: str | None = "left"
    gender: str | None = "left"
    timed: bool = False


REPORT = Scope(fact="live", person="live", category="report", station=None, gender=None)
EMPLOYEE = Scope(fact="live", person="live", category="employee", station=None, gender=None)
TREND = Scope(fact="live", person="live", category="live", station="live", gender=None, timed=True)
VISIT_ACTIVE = Scope(fact="active", person="any", category="any")
CLIENT_LIVE = Scope(fact="active", person="live", category="any")
CLIENT_ACTIVE = Scope(fact="active", person="active", category="any")


def _flag_rule(rule: str, prefix: str = ""):
    if rule == "any":
        return None
    if rule == "live":
        return live(prefix)
    if rule == "active":
        return active(prefix)
    raise ValueError(f"unknown flag rule {rule!r}")


def dimension(db: Tables, table: str, key: str, title: str, rule: str) -> DataFrame:
    """``(key, title)`` pairs of one dimension table under a rule."""
    d = db.table(table)
    if rule in ("live", "report"):
        d = d.where(live())
    if table == "categories" and rule == "report":
        d = d.where(F.col("title").isin(*REPORT_CATEGORIES))
    if table == "categories" and rule == "employee":
        d = d.where(F.col("title") == "EMPLOYEE")
    if table == "genders" and rule == "report":
        d = d.where(F.col("title").isin(*REPORT_GENDERS))
    return d.select(F.col("id").alias(key), F.col("title").alias(title))


def labels(db: Tables, test: str, live_only: bool = False, title: str | None = None) -> DataFrame:
    """``(<test>_id, title)`` of one result lookup."""
    lab = db.result_labels.where(F.col("test") == test)
    if live_only:
        lab = lab.where(is_false("deleted"))
    return lab.select(F.col("id").alias(label_column(test)), F.col("title").alias(title or test))


def persons_frame(db: Tables, rule: str) -> DataFrame:
    """Person attributes carried into fact scopes, keyed by ``client_id``."""
    p = db.persons
    cond = _flag_rule(rule)
    if cond is not None:
        p = p.where(cond)
    return p.select(F.col("id").alias("client_id"), "full_name", "id_number", "phone_number",
                    F.col("category_id").alias("p_category_id"),
                    F.col("station_id").alias("p_station_id"),
                    F.col("gender_id").alias("p_gender_id"))


def with_titles(db: Tables, df: DataFrame, scope: Scope, need_station: bool = True,
                need_gender: bool = True) -> DataFrame:
    """Join the person's category, station and gender titles under ``scope``."""
    df = df.join(dimension(db, "categories", "p_category_id", "category", scope.category),
                 "p_category_id", "inner")
    if scope.station is not None and need_station:
        how = "left" if scope.station == "left" else "inner"
        df = df.join(dimension(db, "stations", "p_station_id", "station", scope.station),
                     "p_station_id", how)
    if scope.gender is not None and need_gender:
        how = "left" if scope.gender == "left" else "inner"
        df = df.join(dimension(db, "genders", "p_gender_id", "gender", scope.gender),
                     "p_gender_id", how)
    return df


def scoped_persons(db: Tables, scope: Scope, f: Filters | None = None,
                   gender_like: bool = False, need_station: bool | None = None,
                   need_gender: bool | None = None) -> DataFrame:
    """Persons eligible under ``scope`` with their titles, keyed by ``client_id``.

    Title filters of ``f`` apply here; the date bounds apply to facts.
    """
    f = f or Filters()
    if need_station is None:
        need_station = scope.station is not None
    if need_gender is None:
        need_gender = scope.gender is not None
    need_station = need_station or bool(f.station)
    need_gender = need_gender or bool(f.gender)
    p = with_titles(db, persons_frame(db, scope.person), scope, need_station, need_gender)
    return title_filter(p, f, gender_like)


def facts_in_scope(db: Tables, scope: Scope, fact: str = "visits",
                   f: Filters | None = None) -> DataFrame:
    """Fact rows of known persons under the flag, time and date rules, without person columns.

    The person's snapshot columns stored on the fact are dropped so that only
    the person's current category, station and gender can be used.
    """
    f = f or Filters()
    facts = db.table(fact).drop("gender_id", "category_id", "station_id")
    facts = facts.where(F.col("client_id").isNotNull())
    cond = _flag_rule(scope.fact)
    if cond is not None:
        facts = facts.where(cond)
    if scope.timed:
        facts = facts.where(F.col("posted_on").isNotNull())
    return apply_dates(facts, "posted_on", f.start, f.end)


def scoped_facts(db: Tables, scope: Scope, fact: str = "visits", f: Filters | None = None,
                 gender_like: bool = False, need_station: bool | None = None,
                 need_gender: bool | None = None) -> DataFrame:
    """Fact rows in ``scope`` with person columns and titles, filtered by ``f``."""
    persons = scoped_persons(db, scope, f, gender_like, need_station, need_gender)
    return facts_in_scope(db, scope, fact, f).join(persons, "client_id", "inner")


def attach_persons(per_person: DataFrame, db: Tables, scope: Scope, f: Filters | None = None,
                   gender_like: bool = False,
                   columns=("full_name", "id_number", "phone_number", "category", "station",
                            "gender")) -> DataFrame:
    """Join person attributes and titles to a per-person aggregate.

    Aggregating on ``client_id`` alone keeps the aggregate hash-based and its
    shuffle key narrow; the attributes, fixed per person, join afterwards.
    """
    persons = scoped_persons(db, scope, f, gender_like, need_station=True, need_gender=True)
    return per_person.join(persons.select("client_id", *columns), "client_id", "inner")


def with_labels(db: Tables, df: DataFrame, tests=VISIT_TESTS, how: str = "inner",
                live_only: bool = False) -> DataFrame:
    """Add one title column per test; an inner join drops rows missing any label."""
    for t in tests:
        df = df.join(labels(db, t, live_only), label_column(t), how)
    return df


__all__ = [
    "Scope", "REPORT", "EMPLOYEE", "TREND", "VISIT_ACTIVE", "CLIENT_LIVE", "CLIENT_ACTIVE",
    "REPORT_CATEGORIES", "REPORT_GENDERS", "VISIT_TESTS", "LAB_TESTS", "ONCOLOGY_TESTS",
    "ALL_TESTS", "TEST_FACT", "label_column", "dimension", "labels", "persons_frame",
    "with_titles", "scoped_persons", "facts_in_scope", "scoped_facts", "attach_persons", "with_labels",
]
