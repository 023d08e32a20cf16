"""Listings, searches and top-k reports over persons, visits, staff and the audit trail.

Top-k listings sort with a full tie-breaker and plan as a take-ordered
(partial top-k per task, then a merge), so no task sorts the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise.functions.expressions import (
    DEFAULT_AS_OF, active, age_at, full_name, is_true, live, ts_lit)
from screenwise.functions.filters import apply_dates, given, matches_any
from screenwise.operators.ids import ranks_within
from screenwise.operators.risk import TIE_BREAK_COLUMNS, recency_order
from screenwise.operators.scopes import ALL_TESTS, VISIT_TESTS, with_labels
from screenwise.sources.tables import Tables


# ---------------------------------------------------------------- pick lists

def list_stations_categories(db: Tables) -> DataFrame:
    """Live stations and categories (kind, id, title), by title then id within a kind."""
    def part(table, kind):
        return db.table(table).where(live()).select(F.lit(kind).alias("kind"), "id", "title")
    return (part("stations", "station").unionByName(part("categories", "category"))
            .orderBy("kind", "title", "id"))


LIST_STATIONS_CATEGORIES_SQL = """
SELECT 'station' AS kind, id, title FROM stations WHERE deleted = false
UNION ALL SELECT 'category', id, title FROM categories WHERE deleted = false
"""


def lookup_values(db: Tables, test: str | None = None) -> DataFrame:
    """Live labels and bands of every result lookup, or of one test.

    An unknown test name is an error rather than an empty result.
    """
    if test is not None and test not in ALL_TESTS:
        raise ValueError(f"unknown result test {test!r}")
    lab = db.result_labels.where(F.col("deleted") == F.lit(False))
    if test is not None:
        lab = lab.where(F.col("test") == test)
    else:
        lab = lab.where(F.col("test").isin(*ALL_TESTS))
    return lab.select("test", "id", "title", "start_index", "stop_index").orderBy("test", "id")


LOOKUP_VALUES_SQL = """
SELECT test, id, title, start_index, stop_index FROM result_labels WHERE deleted = false
"""


# ---------------------------------------------------------------- staff

_STAFF_COLUMNS = ("id", "first_name", "last_name", "full_name", "email", "user_name",
                  "phone_number")


def _staff(db: Tables) -> DataFrame:
    return db.staff.withColumn("full_name", full_name())


def staff_by_role(db: Tables, role: str | None = "FieldAgent") -> DataFrame:
    """Active staff, optionally holding ``role`` by name or upper-cased normalized name."""
    s = _staff(db).where(is_true("status"))
    if role is not None:
        links = db.staff_roles.where((F.col("role_name") == role)
                                     | (F.col("normalized_name") == role.upper()))
        s = s.join(links.select(F.col("user_id").alias("id")), "id", "left_semi")
    return s.select(*_STAFF_COLUMNS).orderBy("first_name", "last_name", "id")


def field_agents(db: Tables) -> DataFrame:
    """Distinct active staff holding the FieldAgent role."""
    return staff_by_role(db, "FieldAgent")


STAFF_BY_ROLE_SQL = """
SELECT id, first_name, last_name, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
  email, user_name, phone_number
FROM staff s WHERE status = true AND EXISTS (
  SELECT 1 FROM staff_roles r WHERE r.user_id = s.id
    AND (r.role_name = 'FieldAgent' OR r.normalized_name = 'FIELDAGENT'))
"""
FIELD_AGENTS_SQL = STAFF_BY_ROLE_SQL


def staff_profiles(db: Tables) -> DataFrame:
    """Every staff row, active or not, with full name."""
    return _staff(db).select(*_STAFF_COLUMNS, "status")


STAFF_PROFILES_SQL = """
SELECT id, first_name, last_name, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
  email, user_name, phone_number, status FROM staff
"""


def staff_role_lists(db: Tables) -> DataFrame:
    """Each staff member's role names, sorted (binary), repeats kept, empty when none."""
    links = db.staff_roles.select(F.col("user_id"), "role_name")
    joined = db.staff.select(F.col("id").alias("user_id")).join(links, "user_id", "left")
    return joined.groupBy("user_id").agg(
        F.sort_array(F.collect_list("role_name")).alias("roles"))


STAFF_ROLE_LISTS_SQL = """
SELECT s.id AS user_id,
  coalesce(list(r.role_name ORDER BY r.role_name) FILTER (WHERE r.role_name IS NOT NULL), [])
    AS roles
FROM staff s LEFT JOIN staff_roles r ON r.user_id = s.id GROUP BY s.id
"""


def resolve_identifiers(db: Tables, identifiers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Match login identifiers to active, unlocked staff.

    The lower-cased identifier must equal a staff row's e-mail, user name or
    phone exactly.  The three keys are unpivoted into one (key, staff id)
    table, so matching is a single equi-join.  One row per distinct
    identifier with the smallest matching staff id, or null.
    """
    eligible = db.staff.where(is_true("status") & (F.col("lockout_end").isNull()
                                                     | (F.col("lockout_end") < ts_lit(as_of))))
    keys = eligible.select(F.col("id").alias("user_id"), "email", "user_name", "phone_number")
    keys = keys.unpivot("user_id", ["email", "user_name", "phone_number"], "kind", "key")
    keys = keys.where(F.col("key").isNotNull()).select("key", "user_id")
    ids = identifiers.select("identifier").distinct().withColumn("key", F.lower("identifier"))
    return (ids.join(keys, "key", "left").groupBy("identifier")
            .agg(F.min("user_id").alias("user_id")))


# ---------------------------------------------------------------- audit trail

_AUDIT_COLUMNS = ("id", "user_id", "action", "entity", "entity_id", "old_values", "new_values",
                  "ip_address", "user_agent", "timestamp")


def audit_trail(db: Tables, user_id=None, action=None, start=None, end=None,
                limit: int = 100) -> DataFrame:
    """The newest audit entries under optional user, action and time filters."""
    a = db.audit_logs
    if user_id is not None:
        a = a.where(F.col("user_id") == F.lit(user_id))
    if given(action):
        a = a.where(F.col("action") == F.lit(action))
    a = apply_dates(a, "timestamp", start, end)
    return a.orderBy(F.desc("timestamp"), F.desc("id")).limit(limit).select(*_AUDIT_COLUMNS)


AUDIT_TRAIL_SQL = """
SELECT id, user_id, action, entity, entity_id, old_values, new_values, ip_address, user_agent,
  timestamp FROM audit_logs ORDER BY timestamp DESC, id DESC LIMIT 100
"""


def failed_login_attempts(db: Tables, limit: int = 50) -> DataFrame:
    """The newest LOGIN_FAILED audit entries."""
    return (audit_trail(db, action="LOGIN_FAILED", limit=limit)
            .select("id", "user_id", "entity_id", "ip_address", "user_agent", "timestamp"))


FAILED_LOGIN_ATTEMPTS_SQL = """
SELECT id, user_id, entity_id, ip_address, user_agent, timestamp FROM audit_logs
WHERE action = 'LOGIN_FAILED' ORDER BY timestamp DESC, id DESC LIMIT 50
"""


# ---------------------------------------------------------------- persons

def persons_with_titles(db: Tables, persons: DataFrame | None = None) -> DataFrame:
    """Persons with category, station and gender titles by left join (null when missing)."""
    p = db.persons if persons is None else persons

    def dim(table, key, title):
        return db.table(table).select(F.col("id").alias(key), F.col("title").alias(title))
    p = p.join(dim("categories", "category_id", "category"), "category_id", "left")
    p = p.join(dim("stations", "station_id", "station"), "station_id", "left")
    return p.join(dim("genders", "gender_id", "gender"), "gender_id", "left")


def person_profiles(db: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every live person with titles and age at ``as_of``."""
    p = persons_with_titles(db, db.persons.where(live()))
    return p.select("id", "full_name", "id_number", "phone_number", "date_of_birth",
                    age_at("date_of_birth", ts_lit(as_of)).alias("age"),
                    "category", "station", "gender")


_PERSON_TITLES_FROM = """
FROM persons p LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN stations s ON s.id = p.station_id LEFT JOIN genders g ON g.id = p.gender_id
"""
_AGE_SQL = ("CAST(year(DATE '{d}') - year(p.date_of_birth) - CASE WHEN month(DATE '{d}') < "
            "month(p.date_of_birth) OR (month(DATE '{d}') = month(p.date_of_birth) AND "
            "day(DATE '{d}') < day(p.date_of_birth)) THEN 1 ELSE 0 END AS INTEGER)").format(
                d="2025-07-01")

PERSON_PROFILES_SQL = (f"SELECT p.id, p.full_name, p.id_number, p.phone_number, p.date_of_birth, "
                       f"{_AGE_SQL} AS age, c.title AS category, s.title AS station, "
                       f"g.title AS gender {_PERSON_TITLES_FROM} WHERE p.deleted = false")


def has_visits(db: Tables) -> DataFrame:
    """For every persons row, whether some live visit names it."""
    seen = (db.visits.where(live()).select(F.col("client_id").alias("id")).distinct()
            .withColumn("seen", F.lit(True)))
    return (db.persons.select("id").join(seen, "id", "left")
            .select(F.col("id").alias("client_id"),
                    F.coalesce("seen", F.lit(False)).alias("has_visits")))


HAS_VISITS_SQL = """
SELECT p.id AS client_id, EXISTS (SELECT 1 FROM visits v WHERE v.client_id = p.id
                                  AND v.deleted = false) AS has_visits FROM persons p
"""


def search_persons(db: Tables, q: str = "ka", as_of: str = DEFAULT_AS_OF,
                   limit: int = 50) -> DataFrame:
    """Live persons whose identity fields contain ``q`` (case-insensitive; % and _ are wildcards)."""
    if not q:
        raise ValueError("a search term is required")
    cond = matches_any(("id_number", "full_name", "first_name", "last_name", "phone_number"), q,
                       lower_first=True)
    p = persons_with_titles(db, db.persons.where(live()).where(cond))
    return (p.orderBy(F.col("full_name").asc_nulls_last(), "id").limit(limit)
            .select("id", "id_number", "full_name", "first_name", "last_name", "phone_number",
                    "date_of_birth", age_at("date_of_birth", ts_lit(as_of)).alias("age"),
                    "category", "station", "gender"))


SEARCH_PERSONS_SQL = (f"SELECT p.id, p.id_number, p.full_name, p.first_name, p.last_name, "
                      f"p.phone_number, p.date_of_birth, {_AGE_SQL} AS age, c.title AS category, "
                      f"s.title AS station, g.title AS gender {_PERSON_TITLES_FROM} "
                      "WHERE p.deleted = false AND (lower(p.id_number) LIKE '%ka%' OR "
                      "lower(p.full_name) LIKE '%ka%' OR lower(p.first_name) LIKE '%ka%' OR "
                      "lower(p.last_name) LIKE '%ka%' OR lower(p.phone_number) LIKE '%ka%') "
                      "ORDER BY p.full_name ASC NULLS LAST, p.id LIMIT 50")


def suggest_persons(db: Tables, term: str = "mi", limit: int = 20) -> DataFrame:
    """Active persons whose full name, ID number or phone matches ``term`` ignoring case.

    A term under two characters (after trimming) gives no rows.
    """
    p = db.persons.where(active())
    if term is None or len(term.strip()) < 2:
        p = p.where(F.lit(False))
    else:
        p = p.where(matches_any(("full_name", "id_number", "phone_number"), term))
    return (p.orderBy(F.col("full_name").asc_nulls_last(), "id").limit(limit)
            .select("id", "full_name", "id_number", "phone_number"))


SUGGEST_PERSONS_SQL = """
SELECT id, full_name, id_number, phone_number FROM persons
WHERE deleted = false AND status = true
  AND (full_name ILIKE '%mi%' OR id_number ILIKE '%mi%' OR phone_number ILIKE '%mi%')
ORDER BY full_name ASC NULLS LAST, id LIMIT 20
"""


def person_directory(db: Tables) -> DataFrame:
    """All live persons with titles, newest id first."""
    p = persons_with_titles(db, db.persons.where(live()))
    return (p.select("id", "id_number", "full_name", "first_name", "last_name", "phone_number",
                     "date_of_birth", "status", "category", "station", "gender")
            .orderBy(F.desc("id")))


PERSON_DIRECTORY_SQL = ("SELECT p.id, p.id_number, p.full_name, p.first_name, p.last_name, "
                        "p.phone_number, p.date_of_birth, p.status, c.title AS category, "
                        "s.title AS station, g.title AS gender" + _PERSON_TITLES_FROM
                        + " WHERE p.deleted = false")


# ---------------------------------------------------------------- visits

def visit_history(db: Tables) -> DataFrame:
    """Every person's live, fully labelled visits with measurements, ranked newest first.

    The rank covers a person's whole history, so it is computed with
    :func:`~screenwise.operators.ids.ranks_within`, which splits a person
    holding a large share of all visits over several tasks.
    """
    v = db.visits.where(live() & F.col("client_id").isNotNull())
    v = with_labels(db, v, VISIT_TESTS)
    r = ranks_within(v, "client_id", recency_order(TIE_BREAK_COLUMNS), "rank")
    return r.select("client_id", F.col("rank").cast("int").alias("visit_rank"),
                    F.col("id").alias("visit_id"), "posted_on", "systolic", "diastolic",
                    "weight", "height", "bmi_value", "rbs_value", "bp", "bmi", "rbs")


VISIT_HISTORY_SQL = """
SELECT v.client_id,
  CAST(row_number() OVER (PARTITION BY v.client_id ORDER BY v.posted_on DESC NULLS FIRST, v.id DESC,
    v.bp_id ASC NULLS FIRST, v.bmi_id ASC NULLS FIRST, v.rbs_id ASC NULLS FIRST,
    v.systolic ASC NULLS FIRST, v.diastolic ASC NULLS FIRST, v.weight ASC NULLS FIRST,
    v.height ASC NULLS FIRST, v.bmi_value ASC NULLS FIRST, v.rbs_value ASC NULLS FIRST)
    AS INTEGER) AS visit_rank,
  v.id AS visit_id, v.posted_on, v.systolic, v.diastolic, v.weight, v.height, v.bmi_value,
  v.rbs_value, b.title AS bp, m.title AS bmi, r.title AS rbs
FROM visits v
JOIN result_labels b ON b.test = 'bp' AND b.id = v.bp_id
JOIN result_labels m ON m.test = 'bmi' AND m.id = v.bmi_id
JOIN result_labels r ON r.test = 'rbs' AND r.id = v.rbs_id
WHERE v.deleted = false AND v.client_id IS NOT NULL
"""


def _recent_by_label(db: Tables, test: str, keep, status_name: str, limit: int) -> DataFrame:
    v = db.visits.select(F.col("id").alias("visit_id"), "client_id", "posted_on",
                         f"{test}_id")
    v = v.join(db.persons.select(F.col("id").alias("client_id"), "full_name", "id_number"),
               "client_id")
    v = with_labels(db, v, (test,)).where(keep(F.col(test)))
    return (v.orderBy(F.col("posted_on").desc_nulls_first(), F.desc("visit_id"))
            .limit(limit)
            .select("visit_id", "full_name", "id_number", F.col(test).alias(status_name),
                    "posted_on"))


def recent_hypertension(db: Tables, limit: int = 50) -> DataFrame:
    """The newest visits of any flag whose BP title contains HYPERTENSION."""
    return _recent_by_label(db, "bp", lambda t: t.contains("HYPERTENSION"), "bp_status", limit)


def recent_overweight(db: Tables, limit: int = 50) -> DataFrame:
    """The newest visits of any flag whose BMI title is OVERWEIGHT or OBESE."""
    return _recent_by_label(db, "bmi", lambda t: t.isin("OVERWEIGHT", "OBESE"), "bmi_status",
                            limit)


RECENT_HYPERTENSION_SQL = """
SELECT v.id AS visit_id, p.full_name, p.id_number, b.title AS bp_status, v.posted_on
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN result_labels b ON b.test = 'bp' AND b.id = v.bp_id
WHERE b.title LIKE '%HYPERTENSION%'
ORDER BY v.posted_on DESC NULLS FIRST, v.id DESC LIMIT 50
"""

RECENT_OVERWEIGHT_SQL = """
SELECT v.id AS visit_id, p.full_name, p.id_number, b.title AS bmi_status, v.posted_on
FROM visits v JOIN persons p ON p.id = v.client_id
JOIN result_labels b ON b.test = 'bmi' AND b.id = v.bmi_id
WHERE b.title IN ('OVERWEIGHT', 'OBESE')
ORDER BY v.posted_on DESC NULLS FIRST, v.id DESC LIMIT 50
"""


def visit_preview(db: Tables, limit: int = 100) -> DataFrame:
    """The first visits by id with their person, any flags."""
    v = db.visits.select(F.col("id").alias("visit_id"), "client_id", "posted_on", "bp_id",
                         "bmi_id", "rbs_id")
    v = v.join(db.persons.select(F.col("id").alias("client_id"), "full_name", "id_number"),
               "client_id")
    return (v.orderBy("visit_id", "posted_on", "bp_id", "bmi_id", "rbs_id").limit(limit)
            .select("visit_id", "client_id", "full_name", "id_number", "posted_on", "bp_id",
                    "bmi_id", "rbs_id"))


VISIT_PREVIEW_SQL = """
SELECT v.id AS visit_id, v.client_id, p.full_name, p.id_number, v.posted_on, v.bp_id, v.bmi_id,
  v.rbs_id FROM visits v JOIN persons p ON p.id = v.client_id ORDER BY v.id LIMIT 100
"""


# ---------------------------------------------------------------- lookups by id

def persons_by_id(db: Tables, ids: DataFrame) -> DataFrame:
    """Raw live person rows for a table of ids (column ``id``)."""
    return db.persons.where(live()).join(ids.select("id").distinct(), "id", "left_semi")


def requested_ids(db: Tables) -> DataFrame:
    """Distinct person ids that submitted updates and deletions address."""
    asked = db.submissions.where(F.col("kind").isin("client_update", "client_delete"))
    return asked.select(F.col("target_id").alias("id")).where("id IS NOT NULL").distinct()


def unknown_person_ids(db: Tables, ids: DataFrame) -> DataFrame:
    """The ids in ``ids`` that no live person has."""
    return ids.select("id").distinct().join(db.persons.where(live()), "id", "left_anti")


PERSONS_BY_ID_SQL = """
SELECT * FROM persons WHERE deleted = false AND id IN (
  SELECT target_id FROM submissions WHERE kind IN ('client_update', 'client_delete'))
"""


def person_profiles_by_id(db: Tables, ids: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Profiles (titles and age) of the live persons named in ``ids``."""
    return person_profiles(db, as_of).join(ids.select("id").distinct(), "id", "left_semi")


def staff_by_id(db: Tables, ids: DataFrame) -> DataFrame:
    """Staff rows, active or not, with full name, for a table of ids."""
    return staff_profiles(db).join(ids.select("id").distinct(), "id", "left_semi")


# ---------------------------------------------------------------- audit presets

def newest_audit_entries(db: Tables, per: str, limit: int) -> DataFrame:
    """The newest entries of every value of ``per`` ('user_id' or 'action'); nulls belong to none.

    Spark applies the limit before the shuffle, too, so a very active user costs
    ``limit`` rows per task.
    """
    newest = Window.partitionBy(per).orderBy(F.desc("timestamp"), F.desc("id"))
    return (db.audit_logs.where(F.col(per).isNotNull()).withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") <= limit).select(*_AUDIT_COLUMNS))


AUDIT_TRAIL_BY_USER_SQL = """
SELECT * FROM audit_logs WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, id DESC) <= 50
"""
AUDIT_TRAIL_BY_ACTION_SQL = """
SELECT * FROM audit_logs
QUALIFY row_number() OVER (PARTITION BY action ORDER BY timestamp DESC, id DESC) <= 100
"""
AUDIT_TRAIL_BY_DATE_RANGE_SQL = """
SELECT * FROM audit_logs WHERE timestamp BETWEEN '2024-01-01' AND '2024-07-01'
ORDER BY timestamp DESC, id DESC LIMIT 100
"""


def user_audit_trail(db: Tables, user_id: int, limit: int = 50) -> DataFrame:
    """The newest audit entries of one staff member."""
    return audit_trail(db, user_id=user_id, limit=limit)


def action_audit_trail(db: Tables, action: str, limit: int = 100) -> DataFrame:
    """The newest audit entries of one action."""
    return audit_trail(db, action=action, limit=limit)


def date_range_audit_trail(db: Tables, start, end, limit: int = 100) -> DataFrame:
    """The newest audit entries between two times (inclusive)."""
    return audit_trail(db, start=start, end=end, limit=limit)


def successful_logins(db: Tables, limit: int = 50) -> DataFrame:
    """The newest successful logins from the audit trail."""
    return (audit_trail(db, action="LOGIN_SUCCESS", limit=limit)
            .select("id", "user_id", "entity_id", "ip_address", "user_agent", "timestamp"))


SUCCESSFUL_LOGINS_SQL = """
SELECT id, user_id, entity_id, ip_address, user_agent, timestamp FROM audit_logs
WHERE action = 'LOGIN_SUCCESS' ORDER BY timestamp DESC, id DESC LIMIT 50
"""
