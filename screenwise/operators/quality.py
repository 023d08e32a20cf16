"""Integrity checks and corrections: orphans, keys, purges, label bands, station fixes.

The store enforces no constraints (Parquet has none), so these checks run as
data jobs over whole tables.  References are pre-aggregated per distinct key
before they meet their parents, so a key repeated in a third of all rows costs
one partial-aggregate row per task; references to the small fixed tables are
checked against a broadcast of those tables, and only person references need
a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.functions.expressions import is_true
from screenwise.operators.scopes import LAB_TESTS, ONCOLOGY_TESTS, VISIT_TESTS, label_column
from screenwise.sources.scratch import stored
from screenwise.sources.tables import Tables

FACTS = {"visits": VISIT_TESTS, "lab_findings": LAB_TESTS, "oncology_findings": ONCOLOGY_TESTS}
DIMENSION_KEYS = (("gender_id", "genders"), ("category_id", "categories"),
                  ("station_id", "stations"))
SMALL_PARENTS = ("genders", "categories", "stations", "staff")


def foreign_keys() -> list[tuple[str, str, str, str | None]]:
    """Every reference of the screening tables: (table, column, parent, label test)."""
    keys = [("persons", c, p, None) for c, p in DIMENSION_KEYS]
    keys.append(("persons", "user_id", "staff", None))
    for fact, tests in FACTS.items():
        keys.append((fact, "client_id", "persons", None))
        keys += [(fact, c, p, None) for c, p in DIMENSION_KEYS]
        keys.append((fact, "user_id", "staff", None))
        keys += [(fact, label_column(t), "result_labels", t) for t in tests]
    keys += [(d, "user_id", "staff", None) for d in ("stations", "categories", "genders")]
    keys.append(("staff_roles", "user_id", "staff", None))
    return keys


def enforce_keys(rows: DataFrame, table: str, db: Tables, persons: DataFrame | None = None,
                 ) -> tuple[DataFrame, DataFrame]:
    """Rows whose keys hold, and the others with a ``reason``: 'orphan' or 'repeated'.

    A row is an orphan if a reference is neither null nor the id of a parent
    row; ``persons`` are the persons that remain.  Of further rows with one id
    the one changed last stays as it is.  The small parent tables are fixed in
    size, so their ids travel with the plan and need no join.
    """
    broken = F.lit(False)
    for t, column, parent, test in foreign_keys():
        if t == table and parent != "persons":
            ids = db.table(parent)
            ids = (ids.where(F.col("test") == test) if test else ids).agg(F.collect_set("id")).scalar()
            broken = broken | (F.col(column).isNotNull() & ~F.array_contains(ids, F.col(column).cast("bigint")))
    rows = rows.withColumn("_broken", F.coalesce(broken, F.lit(False)))
    if persons is not None:
        known = persons.select(F.col("id").alias("_person")).distinct()
        rows = rows.join(known, rows["client_id"] == known["_person"], "left").withColumn(
            "_broken", F.col("_broken") | (F.col("client_id").isNotNull() & F.col("_person").isNull())).drop("_person")
    rows = stored(rows, f"{table}_references")
    orphans, sound = rows.where("_broken").drop("_broken"), rows.where("NOT _broken").drop("_broken")

    several = stored(sound.groupBy("id").count().where("count > 1").select("id"), f"{table}_repeated_ids")
    repeated = sound.join(several, "id", "left_semi")
    # A maximum over whole rows, so that no id's rows are gathered.
    others = ["updated_on"] + [c for c in sound.columns if c not in ("id", "updated_on")]
    last = repeated.groupBy("id").agg(F.max(F.struct(*others)).alias("_row")).select(
        *[F.col("id") if c == "id" else F.col(f"_row.{c}") for c in sound.columns])
    kept = sound.join(several, "id", "left_anti").select(*sound.columns).unionByName(last)
    aside = orphans.withColumn("reason", F.lit("orphan")).unionByName(
        repeated.select(*sound.columns).exceptAll(last).withColumn("reason", F.lit("repeated")))
    return kept, aside

def _orphan_condition(table: str) -> str:
    return " OR ".join(
        f"({c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {'sound_persons' if p == 'persons' else p}"
        + (f" WHERE test = '{test}'" if test else "") + "))" for t, c, p, test in foreign_keys() if t == table)


ENFORCE_TABLE_KEYS_SQL = f"""
WITH sound_persons AS (SELECT * FROM persons WHERE NOT coalesce({_orphan_condition('persons')}, false)),
counts AS (""" + " UNION ALL ".join(f"""
  SELECT '{t}' AS table_name, count(*) AS n, count(*) FILTER (WHERE orphan) AS orphan,
    count(DISTINCT id) FILTER (WHERE NOT orphan) AS kept
  FROM (SELECT id, coalesce({_orphan_condition(t)}, false) AS orphan FROM {t})"""
    for t in ("persons", *FACTS)) + """)
SELECT table_name, 'kept' AS outcome, kept AS rows FROM counts
UNION ALL SELECT table_name, 'orphan', orphan FROM counts
UNION ALL SELECT table_name, 'repeated', n - orphan - kept FROM counts
"""


def orphan_report(db: Tables) -> DataFrame:
    """Per reference: non-null keys with no parent row (whatever the parent's flags)."""
    spark = db.spark
    specs = foreign_keys()
    refs = None
    for table in dict.fromkeys(t for t, _, _, _ in specs):
        mine = [(c, p, test) for t, c, p, test in specs if t == table]
        df = db.table(table)
        parts = [F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("parent"),
                          F.lit(test or "").alias("test"), F.col(c).cast("bigint").alias("key"))
                 for c, p, test in mine]
        exploded = df.select(F.explode(F.array(*parts)).alias("r")).select("r.*")
        counted = (exploded.where(F.col("key").isNotNull())
                   .groupBy("column_name", "parent", "test", "key")
                   .agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("table_name", F.lit(table)))
        refs = counted if refs is None else refs.unionByName(counted)
    small = None
    for p in SMALL_PARENTS:
        ids = db.table(p).select(F.lit(p).alias("parent"), F.lit("").alias("test"),
                                 F.col("id").alias("key"))
        small = ids if small is None else small.unionByName(ids)
    small = small.unionByName(db.result_labels.select(
        F.lit("result_labels").alias("parent"), F.col("test"), F.col("id").alias("key")))
    small_orphans = (refs.where(F.col("parent") != "persons")
                     .join(small.distinct(), ["parent", "test", "key"], "left_anti"))
    person_orphans = (refs.where(F.col("parent") == "persons")
                      .join(db.persons.select(F.col("id").alias("key")).distinct(), "key",
                            "left_anti"))
    orphans = small_orphans.unionByName(person_orphans).groupBy("table_name", "column_name") \
        .agg(F.sum("n").cast("bigint").alias("orphans"))
    spec_df = spark.createDataFrame([(t, c, p) for t, c, p, _ in specs],
                                    "table_name string, column_name string, parent string")
    return (spec_df.join(orphans, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "parent",
                    F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans")))


def _orphan_report_sql() -> str:
    parts = []
    for t, c, p, test in foreign_keys():
        cond = f"q.id = x.{c}" + (f" AND q.test = '{test}'" if test else "")
        parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{p}' AS parent, "
                     f"count(*) FILTER (WHERE x.{c} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {p} q WHERE {cond})) AS orphans FROM {t} x")
    return " UNION ALL ".join(parts)


ORPHAN_REPORT_SQL = _orphan_report_sql()

KEY_TABLES = ("persons", "visits", "lab_findings", "oncology_findings", "stations", "categories",
              "genders", "staff", "audit_logs")


def key_report(db: Tables, tables=KEY_TABLES) -> DataFrame:
    """Per table: ids held by several rows, rows without id, and the highest id."""
    out = None
    for t in tables:
        per_id = db.table(t).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        one = per_id.agg(
            F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).alias("duplicate_ids"),
            F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
            .alias("null_required"),
            F.max("id").alias("max_id")).select(F.lit(t).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out


KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM (SELECT id FROM {t} WHERE id IS NOT NULL "
    f"GROUP BY id HAVING count(*) > 1)) AS duplicate_ids, count(*) FILTER (WHERE id IS NULL) "
    f"AS null_required, max(id) AS max_id FROM {t}" for t in KEY_TABLES)


def purge_deleted_persons(db: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove soft-deleted persons and, by cascade, every fact row of theirs.

    Returns the next version of each table and the (table, removed,
    remaining) report.  The report counts rows once, from the original
    tables: remaining = total - removed.
    """
    purged = db.persons.where(is_true("deleted")).select(F.col("id").alias("client_id")) \
        .distinct()
    versions = {"persons": db.persons.where(~F.coalesce(is_true("deleted"), F.lit(False)))}
    report = [db.persons.agg(F.count_if(F.coalesce(is_true("deleted"), F.lit(False)))
                             .alias("removed"), F.count(F.lit(1)).alias("total"))
              .select(F.lit("persons").alias("table_name"), "*")]
    for fact in FACTS:
        f = db.table(fact)
        versions[fact] = f.join(purged, "client_id", "left_anti")
        marked = f.join(purged.withColumn("_gone", F.lit(True)), "client_id", "left")
        report.append(marked.agg(F.count_if(F.col("_gone").isNotNull()).alias("removed"),
                                 F.count(F.lit(1)).alias("total"))
                      .select(F.lit(fact).alias("table_name"), "*"))
    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    out = out.select("table_name", "removed", (F.col("total") - F.col("removed")).alias("remaining"))
    return versions, out


PURGE_DELETED_PERSONS_SQL = """
SELECT 'persons' AS table_name, count(*) FILTER (WHERE deleted = true) AS removed,
  count(*) FILTER (WHERE deleted IS DISTINCT FROM true) AS remaining FROM persons
""" + "".join(f"""UNION ALL SELECT '{t}', count(*) FILTER (WHERE client_id IN (SELECT id FROM persons
  WHERE deleted = true)), count(*) FILTER (WHERE client_id IS NULL OR client_id NOT IN
  (SELECT id FROM persons WHERE deleted = true)) FROM {t}
""" for t in FACTS)

# Which measured value each banded vital test is read from.
BANDED_VALUES = {"bp": "systolic", "bmi": "bmi_value", "rbs": "rbs_value"}


def label_band_check(db: Tables) -> DataFrame:
    """Compare each stored vital label with the band the measured value falls in.

    A value's band is the lowest-id label of the test with start <= value <
    stop (deleted labels count).  The bands of a test are a short list,
    joined to every reading as one array by test, so the range match is a
    filter over that list inside the row, with no range join.
    """
    return _band_readings(db).drop("client_id")


LABEL_BAND_CHECK_SQL = " UNION ALL ".join(f"""
SELECT v.id AS visit_id, '{t}' AS test, CAST(v.{c} AS DOUBLE) AS value, v.{t}_id AS stored_id,
  (SELECT min(l.id) FROM result_labels l WHERE l.test = '{t}' AND l.start_index IS NOT NULL
     AND l.stop_index IS NOT NULL AND l.start_index <= v.{c} AND v.{c} < l.stop_index) AS band_id,
  coalesce(v.{t}_id = (SELECT min(l.id) FROM result_labels l WHERE l.test = '{t}'
     AND l.start_index IS NOT NULL AND l.stop_index IS NOT NULL AND l.start_index <= v.{c}
     AND v.{c} < l.stop_index), false) AS agrees
FROM visits v WHERE v.{c} IS NOT NULL""" for t, c in BANDED_VALUES.items())


# ---------------------------------------------------------------- station corrections

_DAY_OPS = {"eq": lambda a, b: a == b, "gt": lambda a, b: a > b, "gte": lambda a, b: a >= b,
            "lt": lambda a, b: a < b, "lte": lambda a, b: a <= b}


def entry_window(year: int = 2021, month: int = 3, day: int = 1, op: str = "gte",
                 user_id: int = 1, hh: int | None = None, mm: int | None = None):
    """Rows entered by ``user_id`` in a month, on days compared by ``op``, before hh:mm.

    The window is on ``updated_on``; an unknown ``op`` means 'gte'; the time
    bound applies only when both ``hh`` and ``mm`` are given.
    """
    t = F.col("updated_on")
    cmp = _DAY_OPS.get(op, _DAY_OPS["gte"])
    cond = ((F.year(t) == year) & (F.month(t) == month) & cmp(F.dayofmonth(t), F.lit(day))
            & (F.col("user_id") == user_id))
    if hh is not None and mm is not None:
        cond = cond & ((F.hour(t) * 60 + F.minute(t)) < hh * 60 + mm)
    return F.coalesce(cond, F.lit(False))


def correct_visit_stations(db: Tables, new_station: int = 5, **window) -> tuple[DataFrame, DataFrame]:
    """Set the station of every visit in the window (deleted ones too); updated_on stays."""
    hit = entry_window(**window)
    version = db.visits.withColumn("station_id", F.when(hit, F.lit(new_station).cast("bigint"))
                                   .otherwise(F.col("station_id")))
    matched = db.visits.agg(F.count_if(hit).alias("matched"))
    return version, matched


def correct_person_stations(db: Tables, new_station: int = 5,
                            **window) -> tuple[DataFrame, DataFrame]:
    """Set the station of the persons owning visits in the window; updated_on stays."""
    owners = (db.visits.where(entry_window(**window)).select(F.col("client_id").alias("id"))
              .where(F.col("id").isNotNull()).distinct().withColumn("_hit", F.lit(True)))
    joined = db.persons.join(owners, "id", "left")
    version = joined.select(*[F.when(F.col("_hit"), F.lit(new_station).cast("bigint"))
                              .otherwise(F.col(c)).alias(c) if c == "station_id" else F.col(c)
                              for c in db.persons.columns])
    matched = db.persons.join(owners, "id", "left_semi").select("id").distinct() \
        .agg(F.count(F.lit(1)).alias("matched"))
    return version, matched


CORRECT_VISIT_STATIONS_SQL = """
SELECT count(*) AS matched FROM visits
WHERE year(updated_on) = 2021 AND month(updated_on) = 3 AND day(updated_on) >= 1 AND user_id = 1
"""

CORRECT_PERSON_STATIONS_SQL = """
SELECT count(DISTINCT p.id) AS matched FROM persons p WHERE p.id IN (
  SELECT client_id FROM visits WHERE year(updated_on) = 2021 AND month(updated_on) = 3
    AND day(updated_on) >= 1 AND user_id = 1)
"""


def cascade_delete(db: Tables, table: str, ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Hard-delete rows by id and everything the cascading references take with them.

    persons take their facts; staff take the persons and facts they entered
    (and those persons' facts), the dimension rows they entered and their
    role links; roles take their links.  Returns the next version of every
    changed table and (table_name, removed) counts.
    """
    ids = ids.select("id").distinct()
    gone: dict[str, DataFrame] = {}
    if table == "persons":
        gone["persons"] = ids
    elif table == "staff":
        gone["staff"] = ids
        entered = db.persons.join(ids.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
        gone["persons"] = entered.select("id").distinct()
        for d in ("stations", "categories", "genders"):
            gone[d] = db.table(d).join(ids.withColumnRenamed("id", "user_id"), "user_id",
                                       "left_semi").select("id")
    elif table != "roles":
        raise ValueError(f"no cascading references from {table!r}")
    versions = {}
    for t, t_ids in gone.items():
        versions[t] = db.table(t).join(t_ids, "id", "left_anti")
    if "persons" in gone:
        client_ids = gone["persons"].withColumnRenamed("id", "client_id")
        for fact in FACTS:
            kept = db.table(fact).join(client_ids, "client_id", "left_anti")
            if table == "staff":
                kept = kept.join(ids.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
            versions[fact] = kept
    if table in ("staff", "roles"):
        key = "user_id" if table == "staff" else "role_id"
        versions["staff_roles"] = db.staff_roles.join(ids.withColumnRenamed("id", key), key,
                                                      "left_anti")
    report = None
    for t, version in versions.items():
        row = db.table(t).agg(F.count(F.lit(1)).alias("before")).select(
            F.lit(t).alias("table_name"),
            (F.col("before") - version.agg(F.count(F.lit(1))).scalar()).alias("removed"))
        report = row if report is None else report.unionByName(row)
    return versions, report


def _band_readings(db: Tables) -> DataFrame:
    """Stored label and measured band per visit row and banded test, with the person id."""
    tests = list(BANDED_VALUES)
    bands = (db.result_labels.where(F.col("test").isin(*tests) & F.col("start_index").isNotNull()
                                    & F.col("stop_index").isNotNull())
             .groupBy("test").agg(F.collect_list(F.struct(
                 F.col("start_index").alias("lo"), F.col("stop_index").alias("hi"),
                 F.col("id").alias("id"))).alias("bands")))
    parts = [F.struct(F.lit(t).alias("test"), F.col(v).cast("decimal(18,4)").alias("value"),
                      F.col(label_column(t)).alias("stored_id")) for t, v in BANDED_VALUES.items()]
    readings = (db.visits.select(F.col("id").alias("visit_id"), "client_id",
                                 F.explode(F.array(*parts)).alias("r"))
                .select("visit_id", "client_id", "r.*").where(F.col("value").isNotNull()))
    # At most one row per banded test.
    joined = readings.join(F.broadcast(bands), "test", "left")
    band_id = F.array_min(F.transform(
        F.filter(F.col("bands"), lambda b: (b["lo"] <= F.col("value")) & (F.col("value") < b["hi"])),
        lambda b: b["id"]))
    return joined.select("visit_id", "client_id", "test",
                         F.col("value").cast("double").alias("value"), "stored_id",
                         band_id.alias("band_id")).withColumn(
        "agrees", F.coalesce(F.col("stored_id") == F.col("band_id"), F.lit(False)))


def label_agreement_rates(db: Tables) -> DataFrame:
    """Per test and the person's station: readings, agreeing labels and the agreement share.

    A data-entry quality figure: how often the label a field agent picked
    matches the band of the value they measured.  Station titles come from
    the person's current row (null or missing becomes 'Unknown').
    """
    readings = _band_readings(db)
    stations = db.persons.select(F.col("id").alias("client_id"), "station_id").join(
        db.stations.select(F.col("id").alias("station_id"), F.col("title").alias("station")),
        "station_id", "left")
    out = readings.join(stations.select("client_id", "station"), "client_id", "left")
    out = out.groupBy("test", F.coalesce("station", F.lit("Unknown")).alias("station")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("agrees").alias("agreeing"))
    return out.withColumn("agreement_pct", F.round(F.col("agreeing") * 100.0 / F.col("readings"), 2))


LABEL_AGREEMENT_RATES_SQL = """
WITH r AS (""" + LABEL_BAND_CHECK_SQL.replace("SELECT v.id AS visit_id,",
                                              "SELECT v.id AS visit_id, v.client_id,") + """)
SELECT test, coalesce(s.title, 'Unknown') AS station, count(*) AS readings,
  count(*) FILTER (WHERE agrees) AS agreeing,
  round(count(*) FILTER (WHERE agrees) * 100.0 / count(*), 2) AS agreement_pct
FROM r LEFT JOIN persons p ON p.id = r.client_id LEFT JOIN stations s ON s.id = p.station_id
GROUP BY 1, 2
"""
