"""Incremental synchronisation with a second store, as set operations.

The per-row "does it exist remotely?" probes become joins: an upsert is a
full outer join on id, an insert-only copy is an anti join, and marking rows
as delivered is a left join.  Nothing here writes; the jobs in
:mod:`screenwise.plans.sync_jobs` write the remote first and mark the local
rows only after that write has committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.functions.expressions import ts_lit
from screenwise.sources.tables import Tables

SYNCED_TABLES = ("persons", "visits", "lab_findings", "oncology_findings")
FACT_TABLES = ("visits", "lab_findings", "oncology_findings")
# Person columns an upsert overwrites on a row the remote already holds.
PERSON_UPSERT_COLUMNS = ("full_name", "first_name", "last_name", "phone_number", "station_id",
                         "updated_on")
# Service flags of a visit, which the remote copy does not receive.
VISIT_FLAGS = ("bmd", "cancer_scn", "dental_scn", "ecg", "eye_scn", "fbs", "hba1c",
               "hepatitis_bc", "lipid", "microalbumin", "nutrition_counselling", "psa")
PERSON_REPORT_COLUMNS = ("id", "id_number", "full_name", "first_name", "last_name",
                         "phone_number", "gender_id", "category_id", "station_id", "updated_on")


def is_pending() -> Column:
    """Live and either never synced or changed after the last sync; nulls select nothing."""
    changed = ((F.col("synced") == F.lit(False))
               | (F.col("updated_on") > F.col("synced_at")))
    return F.coalesce((F.col("deleted") == F.lit(False)) & changed, F.lit(False))


def pending(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Rows still to send; optionally the first ``limit`` by id."""
    out = df.where(is_pending())
    if limit is not None:
        out = out.orderBy("id").limit(limit)
    return out


def pending_changes(db: Tables) -> DataFrame:
    """(table_name, id, updated_on) of every pending row of the synced tables."""
    out = None
    for t in SYNCED_TABLES:
        part = pending(db.table(t)).select(F.lit(t).alias("table_name"), "id", "updated_on")
        out = part if out is None else out.unionByName(part)
    return out


PENDING_CHANGES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, updated_on FROM {t} WHERE deleted = false "
    f"AND (synced = false OR updated_on > synced_at)" for t in SYNCED_TABLES)


def upsert(remote: DataFrame, changes: DataFrame, update_columns, key: str = "id") -> DataFrame:
    """Remote rows updated on ``update_columns`` from matching changes; new ids inserted whole.

    A full outer join on the key: matched rows take the change's values for
    the listed columns (nulls overwrite), unmatched changes come in with all
    their columns, other remote rows stay as they are.
    """
    ch = changes.select(*[F.col(c).alias(f"_c_{c}") for c in remote.columns]) \
        .withColumn("_in_changes", F.lit(True))
    r = remote.withColumn("_in_remote", F.lit(True))
    joined = r.join(ch, F.col(key) == F.col(f"_c_{key}"), "full_outer")
    cols = []
    for c in remote.columns:
        new = F.col(f"_c_{c}")
        if c in update_columns or c == key:
            cols.append(F.when(F.col("_in_changes").isNotNull(), new).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(F.col("_in_remote").isNull(), new).otherwise(F.col(c)).alias(c))
    return joined.select(*cols)


def mark_synced(local: DataFrame, delivered_ids: DataFrame, as_of) -> DataFrame:
    """Local rows whose id was delivered get synced = true and synced_at = ``as_of``."""
    hit = delivered_ids.select("id").distinct().withColumn("_delivered", F.lit(True))
    joined = local.join(hit, "id", "left")
    cols = []
    for c in local.columns:
        if c == "synced":
            cols.append(F.when(F.col("_delivered"), F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "synced_at":
            cols.append(F.when(F.col("_delivered"), ts_lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def push_persons(local: DataFrame, remote: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert pending persons into the remote: (next remote persons, delivered ids)."""
    changes = pending(local)
    delivered = changes.select("id").distinct()
    return upsert(remote, changes, PERSON_UPSERT_COLUMNS), delivered


def push_facts(local: DataFrame, remote: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Insert-only copy of pending fact rows: (next remote table, per-id outcomes).

    An id the remote already holds is a conflict and is not written; repeated
    local rows of one id are inserted once; visits lose their service flags.
    """
    changes = pending(local)
    ids = changes.select("id").distinct()
    remote_ids = remote.select("id").distinct().withColumn("_exists", F.lit(True))
    outcomes = ids.join(remote_ids, "id", "left").select(
        F.lit(table).alias("table_name"), "id",
        F.when(F.col("_exists"), "conflict").otherwise("inserted").alias("outcome"))
    fresh = changes.join(remote_ids, "id", "left_anti")
    # One row per id: the smallest by value, so reruns and streams pick the same one.
    others = [c for c in fresh.columns if c != "id"]
    new_rows = (fresh.groupBy("id").agg(F.min(F.struct(*others)).alias("_row"))
                .select("id", *[F.col(f"_row.{c}").alias(c) for c in others]))
    if table == "visits":
        for flag in VISIT_FLAGS:
            if flag in new_rows.columns:
                new_rows = new_rows.withColumn(flag, F.lit(None).cast("boolean"))
    new_rows = new_rows.select(*[F.col(c).cast(remote.schema[c].dataType) for c in remote.columns])
    return remote.unionByName(new_rows), outcomes


def has_changed() -> Column:
    """Never sent, or changed after it was, deleted rows included; nulls select nothing."""
    return F.coalesce((F.col("synced") == F.lit(False)) | (F.col("updated_on") > F.col("synced_at")), F.lit(False))


def latest_changes(local: DataFrame) -> DataFrame:
    """One changed row per id: the latest one, of equal ones a deleted one, then the highest station.

    A maximum over whole rows, so an id with any number of rows costs one row per task.
    """
    first = ["updated_on", "deleted", "station_id"]
    others = first + [c for c in local.columns if c not in (*first, "id")]
    latest = local.where(has_changed()).groupBy("id").agg(F.max(F.struct(*others)).alias("_row"))
    return latest.select(*[F.col("id") if c == "id" else F.col(f"_row.{c}") for c in local.columns])


def push_edits(local: DataFrame, remote: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Bring new rows, edits and soft deletions into ``remote``: (its next version, outcome per id).

    An absent id is inserted whole.  On a present one persons take the upsert
    columns and ``deleted``, facts take every column.  A visit's service flags
    are never sent.
    """
    changes = latest_changes(local)
    known = remote.select("id").distinct().withColumn("_known", F.lit(True))
    outcomes = changes.select("id", "deleted").join(known, "id", "left").select(
        F.lit(table).alias("table_name"), "id",
        F.when(F.col("_known").isNull(), "inserted").when(F.col("deleted"), "deleted")
        .otherwise("updated").alias("outcome"))
    taken = [*PERSON_UPSERT_COLUMNS, "deleted"] if table == "persons" else remote.columns
    if table == "visits":
        changes = changes.withColumns({c: F.lit(None).cast("boolean") for c in VISIT_FLAGS})
        taken = [c for c in taken if c not in VISIT_FLAGS]
    return upsert(remote, changes, taken), outcomes


def mark_sent(local: DataFrame, as_of) -> DataFrame:
    """All changed rows marked as synced, not before their own last change, so none is sent again."""
    sent_at = F.when(has_changed(), F.greatest(ts_lit(as_of), F.col("updated_on"))).otherwise(F.col("synced_at"))
    return local.select(*[
        sent_at.alias(c) if c == "synced_at" else (F.col(c) | has_changed()).alias(c) if c == "synced" else F.col(c)
        for c in local.columns])


def pull_persons(local: DataFrame, remote: DataFrame, since, as_of) -> tuple[DataFrame, DataFrame]:
    """Bring recently changed live remote persons into the local store, remote winning.

    Pulled: remote rows with deleted = false and updated_on or posted_on at
    or after ``since``.  Matching local rows take the upsert columns and are
    marked synced at ``as_of``; absent ids are inserted.
    Returns (next local persons, pulled ids).
    """
    cut = ts_lit(since)
    pulled = remote.where(F.coalesce(
        (F.col("deleted") == F.lit(False))
        & ((F.col("updated_on") >= cut) | (F.col("posted_on") >= cut)), F.lit(False)))
    pulled = pulled.select(*[F.col(c).cast(local.schema[c].dataType) if c in remote.columns
                             else F.lit(None).cast(local.schema[c].dataType).alias(c)
                             for c in local.columns])
    merged = upsert(local, pulled, PERSON_UPSERT_COLUMNS)
    ids = pulled.select("id").distinct()
    return mark_synced(merged, ids, as_of), ids
