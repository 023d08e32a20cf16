"""Migration jobs: live copies, reconciliation, recovery, role tables and key-range copies.

Targets are store folders written by :class:`~screenwise.plans.store.StoreWriter`;
every table copy is a new folder, so "replace" never deletes what a reader
may still be reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.operators import migration
from screenwise.operators.ingest import conform_to
from screenwise.plans.store import StoreWriter
from screenwise.sources.tables import Tables, load_tables


def _count(df: DataFrame):
    return df.agg(F.count(F.lit(1)).alias("n"))


def _n(df: DataFrame):
    """Row count of ``df`` as a scalar subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()


def migrate_tables(spark: SparkSession, src: Tables, dst: Tables | None = None,
                   tables=migration.LIVE_COPY_TABLES + migration.WHOLE_COPY_TABLES
                   ) -> tuple[DataFrame, Tables]:
    """Copy live rows (staff tables whole) into a fresh target; (report, target view).

    Missing source tables are skipped.  Each copy is conformed by column name
    to the source table's types and replaces the target's previous copy.
    """
    writer = StoreWriter(spark, dst or Tables(spark, None), "migrate_live_tables")
    report = None
    for t in tables:
        if not src.has(t):
            continue
        copy = conform_to(migration.live_copy(src, t), src.table(t))
        writer.replace(t, copy)
        row = _count(src.table(t)).select(F.lit(t).alias("table_name"),
                                          F.col("n").alias("source_rows"),
                                          _n(writer.db.table(t)).alias("copied_rows"))
        report = row if report is None else report.unionByName(row)
    target = writer.finish()
    return writer.output("migration_report", report), target


def migrate_live_tables(spark: SparkSession, path: str) -> DataFrame:
    """Copy the live rows of every table of ``path`` into a fresh target store."""
    report, _ = migrate_tables(spark, load_tables(spark, path))
    return report


def reconcile(src: Tables, dst: Tables, tables) -> DataFrame:
    """Row counts per table in both stores and whether they match."""
    out = None
    for t in tables:
        if not (src.has(t) and dst.has(t)):
            continue
        row = _count(src.table(t)).select(F.lit(t).alias("table_name"),
                                          F.col("n").alias("source_rows"),
                                          _n(dst.table(t)).alias("target_rows"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("matches", F.col("source_rows") == F.col("target_rows"))


def reconcile_counts(spark: SparkSession, path: str) -> DataFrame:
    """Migrate the store's live rows, then compare row counts of source and copy."""
    src = load_tables(spark, path)
    _, target = migrate_tables(spark, src)
    return reconcile(src, target, migration.LIVE_COPY_TABLES + migration.WHOLE_COPY_TABLES)


def recover(spark: SparkSession, src: Tables, dst: Tables,
            order=migration.RECOVERY_ORDER,
            append=migration.RECOVERY_APPEND) -> tuple[DataFrame, Tables]:
    """Reload tables into a damaged copy, parents first, deleted rows included.

    Tables in ``append`` receive the source rows whose id they lack; the
    others are replaced by the whole source table.  Returns a report per
    table and the repaired view.
    """
    writer = StoreWriter(spark, dst, "recover_tables")
    report = None
    for t in order:
        if not src.has(t):
            continue
        if t in append and dst.has(t) and "id" in src.table(t).columns:
            rows = conform_to(migration.missing_rows(src.table(t), dst.table(t)), dst.table(t))
            part = writer.append(t, rows)
            mode = "appended"
        else:
            part = writer.replace(t, src.table(t))
            mode = "replaced"
        before = _n(dst.table(t)) if dst.has(t) else F.lit(0).cast("bigint")
        row = _count(src.table(t)).select(
            F.lit(t).alias("table_name"), F.lit(mode).alias("mode"),
            F.col("n").alias("source_rows"), before.alias("target_rows_before"),
            _n(spark.read.parquet(part)).alias("rows_written"),
            _n(writer.db.table(t)).alias("target_rows_after"))
        report = row if report is None else report.unionByName(row)
    repaired = writer.finish()
    return writer.output("recovery_report", report), repaired


def upsert_roles(spark: SparkSession, src: Tables, target_roles: DataFrame) -> DataFrame:
    """Upsert the roles named in the staff links into ``target_roles``; counts."""
    writer = StoreWriter(spark, Tables(spark, None), "upsert_roles")
    next_target, counts = migration.upsert_roles(migration.source_roles(src.staff_roles),
                                                 target_roles)
    counts = writer.output("counts", counts)
    writer.replace("roles", next_target)
    writer.finish()
    return counts


def insert_missing_role_links(spark: SparkSession, src: Tables, target_links: DataFrame) -> DataFrame:
    """Add staff-role links missing from ``target_links``; inserted and skipped counts."""
    writer = StoreWriter(spark, Tables(spark, None), "insert_missing_role_links")
    next_target, counts = migration.insert_missing_links(src.staff_roles, target_links)
    counts = writer.output("counts", counts)
    writer.replace("staff_roles", next_target)
    writer.finish()
    return counts


def copy_by_key_ranges(spark: SparkSession, source: DataFrame, target_schema=None,
                       key: str = "id", ranges: int = 8, batch_rows: int = 50000,
                       job: str = "bulk_copy") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Copy a table by key ranges read in parallel and written in batches.

    Null keys form their own range.  A range too large for one task is shared
    by several, however uneven or repeated the keys are; files hold at most
    ``batch_rows`` rows.  A row whose values do not fit the target schema is
    rejected alone.  Returns (target rows, rejects, count check).
    """
    writer = StoreWriter(spark, Tables(spark, None), job)
    target_schema = target_schema or source.schema
    tagged = migration.key_ranges(source, key, ranges)
    casts = [F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in source.columns
             else F.lit(None).cast(f.dataType).alias(f.name) for f in target_schema.fields]
    bad = None
    for f in target_schema.fields:
        if f.name in source.columns:
            c = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
            bad = c if bad is None else bad | c
    marked = tagged.withColumn("_bad", F.coalesce(bad, F.lit(False)))
    good = marked.where(~F.col("_bad")).hint("rebalance", F.col("_range")).select(*casts)
    rejects = marked.where(F.col("_bad")).select(F.to_json(F.struct(*source.columns)).alias("row"))
    path = writer._next("target")
    good.write.option("maxRecordsPerFile", batch_rows).mode("errorifexists").parquet(path)
    rejects = writer.output("rejects", rejects)
    target = spark.read.parquet(path)
    check = _count(source).select(F.col("n").alias("source_rows"),
                                  _n(target).alias("target_rows"),
                                  _n(rejects).alias("rejected_rows"))
    check = check.withColumn("complete", F.col("source_rows")
                             == F.col("target_rows") + F.col("rejected_rows"))
    writer.finish()
    return target, rejects, writer.output("count_check", check)


def bulk_copy_by_key_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Copy the visits table by id ranges; the copy's rows."""
    visits = load_tables(spark, path).visits
    target, _, check = copy_by_key_ranges(spark, visits, job="bulk_copy_by_key_ranges")
    if not check.first().complete:
        raise RuntimeError("bulk copy lost rows")
    return target.select("id", "client_id", "posted_on", "deleted")


def _live_count_sql(t: str) -> str:
    if t in migration.WHOLE_COPY_TABLES:
        return f"(SELECT count(*) FROM {t})"
    return f"(SELECT count(*) FROM {t} WHERE deleted = false)"


MIGRATE_LIVE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS source_rows, "
    f"{_live_count_sql(t)} AS copied_rows"
    for t in migration.LIVE_COPY_TABLES + migration.WHOLE_COPY_TABLES)

RECONCILE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS source_rows, "
    f"{_live_count_sql(t)} AS target_rows, (SELECT count(*) FROM {t}) = {_live_count_sql(t)}"
    f" AS matches" for t in migration.LIVE_COPY_TABLES + migration.WHOLE_COPY_TABLES)

BULK_COPY_BY_KEY_RANGES_SQL = "SELECT id, client_id, posted_on, deleted FROM visits"
