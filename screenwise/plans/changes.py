"""Changing few rows of large fact tables: only the months that hold them are rewritten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.functions.filters import MONTH_COLUMN, with_month
from screenwise.operators import fact_changes, ingest
from screenwise.plans.store import StoreWriter
from screenwise.sources.tables import FACT_TABLES, Tables, load_tables


def _in_months(months: list) -> Column:
    """Rows of ``months`` (None: without a time), stated so that Spark skips all other folders."""
    dated = [m for m in months if m is not None]
    return F.col(MONTH_COLUMN).isin(dated) | (F.col(MONTH_COLUMN).isNull() & F.lit(None in months))


def change_table(writer: StoreWriter, table: str, accepted: DataFrame) -> list:
    """Apply accepted requests to ``table``; the months rewritten.

    These are the months that hold an addressed row before or after, as a patch
    may move a row.  A table not laid out by month is rewritten as a whole.
    """
    current = writer.db.table(table)
    if MONTH_COLUMN not in current.columns:
        if not accepted.isEmpty():
            writer.replace(table, fact_changes.changed(current, accepted, table))
        return []
    addressed = current.join(accepted.select(F.col("target_id").alias("id")).distinct(), "id", "left_semi")
    moved = with_month(fact_changes.changed(addressed, accepted, table))
    # At most one row per month of the calendar.
    months = [r[0] for r in addressed.select(MONTH_COLUMN).union(moved.select(MONTH_COLUMN)).distinct().collect()]
    if months:
        held = current.where(_in_months(months))
        writer.replace_months(table, fact_changes.changed(held, accepted, table), months)
    return months


def commit_changes(writer: StoreWriter, table: str, subs: DataFrame,
                   created: DataFrame | None = None) -> tuple[DataFrame, list]:
    """Judge and apply all requests to change ``table``, with rejects and audit; (requests, months)."""
    requests = writer.output(f"{table}_requests", fact_changes.judged_changes(writer.db, table, subs, created))
    accepted = requests.where(F.col("reason").isNull())
    months = change_table(writer, table, accepted)
    writer.append("rejected_submissions", ingest.rejects_of(requests))
    kind = fact_changes.PATCH_KIND[table]
    writer.append("audit_logs", ingest.patch_audit(accepted.where(F.col("kind") == kind), writer.db, kind))
    if table == "visits":
        writer.append("audit_logs", ingest.deletion_audit(accepted.where(F.col("kind") == "visit_delete"), writer.db))
    return requests, months


def change_months(spark: SparkSession, db: Tables, day: str | None = None) -> tuple[DataFrame, Tables]:
    """Apply submitted patches and deletions; (what became of each month, resulting store).

    Requests count in order of ``seq``, each on the rows as earlier ones left
    them.  ``day`` takes only those received that day.  A store whose fact
    tables are not laid out by month yet gets that layout first.
    """
    writer = StoreWriter(spark, db, "apply_changes_by_month", month_layout=True)
    subs = writer.db.submissions
    if day is not None:
        subs = subs.where(F.to_date("received_at") == F.lit(day).cast("date"))
    report = None
    for table in FACT_TABLES:
        if MONTH_COLUMN not in writer.db.table(table).columns:
            writer.replace(table, writer.db.table(table))
        requests, months = commit_changes(writer, table, subs)
        now = writer.db.table(table)
        ids = requests.where(F.col("reason").isNull()).select(F.col("target_id").alias("id")).distinct()
        parts = [
            now.groupBy(MONTH_COLUMN).agg(F.count(F.lit(1)).alias("rows")),
            now.where(_in_months(months)).join(ids, "id", "left_semi").groupBy(MONTH_COLUMN).agg(
                F.count(F.lit(1)).alias("changed")),
            spark.createDataFrame([(m, True) for m in months], f"{MONTH_COLUMN} date, rewritten boolean")]
        counts = parts[0]
        for part in parts[1:]:
            counts = counts.unionByName(part, allowMissingColumns=True)
        counts = counts.groupBy(F.lit(table).alias("table_name"), F.col(MONTH_COLUMN).alias("month")).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("changed"), F.lit(0)).alias("changed"),
            F.coalesce(F.bool_or("rewritten"), F.lit(False)).alias("rewritten"))
        report = counts if report is None else report.unionByName(counts)
    return report, writer.finish()


def apply_changes_by_month(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Apply the store's patches and deletions of fact rows; rows, changed rows and rewriting per month."""
    report, _ = change_months(spark, load_tables(spark, path), day)
    return report
