"""Patches and deletions of fact rows, each judged by what earlier requests left.

A row that was deleted, or patched to be, never becomes live again, because only
live rows take patches.  So one time per row, that of the first accepted request
that ends it, decides which later patches still find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.operators import ingest
from screenwise.sources import submissions as sb
from screenwise.sources.tables import Tables

PATCH_KIND = {table: kind for kind, table in sb.PATCH_KINDS.items()}


def judged_changes(db: Tables, table: str, subs: DataFrame,
                   created: DataFrame | None = None) -> DataFrame:
    """Every request to change ``table``, with its parsed body ``m`` and ``reason`` (null: accepted).

    ``ends`` marks the accepted requests after which a row is no longer live.
    ``created`` (id, _valid_from) names rows that the same log stored, and when.
    """
    received = [c for c in subs.columns if c != "m"]
    columns = [*received, "m", "reason", "ends"]
    removed = F.coalesce(sb.cast_text(sb.field("Deleted"), "boolean"), F.lit(True))
    # Judged once: what follows reads the reason several times.
    patches = ingest.judged_patches(db, PATCH_KIND[table], subs, created).checkpoint(eager=True)
    requests = patches.withColumn(
        "ends", F.col("reason").isNull() & sb.present("Deleted") & removed).select(*columns)
    if table == "visits":
        known = db.visits.select(F.col("id").alias("target_id")).distinct().withColumn("_known", F.lit(True))
        deletes = subs.where(F.col("kind") == "visit_delete").join(known, "target_id", "left")
        found = F.col("_known").isNotNull()
        if created is not None:
            deletes = deletes.join(created.withColumnRenamed("id", "target_id"), "target_id", "left")
            found = found & F.coalesce(F.col("_valid_from") < F.col("seq"), F.lit(True))
        requests = requests.unionByName(deletes.select(
            *received, F.lit(None).cast(sb.BODY_TYPE).alias("m"),
            F.when(~found, F.lit("not_found")).alias("reason"), found.alias("ends")))
    first_end = requests.where("ends").groupBy("target_id").agg(F.min("seq").alias("_end"))
    late = (F.col("kind") != "visit_delete") & F.coalesce(F.col("seq") > F.col("_end"), F.lit(False))
    requests = requests.join(first_end, "target_id", "left")
    return requests.select(*received, "m", F.when(late, F.lit("not_found")).otherwise(F.col("reason")).alias("reason"),
                           (F.col("ends") & ~late).alias("ends"))


def changed(rows: DataFrame, accepted: DataFrame, table: str) -> DataFrame:
    """``rows`` of ``table`` after the accepted requests; other rows stay as they are."""
    deletes = F.col("kind") == "visit_delete"
    out = ingest.patched(rows, ingest.latest_values(accepted.where(~deletes), table), table)
    return ingest.marked_deleted(out, accepted.where(deletes)) if table == "visits" else out
