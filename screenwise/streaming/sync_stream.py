"""Continuous push of changed persons and facts to a second store.

One stream per table collects the changed rows of each micro-batch.  The second
store's tables are its first rows with the push rules applied to everything
collected, so they equal one batch push whatever the batching, and a batch
writes in proportion to its own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.operators import sync
from screenwise.session import new_run_dir
from screenwise.sources.tables import Tables
from screenwise.streaming.batches import read_batches, write_batch
from screenwise.streaming.sources import read_table_stream


def start(spark: SparkSession, local: Tables, out: str, trigger: dict | None = None,
          max_files: int | None = None, sources: dict | None = None):
    """Start one stream per synced table; returns the running queries."""
    queries = []
    for table in sync.SYNCED_TABLES:
        stream = read_table_stream(spark, (sources or {}).get(table) or local.path_of(table), max_files)
        queries.append(stream.writeStream
                       .foreachBatch(lambda df, batch_id, t=table: write_batch(sync.pending(df), out, t, batch_id) and None)
                       .option("checkpointLocation", f"{out}/_checkpoints/{table}")
                       .trigger(**(trigger or {"processingTime": "5 minutes"}))
                       .start())
    return queries


def remote_tables(spark: SparkSession, local: Tables, remote: Tables, out: str) -> dict[str, DataFrame]:
    """The second store's tables with all changes collected so far."""
    tables = {}
    for t in sync.SYNCED_TABLES:
        changes = read_batches(spark, out, t, local.table(t).schema).drop("batch")
        if t == "persons":  # a person may have changed several times
            tables[t], _ = sync.push_persons(sync.latest_changes(changes), remote.persons)
        else:
            tables[t], _ = sync.push_facts(changes, remote.table(t), t)
    return tables


def remote_counts(spark: SparkSession, local: Tables, remote: Tables, out: str) -> DataFrame:
    """Rows the second store holds per table."""
    counts = None
    for t, df in remote_tables(spark, local, remote, out).items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def run_available(spark: SparkSession, local: Tables, remote: Tables, out: str | None = None,
                  max_files: int | None = None, sources: dict | None = None) -> DataFrame:
    out = out or f"{new_run_dir(spark, 'sync_stream')}/out"
    for q in start(spark, local, out, {"availableNow": True}, max_files, sources):
        q.awaitTermination()
    return remote_counts(spark, local, remote, out)
