"""Synchronisation jobs between the primary store and a second store.

Order of effects in every job: compute, write the remote's next version,
then write the local versions that mark delivered rows as synced.  A job
that stops between the two writes leaves rows unmarked, so the next run
sends them again; the remote upsert and insert-only copy make that resend
change nothing.  The pull position is taken before reading and stored as a
new file in the sync state folder, never overwritten.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.functions.expressions import DEFAULT_AS_OF
from screenwise.operators import sync
from screenwise.plans.store import StoreWriter, read_text, write_text
from screenwise.session import checkpoint_root
from screenwise.sources.tables import Tables, path_exists


class SyncState:
    """Pull positions kept as one small file per run in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or f"{checkpoint_root(spark)}/screenwise/sync_state"

    def _files(self) -> list[str]:
        if not path_exists(self.spark, self.folder):
            return []
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(str(s.getPath()) for s in fs.listStatus(jpath)
                      if re.search(r"position-\d+\.json$", str(s.getPath())))

    def position(self) -> str | None:
        files = self._files()
        if not files:
            return None
        return json.loads(read_text(self.spark, files[-1]))["since"]

    def save(self, since: str) -> None:
        n = len(self._files()) + 1
        write_text(self.spark, f"{self.folder}/position-{n:09d}.json", json.dumps({"since": since}))


def _minus_day(as_of: str) -> str:
    t = dt.datetime.fromisoformat(str(as_of))
    return (t - dt.timedelta(hours=24)).isoformat(sep=" ")


def push_persons(spark: SparkSession, local: Tables, remote: Tables,
                 as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, Tables, Tables]:
    """Upsert pending persons; returns (remote persons after the push, local, remote)."""
    lw = StoreWriter(spark, local, "push_persons_local")
    rw = StoreWriter(spark, remote, "push_persons_remote", run_dir=f"{lw.run}-remote")
    new_remote, delivered = sync.push_persons(local.persons, remote.persons)
    delivered = lw.output("delivered_persons", delivered)
    rw.replace("persons", new_remote)
    remote = rw.finish()
    lw.replace("persons", sync.mark_synced(local.persons, delivered, as_of))
    local = lw.finish()
    return remote.persons.select(*sync.PERSON_REPORT_COLUMNS), local, remote


def push_facts(spark: SparkSession, local: Tables, remote: Tables,
               as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, Tables, Tables]:
    """Insert-only copy of the three fact tables; returns (outcomes, local, remote)."""
    lw = StoreWriter(spark, local, "push_facts_local")
    rw = StoreWriter(spark, remote, "push_facts_remote", run_dir=f"{lw.run}-remote")
    outcomes = None
    for table in sync.FACT_TABLES:
        new_remote, out = sync.push_facts(local.table(table), remote.table(table), table)
        out = lw.output(f"{table}_outcomes", out)
        rw.replace(table, new_remote)
        outcomes = out if outcomes is None else outcomes.unionByName(out)
    remote = rw.finish()
    for table in sync.FACT_TABLES:
        inserted = outcomes.where((F.col("table_name") == table)
                                  & (F.col("outcome") == "inserted"))
        lw.replace(table, sync.mark_synced(local.table(table), inserted, as_of))
    local = lw.finish()
    return outcomes, local, remote


def push_edits_and_deletions(spark: SparkSession, local: Tables, remote: Tables,
                             as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, Tables, Tables]:
    """Send every change of persons and facts; returns (rows sent as the remote holds them, local, remote).

    Local rows are marked only after all four remote tables are written.  A
    second run finds nothing to send and leaves the remote's folders alone.
    """
    lw = StoreWriter(spark, local, "push_edits_local")
    rw = StoreWriter(spark, remote, "push_edits_remote", run_dir=f"{lw.run}-remote")
    report, touched = None, []
    for table in sync.SYNCED_TABLES:
        version, outcomes = sync.push_edits(local.table(table), remote.table(table), table)
        outcomes = lw.output(f"{table}_outcomes", outcomes)
        if not outcomes.isEmpty():
            rw.replace(table, version)
            touched.append(table)
        held = rw.db.table(table).groupBy("id").agg(
            F.max(F.struct("deleted", "station_id", "updated_on")).alias("held"))
        part = outcomes.join(held, "id").select("table_name", "id", "outcome", "held.*")
        report = part if report is None else report.unionByName(part)
    remote = rw.finish()
    for table in touched:
        lw.replace(table, sync.mark_sent(local.table(table), as_of))
    return report, lw.finish(), remote


def pull_persons(spark: SparkSession, local: Tables, remote: Tables,
                 as_of: str = DEFAULT_AS_OF, since: str | None = None,
                 state: SyncState | None = None) -> tuple[DataFrame, DataFrame, Tables]:
    """Pull changed remote persons; returns (local persons after the pull, pulled ids, local).

    Without ``since`` the stored position is used, or 24 hours before
    ``as_of`` on the first pull.  The next position (``as_of``) is saved
    before reading.
    """
    state = state or SyncState(spark)
    if since is None:
        since = state.position() or _minus_day(as_of)
    state.save(str(as_of))
    lw = StoreWriter(spark, local, "pull_persons")
    new_local, ids = sync.pull_persons(local.persons, remote.persons, since, as_of)
    ids = lw.output("pulled_ids", ids)
    lw.replace("persons", new_local)
    local = lw.finish()
    return local.persons.select(*sync.PERSON_REPORT_COLUMNS), ids, local


def sync_cycle(spark: SparkSession, local: Tables, remote: Tables, as_of: str = DEFAULT_AS_OF,
               since: str | None = None, state: SyncState | None = None) -> DataFrame:
    """Push persons and the three fact tables, then pull persons; counts per table."""
    report, _, _ = synced_stores(spark, local, remote, as_of, since, state)
    return report


def synced_stores(spark: SparkSession, local: Tables, remote: Tables, as_of: str = DEFAULT_AS_OF,
                  since: str | None = None,
                  state: SyncState | None = None) -> tuple[DataFrame, Tables, Tables]:
    """One sync cycle; (counts per table, local and remote store afterwards)."""
    persons_before = local.persons
    _, local, remote = push_persons(spark, local, remote, as_of)
    pushed_persons = sync.pending(persons_before).select("id").distinct() \
        .agg(F.count(F.lit(1)).alias("pushed")).select(F.lit("persons").alias("table_name"),
                                                       "pushed")
    outcomes, local, remote = push_facts(spark, local, remote, as_of)
    pushed_facts = (outcomes.where(F.col("outcome") == "inserted").groupBy("table_name")
                    .agg(F.count(F.lit(1)).alias("pushed")))
    facts = spark.createDataFrame([(t,) for t in sync.FACT_TABLES], "table_name string")
    pushed_facts = facts.join(pushed_facts, "table_name", "left").select(
        "table_name", F.coalesce("pushed", F.lit(0)).alias("pushed"))
    _, ids, local = pull_persons(spark, local, remote, as_of, since, state)
    pulled = ids.agg(F.count(F.lit(1)).alias("pushed")).select(
        F.lit("persons_pulled").alias("table_name"), "pushed")
    return pushed_persons.unionByName(pushed_facts).unionByName(pulled), local, remote
