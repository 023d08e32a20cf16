"""Continuous ingest of visit, lab and oncology submissions.

Each micro-batch validates its rows exactly as the batch ingest does.  A lab or
oncology record whose person has no earlier visit yet is set aside with that
reason; a later batch that accepts such a visit takes it up again, so once all
input is read the outcomes equal those of one batch run in seq order.  A new
row's id is the table's highest id plus the submission's ``seq``: unique, and the
same when a batch runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.operators.ids import max_id
from screenwise.operators.ingest import ingest_facts
from screenwise.session import new_run_dir
from screenwise.sources import submissions as sb
from screenwise.sources.tables import Tables, load_tables
from screenwise.streaming.batches import read_batches, write_batch
from screenwise.streaming.sources import read_table_stream

KINDS = {"visit": "visits", "lab": "lab_findings", "oncology": "oncology_findings"}
OUTCOME_SCHEMA = "seq bigint, outcome string, reason string, new_id bigint"
VISIT_SCHEMA = "client_id bigint, seq bigint"
RAW_COLUMNS = ["seq", "received_at", "kind", "user_id", "target_id", "ip_address", "user_agent", "body"]
WAITING = "no_field_findings"


def _first_visits(visits: DataFrame, name: str) -> DataFrame:
    return visits.groupBy(F.col("client_id").alias("_client")).agg(F.min("seq").alias(name))


def process_batch(db: Tables, out: str, batch: DataFrame, batch_id: int) -> None:
    """Validate, store and audit one micro-batch."""
    spark = batch.sparkSession
    rows = write_batch(batch.where(F.col("kind").isin(*KINDS)).select(*RAW_COLUMNS), out, "received", batch_id)
    visits = ingest_facts(db, "visit", rows, start_after=max_id(db.visits), by_seq=True)
    now = write_batch(visits.extra["accepted"].select("client_id", "seq"), out, "accepted_visits", batch_id)
    before = read_batches(spark, out, "accepted_visits", VISIT_SCHEMA, before=batch_id).drop("batch")

    # Set aside earlier, and only now preceded by a visit.
    waiting = read_batches(spark, out, "waiting", rows.schema, before=batch_id).drop("batch")
    client = sb.parsed(waiting, ("lab", "oncology")).withColumn("_client", sb.whole_number(sb.field("ClientId")))
    taken_up = (client.join(_first_visits(now, "_now"), "_client").join(_first_visits(before, "_before"), "_client", "left")
                .where("_now < seq AND (_before IS NULL OR _before > seq)").select(*RAW_COLUMNS))
    rows = rows.unionByName(taken_up)

    results = {"visit": visits}
    for kind in ("lab", "oncology"):
        results[kind] = ingest_facts(db, kind, rows, gate_visits=before.unionByName(now),
                                     start_after=max_id(db.table(KINDS[kind])), by_seq=True)
    outcomes = rejects = audit = None
    for kind, result in results.items():
        write_batch(result.rows, out, KINDS[kind], batch_id)
        entries = result.audit.withColumn("id", max_id(db.audit_logs) + F.col("seq")).drop("seq")
        outcomes = result.outcomes if outcomes is None else outcomes.unionByName(result.outcomes)
        rejects = result.rejects if rejects is None else rejects.unionByName(result.rejects)
        audit = entries if audit is None else audit.unionByName(entries)
    write_batch(audit, out, "audit_logs", batch_id)
    rejects = write_batch(rejects, out, "rejected_submissions", batch_id)
    write_batch(rows.join(rejects.where(F.col("reason") == WAITING).select("seq"), "seq", "left_semi")
                .select(*RAW_COLUMNS), out, "waiting", batch_id)
    write_batch(outcomes, out, "outcomes", batch_id)


def start(spark: SparkSession, store: str, out: str, checkpoint: str,
          trigger: dict | None = None, max_files: int | None = None, source: str | None = None):
    """Start the ingest stream over ``source`` (default: the store's submissions)."""
    db = load_tables(spark, store)
    stream = read_table_stream(spark, source or db.path_of("submissions"), max_files)
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: process_batch(db, out, df, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 minutes"}))
            .start())


def outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The latest decision per submission."""
    decided = read_batches(spark, out, "outcomes", OUTCOME_SCHEMA)
    latest = F.max_by(F.struct("outcome", "reason", "new_id"), "batch").alias("last")
    return decided.groupBy("seq").agg(latest).select("seq", "last.*")


def run_available(spark: SparkSession, store: str, out: str | None = None,
                  checkpoint: str | None = None, max_files: int | None = None,
                  source: str | None = None) -> DataFrame:
    run = new_run_dir(spark, "stream_ingest_submissions")
    out = out or f"{run}/out"
    checkpoint = checkpoint or f"{run}/checkpoint"
    start(spark, store, out, checkpoint, {"availableNow": True}, max_files,
          source).awaitTermination()
    return outcomes(spark, out)


def stream_ingest_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Ingest the store's submission stream; the outcome of every fact submission."""
    return run_available(spark, path)
