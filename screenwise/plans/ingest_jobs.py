"""Write jobs over a store folder: ingest, correction and question logs.

Each job reads the store at ``path``, computes its frames, writes the new
table versions, rejects and audit rows below a fresh run folder, and returns
the job's result as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.operators import ingest, questions
from screenwise.operators.ids import assign_ids, max_id
from screenwise.plans.store import StoreWriter
from screenwise.sources.tables import load_tables


def _run(spark: SparkSession, path: str, job: str, step) -> DataFrame:
    db = load_tables(spark, path)
    writer = StoreWriter(spark, db, job)
    out = writer.commit(step(db))
    writer.finish()
    return out


def register_persons(spark: SparkSession, path: str) -> DataFrame:
    """Register new persons; outcome per 'client' submission."""
    return _run(spark, path, "register_persons", ingest.register_persons)


def append_persons_unchecked(spark: SparkSession, path: str) -> DataFrame:
    """Append persons from bulk submissions without checks; outcome per submission."""
    return _run(spark, path, "append_persons_unchecked", ingest.append_persons_unchecked)


def ingest_visits(spark: SparkSession, path: str) -> DataFrame:
    """Store validated visits; outcome per 'visit' submission."""
    return _run(spark, path, "ingest_visits", ingest.ingest_visits)


def ingest_lab_findings(spark: SparkSession, path: str) -> DataFrame:
    """Store validated lab records; outcome per 'lab' submission."""
    return _run(spark, path, "ingest_lab_findings", ingest.ingest_lab_findings)


def ingest_oncology_findings(spark: SparkSession, path: str) -> DataFrame:
    """Store validated cancer screens; outcome per 'oncology' submission."""
    return _run(spark, path, "ingest_oncology_findings", ingest.ingest_oncology_findings)


def replace_persons(spark: SparkSession, path: str) -> DataFrame:
    """Overwrite live persons from full updates; outcome per 'client_update' submission."""
    return _run(spark, path, "replace_persons", ingest.replace_persons).drop("new_id")


def apply_fact_patches(spark: SparkSession, path: str) -> DataFrame:
    """Apply partial updates to the three fact tables; outcome per patch."""
    db = load_tables(spark, path)
    writer = StoreWriter(spark, db, "apply_fact_patches")
    parts = [writer.commit(r) for r in ingest.apply_fact_patches(db).values()]
    writer.finish()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("seq", "outcome", "reason")


def soft_delete_visits(spark: SparkSession, path: str) -> DataFrame:
    """Mark visits deleted; the targeted rows of the new visits version."""
    db = load_tables(spark, path)
    writer = StoreWriter(spark, db, "soft_delete_visits")
    result = ingest.soft_delete_visits(db)
    writer.commit(result)
    new_db = writer.finish()
    targets = result.extra["targets"]
    return (new_db.visits.join(targets, "id", "left_semi")
            .select(F.col("id").alias("visit_id"), "deleted", "updated_on"))


def soft_delete_persons(spark: SparkSession, path: str) -> DataFrame:
    """Mark persons deleted; one row per targeted existing person."""
    db = load_tables(spark, path)
    writer = StoreWriter(spark, db, "soft_delete_persons")
    result = ingest.soft_delete_persons(db)
    writer.replace("persons", result.version)
    out = writer.output("outcomes", result.outcomes)
    writer.finish()
    return out


def audit_entries(spark: SparkSession, path: str) -> DataFrame:
    """Audit rows of every parseable data-entry submission, appended to the trail."""
    db = load_tables(spark, path)
    writer = StoreWriter(spark, db, "audit_entries")
    out = writer.output("audit_entries", ingest.audit_entries(db))
    with_ids = assign_ids(out, "seq", max_id(db.audit_logs), "id")
    writer.append("audit_logs", with_ids)
    writer.finish()
    return out


def log_questions(spark: SparkSession, path: str) -> DataFrame:
    """Append questions and ratings to the question and feedback logs."""
    db = load_tables(spark, path)
    writer = StoreWriter(spark, db, "log_questions")
    rows = writer.output("log_entries", questions.log_entries(db))
    writer.append("query_history", questions.query_history_rows(rows))
    writer.append("feedback", questions.feedback_rows(rows))
    writer.finish()
    return rows.select("seq", "log", "user_id", "text", "feedback", "logged_at")
