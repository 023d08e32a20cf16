"""Replay raw requests in order: each is judged by what earlier ones left.

``seq`` decides what a request can see.  A registration is held against the ID
and phone numbers in use at that time, a new record copies its person as of
then, a lab or oncology record needs a visit that was live then, and patches
and deletions find only rows that exist and are live by then.  The requests of a
kind are judged together, from the times at which rows begin and end, so the
number of Spark jobs does not grow with the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.functions.expressions import live
from screenwise.operators import fact_changes, ingest, person_requests, questions
from screenwise.operators.timeline import held_when_asked
from screenwise.plans.changes import commit_changes
from screenwise.plans.store import StoreWriter
from screenwise.sources import submissions as sb
from screenwise.sources.scratch import stored
from screenwise.sources.tables import FACT_TABLES, Tables, load_tables

OUTCOME_COLUMNS = ("seq", "kind", "outcome", "reason", "new_id")


def _tagged(outcomes: DataFrame, kind: str) -> DataFrame:
    return outcomes.select("seq", F.lit(kind).alias("kind"), "outcome", "reason", "new_id")


def _judged(requests: DataFrame) -> DataFrame:
    """Outcomes of requests that carry their ``kind`` and ``reason``."""
    return requests.select(
        "seq", "kind", F.when(F.col("reason").isNull(), ingest.ACCEPTED).otherwise(ingest.REJECTED).alias("outcome"),
        "reason", F.lit(None).cast("bigint").alias("new_id"))


def _all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _created(outcomes: DataFrame) -> DataFrame:
    """New rows and the request from which on they exist."""
    return outcomes.where(F.col("outcome") == ingest.ACCEPTED).select(
        F.col("new_id").alias("id"), F.col("seq").alias("_valid_from"))


@dataclass
class PersonRequests:
    """What the log does to persons, as far as other requests depend on it."""

    registered: DataFrame   # outcomes of registrations
    updates: DataFrame      # judged full updates
    deletions: DataFrame    # judged deletions
    persons: DataFrame      # persons that requests may address, before updates and deletions
    lifetimes: DataFrame    # id, _valid_from, _deleted_from where the log sets one of them
    snapshots: DataFrame    # what new records copy from persons updated before them


def judge_persons(writer: StoreWriter, subs: DataFrame, reach_new: bool) -> PersonRequests:
    """Store accepted registrations and judge updates and deletions.

    With ``reach_new`` requests may also address persons registered earlier in
    the same log.  Numbers that an update of such a person frees stay taken for
    later registrations of that log.
    """
    def judge(persons):
        deletions = person_requests.judged_deletions(persons, subs).checkpoint(eager=True)
        return person_requests.judged_updates(persons, subs, deletions).checkpoint(eager=True), deletions

    persons = writer.db.persons
    updates, deletions = judge(persons)
    registered = writer.commit(person_requests.register_persons(writer.db, subs, updates))
    born = _created(registered)
    if reach_new:
        persons = writer.db.persons.join(born, "id", "left")
        updates, deletions = judge(persons)
    gone = deletions.where(F.col("reason").isNull()).groupBy(F.col("target_id").alias("id")).agg(
        F.min("seq").alias("_deleted_from"))
    return PersonRequests(registered, updates, deletions, persons, born.join(gone, "id", "full"),
                          person_requests.snapshots(updates, subs))


def change_persons(writer: StoreWriter, log: PersonRequests) -> None:
    """Write the persons after the log's updates and deletions, and what was rejected."""
    writer.replace("persons", person_requests.changed_persons(writer.db, log.updates, log.deletions))
    for requests in (log.updates, log.deletions):
        writer.append("rejected_submissions", ingest.rejects_of(requests))


def _with_live_visit(visits: DataFrame, created: DataFrame, changes: DataFrame, subs: DataFrame) -> DataFrame:
    """``seq`` of the lab and oncology submissions whose person has a live visit at that time."""
    ends = changes.where("ends").groupBy(F.col("target_id").alias("id")).agg(F.min("seq").alias("_end"))
    visits = visits.where(live()).select("id", F.col("client_id").alias("key")).join(created, "id", "left")
    begun = visits.select("key", F.col("_valid_from").alias("seq"), F.lit(1).cast("bigint").alias("added"))
    ended = visits.join(ends, "id").select("key", F.col("_end").alias("seq"), F.lit(-1).cast("bigint").alias("added"))
    asked = sb.parsed(subs, ("lab", "oncology")).select(sb.whole_number(sb.field("ClientId")).alias("key"), "seq")
    return held_when_asked(begun.unionByName(ended), asked)


def replay(spark: SparkSession, db: Tables, subs: DataFrame | None = None,
           job: str = "process_submission_log") -> tuple[DataFrame, Tables]:
    """Apply a submission log to the store; (outcome per submission, resulting store)."""
    subs = stored(sb.with_bodies(db.submissions if subs is None else subs), "submissions")
    writer = StoreWriter(spark, db, job)
    log = judge_persons(writer, subs, reach_new=True)
    seen = {"person_lifetimes": log.lifetimes, "snapshots": log.snapshots}

    outcomes = {"visits": writer.commit(ingest.ingest_facts(writer.db, "visit", subs, **seen))}
    created = _created(outcomes["visits"])
    changes = fact_changes.judged_changes(writer.db, "visits", subs, created)
    passed = _with_live_visit(writer.db.visits, created, changes, subs).checkpoint(eager=True)
    for kind, table in (("lab", "lab_findings"), ("oncology", "oncology_findings")):
        outcomes[table] = writer.commit(ingest.ingest_facts(writer.db, kind, subs, passed=passed, **seen))
    parts = [_tagged(log.registered, "client"), _judged(log.updates), _judged(log.deletions)]
    for kind, table in zip(("visit", "lab", "oncology"), FACT_TABLES):
        requests, _ = commit_changes(writer, table, subs, _created(outcomes[table]))
        parts += [_tagged(outcomes[table], kind), _judged(requests)]
    change_persons(writer, log)

    entries = writer.output("log_entries", questions.log_entries(writer.db, subs))
    writer.append("query_history", questions.query_history_rows(entries))
    writer.append("feedback", questions.feedback_rows(entries))
    parts.append(entries.select("seq", F.when(F.col("log") == "query", "question")
                                .otherwise("feedback").alias("kind"),
                                F.lit("accepted").alias("outcome"),
                                F.lit(None).cast("string").alias("reason"),
                                F.lit(None).cast("bigint").alias("new_id")))
    return writer.output("outcomes_all", _all(parts)), writer.finish()


def process_submission_log(spark: SparkSession, path: str) -> DataFrame:
    """Replay the store's whole submission log; the outcome of every submission."""
    out, _ = replay(spark, load_tables(spark, path))
    return out


def replay_persons(spark: SparkSession, db: Tables) -> tuple[DataFrame, Tables]:
    """Apply registrations, updates, deletions and visits in request order; (outcomes, resulting store).

    One row per submission; accepted visits come with the gender and category
    that their person had at that time.  Requests address only persons who were
    stored before the log.
    """
    subs = stored(sb.with_bodies(db.submissions.where(
        F.col("kind").isin("client", "client_update", "client_delete", "visit"))), "submissions")
    writer = StoreWriter(spark, db, "replay_person_requests")
    log = judge_persons(writer, subs, reach_new=False)
    visits = ingest.ingest_facts(writer.db.replace(persons=log.persons), "visit", subs,
                                 person_lifetimes=log.lifetimes, snapshots=log.snapshots)
    copied = visits.extra["accepted"].select("seq", "gender_id", "category_id")
    parts = [_tagged(writer.commit(visits), "visit"), _tagged(log.registered, "client"),
             _judged(log.updates), _judged(log.deletions)]
    change_persons(writer, log)
    return writer.output("outcomes_all", _all(parts).drop("new_id").join(copied, "seq", "left")), writer.finish()


def replay_person_requests(spark: SparkSession, path: str) -> DataFrame:
    """Replay what the store's log asks of persons; the outcome of every such submission."""
    out, _ = replay_persons(spark, load_tables(spark, path))
    return out
