"""Registrations, updates and deletions of persons in request order.

An update cannot bring a deleted person back, so whether an update finds its
person depends on the deletions alone.  The accepted updates then tell which ID
and phone numbers were in use at any time, and by that registrations are judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.functions.expressions import live
from screenwise.operators import ingest
from screenwise.operators.ids import running_within
from screenwise.operators.timeline import held_when_asked
from screenwise.sources import submissions as sb
from screenwise.sources.tables import Tables

#: What a person's update changes for later requests: body key -> column.
TRACKED = {"IDNumber": "id_number", "PhoneNumber": "phone_number",
           "GenderId": "gender_id", "CategoryId": "category_id"}


def _known(persons: DataFrame, subs: DataFrame, found) -> DataFrame:
    """``subs`` with ``_found``: whether the target is a person that satisfies ``found``, since ``_valid_from``."""
    since = F.col("_valid_from") if "_valid_from" in persons.columns else F.lit(None).cast("bigint")
    ids = persons.where(found).select(F.col("id").alias("target_id"), since.alias("_since"), F.lit(True).alias("_is"))
    return subs.join(ids, "target_id", "left").withColumn(
        "_found", F.col("_is").isNotNull() & F.coalesce(F.col("_since") < F.col("seq"), F.lit(True))).drop("_since", "_is")


def judged_deletions(persons: DataFrame, subs: DataFrame) -> DataFrame:
    """Deletions with ``reason``: 'not_found' without such a person, deleted ones included."""
    asked = _known(persons, subs.where(F.col("kind") == "client_delete"), F.lit(True))
    return asked.withColumn("reason", F.when(~F.col("_found"), F.lit("not_found"))).drop("_found")


def judged_updates(persons: DataFrame, subs: DataFrame, deletions: DataFrame) -> DataFrame:
    """Full updates with their body ``m`` and ``reason``: 'bad_json', or 'not_found' if no live person is left."""
    gone = deletions.where(F.col("reason").isNull()).groupBy("target_id").agg(F.min("seq").alias("_gone"))
    asked = _known(persons, sb.parsed(subs, "client_update"), live()).join(gone, "target_id", "left")
    alive = F.col("_found") & F.coalesce(F.col("_gone") > F.col("seq"), F.lit(True))
    return asked.withColumn("reason", ingest.first_reason([
        (F.col("m").isNull(), "bad_json"), (~alive, "not_found")])).drop("_found", "_gone")


def _versions(updates: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Accepted updates numbered per person from 1, as ``person_id``, ``seq``, ``version``, ``then``.

    ``others`` (person_id, seq) get the number of the update before them, and no ``then``.
    """
    then = F.struct(*[(sb.whole_number(sb.field(k)) if k.endswith("Id") else sb.field(k)).alias(c)
                      for k, c in TRACKED.items()])
    rows = updates.where(F.col("reason").isNull()).select(F.col("target_id").alias("person_id"), "seq", then.alias("then"))
    if others is not None:
        rows = rows.unionByName(others.where(F.col("person_id").isNotNull()), allowMissingColumns=True)
    return running_within(rows, "person_id", [F.col("seq")],
                          {"version": F.when(F.col("then").isNotNull(), 1).otherwise(0).cast("bigint")})


def _keys(id_number, phone_number):
    """ID and phone number as keys that cannot be mistaken for each other."""
    return F.explode(F.array_compact(F.array(F.concat(F.lit("id "), id_number), F.concat(F.lit("phone "), phone_number))))


def register_persons(db: Tables, subs: DataFrame, updates: DataFrame) -> ingest.IngestResult:
    """Register new persons, judged by the numbers in use when they were submitted.

    ``updates`` are judged updates.  Each frees the numbers that its person had
    and takes its own; deleted persons keep theirs.
    """
    s = sb.parsed(subs, "client").withColumn("idn", sb.field("IDNumber")).withColumn("phone", sb.field("PhoneNumber"))
    versions = _versions(updates)
    stored = db.persons.select(F.col("id").alias("person_id"), F.lit(0).cast("bigint").alias("version"),
                               F.lit(None).cast("bigint").alias("seq"), "id_number", "phone_number")
    taken = versions.select("person_id", "version", "seq", "then.id_number", "then.phone_number").unionByName(stored)
    next_update = versions.select("person_id", (F.col("version") - 1).alias("version"), F.col("seq").alias("_until"))
    freed = taken.join(next_update, ["person_id", "version"]).withColumn("seq", F.col("_until"))
    changes = None
    for rows, added in ((taken, 1), (freed, -1)):
        part = rows.select("seq", F.lit(added).cast("bigint").alias("added"), _keys(F.col("id_number"), F.col("phone_number")).alias("key"))
        changes = part if changes is None else changes.unionByName(part)
    used = held_when_asked(changes, s.select("seq", _keys(F.col("idn"), F.col("phone")).alias("key")))
    s = s.join(used.withColumn("_used", F.lit(True)), "seq", "left")
    return ingest.registered(db, s, F.col("_used"))


def snapshots(updates: DataFrame, subs: DataFrame) -> DataFrame:
    """``seq``, ``gender_id`` and ``category_id`` for new records whose person was updated before them."""
    records = sb.parsed(subs, ("visit", "lab", "oncology")).select(sb.whole_number(sb.field("ClientId")).alias("person_id"), "seq")
    numbered = _versions(updates, records)
    then = numbered.where(F.col("then").isNotNull()).select("person_id", "version", "then.gender_id", "then.category_id")
    return numbered.where(F.col("then").isNull() & (F.col("version") > 0)).select(
        "person_id", "version", "seq").join(then, ["person_id", "version"]).select("seq", "gender_id", "category_id")


def changed_persons(db: Tables, updates: DataFrame, deletions: DataFrame) -> DataFrame:
    """The persons after the accepted updates and deletions."""
    accepted = F.col("reason").isNull()
    updated = ingest.replace_persons(db, updates.where(accepted).drop("reason")).version
    return ingest.soft_delete_persons(db.replace(persons=updated), deletions.where(accepted)).version
