"""Maintenance jobs that write new table versions: purges and station corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.operators import quality
from screenwise.plans.store import StoreWriter
from screenwise.sources.tables import load_tables


def purge_deleted_persons(spark: SparkSession, path: str) -> DataFrame:
    """Hard-delete soft-deleted persons and their facts; removed and remaining per table."""
    db = load_tables(spark, path)
    writer = StoreWriter(spark, db, "purge_deleted_persons")
    versions, report = quality.purge_deleted_persons(db)
    out = writer.output("purge_report", report)
    for table, version in versions.items():
        writer.replace(table, version)
    writer.finish()
    return out


def correct_visit_stations(spark: SparkSession, path: str, new_station: int = 5,
                           **window) -> DataFrame:
    """Reassign the station of the visits one user entered in a time window."""
    db = load_tables(spark, path)
    writer = StoreWriter(spark, db, "correct_visit_stations")
    version, matched = quality.correct_visit_stations(db, new_station, **window)
    out = writer.output("matched", matched)
    writer.replace("visits", version)
    writer.finish()
    return out


def correct_person_stations(spark: SparkSession, path: str, new_station: int = 5,
                            **window) -> DataFrame:
    """Reassign the station of the persons owning visits one user entered in a window."""
    db = load_tables(spark, path)
    writer = StoreWriter(spark, db, "correct_person_stations")
    version, matched = quality.correct_person_stations(db, new_station, **window)
    out = writer.output("matched", matched)
    writer.replace("persons", version)
    writer.finish()
    return out


def enforce_table_keys(spark: SparkSession, path: str) -> DataFrame:
    """Write persons and facts so that ids are unique and references hold; row counts per outcome.

    Persons come first: the facts of a person set aside are set aside, too.
    Rows set aside are written to ``<table>_set_aside`` with their reason.
    """
    db = load_tables(spark, path)
    writer = StoreWriter(spark, db, "enforce_table_keys")
    outcomes = None
    for table in ("persons", *quality.FACTS):
        persons = None if table == "persons" else writer.db.persons
        kept, aside = quality.enforce_keys(db.table(table), table, db, persons)
        writer.replace(table, kept)
        part = writer.db.table(table).select(F.lit(table).alias("table_name"), F.lit("kept").alias("outcome"))
        part = part.unionByName(writer.output(f"{table}_set_aside", aside).select(
            F.lit(table).alias("table_name"), F.col("reason").alias("outcome")))
        outcomes = part if outcomes is None else outcomes.unionByName(part)
    writer.finish()
    every = spark.createDataFrame(
        [(t, o) for t in ("persons", *quality.FACTS) for o in ("kept", "orphan", "repeated")],
        "table_name string, outcome string")
    counts = outcomes.groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("rows"))
    return every.join(counts, ["table_name", "outcome"], "left").fillna(0, ["rows"])
