"""Risk levels of every person on every screening day, kept from the stream of visits.

A day of a person is summed up by its last three visits and by its smallest and
largest visit id, which tell whether the person came more than once.  Such
summaries can be merged in any order, so late visits need no special case: each
batch writes the summaries of its own visits, and the levels are read from all of
them.  A batch that is run again after a stop overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenwise.functions.expressions import NORMAL
from screenwise.operators.risk import level_and_score, majority_class, recency_order
from screenwise.operators.scopes import (
    CLIENT_ACTIVE, VISIT_TESTS, facts_in_scope, scoped_persons, with_labels)
from screenwise.session import new_run_dir
from screenwise.sources.tables import Tables, load_tables
from screenwise.streaming.batches import read_batches, write_batch
from screenwise.streaming.sources import read_table_stream

#: Visits that decide a level.
LAST = 3
#: Stands for the day of visits without a time, which follow all others.
NO_DAY = "9999-12-31"

SUMMARIES = ("client_id bigint, day date, posted_on timestamp_ntz, id bigint, "
             "bp boolean, bmi boolean, rbs boolean, first_id bigint, last_id bigint")


def _last_visits(visits: DataFrame, order: list[Column]) -> DataFrame:
    """The last visits of each person and day; Spark also applies the limit before the shuffle."""
    newest = Window.partitionBy("client_id", "day").orderBy(*order)
    return visits.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= LAST)


def day_summaries(db: Tables, visits: DataFrame) -> DataFrame:
    """``SUMMARIES`` of some visits: at most three rows per person and day.

    ``bp``, ``bmi`` and ``rbs`` say whether the vital was abnormal.
    """
    labelled = with_labels(db, facts_in_scope(db.replace(visits=visits), CLIENT_ACTIVE), VISIT_TESTS)
    day = F.coalesce(F.to_date("posted_on"), F.lit(NO_DAY).cast("date"))
    rows = labelled.select("client_id", day.alias("day"), "posted_on", "id", *[
        (~F.coalesce(F.trim(t) == NORMAL, F.lit(False))).alias(t) for t in VISIT_TESTS])
    ids = rows.groupBy("client_id", "day").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return _last_visits(rows, recency_order(VISIT_TESTS)).drop("_rank").join(ids, ["client_id", "day"])


def daily_levels(db: Tables, summaries: DataFrame) -> DataFrame:
    """``client_id``, ``day``, ``risk_level`` and ``risk_score`` from the summaries of all batches.

    Each day looks back on the visits up to its end.  Every day holds at least
    one visit, so its own and the two days before it have the last three.
    """
    order = recency_order(VISIT_TESTS)
    votes = F.struct("_rank", *VISIT_TESTS)
    days = _last_visits(summaries, order).groupBy("client_id", "day").agg(F.sort_array(F.collect_list(votes)).alias("last"))
    ids = summaries.groupBy("client_id", "day").agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
    days = days.join(ids, ["client_id", "day"])
    by_day = Window.partitionBy("client_id").orderBy("day")  # one row per person and day
    earlier = [F.coalesce(F.lag("last", k).over(by_day), F.expr("slice(last, 1, 0)")) for k in range(1, LAST)]
    days = days.select(
        "client_id", "day", F.slice(F.concat("last", *earlier), 1, LAST).alias("last"),
        (F.min("first_id").over(by_day) < F.max("last_id").over(by_day)).alias("returned"))
    classes = []
    for t in VISIT_TESTS:
        abnormal = F.size(F.array_compact(F.transform(F.col(f"last.{t}"), lambda a: F.when(a, 1))))
        classes.append(majority_class(abnormal, F.size("last")))
    level, score = level_and_score(classes, F.col("returned"))
    persons = scoped_persons(db, CLIENT_ACTIVE, need_station=False, need_gender=False).select("client_id")
    return days.join(persons, "client_id", "left_semi").select(
        "client_id", F.when(F.col("day") < F.lit(NO_DAY).cast("date"), F.col("day")).alias("day"),
        level.alias("risk_level"), score.alias("risk_score"))


def start(spark: SparkSession, path: str, source: str, out: str, checkpoint: str,
          trigger: dict | None = None, max_files: int | None = None):
    """Start the stream of visits at ``source``; the other tables are read from ``path``."""
    db = load_tables(spark, path)

    def summarise(batch: DataFrame, batch_id: int) -> None:
        write_batch(day_summaries(db, batch), out, "summaries", batch_id)

    query = (read_table_stream(spark, source, max_files).writeStream.foreachBatch(summarise)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"processingTime": "5 minutes"})))
    return query.start()


def levels(spark: SparkSession, path: str, out: str) -> DataFrame:
    """The levels that follow from all visits read so far."""
    return daily_levels(load_tables(spark, path), read_batches(spark, out, "summaries", SUMMARIES).drop("batch"))


def stream_daily_risk_levels(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Read the store's visits as a stream until none is left, and return the levels."""
    run = new_run_dir(spark, "stream_daily_risk_levels")
    source = f"{path.rstrip('/')}/visits.parquet"
    start(spark, path, source, f"{run}/out", f"{run}/checkpoint", {"availableNow": True},
          max_files).awaitTermination()
    return levels(spark, path, f"{run}/out")
