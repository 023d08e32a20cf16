"""Running count of valid visit submissions per day of receipt.

Each micro-batch writes the counts of its own rows, at most one per day, and the
running count is their sum.  A row that arrives days late still counts for its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.session import new_run_dir
from screenwise.sources import submissions as sb
from screenwise.streaming.batches import read_batches, write_batch
from screenwise.streaming.sources import read_table_stream

COUNTS_SCHEMA = "day date, visits bigint"


def valid_visits(subs: DataFrame) -> DataFrame:
    """Visit submissions whose body is a JSON object with a whole-number ClientId."""
    s = sb.parsed(subs, "visit")
    return s.where(F.col("m").isNotNull() & sb.whole_number(sb.field("ClientId")).isNotNull())


def daily_counts(subs: DataFrame) -> DataFrame:
    return valid_visits(subs).groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"))


def start(spark: SparkSession, source: str, out: str, checkpoint: str,
          trigger: dict | None = None, max_files: int | None = None):
    """Start the stream; returns the running query."""
    def count(batch: DataFrame, batch_id: int) -> None:
        write_batch(daily_counts(batch), out, "counts", batch_id)

    query = (read_table_stream(spark, source, max_files).writeStream.foreachBatch(count)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"processingTime": "5 minutes"})))
    return query.start()


def result(spark: SparkSession, out: str) -> DataFrame:
    """The counts as of the last batch."""
    return read_batches(spark, out, "counts", COUNTS_SCHEMA).groupBy("day").agg(
        F.sum("visits").alias("visits"))


def run_available(spark: SparkSession, source: str, out: str | None = None,
                  checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Process everything available now, then return the counts."""
    run = new_run_dir(spark, "stream_daily_visit_counts")
    out = out or f"{run}/out"
    checkpoint = checkpoint or f"{run}/checkpoint"
    start(spark, source, out, checkpoint, {"availableNow": True}, max_files).awaitTermination()
    return result(spark, out)


def stream_daily_visit_counts(spark: SparkSession, path: str) -> DataFrame:
    """Daily counts of valid visit submissions from the store's submission stream."""
    return run_available(spark, f"{path.rstrip('/')}/submissions.parquet")


STREAM_DAILY_VISIT_COUNTS_SQL = """
SELECT CAST(received_at AS DATE) AS day, count(*) AS visits FROM submissions
WHERE kind = 'visit' AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND regexp_full_match(json_extract_string(body, '$.ClientId'), '-?[0-9]+')
GROUP BY 1
"""
