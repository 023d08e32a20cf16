"""Database tables through Spark's JDBC source and sink.

Reads split a numeric key into ranges that executors fetch in parallel;
Spark adds the rows with a null key to the first range.  Writes go in
batches of ``batch_rows`` inside each task.  Nothing here opens a server or
a connection pool of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_key_ranges(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` key ranges between ``lower`` and ``upper``."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def write_batches(df: DataFrame, url: str, table: str, mode: str = "append",
                  batch_rows: int = 1000, truncate: bool = False,
                  properties: dict | None = None) -> None:
    """Write ``df`` with JDBC batch inserts; ``overwrite`` with ``truncate`` keeps the table."""
    (df.write.mode(mode).option("batchsize", str(batch_rows))
     .option("truncate", "true" if truncate else "false")
     .jdbc(url, table, properties=properties or {}))
