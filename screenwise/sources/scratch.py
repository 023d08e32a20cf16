"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from screenwise.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read back.

    Later steps then start from files that survive a lost executor, and the
    planner knows the table's true size when it chooses a join.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'scratch')}/{name}.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
