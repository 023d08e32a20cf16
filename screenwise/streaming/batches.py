"""What a stream writes per micro-batch: plain Parquet partitions named by batch id.

A batch that runs again after a failure overwrites its own partitions, so no
record of finished batches is needed.  What holds now follows from all
partitions by an ordinary query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from screenwise.sources.tables import path_exists


def write_batch(df: DataFrame, out: str, name: str, batch_id: int) -> DataFrame:
    """Write a batch's part of the output ``name`` and return it as read back."""
    path = f"{out}/{name}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_batches(spark: SparkSession, out: str, name: str, schema: StructType | str,
                 before: int | None = None) -> DataFrame:
    """Rows of all batches, or of those before one, with their ``batch``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = StructType([*schema.fields, StructField("batch", LongType())])
    path = f"{out}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if before is None else rows.where(F.col("batch") < before)
