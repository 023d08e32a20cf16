"""Streaming reads of store tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table folder or a single file.

    The file source lists a folder; a single file is addressed with a
    one-name glob pattern on its parent folder.
    """
    if path.endswith("/"):
        return path
    parent, name = os.path.split(path)
    return f"{parent}/{{{name}}}"


def read_table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the rows of a Parquet table as its files arrive."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    is_dir = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = is_dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    source = path if fs.getFileStatus(is_dir).isDirectory() else stream_path(path)
    return reader.parquet(source)
