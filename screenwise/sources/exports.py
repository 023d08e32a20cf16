"""Report exports: headed CSV and JSON lines, readable back to the same rows.

CSV values are quoted only where needed and quotes inside values are
doubled; empty strings and nulls stay distinct.  JSON lines keep null fields
instead of dropping them.  Both write one folder of part files, one per task,
so an export never funnels a large report through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Writing leaves a null unquoted and empty, and writes an empty string as "".
# Reading turns the unquoted empty field into null and keeps "" as an empty
# string; the reader's null marker is the text \N, so a value that is exactly
# \N would read back as null.  Values may span lines inside quotes.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\\N", "multiLine": "true"}
JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV into the new folder ``path``."""
    df.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines (nulls kept) into the new folder ``path``."""
    df.write.options(**JSON_OPTIONS).mode("errorifexists").json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)
