"""Export jobs: reports written as files, returned as read back from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenwise.functions.filters import Filters
from screenwise.operators import reports
from screenwise.session import new_run_dir
from screenwise.sources import exports
from screenwise.sources.tables import load_tables


def export_daily_summary_csv(spark: SparkSession, path: str, start=None, end=None,
                             out: str | None = None) -> DataFrame:
    """Write the daily summary as headed CSV; the rows read back from the file."""
    df = reports.daily_summary(load_tables(spark, path), start, end)
    out = out or f"{new_run_dir(spark, 'export_daily_summary_csv')}/daily_summary.csv"
    exports.export_csv(df, out)
    return exports.read_csv(spark, out, df.schema)


def export_report_json(spark: SparkSession, path: str, filters: Filters = Filters(),
                       out: str | None = None) -> DataFrame:
    """Write the summary metrics as JSON lines; the rows read back from the file."""
    df = reports.summary_metrics(load_tables(spark, path), filters)
    out = out or f"{new_run_dir(spark, 'export_report_json')}/summary_metrics.json"
    exports.export_json(df, out)
    return exports.read_json(spark, out, df.schema)
