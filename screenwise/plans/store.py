"""Writing table versions: appends as new parts, rewrites as new versions.

Parquet has no in-place update, so a job computes the next version of a table
with joins and writes it to a fresh folder; appends are written as extra parts
read together with the table's existing folders.  A run never overwrites a
folder it reads from and never reuses a folder: each run writes below its own
new folder in the shared checkpoint area, and ``_tables.json`` there records
which folders make up each table afterwards.  Spark's output committer makes
every write safe against lost tasks and executors; a failed run leaves only
its own unreferenced folder behind.

With ``month_layout`` the fact tables are written in one folder per month of
``posted_on``; date-bounded reports then read only the months they need, and
changes to a few rows rewrite only the months that hold them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.functions.filters import MONTH_COLUMN, with_month
from screenwise.operators.ingest import IngestResult, conform_to
from screenwise.session import new_run_dir
from screenwise.sources.tables import ALL_TABLES, FACT_TABLES, Tables, month_folders, path_exists

MANIFEST = "_tables.json"
#: Spark's name for the folder of rows whose partition column is null.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def open_run(spark: SparkSession, run_dir: str) -> Tables:
    """Open the tables as a finished run left them."""
    mapping = json.loads(read_text(spark, f"{run_dir}/{MANIFEST}"))
    return Tables(spark, None, paths=mapping)


class StoreWriter:
    """Collects the writes of one run against a store view ``db``."""

    def __init__(self, spark: SparkSession, db: Tables, job: str, run_dir: str | None = None,
                 month_layout: bool = False):
        self.spark = spark
        self.db = db
        self.run = run_dir or new_run_dir(spark, job)
        self.month_layout = month_layout
        self._step = 0

    def _write(self, df: DataFrame, path: str, by_month: bool) -> None:
        """Write one folder, in month sub-folders when ``by_month``."""
        if by_month:
            # A month goes to few files; Spark splits months that are too large for one.
            df = with_month(df).hint("rebalance", F.col(MONTH_COLUMN))
            df.write.mode("errorifexists").partitionBy(MONTH_COLUMN).parquet(path)
            if not month_folders(self.spark, path):
                # Without rows there is no month to read the columns from.
                df.limit(0).write.mode("append").parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)

    def _next(self, name: str) -> str:
        self._step += 1
        return f"{self.run}/{self._step:03d}-{name}.parquet"

    def append(self, table: str, rows: DataFrame) -> str:
        """Append rows as a new part of ``table``, in the table's columns and layout."""
        path = self._next(table)
        if self.db.has(table):
            existing = self.db.table(table)
            by_month = MONTH_COLUMN in existing.columns
            if by_month:
                rows = with_month(rows)
            self._write(conform_to(rows, existing), path, by_month)
            self.db = self.db.with_part(table, path)
        else:
            self._write(rows, path, self.month_layout and table in FACT_TABLES)
            self.db = self.db.with_paths(**{table: path})
        return path

    def replace(self, table: str, version: DataFrame) -> str:
        """Write the whole next version of ``table``."""
        path = self._next(table)
        by_month = table in FACT_TABLES and (self.month_layout or MONTH_COLUMN in version.columns)
        self._write(version, path, by_month)
        self.db = self.db.with_paths(**{table: path})
        return path

    def replace_months(self, table: str, rows: DataFrame, months: list) -> None:
        """Write ``rows`` as all that ``months`` of a table hold; other months keep their files.

        ``months`` are first days, or None for rows without a time.
        """
        old = {f"{MONTH_COLUMN}={m or NO_MONTH}" for m in months}
        kept = [f for p in self.db.paths_of(table) for f in month_folders(self.spark, p)
                if f.rpartition("/")[2] not in old]
        path = self._next(table)
        self._write(rows, path, True)
        self.db = self.db.with_paths(**{table: kept + month_folders(self.spark, path)})

    def output(self, name: str, df: DataFrame) -> DataFrame:
        """Write a job result and return it as read back from storage."""
        path = self._next(name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, result: IngestResult) -> DataFrame:
        """Write every frame of an ingest result; return the outcomes as stored.

        A new version of a table is written only when some submission was
        accepted; otherwise the table keeps its current folders.
        """
        if result.rows is not None:
            self.append(result.table, result.rows)
        changed = "accepted" not in result.extra or not result.extra["accepted"].isEmpty()
        if result.version is not None and changed:
            self.replace(result.table, result.version)
        if result.rejects is not None:
            self.append("rejected_submissions", result.rejects)
        if result.audit is not None:
            audit = result.audit
            if self.db.has("audit_logs"):
                audit = conform_to(audit, self.db.audit_logs)
            self.append("audit_logs", audit)
        return self.output("outcomes", result.outcomes)

    def finish(self) -> Tables:
        """Record the folders of every table and return the resulting store view."""
        names = list(ALL_TABLES) + ["rejected_submissions", "query_history", "feedback"]
        mapping = {}
        for n in names:
            try:
                paths = self.db.paths_of(n)
            except KeyError:
                continue
            if n in self.db._paths or path_exists(self.spark, paths[0]):
                mapping[n] = paths
        write_text(self.spark, f"{self.run}/{MANIFEST}", json.dumps(mapping, indent=1))
        return self.db
