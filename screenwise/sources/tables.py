"""Reading the screening tables (one Parquet dataset per table)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.functions.filters import MONTH_COLUMN

# Tables of the screening store.  Facts and persons grow with the programme;
# the dimensions and lookups stay small.
PERSON_TABLES = ("persons",)
FACT_TABLES = ("visits", "lab_findings", "oncology_findings")
DIMENSION_TABLES = ("stations", "categories", "genders")
LOOKUP_TABLES = ("result_labels",)
STAFF_TABLES = ("staff", "staff_roles")
LOG_TABLES = ("audit_logs", "submissions")
ALL_TABLES = (PERSON_TABLES + FACT_TABLES + DIMENSION_TABLES + LOOKUP_TABLES
              + STAFF_TABLES + LOG_TABLES)


def table_path(base: str, name: str) -> str:
    """Location of one table below a store folder."""
    base = base.rstrip("/")
    return f"{base}/{name}.parquet"


class Tables:
    """Lazy access to the tables of one store.

    ``db.visits`` reads ``<base>/visits.parquet`` on first use.  Individual
    tables can be swapped for new versions with :meth:`replace`, which is how
    write jobs hand their results to the next step without touching the
    folders they read from.
    """

    def __init__(self, spark: SparkSession, base: str | None,
                 frames: dict[str, DataFrame] | None = None,
                 paths: dict[str, str] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._paths: dict[str, str] = dict(paths or {})

    def paths_of(self, name: str) -> list[str]:
        """Folders holding the table: its main version plus any appended parts."""
        if name in self._paths:
            return list(self._paths[name])
        if self.base is None:
            raise KeyError(name)
        return [table_path(self.base, name)]

    def path_of(self, name: str) -> str:
        return self.paths_of(name)[0]

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            paths = self.paths_of(name)
            # Each dataset is read on its own: folders laid out in partition
            # sub-folders cannot be listed together.
            frames = [self._dataset(base, parts) for base, parts in _by_dataset(paths).items()]
            frame = frames[0]
            for other in frames[1:]:
                frame = frame.unionByName(other)
            self._frames[name] = frame
        return self._frames[name]

    def _dataset(self, base: str, parts: list[str]) -> DataFrame:
        """A folder, or some of its months; Spark cannot tell the type when no month has a date."""
        reader = self.spark.read if parts == [base] else self.spark.read.option("basePath", base)
        frame = reader.parquet(*parts)
        if dict(frame.dtypes).get(MONTH_COLUMN, "date") != "date":
            frame = frame.withColumn(MONTH_COLUMN, F.col(MONTH_COLUMN).cast("date"))
        return frame

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def has(self, name: str) -> bool:
        """Whether the table exists in this store."""
        if name in self._frames:
            return True
        try:
            self.path_of(name)
        except KeyError:
            return False
        return path_exists(self.spark, self.path_of(name))

    def replace(self, **frames: DataFrame) -> "Tables":
        """A view of the same store with some tables replaced."""
        out = Tables(self.spark, self.base, self._frames, self._paths)
        out._frames.update(frames)
        return out

    def with_paths(self, **paths) -> "Tables":
        """A view of the same store reading some tables from other folders (str or list)."""
        out = Tables(self.spark, self.base,
                     {k: v for k, v in self._frames.items() if k not in paths}, self._paths)
        out._paths.update({k: [v] if isinstance(v, str) else list(v) for k, v in paths.items()})
        return out

    def with_part(self, name: str, path: str) -> "Tables":
        """A view in which ``name`` also reads the rows appended at ``path``."""
        try:
            paths = self.paths_of(name)
        except KeyError:
            # A table given as a frame: read the part next to it.
            frame = self.table(name)
            part = self.spark.read.schema(frame.schema).parquet(path)
            return self.replace(**{name: frame.unionByName(part)})
        return self.with_paths(**{name: paths + [path]})

    def manifest(self, names=ALL_TABLES) -> dict[str, list[str]]:
        """Table name -> folders, for the tables this view knows."""
        return {n: self.paths_of(n) for n in names if n in self._paths or self.has(n)}

    def names(self, candidates: Iterable[str] = ALL_TABLES) -> list[str]:
        return [n for n in candidates if self.has(n)]


def _by_dataset(paths: list[str]) -> dict[str, list[str]]:
    """Folders to read together: months of one dataset under its folder, others on their own."""
    out: dict[str, list[str]] = {}
    for path in paths:
        parent, _, name = path.rpartition("/")
        out.setdefault(parent if name.startswith(f"{MONTH_COLUMN}=") else path, []).append(path)
    return out


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    fs, jpath = _file_system(spark, path)
    return fs.exists(jpath)


def month_folders(spark: SparkSession, path: str) -> list[str]:
    """The month folders of a dataset laid out by month (or the one that ``path`` is)."""
    if path.rpartition("/")[2].startswith(f"{MONTH_COLUMN}="):
        return [path]
    fs, jpath = _file_system(spark, path)
    names = sorted(s.getPath().getName() for s in fs.listStatus(jpath))
    return [f"{path}/{n}" for n in names if n.startswith(f"{MONTH_COLUMN}=")]


def load_tables(spark: SparkSession, base: str) -> Tables:
    """Open the store at ``base`` (a folder of ``<table>.parquet`` datasets)."""
    return Tables(spark, base)
