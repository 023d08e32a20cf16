"""Moving tables between stores: type conforming, live copies, recovery and role tables.

Every step matches columns by name, casts with ``try_cast`` and turns
failures into row-level rejects, so one bad row never loses its batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, StringType, StructType, TimestampNTZType,
                               TimestampType)

from screenwise.operators.ids import assign_ids
from screenwise.sources.tables import Tables

# Tables a live copy filters on the soft-delete flag, and those it copies whole.
LIVE_COPY_TABLES = ("persons", "visits", "lab_findings", "oncology_findings", "stations",
                    "categories", "genders", "result_labels")
WHOLE_COPY_TABLES = ("staff", "staff_roles")
# Recovery order: parents before the tables that reference them.
RECOVERY_ORDER = ("staff", "staff_roles", "genders", "categories", "stations", "result_labels",
                  "persons", "visits", "lab_findings", "oncology_findings")
# Tables recovery appends missing rows to; the others it replaces.
RECOVERY_APPEND = ("persons", "visits", "lab_findings", "oncology_findings")

_ZERO_DATES = ("0000-00-00", "0000-00-00 00:00:00")
_OFFSET = r"([+-][0-9]{2}:?[0-9]{2}|Z)$"


def _ts_from_text(c: Column) -> Column:
    """Wall time in UTC: text with an offset is converted, text without one is kept."""
    instant = F.try_to_timestamp(c)
    micros = F.unix_micros(instant)
    converted = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (micros / F.lit(1000000)).cast("decimal(18,6)"))
    return F.when(c.rlike(_OFFSET), converted).otherwise(c.try_cast("timestamp_ntz"))


def cast_text_column(c: Column, data_type) -> Column:
    """Cast a text column to ``data_type``; null when it does not cast."""
    if isinstance(data_type, StringType):
        return c
    if isinstance(data_type, BooleanType):
        low = F.lower(F.trim(c))
        return F.when(low.isin("1", "true"), F.lit(True)).when(low.isin("0", "false"),
                                                               F.lit(False))
    if isinstance(data_type, DateType):
        return F.when(c.isin(*_ZERO_DATES), F.lit(None).cast("date")).otherwise(
            F.to_date(F.try_to_timestamp(c)))
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return F.when(c.isin(*_ZERO_DATES), F.lit(None).cast("timestamp_ntz")).otherwise(
            _ts_from_text(c))
    return c.try_cast(data_type)


def conform(text: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Cast a text-typed table to ``schema`` by column name.

    Returns (typed rows, rejects).  A row is rejected when any non-null value
    fails to cast (zero dates count as null); the reject names the first
    failing column.  Columns missing from the input come out null.
    """
    typed, failures = [], []
    for f in schema.fields:
        if f.name in text.columns:
            src = F.col(f.name).cast("string")
            value = cast_text_column(src, f.dataType)
            failed = src.isNotNull() & ~src.isin(*_ZERO_DATES) & value.isNull()
        else:
            value, failed = F.lit(None), F.lit(False)
        typed.append(value.cast(f.dataType).alias(f.name))
        failures.append(F.when(failed, F.lit(f.name)))
    first_failure = F.coalesce(*failures) if failures else F.lit(None).cast("string")
    marked = text.select(*typed, first_failure.alias("_failed_column"),
                         F.to_json(F.struct(*[F.col(c) for c in text.columns])).alias("_row"))
    marked = marked.checkpoint(eager=True)
    good = marked.where(F.col("_failed_column").isNull()).drop("_failed_column", "_row")
    bad = marked.where(F.col("_failed_column").isNotNull()).select(
        F.col("_failed_column").alias("failed_column"), F.col("_row").alias("row"))
    return good, bad


def live_copy(db: Tables, table: str) -> DataFrame:
    """Rows a live copy takes: not deleted (null is not copied), or all for staff tables."""
    df = db.table(table)
    if table in WHOLE_COPY_TABLES or "deleted" not in df.columns:
        return df
    return df.where(F.col("deleted") == F.lit(False))


def missing_rows(src: DataFrame, dst: DataFrame, key: str = "id") -> DataFrame:
    """Source rows whose key the destination lacks (null keys are always missing)."""
    return src.join(dst.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def source_roles(staff_roles: DataFrame) -> DataFrame:
    """One role per id: the smallest name (binary order) and its normalized name."""
    best = staff_roles.groupBy("role_id").agg(
        F.min(F.struct("role_name", "normalized_name")).alias("r"))
    return best.select(F.col("role_id").alias("id"), F.col("r.role_name").alias("name"),
                       F.col("r.normalized_name").alias("normalized_name"))


def upsert_roles(source: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert roles by id: (next target, one-row counts of inserted and updated)."""
    t = target.withColumn("_in_target", F.lit(True))
    s = source.select(F.col("id"), F.col("name").alias("_s_name"),
                      F.col("normalized_name").alias("_s_norm")).withColumn("_in_source",
                                                                           F.lit(True))
    joined = t.join(s, "id", "full_outer")
    next_target = joined.select(
        "id", F.when(F.col("_in_source"), F.col("_s_name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("_in_source"), F.col("_s_norm")).otherwise(F.col("normalized_name"))
        .alias("normalized_name"))
    counts = joined.agg(
        F.count_if(F.col("_in_source") & F.col("_in_target").isNull()).alias("inserted"),
        F.count_if(F.col("_in_source") & F.col("_in_target")).alias("updated")).select(
        F.lit("roles").alias("table_name"), "inserted", "updated")
    return next_target, counts


def insert_missing_links(source: DataFrame, target: DataFrame,
                         keys=("user_id", "role_id")) -> tuple[DataFrame, DataFrame]:
    """Add source key pairs absent from the target: (next target, inserted and skipped)."""
    pairs = source.select(*keys).dropDuplicates(list(keys))
    present = target.select(*keys).dropDuplicates(list(keys)).withColumn("_present", F.lit(True))
    marked = pairs.join(present, list(keys), "left")
    new = marked.where(F.col("_present").isNull()).select(*keys)
    counts = marked.agg(F.count_if(F.col("_present").isNull()).alias("inserted"),
                        F.count_if(F.col("_present")).alias("skipped")).select(
        F.lit("staff_roles").alias("table_name"), "inserted", "skipped")
    return target.select(*keys).unionByName(new), counts


def key_ranges(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Tag rows with the id range they fall in (null keys form range -1).

    Ranges split [min, max] of the key evenly; the bounds are scalar
    subqueries, so no value reaches the driver.
    """
    lo = df.agg(F.min(key)).scalar()
    hi = df.agg(F.max(key)).scalar()
    width = (hi - lo + F.lit(1)).cast("decimal(38,0)")
    bucket = F.floor((F.col(key) - lo).cast("decimal(38,0)") * F.lit(ranges) / width)
    return df.withColumn("_range", F.coalesce(bucket.cast("int"), F.lit(-1)))


# The roles every store starts with, by name.
ROLE_NAMES = ("Administrator", "Support", "FieldAgent", "LabAssistant", "OncologyTechnician",
              "Epidemiologist", "Guest")


def seed_roles(spark, target: DataFrame) -> DataFrame:
    """Add the standard roles missing from ``target`` (matched by name), ids after its highest.

    The normalized name is the upper-cased name.
    """
    names = spark.createDataFrame([(i, n) for i, n in enumerate(ROLE_NAMES)],
                                  "seq long, name string")
    missing = names.join(target.select("name"), "name", "left_anti")
    new = assign_ids(missing, "seq", target.agg(F.max("id")).scalar(), "id")
    return target.unionByName(new.select("id", "name", F.upper("name").alias("normalized_name")))
