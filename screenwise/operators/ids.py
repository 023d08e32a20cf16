"""Repeatable new ids: positions in a global order without a single-partition window.

Rows are range-partitioned on the order column and sorted within each
partition.  Each row's index within its partition comes from
``monotonically_increasing_id`` (whose low bits count rows in partition
order), and each partition's offset from a tiny table of per-partition
counts.  Position = offset + index + 1, whatever the partition boundaries,
so reruns over the same input give the same ids.  The tagged rows are
checkpointed so that both uses read the same materialised partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def positions(df: DataFrame, order_cols, name: str = "position") -> DataFrame:
    """Add a 1-based position in ascending order of ``order_cols`` (which must be unique)."""
    if isinstance(order_cols, str):
        order_cols = [order_cols]
    tagged = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    # One row per partition of ``tagged``: bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_pid")
    return (out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_pid", "_mid", "_local", "_offset"))


def assign_ids(df: DataFrame, order_cols, start_after, name: str = "new_id") -> DataFrame:
    """New ids continuing after ``start_after`` (a Column, e.g. a scalar max) in order."""
    out = positions(df, order_cols, "_position")
    return out.withColumn(name, (F.coalesce(start_after, F.lit(0)) + F.col("_position"))
                          .cast("bigint")).drop("_position")


def max_id(df: DataFrame, col: str = "id"):
    """Scalar subquery of the highest id (null for an empty table)."""
    return df.agg(F.max(col)).scalar()


def running_within(df: DataFrame, key: str, order_cols, sums: dict[str, Column],
                   partitions: int | None = None) -> DataFrame:
    """Running sums over each ``key`` group in the given order, each row included.

    Unlike a window partitioned by ``key``, a key holding a large share of the
    rows is not sent to one task: rows are range-partitioned on (key, order),
    which splits a hot key over several partitions.  Sums first run within
    (partition, key), a group no larger than one partition.  Only the first key
    of a partition can continue from earlier ones, so what it starts from comes
    from a table with at most two rows per partition.  ``order_cols`` must order
    rows totally within a key for sums to repeat exactly across runs, and
    ``key`` must not be null.
    """
    for name, value in sums.items():
        df = df.withColumn(f"_add_{name}", value)
    tagged = _in_order(df, key, order_cols, partitions)
    totals = _runs(tagged, key, {n: F.sum(f"_add_{n}") for n in sums})
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", key, *[
        F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_from_{n}") for n in sums])
    so_far = Window.partitionBy("_pid", key).orderBy("_mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = tagged.select("*", *[F.sum(f"_add_{n}").over(so_far).alias(f"_run_{n}") for n in sums])
    out = out.join(F.broadcast(offsets), ["_pid", key], "left")
    kept = [c for c in df.columns if c not in {f"_add_{n}" for n in sums}]
    return out.select(*kept, *[
        (F.col(f"_run_{n}") + F.coalesce(f"_from_{n}", F.lit(0))).alias(n) for n in sums])


def previous_within(df: DataFrame, key: str, order_cols, column: str, name: str = "previous",
                    partitions: int | None = None) -> DataFrame:
    """Add the ``column`` of the row before, within ``key`` and the given order.

    Safe for hot keys like :func:`running_within`.  ``column`` must not be
    null; the first row of a key gets null.
    """
    tagged = _in_order(df, key, order_cols, partitions)
    last = _runs(tagged, key, {"_last": F.max_by(column, "_mid")})
    earlier = last.select("_pid", key, F.lag("_last").over(
        Window.partitionBy(key).orderBy("_pid")).alias("_earlier"))
    before = F.lag(column).over(Window.partitionBy("_pid", key).orderBy("_mid"))
    out = tagged.withColumn("_before", before).join(F.broadcast(earlier), ["_pid", key], "left")
    return out.select(*df.columns, F.coalesce("_before", "_earlier").alias(name))


def _in_order(df: DataFrame, key: str, order_cols, partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted by key and order, with partition (``_pid``) and place (``_mid``)."""
    sort_cols = [F.col(key).asc_nulls_first()] + list(order_cols)
    ranged = (df.repartitionByRange(partitions, *sort_cols) if partitions
              else df.repartitionByRange(*sort_cols))
    tagged = (ranged.sortWithinPartitions(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    return tagged.checkpoint(eager=True)


def _runs(tagged: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Aggregates of the first and the last key of each partition: at most two rows per partition."""
    totals = tagged.groupBy("_pid", key).agg(
        F.min("_mid").alias("_at"), *[v.alias(n) for n, v in values.items()])
    ends = totals.groupBy("_pid").agg(*[
        pick(F.struct(key, *values), "_at").alias(side)
        for side, pick in (("first", F.min_by), ("last", F.max_by))])
    return ends.select("_pid", F.explode(F.array_distinct(F.array("first", "last"))).alias("run")).select(
        "_pid", "run.*")


def ranks_within(df: DataFrame, key: str, order_cols, name: str = "rank",
                 partitions: int | None = None) -> DataFrame:
    """1-based rank of each row within its ``key`` group, safe for hot keys (``running_within``)."""
    return running_within(df, key, order_cols, {name: F.lit(1).cast("bigint")}, partitions)
