"""Copying a table by key ranges."""

from __future__ import annotations

from pyspark.sql import functions as F

from screenwise.plans.migration import copy_by_key_ranges


def test_a_range_too_large_for_one_task_is_shared(spark):
    """One id holds nearly all rows, so ranges alone cannot divide the work."""
    rows = spark.range(0, 40000, 1, 8).select(
        F.when(F.col("id") % 100 > 0, 7).otherwise(F.col("id")).alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(size)
    spark.conf.set(size, "200000")
    try:
        target, rejects, check = copy_by_key_ranges(spark, rows)
    finally:
        spark.conf.set(size, old)
    files = target.groupBy(F.input_file_name()).count().agg(F.count(F.lit(1)), F.max("count")).first()
    assert files[0] >= 4 and files[1] <= 15000
    assert rejects.isEmpty() and check.first().complete
    assert target.exceptAll(rows).isEmpty() and rows.exceptAll(target).isEmpty()
