"""What held at the time of a request, when earlier requests may have changed it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.operators.ids import running_within
from screenwise.sources.scratch import stored


def held_when_asked(changes: DataFrame, asked: DataFrame) -> DataFrame:
    """The ``seq`` of each question (``key``, ``seq``) whose key had a holder just then.

    ``changes`` are ``key``, ``seq`` (null: before all requests) and ``added``,
    the holders won or, if negative, lost.  Holders from before all requests
    are summed up first, so a key shared by very many costs one row, and keys
    that nobody asks for are left out.  Null keys have no holder.
    """
    asked = asked.where(F.col("key").isNotNull())
    changes = changes.join(asked.select("key").distinct(), "key", "left_semi")
    changes = changes.groupBy("key", "seq").agg(F.sum("added").alias("added"))
    rows = changes.withColumn("asks", F.lit(False)).unionByName(
        asked.select("key", "seq", F.lit(0).cast("bigint").alias("added"), F.lit(True).alias("asks")))
    # Stored, since ordering reads its input twice.
    held = running_within(stored(rows, "holders"), "key", [F.col("seq").asc_nulls_first()], {"holders": F.col("added")})
    return held.where(F.col("asks") & (F.col("holders") > 0)).select("seq").distinct()
