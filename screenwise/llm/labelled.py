"""Labelled texts to learn from, and the split that keeps some of them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """Number of the fold a row falls into, from the checksum of its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def learning_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``per_class`` rows of each label value.

    ``labels`` holds the rows that may be learnt from, as ``doc_id`` and
    ``label``.  Which rows are taken depends on their ids alone.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.select("doc_id", F.col(label).alias("label")).where("label IS NOT NULL")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class).drop("place"))
    # At most per_class rows per value, so the chosen ids always fit on every executor.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def learning_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    ) -> tuple[list[str], list]:
    """Texts and labels of ``learning_rows``."""
    rows = learning_rows(docs, labels, label, per_class).collect()
    rows.sort(key=lambda r: r.doc_id)
    return [r.text or "" for r in rows], [r.label for r in rows]
