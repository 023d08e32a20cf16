from __future__ import annotations

from pyspark.sql import functions as F

from screenwise.llm import exact_dedup, queries
from tests.conftest import assert_same
from tests.llm.conftest import text_tables

SCHEMA = "doc_id long, text string, name string, id int"


def test_matches_sql(spark, folder):
    got = queries.exact_duplicates(spark, folder).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert_same(got, text_tables(folder), queries.EXACT_DUPLICATES_SQL)


def test_names_stay_apart_when_buckets_are_shared(spark):
    """With four buckets nearly all blocks share one, and sorting keeps them apart."""
    texts = ["abcdefgh" * 4, "abcdefgh" * 3 + "abcdefgx", "xbcdefgh" * 4, "abcdefgh" * 4, "ab",
             "", None, " ", "\t\n", "abcd" * 9]
    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.keep_id, r.group_size)
           for r in exact_dedup.duplicate_groups(docs, block_bytes=4, bits=2).collect()}
    assert got == {0: (0, 2), 1: (1, 1), 2: (2, 1), 3: (0, 2), 4: (4, 1), 5: (5, 2), 6: (5, 2),
                   7: (7, 2), 8: (7, 2), 9: (9, 1)}


def test_long_text_and_empty_table(spark):
    long = spark.range(3).select(F.col("id").alias("doc_id"), F.concat(
        F.repeat(F.lit("word "), 300_000), (F.col("id") % 2).cast("string")).alias("text"))
    kept = exact_dedup.without_duplicates(long)
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [0, 1]
    assert exact_dedup.without_duplicates(long.limit(0)).count() == 0
