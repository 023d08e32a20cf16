"""The operations of this package applied to a folder of tables.

Every function takes the session and the folder that holds ``documents``,
``pages``, ``labels`` and ``benchmark`` as Parquet, and works on all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm import (
    archives, decontamination, exact_dedup, languages, main_text, near_dedup, packing,
    phrases, quality, sharding, toxicity,
)
from screenwise.llm import token_counts as counts
from screenwise.llm.labelled import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another text, and the checksum of each normalised text."""
    docs = _table(spark, folder, "documents")
    groups = exact_dedup.duplicate_groups(docs)
    sums = docs.select("doc_id", F.sha2(
        exact_dedup.normalised(F.col("text")).cast("binary"), 256).alias("text_sha256"))
    return groups.join(sums, "doc_id")


EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normal WINDOW same AS (PARTITION BY text)
"""


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds 1024 tokens."""
    return counts.token_counts(_table(spark, folder, "documents"), "byte_bpe_50k.json", limit=1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token pieces, each with its place in a sequence of at most 2048 tokens."""
    docs = _table(spark, folder, "documents")
    return packing.pack(packing.token_pieces(docs, "word_bpe_49k.json", tokens=2048), tokens=2048)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    held_out = fold("doc_id", 3) == 1
    labels = _table(spark, folder, "labels").where(~held_out)
    return quality.quality_scores(_table(spark, folder, "documents"), labels).withColumn(
        "held_out", held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    held_out = fold("doc_id", 3) == 1
    labels = _table(spark, folder, "labels").where(~held_out)
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), labels).withColumn(
        "held_out", held_out)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the ``lang`` of four fifths of them."""
    held_out = fold("doc_id", 5) == 0
    docs = _table(spark, folder, "documents")
    return languages.languages_of(docs, docs.select("doc_id", "lang").where(~held_out)).withColumn(
        "held_out", held_out)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the place."""
    return decontamination.benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a web archive, equal payloads once, and list its records as read back."""
    pages = _table(spark, folder, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    found = archives.read_archive(spark, archives.write_archive(pages), with_payload=False)

    def number(name: str) -> Column:
        return F.regexp_extract(name, r"(-?\d+)>$", 1).cast("long")

    return found.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "complete")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, comments and the like."""
    return main_text.main_text(_table(spark, folder, "pages"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size, equal texts in the same one."""
    return sharding.sharded(_table(spark, folder, "documents"), shards=24).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
