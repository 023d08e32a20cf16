"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept.  ``run`` writes
every stage's result as Parquet and starts the next one from there, so a lost
executor costs at most the stage it works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenwise.llm import decontamination, exact_dedup, near_dedup, packing, quality
from screenwise.llm.labelled import fold
from screenwise.sources.scratch import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    return quality.of_good_quality(docs, labels)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that share 80 % of their five-word shingles."""
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token pieces and pack these into sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, "word_bpe_49k.json", tokens=2048), tokens=2048)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
