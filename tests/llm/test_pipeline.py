from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_agree_with_run(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
