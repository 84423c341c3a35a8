"""The corpus pipeline from documents to token records, on given and on odd rows."""

from __future__ import annotations

import corpus_pipeline

from .rows import documents


def test_every_stage_keeps_the_columns_and_the_last_one_writes_tokens(spark, data_root):
    location = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, location)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
    assert 0 < corpus_pipeline.run(spark, location).count() < docs.count()


def test_stages_take_odd_and_empty_tables(spark, data_root):
    location = f"{data_root}/sf0.001"
    for docs in (documents(spark), documents(spark).limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, location).count() <= docs.count(), name
