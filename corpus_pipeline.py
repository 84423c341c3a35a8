"""Prepares a text corpus for training: filters, removes near duplicates, mixes and writes token ids.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, location)``, where
``location`` is the folder of the tables, and returns the documents that go on,
with their columns unchanged; the last one returns the index of the written token
records.  ``run`` stores the result of each step before the next one starts, so a
lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.llm import decontamination, mixing, simhash_dedup, token_records, toxicity
from marginlens.llm.jobs import tokenizer_path
from marginlens.sources.storage import fresh_location


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{location}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash_dedup.keep_one_per_group(docs, shingle=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents of which less than 5 % of the words stand in passages of the benchmark."""
    benchmark = spark.read.parquet(f"{location}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark, window=13, least_share=0.05)


def draw_mixture(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents with 60 % of the words, drawn so that sources, languages and topics have their target weights."""
    return mixing.draw_mixture(docs, share=0.6)


def write_token_records(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Write token ids as binary records; returns the offset index."""
    target = fresh_location(spark, "corpus-tokens")
    token_records.write_records(docs, target, tokenizer_path())
    return spark.read.parquet(f"{target}/index")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixture", draw_mixture),
    ("token_records", write_token_records),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents of ``location``; returns what the last one returns."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        target = fresh_location(spark, name)
        stage(spark, docs, location).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
