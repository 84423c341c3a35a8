"""Token totals of a corpus, kept up to date by signed changes.

Totals by source, language and tokenizer are sums, so a change only has to be
added: a new document counts +1, a withdrawn one -1, and a revised one is its old
version with -1 and its new one with +1.  Each batch of changes is reduced to its
own totals and stored under its name; the totals of the corpus are the sum over
all batches, and no document is ever counted again.

A batch is one small file, so it appears whole or not at all.  A batch that is
sent again, even at the same time, counts once.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.word_tokens import encoder

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def token_count(path: str):
    """A column function counting the tokens of a text with the tokenizer file at ``path``; null has none."""

    @F.pandas_udf("long")
    def count(text: pd.Series) -> pd.Series:
        encode = encoder(path)
        return pd.Series([len(encode.encode(t)) // encode.dtype.itemsize for t in text], dtype="int64")

    return count.asNondeterministic()


def _batches(spark: SparkSession, store: str) -> DataFrame:
    """The totals of every stored batch, each once."""
    schema = f"{TOTALS}, batch string, attempt string"
    try:
        rows = spark.read.schema(schema).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    first = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))  # a row for each batch
    return rows.join(first, ["batch", "attempt"])


def commit_batch(changes: DataFrame, store: str, batch: str, tokenizer: str, version: str) -> None:
    """Add a batch of changes to the totals in folder ``store``, unless it is there already.

    ``changes`` has ``change`` (1: added, -1: withdrawn), ``source``, ``lang`` and
    ``text``.  A withdrawn document comes with the source, language and text it was
    counted with.  ``version`` names the tokenizer in the totals; changing to a new
    one is a batch that adds every document under the new name.

    A null source or language is a group of its own; null and empty texts count as
    documents without tokens.  Repeated rows count each time.  A batch without
    changes alters nothing.
    """
    spark = changes.sparkSession
    if not _batches(spark, store).where(F.col("batch") == batch).isEmpty():
        return
    rows = changes.select(
        F.col("source").cast("string").alias("source"),
        F.col("lang").cast("string").alias("lang"),
        F.lit(version).alias("tokenizer"),
        F.col("change").cast("long").alias("change"),
        token_count(tokenizer)(F.col("text").cast("string")).alias("tokens"),
    )
    totals = rows.groupBy(*KEYS).agg(F.sum("change").alias("n_docs"), F.sum(F.col("change") * F.col("tokens")).alias("n_tokens"))
    # one row for each source and language
    totals.coalesce(1).write.parquet(f"{store}/batch={quote(batch, safe='')}/attempt={uuid.uuid4().hex}")


def corpus_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all batches; groups without documents are left out."""
    totals = _batches(spark, store).groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return totals.where("n_docs <> 0 or n_tokens <> 0")
