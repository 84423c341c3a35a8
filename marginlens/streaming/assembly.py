"""Pair order lines with their order header as both arrive as streams.

Lines can arrive before their header or long after it, and both streams can repeat
rows.  Both are read as one stream (``arrivals``), and every micro-batch is paired by
ordinary joins against tables under the folder of the result:

* ``headers`` - every header version that arrived
* ``lines``   - every line once, with its order's customer and date; ``paired`` tells
  whether the header was there.  A line without one is carried from batch to batch.

A batch writes its own folder in each table and reads only those of the batches before
it, so a batch that is repeated after a stop writes the same rows again.  No line or
order is ever forgotten, and nothing is held in memory between batches.

Copies of a line are alike in ``modified_at``, so a batch is compared only with earlier
lines from the time that it spans.  The headers stored so far are read in every batch;
let a batch take many files where there are many orders.

A paired line carries the customer and date of the first header version.  Where a later
version may change them, ``latest_headers`` finds the current ones when the result is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER_COLUMNS = ("order_id", "customer_id", "order_date")
HEADER_SCHEMA = "order_id bigint, customer_id bigint, order_date timestamp_ntz, modified_at timestamp_ntz, batch bigint"


def arrivals(order_headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Both streams as one, told apart by ``record``; ``lines`` has ``order_id``, ``modified_at`` and columns of its own."""
    headers = order_headers.select(*HEADER_COLUMNS, "modified_at").withColumn("record", F.lit("header"))
    return headers.unionByName(lines.withColumn("record", F.lit("line")), allowMissingColumns=True)


def stored_headers(spark: SparkSession, path: str) -> DataFrame:
    """Every header version that arrived, with its ``batch``."""
    return spark.read.schema(HEADER_SCHEMA).parquet(f"{path}/headers")


def pair_batch(batch: DataFrame, batch_id: int, path: str, key: str = "detail_id") -> DataFrame:
    """Store a micro-batch of ``arrivals`` under ``path``; returns the lines whose header and line are both there since this batch.

    Each ``key`` counts once, however often and in however many batches it arrives.
    """
    spark = batch.sparkSession
    headers = batch.where("record = 'header'").select(*HEADER_COLUMNS, "modified_at")
    headers.write.mode("overwrite").parquet(f"{path}/headers/batch={batch_id}")
    versions = stored_headers(spark, path).where(F.col("batch") <= batch_id)
    known = _one_version(versions, F.min_by).withColumn("_known", F.lit(True))

    lines = batch.where("record = 'line'").drop("record", *HEADER_COLUMNS[1:])
    columns = ", ".join(f"{name} {kind}" for name, kind in lines.dtypes)
    fresh = lines.dropDuplicates([key])
    if batch_id > 0:
        earlier = _lines(spark, path, columns).where(F.col("batch") < batch_id)
        seen = earlier
        if key == "detail_id":
            first, last = lines.agg(F.min("modified_at"), F.max("modified_at")).first()
            seen = earlier.where(F.col("modified_at").between(*(F.lit(t).cast("timestamp_ntz") for t in (first, last))))
        waiting = earlier.where((F.col("batch") == batch_id - 1) & ~F.col("paired")).select(*lines.columns)
        fresh = fresh.join(seen.select(key), key, "left_anti").unionByName(waiting)
    paired = fresh.join(known, "order_id", "left").select(
        *lines.columns, *HEADER_COLUMNS[1:], F.col("_known").isNotNull().alias("paired")
    )
    paired.write.mode("overwrite").partitionBy("paired").parquet(f"{path}/lines/batch={batch_id}")
    return _lines(spark, path, columns).where((F.col("batch") == batch_id) & F.col("paired"))


def _lines(spark: SparkSession, path: str, columns: str) -> DataFrame:
    schema = f"{columns}, customer_id bigint, order_date timestamp_ntz, batch bigint, paired boolean"
    return spark.read.schema(schema).parquet(f"{path}/lines")


def paired_lines(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """All lines so far whose header is there; ``columns`` names those of the lines with their types."""
    return _lines(spark, path, columns).where("paired").drop("batch", "paired")


def _one_version(versions: DataFrame, choose: Callable[[str, str], Column]) -> DataFrame:
    """Each order once; versions with the same ``modified_at`` are copies, so all columns come from one version."""
    return versions.groupBy("order_id").agg(*[choose(c, "modified_at").alias(c) for c in HEADER_COLUMNS[1:]])


def latest_headers(versions: DataFrame) -> DataFrame:
    """The customer and date of each order by its latest stored version."""
    return _one_version(versions, F.max_by)
