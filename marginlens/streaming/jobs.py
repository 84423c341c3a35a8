"""Live reports over streams of order headers and lines.

Each job reads both tables as streams (for example a folder that receives
new Parquet files in ``modified_at`` order), pairs lines with their header
(``assembly.pair_batch``), and writes results with exactly-once guarantees: the
query's checkpoint records progress, and every output is a folder written per
micro-batch id, so a restarted query never repeats or loses a result.

* ``start_below_cost_alerts``     - append every line sold at or below cost
* ``start_discounted_cohort``     - record customers as they join the discounted cohort
* ``start_monthly_performance``   - keep monthly income and profit current

The arriving header versions are stored beside the rows, so that a revised customer or
order date shows in all alerts and cohort members read after it, also in earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginlens.functions import expressions as X
from marginlens.functions.joins import broadcast_if_bounded
from marginlens.streaming.assembly import (
    HEADER_COLUMNS, arrivals, latest_headers, pair_batch, paired_lines, stored_headers,
)

ALERT_COLUMNS = (
    "detail_id", "order_id", "customer_id", "order_date", "product_id", "order_qty", "line_total",
    "standard_cost", "unit_profit",
)
ALERT_LINES = (
    "order_id bigint, detail_id bigint, product_id bigint, order_qty int, line_total decimal(38,6), "
    "standard_cost decimal(19,4), unit_profit decimal(38,6)"
)


def _start(
    stream: DataFrame, checkpoint: str, query_name: str, available_now: bool, write_batch: Callable[[DataFrame, int], object]
) -> StreamingQuery:
    w = stream.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.foreachBatch(write_batch).start()


def _at_latest_headers(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The paired lines with the customer and date of their order's latest version."""
    lines = paired_lines(spark, path, columns).drop(*HEADER_COLUMNS[1:])
    return lines.join(latest_headers(stored_headers(spark, path)), "order_id")


def _costed(lines: DataFrame, products: DataFrame) -> DataFrame:
    costs = broadcast_if_bounded(products.select("product_id", "standard_cost"))
    return lines.join(costs, "product_id", "left")


# ---------------------------------------------------------------- alerts


def below_cost_lines(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """The lines whose unit profit is at most zero, by their price and the static product cost alone."""
    lines = _costed(order_details, products).withColumn("unit_profit", X.unit_profit()).where("unit_profit <= 0")
    return lines.select(*(c for c in ALERT_COLUMNS if c not in HEADER_COLUMNS[1:]), "modified_at")


def start_below_cost_alerts(
    order_headers: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    alerts_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Append an alert for each distinct line sold at or below cost, once its header is there; read them with ``read_alerts``."""
    stream = arrivals(order_headers, below_cost_lines(order_details, products))
    return _start(stream, checkpoint, "below_cost_alerts", available_now, lambda batch, i: pair_batch(batch, i, alerts_path))


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts so far, each with its order's current customer and date."""
    return _at_latest_headers(spark, alerts_path, ALERT_LINES).select(*ALERT_COLUMNS)


# ---------------------------------------------------------------- discounted cohort


def start_discounted_cohort(
    order_headers: DataFrame,
    order_details: DataFrame,
    members_path: str,
    checkpoint: str,
    min_discount: Decimal | str | float = 0,
    available_now: bool = False,
) -> StreamingQuery:
    """Append an order once its first discounted line and its header are there; its customer is then a member."""
    discounted = order_details.where(F.col("unit_price_discount") > X.as_decimal(min_discount))
    stream = arrivals(order_headers, discounted.select("order_id", "modified_at"))
    return _start(
        stream, checkpoint, "discounted_cohort", available_now,
        lambda batch, i: pair_batch(batch, i, members_path, key="order_id"),
    )


def read_discounted_cohort(spark: SparkSession, members_path: str) -> DataFrame:
    """The cohort as it stands: each member once, with the day of their earliest discounted order."""
    orders = _at_latest_headers(spark, members_path, "order_id bigint")
    return orders.groupBy("customer_id").agg(F.min(X.calendar_day()).alias("first_discount_date"))


# ---------------------------------------------------------------- monthly performance


def start_monthly_performance(
    order_headers: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    monthly_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep monthly income and profit current in a table versioned by micro-batch.

    Every micro-batch adds its lines (each line once, in its order's month)
    to the previous version and writes the result as version ``batch_id``;
    readers take the latest version.  A replayed batch rewrites its own
    version from the same previous one.
    """
    lines = _costed(order_details, products).select(
        "order_id", "detail_id", "modified_at", "line_total", X.line_profit().alias("line_profit")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        paired = pair_batch(batch, batch_id, f"{monthly_path}/arrived")
        # the headers too, so that months whose orders have no lines still appear
        orders = stored_headers(spark, f"{monthly_path}/arrived").where(F.col("batch") == batch_id).select("order_date")
        delta = (
            paired.unionByName(orders, allowMissingColumns=True)
            .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
            .agg(F.sum("line_total").alias("d_income"), F.sum("line_profit").alias("d_profit"))
        )
        previous = _latest_version(spark, monthly_path, before=batch_id)
        if previous is None:
            merged = delta.select(
                "order_year", "order_month", F.col("d_income").alias("income"), F.col("d_profit").alias("profit")
            )
        else:
            merged = previous.join(delta, ["order_year", "order_month"], "full").select(
                "order_year",
                "order_month",
                _add_nullable("income", "d_income").alias("income"),
                _add_nullable("profit", "d_profit").alias("profit"),
            )
        merged.coalesce(1).write.mode("overwrite").parquet(f"{monthly_path}/months/version={batch_id}")

    return _start(arrivals(order_headers, lines), checkpoint, "monthly_performance", available_now, write_batch)


def _add_nullable(a: str, b: str):
    both_null = F.col(a).isNull() & F.col(b).isNull()
    total = F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))
    return F.when(~both_null, total.cast(X.MONEY_6))


def _latest_version(spark: SparkSession, monthly_path: str, before: int | None = None) -> DataFrame | None:
    try:
        table = spark.read.parquet(f"{monthly_path}/months")
    except AnalysisException:  # nothing written yet
        return None
    if before is not None:
        table = table.where(F.col("version") < before)
    latest = table.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return table.where(F.col("version") == latest).drop("version")


def read_monthly_performance(spark: SparkSession, monthly_path: str) -> DataFrame:
    """The latest monthly income and profit."""
    latest = _latest_version(spark, monthly_path)
    if latest is None:
        return spark.createDataFrame([], "order_year int, order_month int, income decimal(38,6), profit decimal(38,6)")
    return latest.select(
        "order_year", "order_month", F.col("income").cast(X.MONEY_6), F.col("profit").cast(X.MONEY_6)
    ).orderBy("order_year", "order_month")
