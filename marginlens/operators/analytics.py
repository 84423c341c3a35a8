"""Customer and order analytics: retention, churn risk, approximate counts and quantiles, top customers.

The approximate reports use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for percentiles), which combine
partial results from every task, so their cost stays linear in the rows and
their memory constant per group however large the data grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions import expressions as X
from marginlens.operators.customers import cohort_label, customer_metrics, for_every_customer
from marginlens.sources.tables import SalesTables

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def customer_monthly_retention(orders: DataFrame) -> DataFrame:
    """For each first-purchase month, the customers of that cohort active in each later month.

    Orders are first reduced to distinct (customer, month) pairs, so even the
    busiest account contributes one row per month to the join that follows.
    """
    active = orders.select("customer_id", F.trunc("order_date", "month").cast("date").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    counts = (
        active.join(first, "customer_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after"))
        .groupBy("cohort_month", "months_after")
        .agg(F.count("*").alias("active_customers"))
    )
    cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(cohort)
    return counts.select("cohort_month", "months_after", size.alias("cohort_size"), "active_customers").orderBy(
        "cohort_month", "months_after"
    )


def monthly_distinct_customers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact order count and an approximate distinct customer count (relative std. error ``rsd``)."""
    return (
        orders.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_approx"),
        )
        .orderBy("order_year", "order_month")
    )


def _explode_quantiles(df: DataFrame, probs: Sequence[float], prob_name: str) -> DataFrame:
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return df.select("*", F.posexplode("_values").alias("_i", "value")).withColumn(
        prob_name, F.element_at(probs_col, F.col("_i") + 1)
    )


def order_value_quantiles_approx(orders: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Per year: approximate quantiles of the order subtotal (rank error at most n / ``accuracy``)."""
    per_year = orders.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count("*").alias("orders"),
        F.percentile_approx("subtotal", list(quantiles), accuracy).alias("_values"),
    )
    return (
        _explode_quantiles(per_year, quantiles, "q")
        .select("order_year", "q", "orders", F.col("value").cast("decimal(19,4)").alias("value"))
        .orderBy("order_year", "q")
    )


def lifetime_value_percentiles_approx(
    t: SalesTables, min_discount: Decimal | str | float = 0, percentiles: Sequence[float] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Per discount cohort: approximate percentiles of customer lifetime value."""
    metrics = customer_metrics(t, cohort_min_discount=min_discount)
    panel = metrics.join(t.customers.select("customer_id"), "customer_id", "left_semi").where(
        F.col("lifetime_value").isNotNull()
    )
    per_cohort = panel.groupBy(cohort_label().alias("cohort")).agg(
        F.count("*").alias("customers"),
        F.percentile_approx("lifetime_value", list(percentiles), accuracy).alias("_values"),
    )
    return (
        _explode_quantiles(per_cohort, percentiles, "p")
        .select("cohort", "p", "customers", F.col("value").cast("double").alias("value"))
        .orderBy("cohort", "p")
    )


def top_customers_by_value(t: SalesTables, k: int = 100) -> DataFrame:
    """The ``k`` known customers with the highest purchase value (ties by id), numbered from 1.

    Spark keeps a top-``k`` per task and merges them; only ``k`` rows meet in
    the final numbering.
    """
    metrics = customer_metrics(t, include_lines=False)
    values = for_every_customer(t, metrics, ("purchase_value", "order_count")).where(
        F.col("purchase_value").isNotNull()
    )
    ordering = [F.col("purchase_value").desc(), F.col("customer_id").asc()]
    top = values.orderBy(*ordering).limit(k)
    return (
        top.withColumn("position", F.row_number().over(Window.orderBy(*ordering)).cast("int"))
        .select("position", "customer_id", "purchase_value", "order_count")
        .orderBy("position")
    )


def customer_churn_risk(t: SalesTables, overdue_factor: float = 3.0, as_of=None) -> DataFrame:
    """Customers whose time since their last order exceeds ``overdue_factor`` times their usual gap.

    A customer's usual gap is the mean number of days between consecutive
    distinct order days, so only customers with orders on at least two days
    are judged.  ``as_of`` (a date) defaults to the latest order day in the
    data; that single value is the only thing read back to the driver.  The
    aggregation runs per (customer, day) and then per customer, both combined
    map-side, so a customer with a very long history never lands whole in one
    task.  Most overdue first.
    """
    days = t.orders.select("customer_id", X.calendar_day().alias("day"))
    if as_of is None:
        as_of = days.agg(F.max("day")).first()[0]
    per_customer = (
        days.distinct()
        .groupBy("customer_id")
        .agg(
            F.count("day").alias("order_days"),
            F.min("day").alias("first_order_date"),
            F.max("day").alias("last_order_date"),
        )
        .where(F.col("order_days") >= 2)
    )
    mean_gap = F.datediff("last_order_date", "first_order_date").cast("double") / (F.col("order_days") - 1)
    since_last = F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date"))
    return (
        per_customer.select(
            "customer_id",
            "order_days",
            "first_order_date",
            "last_order_date",
            mean_gap.alias("mean_gap_days"),
            since_last.alias("days_since_last"),
        )
        .where(F.col("days_since_last") > F.lit(float(overdue_factor)) * F.col("mean_gap_days"))
        .withColumn("overdue_ratio", X.double_ratio(F.col("days_since_last"), F.col("mean_gap_days")))
        .orderBy(F.col("overdue_ratio").desc(), F.col("customer_id"))
    )
