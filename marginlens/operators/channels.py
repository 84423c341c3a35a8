"""Sales by channel: per sales territory and online against sales-person orders.

Both reports read order attributes (``territory_id``, ``online_order``) from
the current order headers and money from the lines.  The lines are first
reduced to one row per order (``order_profit_summary``); Spark combines that
aggregation map-side, so an order holding a large share of all lines costs one
partial row per task before the shuffle.  The summary then joins the orders
one-to-one on ``order_id`` and the final grouping has a handful of keys.

* ``territory_performance``    - orders, lines, income, profit and discount share per territory and year
* ``online_vs_offline_margin`` - income, profit, margin and loss-line share per year and channel
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.functions import expressions as X
from marginlens.sources.tables import SalesTables


def order_profit_summary(t: SalesTables, min_discount: Decimal | str | float = 0) -> DataFrame:
    """One row per order that has lines: line count, income, profit, discounted income and loss lines.

    A line is discounted when its discount rate is above ``min_discount`` and
    a loss line when its unit profit is at most zero (lines of an unknown or
    uncosted product have no profit and are neither).
    """
    costs = t.products_dim.select("product_id", "standard_cost")
    discounted = F.col("unit_price_discount") > X.as_decimal(min_discount)
    return (
        t.lines.join(costs, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("line_total").alias("income"),
            F.sum(X.line_profit()).alias("profit"),
            F.sum(F.when(discounted, F.col("line_total")).otherwise(F.lit(0))).alias("discounted_income"),
            F.count_if(X.unit_profit() <= 0).alias("n_loss_lines"),
        )
    )


def _orders_with_summary(t: SalesTables, *attributes: str) -> DataFrame:
    orders = t.orders.select("order_id", F.year("order_date").alias("order_year"), *attributes)
    return orders.join(order_profit_summary(t), "order_id", "left")


def _money_totals() -> list:
    return [
        F.count("*").alias("orders"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("lines"),
        F.sum("income").cast(X.MONEY_6).alias("income"),
        F.sum("profit").cast(X.MONEY_6).alias("profit"),
    ]


def territory_performance(t: SalesTables) -> DataFrame:
    """Orders, lines, income, profit and the share of income from discounted lines per territory and year.

    ``discount_share`` is discounted income over income (null without income).
    Orders without lines count as orders; their territory-year has null income
    when no order in it has lines.
    """
    return (
        _orders_with_summary(t, "territory_id")
        .groupBy("territory_id", "order_year")
        .agg(*_money_totals(), F.sum("discounted_income").cast(X.MONEY_6).alias("discounted_income"))
        .withColumn("discount_share", X.double_ratio(F.col("discounted_income"), F.col("income")))
        .orderBy("territory_id", "order_year")
    )


def online_vs_offline_margin(t: SalesTables) -> DataFrame:
    """Income, profit, margin and share of loss lines per year for online and sales-person orders.

    ``margin`` is profit over income and ``loss_line_share`` loss lines over
    lines, both as doubles (null when the divisor is zero or null).
    """
    return (
        _orders_with_summary(t, "online_order")
        .groupBy("order_year", "online_order")
        .agg(*_money_totals(), F.coalesce(F.sum("n_loss_lines"), F.lit(0)).alias("loss_lines"))
        .select(
            "order_year",
            "online_order",
            "orders",
            "lines",
            "income",
            "profit",
            X.double_ratio(F.col("profit"), F.col("income")).alias("margin"),
            "loss_lines",
            X.double_ratio(F.col("loss_lines"), F.col("lines")).alias("loss_line_share"),
        )
        .orderBy("order_year", "online_order")
    )
