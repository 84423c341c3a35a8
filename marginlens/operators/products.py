"""Product and category reports: what sells, at what margin, and what sells together.

Aggregations over lines first reduce to one row per product (or per order),
so the skew of a product sold on a large share of all lines is absorbed by
Spark's map-side partial aggregation before any shuffle, and the joins that
follow touch one row per product.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions import expressions as X


def _with_line(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("product_id").isNotNull())


def category_performance_rollup(panel: DataFrame, hierarchy: DataFrame, year: int | None = None) -> DataFrame:
    """Income, profit and units per (category, subcategory), per category and in total.

    ``level`` is ``subcategory``, ``category`` or ``total``.  Unclassified
    products (and unknown product ids) form the null category.
    """
    lines = _with_line(panel)
    if year is not None:
        lines = lines.where((F.col("order_year") == year) & X.year_range(year))
    per_product = lines.groupBy("product_id").agg(
        F.sum("line_total").alias("income"),
        F.sum("line_profit").alias("profit"),
        F.sum(F.col("order_qty").cast("bigint")).alias("units"),
    )
    names = hierarchy.select("product_id", "category_id", "category_name", "subcategory_id", "subcategory_name")
    per_subcategory = (
        per_product.join(names, "product_id", "left")
        .groupBy("category_id", "subcategory_id")
        .agg(
            F.max("category_name").alias("category_name"),
            F.max("subcategory_name").alias("subcategory_name"),
            F.sum("income").alias("income"),
            F.sum("profit").alias("profit"),
            F.sum("units").alias("units"),
        )
    )
    level = F.grouping_id()
    return (
        per_subcategory.rollup("category_id", "subcategory_id")
        .agg(
            level.alias("_level"),
            F.max("category_name").alias("category_name"),
            F.max("subcategory_name").alias("subcategory_name"),
            F.sum("income").cast(X.MONEY_6).alias("income"),
            F.sum("profit").cast(X.MONEY_6).alias("profit"),
            F.sum("units").alias("units"),
        )
        .select(
            F.when(F.col("_level") == 0, "subcategory")
            .when(F.col("_level") == 1, "category")
            .otherwise("total")
            .alias("level"),
            "category_id",
            F.when(F.col("_level") <= 1, F.col("category_name")).alias("category_name"),
            "subcategory_id",
            F.when(F.col("_level") == 0, F.col("subcategory_name")).alias("subcategory_name"),
            "income",
            "profit",
            "units",
        )
        .orderBy(F.col("level").desc(), "category_id", "subcategory_id")
    )


def profit_by_discount_band(panel: DataFrame) -> DataFrame:
    """Per discount rate: lines, units, income, profit and the share of lines sold at or below cost."""
    return (
        panel.where(F.col("detail_id").isNotNull())
        .groupBy("unit_price_discount")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col("order_qty").cast("bigint")).alias("units"),
            F.sum("line_total").alias("income"),
            F.sum("line_profit").alias("profit"),
            F.count_if(F.col("unit_profit") <= 0).alias("loss_lines"),
        )
        .withColumn("loss_share", X.double_ratio(F.col("loss_lines"), F.col("lines")))
        .orderBy("unit_price_discount")
    )


def minimum_margin_violations(
    panel: DataFrame, hierarchy: DataFrame, min_margin: Decimal | float | str = Decimal("0.10")
) -> DataFrame:
    """Products whose average net price per unit is below cost plus ``min_margin``.

    The comparison is exact (``sum(line_total) < cost * (1 + margin) * units``
    in decimals); prices are reported as doubles.
    """
    factor = F.lit(1) + X.as_decimal(min_margin)
    per_product = (
        panel.where((F.col("order_qty") > 0) & F.col("standard_cost").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum(F.col("order_qty").cast("bigint")).alias("units"),
            F.sum("line_total").alias("_net"),
            F.max("standard_cost").alias("_cost"),
        )
        .where(F.col("_net") < F.col("_cost") * factor * F.col("units"))
    )
    names = hierarchy.select("product_id", "product_name", "category_name", "subcategory_name")
    return (
        per_product.join(names, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category_name",
            "subcategory_name",
            "units",
            X.double_ratio(F.col("_net"), F.col("units")).alias("avg_net_price"),
            (F.col("_cost") * factor).cast("double").alias("required_price"),
        )
        .orderBy("product_id")
    )


def unprofitable_products(panel: DataFrame) -> DataFrame:
    """Products whose total profit over all sales is negative."""
    return (
        _with_line(panel)
        .groupBy("product_id")
        .agg(
            F.max("product_name").alias("product_name"),
            F.count("*").alias("lines"),
            F.sum(F.col("order_qty").cast("bigint")).alias("units"),
            F.sum("line_total").alias("income"),
            F.sum("line_profit").alias("profit"),
        )
        .where(F.col("profit") < 0)
        .orderBy("profit", "product_id")
    )


def best_selling_products(panel: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most income in each month (ties by product id)."""
    per_product = (
        _with_line(panel)
        .groupBy("order_year", "order_month", "product_id")
        .agg(
            F.max("product_name").alias("product_name"),
            F.sum("line_total").alias("income"),
            F.sum(F.col("order_qty").cast("bigint")).alias("units"),
        )
    )
    in_month = Window.partitionBy("order_year", "order_month").orderBy(
        F.col("income").desc_nulls_last(), F.col("product_id")
    )
    return (
        per_product.withColumn("month_rank", F.row_number().over(in_month).cast("int"))
        .where(F.col("month_rank") <= k)
        .select("order_year", "order_month", "month_rank", "product_id", "product_name", "income", "units")
        .orderBy("order_year", "order_month", "month_rank")
    )


def subcategory_pairs(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    subcategories: DataFrame,
    min_orders: int = 1,
) -> DataFrame:
    """Unordered pairs of subcategories bought in the same order, with the number of such orders.

    Each order is reduced to its sorted set of distinct subcategory ids (at
    most one entry per subcategory), identical sets are counted together, and
    only then are the pairs of each distinct set expanded and summed.  The
    per-order work is therefore linear in its lines; the pair expansion runs
    once per distinct basket, not once per order.
    """
    classified = products.select("product_id", "subcategory_id").where(F.col("subcategory_id").isNotNull())
    baskets = (
        orders.select("order_id")
        .join(lines.select("order_id", "product_id"), "order_id")
        .join(classified, "product_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("subcategory_id")).alias("basket"))
        .where(F.size("basket") >= 2)
        .groupBy("basket")
        .agg(F.count("*").alias("orders"))
    )
    pairs = baskets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "basket",
                    lambda a: F.transform(
                        F.filter("basket", lambda b: b > a),
                        lambda b: F.struct(a.alias("subcategory_a"), b.alias("subcategory_b")),
                    ),
                )
            )
        ).alias("pair"),
        "orders",
    )
    names = subcategories.select("subcategory_id", "subcategory_name")
    return (
        pairs.groupBy(F.col("pair.subcategory_a").alias("subcategory_a"), F.col("pair.subcategory_b").alias("subcategory_b"))
        .agg(F.sum("orders").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
        .join(names.toDF("subcategory_a", "name_a"), "subcategory_a", "left")
        .join(names.toDF("subcategory_b", "name_b"), "subcategory_b", "left")
        .select("subcategory_a", "subcategory_b", "name_a", "name_b", "orders_together")
        .orderBy(F.col("orders_together").desc(), "subcategory_a", "subcategory_b")
    )
