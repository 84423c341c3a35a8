"""Denormalised panels: the inputs of every report.

* ``sales_panel``            - one row per order line with calendar, price, cost and profit
* ``product_hierarchy``      - each product with its subcategory and category
* ``customer_lines``         - order lines tagged with the buying customer
* ``customer_subcategories`` - (customer, subcategory name) once per line bought
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.functions import expressions as X
from marginlens.functions.joins import outer_join_many
from marginlens.sources.tables import SalesTables

SALES_PANEL_SCHEMA = (
    "order_id bigint, detail_id bigint, order_date timestamp_ntz, order_year int, order_month int, "
    "subtotal decimal(19,4), order_qty int, product_id bigint, unit_price decimal(19,4), "
    "unit_price_discount decimal(5,4), line_total decimal(38,6), product_name string, "
    "standard_cost decimal(19,4), unit_profit decimal(38,6), line_profit decimal(38,6)"
)
SALES_PANEL_COLUMNS = (
    "order_id", "detail_id", "order_date", "order_year", "order_month", "subtotal",
    "order_qty", "product_id", "unit_price", "unit_price_discount", "line_total",
    "product_name", "standard_cost", "unit_profit", "line_profit",
)


def sales_panel(t: SalesTables) -> DataFrame:
    """One row per line of every current order, plus one null-padded row per order without lines.

    Lines whose order is unknown are dropped; product name and cost are null
    for an unknown product.  ``subtotal`` repeats on each line of an order, so
    it must never be summed from this panel.
    """
    products = t.products_dim.select("product_id", "product_name", "standard_cost")
    orders = t.orders.select("order_id", "order_date", "subtotal")
    lines = t.lines.select(
        "order_id", "detail_id", "product_id", "order_qty", "unit_price", "unit_price_discount", "line_total"
    )
    return (
        outer_join_many(orders, lines, "order_id", keys=t.order_details)
        .join(products, "product_id", "left")
        .select(
            "order_id",
            "detail_id",
            "order_date",
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
            "subtotal",
            "order_qty",
            "product_id",
            "unit_price",
            "unit_price_discount",
            "line_total",
            "product_name",
            "standard_cost",
            X.unit_profit().alias("unit_profit"),
            X.line_profit().alias("line_profit"),
        )
    )


def product_hierarchy(t: SalesTables) -> DataFrame:
    """Every product with its subcategory and category; unclassified products are kept with nulls."""
    subcategories = t.subcategories_dim.select(
        F.col("subcategory_id").alias("_sub_id"), "category_id", "subcategory_name"
    )
    categories = t.categories_dim.select("category_id", "category_name")
    return (
        t.products.select("product_id", "product_name", "subcategory_id")
        .join(subcategories, F.col("subcategory_id") == F.col("_sub_id"), "left")
        .join(categories, "category_id", "left")
        .select(
            "product_id",
            "product_name",
            "category_id",
            "category_name",
            F.col("_sub_id").alias("subcategory_id"),
            "subcategory_name",
        )
    )


def customer_lines(t: SalesTables) -> DataFrame:
    """Every line of a current order with the order's customer and date; line-less orders give no row."""
    return t.orders.select("order_id", "customer_id", "order_date").join(
        t.lines.select("order_id", "detail_id", "product_id", "order_qty", "unit_price", "unit_price_discount"),
        "order_id",
    ).select(
        "customer_id", "order_id", "order_date", "detail_id", "product_id", "order_qty", "unit_price",
        "unit_price_discount",
    )


def classified_lines(t: SalesTables) -> DataFrame:
    """Lines of current orders whose product has a known subcategory, with customer and subcategory."""
    products = t.products_dim.select("product_id", "subcategory_id").where(F.col("subcategory_id").isNotNull())
    subcategories = t.subcategories_dim.select("subcategory_id", "subcategory_name")
    return (
        t.orders.select("order_id", "customer_id")
        .join(t.lines.select("order_id", "detail_id", "product_id"), "order_id")
        .join(products, "product_id")
        .join(subcategories, "subcategory_id")
    )


def customer_subcategories(t: SalesTables) -> DataFrame:
    """The (customer, subcategory name) bridge: one row per classified line, repeats kept."""
    return classified_lines(t).select("customer_id", "subcategory_name")


def customer_subcategory_weights(t: SalesTables) -> DataFrame:
    """The bridge collapsed to one row per (customer, subcategory name) with its line count.

    Reports that weight customers by lines aggregate this instead of the raw
    bridge, so a customer with a third of all lines contributes a few rows to
    the join with the customer panel rather than all of their lines.
    """
    return classified_lines(t).groupBy("customer_id", "subcategory_name").agg(F.count("*").alias("lines"))
