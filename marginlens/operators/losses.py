"""Lines sold at or below cost, and where the losses concentrate.

The reports share one selection: sales-panel lines of a chosen year and
months whose unit profit is at most zero (break-even lines count, lines with
an unknown unit profit do not).  Products are matched to the hierarchy by id;
``match_on="product_name"`` reproduces a match on the product name, where a
name shared by several products pairs a line with each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions import expressions as X

LOSS_LINE_COLUMNS = (
    "detail_id", "product_name", "category_name", "subcategory_name", "unit_price",
    "unit_price_discount", "net_unit_price", "standard_cost", "unit_profit",
)
GROUP_KEYS = ("category_name", "subcategory_name", "product_name", "unit_profit")


def loss_lines(
    panel: DataFrame,
    hierarchy: DataFrame,
    year: int = 2012,
    months: Sequence[int] = (4, 6),
    match_on: str = "product_id",
) -> DataFrame:
    """Every line of ``year`` and ``months`` with ``unit_profit <= 0``, worst unit profit first.

    ``hierarchy`` is the product hierarchy (one row per product, ideally
    broadcast).  Category and subcategory are null for unclassified products.
    """
    if match_on not in ("product_id", "product_name"):
        raise ValueError("match_on must be 'product_id' or 'product_name'")
    lines = panel.where(
        (F.col("order_year") == year)
        & X.year_range(year)
        & F.col("order_month").isin(list(months))
        & (F.col("unit_profit") <= 0)
    )
    names = hierarchy.select(
        F.col(match_on).alias("_match"), "category_name", "subcategory_name"
    )
    return (
        lines.join(names, lines[match_on] == names["_match"], "left")
        .select(
            "detail_id",
            "product_name",
            "category_name",
            "subcategory_name",
            "unit_price",
            "unit_price_discount",
            X.unit_net_price().alias("net_unit_price"),
            "standard_cost",
            "unit_profit",
            "order_qty",
        )
        .orderBy("unit_profit")
    )


def loss_groups(lines: DataFrame, weight: str = "lines") -> DataFrame:
    """Loss lines per (category, subcategory, product name, unit profit).

    ``qty`` counts lines by default; ``weight="units"`` sums their quantities.
    Null is a group of its own and names compare exactly.
    """
    if weight == "lines":
        qty = F.count("*")
    elif weight == "units":
        qty = F.sum(F.col("order_qty").cast("bigint"))
    else:
        raise ValueError("weight must be 'lines' or 'units'")
    return lines.groupBy(*GROUP_KEYS).agg(qty.alias("qty"))


def group_loss() -> Column:
    """Loss of a group: unit profit times qty."""
    return (F.col("unit_profit") * F.col("qty")).cast(X.MONEY_6)


def top_losses(groups: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` groups with the largest loss (unit profit times qty), numbered 1 to ``n``.

    Ties are broken by category, subcategory, product name and unit profit,
    nulls first.  Spark keeps a top-``n`` per task, so no full sort happens.
    """
    ordering = [F.col("total_profit").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in GROUP_KEYS]
    top = groups.withColumn("total_profit", group_loss()).orderBy(*ordering).limit(n)
    return (
        top.withColumn("position", F.row_number().over(Window.orderBy(*ordering)).cast("int"))
        .select("position", "category_name", "subcategory_name", "product_name", "total_profit")
        .orderBy("position")
    )


def loss_by_subcategory(groups: DataFrame) -> DataFrame:
    """Sum of unit profit times qty per (category, subcategory), worst first."""
    return (
        groups.groupBy("category_name", "subcategory_name")
        .agg(F.sum(group_loss()).cast(X.MONEY_6).alias("total_profit"))
        .orderBy(F.col("total_profit").asc_nulls_first(), "category_name", "subcategory_name")
    )


def loss_by_subcategory_units(lines: DataFrame) -> DataFrame:
    """Loss per (category, subcategory) weighted by the units of each loss line."""
    return (
        lines.groupBy("category_name", "subcategory_name")
        .agg(
            F.sum(F.col("order_qty").cast("bigint")).alias("units"),
            F.sum(F.col("unit_profit") * F.col("order_qty")).cast(X.MONEY_6).alias("total_profit"),
        )
        .orderBy(F.col("total_profit").asc_nulls_first(), "category_name", "subcategory_name")
    )
