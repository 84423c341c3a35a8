"""Profit at the cost that was in force when a line was sold.

Product costs change.  The reports here price each line at the entry of the cost
timeline (``sources.ingest.check_cost_history``) that holds on the order's calendar
day, and at the product's current cost where no entry holds.

A timeline is short, so it travels as one array for each product: lines meet their
costs in a join on the product that keeps one row per line, however popular a product is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions import expressions as X
from marginlens.operators.panels import sales_panel
from marginlens.sources.tables import SalesTables


def panel_at_cost_in_force(t: SalesTables, timeline: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """The sales panel with ``standard_cost``, ``unit_profit`` and ``line_profit`` at the cost in force.

    ``current_unit_profit`` and ``current_line_profit`` keep the figures at today's cost.
    """
    entry = F.struct("valid_from", "valid_to", F.col("standard_cost").alias("cost"))
    costs = timeline.groupBy("product_id").agg(F.collect_list(entry).alias("_costs"))  # a few entries for each product
    day = X.calendar_day()
    holds = F.filter("_costs", lambda c: (c["valid_from"] <= day) & (c["valid_to"].isNull() | (day <= c["valid_to"])))
    panel = sales_panel(t) if panel is None else panel
    priced = (
        panel.join(t.per_product(costs), "product_id", "left")
        .withColumn("current_unit_profit", F.col("unit_profit"))
        .withColumn("current_line_profit", F.col("line_profit"))
        .withColumn("standard_cost", F.coalesce(F.get(holds, F.lit(0))["cost"], F.col("standard_cost")))
        .withColumn("unit_profit", X.unit_profit())
        .withColumn("line_profit", X.line_profit())
    )
    return priced.select(*panel.columns, "current_unit_profit", "current_line_profit")


def historical_profitability(priced: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Lines, income, profit and loss lines per subcategory at the cost in force, beside the figures at current costs.

    Lines are first combined per product, so a popular product costs one row for each task.
    """
    sums = {"income": "line_total", "profit": "line_profit", "current_cost_profit": "current_line_profit"}
    counts = {"loss_lines": "unit_profit", "current_cost_loss_lines": "current_unit_profit"}
    per_product = (
        priced.where(F.col("detail_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            *[F.sum(column).alias(name) for name, column in sums.items()],
            *[F.count_if(F.col(column) <= 0).alias(name) for name, column in counts.items()],
        )
    )
    keys = ["category_id", "category_name", "subcategory_id", "subcategory_name"]
    return (
        per_product.join(hierarchy.select("product_id", *keys), "product_id", "left")
        .groupBy(*keys)
        .agg(
            F.sum("lines").alias("lines"),
            *[F.sum(name).cast(X.MONEY_6).alias(name) for name in ("income", "profit")],
            F.sum("loss_lines").alias("loss_lines"),
            F.sum("current_cost_profit").cast(X.MONEY_6).alias("current_cost_profit"),
            F.sum("current_cost_loss_lines").alias("current_cost_loss_lines"),
        )
        .orderBy("category_id", "subcategory_id")
    )


def profit_change_drivers(priced: DataFrame, years: tuple[int, int] = (2012, 2013)) -> DataFrame:
    """How much of each product's change in profit between two years comes from units, price, cost and assortment.

    With the units, income and cost of both years, a product sold in both splits its
    change into the profit of the units sold more (at the first year's profit per unit),
    the change of the price and that of the cost (both at the second year's units).  A
    product sold in one year only changes the assortment.  Each effect is rounded once.
    Lines without a known cost are left out.
    """
    lines = priced.where(F.col("detail_id").isNotNull() & F.col("standard_cost").isNotNull())
    lines = lines.where(X.year_range(years[0]) | X.year_range(years[1]))
    cost = F.col("standard_cost") * F.col("order_qty")
    figures = {"u": F.col("order_qty").cast("bigint"), "i": F.col("line_total"), "c": cost.cast(X.MONEY_6)}

    def sums(n: int) -> list[Column]:
        of_year = F.col("order_year") == years[n]
        return [F.coalesce(F.sum(F.when(of_year, value)), F.lit(0)).alias(f"{name}{n}") for name, value in figures.items()]

    units = [F.col("u0"), F.col("u1")]
    income, costs = ([(F.col(f"{name}{n}") * 1_000_000).cast("decimal(38,0)") for n in (0, 1)] for name in "ic")
    both = (units[0] != 0) & (units[1] != 0)
    change = ((F.col("i1") - F.col("c1")) - (F.col("i0") - F.col("c0"))).cast(X.MONEY_6)
    none = F.lit(0).cast(X.MONEY_6)
    effects = {
        "volume_effect": (units[1] - units[0]) * (income[0] - costs[0]),
        "price_effect": income[1] * units[0] - income[0] * units[1],
        "cost_effect": costs[0] * units[1] - costs[1] * units[0],
    }
    return (
        lines.groupBy("product_id")
        .agg(*sums(0), *sums(1))
        .select(
            "product_id",
            units[0].alias("units_0"),
            units[1].alias("units_1"),
            change.alias("profit_change"),
            *[F.when(both, X.exact_ratio(total, units[0])).otherwise(none).alias(name) for name, total in effects.items()],
            F.when(both, none).otherwise(change).alias("assortment_effect"),
        )
        .orderBy("product_id")
    )
