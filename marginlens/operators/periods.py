"""Income and profit by month, quarter and year.

Every report takes the sales panel.  ``income`` is the sum of ``line_total``
and ``profit`` the sum of ``line_profit``; nulls are skipped and a period
whose values are all null reports null.  Periods without orders are absent
rather than zero.  Year filters are written both on ``order_year`` (partition
pruning on a stored panel) and as an ``order_date`` range (Parquet pushdown).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions import expressions as X



def income() -> Column:
    """Sum of line totals; null when every value is null."""
    return F.sum("line_total").alias("income")


def profit() -> Column:
    """Sum of line profits; null when every value is null."""
    return F.sum("line_profit").alias("profit")


def _in_years(panel: DataFrame, first: int, last: int) -> DataFrame:
    return panel.where(F.col("order_year").between(first, last) & X.year_span(first, last))


def monthly_performance(panel: DataFrame, year: int = 2013) -> DataFrame:
    """Income and profit per month of ``year``, in month order."""
    return (
        _in_years(panel, year, year)
        .groupBy("order_month")
        .agg(income(), profit())
        .orderBy("order_month")
    )


def monthly_income_rank(panel: DataFrame, year: int = 2012, descending: bool = False) -> DataFrame:
    """``monthly_performance`` plus each month's income rank.

    By default rank 1 is the lowest income and a null income ranks first;
    ties share a rank and the next rank is skipped.  ``descending`` ranks the
    best month first.  The window runs over at most twelve rows.
    """
    by_income = F.col("income").desc_nulls_last() if descending else F.col("income").asc_nulls_first()
    return (
        monthly_performance(panel, year)
        .withColumn("income_rank", F.rank().over(Window.orderBy(by_income)).cast("int"))
        .orderBy("order_month")
    )


def compare_years(
    panel: DataFrame,
    years: tuple[int, int],
    months: tuple[int, int] | None = None,
    order_by: str = "income",
) -> DataFrame:
    """Income and profit per year over an inclusive year range, optionally one month range.

    Comparing the same months of each year keeps partial first and last years
    comparable.  Rows sort ascending by ``order_by``, nulls first.
    """
    rows = _in_years(panel, *years)
    if months is not None:
        rows = rows.where(F.col("order_month").between(*months))
    return (
        rows.groupBy("order_year")
        .agg(income(), profit())
        .orderBy(F.col(order_by).asc_nulls_first(), "order_year")
    )


def second_half_by_year(panel: DataFrame, years: tuple[int, int] = (2011, 2013), months=(7, 12)) -> DataFrame:
    """Months 7-12 of 2011-2013 by year, sorted by income."""
    return compare_years(panel, years, months, "income")


def first_half_by_year(panel: DataFrame, years: tuple[int, int] = (2012, 2014), months=(1, 6)) -> DataFrame:
    """Months 1-6 of 2012-2014 by year, sorted by profit."""
    return compare_years(panel, years, months, "profit")


def full_year_comparison(panel: DataFrame, years: tuple[int, int] = (2012, 2013)) -> DataFrame:
    """Whole years 2012-2013, sorted by income."""
    return compare_years(panel, years, None, "income")


def monthly_totals(panel: DataFrame) -> DataFrame:
    """Every (year, month) with an order: order count, line count, income and profit.

    The first aggregation is per order, so the monthly one that follows counts
    orders without a distinct count and combines a few rows per task.
    """
    per_order = panel.groupBy("order_year", "order_month", "order_id").agg(
        F.count("detail_id").alias("lines"),
        F.sum("line_total").alias("income"),
        F.sum("line_profit").alias("profit"),
    )
    return per_order.groupBy("order_year", "order_month").agg(
        F.count("*").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("income").cast(X.MONEY_6).alias("income"),
        F.sum("profit").cast(X.MONEY_6).alias("profit"),
    )


def monthly_performance_all_years(panel: DataFrame) -> DataFrame:
    """Income, profit, order and line counts for every month of every year, in calendar order."""
    return monthly_totals(panel).select(
        "order_year", "order_month", "orders", "lines", "income", "profit"
    ).orderBy("order_year", "order_month")


def quarterly_performance(panel: DataFrame) -> DataFrame:
    """Income, profit and margin (profit / income) per calendar quarter."""
    return (
        panel.groupBy("order_year", F.quarter("order_date").alias("quarter"))
        .agg(income(), profit())
        .withColumn("margin", X.double_ratio(F.col("profit"), F.col("income")))
        .orderBy("order_year", "quarter")
    )


def revenue_growth_yoy(panel: DataFrame) -> DataFrame:
    """Each month's income against the same month one year earlier."""
    months = panel.groupBy("order_year", "order_month").agg(income())
    previous = months.select(
        (F.col("order_year") + 1).alias("order_year"), "order_month", F.col("income").alias("prev_income")
    )
    return (
        months.join(previous, ["order_year", "order_month"], "left")
        .withColumn(
            "growth",
            X.double_ratio(F.col("income") - F.col("prev_income"), F.col("prev_income")),
        )
        .select("order_year", "order_month", "income", "prev_income", "growth")
        .orderBy("order_year", "order_month")
    )


def seasonal_peak_months(panel: DataFrame) -> DataFrame:
    """Months of each year ranked by income, best first (rank 1), null income last."""
    in_year = Window.partitionBy("order_year").orderBy(F.col("income").desc_nulls_last())
    return (
        panel.groupBy("order_year", "order_month")
        .agg(income(), profit())
        .withColumn("peak_rank", F.rank().over(in_year).cast("int"))
        .orderBy("order_year", "peak_rank", "order_month")
    )


def loss_making_months(panel: DataFrame) -> DataFrame:
    """Months whose total profit is negative."""
    return (
        panel.groupBy("order_year", "order_month")
        .agg(income(), profit())
        .where(F.col("profit") < 0)
        .orderBy("order_year", "order_month")
    )


def seasonal_promotions(panel: DataFrame, hierarchy: DataFrame, min_discount: float = 0) -> DataFrame:
    """Lines, units, income and profit per month and subcategory, discounted and full-price lines apart.

    A line is discounted when its discount rate is above ``min_discount``.  Lines
    whose product has no known subcategory form a group of their own.
    """
    subcategories = hierarchy.select("product_id", "subcategory_id", "subcategory_name")
    discounted = F.col("unit_price_discount") > X.as_decimal(min_discount)
    return (
        panel.where(F.col("detail_id").isNotNull())
        .join(subcategories, "product_id", "left")
        .groupBy("order_year", "order_month", "subcategory_id", "subcategory_name", discounted.alias("discounted"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("order_qty").alias("units"),
            income().cast(X.MONEY_6).alias("income"),
            profit().cast(X.MONEY_6).alias("profit"),
        )
    )


def restated_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """Months whose orders, lines, income or profit differ between two monthly tables, with both sides' figures.

    A month that one side lacks has null figures there.
    """
    figures = ["orders", "lines", "income", "profit"]
    months = ["order_year", "order_month"]
    sides = [
        rows.select(*months, F.lit(True).alias(side), *[F.col(c).alias(f"{side}_{c}") for c in figures])
        for side, rows in (("old", old), ("new", new))
    ]
    same = F.col("old").eqNullSafe(F.col("new"))
    for c in figures:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    both = sides[0].join(sides[1], months, "full").where(~same)
    return both.select(*months, *[f"{side}_{c}" for c in figures for side in ("old", "new")]).orderBy(*months)
