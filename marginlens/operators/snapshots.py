"""Customer panels as they stood at the end of each year, and how customers moved between the discount cohorts.

All panels come from one pass: a customer's orders are summed by year, and the sums of
the years so far give the panel of each year.  A window over one customer holds a row
for each of their years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.operators.customers import PANEL_COLUMNS, PANEL_SCHEMA, cohort_label, customer_days, finished_metrics, summed_days
from marginlens.sources.tables import SalesTables

YEARLY_PANEL_SCHEMA = f"{PANEL_SCHEMA}, year int"


def yearly_customer_panels(t: SalesTables) -> DataFrame:
    """The customer panel of every year that has an order, over all orders up to its end, with ``year``."""
    years = [r[0] for r in t.orders.select(F.year("order_date")).distinct().orderBy(F.year("order_date")).collect()]
    sums = summed_days()
    of_year = customer_days(t).groupBy("customer_id", F.year("day").alias("from_year")).agg(*sums.values())
    so_far = Window.partitionBy("customer_id").orderBy("from_year").rowsBetween(Window.unboundedPreceding, 0)
    combine = {name: F.min if name.startswith("_first") else F.max if name.startswith("_last") else F.sum for name in sums}
    cumulated = of_year.select(
        "customer_id",
        "from_year",
        F.lead("from_year").over(Window.partitionBy("customer_id").orderBy("from_year")).alias("_next"),
        *[combine[name](name).over(so_far).alias(name) for name in sums],
    )
    # the figures stay as they are until the customer's next year with orders
    lasts = F.filter(
        F.array(*map(F.lit, years)), lambda y: (y >= F.col("from_year")) & (F.col("_next").isNull() | (y < F.col("_next")))
    )
    panels = finished_metrics(cumulated.withColumn("year", F.explode(lasts)), keys=("customer_id", "year"))
    return panels.join(t.customers.select("customer_id"), "customer_id", "left_semi").select(*PANEL_COLUMNS, "year")


def cohort_transitions(panels: DataFrame) -> DataFrame:
    """Customers by their discount cohort in each yearly panel and in the one before, with their purchase value in both.

    A customer who is new in a panel comes from cohort ``none``, with a value of 0.
    """
    before = Window.partitionBy("customer_id").orderBy("year")
    cohort = cohort_label("discount_lines")
    moves = panels.select(
        "year",
        F.coalesce(F.lag(cohort).over(before), F.lit("none")).alias("cohort_before"),
        cohort.alias("cohort_after"),
        F.coalesce(F.lag("purchase_value").over(before), F.lit(0.0)).alias("_before"),
        "purchase_value",
    )
    return (
        moves.groupBy("year", "cohort_before", "cohort_after")
        .agg(
            F.count("*").alias("customers"),
            F.sum("_before").alias("purchase_value_before"),
            F.sum("purchase_value").alias("purchase_value_after"),
        )
        .orderBy("year", "cohort_before", "cohort_after")
    )
