"""Discount cohorts: who ever got a discount, and how they compare with everyone else.

Membership covers a customer's whole history: a customer with one
discounted line anywhere is in the discounted cohort for all their purchases.
All cohort reports derive from one customer metrics table, so a study that
runs several of them computes the metrics once (see ``plans.studies``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions import expressions as X
from marginlens.operators.customers import (
    cohort_label,
    customer_metrics,
    customer_panel,
    order_line_summary,
    restrict_to_cohort,
)
from marginlens.operators.panels import customer_subcategory_weights
from marginlens.sources.tables import SalesTables

SUBCATEGORY_VALUE_COLUMNS = (
    "subcategory_name", "avg_customer_purchase_value", "avg_life_span_days", "avg_lifetime_value",
    "avg_discount_lines", "avg_discounted_spend", "avg_discount_gap_days", "avg_purchase_gap_days",
    "avg_discount_rate_sum",
)


def discounted_customers(t: SalesTables, min_discount: Decimal | str | float = 0) -> DataFrame:
    """Distinct customers (known or not) with at least one line discounted above ``min_discount``."""
    lines = t.lines.where(F.col("unit_price_discount") > X.as_decimal(min_discount)).select("order_id")
    return t.orders.select("order_id", "customer_id").join(lines, "order_id").select("customer_id").distinct()


def cohort_life_span(t: SalesTables, cohort: str, min_discount: Decimal | str | float = 0, truncate: bool = True) -> DataFrame:
    """Mean life span of a cohort's customers, in one row; null for an empty cohort.

    The cohort is taken over every customer id with a current order, known or
    not.  The mean is truncated to whole days unless ``truncate`` is False.
    """
    metrics = customer_metrics(t, min_discount)
    members = restrict_to_cohort(metrics, cohort)
    mean = X.int_mean("life_span_days") if truncate else F.avg("life_span_days")
    return members.agg(mean.alias("avg_life_span_days"))


def stored_members(t: SalesTables, panel: DataFrame, cohort: str, min_discount: Decimal | str | float = 0) -> DataFrame:
    """A cohort's rows of a stored customer panel of all customers, whose discount lines are those above 0.

    Only another ``min_discount`` needs the order tables, to find the cohort's customers.
    """
    if Decimal(str(min_discount)) == 0:
        return restrict_to_cohort(panel.withColumn("cohort_lines", F.col("discount_lines")), cohort).drop("cohort_lines")
    if cohort == "all":
        return panel
    return panel.join(discounted_customers(t, min_discount), "customer_id", "left_semi" if cohort == "discounted" else "left_anti")


def cohort_purchase_value(
    t: SalesTables, cohort: str, min_discount: Decimal | str | float = 0, panel: DataFrame | None = None
) -> DataFrame:
    """Mean purchase value over the cohort's customer panel (``panel``, if given), in one row; null when empty."""
    members = panel if panel is not None else customer_panel(t, cohort, cohort_min_discount=min_discount)
    return members.agg(F.avg("purchase_value").alias("avg_customer_purchase_value"))


def _weighted_mean(value: str, weight: str = "w") -> Column:
    v = F.col(value)
    return F.try_divide(F.sum(v * F.col(weight)), F.sum(F.when(v.isNotNull(), F.col(weight))).cast("double"))


def _weighted_int_mean(value: str, weight: str = "w") -> Column:
    v = F.col(value)
    return X.truncated_ratio(F.sum(v * F.col(weight)), F.sum(F.when(v.isNotNull(), F.col(weight))))


def subcategory_customer_value(
    t: SalesTables,
    cohort: str,
    min_discount: Decimal | str | float = 0,
    weight: str = "lines",
    panel: DataFrame | None = None,
) -> DataFrame:
    """Per subcategory name, means of customer metrics over the cohort's buyers.

    With ``weight="lines"`` every line a customer bought in the subcategory
    counts their metrics once (a customer weighs by their line count);
    ``weight="customers"`` counts each buying customer once.  The bridge is
    pre-aggregated to one row per (customer, subcategory) before the join, so
    a customer holding a large share of all lines adds only a few rows to it.
    Life span and discount line means are truncated to whole numbers.
    """
    if weight not in ("lines", "customers"):
        raise ValueError("weight must be 'lines' or 'customers'")
    members = panel if panel is not None else customer_panel(t, cohort, cohort_min_discount=min_discount)
    weights = customer_subcategory_weights(t).withColumn(
        "w", F.col("lines") if weight == "lines" else F.lit(1).cast("bigint")
    )
    pairs = weights.join(members, "customer_id")
    return (
        pairs.groupBy("subcategory_name")
        .agg(
            _weighted_mean("purchase_value").alias("avg_customer_purchase_value"),
            _weighted_int_mean("life_span_days").alias("avg_life_span_days"),
            _weighted_mean("lifetime_value").alias("avg_lifetime_value"),
            _weighted_int_mean("discount_lines").alias("avg_discount_lines"),
            _weighted_mean("discounted_spend_avg").alias("avg_discounted_spend"),
            _weighted_mean("discount_gap_days").alias("avg_discount_gap_days"),
            _weighted_mean("purchase_gap_days").alias("avg_purchase_gap_days"),
            _weighted_mean("discount_rate_sum").alias("avg_discount_rate_sum"),
        )
        .select(*SUBCATEGORY_VALUE_COLUMNS)
        .orderBy("subcategory_name")
    )


def subcategory_value_per_customer(t: SalesTables, min_discount: Decimal | str | float = 0) -> DataFrame:
    """Per cohort and subcategory name, true means over the distinct buying customers."""
    metrics = customer_metrics(t, cohort_min_discount=min_discount)
    known = metrics.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    pairs = customer_subcategory_weights(t).select("customer_id", "subcategory_name").join(known, "customer_id")
    return (
        pairs.groupBy(cohort_label().alias("cohort"), "subcategory_name")
        .agg(
            F.count("*").alias("customers"),
            F.avg("purchase_value").alias("avg_customer_purchase_value"),
            F.avg("life_span_days").alias("avg_life_span_days"),
            F.avg("lifetime_value").alias("avg_lifetime_value"),
            F.avg("discount_lines").alias("avg_discount_lines"),
        )
        .orderBy("cohort", "subcategory_name")
    )


def discount_cohort_comparison(t: SalesTables, min_discount: Decimal | str | float = 0) -> DataFrame:
    """Two rows, discounted and undiscounted: size, total and mean spend, life span, lifetime value, gap.

    One global aggregation computes both cohorts side by side, and ``stack``
    turns it into two rows, so an empty cohort still reports a row.
    """
    metrics = customer_metrics(t, cohort_min_discount=min_discount)
    panel = metrics.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    fields = {
        "customers": lambda c: F.count_if(c),
        "total_purchase_value": lambda c: F.sum(F.when(c, F.col("purchase_value"))),
        "avg_purchase_value": lambda c: F.avg(F.when(c, F.col("purchase_value"))),
        "avg_life_span_days": lambda c: F.avg(F.when(c, F.col("life_span_days"))),
        "avg_lifetime_value": lambda c: F.avg(F.when(c, F.col("lifetime_value"))),
        "avg_purchase_gap_days": lambda c: F.avg(F.when(c, F.col("purchase_gap_days"))),
    }
    cohorts = {"discounted": F.col("cohort_lines") > 0, "undiscounted": F.col("cohort_lines") == 0}
    wide = panel.agg(
        *[agg(cond).alias(f"{name}__{field}") for name, cond in cohorts.items() for field, agg in fields.items()]
    )
    stacked = ", ".join(
        f"'{name}', " + ", ".join(f"`{name}__{field}`" for field in fields) for name in cohorts
    )
    return wide.selectExpr(f"stack(2, {stacked}) as (cohort, {', '.join(fields)})").select(
        "cohort",
        "customers",
        F.col("total_purchase_value").cast("double").alias("total_purchase_value"),
        *[F.col(f).cast("double").alias(f) for f in list(fields)[2:]],
    )


def customer_value_by_gap_band(t: SalesTables, width: int = 50, min_discount: Decimal | str | float = 0) -> DataFrame:
    """Discounted customers grouped by ``width``-day bands of their mean discount gap."""
    panel = customer_panel(t, "discounted", cohort_min_discount=min_discount).where(
        F.col("discount_gap_days").isNotNull()
    )
    band = (F.floor(F.col("discount_gap_days") / width) * width).cast("int")
    return (
        panel.groupBy(band.alias("band_start"))
        .agg(
            F.count("*").alias("customers"),
            F.avg("lifetime_value").alias("avg_lifetime_value"),
            F.avg("purchase_value").alias("avg_purchase_value"),
            F.avg("discount_lines").alias("avg_discount_lines"),
        )
        .orderBy("band_start")
    )


def customer_value_by_discount_depth(t: SalesTables, width_pct: int = 5) -> DataFrame:
    """Known customers with lines, grouped by ``width_pct``-point bands of their mean discount rate per line.

    A customer's depth is the sum of the discount rates of all their lines over
    the number of lines, so it weighs how often and how deeply they were
    discounted together.  Per band: customers, mean depth, mean lifetime value
    and mean purchase value.  The line figures are reduced per order, then per
    customer, before they meet the customer panel in a one-to-one join.
    """
    per_order = order_line_summary(t).select("order_id", "n_lines", "rate_sum")
    depth = (
        t.orders.select("order_id", "customer_id")
        .join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("n_lines").alias("lines"), F.sum("rate_sum").alias("rate_sum"))
    )
    panel = customer_panel(t, "all").select("customer_id", "lifetime_value", "purchase_value")
    percent = (F.col("rate_sum") * 100).cast("double") / (F.col("lines") * width_pct)
    return (
        panel.join(depth, "customer_id")
        .groupBy((F.floor(percent) * width_pct).cast("int").alias("band_start_pct"))
        .agg(
            F.count("*").alias("customers"),
            F.avg(X.double_ratio(F.col("rate_sum"), F.col("lines"))).alias("avg_discount_rate"),
            F.avg("lifetime_value").alias("avg_lifetime_value"),
            F.avg("purchase_value").alias("avg_purchase_value"),
        )
        .orderBy("band_start_pct")
    )


def _latest_day(t: SalesTables):
    """The latest calendar date of all orders (one value read back)."""
    return t.orders.agg(F.max(X.calendar_day())).first()[0]


def first_discount_effect(t: SalesTables, window: int = 180) -> DataFrame:
    """Orders and spend in the ``window`` days before and after customers' first discount, by its greatest rate that day.

    Only customers whose two windows are fully observed count: they ordered at least
    ``window`` days before their first discount, and orders are known for at least as
    long after it.  Orders of the day itself are in neither window.
    """
    latest = F.lit(_latest_day(t)).cast("date")
    lines = t.lines.where(F.col("unit_price_discount") > 0)
    discounts = lines.groupBy("order_id").agg(F.max("unit_price_discount").alias("rate"))
    orders = t.orders.select("order_id", "customer_id", X.calendar_day().alias("day"), "subtotal")
    days = (
        orders.join(discounts, "order_id", "left")
        .groupBy("customer_id", "day")
        .agg(F.count("*").alias("orders"), F.sum("subtotal").alias("spend"), F.max("rate").alias("rate"))
    )
    discount_day = F.when(F.col("rate").isNotNull(), F.col("day"))
    customers = days.groupBy("customer_id").agg(
        F.min("day").alias("first"), F.min(discount_day).alias("event"), F.min_by("rate", discount_day).alias("first_discount")
    )
    observed = customers.where(
        (F.datediff("event", "first") >= window) & (F.datediff(latest, "event") >= window)
    ).select("customer_id", "event", "first_discount")
    after = F.datediff("day", "event")
    windows = {"before": after.between(-window, -1), "after": after.between(1, window)}
    per_customer = days.drop("rate").join(observed, "customer_id").groupBy("customer_id", "first_discount").agg(
        *[F.sum(F.when(inside, F.col("orders"))).alias(f"orders_{name}") for name, inside in windows.items()],
        *[F.sum(F.when(inside, F.col("spend"))).alias(f"spend_{name}") for name, inside in windows.items()],
    )
    sums = {"orders_before": "bigint", "orders_after": "bigint", "spend_before": "decimal(38,4)", "spend_after": "decimal(38,4)"}
    return (
        per_customer.groupBy("first_discount")
        .agg(F.count("*").alias("customers"), *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in sums.items()])
        .orderBy("first_discount")
    )


def customer_survival(t: SalesTables, inactive: int = 180, min_discount: Decimal | str | float = 0) -> DataFrame:
    """Product-limit estimate of how long customers keep buying, for each discount cohort.

    A customer is lost when their last order lies more than ``inactive`` days before the
    latest of all; the others are unfinished and count as at risk up to their life span
    so far.  One row for each life span at which customers were lost.
    """
    latest = F.lit(_latest_day(t)).cast("date")
    discounted = discounted_customers(t, min_discount).withColumn("cohort", F.lit("discounted"))
    lives = t.orders.groupBy("customer_id").agg(F.min(X.calendar_day()).alias("first"), F.max(X.calendar_day()).alias("last"))
    lost = (F.datediff(latest, "last") > inactive).cast("bigint")
    # one row for each cohort and number of days
    spans = (
        lives.join(discounted, "customer_id", "left")
        .groupBy(F.coalesce("cohort", F.lit("undiscounted")).alias("cohort"), F.datediff("last", "first").alias("life_span_days"))
        .agg(F.count("*").alias("customers"), F.sum(lost).alias("lost"))
    )
    longer = Window.partitionBy("cohort").orderBy(F.desc("life_span_days"))
    shorter = Window.partitionBy("cohort").orderBy("life_span_days").rowsBetween(Window.unboundedPreceding, 0)
    rows = spans.withColumn("at_risk", F.sum("customers").over(longer)).where("lost > 0")
    kept = 1 - F.col("lost") / F.col("at_risk")
    # the product of all shares so far; the last row of a cohort may leave nobody
    log = F.sum(F.when(kept > 0, F.log(kept))).over(shorter)
    survival = F.when(F.min(kept).over(shorter) > 0, F.exp(log)).otherwise(0.0)
    return rows.select("cohort", "life_span_days", "at_risk", "lost", survival.alias("survival")).orderBy("cohort", "life_span_days")
