"""Per-customer value and discount metrics, computed set-based for all customers at once.

A line is *discounted* when its ``unit_price_discount`` is above
``min_discount`` (default 0).  The metrics are

* ``purchase_value``       - sum of order subtotals (as a double)
* ``order_count``          - number of orders
* ``avg_purchase_value``   - mean order subtotal
* ``life_span_days``       - days from the first to the last order day
* ``purchase_gap_days``    - mean gap between the distinct days of orders that
                             have lines, the first day counting as a gap of 1
* ``discount_gap_days``    - the same over days with a discounted line
* ``discount_lines``       - number of discounted lines
* ``discount_rate_sum``    - sum of the discount rates over all lines
* ``discounted_spend_sum`` / ``_avg`` - amount paid on discounted lines
* ``discount_saving_sum`` / ``_avg``  - amount those discounts saved
* ``lifetime_value``       - avg_purchase_value * purchase_gap_days * life_span_days

The gaps of sorted distinct days telescope, so their mean equals
``(last_day - first_day + 1) / number_of_days``; no per-customer window
(which would put a very active customer's whole history in one task) is
needed.  Everything is two partial-aggregation steps: per (customer, day),
then per customer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions import expressions as X
from marginlens.sources.tables import SalesTables

PANEL_SCHEMA = (
    "customer_id bigint, purchase_value double, purchase_gap_days double, life_span_days int, "
    "lifetime_value double, discount_lines bigint, discount_gap_days double, discount_rate_sum double, "
    "discounted_spend_avg double, discounted_spend_sum double"
)
PANEL_COLUMNS = (
    "customer_id", "purchase_value", "purchase_gap_days", "life_span_days", "lifetime_value",
    "discount_lines", "discount_gap_days", "discount_rate_sum", "discounted_spend_avg",
    "discounted_spend_sum",
)

# Value a metric takes for a customer without qualifying rows, when it is not null.
EMPTY_VALUES = {
    "order_count": 0,
    "discount_lines": 0,
    "cohort_lines": 0,
    "discounted_spend_sum": 0.0,
    "discounted_spend_avg": 0.0,
    "discount_saving_sum": 0.0,
    "discount_saving_avg": 0.0,
}


def order_line_summary(
    t: SalesTables, min_discount: Decimal | str | float = 0, cohort_min_discount: Decimal | str | float | None = None
) -> DataFrame:
    """One row per order that has lines: line counts, discount sums and amounts.

    Lines are combined within each task before they are shuffled to their order,
    which is also where the join with the orders needs them.
    """
    discounted = F.col("unit_price_discount") > X.as_decimal(min_discount)
    cohort_threshold = min_discount if cohort_min_discount is None else cohort_min_discount
    in_cohort = F.col("unit_price_discount") > X.as_decimal(cohort_threshold)
    return t.lines.groupBy("order_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(discounted).alias("n_discounted"),
        F.count_if(in_cohort).alias("n_cohort"),
        F.sum("unit_price_discount").alias("rate_sum"),
        F.sum(F.when(discounted, X.paid_amount())).alias("paid_discounted"),
        F.sum(F.when(discounted, X.discount_saving())).alias("saved_discounted"),
    )


def _span_days(last: Column, first: Column) -> Column:
    return F.datediff(last, first)


def _mean_gap(first: Column, last: Column, days: Column) -> Column:
    # mean of the day gaps, the first day counting 1: (last - first + 1) / days
    return F.when(days > 0, (_span_days(last, first) + 1).cast("double") / days)


def customer_days(
    t: SalesTables,
    min_discount: Decimal | str | float = 0,
    cohort_min_discount: Decimal | str | float | None = None,
    include_lines: bool = True,
) -> DataFrame:
    """What each customer id ordered on each day, over all current orders."""
    orders = t.orders.select("order_id", "customer_id", X.calendar_day().alias("day"), "subtotal")
    day_aggs = [F.count("*").alias("orders"), F.sum("subtotal").alias("subtotal")]
    if include_lines:
        orders = orders.join(order_line_summary(t, min_discount, cohort_min_discount), "order_id", "left")
        day_aggs += [
            F.bool_or(F.coalesce(F.col("n_lines"), F.lit(0)) > 0).alias("has_lines"),
            F.bool_or(F.coalesce(F.col("n_discounted"), F.lit(0)) > 0).alias("has_discount"),
            F.sum("n_discounted").alias("n_discounted"),
            F.sum("n_cohort").alias("n_cohort"),
            F.sum("rate_sum").alias("rate_sum"),
            F.sum("paid_discounted").alias("paid_discounted"),
            F.sum("saved_discounted").alias("saved_discounted"),
        ]
    return orders.groupBy("customer_id", "day").agg(*day_aggs)


def summed_days(include_lines: bool = True) -> dict[str, Column]:
    """The sums over a customer's days that ``finished_metrics`` needs, by name.

    Names that begin with ``_first`` are minima and those with ``_last`` maxima; all
    others are sums.  Sums over some of a customer's days can be combined accordingly.
    """
    aggs = {
        "_subtotal": F.sum("subtotal"),
        "order_count": F.sum("orders"),
        "_first": F.min("day"),
        "_last": F.max("day"),
    }
    if include_lines:
        line_day = F.when(F.col("has_lines"), F.col("day"))
        discount_day = F.when(F.col("has_discount"), F.col("day"))
        aggs |= {
            "_first_line": F.min(line_day),
            "_last_line": F.max(line_day),
            "_line_days": F.count_if(F.col("has_lines")),
            "_first_discount": F.min(discount_day),
            "_last_discount": F.max(discount_day),
            "_discount_days": F.count_if(F.col("has_discount")),
            "discount_lines": F.coalesce(F.sum("n_discounted"), F.lit(0)),
            "cohort_lines": F.coalesce(F.sum("n_cohort"), F.lit(0)),
            "_rate_sum": F.sum("rate_sum"),
            "_paid": F.sum("paid_discounted"),
            "_saved": F.sum("saved_discounted"),
        }
    return {name: total.alias(name) for name, total in aggs.items()}


def customer_metrics(
    t: SalesTables,
    min_discount: Decimal | str | float = 0,
    cohort_min_discount: Decimal | str | float | None = None,
    include_lines: bool = True,
) -> DataFrame:
    """All metrics for every customer id that has a current order (known customer or not).

    ``cohort_lines`` counts lines above ``cohort_min_discount`` (default
    ``min_discount``) and decides cohort membership.  With
    ``include_lines=False`` only the order-based metrics are computed, which
    skips reading the lines altogether.
    """
    per_day = customer_days(t, min_discount, cohort_min_discount, include_lines)
    return finished_metrics(per_day.groupBy("customer_id").agg(*summed_days(include_lines).values()), include_lines)


def finished_metrics(sums: DataFrame, include_lines: bool = True, keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """The metrics from the sums of ``summed_days``, one row for each row of ``sums``."""
    avg_purchase = X.double_ratio(F.col("_subtotal"), F.col("order_count"))
    columns = [
        *keys,
        F.col("_subtotal").cast("double").alias("purchase_value"),
        "order_count",
        avg_purchase.alias("avg_purchase_value"),
        _span_days(F.col("_last"), F.col("_first")).alias("life_span_days"),
    ]
    if include_lines:
        purchase_gap = _mean_gap(F.col("_first_line"), F.col("_last_line"), F.col("_line_days"))
        columns += [
            purchase_gap.alias("purchase_gap_days"),
            _mean_gap(F.col("_first_discount"), F.col("_last_discount"), F.col("_discount_days")).alias(
                "discount_gap_days"
            ),
            (avg_purchase * purchase_gap * _span_days(F.col("_last"), F.col("_first"))).alias("lifetime_value"),
            "discount_lines",
            "cohort_lines",
            F.col("_rate_sum").cast("double").alias("discount_rate_sum"),
            F.coalesce(F.col("_paid").cast("double"), F.lit(0.0)).alias("discounted_spend_sum"),
            F.coalesce(X.double_ratio(F.col("_paid"), F.col("discount_lines")), F.lit(0.0)).alias(
                "discounted_spend_avg"
            ),
            F.coalesce(F.col("_saved").cast("double"), F.lit(0.0)).alias("discount_saving_sum"),
            F.coalesce(X.double_ratio(F.col("_saved"), F.col("discount_lines")), F.lit(0.0)).alias(
                "discount_saving_avg"
            ),
        ]
    return sums.select(*columns)


def for_every_customer(t: SalesTables, metrics: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per ``customers`` row with the chosen metric columns.

    Customers without orders get each metric's empty value: 0 for counts and
    discounted amounts, null otherwise.
    """
    picked = metrics.select("customer_id", *columns)
    joined = t.customers.select("customer_id").join(picked, "customer_id", "left")
    return joined.select(
        "customer_id",
        *[
            F.coalesce(F.col(c), F.lit(EMPTY_VALUES[c])).alias(c) if c in EMPTY_VALUES else F.col(c)
            for c in columns
        ],
    )


def customer_panel(
    t: SalesTables,
    cohort: str = "all",
    min_discount: Decimal | str | float = 0,
    cohort_min_discount: Decimal | str | float | None = None,
) -> DataFrame:
    """The customer panel: the nine panel metrics for every known customer who has an order.

    ``cohort`` restricts it to customers who ever had a line discounted above
    ``cohort_min_discount`` (``"discounted"``) or never did
    (``"undiscounted"``); the two cohorts partition ``"all"``.
    """
    metrics = customer_metrics(t, min_discount, cohort_min_discount)
    known = metrics.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    return restrict_to_cohort(known, cohort).select(*PANEL_COLUMNS)


def restrict_to_cohort(metrics: DataFrame, cohort: str) -> DataFrame:
    """Rows of a metrics table (with ``cohort_lines``) in the given discount cohort."""
    if cohort == "all":
        return metrics
    if cohort == "discounted":
        return metrics.where(F.col("cohort_lines") > 0)
    if cohort == "undiscounted":
        return metrics.where(F.col("cohort_lines") == 0)
    raise ValueError("cohort must be 'all', 'discounted' or 'undiscounted'")


def cohort_label(flag: str = "cohort_lines") -> Column:
    """'discounted' or 'undiscounted' from a cohort line count."""
    return F.when(F.col(flag) > 0, F.lit("discounted")).otherwise(F.lit("undiscounted"))
