"""Customer metrics as SQL functions of a customer id.

``register_metric_functions`` computes every customer's metrics once (as a
set-based aggregation), stores them in the shared checkpoint folder, exposes
them as a session view and defines one SQL function per metric over it::

    SELECT customer_id, purchase_value(customer_id), discount_lines(customer_id)
    FROM customers

Each function is a correlated lookup that Spark turns into a join with the
stored metrics, so calling it over a whole table stays a distributed join
rather than a per-row query.  Registering again replaces the functions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from marginlens.operators.customers import customer_metrics
from marginlens.sources import storage
from marginlens.sources.tables import SalesTables

# name -> (SQL return type, value for an unknown customer or None for null)
METRIC_FUNCTIONS: dict[str, tuple[str, str | None]] = {
    "purchase_value": ("DOUBLE", None),
    "purchase_gap_days": ("DOUBLE", None),
    "life_span_days": ("INT", None),
    "discount_lines": ("BIGINT", "0"),
    "discount_rate_sum": ("DOUBLE", None),
    "discount_gap_days": ("DOUBLE", None),
    "discounted_spend_sum": ("DOUBLE", "0D"),
    "discounted_spend_avg": ("DOUBLE", "0D"),
    "order_count": ("BIGINT", "0"),
}


def register_metric_functions(
    t: SalesTables,
    view_name: str = "customer_metric_values",
    min_discount: Decimal | str | float = 0,
    materialize: bool = True,
) -> DataFrame:
    """Define the metric functions in the session catalog and return the metrics they read."""
    spark = t.spark
    metrics = customer_metrics(t, min_discount).select("customer_id", *METRIC_FUNCTIONS)
    if materialize:
        metrics = storage.checkpointed(metrics)
    metrics.createOrReplaceTempView(view_name)
    for name, (sql_type, empty) in METRIC_FUNCTIONS.items():
        lookup = f"(SELECT max(m.{name}) FROM {view_name} m WHERE m.customer_id = customer)"
        body = f"coalesce({lookup}, {empty})" if empty is not None else lookup
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(customer BIGINT) RETURNS {sql_type} RETURN {body}"
        )
    return metrics


def metrics_by_function(t: SalesTables) -> DataFrame:
    """Every known customer with each metric function applied to their id."""
    register_metric_functions(t)
    return t.customers.selectExpr(
        "customer_id", *[f"{name}(customer_id) AS {name}" for name in METRIC_FUNCTIONS]
    )
