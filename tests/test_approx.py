"""Approximate reports against exact answers computed by brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marginlens.operators import analytics, customers
from marginlens.sources.tables import load_tables


def test_distinct_customers_within_five_percent(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    approx = {(r[0], r[1]): (r[2], r[3]) for r in analytics.monthly_distinct_customers_approx(t.orders).collect()}
    exact = (
        t.orders.groupBy(F.year("order_date"), F.month("order_date"))
        .agg(F.count("*"), F.count_distinct("customer_id"))
        .collect()
    )
    assert len(exact) == len(approx)
    for year, month, orders, customers_exact in exact:
        got_orders, got_customers = approx[(year, month)]
        assert got_orders == orders
        assert abs(got_customers - customers_exact) <= 0.05 * customers_exact


def _rank_ok(values: list, value, q: float) -> bool:
    """``value`` appears in sorted ``values`` at a rank within 0.01 * n of ceil(q * n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_order_value_quantiles_rank_error(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    report = analytics.order_value_quantiles_approx(t.orders).collect()
    by_year: dict[int, list] = {}
    for r in t.orders.select(F.year("order_date").alias("y"), "subtotal").collect():
        by_year.setdefault(r["y"], []).append(r["subtotal"])
    assert len(report) == 5 * len(by_year)
    for r in report:
        values = sorted(by_year[r["order_year"]])
        assert r["orders"] == len(values)
        assert _rank_ok(values, r["value"], r["q"])


def test_lifetime_value_percentiles_rank_error(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    report = analytics.lifetime_value_percentiles_approx(t).collect()
    metrics = customers.customer_metrics(t)
    panel = metrics.join(t.customers.select("customer_id"), "customer_id", "left_semi").where(
        F.col("lifetime_value").isNotNull()
    )
    by_cohort: dict[str, list] = {}
    for r in panel.select(customers.cohort_label().alias("c"), "lifetime_value").collect():
        by_cohort.setdefault(r["c"], []).append(r["lifetime_value"])
    assert len(report) == 5 * len(by_cohort)
    for r in report:
        values = sorted(by_cohort[r["cohort"]])
        assert r["customers"] == len(values)
        assert _rank_ok(values, r["value"], r["p"])
