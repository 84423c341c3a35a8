"""Physical plans: built-in expressions only, no cross products, pruning reaches the stored panel."""

from __future__ import annotations

import pytest

from marginlens.operators import periods
from marginlens.plans import jobs
from marginlens.sources import storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "sales_panel_roundtrip", "monthly_income_rank", "loss_by_subcategory", "customer_panel_all",
        "subcategory_value_discounted", "discount_cohort_comparison", "subcategory_pairs_bought_together",
        "customer_monthly_retention", "late_arrival_report",
    ],
)
def test_no_python_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_year_filter_prunes_stored_panel(spark, data_root):
    panel = jobs.sales_panel(spark, f"{data_root}/sf0.001", target=storage.fresh_location(spark, "plan_test"))
    plan = _plan(periods.monthly_performance(panel, 2013))
    assert "PartitionFilters: [isnotnull(order_year" in plan and "(order_year#" in plan
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_stored_panel_refuses_overwrite(spark, data_root, scratch):
    target = f"{scratch}/panel"
    jobs.sales_panel(spark, f"{data_root}/sf0.001", target=target)
    with pytest.raises(Exception):
        jobs.sales_panel(spark, f"{data_root}/sf0.001", target=target)
    assert jobs.sales_panel(spark, f"{data_root}/sf0.001", target=target, replace=True).count() > 0
