"""Reports over stored panels equal those over the raw tables, and read the panel alone."""

from __future__ import annotations

import pytest

from marginlens.plans import jobs

from .helpers import assert_rows_match


def _same(actual, expected):
    assert_rows_match(actual.columns, [tuple(r) for r in actual.collect()], expected.columns, [tuple(r) for r in expected.collect()])


@pytest.fixture(scope="module")
def stored(spark, data_root, tmp_path_factory):
    location, root = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("panels"))
    jobs.sales_panel(spark, location, f"{root}/sales")
    jobs.customer_panel_all(spark, location, f"{root}/customers")
    return location, f"{root}/sales", f"{root}/customers"


@pytest.mark.parametrize("name", ["loss_lines", "loss_groups", "top_loss_products", "loss_by_subcategory", "loss_by_subcategory_units"])
def test_loss_reports_over_a_stored_sales_panel(spark, stored, name):
    location, sales, _ = stored
    report = getattr(jobs, name)
    found = report(spark, location, panel=sales)
    _same(found, report(spark, location))
    files = found.inputFiles()
    assert not any("order_details" in f or "order_headers" in f for f in files)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan  # other years are not read


@pytest.mark.parametrize("min_discount", [0, "0.1"])
@pytest.mark.parametrize("cohort", ["discounted", "undiscounted"])
def test_cohort_reports_over_a_stored_customer_panel(spark, stored, cohort, min_discount):
    location, _, customers = stored
    for name in (f"purchase_value_{cohort}", f"subcategory_value_{cohort}"):
        report = getattr(jobs, name)
        _same(report(spark, location, min_discount, panel=customers), report(spark, location, min_discount))
    if min_discount == 0:
        files = getattr(jobs, f"purchase_value_{cohort}")(spark, location, panel=customers).inputFiles()
        assert files and all(f.removeprefix("file://").startswith(customers) for f in files)
