"""Reports on the hand-built fixture against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from marginlens.operators import cohorts, customers, losses, panels, periods
from marginlens.sources.tables import SalesTables

from . import fixture
from .fixture import rows


@pytest.fixture(scope="module")
def t(spark) -> SalesTables:
    return fixture.build(spark)


def _hierarchy(t):
    return panels.product_hierarchy(t)


def _loss_lines(t, match_on="product_id"):
    return losses.loss_lines(panels.sales_panel(t), _hierarchy(t), 2012, (4, 6), match_on)


def test_panel_sizes(t):
    assert panels.sales_panel(t).count() == 12  # 11 lines + order 9 without lines
    assert panels.product_hierarchy(t).count() == 5
    assert panels.customer_lines(t).count() == 11
    assert panels.customer_subcategories(t).count() == 10  # line 8 is unclassified


def test_panel_profit_and_current_version(t):
    panel = {r["detail_id"]: r for r in panels.sales_panel(t).collect()}
    assert panel[1]["unit_profit"] == D("-10") and panel[1]["line_profit"] == D("-30")
    assert panel[7]["unit_profit"] == D("0") and panel[8]["line_profit"] == D("-5")
    assert panel[1]["subtotal"] == D("230")  # the later version of order 1 wins
    assert panel[None]["order_id"] == 9 and panel[None]["line_total"] is None


def test_monthly_performance(t):
    panel = panels.sales_panel(t)
    assert rows(periods.monthly_performance(panel, 2011), "order_month", "income", "profit") == [(8, 70, 20)]
    assert rows(periods.monthly_performance(panel, 2013), "order_month", "income", "profit") == [
        (2, 20, 10),
        (8, 20, 10),
    ]
    assert rows(periods.monthly_performance(panel, 2014), "order_month", "income", "profit") == [(2, 60, 30)]


def test_monthly_income_rank_ties_and_null(t):
    got = rows(periods.monthly_income_rank(panels.sales_panel(t), 2012), "order_month", "income", "profit", "income_rank")
    assert got == [(4, 270, 0, 2), (6, 270, -25, 2), (9, None, None, 1)]


def test_rank_skips_after_ties(spark):
    extra_order = (10, 5, dt.datetime(2012, 11, 3), D("300"))
    extra_line = (12, 10, 101, 1, D("300"), D("0"), D("300"))
    t = fixture.build(spark, orders=fixture.ORDERS + [extra_order], lines=fixture.LINES + [extra_line])
    ranks = dict(rows(periods.monthly_income_rank(panels.sales_panel(t), 2012), "order_month", "income_rank"))
    assert ranks == {4: 2, 6: 2, 9: 1, 11: 4}


def test_year_comparisons(t):
    panel = panels.sales_panel(t)
    cols = ("order_year", "income", "profit")
    assert rows(periods.second_half_by_year(panel), *cols) == [(2012, None, None), (2013, 20, 10), (2011, 70, 20)]
    assert rows(periods.first_half_by_year(panel), *cols) == [(2012, 540, -25), (2013, 20, 10), (2014, 60, 30)]
    assert rows(periods.full_year_comparison(panel), *cols) == [(2013, 40, 20), (2012, 540, -25)]


def test_loss_lines_order_and_rows(t):
    got = rows(_loss_lines(t), "detail_id", "unit_profit")
    assert [p for _, p in got] == [-10, -10, -1, 0, 0]
    assert {d for d, _ in got[:2]} == {1, 4} and got[2][0] == 8 and {d for d, _ in got[3:]} == {7, 9}


def test_loss_groups_and_reports(t):
    groups = losses.loss_groups(_loss_lines(t))
    got = sorted(rows(groups, "product_name", "unit_profit", "qty"))
    assert got == [("City B", 0, 1), ("Helmet C", 0, 1), ("Loose D", -1, 1), ("Trail A", -10, 2)]
    top = rows(losses.top_losses(groups), "position", "product_name", "total_profit")
    assert top == [(1, "Trail A", -20), (2, "Loose D", -1), (3, "City B", 0), (4, "Helmet C", 0)]
    by_sub = rows(losses.loss_by_subcategory(groups), "category_name", "subcategory_name", "total_profit")
    assert by_sub == [("Cycles", "Trail", -20), (None, None, -1), ("Cycles", "City", 0), ("Gear", "Helmets", 0)]
    units = rows(losses.top_losses(losses.loss_groups(_loss_lines(t), "units")), "product_name", "total_profit")
    assert units == [("Trail A", -50), ("Loose D", -5), ("City B", 0), ("Helmet C", 0)]


def test_top_losses_tie_break(t):
    top3 = rows(losses.top_losses(losses.loss_groups(_loss_lines(t)), n=3), "product_name")
    assert top3 == [("Trail A",), ("Loose D",), ("City B",)]


def test_name_join_multiplies_rows(spark):
    renamed = [p if p[0] != 104 else (104, "Trail A", D("1"), 3) for p in fixture.PRODUCTS]
    t = fixture.build(spark, products=renamed)
    assert _loss_lines(t).count() == 5
    assert _loss_lines(t, "product_name").count() == 7


def test_zero_quantity_leaves_loss_reports(spark):
    lines = [(1, 1, 100, 0, D("100"), D("0.3"), D("210"))] + fixture.LINES[1:]
    t = fixture.build(spark, lines=lines)
    panel = {r["detail_id"]: r for r in panels.sales_panel(t).collect()}
    assert panel[1]["unit_profit"] is None and panel[1]["line_total"] == D("210")
    assert _loss_lines(t).count() == 4


EXPECTED_METRICS = {
    # customer: purchase_value, gap, life span, discount lines, rate sum, discount gap, paid sum, paid avg,
    #           order count, avg purchase value, lifetime value
    1: (410, 35.5, 70, 2, 0.6, 35.5, 350, 175, 3, 136.666667, 339616.666667),
    2: (90, 366.5, 732, 0, 0, None, 0, 0, 2, 45, 12072510),
    3: (130, 1, 0, 2, 0.7, 1, 110, 55, 1, 130, 0),
    4: (80, 184.5, 368, 0, 0, None, 0, 0, 2, 40, 2715840),
    5: (40, None, 0, 0, None, None, 0, 0, 1, 40, None),
    6: (None, None, None, 0, None, None, 0, 0, 0, None, None),
}
METRIC_COLUMNS = (
    "purchase_value", "purchase_gap_days", "life_span_days", "discount_lines", "discount_rate_sum",
    "discount_gap_days", "discounted_spend_sum", "discounted_spend_avg", "order_count", "avg_purchase_value",
    "lifetime_value",
)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(b)))


def test_customer_metrics(t):
    table = customers.for_every_customer(t, customers.customer_metrics(t), METRIC_COLUMNS)
    got = {r["customer_id"]: tuple(r[c] for c in METRIC_COLUMNS) for r in table.collect()}
    assert set(got) == set(EXPECTED_METRICS)
    for cid, expected in EXPECTED_METRICS.items():
        for name, a, e in zip(METRIC_COLUMNS, got[cid], expected):
            assert _close(a, e), f"customer {cid} {name}: {a} != {e}"


def test_discount_saving(t):
    table = customers.for_every_customer(t, customers.customer_metrics(t), ("discount_saving_sum",))
    saved = dict(rows(table, "customer_id", "discount_saving_sum"))
    assert saved[1] == pytest.approx(150) and saved[3] == pytest.approx(35) and saved[2] == 0


def test_same_day_times_do_not_add_gaps(spark):
    later = [o if o[0] != 2 else (2, 1, dt.datetime(2012, 4, 1, 15, 0), D("40")) for o in fixture.ORDERS]
    t = fixture.build(spark, orders=later)
    gap = dict(rows(customers.customer_metrics(t), "customer_id", "purchase_gap_days"))
    assert gap[1] == pytest.approx(35.5)


def test_cohorts(t):
    assert sorted(rows(cohorts.discounted_customers(t), "customer_id")) == [(1,), (3,)]
    assert sorted(rows(customers.customer_panel(t, "discounted"), "customer_id")) == [(1,), (3,)]
    assert sorted(rows(customers.customer_panel(t, "undiscounted"), "customer_id")) == [(2,), (4,), (5,)]
    assert sorted(rows(customers.customer_panel(t), "customer_id")) == [(1,), (2,), (3,), (4,), (5,)]
    assert rows(cohorts.cohort_life_span(t, "discounted"), "avg_life_span_days") == [(35,)]
    assert rows(cohorts.cohort_life_span(t, "undiscounted"), "avg_life_span_days") == [(366,)]
    assert rows(cohorts.cohort_purchase_value(t, "discounted"), "avg_customer_purchase_value") == [(270.0,)]
    assert rows(cohorts.cohort_purchase_value(t, "undiscounted"), "avg_customer_purchase_value") == [(70.0,)]


SUBCATEGORY_EXPECTED = {
    # (cohort, name): purchase value, life span, lifetime value, discount lines, spend, discount gap, gap, rate sum
    ("discounted", "City"): (130, 0, 0, 2, 55, 1, 1, 0.7),
    ("discounted", "Helmets"): (316.666667, 46, 226411.111111, 2, 135, 24, 24, 0.633333),
    ("discounted", "Trail"): (410, 70, 339616.666667, 2, 175, 35.5, 35.5, 0.6),
    ("undiscounted", "City"): (90, 732, 12072510, 0, 0, None, 366.5, 0),
    ("undiscounted", "Helmets"): (83.333333, 489, 5834730, 0, 0, None, 245.166667, 0),
}


def test_subcategory_value(t):
    for cohort in ("discounted", "undiscounted"):
        report = cohorts.subcategory_customer_value(t, cohort)
        got = {r["subcategory_name"]: tuple(r[c] for c in cohorts.SUBCATEGORY_VALUE_COLUMNS[1:]) for r in report.collect()}
        expected = {name: v for (c, name), v in SUBCATEGORY_EXPECTED.items() if c == cohort}
        assert set(got) == set(expected)
        for name, values in expected.items():
            for a, e in zip(got[name], values):
                assert _close(a, e), f"{cohort} {name}: {got[name]} != {values}"


def test_no_discounts_gives_empty_cohort(spark):
    flat = [line[:5] + (D("0"),) + line[6:] for line in fixture.LINES]
    t = fixture.build(spark, lines=flat)
    assert cohorts.discounted_customers(t).count() == 0
    assert customers.customer_panel(t, "discounted").count() == 0
    assert cohorts.subcategory_customer_value(t, "discounted").count() == 0
    assert rows(cohorts.cohort_life_span(t, "discounted"), "avg_life_span_days") == [(None,)]
    assert rows(cohorts.cohort_purchase_value(t, "discounted"), "avg_customer_purchase_value") == [(None,)]
    comparison = {r["cohort"]: r for r in cohorts.discount_cohort_comparison(t).collect()}
    assert comparison["discounted"]["customers"] == 0 and comparison["discounted"]["avg_purchase_value"] is None
    assert comparison["undiscounted"]["customers"] == 5


def test_threshold_moves_customers_between_cohorts(t):
    # above 0.4 only line 9 (50%) counts: customer 1 (30% lines) leaves the cohort
    assert sorted(rows(cohorts.discounted_customers(t, "0.4"), "customer_id")) == [(3,)]
    undiscounted = customers.customer_panel(t, "undiscounted", cohort_min_discount="0.4")
    assert sorted(rows(undiscounted, "customer_id")) == [(1,), (2,), (4,), (5,)]


def test_customer_weighting(t):
    per_customer = cohorts.subcategory_customer_value(t, "discounted", weight="customers")
    helmets = {r["subcategory_name"]: r for r in per_customer.collect()}["Helmets"]
    assert _close(helmets["avg_customer_purchase_value"], (410 + 130) / 2)


def test_customer_value_by_discount_depth(t):
    # mean rate per line: customer 1 0.6/4, customer 3 0.7/3, customers 2 and 4 zero; customer 5 has no lines
    got = rows(cohorts.customer_value_by_discount_depth(t), "band_start_pct", "customers")
    assert got == [(0, 2), (15, 1), (20, 1)]
    depth = {r["band_start_pct"]: r["avg_discount_rate"] for r in cohorts.customer_value_by_discount_depth(t).collect()}
    assert depth[15] == pytest.approx(0.15)
    assert depth[20] == pytest.approx(0.7 / 3)
