"""Cost timeline, profit drivers, discount effect, survival, yearly panels and restatements on rows worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from marginlens.functions import expressions as X
from marginlens.operators import cohorts, costs, panels, snapshots
from marginlens.plans import studies
from marginlens.sources import ingest, schemas

from . import fixture


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _entry(cost_id, product_id, start, end, cost, written="2012-01-01"):
    return (cost_id, product_id, day(start), end and day(end), D(cost), day(written))


HISTORY = [
    _entry(1, 100, "2011-01-01", None, "70"),
    _entry(1, 100, "2011-01-01", None, "75", "2012-02-01"),  # corrected
    _entry(2, 100, "2012-06-01", "2012-08-31", "90"),
    _entry(2, 100, "2012-06-01", "2012-08-31", "90"),  # copied
    _entry(3, 101, "2012-01-01", "2012-12-31", "60"),
    _entry(4, 101, "2012-01-01", None, "55"),  # displaces entry 3
    _entry(5, 102, "2012-05-01", "2012-04-01", "9"),
    _entry(6, 102, "2012-05-01", None, "-1"),
    _entry(7, 999, "2012-05-01", None, "1"),
]


def _checked(spark):
    return ingest.check_cost_history(spark.createDataFrame(HISTORY, schemas.PRODUCT_COST_HISTORY), fixture.build(spark).products)


def test_cost_timeline_has_no_overlaps_and_bad_entries_a_reason(spark):
    checked = _checked(spark)
    clean = sorted(fixture.rows(checked.clean, "cost_id", "product_id", "valid_from", "valid_to", "standard_cost"))
    assert clean == [
        (1, 100, dt.date(2011, 1, 1), dt.date(2012, 5, 31), D("75")),
        (2, 100, dt.date(2012, 6, 1), dt.date(2012, 8, 31), D("90")),
        (4, 101, dt.date(2012, 1, 1), None, D("55")),
    ]
    assert sorted(fixture.rows(checked.quarantine, "cost_id", "reject_reason")) == [
        (3, "displaced by an entry with the same start"),
        (5, "ends before it starts"),
        (6, "negative standard_cost"),
        (7, "unknown product_id"),
    ]


def test_lines_take_the_cost_of_their_day(spark):
    t = fixture.build(spark)
    priced = costs.panel_at_cost_in_force(t, _checked(spark).clean).where("detail_id is not null")
    found = {r.detail_id: (r.standard_cost, r.line_profit, r.current_line_profit) for r in priced.collect()}
    assert len(found) == len(fixture.LINES)
    assert found[1] == (D("75"), D("-15"), D("-30"))  # 3 units for 210 on 2012-04-01
    assert found[4] == (D("90"), D("-40"), D("-20"))  # 2 units for 140 on 2012-06-10
    assert found[5][0] == D("50")  # sold in 2011, before the first entry
    assert found[2] == (D("10"), D("10"), D("10"))


def test_effects_are_rounded_once_half_away_from_zero(spark):
    cases = {(4_999_999_999_999, 10**13): "0", (1, 2): "0.000001", (-1, 2): "-0.000001", (-7, 3): "-0.000002", (10, 5): "0.000002"}
    rows = spark.createDataFrame([(D(n), d) for n, d in cases], "n decimal(38,0), d bigint")
    found = rows.select(X.exact_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    assert [r.r for r in found] == [D(expected) for expected in cases.values()]


def test_profit_drivers_add_up(spark):
    t = fixture.build(spark)
    priced = costs.panel_at_cost_in_force(t, _checked(spark).clean)
    rows = {r.product_id: r for r in costs.profit_change_drivers(priced, (2012, 2013)).collect()}
    helmet = rows[102]  # 4 units for 70 in 2012, 2 units for 40 in 2013, at a cost of 10
    assert (helmet.units_0, helmet.units_1, helmet.profit_change) == (4, 2, D("-10"))
    assert (helmet.volume_effect, helmet.price_effect, helmet.cost_effect, helmet.assortment_effect) == (D("-15"), D("5"), 0, 0)
    assert rows[100].assortment_effect == rows[100].profit_change == D("55")


def _tables(spark):
    orders = [
        (1, 1, day("2012-01-01"), D("10")),
        (2, 1, day("2012-01-20"), D("20")),
        (3, 1, day("2012-02-10"), D("30")),
        (4, 1, day("2012-03-01"), D("40")),
        (5, 1, day("2012-06-01"), D("50")),
        (6, 2, day("2012-01-01"), D("60")),
        (7, 2, day("2012-05-20"), D("70")),  # too late to see what follows
        (8, 3, day("2012-01-05"), D("80")),
    ]
    lines = [
        (1, 3, 102, 1, D("20"), D("0.1"), D("18")),
        (2, 3, 102, 1, D("20"), D("0.2"), D("16")),
        (3, 7, 102, 1, D("20"), D("0.5"), D("10")),
    ]
    return fixture.build(spark, orders=orders, lines=lines, odd_rows=False)


def test_first_discount_counts_observed_windows_only(spark):
    found = cohorts.first_discount_effect(_tables(spark), window=30).collect()
    assert [tuple(r) for r in found] == [(D("0.2"), 1, 1, 1, D("20"), D("40"))]


def test_survival_counts_active_customers_as_unfinished(spark):
    found = cohorts.customer_survival(_tables(spark), inactive=10).collect()
    # customer 1 is active after 152 days; 2 is lost after 140, and 3 at once
    assert [tuple(r) for r in found] == [("discounted", 140, 2, 1, 0.5), ("undiscounted", 0, 1, 1, 0.0)]


def test_customers_move_between_cohorts_from_year_to_year(spark):
    found = snapshots.cohort_transitions(snapshots.yearly_customer_panels(fixture.build(spark)))
    assert [tuple(r) for r in found.collect()] == [
        (2011, "none", "undiscounted", 1, 0.0, 70.0),
        (2012, "none", "discounted", 2, 0.0, 540.0),
        (2012, "none", "undiscounted", 1, 0.0, 40.0),
        (2012, "undiscounted", "undiscounted", 1, 70.0, 70.0),
        (2013, "discounted", "discounted", 2, 540.0, 540.0),
        (2013, "none", "undiscounted", 1, 0.0, 20.0),
        (2013, "undiscounted", "undiscounted", 2, 110.0, 130.0),
        (2014, "discounted", "discounted", 2, 540.0, 540.0),
        (2014, "undiscounted", "undiscounted", 3, 150.0, 210.0),
    ]


def test_restated_months_and_a_repeated_run(spark, scratch):
    t = fixture.build(spark)
    late = fixture.detail_row(20, 4, 102, 1, D("20"), D("0"), D("20"), day("2014-06-01"))
    late_line = spark.createDataFrame([late], schemas.ORDER_DETAILS)
    t = t.with_tables(order_details=t.order_details.unionByName(late_line))
    cutoff = day("2014-03-01")
    expected = [(2011, 8, 1, 1, 1, 2, D("70"), D("90"), D("20"), D("30"))]
    for _ in range(2):
        assert [tuple(r) for r in studies.restated_monthly_reports(t, scratch, cutoff).collect()] == expected
    assert studies.restated_monthly_reports(t, scratch, day("2020-01-01")).count() == 0


def test_sales_study_keeps_rejected_rows_with_their_reason(spark, scratch):
    t = fixture.build(spark)
    bad = fixture.detail_row(30, 4, 102, -1, D("20"), D("0"), D("20"), day("2014-06-01"))
    t = t.with_tables(order_details=t.order_details.unionByName(spark.createDataFrame([bad], schemas.ORDER_DETAILS)))
    studies.sales_profitability_study(t, scratch)
    rejected = spark.read.parquet(f"{scratch}/order_details_quarantine")
    assert fixture.rows(rejected, "detail_id", "reject_reason") == [(30, "negative order_qty")]
    assert spark.read.parquet(f"{scratch}/order_headers_quarantine").count() == 0
    assert panels.SALES_PANEL_COLUMNS[0] in spark.read.parquet(f"{scratch}/sales_panel").columns
