"""Rules that the given tables hardly touch, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as D

import pytest

from marginlens.operators import panels, periods, quality
from marginlens.plans import jobs
from marginlens.sources import ingest
from marginlens.sources.tables import current_orders, distinct_lines

from . import fixture


def test_unit_profit_is_rounded_once(spark):
    # 1.000001 / 2 - 1 is exactly -0.4999995
    lines = [(1, 1, 100, 2, D("1"), D("0"), D("1.000001")), (2, 1, 100, 0, D("1"), D("0"), D("0"))]
    t = fixture.build(spark, orders=fixture.ORDERS[:1], lines=lines, products=[(100, "A", D("1"), 1)], odd_rows=False)
    found = {r.detail_id: r.unit_profit for r in panels.sales_panel(t).collect()}
    assert found == {1: D("-0.500000"), 2: None}


def test_names_are_matched_whatever_their_case(spark):
    names = ["ΟΔΟΣ", "οδοσ", " οδος", "straße", "STRASSE", "other"]
    products = spark.createDataFrame(list(enumerate(names)), "product_id long, product_name string")
    found = quality.duplicate_product_names(products).collect()
    assert [(r.name_key, r.product_ids) for r in found] == [("strasse", [3, 4]), ("οδοσ", [0, 1, 2])]


def test_an_empty_table_has_no_rows(spark):
    (row,) = quality.duplicate_row_report({"none": spark.createDataFrame([], "a int, b int")}).collect()
    assert (row.rows, row.distinct_rows, row.distinct_keys) == (0, 0, 0)


def test_promotions_are_set_against_full_price_lines(spark):
    t = fixture.build(spark)
    found = periods.seasonal_promotions(panels.sales_panel(t), panels.product_hierarchy(t)).where("order_year = 2012 and order_month = 6")
    assert sorted(fixture.rows(found, "subcategory_id", "discounted", "lines", "units", "income", "profit"), key=str) == [
        (1, True, 1, 2, D("140"), D("-20")),
        (2, True, 1, 2, D("100"), D("0")),
        (3, True, 1, 1, D("10"), D("0")),
        (None, False, 1, 5, D("20"), D("-5")),
    ]


def test_period_reports_read_only_their_years_of_a_stored_panel(spark, data_root, scratch):
    location, panel = f"{data_root}/sf0.001", f"{scratch}/panel"
    jobs.sales_panel(spark, location, target=panel)
    for job in (jobs.monthly_income_rank, jobs.second_half_by_year):
        report = job(spark, "no raw tables are read", panel=panel)
        assert report.collect() == job(spark, location).collect()
    plan = jobs.monthly_performance(spark, location, panel=panel)._jdf.queryExecution().executedPlan().toString()
    (partitions,) = [part for part in plan.split("PartitionFilters: [")[1:]]
    assert "order_year" in partitions.split("]")[0] and "order_headers" not in plan


def test_building_the_panel_removes_repeated_lines_once(spark):
    plan = panels.sales_panel(fixture.build(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Window \[row_number\(\).*\], \[detail_id", plan)) == 1


def test_lines_are_shuffled_before_copies_are_looked_for(spark, scratch):
    fixture.build(spark).order_details.write.parquet(f"{scratch}/lines")
    lines = distinct_lines(spark.read.parquet(f"{scratch}/lines"))
    assert sorted(r.detail_id for r in lines.collect()) == list(range(1, 12))
    plan = lines._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    before_shuffle = plan.split("Exchange hashpartitioning(detail_id")[-1]
    assert not re.search("Aggregate|Sort|Window", before_shuffle)


def test_lines_are_not_shuffled_to_find_their_header(spark):
    t = fixture.build(spark)
    checked = ingest.check_order_details(t.order_details, t.order_headers.where("order_id <> 2"))
    assert [(r.detail_id, r.reject_reason) for r in checked.quarantine.collect()] == [(3, "order has no header")] * 2
    assert sorted(r.detail_id for r in checked.clean.collect()) == [1, 2, *range(4, 12)]
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (checked.clean, checked.quarantine)]
    assert ["hashpartitioning(order_id" in plan for plan in plans] == [False, False]


def test_orders_are_shuffled_once_for_the_panel(spark, scratch):
    t = fixture.build(spark)
    t.order_headers.write.parquet(f"{scratch}/headers")
    panel = panels.sales_panel(t.with_tables(order_headers=spark.read.parquet(f"{scratch}/headers")))
    panel.collect()
    plan = panel._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[order_id\S*, order_date", plan)


def test_orders_and_lines_stay_in_small_tasks(spark, scratch):
    t = fixture.build(spark)
    t.order_headers.write.parquet(f"{scratch}/headers")
    t.order_details.write.parquet(f"{scratch}/lines")
    orders = current_orders(spark.read.parquet(f"{scratch}/headers"))
    lines = distinct_lines(spark.read.parquet(f"{scratch}/lines"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [df.rdd.getNumPartitions() for df in (orders, lines, orders.join(lines, "order_id"))] == [partitions] * 3
