"""Pricing and promotion studies: hand-worked rows, and fits against plain numpy versions over all given rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginlens.operators import panels, pricing, promotions
from marginlens.plans import jobs
from marginlens.sources.tables import load_tables

from . import fixture


def _day(n: int) -> dt.datetime:
    return dt.datetime(2012, 1, 1) + dt.timedelta(days=n)


def test_loss_leader_counts_companions_and_later_orders_once(spark):
    # product 100 costs 80; order 1 wins customer 1, whose order 2 holds it again and whose order 3 doesn't
    orders = [(1, 1, _day(0), D("80")), (2, 1, _day(5), D("80")), (3, 1, _day(9), D("30")), (4, 2, _day(1), D("20")), (5, 2, _day(3), D("50"))]
    lines = [
        (1, 1, 100, 1, D("50"), D("0"), D("50")), (2, 1, 102, 1, D("30"), D("0"), D("30")),
        (3, 2, 100, 1, D("50"), D("0"), D("50")), (4, 2, 102, 1, D("30"), D("0"), D("30")),
        (5, 3, 102, 1, D("30"), D("0"), D("30")),
        (6, 4, 102, 1, D("20"), D("0"), D("20")), (7, 5, 100, 1, D("50"), D("0"), D("50")),
    ]
    t = fixture.build(spark, orders, lines, odd_rows=False)
    rows = [tuple(r) for r in pricing.loss_leaders(panels.sales_panel(t), t.orders).collect()]
    assert rows == [(100, "Trail A", D("-90"), 3, D("40"), 1, D("20"), D("-30"))]


def test_package_needs_its_share_of_baskets(spark):
    orders = [(n, 1, _day(n), D("1")) for n in range(4)]
    held = {0: (100, 102, 104), 1: (100, 102, 104), 2: (100, 102), 3: (102,)}
    lines = [(10 * n + i, n, p, 1, D("1"), D("0"), D("1")) for n, products in held.items() for i, p in enumerate(products)]
    t = fixture.build(spark, orders, lines, odd_rows=False)
    rows = pricing.package_deals(t, panels.product_hierarchy(t), main=1, extra=2, min_share="0.5").collect()
    assert [tuple(r)[:4] for r in rows] == [(100, 102, None, 3), (100, 102, 104, 2), (100, 104, None, 2)]
    assert rows[1].lift == pytest.approx((2 / 4) / (3 / 4 * 4 / 4 * 2 / 4))
    # list prices are twice the costs of 80, 10 and 1
    assert (rows[1].list_total, rows[1].max_discount) == (D("182"), pytest.approx(1 - 1.1 / 2))


def test_elasticity_equals_least_squares_with_a_dummy_for_each_product_and_month(spark, data_root):
    location = f"{data_root}/sf0.01"
    t = load_tables(spark, location)
    lines = panels.sales_panel(t).where("order_qty > 0 and line_total > 0 and standard_cost is not null")
    sums = lines.join(t.products.select("product_id", "subcategory_id"), "product_id").groupBy(
        "subcategory_id", "product_id", "order_year", "order_month"
    )
    cells = defaultdict(list)
    for r in sums.agg(F.sum("order_qty").alias("units"), F.sum("line_total").alias("paid")).collect():
        cells[r.subcategory_id].append((r.product_id, (r.order_year, r.order_month), float(r.units), float(r.paid)))
    got = {r.subcategory_id: r.elasticity for r in jobs.price_response_study(spark, location).collect()}
    assert set(got) == set(cells)
    for subcategory, rows in cells.items():
        columns = [np.log([paid / units for *_, units, paid in rows])]
        for part in (0, 1):
            columns += [[float(r[part] == value) for r in rows] for value in sorted({r[part] for r in rows})]
        design = np.array(columns).T
        if np.linalg.matrix_rank(design) == np.linalg.matrix_rank(design[:, 1:]):
            assert got[subcategory] is None
            continue
        fit, *_ = np.linalg.lstsq(design, np.log([r[2] for r in rows]), rcond=None)
        assert got[subcategory] == pytest.approx(fit[0], rel=1e-6, abs=1e-8)


def test_one_price_determines_no_elasticity(spark):
    rows = [(1, 5, dt.datetime(2012, m, 1), m, D(20 * m)) for m in range(1, 7)]
    lines = spark.createDataFrame(
        rows, "subcategory_id int, product_id bigint, order_date timestamp_ntz, order_qty int, line_total decimal(38,6)"
    )
    assert pricing.price_elasticities(lines).collect()[0].elasticity is None


def test_matched_bands_equal_a_plain_logistic_fit(spark, data_root):
    location = f"{data_root}/sf0.1"
    people = promotions.discount_candidates(load_tables(spark, location), dt.date(2013, 1, 1), 180).toPandas()
    x = people[list(promotions.MATCHING_FEATURES)].astype(float).to_numpy()
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / x.std(axis=0)])
    y = people["discounted"].to_numpy(dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    people["band"] = np.floor(1 / (1 + np.exp(-x @ beta)) / 0.05).astype(int)
    rows = jobs.matched_discount_comparison(spark, location).collect()
    overall, bands = rows[-1], {r.band: r for r in rows[:-1]}
    # a score within rounding of a band's edge may fall to either side
    expected = people.groupby("band")["discounted"].agg(["sum", "size"])
    assert sum(abs(bands[b].discounted_customers - n) if b in bands else n for b, n in expected["sum"].items()) <= 2
    assert (overall.band, overall.discounted_customers) == (None, int(y.sum()))
    both = [r for r in bands.values() if r.discounted_customers and r.undiscounted_customers]
    weight = sum(r.discounted_customers for r in both)
    assert overall.undiscounted_spend == pytest.approx(sum(r.undiscounted_spend * r.discounted_customers for r in both) / weight)


def test_no_comparison_without_discounted_customers(spark):
    t = fixture.build(spark)
    assert jobs.promotions.matched_discount_comparison(t, dt.date(2030, 1, 1)).collect() == []
