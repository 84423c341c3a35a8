"""Channel and churn-risk reports on the hand-built fixture, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marginlens.operators import analytics, channels
from marginlens.sources.tables import SalesTables

from . import fixture
from .fixture import rows


@pytest.fixture(scope="module")
def t(spark) -> SalesTables:
    return fixture.build(spark)


def test_territory_performance(t):
    got = rows(
        channels.territory_performance(t),
        "territory_id", "order_year", "orders", "lines", "income", "profit", "discounted_income",
    )
    assert got == [
        (1, 2011, 1, 1, D("70"), D("20"), D("0")),
        (1, 2012, 5, 7, D("540"), D("-25"), D("460")),
        (1, 2013, 2, 2, D("40"), D("20"), D("0")),
        (1, 2014, 1, 1, D("60"), D("30"), D("0")),
    ]
    share = {r["order_year"]: r["discount_share"] for r in channels.territory_performance(t).collect()}
    assert share[2012] == pytest.approx(460 / 540)
    assert share[2011] == 0.0


def test_online_vs_offline_margin_counts_loss_lines(t):
    got = rows(channels.online_vs_offline_margin(t), "order_year", "online_order", "orders", "lines", "loss_lines")
    assert got == [(2011, True, 1, 1, 0), (2012, True, 5, 7, 5), (2013, True, 2, 2, 0), (2014, True, 1, 1, 0)]
    row_2012 = channels.online_vs_offline_margin(t).where("order_year = 2012").first()
    assert row_2012["margin"] == pytest.approx(-25 / 540)
    assert row_2012["loss_line_share"] == pytest.approx(5 / 7)


def test_channels_split_by_flag_and_keep_lineless_orders(spark):
    # order 9 (no lines) is a sales-person order in territory 2; the rest are online in territory 1
    t = fixture.build(spark)
    is_nine = F.col("order_id") == 9
    headers = t.order_headers.withColumn(
        "online_order", F.when(is_nine, F.lit(False)).otherwise(F.col("online_order"))
    ).withColumn("territory_id", F.when(is_nine, F.lit(2)).otherwise(F.col("territory_id")))
    t = t.with_tables(order_headers=headers)
    offline = channels.online_vs_offline_margin(t).where("NOT online_order").collect()
    assert [(r["order_year"], r["orders"], r["lines"], r["income"], r["margin"]) for r in offline] == [
        (2012, 1, 0, None, None)
    ]
    territory_2 = channels.territory_performance(t).where("territory_id = 2").collect()
    assert [(r["orders"], r["lines"], r["income"], r["discount_share"]) for r in territory_2] == [(1, 0, None, None)]


def test_churn_risk_against_latest_order_day(t):
    # latest order day 2014-02-04; customer 1 last ordered 2012-06-10 with one gap of 70 days
    got = rows(
        analytics.customer_churn_risk(t),
        "customer_id", "order_days", "first_order_date", "last_order_date", "mean_gap_days", "days_since_last",
    )
    assert got == [(1, 2, dt.date(2012, 4, 1), dt.date(2012, 6, 10), 70.0, 604)]
    assert analytics.customer_churn_risk(t).first()["overdue_ratio"] == pytest.approx(604 / 70)


def test_churn_risk_factor_and_as_of(t):
    # customers 2 (gap 732 days) and 4 (gap 368 days) qualify once the factor is low enough;
    # single-day customers 3 and 5 are never judged
    got = rows(analytics.customer_churn_risk(t, overdue_factor=0.2), "customer_id", "days_since_last")
    assert got == [(1, 604), (2, 172)]
    early = rows(analytics.customer_churn_risk(t, overdue_factor=1.0, as_of=dt.date(2013, 1, 1)), "customer_id")
    assert early == [(1,)]
