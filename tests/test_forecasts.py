"""The demand forecast on months worked out by hand, and its backtest on the given tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marginlens.operators.forecasts import customer_spend_forecast, season_factors, subcategory_demand_forecast
from marginlens.plans import jobs

from . import fixture


def _panel(spark, sales):
    rows = [(product, dt.datetime(year, month, 3), units) for (product, year, month), units in sales.items()]
    return spark.createDataFrame(rows, "product_id bigint, order_date timestamp_ntz, order_qty int")


# Made up: product 1 sells 10 a month in 2012 but 40 in January and February, and twice as much in 2013.
SALES = {(1, year, month): (40 if month < 3 else 10) * scale for year, scale in ((2012, 1), (2013, 2)) for month in range(1, 13)}


def test_forecast_follows_level_and_season(spark):
    products = spark.createDataFrame([(1, 7), (2, None), (3, 8)], "product_id bigint, subcategory_id int")
    panel = _panel(spark, SALES | {(2, 2013, 5): 99, (3, 2012, 2): 5})
    rows = {(r.subcategory_id, r.month): r for r in subcategory_demand_forecast(panel, products, horizon=2, recent=4).collect()}
    assert len(rows) == 2 * 4
    # 4 recent months sold 80; the same months a year earlier 40, and January a year earlier 80
    january = rows[7, dt.date(2014, 1, 1)]
    assert (january.period, january.units_actual, january.units_year_before) == ("future", None, 80)
    assert january.units_forecast == pytest.approx(80 * 80 / 40)
    # up to October: 80 in the recent months, 40 a year earlier, and 10 in November 2012
    november = rows[7, dt.date(2013, 11, 1)]
    assert (november.period, november.units_actual, november.units_year_before) == ("backtest", 20, 10)
    assert november.units_forecast == pytest.approx(80 * 10 / 40)
    assert rows[8, dt.date(2013, 12, 1)].units_forecast == 0


def test_backtest_does_not_see_its_own_months(spark):
    products = spark.createDataFrame([(1, 7)], "product_id bigint, subcategory_id int")
    changed = SALES | {(1, 2013, 11): 5000, (1, 2013, 12): 1}

    def forecast(sales):
        rows = subcategory_demand_forecast(_panel(spark, sales), products, horizon=2).where("period = 'backtest'")
        return {r.month: r.units_forecast for r in rows.collect()}

    assert forecast(SALES) == forecast(changed)


def test_months_without_a_year_before_count_as_average():
    assert season_factors({dt.date(2013, 1, 1): 5}, dt.date(2013, 1, 1), 2, 4) == {dt.date(2013, 2, 1): 0.25, dt.date(2013, 3, 1): 0.25}


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_backtest_beats_the_year_before(spark, data_root, dataset):
    tested = jobs.subcategory_demand_forecast(spark, f"{data_root}/{dataset}").where("period = 'backtest'")
    errors = [F.sum(F.abs(F.col(c) - F.col("units_actual"))) for c in ("units_forecast", "units_year_before")]
    ours, year_before = tested.agg(*errors).first()
    assert ours < 0.8 * year_before


def test_spending_forecast_beats_past_spending_and_the_mean(spark, data_root):
    rows = jobs.customer_spend_forecast(spark, f"{data_root}/sf0.1").where("period = 'backtest'")
    mean = rows.agg(F.avg(F.col("spend_before").cast("double"))).first()[0]
    errors = [F.sum(F.pow(F.col("spend_actual").cast("double") - c, 2)) for c in (F.col("spend_forecast"), F.col("spend_before").cast("double"), F.lit(mean))]
    ours, before, flat = rows.agg(*errors).first()
    assert ours < 0.8 * min(before, flat)


def test_spending_backtest_does_not_see_later_orders(spark):
    def forecast(extra):
        orders = [(n, n % 5, dt.datetime(2012, 1, 1) + dt.timedelta(days=7 * n), n * 3 % 11) for n in range(60)] + extra
        t = fixture.build(spark, [(*o[:3], D(o[3])) for o in orders], [], customers=range(5), odd_rows=False)
        rows = customer_spend_forecast(t, horizon=60).collect()
        assert all(r.spend_forecast >= 0 for r in rows)
        assert {r.spend_actual is None for r in rows if r.period == "future"} == {True}
        return {r.customer_id: r.spend_forecast for r in rows if r.period == "backtest"}

    last_day = dt.datetime(2012, 1, 1) + dt.timedelta(days=7 * 59)
    assert forecast([]) == pytest.approx(forecast([(99, 2, last_day - dt.timedelta(days=3), 5000)]))
