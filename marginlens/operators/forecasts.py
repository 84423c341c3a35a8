"""Forecasts of monthly demand per subcategory and of each customer's spending, with backtests.

A subcategory's recent units give its level, growth included.  The seasons are those of
all goods together a year earlier, which are steadier than those of a single
subcategory: a month's season is its share of the units sold in the months that lie a
year before the recent ones.

A customer's spending is forecast by a linear model of what customers with such a history
spent in the latest period that was over when the forecast starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.functions import expressions as X
from marginlens.sources.storage import checkpointed
from marginlens.sources.tables import SalesTables


def _plus(month: dt.date, months: int) -> dt.date:
    n = month.year * 12 + month.month - 1 + months
    return dt.date(n // 12, n % 12 + 1, 1)


def season_factors(totals: dict[dt.date, int], cut: dt.date, horizon: int, recent: int) -> dict[dt.date, float]:
    """What each of the ``horizon`` months after ``cut`` sells for each unit of the ``recent`` months up to it.

    ``totals`` holds the units of all goods by month; only months up to ``cut`` are read.
    Without sales a year earlier every month counts as an average one.
    """
    year_before = sum(totals.get(_plus(cut, -12 - n), 0) for n in range(recent))
    factors = {}
    for ahead in range(1, horizon + 1):
        like = totals.get(_plus(cut, ahead - 12 * -(-ahead // 12)), 0)
        factors[_plus(cut, ahead)] = like / year_before if year_before > 0 else 1 / recent
    return factors


def subcategory_demand_forecast(panel: DataFrame, products: DataFrame, horizon: int = 6, recent: int = 6) -> DataFrame:
    """Units per subcategory and month: forecast and actual for the last ``horizon`` months, forecast for the next ones.

    The backtest uses nothing that was ordered in its months.  Products without a
    subcategory are left out; a subcategory without recent sales is forecast at 0.
    """
    month = F.trunc("order_date", "month")
    per_product = panel.groupBy("product_id", month.alias("month")).agg(F.sum(F.col("order_qty").cast("bigint")).alias("units"))
    per_product = checkpointed(per_product)  # a row for each product and month
    last = per_product.agg(F.max("month")).first()[0]
    demand = per_product.join(products.select("product_id", "subcategory_id").where("subcategory_id is not null"), "product_id")
    demand = checkpointed(demand.groupBy("subcategory_id", "month").agg(F.sum("units").alias("units")))
    totals = {r["month"]: r["units"] for r in demand.groupBy("month").agg(F.sum("units").alias("units")).collect()}

    parts = []
    for period, cut in (("backtest", _plus(last, -horizon)), ("future", last)) if last else ():
        factors = season_factors(totals, cut, horizon, recent)
        months = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(f).alias("factor")) for m, f in factors.items()])
        is_recent = (F.col("month") > F.lit(_plus(cut, -recent))) & (F.col("month") <= F.lit(cut))
        levels = demand.groupBy("subcategory_id").agg(F.coalesce(F.sum(F.when(is_recent, F.col("units"))), F.lit(0)).alias("level"))
        rows = levels.select("subcategory_id", "level", F.inline(months)).withColumn("period", F.lit(period))
        parts.append(rows.withColumn("forecast", F.greatest(F.col("level") * F.col("factor"), F.lit(0.0))))
    if not parts:
        return panel.sparkSession.createDataFrame(
            [], "subcategory_id int, month date, period string, units_actual bigint, units_year_before bigint, units_forecast double"
        )
    rows = parts[0].union(parts[1])
    known = F.lit(last)
    actual = demand.select("subcategory_id", "month", F.col("units").alias("actual"))
    before = demand.select("subcategory_id", F.add_months("month", 12).alias("month"), F.col("units").alias("before"))
    rows = rows.join(actual, ["subcategory_id", "month"], "left").join(before, ["subcategory_id", "month"], "left")
    return rows.select(
        "subcategory_id",
        "month",
        "period",
        F.when(F.col("month") <= known, F.coalesce("actual", F.lit(0))).cast("bigint").alias("units_actual"),
        F.when(F.add_months("month", -12) <= known, F.coalesce("before", F.lit(0))).cast("bigint").alias("units_year_before"),
        F.col("forecast").alias("units_forecast"),
    ).orderBy("subcategory_id", "month")


SPEND_SCHEMA = "period string, customer_id bigint, spend_before decimal(38,4), spend_actual decimal(38,4), spend_forecast double"
SPEND_FEATURES = ("recent", "earlier", "daily", "orders", "idle_share")


def spending_histories(t: SalesTables, cuts: list[dt.date], horizon: int) -> DataFrame:
    """For each cut and known customer with an order by then: their history up to it and what they spent after it."""
    orders = t.orders.select("customer_id", X.calendar_day().alias("day"), "subtotal")
    orders = orders.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    since = F.datediff("cut", "day")  # negative for days after the cut
    known = since >= 0

    def spend(first: int, last: int):
        return F.coalesce(F.sum(F.when(since.between(first, last), F.col("subtotal"))), F.lit(0)).cast("decimal(38,4)")

    sums = (
        orders.withColumn("cut", F.explode(F.array(*[F.lit(c) for c in cuts])))
        .groupBy("cut", "customer_id")
        .agg(
            spend(0, horizon - 1).alias("spend_before"),
            spend(-horizon, -1).alias("spend_actual"),
            spend(horizon, 2 * horizon - 1).cast("double").alias("earlier"),
            F.sum(F.when(known, F.col("subtotal"))).cast("double").alias("_total"),
            F.count_if(known).cast("double").alias("orders"),
            F.max(F.when(known, since)).alias("_first"),
            F.min(F.when(known, since)).alias("_last"),
        )
        .where("orders > 0")
    )
    return sums.select(
        "cut", "customer_id", "spend_before", "spend_actual", "earlier", "orders",
        F.col("spend_before").cast("double").alias("recent"),
        (F.col("_total") * horizon / F.greatest(F.col("_first") + 1, F.lit(horizon))).alias("daily"),
        (F.col("_last") / (F.col("_first") + 1)).alias("idle_share"),
    )


def customer_spend_forecast(t: SalesTables, horizon: int = 180) -> DataFrame:
    """What each customer will spend in ``horizon`` days, from the last order day and, as a backtest, ``horizon`` days earlier.

    The model for a cut is fitted on the ``horizon`` days that end with it, so the backtest
    uses no later order.  Where no customer is old enough to learn from, the forecast is
    the spending of the days before.
    """
    last = t.orders.join(t.customers, "customer_id", "left_semi").agg(F.max(X.calendar_day())).first()[0]
    if last is None:
        return t.spark.createDataFrame([], SPEND_SCHEMA)
    cuts = [last - dt.timedelta(days=n * horizon) for n in (2, 1, 0)]
    histories = checkpointed(spending_histories(t, cuts, horizon))
    rows = VectorAssembler(inputCols=list(SPEND_FEATURES), outputCol="features").transform(histories)
    rows = rows.withColumn("label", F.col("spend_actual").cast("double"))
    parts = []
    for period, learned, cut in (("backtest", *cuts[:2]), ("future", *cuts[1:])):
        known, asked = rows.where(F.col("cut") == F.lit(learned)), rows.where(F.col("cut") == F.lit(cut))
        if known.isEmpty():
            forecast = asked.withColumn("prediction", F.col("recent"))
        else:
            forecast = LinearRegression(regParam=0.01, elasticNetParam=0.0, solver="normal").fit(known).transform(asked)
        actual = F.col("spend_actual") if period == "backtest" else F.lit(None)
        parts.append(
            forecast.select(
                F.lit(period).alias("period"), "customer_id", "spend_before", actual.cast("decimal(38,4)").alias("spend_actual"),
                F.greatest("prediction", F.lit(0.0)).alias("spend_forecast"),
            )
        )
    return parts[0].union(parts[1])
