"""What discounts bring: promotion days against ordinary ones, discounted customers against similar ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions import expressions as X
from marginlens.sources.storage import checkpointed
from marginlens.sources.tables import SalesTables

UPLIFT_SCHEMA = (
    "promotion_day date, subcategory_id int, units bigint, profit decimal(38,6), baseline_units decimal(38,6), "
    "baseline_profit decimal(38,6), net_units decimal(38,6), net_profit decimal(38,6)"
)
BASELINE_DAYS = [*range(-28, -7), *range(8, 29)]
AFTER_DAYS = range(1, 8)


def promotion_uplift(t: SalesTables, panel: DataFrame, share: Decimal | str = "0.9") -> DataFrame:
    """What each promotion day sold beyond ordinary days, less the dip in the week after it, by subcategory.

    On a promotion day at least ``share`` of all lines are discounted.  Ordinary days lie
    one to four weeks to either side; other promotion days, and days before the first or
    after the last order, count neither as ordinary nor as after.
    """
    sums = {
        "lines": F.count("*"),
        "discounted": F.count_if(F.col("unit_price_discount") > 0),
        "units": F.sum(F.col("order_qty").cast("bigint")),
        "profit": F.sum("line_profit"),
    }
    lines = panel.where(F.col("detail_id").isNotNull())
    per_product = lines.groupBy(X.calendar_day().alias("day"), "product_id").agg(*[v.alias(k) for k, v in sums.items()])
    sales = checkpointed(  # a row for each day and subcategory
        per_product.join(t.per_product(t.products.select("product_id", "subcategory_id")), "product_id", "left")
        .groupBy("day", "subcategory_id")
        .agg(*[F.sum(name).alias(name) for name in sums])
    )
    is_promotion = F.sum("discounted") >= X.as_decimal(share) * F.sum("lines")
    # the calendar bounds what is read back here: one date for each promotion day
    promotions = {r["day"] for r in sales.groupBy("day").agg(is_promotion.alias("p")).where("p").select("day").collect()}
    if not promotions:
        return t.spark.createDataFrame([], UPLIFT_SCHEMA)
    first, last = t.orders.agg(F.min(X.calendar_day()), F.max(X.calendar_day())).first()

    def ordinary(day: dt.date, offsets) -> list[dt.date]:
        days = (day + dt.timedelta(days=n) for n in offsets)
        return [d for d in days if first <= d <= last and d not in promotions]

    roles, counts = [], []
    for day in sorted(promotions):
        baseline, after = ordinary(day, BASELINE_DAYS), ordinary(day, AFTER_DAYS)
        roles += [(day, day, "on"), *[(day, d, "baseline") for d in baseline], *[(day, d, "after") for d in after]]
        counts.append((day, len(baseline), len(after)))
    roles = t.spark.createDataFrame(roles, "promotion_day date, day date, role string")
    days = [F.struct(*[F.lit(v).alias(n) for v, n in zip(c, ("promotion_day", "n_baseline", "n_after"))]) for c in counts]

    def total(name: str, role: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("role") == role, F.col(name))), F.lit(0)).alias(f"{name}_{role}")

    near = (
        sales.join(F.broadcast(roles), "day")
        .groupBy("promotion_day", F.col("subcategory_id").alias("_subcategory"))
        .agg(*[total(name, role) for name in ("units", "profit") for role in ("on", "baseline", "after")])
    )
    rows = sales.select("subcategory_id").distinct().select("subcategory_id", F.inline(F.array(*days)).alias("_day", "n_baseline", "n_after"))
    rows = rows.join(near, F.col("subcategory_id").eqNullSafe(F.col("_subcategory")) & (F.col("_day") == F.col("promotion_day")), "left")

    def millionths(name: str) -> Column:
        return (F.coalesce(F.col(name), F.lit(0)) * 1_000_000).cast("decimal(30,0)")

    def net(name: str) -> Column:
        gained = (millionths(f"{name}_on") + millionths(f"{name}_after")) * F.col("n_baseline")
        return X.exact_ratio(gained - millionths(f"{name}_baseline") * (1 + F.col("n_after")), F.col("n_baseline"))

    return rows.select(
        F.col("_day").alias("promotion_day"),
        "subcategory_id",
        F.coalesce("units_on", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("profit_on", F.lit(0)).cast(X.MONEY_6).alias("profit"),
        *[X.exact_ratio(millionths(f"{name}_baseline"), F.col("n_baseline")).alias(f"baseline_{name}") for name in ("units", "profit")],
        *[net(name).alias(f"net_{name}") for name in ("units", "profit")],
    ).orderBy("promotion_day", "subcategory_id")


MATCHED_SCHEMA = (
    "band int, discounted_customers bigint, undiscounted_customers bigint, discounted_spend double, undiscounted_spend double"
)
MATCHING_FEATURES = ("orders_before", "spend_before", "days_since_first", "days_since_last")


def discount_candidates(t: SalesTables, start: dt.date, window: int) -> DataFrame:
    """Customers who had only paid full prices before ``start`` and bought in the ``window`` days from then.

    ``discounted`` tells whether any of those purchases was discounted; ``spend_after`` is
    what they ordered for in the next ``window`` days.
    """
    discounts = t.lines.groupBy("order_id").agg(F.bool_or(F.col("unit_price_discount") > 0).alias("discount"))
    orders = t.orders.select("order_id", "customer_id", X.calendar_day().alias("day"), "subtotal").join(discounts, "order_id", "left")
    day = F.datediff("day", F.lit(start))
    before, offer, after = day < 0, day.between(0, window - 1), day.between(window, 2 * window - 1)
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count_if(before).alias("orders_before"),
            F.sum(F.when(before, F.col("subtotal"))).alias("spend_before"),
            (-F.min(F.when(before, day))).alias("days_since_first"),
            (-F.max(F.when(before, day))).alias("days_since_last"),
            F.count_if(before & F.col("discount")).alias("discounts_before"),
            F.count_if(offer & F.col("discount").isNotNull()).alias("offers"),
            (F.count_if(offer & F.col("discount")) > 0).alias("discounted"),
            F.coalesce(F.sum(F.when(after, F.col("subtotal"))), F.lit(0)).alias("spend_after"),
        )
        .where("orders_before > 0 and discounts_before = 0 and offers > 0")
    )


def matched_discount_comparison(
    t: SalesTables, start: dt.date = dt.date(2013, 1, 1), window: int = 180, width: float = 0.05
) -> DataFrame:
    """Later spending of customers after their first discount, against similar customers who paid full prices.

    Similar customers had nearly the same chance of a discount, judged by a logistic
    model of their history: each band is ``width`` of that chance wide.  The row without
    a band weighs the bands that hold both kinds by their discounted customers.
    """
    people = discount_candidates(t, start, window)
    people = checkpointed(people.select("*", *[F.col(c).cast("double").alias(f"_{c}") for c in MATCHING_FEATURES]))
    if people.select("discounted").distinct().count() < 2:
        return t.spark.createDataFrame([], MATCHED_SCHEMA)
    rows = VectorAssembler(inputCols=[f"_{c}" for c in MATCHING_FEATURES], outputCol="features").transform(people)
    rows = rows.withColumn("label", F.col("discounted").cast("double"))
    model = LogisticRegression(regParam=0.0, maxIter=1000, tol=1e-12).fit(rows)
    band = F.floor(vector_to_array("probability")[1] / width).cast("int")

    kinds = {"discounted": F.col("discounted"), "undiscounted": ~F.col("discounted")}
    bands = model.transform(rows).groupBy(band.alias("band")).agg(
        *[F.count_if(kind).alias(f"{name}_customers") for name, kind in kinds.items()],
        *[F.avg(F.when(kind, F.col("spend_after").cast("double"))).alias(f"{name}_spend") for name, kind in kinds.items()],
    )
    bands = checkpointed(bands)
    weight = F.when(F.col("undiscounted_customers") > 0, F.col("discounted_customers"))
    overall = bands.agg(
        F.lit(None).cast("int").alias("band"),
        *[F.sum(f"{name}_customers").alias(f"{name}_customers") for name in kinds],
        *[F.try_divide(F.sum(F.when(weight > 0, F.col(f"{name}_spend") * weight)), F.sum(weight)).alias(f"{name}_spend") for name in kinds],
    )
    return bands.unionByName(overall).orderBy(F.asc_nulls_last("band"))
