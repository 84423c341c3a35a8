"""Studies to read before prices change: what loss-making goods bring in, packages, and the response to price.

Each works on figures summed per order and product, product and month, or distinct
basket, so that a product, customer or order with a large share of all lines is
reduced within each task before anything is shuffled.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions import expressions as X
from marginlens.functions.joins import broadcast_if_bounded
from marginlens.sources.storage import checkpointed
from marginlens.sources.tables import SalesTables


def loss_leaders(panel: DataFrame, orders: DataFrame) -> DataFrame:
    """For each product that loses money: the profit of what is bought with it and of the customers it wins.

    A product wins a customer who bought it on the day of their first order.  Their later
    profit leaves out orders that hold the product, whose other lines are companions
    already.  It is the customer's later profit less that of the later orders with the
    product, so that no customer's orders are paired with the products that won them.
    """
    sold = checkpointed(
        panel.where(F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.max("product_name").alias("product_name"), F.sum("line_profit").alias("line_profit"))
    )
    losing = (
        sold.groupBy("product_id")
        .agg(F.max("product_name").alias("product_name"), F.sum("line_profit").alias("profit"))
        .where(F.col("profit") < 0)
    )
    zero = F.lit(0).cast(X.MONEY_6)
    days = orders.select("order_id", "customer_id", X.calendar_day().alias("day"))
    first = days.groupBy("customer_id").agg(F.min("day").alias("first_day"))
    order_profit = sold.groupBy("order_id").agg(F.coalesce(F.sum("line_profit"), zero).alias("order_profit"))
    priced = checkpointed(days.join(first, "customer_id").join(order_profit, "order_id"))

    is_later = F.col("day") > F.col("first_day")
    later = priced.where(is_later).groupBy("customer_id").agg(F.sum("order_profit").alias("all_later"))
    buyers = (
        sold.drop("product_name")
        .join(broadcast_if_bounded(losing.select("product_id")), "product_id", "left_semi")
        .join(priced, "order_id")
        .groupBy("product_id", "customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.col("order_profit") - F.coalesce("line_profit", zero)).alias("companion"),
            F.bool_or(F.col("day") == F.col("first_day")).alias("won"),
            F.sum(F.when(is_later, F.col("order_profit"))).alias("later_with_product"),
        )
    )
    later_profit = F.coalesce("all_later", zero) - F.coalesce("later_with_product", zero)
    figures = (
        buyers.join(later, "customer_id", "left")
        .groupBy("product_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("companion").cast(X.MONEY_6).alias("companion_profit"),
            F.count_if("won").alias("customers_won"),
            F.coalesce(F.sum(F.when(F.col("won"), later_profit)), zero).cast(X.MONEY_6).alias("later_profit"),
        )
    )
    total = F.col("profit") + F.col("companion_profit") + F.col("later_profit")
    return losing.join(figures, "product_id").select(
        "product_id", "product_name", "profit", "orders", "companion_profit", "customers_won", "later_profit",
        total.cast(X.MONEY_6).alias("total_profit"),
    ).orderBy("total_profit", "product_id")


def package_deals(
    t: SalesTables,
    hierarchy: DataFrame,
    main: int = 1,
    extra: int = 4,
    min_share: Decimal | str = "0.001",
    min_margin: Decimal | str = "0.10",
) -> DataFrame:
    """Packages of a product of category ``main`` with one or two of ``extra``, and the discount each can bear.

    A package must be held by ``min_share`` of all baskets.  So must then each part of
    it, which is why rare products and rare pairs go before larger packages are formed,
    and equal baskets are counted before they are taken apart.
    """
    if main == extra:
        raise ValueError("main and extra must be different categories")
    items = checkpointed(t.orders.select("order_id").join(t.lines.select("order_id", "product_id"), "order_id").distinct())
    baskets = items.select("order_id").distinct().count()
    is_frequent = F.col("orders") >= X.as_decimal(min_share) * F.lit(baskets)

    kinds = hierarchy.where(F.col("category_id").isin(main, extra))
    kinds = kinds.select("product_id", (F.col("category_id") == main).alias("is_main"))
    frequent = (
        items.join(t.per_product(kinds), "product_id").groupBy("product_id", "is_main").agg(F.count("*").alias("orders")).where(is_frequent)
    )
    frequent = checkpointed(frequent)

    def products(is_main: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(is_main, F.col("product_id"))))

    contents = (
        items.join(t.per_product(frequent.drop("orders")), "product_id")
        .groupBy("order_id")
        .agg(products(F.col("is_main")).alias("mains"), products(~F.col("is_main")).alias("extras"))
        .where((F.size("mains") > 0) & (F.size("extras") > 0))
        .groupBy("mains", "extras")
        .agg(F.count("*").alias("orders"))
    )
    by_main = checkpointed(
        contents.select(F.explode("mains").alias("main_id"), "extras", "orders")
        .groupBy("main_id", "extras")
        .agg(F.sum("orders").alias("orders"))
    )
    total = F.sum("orders").alias("orders")
    pairs = by_main.select("main_id", F.explode("extras").alias("extra_1"), "orders")
    pairs = checkpointed(pairs.groupBy("main_id", "extra_1").agg(total).where(is_frequent))
    partners = pairs.groupBy("main_id").agg(F.collect_set("extra_1").alias("partners"))
    two = (
        by_main.join(partners, "main_id")
        .select("main_id", F.array_intersect("extras", "partners").alias("extras"), "orders")
        .select("main_id", "extras", F.explode("extras").alias("extra_1"), "orders")
        .select("main_id", "extra_1", F.explode(F.filter("extras", lambda x: x > F.col("extra_1"))).alias("extra_2"), "orders")
        .groupBy("main_id", "extra_1", "extra_2")
        .agg(total)
        .where(is_frequent)
    )
    packages = pairs.withColumn("extra_2", F.lit(None).cast("bigint")).unionByName(two)

    facts = frequent.select("product_id", (F.col("orders") / baskets).alias("share"))
    facts = t.per_product(facts.join(t.products.select("product_id", "list_price", "standard_cost"), "product_id"))
    parts = ("main_id", "extra_1", "extra_2")
    for part in parts:
        packages = packages.join(facts.toDF(part, f"share_{part}", f"price_{part}", f"cost_{part}"), part, "left")
    has_two = F.col("extra_2").isNotNull()

    def combined(name: str, combine, neutral) -> Column:
        last = F.when(has_two, F.col(f"{name}_extra_2")).otherwise(F.lit(neutral))
        return combine(combine(F.col(f"{name}_main_id"), F.col(f"{name}_extra_1")), last)

    price = combined("price", lambda a, b: a + b, 0)
    least = combined("cost", lambda a, b: a + b, 0) * (1 + Decimal(str(min_margin)))
    return packages.select(
        *parts,
        "orders",
        (F.col("orders") / baskets / combined("share", lambda a, b: a * b, 1.0)).alias("lift"),
        price.cast("decimal(38,4)").alias("list_total"),
        (1 - X.double_ratio(least, price)).alias("max_discount"),
    ).orderBy(F.desc("orders"), *parts)


def _elasticity(moments):
    """The coefficient of price from one subcategory's sums of products, months taken out by least squares.

    ``moments`` holds rows (a, b, value) with a month number or ``price`` or ``units`` as a and b.
    """
    months = sorted({m["a"] for m in moments} - {"price", "units"})
    at = {name: i for i, name in enumerate([*months, "price", "units"])}
    sums = np.zeros((len(at), len(at)))
    for m in moments:
        sums[at[m["a"]], at[m["b"]]] = m["value"]
    n = len(months)
    by_month = np.linalg.pinv(sums[:n, :n], rcond=1e-10, hermitian=True) @ sums[:n, n:]
    left = sums[n, n:] - sums[:n, n] @ by_month
    # what remains of the prices must be more than the rounding of their logarithms
    if left[0] <= 1e-9 * sums[n, n] or left[0] <= 1e-20 * n:
        return None
    return float(left[1] / left[0])


def price_elasticities(lines: DataFrame) -> DataFrame:
    """Per subcategory, how the logarithm of units follows that of the price, products and months apart.

    ``lines`` has subcategory_id, product_id, order_date, order_qty and line_total.  Each
    product's own mean is taken out first.  What remains is summed to one small matrix
    for each subcategory, with a row for each month, so no task holds a subcategory.
    """
    month = F.date_format("order_date", "yyyy-MM")
    units = F.sum(F.col("order_qty").cast("bigint"))
    cells = lines.groupBy("subcategory_id", "product_id", month.alias("month")).agg(
        F.log(units.cast("double")).alias("units"), F.log(X.double_ratio(F.sum("line_total"), units)).alias("price")
    )
    per_product = cells.groupBy("subcategory_id", "product_id").agg(
        F.collect_list(F.struct("month", "units", "price")).alias("cells"),
        F.avg("units").alias("mean_units"),
        F.avg("price").alias("mean_price"),
    )

    def moment(a: Column, b: Column, value: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"), value.alias("value"))

    here, price, units_name = F.col("cell.month"), F.lit("price"), F.lit("units")
    dp, du = F.col("cell.price") - F.col("mean_price"), F.col("cell.units") - F.col("mean_units")
    months = F.transform(
        "cells", lambda c: moment(here, c["month"], (c["month"] == here).cast("double") - 1 / F.size("cells"))
    )
    others = F.array(moment(here, price, dp), moment(here, units_name, du), moment(price, price, dp * dp), moment(price, units_name, dp * du))
    solve = F.udf(_elasticity, "double")
    return (
        per_product.withColumn("cell", F.explode("cells"))
        .select("subcategory_id", F.inline(F.concat(months, others)))
        .groupBy("subcategory_id", "a", "b")
        .agg(F.sum("value").alias("value"))
        .groupBy("subcategory_id")
        .agg(solve(F.collect_list(F.struct("a", "b", "value"))).alias("elasticity"))
    )


def price_response(t: SalesTables, panel: DataFrame, min_margin: Decimal | str = "0.10") -> DataFrame:
    """Per subcategory: the elasticity of units to price, and the profit if no line were sold below its floor.

    A line's floor is its cost plus ``min_margin``.  A line below it is taken at the floor,
    with the units that the elasticity leaves at that price.
    """
    subcategories = t.per_product(t.products.select("product_id", "subcategory_id"))
    lines = panel.where((F.col("order_qty") > 0) & (F.col("line_total") > 0) & F.col("standard_cost").isNotNull())
    lines = checkpointed(
        lines.select("product_id", "order_date", "order_qty", "line_total", "standard_cost", "line_profit").join(
            subcategories, "product_id", "left"
        )
    )
    elasticities = checkpointed(price_elasticities(lines))
    cost = F.col("standard_cost") * F.col("order_qty")
    floor = cost * (1 + Decimal(str(min_margin)))
    is_below = F.col("line_total") < floor
    units_left = F.pow(X.double_ratio(floor, F.col("line_total")), F.col("elasticity"))
    at_floor = F.when(is_below, (floor - cost).cast("double") * units_left).otherwise(F.col("line_profit").cast("double"))
    known = broadcast_if_bounded(elasticities.withColumnRenamed("subcategory_id", "_subcategory"))
    names = t.subcategories_dim.select("subcategory_id", "subcategory_name")
    return (
        lines.join(known, F.col("subcategory_id").eqNullSafe(F.col("_subcategory")))
        .groupBy("subcategory_id", "elasticity")
        .agg(
            F.count_if(is_below).alias("lines_below"),
            F.sum("line_profit").cast(X.MONEY_6).alias("profit"),
            F.sum(at_floor).alias("floor_sum"),
        )
        .join(names, "subcategory_id", "left")
        .select(
            "subcategory_id", "subcategory_name", "elasticity", "lines_below", "profit",
            F.when(F.col("elasticity").isNotNull(), F.col("floor_sum")).alias("floor_profit"),
        )
        .orderBy("subcategory_id")
    )
