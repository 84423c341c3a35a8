"""Relations that must hold between reports, whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from marginlens.operators import customers, losses, panels, periods
from marginlens.sources.tables import load_tables


def test_cohort_panels_partition_the_panel(spark, data_root):
    t = load_tables(spark, f"{data_root}/odd")
    everyone = {r[0] for r in customers.customer_panel(t).select("customer_id").collect()}
    discounted = {r[0] for r in customers.customer_panel(t, "discounted").select("customer_id").collect()}
    undiscounted = {r[0] for r in customers.customer_panel(t, "undiscounted").select("customer_id").collect()}
    assert discounted and undiscounted
    assert discounted.isdisjoint(undiscounted) and discounted | undiscounted == everyone


def test_monthly_table_agrees_with_each_year(spark, data_root):
    t = load_tables(spark, f"{data_root}/odd")
    panel = panels.sales_panel(t)
    table = periods.monthly_performance_all_years(panel)
    for year in (2011, 2013, 2014):
        one_year = periods.monthly_performance(panel, year).collect()
        from_table = table.where(F.col("order_year") == year).select("order_month", "income", "profit").collect()
        assert [tuple(r) for r in one_year] == [tuple(r) for r in from_table]


def test_loss_totals_agree(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    lines = losses.loss_lines(panels.sales_panel(t), panels.product_hierarchy(t))
    groups = losses.loss_groups(lines)
    by_sub = losses.loss_by_subcategory(groups).agg(F.sum("total_profit")).first()[0]
    direct = lines.agg(F.sum("unit_profit")).first()[0]
    assert by_sub == direct
    units = losses.loss_by_subcategory_units(lines).agg(F.sum("total_profit")).first()[0]
    assert units == lines.agg(F.sum(F.col("unit_profit") * F.col("order_qty"))).first()[0]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    t = load_tables(spark, f"{data_root}/odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(tuple(r) for r in customers.customer_panel(load_tables(spark, f"{data_root}/odd")).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(tuple(r) for r in customers.customer_panel(t).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
