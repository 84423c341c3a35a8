"""End-to-end studies: every report of one analysis, written to an output folder.

A study validates the raw tables as the ingest jobs do, stores the shared
intermediate once (the year-partitioned sales panel, the customer metrics)
and derives every report from the stored copy, so each report reads files
rather than recomputing joins, and year filters prune partitions.  Outputs
are overwritten, so rerunning a study after a failure replaces any partial
results with identical contents.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.functions import expressions as X
from marginlens.operators import cohorts, costs, customers, losses, panels, periods, snapshots
from marginlens.plans import incremental
from marginlens.sources import storage
from marginlens.sources.ingest import cleaned_tables, rejected_rows
from marginlens.sources.tables import SalesTables



def _replace(df: DataFrame, target: str, partition_by=None) -> str:
    return storage.save_table(df, target, partition_by=partition_by, mode="overwrite")


def _loss_reports(panel: DataFrame, hierarchy: DataFrame, output: str, year: int, months) -> DataFrame:
    """Write the four below-cost reports; returns the loss per subcategory."""
    spark = panel.sparkSession
    _replace(losses.loss_lines(panel, hierarchy, year, months).select(*losses.LOSS_LINE_COLUMNS), f"{output}/loss_lines")
    _replace(losses.loss_groups(spark.read.parquet(f"{output}/loss_lines")), f"{output}/loss_groups")
    groups = spark.read.parquet(f"{output}/loss_groups")
    _replace(losses.top_losses(groups), f"{output}/top_loss_products")
    _replace(losses.loss_by_subcategory(groups), f"{output}/loss_by_subcategory")
    return spark.read.parquet(f"{output}/loss_by_subcategory").orderBy(
        F.col("total_profit").asc_nulls_first(), "category_name", "subcategory_name"
    )


def historical_cost_study(t: SalesTables, timeline: DataFrame, output: str, loss_year: int = 2012, loss_months=(4, 6)) -> DataFrame:
    """The sales panel and the below-cost reports at the cost in force; returns profit per subcategory at both costs."""
    schema = f"{panels.SALES_PANEL_SCHEMA}, current_unit_profit decimal(38,6), current_line_profit decimal(38,6)"
    _replace(costs.panel_at_cost_in_force(t, timeline), f"{output}/sales_panel", ["order_year"])
    panel = storage.load_table(t.spark, f"{output}/sales_panel", schema)
    hierarchy = t.per_product(panels.product_hierarchy(t))
    _loss_reports(panel, hierarchy, output, loss_year, loss_months)
    return costs.historical_profitability(panel, hierarchy)


def sales_profitability_study(
    t: SalesTables,
    output: str,
    loss_year: int = 2012,
    loss_months=(4, 6),
    monthly_years=(2011, 2013, 2014),
    ranked_year: int = 2012,
) -> DataFrame:
    """Panels, monthly and yearly income and profit, and the below-cost reports; returns the loss per subcategory."""
    clean = cleaned_tables(t)
    for name, rows in rejected_rows(t).items():
        _replace(rows, f"{output}/{name}_quarantine")
    _replace(panels.sales_panel(clean), f"{output}/sales_panel", ["order_year"])
    _replace(panels.product_hierarchy(clean), f"{output}/product_hierarchy")
    spark = t.spark
    panel = storage.load_table(spark, f"{output}/sales_panel", panels.SALES_PANEL_SCHEMA)
    hierarchy = clean.per_product(spark.read.parquet(f"{output}/product_hierarchy"))

    for year in monthly_years:
        _replace(periods.monthly_performance(panel, year), f"{output}/monthly_performance_{year}")
    _replace(periods.monthly_income_rank(panel, ranked_year), f"{output}/monthly_income_rank_{ranked_year}")
    _replace(periods.second_half_by_year(panel), f"{output}/second_half_by_year")
    _replace(periods.first_half_by_year(panel), f"{output}/first_half_by_year")
    _replace(periods.full_year_comparison(panel), f"{output}/full_year_comparison")

    return _loss_reports(panel, hierarchy, output, loss_year, loss_months)


def customer_value_study(t: SalesTables, output: str, min_discount: Decimal | str | float = 0) -> DataFrame:
    """Cohorts, customer panels, cohort averages, and the per-subcategory comparison of both cohorts."""
    clean = cleaned_tables(t)
    spark = t.spark
    _replace(customers.customer_metrics(clean, cohort_min_discount=min_discount), f"{output}/customer_metrics")
    metrics = spark.read.parquet(f"{output}/customer_metrics")
    known = metrics.join(clean.customers.select("customer_id"), "customer_id", "left_semi")

    _replace(metrics.where(F.col("cohort_lines") > 0).select("customer_id"), f"{output}/discounted_customers")
    for cohort in ("discounted", "undiscounted"):
        members = customers.restrict_to_cohort(metrics, cohort)
        _replace(members.agg(X.int_mean("life_span_days").alias("avg_life_span_days")), f"{output}/life_span_{cohort}")
    panel_columns = list(customers.PANEL_COLUMNS)
    _replace(known.select(*panel_columns), f"{output}/customer_panel_all")
    results = []
    for cohort in ("discounted", "undiscounted"):
        panel = customers.restrict_to_cohort(known, cohort)
        _replace(panel.select(*panel_columns), f"{output}/customer_panel_{cohort}")
        stored = spark.read.parquet(f"{output}/customer_panel_{cohort}")
        _replace(
            stored.agg(F.avg("purchase_value").alias("avg_customer_purchase_value")),
            f"{output}/purchase_value_{cohort}",
        )
        value = cohorts.subcategory_customer_value(clean, cohort, min_discount, panel=stored)
        results.append(value.select(F.lit(cohort).alias("cohort"), *cohorts.SUBCATEGORY_VALUE_COLUMNS))
    combined = results[0].unionByName(results[1])
    _replace(combined, f"{output}/subcategory_value")
    return spark.read.parquet(f"{output}/subcategory_value").orderBy(
        F.when(F.col("cohort") == "discounted", 0).otherwise(1), "subcategory_name"
    )


def restated_monthly_reports(t: SalesTables, output: str, cutoff: dt.datetime) -> DataFrame:
    """Bring the sales panel stored at ``cutoff`` up to date, rewrite the period reports, and list the months that changed.

    The panel as of ``cutoff`` and its refresh are commits of one stored panel under
    ``output``, so a run that stopped goes on where it was.
    """
    store = f"{output}/sales_panel_{cutoff:%Y%m%dT%H%M%S%f}"
    panel, state = f"{store}/panel", f"{store}/state"
    incremental.refresh_sales_panel(incremental.written_by(t, cutoff), panel, state)
    current = incremental.refresh_sales_panel(t, panel, state)
    before = incremental.read_panel(t.spark, panel, state, panels.SALES_PANEL_SCHEMA, upto=cutoff)
    for report in (
        periods.monthly_performance_all_years,
        periods.quarterly_performance,
        periods.revenue_growth_yoy,
        periods.seasonal_peak_months,
        periods.loss_making_months,
    ):
        _replace(report(current), f"{output}/{report.__name__}")
    months = t.spark.read.parquet(f"{output}/{periods.monthly_performance_all_years.__name__}")
    return periods.restated_months(periods.monthly_totals(before), months)


def customer_cohort_transitions(t: SalesTables, output: str) -> DataFrame:
    """Write one customer panel for each year under ``output``; returns the moves between the discount cohorts."""
    _replace(snapshots.yearly_customer_panels(t), f"{output}/customer_panels", ["year"])
    stored = storage.load_table(t.spark, f"{output}/customer_panels", snapshots.YEARLY_PANEL_SCHEMA)
    return snapshots.cohort_transitions(stored)
