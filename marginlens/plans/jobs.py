"""Job entry points: each report as a function of (spark, location, parameters).

``location`` is the folder holding the raw tables (``order_headers.parquet``
and so on).  The period and loss reports read a stored sales panel instead when
``panel`` names its folder, and the reports on the value of a cohort a stored
customer panel.  Jobs that store a result take a ``target`` folder; without one
they write to a new folder under the cluster's shared checkpoint folder.
Every job returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import analytics, channels, cohorts, costs, customers, forecasts, losses, models, panels, periods, pricing, products, promotions, quality
from marginlens.functions import sql_functions
from marginlens.plans import studies
from marginlens.sources import ingest, storage
from marginlens.sources.tables import SalesTables, load_tables, read_table

SALES_PANEL_SCHEMA = panels.SALES_PANEL_SCHEMA
PRODUCT_HIERARCHY_SCHEMA = (
    "product_id bigint, product_name string, category_id int, category_name string, "
    "subcategory_id int, subcategory_name string"
)
CUSTOMER_PANEL_SCHEMA = customers.PANEL_SCHEMA
MONTHLY_TABLE_SCHEMA = (
    "order_year int, order_month int, orders bigint, lines bigint, income decimal(38,6), profit decimal(38,6)"
)


def _tables(spark: SparkSession, location: str) -> SalesTables:
    return load_tables(spark, location)


def _panel(spark: SparkSession, location: str, panel: str | None = None) -> DataFrame:
    """The sales panel stored at ``panel``, or built from the raw tables without one."""
    if panel:
        return storage.load_table(spark, panel, SALES_PANEL_SCHEMA)
    return panels.sales_panel(_tables(spark, location))


# ---------------------------------------------------------------- panels


def store_sales_panel(t: SalesTables, target: str, replace: bool = False) -> DataFrame:
    """Write the sales panel partitioned by ``order_year`` and return the stored rows."""
    storage.save_table(
        panels.sales_panel(t), target, partition_by=["order_year"], mode="overwrite" if replace else "errorifexists"
    )
    return storage.load_table(t.spark, target, SALES_PANEL_SCHEMA)


def sales_panel(spark: SparkSession, location: str, target: str | None = None, replace: bool = False) -> DataFrame:
    """Build and store the sales panel; an existing target is refused unless ``replace``."""
    target = target or storage.fresh_location(spark, "sales_panel")
    return store_sales_panel(_tables(spark, location), target, replace)


def sales_panel_roundtrip(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Store the panel year-partitioned, replace it once more, and read it back whole."""
    t = _tables(spark, location)
    target = target or storage.fresh_location(spark, "sales_panel")
    store_sales_panel(t, target)
    return store_sales_panel(t, target, replace=True)


def product_hierarchy(spark: SparkSession, location: str, target: str | None = None, replace: bool = False) -> DataFrame:
    """Build and store the product hierarchy."""
    target = target or storage.fresh_location(spark, "product_hierarchy")
    storage.save_table(
        panels.product_hierarchy(_tables(spark, location)), target, mode="overwrite" if replace else "errorifexists"
    )
    return storage.load_table(spark, target, PRODUCT_HIERARCHY_SCHEMA)


def customer_lines(spark: SparkSession, location: str) -> DataFrame:
    return panels.customer_lines(_tables(spark, location))


def customer_subcategories(spark: SparkSession, location: str) -> DataFrame:
    return panels.customer_subcategories(_tables(spark, location))


# ---------------------------------------------------------------- periods


def monthly_performance(spark: SparkSession, location: str, year: int = 2013, panel: str | None = None) -> DataFrame:
    return periods.monthly_performance(_panel(spark, location, panel), year)


def monthly_income_rank(spark: SparkSession, location: str, year: int = 2012, panel: str | None = None) -> DataFrame:
    return periods.monthly_income_rank(_panel(spark, location, panel), year)


def second_half_by_year(spark: SparkSession, location: str, years=(2011, 2013), months=(7, 12), panel: str | None = None) -> DataFrame:
    return periods.second_half_by_year(_panel(spark, location, panel), years, months)


def first_half_by_year(spark: SparkSession, location: str, years=(2012, 2014), months=(1, 6), panel: str | None = None) -> DataFrame:
    return periods.first_half_by_year(_panel(spark, location, panel), years, months)


def full_year_comparison(spark: SparkSession, location: str, years=(2012, 2013), panel: str | None = None) -> DataFrame:
    return periods.full_year_comparison(_panel(spark, location, panel), years)


def monthly_performance_all_years(
    spark: SparkSession, location: str, target: str | None = None, replace: bool = False, panel: str | None = None
) -> DataFrame:
    """Store the monthly table partitioned by year and return it."""
    target = target or storage.fresh_location(spark, "monthly_performance")
    storage.save_table(
        periods.monthly_performance_all_years(_panel(spark, location, panel)),
        target,
        partition_by=["order_year"],
        mode="overwrite" if replace else "errorifexists",
    )
    return storage.load_table(spark, target, MONTHLY_TABLE_SCHEMA).orderBy("order_year", "order_month")


def quarterly_performance(spark: SparkSession, location: str, panel: str | None = None) -> DataFrame:
    return periods.quarterly_performance(_panel(spark, location, panel))


def revenue_growth_yoy(spark: SparkSession, location: str, panel: str | None = None) -> DataFrame:
    return periods.revenue_growth_yoy(_panel(spark, location, panel))


def seasonal_peak_months(spark: SparkSession, location: str, panel: str | None = None) -> DataFrame:
    return periods.seasonal_peak_months(_panel(spark, location, panel))


def loss_making_months(spark: SparkSession, location: str, panel: str | None = None) -> DataFrame:
    return periods.loss_making_months(_panel(spark, location, panel))


def seasonal_promotion_report(
    spark: SparkSession, location: str, min_discount: Decimal | float = 0, panel: str | None = None
) -> DataFrame:
    t = _tables(spark, location)
    hierarchy = t.per_product(panels.product_hierarchy(t))
    return periods.seasonal_promotions(_panel(spark, location, panel), hierarchy, min_discount)


# ---------------------------------------------------------------- losses


def _loss_lines(spark, location, year, months, match_on="product_id", panel=None) -> DataFrame:
    t = _tables(spark, location)
    hierarchy = t.per_product(panels.product_hierarchy(t))
    return losses.loss_lines(_panel(spark, location, panel), hierarchy, year, months, match_on)


def loss_lines(spark: SparkSession, location: str, year: int = 2012, months=(4, 6), panel: str | None = None) -> DataFrame:
    return _loss_lines(spark, location, year, months, panel=panel).select(*losses.LOSS_LINE_COLUMNS)


def loss_lines_by_name(spark: SparkSession, location: str, year: int = 2012, months=(4, 6), panel: str | None = None) -> DataFrame:
    return _loss_lines(spark, location, year, months, "product_name", panel).select(*losses.LOSS_LINE_COLUMNS)


def loss_groups(
    spark: SparkSession, location: str, year: int = 2012, months=(4, 6), weight: str = "lines", panel: str | None = None
) -> DataFrame:
    return losses.loss_groups(_loss_lines(spark, location, year, months, panel=panel), weight)


def top_loss_products(
    spark: SparkSession, location: str, year: int = 2012, months=(4, 6), n: int = 10, panel: str | None = None
) -> DataFrame:
    return losses.top_losses(losses.loss_groups(_loss_lines(spark, location, year, months, panel=panel)), n)


def loss_by_subcategory(spark: SparkSession, location: str, year: int = 2012, months=(4, 6), panel: str | None = None) -> DataFrame:
    return losses.loss_by_subcategory(losses.loss_groups(_loss_lines(spark, location, year, months, panel=panel)))


def loss_by_subcategory_units(
    spark: SparkSession, location: str, year: int = 2012, months=(4, 6), panel: str | None = None
) -> DataFrame:
    return losses.loss_by_subcategory_units(_loss_lines(spark, location, year, months, panel=panel))


# ---------------------------------------------------------------- products


def category_performance_rollup(spark: SparkSession, location: str, year: int | None = None) -> DataFrame:
    t = _tables(spark, location)
    return products.category_performance_rollup(panels.sales_panel(t), panels.product_hierarchy(t), year)


def profit_by_discount_band(spark: SparkSession, location: str) -> DataFrame:
    return products.profit_by_discount_band(_panel(spark, location))


def minimum_margin_violations(spark: SparkSession, location: str, min_margin: Decimal | str = Decimal("0.10")) -> DataFrame:
    t = _tables(spark, location)
    return products.minimum_margin_violations(panels.sales_panel(t), panels.product_hierarchy(t), min_margin)


def unprofitable_products(spark: SparkSession, location: str) -> DataFrame:
    return products.unprofitable_products(_panel(spark, location))


def best_selling_products_per_period(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    return products.best_selling_products(_panel(spark, location), k)


def subcategory_pairs_bought_together(spark: SparkSession, location: str, min_orders: int = 1) -> DataFrame:
    t = _tables(spark, location)
    return products.subcategory_pairs(t.orders, t.lines, t.products_dim, t.subcategories_dim, min_orders)


# ---------------------------------------------------------------- customer metrics


def _metric(spark, location, columns, min_discount=0, include_lines=True) -> DataFrame:
    t = _tables(spark, location)
    metrics = customers.customer_metrics(t, min_discount, include_lines=include_lines)
    return customers.for_every_customer(t, metrics, columns)


def customer_purchase_value(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ("purchase_value",), include_lines=False)


def customer_order_count(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ("order_count",), include_lines=False)


def customer_avg_purchase_value(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ("avg_purchase_value",), include_lines=False)


def customer_life_span(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ("life_span_days",), include_lines=False)


def customer_purchase_frequency(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ("purchase_gap_days",))


def customer_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ("lifetime_value",))


def customer_discount_count(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return _metric(spark, location, ("discount_lines",), min_discount)


def customer_discount_rate_sum(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ("discount_rate_sum",))


def customer_discount_gap(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return _metric(spark, location, ("discount_gap_days",), min_discount)


def customer_discounted_spend_sum(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return _metric(spark, location, ("discounted_spend_sum",), min_discount)


def customer_discounted_spend_avg(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return _metric(spark, location, ("discounted_spend_avg",), min_discount)


def customer_discount_saving(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return _metric(spark, location, ("discount_saving_sum", "discount_saving_avg"), min_discount)


# ---------------------------------------------------------------- customer panels and cohorts


def store_customer_panel(t: SalesTables, target: str, replace: bool = False) -> DataFrame:
    """Write the customer panel and return the stored rows."""
    storage.save_table(customers.customer_panel(t), target, mode="overwrite" if replace else "errorifexists")
    return storage.load_table(t.spark, target, CUSTOMER_PANEL_SCHEMA)


def customer_panel_all(spark: SparkSession, location: str, target: str | None = None, replace: bool = False) -> DataFrame:
    """Build and store the customer panel for reuse by the cohort reports."""
    target = target or storage.fresh_location(spark, "customer_panel")
    return store_customer_panel(_tables(spark, location), target, replace)


def customer_panel_discounted(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return customers.customer_panel(_tables(spark, location), "discounted", cohort_min_discount=min_discount)


def customer_panel_undiscounted(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return customers.customer_panel(_tables(spark, location), "undiscounted", cohort_min_discount=min_discount)


def customer_panel_view(spark: SparkSession, location: str, name: str = "customer_panel", cache: bool = False) -> DataFrame:
    """Register the customer panel as session view ``name`` and return the view."""
    return storage.register_view(customers.customer_panel(_tables(spark, location)), name, cache)


def discounted_customers(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return cohorts.discounted_customers(_tables(spark, location), min_discount)


def life_span_discounted(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return cohorts.cohort_life_span(_tables(spark, location), "discounted", min_discount)


def life_span_undiscounted(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return cohorts.cohort_life_span(_tables(spark, location), "undiscounted", min_discount)


def _cohort_panel(spark, location, cohort, min_discount, panel) -> tuple[SalesTables, DataFrame | None]:
    """The tables, and the members of a cohort from the customer panel stored at ``panel``, if one is given."""
    t = _tables(spark, location)
    stored = storage.load_table(spark, panel, CUSTOMER_PANEL_SCHEMA) if panel else None
    return t, None if stored is None else cohorts.stored_members(t, stored, cohort, min_discount)


def purchase_value_discounted(spark: SparkSession, location: str, min_discount=0, panel: str | None = None) -> DataFrame:
    t, members = _cohort_panel(spark, location, "discounted", min_discount, panel)
    return cohorts.cohort_purchase_value(t, "discounted", min_discount, members)


def purchase_value_undiscounted(spark: SparkSession, location: str, min_discount=0, panel: str | None = None) -> DataFrame:
    t, members = _cohort_panel(spark, location, "undiscounted", min_discount, panel)
    return cohorts.cohort_purchase_value(t, "undiscounted", min_discount, members)


def subcategory_value_discounted(spark: SparkSession, location: str, min_discount=0, panel: str | None = None) -> DataFrame:
    t, members = _cohort_panel(spark, location, "discounted", min_discount, panel)
    return cohorts.subcategory_customer_value(t, "discounted", min_discount, panel=members)


def subcategory_value_undiscounted(spark: SparkSession, location: str, min_discount=0, panel: str | None = None) -> DataFrame:
    t, members = _cohort_panel(spark, location, "undiscounted", min_discount, panel)
    return cohorts.subcategory_customer_value(t, "undiscounted", min_discount, panel=members)


def subcategory_value_per_customer(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return cohorts.subcategory_value_per_customer(_tables(spark, location), min_discount)


def discount_cohort_comparison(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return cohorts.discount_cohort_comparison(_tables(spark, location), min_discount)


def customer_value_by_discount_gap_band(spark: SparkSession, location: str, width: int = 50, min_discount=0) -> DataFrame:
    return cohorts.customer_value_by_gap_band(_tables(spark, location), width, min_discount)


def first_discount_effect(spark: SparkSession, location: str, window: int = 180) -> DataFrame:
    return cohorts.first_discount_effect(_tables(spark, location), window)


def customer_survival_curves(spark: SparkSession, location: str, inactive: int = 180, min_discount=0) -> DataFrame:
    return cohorts.customer_survival(_tables(spark, location), inactive, min_discount)


def discount_depth_lifetime_value(spark: SparkSession, location: str, width_pct: int = 5) -> DataFrame:
    return cohorts.customer_value_by_discount_depth(_tables(spark, location), width_pct)


# ---------------------------------------------------------------- data quality


def order_revision_audit(spark: SparkSession, location: str) -> DataFrame:
    return quality.order_revision_audit(_tables(spark, location).order_headers)


def late_arrival_report(spark: SparkSession, location: str, lag_days: int = 30) -> DataFrame:
    return quality.late_arrival_report(_tables(spark, location), lag_days)


def orphan_orders(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphan_orders(_tables(spark, location))


def subtotal_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return quality.subtotal_reconciliation(_tables(spark, location))


def duplicate_product_names(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_product_names(_tables(spark, location).products)


def duplicate_row_report(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return quality.duplicate_row_report(
        {
            "order_headers": t.order_headers,
            "order_details": t.order_details,
            "customers": t.customers,
            "products": t.products,
        }
    )


# ---------------------------------------------------------------- analytics and models


def customer_monthly_retention(spark: SparkSession, location: str) -> DataFrame:
    return analytics.customer_monthly_retention(_tables(spark, location).orders)


def monthly_distinct_customers_approx(spark: SparkSession, location: str) -> DataFrame:
    return analytics.monthly_distinct_customers_approx(_tables(spark, location).orders)


def order_value_quantiles_approx(spark: SparkSession, location: str) -> DataFrame:
    return analytics.order_value_quantiles_approx(_tables(spark, location).orders)


def lifetime_value_percentiles_approx(spark: SparkSession, location: str, min_discount=0) -> DataFrame:
    return analytics.lifetime_value_percentiles_approx(_tables(spark, location), min_discount)


def top_customers_by_value(spark: SparkSession, location: str, k: int = 100) -> DataFrame:
    return analytics.top_customers_by_value(_tables(spark, location), k)


def customer_churn_risk(spark: SparkSession, location: str, overdue_factor: float = 3.0, as_of=None) -> DataFrame:
    return analytics.customer_churn_risk(_tables(spark, location), overdue_factor, as_of)


# ---------------------------------------------------------------- channels


def territory_performance(spark: SparkSession, location: str) -> DataFrame:
    return channels.territory_performance(_tables(spark, location))


def online_vs_offline_margin(spark: SparkSession, location: str) -> DataFrame:
    return channels.online_vs_offline_margin(_tables(spark, location))


def lifetime_value_discount_regression(spark: SparkSession, location: str) -> DataFrame:
    return models.lifetime_value_regression(_tables(spark, location))


def customer_segments_kmeans(spark: SparkSession, location: str, k: int = 4) -> DataFrame:
    return models.customer_segments(_tables(spark, location), k)


def repeat_purchase_classifier(spark: SparkSession, location: str, horizon_days: int = 180) -> DataFrame:
    return models.repeat_purchase_classifier(_tables(spark, location), horizon_days=horizon_days)


def customer_metric_sql_functions(spark: SparkSession, location: str) -> DataFrame:
    """Register the metric SQL functions and apply them to every known customer."""
    return sql_functions.metrics_by_function(_tables(spark, location))


# ---------------------------------------------------------------- ingest


def ingest_order_headers(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Validate raw headers, quarantine bad rows, keep the current version of each order."""
    return ingest.ingest_order_headers(_tables(spark, location), target or storage.fresh_location(spark, "ingest"))


def ingest_order_details(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Validate raw lines, quarantine bad ones, keep one row per line."""
    return ingest.ingest_order_details(_tables(spark, location), target or storage.fresh_location(spark, "ingest"))


def ingest_customers(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Validate the raw customer list; missing and repeated ids go to quarantine."""
    return ingest.ingest_customers(_tables(spark, location), target or storage.fresh_location(spark, "ingest"))


def ingest_product_catalogue(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Validate products and write the three catalogue tables."""
    return ingest.ingest_product_catalogue(_tables(spark, location), target or storage.fresh_location(spark, "ingest"))


def _cost_timeline(spark: SparkSession, location: str, t: SalesTables) -> DataFrame:
    return ingest.check_cost_history(read_table(spark, location, "product_cost_history"), t.products).clean


def ingest_product_cost_history(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Validate the cost history and write one timeline without overlaps for each product."""
    history = read_table(spark, location, "product_cost_history")
    target = target or storage.fresh_location(spark, "ingest")
    return ingest.ingest_product_cost_history(history, _tables(spark, location).products, target)


# ---------------------------------------------------------------- studies


def historical_cost_profitability_study(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Run the below-cost study at the costs of each order day into ``output``; returns how far current costs mislead."""
    t = _tables(spark, location)
    output = output or storage.fresh_location(spark, "historical_cost_study")
    return studies.historical_cost_study(t, _cost_timeline(spark, location, t), output)


def profit_change_drivers(spark: SparkSession, location: str, years: tuple[int, int] = (2012, 2013)) -> DataFrame:
    t = _tables(spark, location)
    return costs.profit_change_drivers(costs.panel_at_cost_in_force(t, _cost_timeline(spark, location, t)), years)


def sales_profitability_study(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Run the sales study into ``output``; returns the loss per category and subcategory."""
    output = output or storage.fresh_location(spark, "sales_study")
    return studies.sales_profitability_study(_tables(spark, location), output)


def customer_value_study(spark: SparkSession, location: str, output: str | None = None, min_discount=0) -> DataFrame:
    """Run the customer value study into ``output``; returns the per-subcategory comparison of both cohorts."""
    output = output or storage.fresh_location(spark, "customer_study")
    return studies.customer_value_study(_tables(spark, location), output, min_discount)


def restated_monthly_reports(
    spark: SparkSession, location: str, cutoff: dt.datetime = dt.datetime(2014, 1, 1), output: str | None = None
) -> DataFrame:
    """Rewrite the period reports after rows written later than ``cutoff``; returns the months whose figures changed."""
    output = output or storage.fresh_location(spark, "restated_reports")
    return studies.restated_monthly_reports(_tables(spark, location), output, cutoff)


def subcategory_demand_forecast(spark: SparkSession, location: str, horizon: int = 6, panel: str | None = None) -> DataFrame:
    """Forecast monthly units per subcategory, and test the forecast on the last ``horizon`` months."""
    return forecasts.subcategory_demand_forecast(_panel(spark, location, panel), _tables(spark, location).products, horizon)


def customer_spend_forecast(spark: SparkSession, location: str, horizon: int = 180) -> DataFrame:
    """Forecast what each customer spends in the next ``horizon`` days, and test the forecast on the last ones."""
    return forecasts.customer_spend_forecast(_tables(spark, location), horizon)


def loss_leader_study(spark: SparkSession, location: str, panel: str | None = None) -> DataFrame:
    """Whether the other goods and the customers that a loss-making product brings earn its loss back."""
    return pricing.loss_leaders(_panel(spark, location, panel), _tables(spark, location).orders)


def package_deal_plan(
    spark: SparkSession, location: str, main: int = 1, extra: int = 4, min_share="0.001", min_margin="0.10"
) -> DataFrame:
    """Packages that customers already buy together, with the discount each can bear."""
    t = _tables(spark, location)
    return pricing.package_deals(t, panels.product_hierarchy(t), main, extra, min_share, min_margin)


def price_response_study(spark: SparkSession, location: str, min_margin="0.10", panel: str | None = None) -> DataFrame:
    """How units sold react to the price, and the profit if no line were sold below a minimum margin."""
    return pricing.price_response(_tables(spark, location), _panel(spark, location, panel), min_margin)


def promotion_uplift_study(spark: SparkSession, location: str, share="0.9", panel: str | None = None) -> DataFrame:
    """What shop-wide promotion days gained over ordinary days, less the dip after them."""
    return promotions.promotion_uplift(_tables(spark, location), _panel(spark, location, panel), share)


def matched_discount_comparison(
    spark: SparkSession, location: str, start: dt.date = dt.date(2013, 1, 1), window: int = 180, width: float = 0.05
) -> DataFrame:
    """Later spending of newly discounted customers against similar customers who paid full prices."""
    return promotions.matched_discount_comparison(_tables(spark, location), start, window, width)


def customer_cohort_transitions(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Store a customer panel for each year end; returns how customers moved between the discount cohorts."""
    output = output or storage.fresh_location(spark, "customer_panels")
    return studies.customer_cohort_transitions(_tables(spark, location), output)
