"""Every report with reference SQL returns the same rows as DuckDB running that SQL.

Runs over the sf0.01 tables and over the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from marginlens.operators.duckdb_sql import reference_sql
from marginlens.plans import jobs

from .helpers import assert_matches_sql

# Columns that identify a row of each report (None: compare as a multiset of whole rows).
KEYS = {
    "sales_panel": None,
    "sales_panel_roundtrip": None,
    "product_hierarchy": ("product_id",),
    "customer_lines": ("detail_id",),
    "customer_subcategories": None,
    "monthly_performance": ("order_month",),
    "monthly_income_rank": ("order_month",),
    "second_half_by_year": ("order_year",),
    "first_half_by_year": ("order_year",),
    "full_year_comparison": ("order_year",),
    "monthly_performance_all_years": ("order_year", "order_month"),
    "quarterly_performance": ("order_year", "quarter"),
    "revenue_growth_yoy": ("order_year", "order_month"),
    "seasonal_peak_months": ("order_year", "order_month"),
    "loss_making_months": ("order_year", "order_month"),
    "loss_lines": ("detail_id",),
    "loss_lines_by_name": None,
    "loss_groups": ("category_name", "subcategory_name", "product_name", "unit_profit"),
    "top_loss_products": ("position",),
    "loss_by_subcategory": ("category_name", "subcategory_name"),
    "loss_by_subcategory_units": ("category_name", "subcategory_name"),
    "category_performance_rollup": ("level", "category_id", "subcategory_id"),
    "profit_by_discount_band": ("unit_price_discount",),
    "minimum_margin_violations": ("product_id",),
    "unprofitable_products": ("product_id",),
    "best_selling_products_per_period": ("order_year", "order_month", "month_rank"),
    "subcategory_pairs_bought_together": ("subcategory_a", "subcategory_b"),
    "discounted_customers": ("customer_id",),
    "life_span_discounted": None,
    "life_span_undiscounted": None,
    "purchase_value_discounted": None,
    "purchase_value_undiscounted": None,
    "subcategory_value_discounted": ("subcategory_name",),
    "subcategory_value_undiscounted": ("subcategory_name",),
    "subcategory_value_per_customer": ("cohort", "subcategory_name"),
    "discount_cohort_comparison": ("cohort",),
    "customer_value_by_discount_gap_band": ("band_start",),
    "discount_depth_lifetime_value": ("band_start_pct",),
    "order_revision_audit": ("order_id",),
    "late_arrival_report": ("order_year", "order_month"),
    "orphan_orders": ("order_id",),
    "subtotal_reconciliation": ("order_id",),
    "duplicate_product_names": ("name_key",),
    "duplicate_row_report": ("table_name",),
    "customer_monthly_retention": ("cohort_month", "months_after"),
    "top_customers_by_value": ("position",),
    "territory_performance": ("territory_id", "order_year"),
    "online_vs_offline_margin": ("order_year", "online_order"),
    "ingest_order_headers": ("order_id",),
    "ingest_order_details": ("detail_id",),
    "ingest_customers": ("customer_id",),
    "ingest_product_catalogue": ("product_id",),
    "seasonal_promotion_report": ("order_year", "order_month", "subcategory_id", "discounted"),
    "ingest_product_cost_history": ("cost_id",),
    "historical_cost_profitability_study": ("category_id", "subcategory_id"),
    "restated_monthly_reports": ("order_year", "order_month"),
    "customer_cohort_transitions": ("year", "cohort_before", "cohort_after"),
    "first_discount_effect": ("first_discount",),
    "customer_survival_curves": ("cohort", "life_span_days"),
    "profit_change_drivers": ("product_id",),
    "loss_leader_study": ("product_id",),
    "package_deal_plan": ("main_id", "extra_1", "extra_2"),
    "promotion_uplift_study": ("promotion_day", "subcategory_id"),
    "sales_profitability_study": ("category_name", "subcategory_name"),
    "customer_value_study": ("cohort", "subcategory_name"),
}

# Reports whose rows come in a promised order.
ORDERED = {"discount_depth_lifetime_value", "monthly_performance", "monthly_income_rank", "top_loss_products", "monthly_performance_all_years"}

SQL = reference_sql()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, data_root, dataset, name):
    location = f"{data_root}/{dataset}"
    df = getattr(jobs, name)(spark, location)
    assert name in KEYS or "customer_id" in df.columns, f"add the columns that identify a row of {name} to KEYS"
    key = KEYS.get(name, ("customer_id",))
    assert_matches_sql(df, location, SQL[name], key=key, ordered=name in ORDERED)
