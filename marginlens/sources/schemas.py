"""Declared schemas of the raw sales extracts.

Reading with a declared schema (never inferred) keeps the types stable across
files and engines: money is exact decimal and timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

ORDER_HEADERS = (
    "order_id bigint, customer_id bigint, order_date timestamp_ntz, "
    "due_date timestamp_ntz, ship_date timestamp_ntz, status int, "
    "online_order boolean, sales_person_id bigint, territory_id int, "
    "subtotal decimal(19,4), tax_amt decimal(19,4), freight decimal(19,4), "
    "comment string, modified_at timestamp_ntz"
)

ORDER_DETAILS = (
    "detail_id bigint, order_id bigint, product_id bigint, order_qty int, "
    "unit_price decimal(19,4), unit_price_discount decimal(5,4), "
    "line_total decimal(38,6), carrier_tracking string, modified_at timestamp_ntz"
)

CUSTOMERS = (
    "customer_id bigint, account_number string, full_name string, "
    "store_id bigint, territory_id int, created_at timestamp_ntz"
)

PRODUCTS = (
    "product_id bigint, product_name string, product_number string, "
    "color string, size string, weight_grams decimal(9,2), "
    "standard_cost decimal(19,4), list_price decimal(19,4), subcategory_id int, "
    "sell_start_date timestamp_ntz, sell_end_date timestamp_ntz"
)

PRODUCT_SUBCATEGORIES = "subcategory_id int, category_id int, subcategory_name string"

PRODUCT_CATEGORIES = "category_id int, category_name string"

PRODUCT_COST_HISTORY = (
    "cost_id bigint, product_id bigint, start_date timestamp_ntz, end_date timestamp_ntz, "
    "standard_cost decimal(19,4), modified_at timestamp_ntz"
)

RAW_SCHEMAS: dict[str, str] = {
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "product_subcategories": PRODUCT_SUBCATEGORIES,
    "product_categories": PRODUCT_CATEGORIES,
    "product_cost_history": PRODUCT_COST_HISTORY,
}


def struct_of(name: str) -> StructType:
    """The declared schema of raw table ``name`` as a ``StructType``."""
    return StructType.fromDDL(RAW_SCHEMAS[name])
