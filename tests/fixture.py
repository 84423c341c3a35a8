"""A small hand-built sales database whose report results are worked out by hand.

Six customers (6 has no orders), five products (103 unclassified, 104 never
sold), nine orders (9 has no lines) and eleven lines, over 2011-2014.  Two odd
rows test the cleaning: an older version of order 1 with another subtotal,
and an exact copy of line 3.  All names and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from marginlens.sources import schemas
from marginlens.sources.tables import SalesTables

CATEGORIES = [(1, "Cycles"), (2, "Gear")]
SUBCATEGORIES = [(1, 1, "Trail"), (2, 1, "City"), (3, 2, "Helmets")]
PRODUCTS = [  # product_id, name, standard_cost, subcategory_id
    (100, "Trail A", D("80"), 1),
    (101, "City B", D("50"), 2),
    (102, "Helmet C", D("10"), 3),
    (103, "Loose D", D("5"), None),
    (104, "Unsold E", D("1"), 3),
]
ORDERS = [  # order_id, customer_id, order_date, subtotal
    (1, 1, dt.datetime(2012, 4, 1), D("230")),
    (2, 1, dt.datetime(2012, 4, 1), D("40")),
    (3, 1, dt.datetime(2012, 6, 10), D("140")),
    (4, 2, dt.datetime(2011, 8, 15), D("70")),
    (5, 2, dt.datetime(2013, 8, 16), D("20")),
    (6, 3, dt.datetime(2012, 6, 20), D("130")),
    (7, 4, dt.datetime(2013, 2, 1), D("20")),
    (8, 4, dt.datetime(2014, 2, 4), D("60")),
    (9, 5, dt.datetime(2012, 9, 9), D("40")),
]
LINES = [  # detail_id, order_id, product_id, qty, unit_price, discount, line_total
    (1, 1, 100, 3, D("100"), D("0.3"), D("210")),
    (2, 1, 102, 1, D("20"), D("0"), D("20")),
    (3, 2, 102, 2, D("20"), D("0"), D("40")),
    (4, 3, 100, 2, D("100"), D("0.3"), D("140")),
    (5, 4, 101, 1, D("70"), D("0"), D("70")),
    (6, 5, 102, 1, D("20"), D("0"), D("20")),
    (7, 6, 101, 2, D("62.5"), D("0.2"), D("100")),
    (8, 6, 103, 5, D("4"), D("0"), D("20")),
    (9, 6, 102, 1, D("20"), D("0.5"), D("10")),
    (10, 7, 102, 1, D("20"), D("0"), D("20")),
    (11, 8, 102, 3, D("20"), D("0"), D("60")),
]
CUSTOMERS = [1, 2, 3, 4, 5, 6]

WRITTEN = dt.timedelta(hours=20)


def header_row(order_id, customer_id, order_date, subtotal, modified_at=None, status=5):
    return (
        order_id, customer_id, order_date, order_date + dt.timedelta(days=7), None, status, True, None, 1,
        subtotal, D("0"), D("0"), None, modified_at or order_date + WRITTEN,
    )


def detail_row(detail_id, order_id, product_id, qty, price, discount, total, modified_at):
    return (detail_id, order_id, product_id, qty, price, discount, total, None, modified_at)


def build(
    spark: SparkSession,
    orders=ORDERS,
    lines=LINES,
    products=PRODUCTS,
    customers=CUSTOMERS,
    odd_rows: bool = True,
) -> SalesTables:
    """The fixture as a table bundle; ``odd_rows`` adds a stale order version and a copied line."""
    dates = {o[0]: o[2] for o in orders}
    headers = [header_row(*o) for o in orders]
    details = [detail_row(*line, dates[line[1]] + WRITTEN) for line in lines]
    if odd_rows:
        first = orders[0]
        headers.append(header_row(first[0], first[1], first[2], D("999"), first[2] + dt.timedelta(hours=1), status=1))
        details.append(details[2])
    product_rows = [
        (pid, name, f"P-{pid}", None, None, None, cost, cost * 2, sub, dt.datetime(2010, 1, 1), None)
        for pid, name, cost, sub in products
    ]
    customer_rows = [(c, f"AC{c:08d}", f"Customer {c}", None, 1, dt.datetime(2010, 1, 1)) for c in customers]
    return SalesTables(
        order_headers=spark.createDataFrame(headers, schemas.ORDER_HEADERS),
        order_details=spark.createDataFrame(details, schemas.ORDER_DETAILS),
        customers=spark.createDataFrame(customer_rows, schemas.CUSTOMERS),
        products=spark.createDataFrame(product_rows, schemas.PRODUCTS),
        product_subcategories=spark.createDataFrame(SUBCATEGORIES, schemas.PRODUCT_SUBCATEGORIES),
        product_categories=spark.createDataFrame(CATEGORIES, schemas.PRODUCT_CATEGORIES),
    )


def rows(df, *columns) -> list[tuple]:
    """The chosen columns of ``df`` as plain tuples, in the DataFrame's order."""
    return [tuple(r[c] for c in columns) for r in df.collect()]
