"""Ingest raw extracts: validate, quarantine bad rows with a reason, and write clean tables.

Every ingest is deterministic: it depends only on the set of input rows, not
on their order, the file split or earlier runs, and it overwrites its outputs,
so a rerun after a failure leaves exactly the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.joins import broadcast_if_bounded
from marginlens.sources import storage
from marginlens.sources.tables import SalesTables, current_orders, distinct_lines

REASON = "reject_reason"


@dataclass(frozen=True)
class Checked:
    """Rows that passed validation, and rejected rows with a ``reject_reason``."""

    clean: DataFrame
    quarantine: DataFrame


def _first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The message of the first rule whose condition holds, else null."""
    reason = F.lit(None).cast("string")
    for condition, message in reversed(rules):
        reason = F.when(condition, F.lit(message)).otherwise(reason)
    return reason


def _split(df: DataFrame, rules: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn(REASON, _first_failure(rules))
    return tagged.where(F.col(REASON).isNull()).drop(REASON), tagged.where(F.col(REASON).isNotNull())


def _negative(col: str) -> Column:
    return F.col(col) < 0


def header_rules() -> list[tuple[Column, str]]:
    """Conditions that reject an order header row, with their messages."""
    return [
        (F.col("order_id").isNull(), "missing order_id"),
        (F.col("customer_id").isNull(), "missing customer_id"),
        (F.col("order_date").isNull(), "missing order_date"),
        (F.col("subtotal").isNull(), "missing subtotal"),
        (_negative("subtotal"), "negative subtotal"),
        (_negative("tax_amt"), "negative tax_amt"),
        (_negative("freight"), "negative freight"),
    ]


def check_order_headers(order_headers: DataFrame, customers: DataFrame) -> Checked:
    """Valid headers reduced to the current version of each order, flagged when the customer is unknown."""
    valid, rejected = _split(order_headers, header_rules())
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    clean = (
        current_orders(valid)
        .join(known.withColumn("_known", F.lit(True)), "customer_id", "left")
        .select(*order_headers.columns, F.col("_known").isNull().alias("is_orphan"))
    )
    return Checked(clean, rejected)


def _split_order_details(order_details: DataFrame, order_headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines, copies included, and rejected ones with their reason.

    Only order ids are shuffled to find the orders without a header.  These are few, so
    the lines themselves stay where they are read.
    """
    orders = order_details.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    without_header = storage.checkpointed(orders.join(order_headers.select("order_id"), "order_id", "left_anti"))
    marked = broadcast_if_bounded(without_header.withColumn("_no_header", F.lit(True)))
    discount = F.col("unit_price_discount")
    valid, rejected = _split(
        order_details.join(marked, "order_id", "left"),
        [
            (F.col("detail_id").isNull(), "missing detail_id"),
            (F.col("order_id").isNull(), "missing order_id"),
            (F.col("product_id").isNull(), "missing product_id"),
            (F.col("order_qty").isNull(), "missing order_qty"),
            (F.col("unit_price").isNull(), "missing unit_price"),
            (F.col("line_total").isNull(), "missing line_total"),
            (_negative("order_qty"), "negative order_qty"),
            (_negative("unit_price"), "negative unit_price"),
            (discount.isNull() | (discount < 0) | (discount >= 1), "discount outside [0, 1)"),
            (F.col("_no_header").isNotNull(), "order has no header"),
        ],
    )
    return valid.select(*order_details.columns), rejected.select(*order_details.columns, REASON)


def check_order_details(order_details: DataFrame, order_headers: DataFrame) -> Checked:
    """Valid lines, one per ``detail_id``; lines of orders that have no header row are rejected."""
    valid, rejected = _split_order_details(order_details, order_headers)
    return Checked(distinct_lines(valid), rejected)


def check_customers(customers: DataFrame) -> Checked:
    """Customers with a present id that occurs once; every row of a repeated id is rejected."""
    counts = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count("*").alias("_rows"))
    valid, rejected = _split(
        customers.join(counts, "customer_id", "left"),
        [
            (F.col("customer_id").isNull(), "missing customer_id"),
            (F.col("_rows") > 1, "repeated customer_id"),
        ],
    )
    return Checked(valid.select(*customers.columns), rejected.select(*customers.columns, REASON))


def check_products(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> Checked:
    """Products with a present, unique id and non-negative prices, with flags for known classification."""
    counts = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count("*").alias("_rows"))
    valid, rejected = _split(
        products.join(counts, "product_id", "left"),
        [
            (F.col("product_id").isNull(), "missing product_id"),
            (F.col("_rows") > 1, "repeated product_id"),
            (_negative("standard_cost"), "negative standard_cost"),
            (_negative("list_price"), "negative list_price"),
        ],
    )
    subs = subcategories.select(F.col("subcategory_id").alias("_sub"), F.col("category_id").alias("_cat")).dropDuplicates(
        ["_sub"]
    )
    cats = categories.select(F.col("category_id").alias("_known_cat")).distinct()
    clean = (
        valid.join(subs, F.col("subcategory_id") == F.col("_sub"), "left")
        .join(cats, F.col("_cat") == F.col("_known_cat"), "left")
        .select(
            *products.columns,
            F.col("_sub").isNotNull().alias("subcategory_known"),
            F.col("_known_cat").isNotNull().alias("category_known"),
        )
    )
    return Checked(clean, rejected.select(*products.columns, REASON))


def check_cost_history(history: DataFrame, products: DataFrame) -> Checked:
    """One timeline of costs for each product, without overlaps.

    The latest version of each valid entry counts.  An entry holds from its start to the
    day before the product's next entry, or to its own end where that is earlier; days
    between entries have no cost.  Of entries with the same product and start the one
    with the greatest ``cost_id`` stays, and the others are rejected as displaced.
    """
    known = products.select(F.col("product_id").alias("_known")).where("_known is not null").distinct()
    start, end = F.to_date("start_date"), F.to_date("end_date")
    valid, rejected = _split(
        history.join(known, F.col("product_id") == F.col("_known"), "left"),
        [
            (F.col("cost_id").isNull(), "missing cost_id"),
            (F.col("_known").isNull(), "unknown product_id"),
            (start.isNull(), "missing start_date"),
            (F.col("standard_cost").isNull(), "missing standard_cost"),
            (_negative("standard_cost"), "negative standard_cost"),
            (end < start, "ends before it starts"),
        ],
    )
    latest = Window.partitionBy("cost_id").orderBy(F.desc("modified_at"))
    current = valid.withColumn("_version", F.row_number().over(latest)).where(F.col("_version") == 1)
    same_start = Window.partitionBy("product_id", start).orderBy(F.desc("cost_id"))
    current = current.withColumn("_place", F.row_number().over(same_start))
    displaced = current.where(F.col("_place") > 1).withColumn(REASON, F.lit("displaced by an entry with the same start"))
    until_next = F.date_sub(F.lead(start).over(Window.partitionBy("product_id").orderBy(start)), 1)
    clean = current.where(F.col("_place") == 1).select(
        "cost_id", "product_id", start.alias("valid_from"), F.least(end, until_next).alias("valid_to"), "standard_cost"
    )
    columns = [*history.columns, REASON]
    return Checked(clean, rejected.select(*columns).unionByName(displaced.select(*columns)))


def _write(checked: Checked, target: str, name: str) -> DataFrame:
    storage.save_table(checked.quarantine, f"{target}/{name}_quarantine", mode="overwrite")
    storage.save_table(checked.clean, f"{target}/{name}", mode="overwrite")
    return checked.clean.sparkSession.read.parquet(f"{target}/{name}").select(*checked.clean.columns)


def ingest_order_headers(t: SalesTables, target: str) -> DataFrame:
    """Write ``order_headers`` (current versions, with ``is_orphan``) and its quarantine under ``target``."""
    return _write(check_order_headers(t.order_headers, t.customers), target, "order_headers")


def ingest_order_details(t: SalesTables, target: str) -> DataFrame:
    """Write ``order_details`` (one row per line) and its quarantine under ``target``."""
    return _write(check_order_details(t.order_details, t.order_headers), target, "order_details")


def ingest_customers(t: SalesTables, target: str) -> DataFrame:
    """Write ``customers`` and its quarantine under ``target``."""
    return _write(check_customers(t.customers), target, "customers")


def ingest_product_catalogue(t: SalesTables, target: str) -> DataFrame:
    """Write ``products`` (with classification flags) and its quarantine, and the two category tables, under ``target``."""
    storage.save_table(t.product_subcategories, f"{target}/product_subcategories", mode="overwrite")
    storage.save_table(t.product_categories, f"{target}/product_categories", mode="overwrite")
    checked = check_products(t.products, t.product_subcategories, t.product_categories)
    return _write(checked, target, "products")


def ingest_product_cost_history(history: DataFrame, products: DataFrame, target: str) -> DataFrame:
    """Write ``product_cost_history`` (one timeline for each product) and its quarantine under ``target``."""
    return _write(check_cost_history(history, products), target, "product_cost_history")


def rejected_rows(t: SalesTables) -> dict[str, DataFrame]:
    """The header and line rows that ``cleaned_tables`` leaves out, each with its reason."""
    return {
        "order_headers": _split(t.order_headers, header_rules())[1],
        "order_details": _split_order_details(t.order_details, t.order_headers)[1],
    }


def cleaned_tables(t: SalesTables) -> SalesTables:
    """The bundle with orders and lines validated as the ingest jobs do (rejected rows left out).

    Headers keep every valid version and lines every valid copy: the bundle's ``orders``
    and ``lines`` pick one of each.
    """
    valid_headers, _ = _split(t.order_headers, header_rules())
    lines, _ = _split_order_details(t.order_details, t.order_headers)
    return t.with_tables(order_headers=valid_headers, order_details=lines)
