"""Data-quality reports on the raw extracts, run before the sales and customer reports.

They show what the cleaning steps absorb: revised orders, late rows, orders
of unknown customers, headers that disagree with their lines, product names
that collide, and repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.sources.tables import SalesTables


def order_revision_audit(order_headers: DataFrame) -> DataFrame:
    """Orders with two or more distinct versions: how many, and what changed from first to current.

    Copies share (``order_id``, ``modified_at``), so versions are counted on
    that pair; they are combined before the first shuffle.
    """
    versions = (
        order_headers.groupBy("order_id", "modified_at")
        .agg(F.max("status").alias("status"), F.max("subtotal").alias("subtotal"))
    )
    version = F.struct("modified_at", "status", "subtotal")
    per_order = (
        versions.groupBy("order_id")
        .agg(
            F.count("*").alias("versions"),
            F.min_by(version, F.col("modified_at")).alias("first"),
            F.max_by(version, F.col("modified_at")).alias("current"),
        )
        .where(F.col("versions") >= 2)
    )
    return per_order.select(
        "order_id",
        "versions",
        F.col("first.modified_at").alias("first_modified_at"),
        F.col("current.modified_at").alias("current_modified_at"),
        F.col("first.status").alias("first_status"),
        F.col("current.status").alias("current_status"),
        F.col("first.subtotal").alias("first_subtotal"),
        F.col("current.subtotal").alias("current_subtotal"),
        (F.col("current.subtotal") - F.col("first.subtotal")).alias("subtotal_change"),
        (~F.col("first.status").eqNullSafe(F.col("current.status"))).alias("status_changed"),
    )


def late_arrival_report(t: SalesTables, lag_days: int = 30) -> DataFrame:
    """Per order month: orders and lines, and how many arrived more than ``lag_days`` after the order day."""
    orders = t.orders.select(
        "order_id",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        "order_date",
        F.col("modified_at").alias("order_modified_at"),
    )
    limit = F.col("order_date") + F.make_dt_interval(days=F.lit(lag_days))
    lines = t.lines.select("order_id", "detail_id", "line_total", F.col("modified_at").alias("line_modified_at"))
    line_late = F.col("line_modified_at") > limit
    # Orders and lines are counted separately per month, each with partial aggregation before
    # its shuffle, so no task ever holds all lines of one large order.
    order_counts = orders.groupBy("order_year", "order_month").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("order_modified_at") > limit).alias("late_orders"),
    )
    line_counts = (
        orders.join(lines, "order_id")
        .groupBy("order_year", "order_month")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(line_late).alias("late_lines"),
            F.sum(F.when(line_late, F.col("line_total"))).alias("late_income"),
        )
    )
    return (
        order_counts.join(line_counts, ["order_year", "order_month"], "left")
        .select(
            "order_year",
            "order_month",
            "orders",
            "late_orders",
            F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
            F.coalesce("late_lines", F.lit(0).cast("bigint")).alias("late_lines"),
            "late_income",
        )
        .orderBy("order_year", "order_month")
    )


def orphan_orders(t: SalesTables) -> DataFrame:
    """Current orders whose customer id is not in the customer table.

    A very active account makes the order side of this anti join skewed;
    adaptive execution splits the oversized partitions.
    """
    return (
        t.orders.select("order_id", "customer_id", "order_date", "subtotal")
        .join(t.customers.select("customer_id"), "customer_id", "left_anti")
        .select("order_id", "customer_id", "order_date", "subtotal")
    )


def subtotal_reconciliation(t: SalesTables, tolerance: str = "0.0001") -> DataFrame:
    """Current orders whose subtotal differs from the sum of their lines by more than ``tolerance``, or have no line."""
    line_sums = t.lines.groupBy("order_id").agg(
        F.sum("line_total").alias("line_sum"), F.count("*").alias("lines")
    )
    difference = F.col("subtotal") - F.col("line_sum")
    return (
        t.orders.select("order_id", "subtotal")
        .join(line_sums, "order_id", "left")
        .where(F.col("line_sum").isNull() | (F.abs(difference) > F.lit(tolerance).cast("decimal(10,4)")))
        .select(
            "order_id",
            "subtotal",
            "line_sum",
            F.coalesce(F.col("lines"), F.lit(0).cast("bigint")).alias("lines"),
            difference.cast("decimal(38,6)").alias("difference"),
        )
    )


def name_key(col: str = "product_name"):
    """Match key of a name: surrounding white space removed and letters case-folded."""
    trimmed = F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")
    folded = F.lower(F.upper(trimmed))
    # the sharp s and the final sigma, which lower-casing leaves or makes
    return F.replace(F.replace(folded, F.lit("ß"), F.lit("ss")), F.lit("ς"), F.lit("σ"))


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Name keys shared by two or more products, with the raw spellings and ids behind them."""
    return (
        products.groupBy(name_key().alias("name_key"))
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("product_name").alias("exact_variants"),
            F.array_sort(F.collect_set("product_id")).alias("product_ids"),
        )
        .where(F.col("products") >= 2)
        .orderBy("name_key")
    )


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows, distinct rows (nulls equal) and distinct values of its first column."""
    reports = []
    for name, df in tables.items():
        key = df.columns[0]
        per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        reports.append(
            per_row.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count("*").alias("distinct_rows"),
                F.count_distinct(key).alias("distinct_keys"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.withColumn("extra_versions", F.col("distinct_rows") - F.col("distinct_keys"))
