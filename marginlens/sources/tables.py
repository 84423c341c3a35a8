"""The bundle of sales tables and the cleaning every report shares.

The raw extracts are dirty: an order can arrive in several versions (the one
with the greatest ``modified_at`` is current), and both orders and lines can
arrive as exact copies.  ``current_orders`` and ``distinct_lines`` turn them
into one row per order (clustered by ``order_id``) and one row per line
(clustered by ``detail_id``).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginlens.functions.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded, row_count_at_most
from marginlens.sources import schemas

# The tables every report shares; the cost history is read by the reports that need it.
TABLE_NAMES = tuple(name for name in schemas.RAW_SCHEMAS if name != "product_cost_history")


@dataclass(frozen=True)
class SalesTables:
    """Raw sales tables as DataFrames, with the shared cleaning steps.

    ``broadcast_rows`` bounds the dimension tables (products, subcategories,
    categories) that are broadcast to every task; larger ones are shuffled.
    """

    order_headers: DataFrame
    order_details: DataFrame
    customers: DataFrame
    products: DataFrame
    product_subcategories: DataFrame
    product_categories: DataFrame
    broadcast_rows: int = field(default=DEFAULT_BROADCAST_ROWS, compare=False)

    @property
    def spark(self) -> SparkSession:
        return self.order_headers.sparkSession

    def with_tables(self, **tables: DataFrame) -> SalesTables:
        """A copy with some tables replaced (for example by cleaned versions)."""
        return replace(self, **tables)

    @cached_property
    def orders(self) -> DataFrame:
        """Current version of every order: one row per ``order_id``."""
        return current_orders(self.order_headers)

    @cached_property
    def lines(self) -> DataFrame:
        """One row per order line (``detail_id``)."""
        return distinct_lines(self.order_details)

    @cached_property
    def products_bounded(self) -> bool:
        """Whether the product table is small enough to broadcast (checked once per bundle)."""
        return row_count_at_most(self.products, self.broadcast_rows)

    @cached_property
    def products_dim(self) -> DataFrame:
        """Products, broadcast when their size is within bounds."""
        return F.broadcast(self.products) if self.products_bounded else self.products

    def per_product(self, df: DataFrame) -> DataFrame:
        """Mark a one-row-per-product table (such as the product hierarchy) for broadcast
        under the same size check as the products themselves."""
        return F.broadcast(df) if self.products_bounded else df

    @cached_property
    def subcategories_dim(self) -> DataFrame:
        return broadcast_if_bounded(self.product_subcategories, self.broadcast_rows)

    @cached_property
    def categories_dim(self) -> DataFrame:
        return broadcast_if_bounded(self.product_categories, self.broadcast_rows)


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` stored at ``{location}/{name}.{fmt}`` with its declared schema."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).format(fmt).load(f"{location}/{name}.{fmt}")


def load_tables(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> SalesTables:
    """Read the six sales tables under ``location`` (nothing is read until an action runs)."""
    return SalesTables(
        **{name: read_table(spark, location, name, fmt) for name in TABLE_NAMES},
        broadcast_rows=broadcast_rows,
    )


def in_small_tasks(df: DataFrame, key: str) -> DataFrame:
    """``df`` shuffled by ``key`` into all of the session's shuffle partitions.

    Spark merges shuffled partitions up to a size in compressed bytes, and sales rows
    compress so well that a task then sorts and joins millions of them.  Partitions whose
    number is stated are not merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def current_orders(order_headers: DataFrame) -> DataFrame:
    """Keep the latest-``modified_at`` version of every order.

    Versions of one order never share a ``modified_at`` unless they are exact
    copies, so the choice is deterministic.  What is joined to the orders by
    ``order_id`` is dealt to the same small tasks.
    """
    latest_first = Window.partitionBy("order_id").orderBy(F.col("modified_at").desc())
    return (
        in_small_tasks(order_headers, "order_id").withColumn("_version", F.row_number().over(latest_first))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def distinct_lines(order_details: DataFrame) -> DataFrame:
    """One row per ``detail_id``; repeated copies of a line are identical.

    Lines are shuffled by their id as they are read, and copies are dropped after it
    by sorting.  Few lines are copies, so combining them before the shuffle would hold
    all lines of a scan task in memory and hardly shorten the shuffle.  An order with a
    large share of all lines never lands in one task here: the join with the orders
    shuffles on ``order_id`` afterwards, where adaptive execution can split a hot order.
    """
    copies = Window.partitionBy("detail_id").orderBy("detail_id")
    return (
        in_small_tasks(order_details, "detail_id")
        .withColumn("_copy", F.row_number().over(copies))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )
