"""Incremental refresh of stored panels from newly arrived rows.

A stored panel is a set of partitions (years for the sales panel, hash buckets
of the customer id for the customer panel), each lying in the folder of the run
that wrote it.  A commit names the current folder of every partition and, for
headers and lines apart, the highest ``modified_at`` taken in.  A run reads the
rows written after that, recomputes the orders or customers they touch, writes
the partitions that hold them to a folder of its own, and then adds one commit.

Nothing in use is ever overwritten: a run that stops early leaves the panel as it
was and is simply repeated.  A partition that loses its last row is no longer
named.  Folders that no commit names any more stay where they are, for readers
that still use them.  One refresh of a panel runs at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marginlens.operators import customers, panels
from marginlens.sources import storage
from marginlens.sources.tables import SalesTables, in_small_tasks

COMMIT_SCHEMA = (
    "version bigint, headers_upto timestamp_ntz, lines_upto timestamp_ntz, partitions map<string, string>"
)
CUSTOMER_BUCKETS = 64


def last_commit(spark: SparkSession, state_path: str, upto: dt.datetime | None = None) -> Row | None:
    """The current commit of a stored panel, or None before the first one.

    With ``upto`` it is the last one that holds no row written after that time.
    """
    try:
        commits = storage.load_table(spark, state_path, COMMIT_SCHEMA)
        if upto is not None:
            reached = F.greatest("headers_upto", "lines_upto")
            commits = commits.where(reached <= F.lit(upto).cast("timestamp_ntz"))
        return commits.orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_panel(spark: SparkSession, panel_path: str, state_path: str, schema: str, upto: dt.datetime | None = None) -> DataFrame:
    """The rows of a stored panel as of its last commit, or of the last one that holds no row written after ``upto``."""
    commit = last_commit(spark, state_path, upto)
    folders = [f"{panel_path}/{run}/part={part}" for part, run in sorted(commit.partitions.items())] if commit else []
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _latest(rows: DataFrame) -> dt.datetime | None:
    return rows.agg(F.max("modified_at")).first()[0]


def _between(rows: DataFrame, after: dt.datetime | None, upto: dt.datetime | None) -> DataFrame:
    """Rows written after ``after`` and not after ``upto``."""
    rows = rows.where(F.col("modified_at") <= F.lit(upto).cast("timestamp_ntz"))
    return rows if after is None else rows.where(F.col("modified_at") > F.lit(after).cast("timestamp_ntz"))


def written_by(t: SalesTables, upto: dt.datetime) -> SalesTables:
    """The tables as they stood at ``upto``: only headers and lines written by then."""
    return t.with_tables(
        order_headers=_between(t.order_headers, None, upto), order_details=_between(t.order_details, None, upto)
    )


def _of_orders(t: SalesTables, orders: DataFrame) -> SalesTables:
    """The tables with all rows of ``orders`` only."""
    return t.with_tables(
        order_headers=t.order_headers.join(orders, "order_id", "left_semi"),
        order_details=t.order_details.join(orders, "order_id", "left_semi"),
    )


def _refresh(
    t: SalesTables,
    panel_path: str,
    state_path: str,
    schema: str,
    key: str,
    part: Column,
    build: Callable[[SalesTables], DataFrame],
    touched_keys: Callable[[SalesTables, DataFrame], DataFrame],
    tables_of: Callable[[SalesTables, DataFrame], SalesTables],
) -> DataFrame:
    spark = t.spark
    last = last_commit(spark, state_path)
    upto = _latest(t.order_headers), _latest(t.order_details)
    since = (last.headers_upto, last.lines_upto) if last else (None, None)
    if all(new is None or (old is not None and new <= old) for new, old in zip(upto, since)):
        return read_panel(spark, panel_path, state_path, schema)
    # rows that arrive while this runs are left to the next refresh
    t = t.with_tables(
        order_headers=_between(t.order_headers, None, upto[0]), order_details=_between(t.order_details, None, upto[1])
    )
    part = F.coalesce(part.cast("string"), F.lit("none"))
    if last is None:
        live, rewritten, rows = {}, set(), build(t)
    else:
        live = last.partitions
        headers = _between(t.order_headers, since[0], upto[0]).select("order_id")
        lines = _between(t.order_details, since[1], upto[1]).select("order_id")
        touched = storage.checkpointed(touched_keys(t, headers.unionByName(lines).distinct()))
        # the rows joined to the keys follow them into small tasks, unless the keys are few enough to broadcast
        touched = in_small_tasks(touched, key)
        fresh = storage.checkpointed(build(tables_of(t, touched)).join(touched, key, "left_semi"))
        stored = read_panel(spark, panel_path, state_path, schema)
        held = stored.join(touched, key, "left_semi").select(part.alias("part"))
        rewritten = {r.part for r in held.union(fresh.select(part.alias("part"))).distinct().collect()}
        kept = stored.where(part.isin(sorted(rewritten))).join(touched, key, "left_anti")
        rows = kept.unionByName(fresh)
    run = uuid.uuid4().hex
    storage.save_table(rows.withColumn("part", part), f"{panel_path}/{run}", partition_by=["part"])
    written = spark.read.schema("part string").parquet(f"{panel_path}/{run}").distinct().collect()
    current = {p: r for p, r in live.items() if p not in rewritten} | {r.part: run for r in written}
    version = last.version + 1 if last else 1
    reached = [max(filter(None, pair), default=None) for pair in zip(upto, since)]
    commit = spark.createDataFrame([(version, *reached, current)], COMMIT_SCHEMA)
    storage.save_table(commit.coalesce(1), state_path, mode="append")  # one file: there as a whole or not at all
    return read_panel(spark, panel_path, state_path, schema)


def refresh_sales_panel(t: SalesTables, panel_path: str, state_path: str) -> DataFrame:
    """Bring the sales panel at ``panel_path`` up to date with ``t`` and return it."""
    return _refresh(
        t,
        panel_path,
        state_path,
        panels.SALES_PANEL_SCHEMA,
        key="order_id",
        part=F.col("order_year"),
        build=panels.sales_panel,
        touched_keys=lambda t, orders: orders,
        tables_of=_of_orders,
    )


def refresh_customer_panel(t: SalesTables, panel_path: str, state_path: str, buckets: int = CUSTOMER_BUCKETS) -> DataFrame:
    """Bring the customer panel at ``panel_path`` up to date with ``t`` and return it.

    A customer is touched when any version of a changed order names them.  Their
    figures are recomputed from all versions of all their orders, so an order that
    has moved to another customer counts for that one only.  ``buckets`` must stay
    the same for the life of a stored panel.
    """

    def their_tables(t: SalesTables, touched: DataFrame) -> SalesTables:
        theirs = t.order_headers.join(touched, "customer_id", "left_semi").select("order_id")
        return _of_orders(t, in_small_tasks(theirs, "order_id").distinct())

    return _refresh(
        t,
        panel_path,
        state_path,
        customers.PANEL_SCHEMA,
        key="customer_id",
        part=F.pmod(F.xxhash64("customer_id"), F.lit(buckets)),
        build=customers.customer_panel,
        touched_keys=lambda t, orders: t.order_headers.join(orders, "order_id", "left_semi").select("customer_id").distinct(),
        tables_of=their_tables,
    )
