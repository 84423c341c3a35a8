"""Streaming jobs, stopped and resumed halfway, end equal to the batch reports over the same rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marginlens.operators import cohorts, panels, periods
from marginlens.sources import schemas
from marginlens.streaming import assembly
from marginlens.streaming import jobs as streams

from . import fixture


@pytest.fixture(scope="module")
def tables(spark):
    t = fixture.build(spark)
    late = dt.datetime(2015, 3, 1)
    # a line written long after its order, delivered twice
    extra = fixture.detail_row(12, 7, 103, 1, D("2"), D("0.1"), D("1.8"), late)
    return t.with_tables(
        order_details=t.order_details.unionByName(spark.createDataFrame([extra, extra], schemas.ORDER_DETAILS))
    )


SLICES = [dt.datetime(2012, 5, 1), dt.datetime(2013, 1, 1), dt.datetime(2014, 1, 1), dt.datetime(2100, 1, 1)]


def _release(t, root, upto_index):
    """Write the header and line rows of one modified_at slice as new files."""
    lo = SLICES[upto_index - 1] if upto_index else dt.datetime(1900, 1, 1)
    hi = SLICES[upto_index]
    for df, name in ((t.order_headers, "order_headers"), (t.order_details, "order_details")):
        part = df.where((F.col("modified_at") > F.lit(lo)) & (F.col("modified_at") <= F.lit(hi)))
        part.coalesce(1).write.mode("append").parquet(f"{root}/{name}")


def _streams(spark, root):
    def read(name):
        return spark.readStream.schema(schemas.RAW_SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(f"{root}/{name}")

    return read("order_headers"), read("order_details")


def _run(spark, t, root, start):
    for part in ((0, 1), (2, 3)):
        for i in part:
            _release(t, f"{root}/in", i)
        headers, details = _streams(spark, f"{root}/in")
        start(headers, details).awaitTermination()


def test_below_cost_alerts(spark, tables, scratch):
    out, cp = f"{scratch}/alerts", f"{scratch}/alerts_cp"
    _run(spark, tables, scratch, lambda h, d: streams.start_below_cost_alerts(h, d, tables.products, out, cp, True))
    got = sorted(tuple(r) for r in streams.read_alerts(spark, out).select("detail_id", "unit_profit").collect())
    panel = panels.sales_panel(tables).where(F.col("unit_profit") <= 0)
    assert got == sorted(tuple(r) for r in panel.select("detail_id", "unit_profit").collect())


def test_discounted_cohort(spark, tables, scratch):
    out, cp = f"{scratch}/cohort", f"{scratch}/cohort_cp"
    _run(spark, tables, scratch, lambda h, d: streams.start_discounted_cohort(h, d, out, cp, available_now=True))
    got = sorted(tuple(r) for r in streams.read_discounted_cohort(spark, out).collect())
    assert [c for c, _ in got] == sorted(r[0] for r in cohorts.discounted_customers(tables).collect())
    assert dict(got)[4] == dt.date(2013, 2, 1)  # customer 4 joins through the late discounted line


@pytest.fixture(scope="module")
def revised(spark, tables):
    """Order 3, a discounted loss, moves to another customer and day long after its alert."""
    row = fixture.header_row(3, 5, dt.datetime(2012, 7, 1), D("140"), dt.datetime(2014, 6, 1))
    return tables.with_tables(order_headers=tables.order_headers.unionByName(spark.createDataFrame([row], schemas.ORDER_HEADERS)))


def test_alerts_follow_revised_headers(spark, revised, scratch):
    out, cp = f"{scratch}/alerts", f"{scratch}/alerts_cp"
    _run(spark, revised, scratch, lambda h, d: streams.start_below_cost_alerts(h, d, revised.products, out, cp, True))
    got = {r.detail_id: (r.customer_id, r.order_date) for r in streams.read_alerts(spark, out).collect()}
    assert got[4] == (5, dt.datetime(2012, 7, 1))
    assert got[1] == (1, dt.datetime(2012, 4, 1))


def test_cohort_follows_revised_headers(spark, revised, scratch):
    out, cp = f"{scratch}/cohort", f"{scratch}/cohort_cp"
    _run(spark, revised, scratch, lambda h, d: streams.start_discounted_cohort(h, d, out, cp, available_now=True))
    got = {tuple(r) for r in streams.read_discounted_cohort(spark, out).collect()}
    assert (5, dt.date(2012, 7, 1)) in got
    assert {c for c, _ in got} == {r[0] for r in cohorts.discounted_customers(revised).collect()}


def test_monthly_performance(spark, tables, scratch):
    out, cp = f"{scratch}/monthly", f"{scratch}/monthly_cp"
    _run(spark, tables, scratch, lambda h, d: streams.start_monthly_performance(h, d, tables.products, out, cp, True))
    got = [tuple(r) for r in streams.read_monthly_performance(spark, out).collect()]
    expected = periods.monthly_performance_all_years(panels.sales_panel(tables)).select(
        "order_year", "order_month", "income", "profit"
    )
    assert got == [tuple(r) for r in expected.collect()]


def test_pairing_counts_each_line_once_whenever_it_or_its_header_arrives(spark, scratch):
    """Made-up rows: a line before its header, a copy in a later batch, and a batch repeated after a stop."""
    day = dt.datetime(2013, 1, 5)
    columns = "record string, order_id bigint, customer_id bigint, order_date timestamp_ntz, modified_at timestamp_ntz, detail_id bigint"
    header, line = ("header", 1, 7, day, day, None), ("line", 1, None, None, day, 10)
    other = ("line", 1, None, None, day, 11)
    batches = [[line], [line, header], [line, other], [other, header]]

    def run(i):
        return sorted(r.detail_id for r in assembly.pair_batch(spark.createDataFrame(batches[i], columns), i, scratch).collect())

    assert [run(0), run(1), run(1), run(2), run(3)] == [[], [10], [10], [11], []]
    stored = assembly.paired_lines(spark, scratch, "order_id bigint, detail_id bigint").collect()
    assert sorted((r.detail_id, r.customer_id, r.order_date) for r in stored) == [(10, 7, day), (11, 7, day)]


def test_streams_keep_nothing_in_memory_between_batches(spark, tables, scratch):
    _release(tables, f"{scratch}/in", 0)
    headers, details = _streams(spark, f"{scratch}/in")
    query = streams.start_monthly_performance(headers, details, tables.products, f"{scratch}/out", f"{scratch}/cp", True)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []


def test_alerts_keep_nothing_in_memory_between_batches(spark, tables, scratch):
    _release(tables, f"{scratch}/in", 0)
    headers, details = _streams(spark, f"{scratch}/in")
    query = streams.start_below_cost_alerts(headers, details, tables.products, f"{scratch}/out", f"{scratch}/cp", True)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []


def test_cohort_keeps_nothing_in_memory_between_batches(spark, tables, scratch):
    _release(tables, f"{scratch}/in", 0)
    headers, details = _streams(spark, f"{scratch}/in")
    query = streams.start_discounted_cohort(headers, details, f"{scratch}/out", f"{scratch}/cp", available_now=True)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
