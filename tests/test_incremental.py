"""Incremental refreshes end equal to a from-scratch build, with late, revised and repeated rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marginlens.operators import customers, panels
from marginlens.plans import incremental
from marginlens.sources import schemas, storage

from . import fixture

CUTOFF = dt.datetime(2013, 1, 1)


@pytest.fixture(scope="module")
def full(spark):
    t = fixture.build(spark)
    late = dt.datetime(2015, 3, 1)
    # a late revision of order 5, a line of order 7 written long after the order, and a repeat of it
    headers = t.order_headers.unionByName(
        spark.createDataFrame([fixture.header_row(5, 2, dt.datetime(2013, 8, 16), D("25"), late)], schemas.ORDER_HEADERS)
    )
    extra = fixture.detail_row(12, 7, 101, 1, D("5"), D("0"), D("5"), late)
    details = t.order_details.unionByName(spark.createDataFrame([extra, extra], schemas.ORDER_DETAILS))
    return t.with_tables(order_headers=headers, order_details=details)


def _as_of(t, moment):
    return t.with_tables(
        order_headers=t.order_headers.where(F.col("modified_at") <= F.lit(moment)),
        order_details=t.order_details.where(F.col("modified_at") <= F.lit(moment)),
    )


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sales_panel_refresh(spark, full, scratch):
    panel, state = f"{scratch}/panel", f"{scratch}/state"
    first = incremental.refresh_sales_panel(_as_of(full, CUTOFF), panel, state)
    assert first.where(F.col("order_id") == 5).count() == 0
    refreshed = incremental.refresh_sales_panel(full, panel, state)
    expected = _sorted(panels.sales_panel(full))
    assert _sorted(refreshed) == expected
    commit = incremental.last_commit(spark, state)
    assert (commit.headers_upto, commit.lines_upto) == (dt.datetime(2015, 3, 1), dt.datetime(2015, 3, 1))
    again = incremental.refresh_sales_panel(full, panel, state)
    assert _sorted(again) == expected
    assert spark.read.parquet(state).count() == 2  # the run without new rows recorded nothing


def test_customer_panel_refresh(spark, full, scratch):
    panel, state = f"{scratch}/cpanel", f"{scratch}/cstate"
    incremental.refresh_customer_panel(_as_of(full, CUTOFF), panel, state, buckets=4)
    refreshed = incremental.refresh_customer_panel(full, panel, state, buckets=4)
    expected = _sorted(customers.customer_panel(full))
    assert _sorted(refreshed) == expected
    assert _sorted(incremental.refresh_customer_panel(full, panel, state, buckets=4)) == expected



REFRESHES = [(incremental.refresh_sales_panel, panels.sales_panel), (incremental.refresh_customer_panel, customers.customer_panel)]


@pytest.mark.parametrize("refresh, build", REFRESHES)
def test_tables_that_arrive_at_different_speeds(spark, full, scratch, refresh, build):
    lines_behind = full.with_tables(order_details=_as_of(full, CUTOFF).order_details)
    for t in (lines_behind, full):
        found = refresh(t, f"{scratch}/panel", f"{scratch}/state")
        assert _sorted(found) == _sorted(build(t))


@pytest.mark.parametrize("refresh, build", REFRESHES)
def test_an_order_that_moves_to_another_year_and_customer(spark, full, scratch, refresh, build):
    # order 4 is the only one of 2011
    moved = fixture.header_row(4, 3, dt.datetime(2012, 8, 15), D("70"), dt.datetime(2016, 1, 1))
    later = full.with_tables(order_headers=full.order_headers.union(spark.createDataFrame([moved], schemas.ORDER_HEADERS)))
    # then another order of the customer who had it first
    other = fixture.header_row(5, 2, dt.datetime(2013, 8, 16), D("30"), dt.datetime(2016, 2, 1))
    last = later.with_tables(order_headers=later.order_headers.union(spark.createDataFrame([other], schemas.ORDER_HEADERS)))
    for t in (full, later, last):
        found = refresh(t, f"{scratch}/panel", f"{scratch}/state")
        assert _sorted(found) == _sorted(build(t))


@pytest.mark.parametrize("refresh, build", REFRESHES)
@pytest.mark.parametrize("written", [0, 1])
def test_a_refresh_that_stops_is_repeated(spark, full, scratch, monkeypatch, refresh, build, written):
    early = _as_of(full, CUTOFF)
    args = f"{scratch}/panel", f"{scratch}/state"
    before = _sorted(refresh(early, *args))
    save, calls = incremental.storage.save_table, []

    def stop(*a, **k):
        if len(calls) == written:  # before the partitions are written, or before the commit
            raise RuntimeError("stopped")
        calls.append(a)
        return save(*a, **k)

    with monkeypatch.context() as patch:
        patch.setattr(incremental.storage, "save_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh(full, *args)
    assert _sorted(refresh(early, *args)) == before
    assert _sorted(refresh(full, *args)) == _sorted(build(full))


def test_tables_without_rows_give_an_empty_panel(spark, full, scratch):
    none = full.with_tables(order_headers=full.order_headers.limit(0), order_details=full.order_details.limit(0))
    assert incremental.refresh_sales_panel(none, f"{scratch}/panel", f"{scratch}/state").count() == 0


def test_a_refresh_joins_in_small_tasks(spark, full, scratch, monkeypatch):
    incremental.refresh_sales_panel(_as_of(full, CUTOFF), f"{scratch}/panel", f"{scratch}/state")
    stored, checkpointed = [], storage.checkpointed
    monkeypatch.setattr(storage, "checkpointed", lambda df: stored.append(checkpointed(df)) or stored[-1])
    thresholds = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    try:
        for name in thresholds:
            spark.conf.set(name, "-1")
        incremental.refresh_sales_panel(full, f"{scratch}/panel", f"{scratch}/state")
    finally:
        for name in thresholds:
            spark.conf.unset(name)
    assert stored[-1].rdd.getNumPartitions() >= int(spark.conf.get("spark.sql.shuffle.partitions"))
