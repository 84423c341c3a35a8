"""Column expressions shared by the reports.

All money stays decimal until a report's final projection: unit profit is a
grouping key and is compared with zero, so it must never pass through a
double.  Spark's decimal division rounds half away from zero, which is the
rounding the reports specify.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_6 = "decimal(38,6)"


def unit_net_price(line_total: str = "line_total", qty: str = "order_qty") -> Column:
    """Price paid per unit after discount, rounded to 6 places; null for a zero quantity."""
    return F.try_divide(F.col(line_total), F.col(qty)).cast(MONEY_6)


def unit_profit(line_total: str = "line_total", qty: str = "order_qty", cost: str = "standard_cost") -> Column:
    """Net unit price minus unit cost, rounded once to 6 places; null when the quantity is 0 or an operand is null."""
    return F.try_divide(line_profit(line_total, qty, cost), F.col(qty)).cast(MONEY_6)


def line_profit(line_total: str = "line_total", qty: str = "order_qty", cost: str = "standard_cost") -> Column:
    """Line total minus the cost of all its units; exact."""
    return (F.col(line_total) - F.col(cost) * F.col(qty)).cast(MONEY_6)


def paid_amount() -> Column:
    """Amount paid for a line from its list price: (price - price * discount) * qty, exact."""
    price = F.col("unit_price")
    return (price - price * F.col("unit_price_discount")) * F.col("order_qty")


def discount_saving() -> Column:
    """Money a discount saved on a line: price * discount * qty, exact."""
    return F.col("unit_price") * F.col("unit_price_discount") * F.col("order_qty")


def calendar_day(ts: str = "order_date") -> Column:
    """The calendar date of a timestamp; the time of day is dropped."""
    return F.to_date(F.col(ts))


def year_range(year: int, ts: str = "order_date") -> Column:
    """``ts`` falls in calendar ``year``.

    Written as a range on the raw column so it can reach the Parquet reader
    as a pushed filter, which ``year(ts) = y`` cannot.
    """
    return year_span(year, year, ts)


def year_span(first: int, last: int, ts: str = "order_date") -> Column:
    """``ts`` falls in calendar years ``first`` to ``last``, both included."""
    start = F.lit(f"{first:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{last + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col(ts) >= start) & (F.col(ts) < end)


def int_mean(col: Column | str) -> Column:
    """Mean of an integer column truncated toward zero (sum div count); null when no value."""
    c = F.col(col) if isinstance(col, str) else col
    return truncated_ratio(F.sum(c), F.count(c))


def truncated_ratio(total: Column, n: Column) -> Column:
    """Integral ``total / n`` truncated toward zero as a bigint; null when ``n`` is 0 or null.

    ``total - total % n`` is an exact multiple of ``n`` (the remainder takes the
    sign of ``total``), so the division is exact.
    """
    return F.when(n > 0, ((total - total % n) / n).cast("bigint"))


def double_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when either is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """A whole number of millionths over another whole number, in units of 1, rounded once half away from zero to 6 places.

    Decimal division rounds at a scale of its own, so that a second rounding could go
    the other way.  Here the rounded result is a whole multiple of the divisor before
    the division, which is then exact.  Null when the denominator is 0 or an operand is null.
    """
    twice = F.abs(denominator) * 2
    whole = F.abs(numerator) * 2 + F.abs(denominator)
    rounded = F.try_divide(whole - whole % F.nullif(twice, F.lit(0)), twice).cast("decimal(32,0)")
    return (F.signum(numerator) * F.signum(denominator)).cast("int") * (rounded * F.lit(Decimal("0.000001"))).cast(MONEY_6)


def as_decimal(value: Decimal | float | int | str) -> Column:
    """A literal with an exact decimal type for threshold comparisons."""
    return F.lit(Decimal(str(value)))
