"""Join helpers.

Spark broadcasts a join side only when it fits in every executor's memory.
``broadcast_if_bounded`` makes that decision from a row count taken on the
table itself, so a dimension that unexpectedly grows falls back to a shuffled
join (which adaptive execution can still split when keys are skewed) instead of
crashing executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (in rows) that is ever broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven to be at most ``max_rows``.

    Larger inputs are returned unchanged and joined by shuffle.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def outer_join_many(one: DataFrame, many: DataFrame, key: str, keys: DataFrame | None = None) -> DataFrame:
    """``one`` left-outer-joined to ``many`` on ``key``, planned so that a hot key can be split.

    Adaptive execution splits a skewed partition only on a side whose rows the
    join may copy freely; for a left outer join that is the left side, not the
    many side where a hot key piles up.  So the matches come from an inner
    join (either side splittable), and the rows of ``one`` without a match from
    an anti join against the distinct keys of ``many``, which are reduced
    map-side first, so a hot key costs one row per map task.  ``keys`` may give the
    keys of ``many`` from a cheaper table, with repeats or not.

    Rows without a key match nothing and are added on their own, so both joins read the
    same rows of ``one`` and share their shuffle.
    """
    keyed = one.where(F.col(key).isNotNull())
    matched = keyed.join(many, key, "inner")
    unmatched = keyed.join((many if keys is None else keys).select(key).distinct(), key, "left_anti")
    rest = unmatched.unionByName(one.where(F.col(key).isNull()))
    return matched.unionByName(rest, allowMissingColumns=True)
