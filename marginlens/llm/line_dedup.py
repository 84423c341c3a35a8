"""Removal of boilerplate lines that many sites share.

Each distinct line has a HyperLogLog sketch of the sites it stands on; sketches
merge as partial aggregates, so a line on millions of pages costs one small
sketch per task.  Lines whose estimate is too near the threshold to trust get an
exact count of their sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log2 of the registers of a sketch; the standard error is 1.04 / sqrt(registers), here 1.6 %.
SKETCH_BITS = 12
# Standard errors around the threshold within which sites are counted exactly.
BAND = 4


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def _line_key(line: Column) -> Column:
    """What makes two lines equal: their text without white space around it; blank lines have no key."""
    bare = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(bare != "", F.xxhash64(bare))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The keys (column ``line``) that stand on ``min_sites`` or more distinct sites.

    ``lines`` has the columns ``line`` and ``site``; lines without a site do not count.
    """
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
    sites = F.hll_sketch_estimate("sketch")
    margin = max(1.0, BAND * 1.04 / 2 ** (SKETCH_BITS / 2) * min_sites)
    spread = sketches.select("line", sites.alias("sites")).where(F.col("sites") >= min_sites - margin)
    sure = spread.where(F.col("sites") > min_sites + margin).select("line")
    near = spread.where(F.col("sites") <= min_sites + margin).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("site").alias("sites"))
    return sure.union(exact.where(F.col("sites") >= min_sites).select("line"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, site: str = "source", text: str = "text") -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` or more sites.

    The text loses those lines; ``n_lines`` and ``n_removed`` are added (replacing
    columns of these names).  Lines are compared without white space around them,
    and blank lines stay.  Null texts stay null and have no lines.  Repeated rows
    stay and are cleaned alike.
    """
    keys = F.transform(_lines(F.col(text)), _line_key)
    lines = docs.select(
        F.col("doc_id").alias("id"),
        F.xxhash64(F.col(text).cast("string")).alias("hash"),
        F.col(site).cast("string").alias("site"),
        F.explode(F.array_distinct(keys)).alias("line"),
    ).where(F.col("line").isNotNull())
    shared = shared_lines(lines.select("line", "site"), min_sites)
    drop = lines.join(shared, "line").groupBy("id", "hash").agg(F.collect_set("line").alias("_shared"))
    drop = drop.withColumnsRenamed({"id": "_id", "hash": "_hash"})
    same = docs["doc_id"].eqNullSafe(drop["_id"]) & (F.xxhash64(docs[text].cast("string")) == drop["_hash"])
    found = docs.join(drop, same, "left")
    split = _lines(F.col(text))
    kept = F.filter(split, lambda line: ~F.coalesce(F.array_contains("_shared", _line_key(line)), F.lit(False)))
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(F.size(split))
    n_kept = F.when(F.col("_shared").isNull(), n_lines).otherwise(F.size(kept))
    cleaned = F.when(F.col("_shared").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    found = found.withColumns({"n_lines": n_lines.cast("long"), "n_removed": (n_lines - n_kept).cast("long"), text: cleaned})
    return found.drop("_shared", "_id", "_hash")
