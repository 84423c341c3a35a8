"""Mixing documents to target weights by iterative proportional fitting.

The tokens of the corpus are summed into cells, one for each combination of
source, language and topic.  Raking scales the cells until the total of every
source, every language and every topic has its target share of a mixture of given
size.  A document is then kept with the probability that gives its cell this weight;
cells that are too small for theirs are kept whole.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.joins import broadcast_if_bounded
from marginlens.sources.storage import checkpointed

# A share below 1 as exponent lifts small groups and holds back large ones.
EXPONENT = 0.9
TOLERANCE = 1e-3
MAX_SWEEPS = 50
# Tokens of the mixture for each token of the corpus.
SHARE = 0.5

Target = float | Mapping[str, float]


def surface_topic(text: Column) -> Column:
    """A coarse topic by what a text shows: legal notices, contact data, markup or figures; else prose."""

    def holds(*parts: str) -> Column:
        return reduce(or_, [text.contains(part) for part in parts])

    return (
        F.when(holds("opyright", "icense", "icence", "ights reserved"), "legal")
        .when(holds("http://", "https://", "www.") | (text.contains("@") & text.rlike(r"\w@\w+\.\w")), "contact")
        .when(holds("</", "{", "/>"), "markup")
        .when(text.rlike("[0-9]{4}"), "figures")
        .otherwise("prose")
    )


def word_count(text: Column) -> Column:
    """Tokens of a text, taken as the parts between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _raw_target(dim: str, target: Target) -> Column:
    """What the cell's value of ``dim`` should have in total, in a unit of its own."""
    if isinstance(target, Mapping):
        shares = F.create_map(*[F.lit(x) for pair in target.items() for x in pair]) if target else F.create_map()
        return F.coalesce(F.element_at(shares, F.coalesce(F.col(dim), F.lit(""))), F.lit(0.0)).cast("double")
    return F.pow(F.sum("tokens").over(Window.partitionBy(dim)), F.lit(target))


def _free_total(dim: str, value: Column) -> Column:
    """Sum of ``value`` over the cells with the same ``dim`` that are not kept whole."""
    return F.sum(F.when(F.col("free"), value)).over(Window.partitionBy(dim))


def _scaled(cells: DataFrame, dims: list[str], size: float) -> DataFrame:
    """Scale column ``target_<dim>`` so that the values with free cells have ``size`` in total."""
    parts = {f"_part_{dim}": F.col(f"target_{dim}") / _free_total(dim, F.lit(1)) for dim in dims}
    sums = cells.withColumns(parts).where("free").agg(*[F.sum(part) for part in parts]).first()
    return cells.withColumns({f"target_{dim}": F.col(f"target_{dim}") * (size / total if total else 0.0) for dim, total in zip(dims, sums)})


def _fitted(cells: DataFrame, dims: list[str], tolerance: float, max_sweeps: int) -> DataFrame:
    """Scale the weights of the free cells until every marginal total meets its target."""
    for _ in range(max_sweeps):
        cells = cells.withColumn("_before", F.col("weight"))
        for dim in dims:
            now = _free_total(dim, F.col("weight"))
            cells = cells.withColumn("weight", F.col("weight") * F.when(F.col("free") & (now > 0), F.col(f"target_{dim}") / now).otherwise(1.0))
        cells = checkpointed(cells)
        moved = F.when(F.col("weight") > 0, F.abs(F.col("weight") / F.col("_before") - 1))
        done = (cells.agg(F.max(moved)).first()[0] or 0.0) <= tolerance
        cells = cells.drop("_before")
        if done:
            break
    return cells


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
    share: float | None = None,
) -> DataFrame:
    """``cells`` with column ``weight``: its tokens scaled until every marginal total meets its target.

    ``cells`` has a column for each key of ``targets`` and ``tokens`` above 0.  A
    target is a mapping from values to shares, or an exponent: shares are then in
    proportion to the natural total to that power.  Values that a mapping leaves out
    get nothing.  Stops when a sweep changes no cell by more than ``tolerance``.

    With ``share``, the weights add up to that share of all tokens and no cell weighs
    more than it has: cells that would are kept whole, and the others are raked again
    to what is left of the targets.  The total is smaller only where the values that
    have a target hold less.
    """
    dims = list(targets)
    cells = checkpointed(cells)  # the sums below read it several times
    size = (cells.agg(F.sum("tokens")).first()[0] or 0) * (1.0 if share is None else share)
    cells = cells.withColumns({f"target_{dim}": _raw_target(dim, target) for dim, target in targets.items()})
    cells = checkpointed(cells.withColumns({"weight": F.col("tokens").cast("double"), "free": F.lit(True)}))
    while True:
        cells = _fitted(_scaled(cells, dims, size), dims, tolerance, max_sweeps)
        if share is None:
            break
        over = F.col("free") & (F.col("weight") > F.col("tokens"))
        taken = cells.where(over).agg(F.sum("tokens")).first()[0]
        if not taken:
            break
        size -= taken
        whole = F.when(over, F.col("tokens")).otherwise(0)
        rest = F.when(over, 0.0).otherwise(F.col("weight"))
        # never less than the others weigh now, also where targets contradict each other
        left = {f"target_{dim}": F.greatest(F.col(f"target_{dim}") - _free_total(dim, whole), _free_total(dim, rest)) for dim in dims}
        cells = cells.withColumns(left).withColumns({"free": F.col("free") & ~over, "weight": F.least("weight", F.col("tokens").cast("double"))})
        cells = checkpointed(cells)
    return cells.drop("free", *[f"target_{dim}" for dim in dims])


def mix_documents(
    docs: DataFrame, targets: Mapping[str, Target] | None = None, seed: int = 0, column: str = "mix", share: float = SHARE
) -> DataFrame:
    """``docs`` with a struct ``column`` that says whether each document is drawn for the mixture.

    ``targets`` names ``source``, ``lang`` and ``topic`` (see ``rake``); all three are
    raked by default with exponent 0.9.  The mixture is expected to hold ``share`` of
    all tokens.  Fields: ``topic``, ``n_tokens``, ``probability`` (1 for cells that are
    kept whole) and ``sampled``, drawn by a hash of the id and ``seed``, so a rerun draws
    the same documents.

    A null source, language or topic is a value of its own.  Documents without
    words weigh nothing and are drawn like the others of their cell, always where
    the cell has no words at all.  Repeated ids are drawn together.
    """
    targets = targets or {"source": EXPONENT, "lang": EXPONENT, "topic": EXPONENT}
    text = F.col("text").cast("string")
    own = F.struct(
        F.col("source").cast("string").alias("source"),
        F.col("lang").cast("string").alias("lang"),
        F.coalesce(surface_topic(text), F.lit("prose")).alias("topic"),
    )
    docs = docs.withColumn("_cell", own).withColumn("_tokens", word_count(text))
    cells = docs.groupBy("_cell").agg(F.sum("_tokens").alias("tokens")).where("tokens > 0").select("_cell.*", "tokens")
    cells = rake(cells, targets, share=share)
    chances = cells.select(F.struct("source", "lang", "topic").alias("_of"), (F.col("weight") / F.col("tokens")).alias("_chance"))
    found = docs.join(broadcast_if_bounded(chances), F.col("_cell").eqNullSafe(F.col("_of")), "left")
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chance = F.coalesce("_chance", F.lit(1.0))
    mix = F.struct(
        F.col("_cell.topic").alias("topic"),
        F.col("_tokens").alias("n_tokens"),
        chance.alias("probability"),
        (draw < chance).alias("sampled"),
    )
    return found.withColumn(column, mix).drop("_cell", "_tokens", "_of", "_chance")


def draw_mixture(docs: DataFrame, targets: Mapping[str, Target] | None = None, seed: int = 0, share: float = SHARE) -> DataFrame:
    """The documents drawn for the mixture; columns stay as they are."""
    return mix_documents(docs, targets, seed, column="_mix", share=share).where("_mix.sampled").drop("_mix")
