"""Nearest neighbours by inner product along shifted space-filling curves.

Vectors are projected to a few dimensions, in another direction and with another shift
for each curve, and sorted by their place on its Hilbert curve.  Spark partitions the
rows by ranges of that order.  Vectors near each other mostly lie near each other on
one of the curves, so each query is compared with the vectors around its own place on
every curve, and the best over all curves remain.

How far to look depends on the vectors.  A bounded number of queries is first compared
with all of them, and the window is made as wide as ``recall`` of their true neighbours
need.  Vectors without any structure need windows that hold most of the table.

For inner products of vectors of unequal length, vectors get one more component that
brings them all to the length of the longest; queries get zero there.  The nearest
vector is then the one in the most similar direction.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from marginlens.functions.joins import broadcast_if_bounded
from marginlens.llm.vector_codes import finite
from marginlens.sources.storage import checkpointed

# Vectors that the borders of the curves are fitted on, and queries that the window is fitted on.
FIT_ROWS = 20_000
FIT_QUERIES = 200
# Dimensions of a curve, and bits of each; both together fit a long.
DIMENSIONS = 8
BITS = 7
# Queries that are compared together, one after the other along a curve, and vectors that join them together.
STRETCH_QUERIES = 2_048
BLOCK_ROWS = 1_024

FOUND = "query_id long, vec_id long, score double"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (a row of coordinates below 2^bits) on the Hilbert curve through all cells."""
    axes = list(cells.astype(np.int64).T)
    # from the coarsest bit on, undo how each quadrant of the curve is turned and mirrored
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for d, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[d] = axis ^ swapped
            axes[0] = axes[0] ^ np.where(upper, below, swapped)
    for d in range(1, len(axes)):
        axes[d] = axes[d] ^ axes[d - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ flips) >> bit & 1
    return place


class Curves:
    """Projections, borders and shifts of several Hilbert curves for vectors of one length."""

    def __init__(self, sample: np.ndarray, longest: float, curves: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.axes = rng.normal(size=(curves, sample.shape[1] + 1, DIMENSIONS))
        self.shifts = rng.uniform(size=(curves, DIMENSIONS))
        seen = [self._directions(sample, False) @ axes for axes in self.axes]
        self.low = [rows.min(0) for rows in seen]
        self.width = [np.maximum(rows.max(0) - rows.min(0), 1e-12) for rows in seen]

    def _directions(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        if query:
            top = np.abs(vectors).max(1, keepdims=True)
            vectors = vectors / top
            return np.pad(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, 1)))
        vectors = vectors / self.longest
        rest = np.sqrt(np.maximum(0.0, 1 - (vectors**2).sum(1, keepdims=True)))
        return np.concatenate((vectors, rest), 1)

    def places(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """The place of each vector on each curve."""
        directions = self._directions(vectors, query)
        found = []
        for axes, low, width, shift in zip(self.axes, self.low, self.width, self.shifts):
            at = np.clip((directions @ axes - low) / width, 0, 1) + shift  # the shifted cube has sides of 2
            found.append(hilbert_places(np.minimum(at * 2 ** (BITS - 1), 2**BITS - 1).astype(np.int64), BITS))
        return np.stack(found, 1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def best_pairs(queries: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` members of largest inner product for each query, its own id left out; ties go to smaller ids."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})]
    if len(members) and len(queries):
        vectors, ids = _matrix(members["embedding"]), members["vec_id"].to_numpy()
        for n in range(0, len(queries), 512):
            own, wanted = queries["vec_id"].to_numpy()[n : n + 512], _matrix(queries["embedding"].iloc[n : n + 512])
            rough = wanted @ vectors.T
            rough[own[:, None] == ids] = -np.inf
            least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            # the product of two vectors can differ in its last bits with their places in a matrix
            slack = 1e-12 * np.linalg.norm(wanted, axis=1) * np.linalg.norm(vectors, axis=1).max()
            q, m = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
            score = (wanted[q] * vectors[m]).sum(1)
            order = np.lexsort((ids[m], -score, q))
            q, m, score = q[order], m[order], score[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            found.append(pd.DataFrame({"query_id": own[q], "vec_id": ids[m], "score": score})[rank < k])
    return pd.concat(found, ignore_index=True)


def _top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their rank, however often a pair was found."""
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _better(best: pd.DataFrame | None, queries: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each query so far, with more members taken in."""
    found = best_pairs(queries, members, k)
    if best is None:
        return found
    found = pd.concat([best, found], ignore_index=True).sort_values(["score", "vec_id"], ascending=[False, True])
    return found.groupby("query_id").head(k)


def _true_neighbours(members: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The exact neighbours of a bounded number of queries, compared with all members in blocks."""

    def compare(batches):
        best = None
        for batch in batches:
            best = _better(best, queries, batch, k)
        if best is not None:
            yield best

    return _top(members.select("vec_id", "embedding").mapInPandas(compare, FOUND), k)


def _count_rows(batches):
    """Adds to every row the numbers of members and of queries before it in its partition."""
    members = queries = 0
    for batch in batches:
        member = batch.column("member").to_numpy(zero_copy_only=False).astype(np.int64)
        before = members + np.cumsum(member) - member, queries + np.cumsum(1 - member) - (1 - member)
        members, queries = members + int(member.sum()), queries + int((1 - member).sum())
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, before)], [*batch.schema.names, "at", "nth"])


def _along_curves(members: DataFrame, queries: DataFrame, curves: Curves) -> DataFrame:
    """Members and queries once for each curve, with the numbers of members (``at``) and queries (``nth``) before them.

    Both count on from one curve to the next.
    """

    @F.pandas_udf("array<long>")
    def places(embedding: pd.Series, member: pd.Series) -> pd.Series:
        vectors, is_member = _matrix(embedding), member.to_numpy()
        return pd.Series(list(np.where(is_member[:, None], curves.places(vectors, False), curves.places(vectors, True))))

    rows = members.withColumn("member", F.lit(True)).union(queries.withColumn("member", F.lit(False)))
    rows = rows.select("*", F.posexplode(places("embedding", "member")).alias("curve", "place"))
    order = ["curve", "place", "tie"]
    # one place can hold any share of the rows; the tie spreads it over partitions
    rows = rows.withColumn("tie", F.xxhash64("vec_id")).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.drop("place", "tie")
    schema = StructType([*rows.schema.fields]).add("at", LongType()).add("nth", LongType())
    rows = checkpointed(rows.mapInArrow(_count_rows, schema).withColumn("part", F.spark_partition_id()))
    parts = rows.groupBy("part").agg(F.count_if("member").alias("m"), F.count_if(~F.col("member")).alias("q"))
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = parts.select("part", *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in ("m", "q")])
    rows = rows.join(F.broadcast(parts), "part")
    return rows.withColumn("at", F.col("at") + F.col("m")).withColumn("nth", F.col("nth") + F.col("q")).drop("part", "m", "q")


def _window(rows: DataFrame, truth: DataFrame, recall: float) -> int:
    """How many places to look to either side so that ``recall`` of the true neighbours are found on some curve."""
    pairs = F.broadcast(truth.select("query_id", F.col("vec_id").alias("found_id")))  # FIT_QUERIES times k rows
    asked = rows.where("not member").join(pairs, F.col("vec_id") == F.col("query_id")).select("query_id", "found_id", "curve", "at")
    found = rows.where("member").select(F.col("vec_id").alias("found_id"), "curve", F.col("at").alias("there"))
    far = found.join(F.broadcast(asked), ["found_id", "curve"]).groupBy("query_id", "found_id").agg(F.min(F.abs(F.col("at") - F.col("there"))).alias("far"))
    return far.agg(F.percentile("far", F.lit(recall))).first()[0] or 0


def _search(members: DataFrame, queries: DataFrame, k: int, curves: int, recall: float) -> DataFrame:
    """Neighbours among vectors of one length."""
    n_members, longest = members.agg(F.count("*"), F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)))).first()
    by_hash = F.xxhash64("vec_id")
    sample = members.orderBy(by_hash).limit(FIT_ROWS).select("embedding").toPandas()
    asked = queries.orderBy(by_hash).limit(FIT_QUERIES).toPandas()
    if not len(asked):
        return members.sparkSession.createDataFrame([], FOUND)
    rows = _along_curves(members, queries, Curves(_matrix(sample["embedding"]), longest, curves))
    width = int(_window(rows, _true_neighbours(members, asked, k), recall)) + k

    at = F.col("at") - F.col("curve") * F.lit(n_members)
    stretch = F.floor(F.col("nth") / STRETCH_QUERIES).alias("stretch")
    columns = ["vec_id", "embedding", "member"]
    asking = rows.where("not member").select("curve", stretch, *columns, at.alias("at"))
    ends = [F.greatest(F.col("first") - width, F.lit(0)), F.least(F.col("last") + width, F.lit(n_members - 1))]
    spans = asking.groupBy("curve", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    wanted = spans.select("curve", "stretch", F.explode(F.sequence(*[F.floor(end / BLOCK_ROWS) for end in ends])).alias("block"))
    wanted = broadcast_if_bounded(checkpointed(wanted))
    members = rows.where("member").select("curve", F.floor(at / BLOCK_ROWS).alias("block"), *columns).join(wanted, ["curve", "block"])
    both = asking.drop("at").union(members.select("curve", "stretch", *columns))
    # queries come before the members that they are compared with
    both = both.repartition("curve", "stretch").sortWithinPartitions("curve", "stretch", "member")
    return both.mapInPandas(lambda batches: _search_stretches(batches, k), FOUND)


def _search_stretches(batches, k: int):
    """The ``k`` best members for the queries of each stretch; only its queries are held, members pass by."""
    current, queries, best = None, None, None
    for batch in batches:
        for key, rows in batch.groupby(["curve", "stretch"]):
            if key != current:
                if best is not None:
                    yield best
                current, queries, best = key, None, None
            asking, members = rows[~rows["member"]], rows[rows["member"]]
            queries = asking if queries is None else pd.concat([queries, asking]) if len(asking) else queries
            if len(members):
                best = _better(best, queries, members, k)
    if best is not None:
        yield best


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 4, recall: float = 0.96) -> DataFrame:
    """Rows of query_id, rank, vec_id and score: the ``k`` vectors with the largest inner product found for each query.

    Both tables have columns ``vec_id`` (a whole number) and ``embedding``.  A query is not
    its own neighbour.  Of equal scores the smaller id comes first; a query with fewer than
    ``k`` other vectors gets all of them.  About ``recall`` of the true neighbours are found.

    Vectors that are null, empty, zero, or hold null or non-finite components take no part,
    nor do rows without an id; vectors are compared with those of their own length.  An id
    that several rows share is listed once for a query, with its best score.  Empty tables
    give no rows.
    """

    def usable(rows: DataFrame) -> DataFrame:
        value = F.col("embedding").cast("array<double>")
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding")).where("vec_id is not null")
        return rows.where(finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))

    # of equal vectors only the first k + 1 can be among the k nearest of any query
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    members = usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    members, queries = checkpointed(members), usable(queries)
    lengths = [row[0] for row in members.select(F.size("embedding")).distinct().collect()]
    found = [
        _search(*(rows.where(F.size("embedding") == length) for rows in (members, queries)), k, curves, recall)
        for length in sorted(lengths)
    ]
    found = reduce(DataFrame.union, found, members.sparkSession.createDataFrame([], FOUND))
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
