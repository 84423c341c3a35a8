"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has a codebook of its own; a pair of codewords, one for each
half, is a cell of a product grid.  Every vector lies in the cell of its nearest
codewords and searches the cells around itself as far as near vectors are expected:
the reach is set on vectors made to lie exactly at the least similarity, so that
``recall`` of them are found.  Candidates are then verified by their cosine in double
precision.  Vectors of different lengths have grids of their own.

Cells that share their first codeword form a band, and a vector travels once to
each band that it searches.  Crowded bands are split into blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.components import connected_components
from marginlens.sources.storage import checkpointed

# Vectors that the codebooks and the reach are fitted on; all vectors are indexed and searched.
FIT_ROWS = 20_000
# Vectors for each codeword, and the largest codebook.
BAND_ROWS = 1_000
MAX_CODES = 1_024
# Rows of a block: members of a band, and vectors that search them.
BLOCK_MEMBERS = 4_096
BLOCK_QUERIES = 8_192


@dataclass(frozen=True)
class Grid:
    """The codebooks of both halves, how far a search goes, and the number of the first band."""

    first: np.ndarray
    second: np.ndarray
    reach: float
    start: int = 0

    def detours(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much farther each codeword is than the nearest one (squared distance), for both halves."""
        cut = self.first.shape[1]
        found = []
        for half, codes in ((unit[:, :cut], self.first), (unit[:, cut:], self.second)):
            far = (codes**2).sum(1) - 2 * half @ codes.T
            found.append(far - far.min(1, keepdims=True))
        return found[0], found[1]


def _codebook(halves: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of ``size`` clusters by k-means."""
    centres = halves[rng.choice(len(halves), size, replace=False)]
    for _ in range(10):
        near = ((centres**2).sum(1) - 2 * halves @ centres.T).argmin(1)
        count = np.bincount(near, minlength=size)
        total = np.zeros_like(centres)
        np.add.at(total, near, halves)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def fit_grid(unit: np.ndarray, codes: int, least: float, recall: float, seed: int = 0) -> Grid:
    """Codebooks for unit vectors, and the reach that finds ``recall`` of the pairs with cosine ``least``."""
    rng = np.random.default_rng(seed)
    cut = max(1, unit.shape[1] // 2)
    codes = min(codes, len(unit))
    grid = Grid(_codebook(unit[:, :cut], codes, rng), _codebook(unit[:, cut:], codes, rng), 0.0)
    aside = rng.normal(size=unit.shape)
    aside -= (aside * unit).sum(1, keepdims=True) * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = least * unit + np.sqrt(max(0.0, 1 - least**2)) * aside
    here, there = grid.detours(unit), grid.detours(near)
    row = np.arange(len(unit))
    out = sum(a[row, b.argmin(1)] for a, b in zip(here, there))
    back = sum(b[row, a.argmin(1)] for a, b in zip(here, there))
    # a pair is found from either of its ends
    return Grid(grid.first, grid.second, float(np.quantile(np.minimum(out, back), recall)))


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the components of the given links: each node with the first node of its component."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units), dtype=np.float64).reshape(len(units), -1)


def _search_block(rows: pd.DataFrame, grids: dict[int, Grid], least: float) -> pd.DataFrame:
    """Links between the members of a block and the vectors that search it: (node, other, links)."""
    grid = grids[len(rows["unit"].iloc[0])]
    unit = _matrix(rows["unit"])
    node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    first, second = grid.detours(unit)
    own = first.argmin(1), second.argmin(1)
    member, query = np.flatnonzero(rows["member"]), np.flatnonzero(~rows["member"])
    band = int(rows["band"].iloc[0]) - grid.start
    found = []
    for cell in np.unique(own[1][member]):
        inside = member[own[1][member] == cell]
        here = query[first[query, band] + second[query, cell] <= grid.reach]
        for lo in range(0, len(here), 1024):
            some = here[lo : lo + 1024]
            q, m = np.nonzero(unit[some] @ unit[inside].T >= least)
            q, m = some[q], inside[m]
            q, m = q[node[q] != node[m]], m[node[q] != node[m]]
            if not len(q):
                continue
            # the member counts the link itself where its own search comes by
            alone = first[m, own[0][q]] + second[m, own[1][q]] > grid.reach
            links = np.bincount(q, copies[m], len(rows)) + np.bincount(m[alone], copies[q[alone]], len(rows))
            some_nodes, others = _stars(node[q], node[m])
            linked = np.flatnonzero(links)
            found.append(pd.DataFrame({"node": some_nodes, "other": others, "links": 0}))
            found.append(pd.DataFrame({"node": node[linked], "other": node[linked], "links": links[linked].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"node": [], "other": [], "links": []}, dtype="int64")


def _unit(vectors: pd.Series) -> pd.DataFrame:
    """Unit vectors as bytes of doubles, and a 128-bit hash of each; null for vectors that have none."""
    units = []
    for vector in vectors:
        unit = None
        if vector is not None and len(vector):
            v = np.asarray(vector, dtype=np.float64)
            top = np.abs(v).max()
            if 0 < top < np.inf:
                v = v / top  # so that squares neither overflow nor vanish
                unit = (v / np.linalg.norm(v) + 0.0).tobytes()  # adding zero leaves one kind of zero
        units.append(unit)
    return pd.DataFrame({"unit": units, "key": [u and xxhash.xxh3_128_digest(u) for u in units]}, dtype=object)


def _units(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Every vector as ``vec_id``, ``unit`` and ``key``."""
    unit = F.pandas_udf(_unit, "unit binary, key binary").asNondeterministic()(F.col(embedding).cast("array<double>"))
    return vectors.select(F.col(vec_id).alias("vec_id"), unit.alias("u")).select("vec_id", "u.unit", "u.key")


def near_vectors(
    vectors: DataFrame, least: float = 0.9, recall: float = 0.999, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors with a cosine of ``least`` or more;
    ``component_id`` is the smallest id that links lead to; ``kept`` marks the vector
    that bears it.

    Vectors that are null, empty, zero, or hold null or non-finite components link with
    nothing; others link with those of their own length.  Equal vectors are linked;
    repeated rows count as vectors of their own.  No vectors give no rows.
    """
    spark = vectors.sparkSession
    every = _units(vectors, vec_id, embedding)
    units = every.where("unit is not null")
    # equal vectors are searched once
    same = checkpointed(
        units.groupBy("key", F.octet_length("unit").alias("length"))
        .agg(F.first("unit").alias("unit"), F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    counts = same.groupBy("length").count().orderBy("length").collect()
    if not counts:
        return _with_groups(every, same.select("key", F.lit(0).alias("n"), F.col("least_id").alias("component")))
    grids: dict[int, Grid] = {}
    start = 0
    for length, count in counts:
        sample = same.where(F.col("length") == length).orderBy("key").limit(FIT_ROWS).select("unit").toPandas()
        grid = fit_grid(_matrix(sample["unit"]), max(1, min(MAX_CODES, count // BAND_ROWS)), least, recall)
        grids[length] = replace(grid, start=start)
        start += len(grid.first)
    sent = spark.sparkContext.broadcast(grids)

    def place(batches):
        for batch in batches:
            for length, rows in batch.groupby(batch["unit"].map(len)):
                grid = sent.value[length]
                first, _ = grid.detours(_matrix(rows["unit"]))
                yield pd.DataFrame(
                    {
                        "node": rows["node"],
                        "copies": rows["copies"],
                        "unit": rows["unit"],
                        "home": (first.argmin(1) + grid.start).astype("int32"),
                        "search": [(np.flatnonzero(f <= grid.reach) + grid.start).astype("int32") for f in first],
                    }
                )

    schema = "node long, copies long, unit binary, home int, search array<int>"
    placed = checkpointed(same.select("node", "copies", "unit").mapInPandas(place, schema))
    members = placed.select("node", "copies", "unit", F.col("home").alias("band"), F.lit(True).alias("member"))
    queries = placed.select("node", "copies", "unit", F.explode("search").alias("band"), F.lit(False).alias("member"))
    rows = members.union(queries)
    sizes = rows.groupBy("band").agg(F.count_if("member").alias("m"), F.count_if(~F.col("member")).alias("q"))
    blocks = sizes.select(  # one row per codeword
        "band", F.ceil(F.col("m") / BLOCK_MEMBERS).cast("int").alias("m_parts"), F.ceil(F.col("q") / BLOCK_QUERIES).cast("int").alias("q_parts")
    )
    rows = rows.join(F.broadcast(blocks), "band")
    mine, others = (F.when(F.col("member"), F.col(a)).otherwise(F.col(b)) for a, b in (("m_parts", "q_parts"), ("q_parts", "m_parts")))
    rows = rows.withColumn("mine", F.pmod(F.xxhash64("node"), mine)).withColumn("theirs", F.explode(F.sequence(F.lit(0), others - 1)))
    rows = rows.select(
        "band",
        F.when(F.col("member"), F.col("mine")).otherwise(F.col("theirs")).alias("m_part"),
        F.when(F.col("member"), F.col("theirs")).otherwise(F.col("mine")).alias("q_part"),
        *["node", "copies", "unit", "member"],
    )
    found = rows.groupBy("band", "m_part", "q_part").applyInPandas(
        lambda block: _search_block(block, sent.value, least), "node long, other long, links long"
    )
    found = checkpointed(found)
    groups = connected_components(found.select("node", "other"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = same.join(links, "node", "left").join(groups.select("node", "component"), "node", "left")
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    nodes = checkpointed(nodes.select("key", "least_id", links.alias("n"), F.coalesce("component", "node").alias("group")))
    least_ids = nodes.groupBy("group").agg(F.min("least_id").alias("component"))
    return _with_groups(every, nodes.join(least_ids, "group"))


def _with_groups(every: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every vector with the links and component of its node; one without a node stands alone."""
    found = every.select("vec_id", "key").join(nodes.select("key", "n", "component"), "key", "left")
    found = found.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
