"""Shards of equal size for documents whose copies stay together, by Karmarkar-Karp differencing.

Documents with equal texts form a group that is not divided unless it is larger than
a whole shard.  Large groups are placed one by one; small ones are first gathered into bundles by a hash, so
what is placed stays a few thousand items however large the corpus.  Differencing
takes the two partial partitions with the largest spread and joins them in
opposite order, the fullest shard of one with the emptiest of the other, until one
partition is left.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.sources.storage import checkpointed

# Bundles of small groups for each shard; a group larger than such a bundle's share is placed alone.
BUNDLES = 256
# Parts for each shard's worth of a group that no shard can hold.
PARTS = 8
# Rows of a shard that one task numbers.
SLOT_ROWS = 200_000


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, with near-equal totals (Karmarkar-Karp, k-way).

    Ties are broken by position, so equal input gives equal shards.
    """
    if not sizes:
        return []
    partial = [np.array([size] + [0] * (shards - 1), dtype=np.int64) for size in sizes]
    joined: list[tuple[int, int, np.ndarray]] = []  # the two parts, and the shard of the second for each of the first
    heap = [(-size, n) for n, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = partial[a] + partial[b][::-1]  # each is sorted, fullest first
        order = np.argsort(-total, kind="stable")
        joined.append((a, b, order))
        partial.append(total[order])
        heapq.heappush(heap, (int(total.min() - total.max()), len(partial) - 1))
    # walk back from the last partition: where does each position of a part end up?
    place = {len(partial) - 1: np.arange(shards)}
    for n in range(len(joined) - 1, -1, -1):
        a, b, order = joined[n]
        at = np.empty(shards, dtype=np.int64)
        at[order] = place.pop(len(sizes) + n)
        place[a], place[b] = at, at[::-1]
    return [int(place[n][0]) for n in range(len(sizes))]


def assign_shards(docs: DataFrame, shards: int = 24, overhead: int = 8) -> DataFrame:
    """One row per document with its shard: doc_id, size, text_crc32, shard, slot.

    ``size`` is the UTF-8 length of the text (null: 0) plus ``overhead``; shards have
    near-equal totals of it.  ``slot`` numbers the documents of a shard from 0 without
    gaps, by id within blocks.  Documents with equal texts share a shard unless
    together they are larger than an equal share of all bytes: such a group is dealt
    out in parts.  Repeated rows are documents of their own.  No documents give no rows.
    """
    text = F.col("text").cast("string")
    body = F.coalesce(text, F.lit(""))
    rows = checkpointed(
        docs.select(
            F.col("doc_id"),
            (F.octet_length(body) + overhead).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.unhex(F.md5(body)).alias("copy"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    bundles = shards * BUNDLES
    alone = max(1, (total or 0) // bundles)
    groups = rows.groupBy("copy").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > alone)
    # at most ``bundles`` groups can be larger than the mean bundle
    shares = F.col("bytes") * shards / F.lit(total or 1)
    parts = F.when(shares > 1, F.ceil(shares * PARTS)).otherwise(1).cast("int")
    large = F.broadcast(groups.select("copy", parts.alias("parts")))
    rows = rows.join(large, "copy", "left").select(
        "doc_id",
        "size",
        "text_crc32",
        "row",
        F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("copy"), F.lit(bundles))).alias("bundle"),
        F.when(F.col("parts").isNotNull(), F.xxhash64("copy", F.pmod(F.xxhash64("row"), "parts"))).alias("group"),
    )
    items = rows.groupBy("bundle", "group").agg(F.sum("size").alias("bytes")).orderBy("bundle", "group").collect()
    placed = [(*item[:2], shard) for item, shard in zip(items, difference([i["bytes"] for i in items], shards))]
    placed = docs.sparkSession.createDataFrame(placed, "b long, g long, shard int")
    same = F.col("bundle").eqNullSafe(F.col("b")) & F.col("group").eqNullSafe(F.col("g"))
    rows = rows.join(F.broadcast(placed), same).drop("bundle", "group", "b", "g")
    return _with_slots(rows, max(1, -(-(count or 0) // (shards * SLOT_ROWS)))).drop("row")


def _with_slots(rows: DataFrame, blocks: int) -> DataFrame:
    """Number the rows of each shard from 0: within blocks side by side, each starting where the one before ends."""
    rows = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    ends = rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    starts = ends.select("shard", "block", before.alias("start"))
    own = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "row")) - 1
    rows = rows.withColumn("own", own).join(starts, ["shard", "block"])
    return rows.withColumn("slot", F.col("start") + F.col("own")).drop("block", "own", "start")
