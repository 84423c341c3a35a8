"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits: a bit is set when it is set in more than half of the
hashes of the document's word shingles.  Documents whose fingerprints differ in
at most ``max_bits`` bits are linked, and links join into groups.

Fingerprints that differ in few bits agree on whole blocks of bits, so they are
dealt into shards by the blocks they share.  Each shard is a BK-tree: a node's
children are keyed by their integer Hamming distance to it, and a search with
radius r that stands at distance d follows only the edges from d - r to d + r.
The trees grow in number with the corpus, so they meet their searches by a
shuffle on the shard rather than by a broadcast.  A crowded shard is split into
several trees, and its fingerprints search each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.components import connected_components
from marginlens.sources.storage import checkpointed

SEED = 42
# Fingerprints in one BK-tree at most; a larger shard gets several trees.
TREE_SIZE = 1024
# Mean number of fingerprints a shard may hold before finer shards are used.
SHARD_FILL = 64

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_COLUMN = 256 * np.arange(8)


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; no words give 0.

    Words are what white space separates, with A-Z in lower case; a text with
    fewer words than ``shingle`` is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), (ends[-last:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], dtype="<u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _COLUMN).ravel(), minlength=2048).reshape(8, 256)
    set_bits = (counts @ _BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<i8")[0])


def fingerprint_udf(shingle: int):
    """A column function giving the fingerprint of a text column."""

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in text], dtype="int64")

    return of.asNondeterministic()


def search_trees(tree: np.ndarray, prints: np.ndarray, member: np.ndarray, query: np.ndarray, radius: int) -> np.ndarray:
    """Links between the queries and members of BK-trees, as rows (position, position).

    ``tree`` names the tree of each fingerprint.  All trees grow and are searched
    together, level by level: the first member of a node's subtree is the node,
    the others go to its child at their distance.  The links found connect all
    fingerprints within the radius, directly or through others: where a search is
    linked to a node it skips the children that are linked to that node as well.
    """
    found = [np.empty((0, 2), np.int64)]
    at = np.flatnonzero(member)
    place = tree[at]
    searching = np.flatnonzero(query)
    stands = tree[searching]
    while len(at) and len(searching):
        order = np.lexsort((at, place))
        at, place = at[order], place[order]
        subtrees, first = np.unique(place, return_index=True)
        node = at[first]
        own = np.searchsorted(subtrees, place)
        k = np.minimum(np.searchsorted(subtrees, stands), len(subtrees) - 1)
        there = subtrees[k] == stands
        searching, k = searching[there], k[there]
        distance = np.bitwise_count(prints[searching] ^ prints[node[k]]).astype(np.int64)
        linked = distance <= radius
        pairs = np.stack((searching[linked], node[k[linked]]), axis=1)
        found.append(pairs[pairs[:, 0] != pairs[:, 1]])
        rest = np.ones(len(at), bool)
        rest[first] = False
        at, own = at[rest], own[rest]
        edge = np.bitwise_count(prints[at] ^ prints[node[own]]).astype(np.int64)
        place = own * 65 + edge
        children = np.unique(place)
        steps = distance[:, None] + np.arange(-radius, radius + 1)
        follow = (steps >= 0) & (steps <= 64) & ~(linked[:, None] & (steps <= radius))
        keys = (k[:, None] * 65 + steps)[follow]
        who = np.broadcast_to(searching[:, None], steps.shape)[follow]
        some = np.isin(keys, children)
        searching, stands = who[some], keys[some]
    return np.concatenate(found)


def _link_shards(radius: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search the trees of a partition sorted by tree; the last tree of a batch waits for the next one."""
    kept = None

    def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        new = (rows[["shard", "i", "j"]].diff() != 0).any(axis=1).to_numpy()
        tree = np.cumsum(new)
        work = np.cumsum(np.bincount(tree)[tree]) // (TREE_SIZE * TREE_SIZE)
        _, cuts = np.unique(work[new], return_index=True)
        starts = np.flatnonzero(new)[cuts]
        prints = rows["print"].to_numpy().view(np.uint64)
        member, query = rows["member"].to_numpy(), rows["query"].to_numpy()
        for lo, hi in zip(starts, [*starts[1:], len(rows)]):
            s = slice(lo, hi)
            pairs = search_trees(tree[s], prints[s], member[s], query[s], radius)
            if len(pairs):
                ends = prints[s].view(np.int64)[pairs]
                yield pd.DataFrame({"a": ends[:, 0], "b": ends[:, 1]})

    for rows in batches:
        if kept is not None:
            rows = pd.concat([kept, rows], ignore_index=True)
        last = rows[["shard", "i", "j"]].iloc[-1]
        open_tree = (rows["shard"] == last["shard"]) & (rows["i"] == last["i"]) & (rows["j"] == last["j"])
        kept = rows[open_tree].reset_index(drop=True)
        rows = rows[~open_tree].reset_index(drop=True)
        if len(rows):
            yield from links(rows)
    if kept is not None and len(kept):
        yield from links(kept)


def _shard_keys(max_bits: int, prints: int) -> list[tuple[int, int]]:
    """Bit masks, one for each set of blocks that near fingerprints may agree on, numbered.

    With ``max_bits`` + s blocks any two near fingerprints agree on s whole
    blocks.  More blocks give longer keys and smaller shards, but more of them.
    """
    for agree in range(1, 65 - max_bits):
        blocks = max_bits + agree
        if prints <= SHARD_FILL << (64 * agree // blocks) or agree == 4:
            break
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    chosen = [sum(c) for c in combinations(masks, agree)]
    return [(n, m - (1 << 64) if m >> 63 else m) for n, m in enumerate(chosen)]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has one long column of distinct fingerprints.
    """
    (name,) = prints.columns
    masks = _shard_keys(max_bits, prints.count())
    shards = F.explode(F.array(*[F.xxhash64(F.lit(n), F.col(name).bitwiseAND(F.lit(m))) for n, m in masks]))
    rows = prints.select(F.col(name).alias("print"), shards.alias("shard"))
    crowded = rows.groupBy("shard").count().where(F.col("count") > TREE_SIZE)
    crowded = crowded.select("shard", F.ceil(F.col("count") / TREE_SIZE).cast("int").alias("trees"))
    rows = rows.join(crowded, "shard", "left").withColumn("trees", F.coalesce("trees", F.lit(1)))
    # part p of a crowded shard meets part q in tree (min, max): p's rows go there once for each q
    rows = rows.withColumn("own", F.pmod(F.xxhash64("print", F.lit(SEED)), "trees").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    rows = rows.select(
        "shard",
        F.least("own", "other").alias("i"),
        F.greatest("own", "other").alias("j"),
        "print",
        (F.col("own") <= F.col("other")).alias("member"),
        (F.col("own") >= F.col("other")).alias("query"),
    )
    rows = rows.repartition("shard", "i", "j").sortWithinPartitions("shard", "i", "j")
    return rows.mapInPandas(lambda batches: _link_shards(max_bits, batches), "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its fingerprint and the group it belongs to.

    Returns ``doc_id``, ``text_hash`` (XXH64 of the text; tells apart rows that
    share an id), ``fingerprint`` (long), ``group`` (the smallest fingerprint that
    links lead to) and ``component_id`` (the smallest doc_id of the group).

    Null and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows are in one group.  A group whose ids are all null has a null
    ``component_id``.  No documents give no rows.
    """
    body = F.col(text).cast("string")
    prints = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(body).alias("text_hash"),
        fingerprint_udf(shingle)(body).alias("fingerprint"),
    )
    prints = checkpointed(prints)
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    groups = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("group")
    )
    least = groups.groupBy("group").agg(F.min("least_id").alias("component_id"))
    members = checkpointed(groups.select("fingerprint", "group").join(least, "group"))
    return prints.join(members, "fingerprint").select("doc_id", "text_hash", "fingerprint", "group", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Columns stay as they are.  Repeated rows and documents without an id count
    like any others: one row of their group stays.
    """
    groups = simhash_groups(docs, shingle, max_bits)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    keys = first.select(F.col("first.doc_id").alias("_keep_id"), F.col("first.text_hash").alias("_keep_hash"))
    same = F.xxhash64(docs["text"].cast("string")) == F.col("_keep_hash")
    kept = docs.join(keys, same & docs["doc_id"].eqNullSafe(F.col("_keep_id")))
    return kept.dropDuplicates(["_keep_id", "_keep_hash"]).drop("_keep_id", "_keep_hash")
