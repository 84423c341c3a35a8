"""Near-duplicate documents and vectors against all pairs of small tables."""

from __future__ import annotations

import numpy as np
import xxhash

from marginlens.llm import embedding_dedup, simhash_dedup
from marginlens.llm.components import connected_components

from .rows import LONG, TEXTS, documents


def _groups(ids, linked):
    """The smallest id that links lead to, for each position."""
    least = list(ids)
    while True:
        new = [min([least[i]] + [least[j] for j in range(len(ids)) if linked[i][j]]) for i in range(len(ids))]
        if new == least:
            return least
        least = new


def test_fingerprint_bits_are_set_in_more_than_half_of_the_shingles():
    for text in (LONG[:5000], "a b c", "A b  c d\te", "é è"):
        words = text.lower().split()
        shingles = [" ".join(words[n : n + 4]) for n in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash_dedup.fingerprint(text, 4) & (1 << 64) - 1 == bits
    assert simhash_dedup.fingerprint(None, 4) == simhash_dedup.fingerprint(" \n", 4) == 0


def test_near_fingerprints_are_linked_as_all_pairs_would(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.integers(-(2**63), 2**63 - 1, 60)
    prints = set(base.tolist()) | {0, -1}
    for value in base:
        for _ in range(6):
            value ^= np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 63, rng.integers(1, 6)))
            prints.add(int(value))
    prints = sorted(prints)
    array = np.array(prints).view(np.uint64)
    linked = np.bitwise_count(array[:, None] ^ array) <= 4
    expected = dict(zip(prints, _groups(prints, linked)))
    table = spark.createDataFrame([(p,) for p in prints], "p long")
    for size in (1024, 8):  # whole shards, and shards split into several trees
        monkeypatch.setattr(simhash_dedup, "TREE_SIZE", size)
        found = {r.node: r.component for r in connected_components(simhash_dedup.near_links(table, 4)).collect()}
        assert {p: found.get(p, p) for p in prints} == expected


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    groups = simhash_dedup.simhash_groups(docs)
    assert groups.count() == len(TEXTS)
    assert {r.component_id for r in groups.where("doc_id in (3, 4, 5)").collect()} == {3}
    kept = simhash_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:7]) for r in kept.collect()) == [
        (0, "a row w"), (1, "The qui"), (3, ""), (6, LONG[:7]), (7, "One wor"), (8, "Été à l"), (9, "Shared "), (9, "another"),
    ]
    assert simhash_dedup.keep_one_per_group(docs.limit(0)).count() == 0


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[n % 40] + rng.normal(scale=0.25, size=16)).tolist() for n in range(600)]
    vectors[7] = vectors[47]
    vectors[8] = [2 * x for x in vectors[48]]
    usable = len(vectors)
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [float("inf")], [None] + [1.0] * 15, [1.0] * 3]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    unit = np.array(vectors[:usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    monkeypatch.setattr(embedding_dedup, "BAND_ROWS", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK_MEMBERS", 50)
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(table).collect()}
    assert len(found) == len(vectors)
    counts = [found[n].n_links for n in range(usable)]
    assert all(a <= b for a, b in zip(counts, linked.sum(1)))
    assert sum(counts) >= 0.99 * linked.sum()
    groups = _groups(range(usable), linked)
    assert np.mean([found[n].component_id == groups[n] for n in range(usable)]) >= 0.99
    assert all((found[n].n_links, found[n].component_id, found[n].kept) == (0, n, True) for n in range(usable, len(vectors)))
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0
    assert embedding_dedup.near_vectors(table.where(f"vec_id >= {usable} and vec_id < {usable + 4}")).count() == 4


def test_vectors_of_every_length_are_searched(spark):
    vectors = [[1.0, 0.0, float(n)] for n in range(5)] + [[3.0, 4.0], [3.0, 4.1], [-3.0, 4.0], [2.0], [5.0], [-1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(table).collect()}
    assert [found[n] for n in range(5, 11)] == [(1, 5), (1, 5), (0, 7), (1, 8), (1, 8), (0, 10)]
    assert [found[n] for n in range(5)] == [(0, 0), (1, 1), (3, 1), (2, 1), (2, 1)]
