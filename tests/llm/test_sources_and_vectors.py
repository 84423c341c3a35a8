"""Source divergence, vector codes and nearest neighbours against plain versions on small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marginlens.llm import curve_search, jobs, source_divergence, vector_codes

from .rows import LONG, TEXTS, documents

VECTORS = "vec_id long, embedding array<double>, label int, codes string, place long"


def _plain_divergence(docs, min_df, top):
    """Every rate of every term, one pair after the other."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    held, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        held[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    rows = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_df]

        def rates(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        sources = {s: count for of, s in used if of == lang for count in [used[of, s]]}
        whole = rates(sum(sources.values(), Counter()))
        p = {s: rates(count) for s, count in sources.items()}
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((p[s][t] - whole[t]) ** 2 // whole[t], t) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda r: (-r[0], r[1]))[:top])):
                found.sort(key=lambda r: (-r[0], r[1].encode()))
                rows |= {(lang, s, part, item, value, rank + 1) for rank, (value, item) in enumerate(found)}
    return rows


@pytest.mark.parametrize("fit_terms", [source_divergence.FIT_TERMS, 300])
def test_source_divergence_equals_the_plain_sums(spark, monkeypatch, fit_terms):
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", 500)
    texts = [*TEXTS, *((n, LONG[n * 50 : n * 50 + 4000] + " Éte éte été") for n in range(20, 40)), (50, "123 !"), (51, "fox Fox the")]
    docs = documents(spark, texts)
    expected = _plain_divergence([tuple(r) for r in docs.select("text", "lang", "source").collect()], 3, 5)
    found = source_divergence.source_divergence(docs, min_df=3, top=5, fit_terms=fit_terms)
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_source_divergence_without_terms_or_documents(spark):
    few = documents(spark, [(1, "one"), (2, None), (3, "two")])
    assert {tuple(r)[2:5:2] for r in source_divergence.source_divergence(few).collect()} <= {("pair", 0)}
    assert source_divergence.source_divergence(few.limit(0)).count() == 0


def _odd_vectors(rng, n=90, length=10):
    vectors = [(i, rng.normal(size=length).tolist(), i % 3 or None) for i in range(n)]
    vectors = [(i, [*v[:-1], 0.0], label) for i, v, label in vectors]
    vectors += [(n + i, vectors[7][1], 1) for i in range(30)]  # copies
    odd = [None, [0.0] * length, [None] + [1.0] * (length - 1), [math.nan] * length, [math.inf] * length, [], [1.0, -2.0, 0.5]]
    vectors += [(200 + i, v, 2) for i, v in enumerate(odd)]
    return [(*v, "x", 1) for v in vectors]


def test_codebook_finds_the_nearest_entry():
    rng = np.random.default_rng(1)
    for spread in (3, 1000, 10**12):
        entries = rng.integers(-spread, spread, (40, 5)).astype(object if spread > 10**9 else np.int64)
        points = rng.integers(-2 * spread, 2 * spread, (300, 5)).astype(entries.dtype)
        near, distance = vector_codes.Codebook(entries).nearest(points)
        every = ((points[:, None] - entries[None]) ** 2).sum(2)
        assert (distance == every.min(1)).all()
        assert all(row.tolist().index(min(row)) == code for row, code in zip(every, near))


def test_vector_codes_equal_plain_k_means(spark, tmp_path):
    rows = _odd_vectors(np.random.default_rng(2), length=16)
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in jobs.compressed_vectors(spark, str(tmp_path)).collect()}
    assert set(found) == {r[0] for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}

    whole = {r[0]: [math.floor(4096 * x) for x in r[1]] for r in rows if r[0] in found and len(r[1]) == 16}
    cut = {i: [v[n : n + 2] for n in range(0, 16, 2)] for i, v in whole.items()}
    books = [[cut[i][part] for i in sorted(cut)[:16]] for part in range(8)]

    def nearest(point, entries):
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), n) for n, e in enumerate(entries))

    for _ in range(6):
        for part, entries in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v[part], entries)[1]].append(v[part])
            books[part] = [[sum(c) // len(c) for c in zip(*members[n])] if n in members else e for n, e in enumerate(entries)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    for i, v in cut.items():
        best = [nearest(point, entries) for point, entries in zip(v, books)]
        assert found[i].code == "".join(f"{n:02x}" for _, n in best)
        assert found[i].error == sum(d for d, _ in best)
        assert found[i].codebooks_sha256 == digest
    labels = {r[0]: r[2] for r in rows}
    for i, r in found.items():
        assert r.label_error == sum(o.error for o in found.values() if labels[o.vec_id] == labels[i])


def test_huge_components_and_empty_tables_of_vectors(spark):
    rows = [(1, [1e300, 0.1]), (2, [1e300, 0.2]), (3, [0.0, 0.3]), (4, [-1e9, 1e9])]
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), parts=2, codes=2)
    errors = {r.vec_id: r.compressed.error for r in coded.collect()}
    assert errors[1] is not None and errors[3] is None  # too far from every entry for a long
    empty = spark.createDataFrame([], VECTORS)
    assert vector_codes.compress_vectors(empty)[0].count() == 0
    assert curve_search.nearest_neighbours(empty, empty).count() == 0


def test_hilbert_places_visit_neighbouring_cells():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1).T
        places = curve_search.hilbert_places(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def _plain_neighbours(rows, query, k):
    own = next(v for i, v in rows if i == query)
    scores = [(-float(np.dot(v, own)), i) for i, v in rows if i != query and len(v) == len(own)]
    return sorted(scores)[:k]


@pytest.mark.parametrize("block", [4096, 16])
def test_neighbours_equal_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(curve_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(curve_search, "STRETCH_QUERIES", 8)
    rows = _odd_vectors(np.random.default_rng(3))
    table = spark.createDataFrame(rows, VECTORS)
    found = defaultdict(list)
    for r in curve_search.nearest_neighbours(table, table.where("vec_id % 5 = 0"), k=6, recall=1.0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score, r["rank"]))
    usable = [(r[0], r[1]) for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])]
    hits = total = 0
    for query in (i for i, v in usable if i % 5 == 0):
        best = _plain_neighbours(usable, query, 6)
        total += len(best)
        hits += len({i for _, i in best} & {i for i, _, _ in found[query]})
        assert [rank for _, _, rank in found[query]] == list(range(1, len(best) + 1))
        for i, score, _ in found[query]:
            assert score == pytest.approx(float(np.dot(dict(usable)[i], dict(usable)[query])), rel=1e-12)
    assert hits >= (total if block == 4096 else 0.95 * total)


def test_neighbours_among_clustered_vectors_of_unequal_length(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    vectors = (centres[rng.integers(0, 60, 3000)] + 0.2 * rng.normal(size=(3000, 24))) * rng.uniform(0.5, 2, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = curve_search.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    hits = 0
    for query, mine in found.groupby("query_id"):
        products = vectors @ vectors[query]
        products[query] = -np.inf
        hits += len(set(np.argsort(-products)[:10]) & set(mine["vec_id"]))
    assert hits >= 0.9 * 10 * 150
