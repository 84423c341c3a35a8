"""Licence scan, benchmark decontamination and shared lines against plain versions over the same rows."""

from __future__ import annotations

from collections import defaultdict

from marginlens.llm import decontamination, license_scan, line_dedup
from marginlens.llm.words import words_of

from .rows import TEXTS, documents


def _starts(words, phrase):
    phrase = [w.encode() for w in phrase.split()]
    return [n for n in range(len(words)) if words[n : n + len(phrase)] == phrase]


def test_licence_phrases_are_found_at_every_place(spark):
    texts = TEXTS + [
        (20, "MIT License mit license. The GNU General Public License; cc-by cc by"),
        (21, "mit mit license license mit"),
        (22, "general public license gnu"),
    ]
    found = license_scan.scan_licenses(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    expected = defaultdict(list)
    for doc_id, text in texts:
        words = words_of(text)
        places = {label: _starts(words, phrase) for phrase, label in license_scan.PHRASES.items()}
        starts = sorted(sum(places.values(), []))
        labels = ",".join(sorted(label for label, at in places.items() if at))
        expected[doc_id].append((len(words), len(starts), min(starts, default=None), max(starts, default=None), labels))
    actual = defaultdict(list)
    for row in found:
        actual[row.doc_id].append((row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert {k: sorted(v, key=str) for k, v in actual.items()} == {k: sorted(v, key=str) for k, v in expected.items()}


def test_a_notice_with_changed_words_is_found(spark):
    text = (
        "permission is hereby granted free of any charge to any person obtaining a copy of this software and the "
        "associated documentation files"
    )
    (row,) = license_scan.scan_licenses(documents(spark, [(1, text)])).collect()
    assert row.labels == "mit-text" and row.base_labels == "" and row.score >= 0.8


def test_contamination_matches_a_plain_search(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta"
    items = [(1, passage), (2, "Short one"), (3, None), (4, ""), (1, "gamma delta epsilon zeta"), (None, "river bank today")]
    texts = TEXTS + [(30, f"x {passage.upper()}! y short, one"), (31, "alpha beta gamma"), (32, "short " * 50 + "one"), (33, "short one, river bank today")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for n in range(max(1, len(words) - 3) if words else 0):
            windows[tuple(words[n : n + 4])].add(item)
    for pass_bytes in (1 << 20, 200):  # in one pass and in several
        found = decontamination.mark_contamination(documents(spark, texts), benchmark, window=4, pass_bytes=pass_bytes)
        rows = {(r.doc_id, r.text): r.contamination for r in found.collect()}
        for doc_id, text in texts:
            words, hit, names = words_of(text), set(), set()
            for window, owners in windows.items():
                for n in range(len(words) - len(window) + 1):
                    if tuple(words[n : n + len(window)]) == window:
                        hit.update(range(n, n + len(window)))
                        names |= {str(o) for o in owners if o is not None}
            c = rows[doc_id, text]
            assert (c.n_words, c.n_hit, c["items"]) == (len(words), len(hit), sorted(names))
            assert c.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_an_empty_benchmark_leaves_all_documents(spark):
    docs = documents(spark)
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([], "item_id long, text string"))
    assert kept.columns == docs.columns and kept.count() == len(TEXTS)


def test_lines_on_many_sites_are_removed(spark):
    texts = [(n, f"own {n}\n Footer of all \n\nhalf {n % 2}") for n in range(6)] + TEXTS
    docs = documents(spark, texts)
    rows = docs.collect()
    sites = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            sites[line.strip()].add(r.source)
    expected = [
        "\n".join(x for x in (r.text or "").split("\n") if not x.strip() or len(sites[x.strip()] - {None}) < 3) for r in rows
    ]
    cleaned = line_dedup.remove_shared_lines(docs, min_sites=3)
    assert sorted((r.text or "") for r in cleaned.collect()) == sorted(expected)
    assert "own 3\n" in expected and "own 4\n\nhalf 0" in expected
    assert line_dedup.remove_shared_lines(docs.limit(0), min_sites=3).count() == 0


def test_sketches_and_exact_counts_agree_near_the_threshold(spark):
    lines = spark.range(3000).selectExpr("id % 3 as line", "concat('s', id % 1000) as site").where("line < 2 or site < 's5'")
    exact = {r.line for r in lines.groupBy("line").agg({"site": "count"}).collect()}
    assert exact == {0, 1, 2}
    counts = {r[0]: r[1] for r in lines.distinct().groupBy("line").count().collect()}
    for least in (400, 999, 1000, 1001):
        found = {r.line for r in line_dedup.shared_lines(lines, least).collect()}
        assert found == {line for line, n in counts.items() if n >= least}
