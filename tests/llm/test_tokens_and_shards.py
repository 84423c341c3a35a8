"""Token records, token totals, source mixture, shards and toxicity on small tables."""

from __future__ import annotations

import glob
import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginlens.llm import mixing, sharding, token_counts, token_records, toxicity
from marginlens.llm.jobs import token_totals, tokenizer_path
from marginlens.llm.word_tokens import encoder

from .rows import TEXTS, documents


def _ids(text):
    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_remembered_words_give_the_ids_of_whole_texts():
    # made-up texts of letters that change in number when lower-cased or composed, marks, stops and separators
    letters = "abs\xe9\xdf\u0130\u0131 \u01c5\ufb01\u02b0\u0301\u0939\u093f\u0958\ufb1d\u5b57.,'19\x01\x1c\n-S\u03a3\u03c3 "
    rng = np.random.default_rng(8)
    encode = encoder(tokenizer_path())
    for _ in range(20_000):
        text = "".join(letters[i] for i in rng.integers(0, len(letters), rng.integers(1, 14)))
        assert encode.encode(text) == encode._ids(text).tobytes(), ascii(text)


def test_token_records_round_trip(spark, scratch):
    docs = documents(spark)
    target = f"{scratch}/records"
    token_records.write_records(docs, target, tokenizer_path())
    rows = token_records.token_positions(spark, target).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    found = sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert found == sorted((i or 0, _ids(t) + [1]) for i, t in TEXTS)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    # one record is read by its offset alone, and a changed byte is noticed
    row = next(r for r in rows if r.doc_id == 7)
    (path,) = glob.glob(f"{target}/records/part-{row.file:05d}*")
    with open(path, "rb") as file:
        file.seek(row.offset)
        assert token_records.read_frame(file)[1].tolist() == _ids("One word") + [1]
        file.seek(row.offset)
        record = bytearray(file.read(row.length))
    record[20] ^= 1
    with pytest.raises(ValueError):
        token_records.read_frame(io.BytesIO(record))


def test_no_documents_give_no_records(spark, scratch):
    token_records.write_records(documents(spark).limit(0), f"{scratch}/none", tokenizer_path())
    assert token_records.token_positions(spark, f"{scratch}/none").count() == 0


def test_signed_changes_add_up_to_a_fresh_count(spark, scratch):
    docs = documents(spark)
    before = docs.withColumn("change", F.lit(1))
    revised = docs.where("doc_id = 7")
    changes = revised.withColumn("change", F.lit(-1)).union(revised.withColumns({"text": F.lit("two more words"), "change": F.lit(1)}))
    gone = docs.where("doc_id = 6").withColumn("change", F.lit(-1))

    def commit(store, rows, batch):
        token_counts.commit_batch(rows, f"{scratch}/{store}", batch, tokenizer_path(), "words")

    for batch, rows in (("1", before), ("2/é", changes), ("3", gone), ("2/é", changes), ("none", gone.limit(0)), ("1", before)):
        commit("changes", rows, batch)
    text = F.when(F.col("doc_id") == 7, "two more words").otherwise(F.col("text"))
    after = docs.where("doc_id is null or doc_id <> 6").withColumn("text", text)
    commit("fresh", after.withColumn("change", F.lit(1)), "all")
    found, expected = (sorted(map(str, token_counts.corpus_totals(spark, f"{scratch}/{s}").collect())) for s in ("changes", "fresh"))
    assert found == expected and found


def test_totals_cover_every_document_after_all_changes(spark, data_root, scratch):
    location = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{location}/documents.parquet").withColumn("change", F.lit(1))
    token_counts.commit_batch(docs, f"{scratch}/fresh", "all", tokenizer_path(), "word_bpe_49k")
    found, expected = (sorted(map(str, t.collect())) for t in (token_totals(spark, location), token_counts.corpus_totals(spark, f"{scratch}/fresh")))
    assert found == expected and found


def test_a_batch_written_twice_at_once_counts_once(spark, scratch):
    rows = documents(spark).withColumn("change", F.lit(1))
    token_counts.commit_batch(rows, f"{scratch}/a", "1", tokenizer_path(), "words")
    once = sorted(map(str, token_counts.corpus_totals(spark, f"{scratch}/a").collect()))
    (attempt,) = os.listdir(f"{scratch}/a/batch=1")
    spark.read.parquet(f"{scratch}/a/batch=1/{attempt}").write.parquet(f"{scratch}/a/batch=1/attempt=zz")
    assert sorted(map(str, token_counts.corpus_totals(spark, f"{scratch}/a").collect())) == once


def test_raking_meets_every_marginal(spark):
    cells = [("a", "x", 100), ("a", "y", 300), ("b", "x", 50), ("b", "y", 10), (None, "x", 40)]
    table = spark.createDataFrame(cells, "source string, lang string, tokens long")
    targets = {"source": {"a": 0.5, "b": 0.3, "": 0.2}, "lang": {"x": 0.6, "y": 0.4}}
    rows = mixing.rake(table, targets, tolerance=1e-6, max_sweeps=200).collect()
    total = sum(r.weight for r in rows)
    for dim, shares in targets.items():
        for value, share in shares.items():
            assert sum(r.weight for r in rows if (r[dim] or "") == value) / total == pytest.approx(share, abs=1e-4)


def test_documents_are_drawn_by_their_chance(spark):
    docs = documents(spark)
    mixed = mixing.mix_documents(docs)
    assert mixed.count() == len(TEXTS)
    assert all(0 < r.mix.probability <= 1 for r in mixed.collect())
    assert mixing.draw_mixture(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    many = spark.range(20_000).selectExpr("id as doc_id", "'a b c' as text", "'en' as lang", "if(id % 4 = 0, 's', 't') as source")
    drawn = mixing.draw_mixture(many, {"source": {"s": 0.5, "t": 0.5}, "lang": {"en": 1.0}, "topic": {"prose": 1.0}})
    shares = {r.source: r["count"] for r in drawn.groupBy("source").count().collect()}
    assert shares["s"] == 5000 and shares["t"] == pytest.approx(5000, rel=0.05)


def test_a_rare_cell_leaves_the_size_of_the_mixture(spark):
    many = spark.range(20_000).selectExpr("id as doc_id", "'a b c' as text", "'en' as lang", "if(id % 4 = 0, 's', 't') as source")
    rare = spark.createDataFrame([(20_000, "a b c", "xx", "new")], many.schema)
    for docs in (many, many.union(rare)):
        assert mixing.draw_mixture(docs, share=0.6).count() == pytest.approx(12_000, rel=0.03)
    assert mixing.draw_mixture(many.union(rare), share=0.6).where("source = 'new'").count() == 1


def test_cells_too_small_for_their_target_are_kept_whole(spark):
    table = spark.createDataFrame([("a", "x", 100), ("b", "x", 300), ("c", "x", 600)], "source string, lang string, tokens long")
    targets = {"source": {"a": 0.4, "b": 0.3, "c": 0.3}, "lang": {"x": 1.0}}
    weights = {r.source: r.weight for r in mixing.rake(table, targets, share=0.8).collect()}
    # a is short of its 320; then b is short of its half of the remaining 700
    assert weights == pytest.approx({"a": 100, "b": 300, "c": 400})


def test_differencing_balances_better_than_greedy():
    assert sorted(sharding.difference([8, 7, 6, 5, 4], 2)) == [0, 0, 0, 1, 1]
    sizes = np.random.default_rng(1).integers(1, 10_000, 500).tolist()
    totals = np.bincount(sharding.difference(sizes, 7), sizes, 7)
    assert totals.max() - totals.min() <= 10


def test_shards_hold_every_document_once(spark):
    docs = documents(spark, TEXTS + [(100 + n, f"text number {n}") for n in range(300)])
    rows = sharding.assign_shards(docs, shards=4).collect()
    assert len(rows) == len(TEXTS) + 300
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.assign_shards(docs.limit(0), shards=4).count() == 0


def test_copies_share_a_shard_unless_no_shard_can_hold_them(spark):
    single = [(n, f"text number {n:04d}") for n in range(1000)]
    # 24 bytes each with the overhead: 200 copies fill most of a shard, 800 more than one
    for copies, together in ((200, True), (800, False)):
        docs = documents(spark, single + [(5000 + n, "the same words!!") for n in range(copies)])
        rows = sharding.assign_shards(docs, shards=4).collect()
        assert (len({r.shard for r in rows if r.doc_id >= 5000}) == 1) == together
        totals = np.bincount([r.shard for r in rows], [r.size for r in rows], 4)
        assert totals.max() <= 1.05 * totals.mean()


def test_toxic_documents_are_found_by_words_of_the_labelled_ones(spark):
    # invented words stand for insults
    words = [f"plain{n}" for n in range(400)]
    rng = np.random.default_rng(2)
    texts = []
    for n in range(900):
        text = rng.choice(words, rng.integers(10, 80)).tolist()
        if n % 5 == 0:
            text.insert(3, f"Grumbl{rng.integers(0, 9)}")
        texts.append((n, " ".join(text)))
    docs = documents(spark, texts + [(None, None), (None, "")])
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(600)] + [(5000, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [n for n in range(600, 900) if found[n].rejected] == list(range(600, 900, 5))
    assert not found[None].rejected
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 722
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 902
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0


def test_the_last_category_decides_with_the_help_of_the_earlier_ones(spark):
    # invented words stand for insults and threats; only a text with both counts as an attack
    rng = np.random.default_rng(5)
    plain = [f"plain{n}" for n in range(300)]
    texts, labels = [], []
    for n in range(1200):
        insult, threat = n % 4 in (1, 3), n % 4 in (2, 3)
        words = rng.choice(plain, 30).tolist() + [f"grumbl{rng.integers(9)}"] * insult + [f"snarl{rng.integers(9)}"] * threat
        texts.append((n, " ".join(words)))
        labels.append((n, int(insult), int(threat), int(insult and threat)))
    known = spark.createDataFrame(labels[:800] + [(5, None, None, 0), (6, 1, 1, None)], "doc_id long, insult int, threat int, attack int")
    scored = toxicity.score_toxicity(documents(spark, texts), known, ("insult", "threat", "attack"))
    found = {r.doc_id: r.toxicity for r in scored.collect()}
    assert list(found[0].asDict()) == ["insult", "threat", "attack", "rejected"]
    right = [(found[n].insult > 0.5) == insult and (found[n].threat > 0.5) == threat for n, insult, threat, _ in labels[800:]]
    assert all(right)
    # neither word alone makes an attack
    wrong = [n for n, _, _, attack in labels[800:] if found[n].rejected != attack]
    assert len(wrong) <= 4, [(n, found[n]) for n in wrong]
