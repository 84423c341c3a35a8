"""How far the sources of each language differ in the terms they use.

CountVectorizer turns the documents of a language into exact sparse vectors over every
term of enough documents.  The vectors are summed by source, and the sums give each
source a rate per billion for each term.  The divergence of source a from source b is
the sum over all terms of floor((p - q)^2 / q), with p the rates of a and q those of b.

Most terms are absent from most sources, so pairs are compared sparsely: every pair
starts from the value it would have if neither used any term, and only terms that one
of them uses change it.  Terms are dealt over blocks, and each block adds its share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.sources.storage import checkpointed, fresh_location

# Different terms that one vocabulary is fitted on; it lies on the driver and on every executor.
FIT_TERMS = 2_000_000
# Term counts of sources that are compared in one task.
BLOCK_ROWS = 250_000
# Documents that one step in Python works on.
PIECE_ROWS = 1_000
# Bytes of terms: ASCII letters, in lower case, and those of all other characters.
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IN_TERM = np.array([chr(b).isalpha() or b > 127 for b in range(256)])


def _pieces(batches):
    """The rows of all batches, a few at a time, as work on them takes many times their own memory."""
    for batch in batches:
        for n in range(0, len(batch), PIECE_ROWS):
            yield batch.slice(n, PIECE_ROWS)


def _split_terms(batches):
    """The terms of some texts, found in all of their bytes at once."""
    for batch in _pieces(batches):
        text = batch.column("text").cast(pa.string())
        _, offsets, data = text.buffers()
        borders = np.frombuffer(offsets, np.int32)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(data or b"", np.uint8)[borders[0] : borders[-1]]
        borders = borders - borders[0]
        inside = _IN_TERM[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        opens = borders[:-1][borders[:-1] < len(data)]
        first[opens] = inside[opens]
        starts = np.flatnonzero(first)
        upto = np.concatenate(([0], np.cumsum(inside)))
        ends = upto[np.append(starts, len(data))].astype(np.int32)
        terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]]))
        terms = pa.ListArray.from_arrays(np.searchsorted(starts, borders).astype(np.int32), terms)
        yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("part"), terms], ["source", "part", "terms"])


def _sum_vectors(batches):
    """The sums of the count vectors of each source, some rows at a time, as rows of source, index and n."""
    for batch in _pieces(batches):
        counts = batch.column("counts")
        indices, values = counts.field("indices"), counts.field("values")
        source = batch.column("source").dictionary_encode()
        index = indices.flatten().to_numpy().astype(np.int64)
        of = np.repeat(source.indices.to_numpy(zero_copy_only=False), np.diff(indices.offsets.to_numpy()))
        size = int(index.max(initial=0)) + 1
        cells, place = np.unique(of * size + index, return_inverse=True)
        sums = np.zeros(len(cells), np.int64)
        np.add.at(sums, place, values.flatten().to_numpy().astype(np.int64))
        names = source.dictionary.take(pa.array(cells // size))
        yield pa.RecordBatch.from_arrays([names, pa.array(cells % size), pa.array(sums)], ["source", "index", "n"])


def _source_counts(words: DataFrame, min_df: int) -> tuple[DataFrame, int]:
    """How often each source uses each term that at least ``min_df`` rows of ``words`` hold, and how many terms that are."""
    spark = words.sparkSession
    counter = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_df), vocabSize=2**31 - 1)
    # an empty vocabulary cannot be fitted; no text holds the empty term
    empty = spark.range(min_df).select(F.array(F.lit("")).alias("terms"))
    model = counter.fit(words.select("terms").union(empty))
    sums = model.transform(words).select("source", "counts").mapInArrow(_sum_vectors, "source string, index long, n long")
    terms = pd.DataFrame({"term": model.vocabulary}).rename_axis("index").reset_index()
    found = F.broadcast(spark.createDataFrame(terms, "index long, term string"))  # at most FIT_TERMS rows
    sums = sums.groupBy("source", "index").agg(F.sum("n").alias("n"))
    return sums.join(found, "index").select("source", "term", "n"), len(terms) - 1


def term_counts(docs: DataFrame, min_df: int = 3, fit_terms: int = FIT_TERMS) -> tuple[DataFrame, dict[str, int]]:
    """Rows of lang, source, term and n: how often each source uses each term of its language; and the terms of each.

    A language keeps the terms of at least ``min_df`` of its documents.  Null texts,
    languages and sources count as empty strings.  A language with more than about
    ``fit_terms`` different terms gets several vocabularies, each for a share of the terms.
    """
    spark = docs.sparkSession
    text, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "lang", "source"))
    texts = docs.select(source.alias("source"), F.concat(F.lit("of "), lang).alias("part"), text.alias("text"))
    schema = "source string, part string, terms array<string>"
    words = texts.mapInArrow(_split_terms, schema).where(F.size("terms") > 0)
    store = fresh_location(spark, "source-terms")
    words.write.partitionBy("part").parquet(f"{store}/words")
    words = spark.read.schema(schema).parquet(f"{store}/words")
    sizes = words.select("part", F.explode("terms").alias("term")).groupBy("part").agg(F.approx_count_distinct("term").alias("n"))
    counted = spark.createDataFrame([], "lang string, source string, term string, n long")
    counted.write.parquet(f"{store}/counts")
    kept: dict[str, int] = {}
    for part, n in sorted(sizes.collect()):  # one row for each language
        rows, slices = words.where(F.col("part") == part), -(-n // fit_terms)
        shares = [rows] if slices == 1 else _slices(rows, slices, f"{store}/{part}")
        for share in shares:
            counts, terms = _source_counts(share, min_df)
            lang = part.removeprefix("of ")
            counts.select(F.lit(lang).alias("lang"), "source", "term", "n").write.mode("append").parquet(f"{store}/counts")
            kept[lang] = kept.get(lang, 0) + terms
    return spark.read.schema(counted.schema).parquet(f"{store}/counts"), kept


def _slices(words: DataFrame, slices: int, target: str) -> list[DataFrame]:
    """The same documents with a share of the terms each, by a hash of the term."""
    numbered = words.withColumn("doc", F.monotonically_increasing_id())
    terms = numbered.select("source", "doc", F.explode("terms").alias("term"))
    terms = terms.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int"))
    terms.groupBy("doc", "source", "slice").agg(F.collect_list("term").alias("terms")).write.partitionBy("slice").parquet(target)
    stored = words.sparkSession.read.parquet(target)
    return [stored.where(F.col("slice") == n) for n in range(slices)]


def _rate(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * (n + 1) / total), by long division in steps of 1,000 so that nothing overflows."""
    found, rest = np.zeros_like(n), n + 1
    for _ in range(3):
        whole, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + whole
    return found + 1


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


@dataclass(frozen=True)
class Language:
    """The sources of a language in order, the words each uses, and the number of terms."""

    sources: pd.Index
    words: np.ndarray
    terms: int

    def unused(self) -> np.ndarray:
        """Each source's rate for a term that it does not use."""
        return _rate(np.zeros_like(self.words), np.maximum(self.words + self.terms, 1))

    def pair_gaps(self, source: np.ndarray, term: np.ndarray, rate: np.ndarray) -> np.ndarray:
        """What some terms add to each pair of sources, beyond its value for unused terms; rows come by source."""
        zero = self.unused()
        base = _gap(zero[:, None], zero[None, :])
        total = np.zeros_like(base)
        present, starts = np.unique(source, return_index=True)
        for a, lo, hi in zip(present, starts, [*starts[1:], len(source)]):
            rates, often = np.unique(rate[lo:hi], return_counts=True)
            for n in range(0, len(rates), 1024):
                some, times = rates[n : n + 1024, None], often[n : n + 1024, None]
                total[a] += (times * (_gap(some, zero) - base[a])).sum(0)  # as if a alone used them
                total[:, a] += (times * (_gap(zero, some) - base[:, a])).sum(0)  # as if the other alone did
            mine = np.zeros(term.max() + 1, np.int64)
            mine[term[lo:hi]] = rate[lo:hi]
            p = mine[term]
            both = _gap(p, rate) - _gap(p, zero[source]) - _gap(zero[a], rate) + base[a][source]
            total[a, present] += np.add.reduceat(np.where(p > 0, both, 0), starts)
        return total


def _compare_block(rows: pd.DataFrame, languages: dict[str, Language], top: int) -> pd.DataFrame:
    """The share of a block of terms in the pairs of sources, and each source's most telling terms in it."""
    name = rows["lang"].iloc[0]
    lang = languages[name]
    rows = rows.assign(at=lang.sources.get_indexer(rows["source"]), number=pd.factorize(rows["term"])[0]).sort_values("at")
    source, term, n = (rows[c].to_numpy() for c in ("at", "number", "n"))
    rate = _rate(n, lang.words[source] + lang.terms)
    total = lang.pair_gaps(source, term, rate)
    a, b = np.nonzero(total)
    found = [pd.DataFrame({"source": lang.sources[a], "part": "pair", "item": lang.sources[b], "value": total[a, b]})]
    by_all = np.zeros(term.max() + 1, np.int64)
    np.add.at(by_all, term, n)
    whole = _rate(by_all, lang.words.sum() + lang.terms)[term]
    telling = pd.DataFrame({"source": rows["source"].to_numpy(), "part": "term", "item": rows["term"].to_numpy(), "value": _gap(rate, whole)})
    for _, terms in telling[rate > whole].groupby("source"):
        least = terms["value"].nlargest(top).min()
        found.append(terms[terms["value"] >= least].sort_values(["value", "item"], ascending=[False, True]).head(top))
    return pd.concat(found).assign(lang=name)


def source_divergence(docs: DataFrame, min_df: int = 3, top: int = 200, fit_terms: int = FIT_TERMS) -> DataFrame:
    """Rows of lang, source, part, item, value, rank for every source of every language.

    Part ``pair`` lists every other source of the language with the divergence from it;
    part ``term`` the ``top`` terms that the source uses more than its language does,
    by their share in the divergence from the whole language.  Equal values are ranked
    by item.

    Null texts, languages and sources count as empty strings.  A source without terms
    has a rate for unused terms only; in a language that keeps no term all values are 0.
    No documents give no rows.
    """
    counts, kept = term_counts(docs, min_df, fit_terms)
    lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = docs.select(lang, source).distinct().join(used, ["lang", "source"], "left").na.fill(0, ["words"])
    languages = {}
    # every pair of sources is part of the result, so there are few
    for name, rows in groups.toPandas().sort_values("source").groupby("lang"):
        languages[name] = Language(pd.Index(rows["source"]), rows["words"].to_numpy(), kept.get(name, 0))

    blocks = max(1, -(-counts.count() // BLOCK_ROWS))
    found = checkpointed(
        counts.groupBy("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)))
        .applyInPandas(lambda rows: _compare_block(rows, languages, top), "lang string, source string, part string, item string, value long")
    )
    unused = []
    for name, known in languages.items():
        zero = known.unused()
        for a, p in zip(known.sources, zero):
            unused.append(pd.DataFrame({"lang": name, "source": a, "part": "pair", "item": known.sources, "value": known.terms * _gap(p, zero)}))
    result = found
    if unused:
        result = found.union(docs.sparkSession.createDataFrame(pd.concat(unused), found.schema)).where("part = 'term' or source <> item")
    result = result.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = result.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
