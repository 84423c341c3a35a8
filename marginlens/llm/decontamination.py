"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

The patterns are the windows of consecutive words of the benchmark items.  The
search runs over words: a table gives for each block of words how far the search
may move on, so most positions of a clean text are never looked at.  Where a
block may end a pattern, the hash of the last words selects a few patterns, and
direct comparison confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm.words import words_of
from marginlens.sources.storage import checkpointed

BLOCK = 2
SUFFIX = 6
# Benchmark text, in bytes, that is sent to the executors at once; more takes several passes.
PASS_BYTES = 32 << 20

FOUND = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"


class PatternSearch:
    """Finds all occurrences of word sequences of at least ``shortest`` words."""

    def __init__(self, patterns: dict[tuple, list[str]]):
        self.shortest = min(map(len, patterns))
        self.block = min(BLOCK, self.shortest)
        self.suffix = min(SUFFIX, self.shortest)
        self.step = self.shortest - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, list] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, self.shortest + 1):
                key = pattern[end - self.block : end]
                self.shifts[key] = min(self.shifts.get(key, self.step), self.shortest - end)
            suffix = pattern[self.shortest - self.suffix : self.shortest]
            self.buckets.setdefault(suffix, []).append((list(pattern), items))

    def occurrences(self, words: list) -> Iterator[tuple[int, int, list[str]]]:
        """``(start, end, items)`` of every occurrence, by start."""
        end, n = self.shortest, len(words)
        shifts, step, block, suffix = self.shifts, self.step, self.block, self.suffix
        while end <= n:
            shift = shifts.get(tuple(words[end - block : end]), step)
            if not shift:
                start = end - self.shortest
                for pattern, items in self.buckets.get(tuple(words[end - suffix : end]), ()):
                    if words[start : start + len(pattern)] == pattern:
                        yield start, start + len(pattern), items
                shift = 1
            end += shift


def build_searches(items: Iterable[tuple[str, str | None]], window: int) -> list[PatternSearch]:
    """One search for whole windows and one for items shorter than a window (a single pattern each)."""
    full: dict[tuple, list[str]] = {}
    short: dict[tuple, list[str]] = {}
    for item, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            pattern = tuple(words[start : start + window])
            (full if len(pattern) == window else short).setdefault(pattern, []).append(item)
    return [PatternSearch(p) for p in (full, short) if p]


def find_items(text: str | None, searches: list[PatternSearch]) -> tuple[int, list, list]:
    """Number of words, merged word spans inside occurrences, and the ids of the items that occur."""
    words = words_of(text)
    found = sorted((s, e, items) for search in searches for s, e, items in search.occurrences(words))
    spans: list[list[int]] = []
    names: set[str] = set()
    for start, end, items in found:
        names.update(item for item in items if item is not None)
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    return len(words), [tuple(s) for s in spans], sorted(names)


def _search_udf(items: list[tuple[str, str | None]], window: int, docs: DataFrame):
    sent = docs.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf(FOUND)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searches = build_searches(sent.value, window)
        for batch in texts:
            yield pd.DataFrame([find_items(t, searches) for t in batch], columns=["n_words", "spans", "items"])

    return search.asNondeterministic()


def _covered(spans: Column) -> Column:
    """Number of words in the union of spans."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("upto"))

    def add(state, span):
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], state["upto"]))
        return F.struct((state["hit"] + fresh).alias("hit"), F.greatest(state["upto"], span["end"]).alias("upto"))

    return F.aggregate(F.array_sort(spans), start, add, lambda state: state["hit"])


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    least_share: float = 0.05,
    text: str = "text",
    column: str = "contamination",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """``docs`` with a struct ``column`` that tells which benchmark items each text holds.

    Fields: ``n_words``; ``n_hit``, the words inside any occurrence of a window of
    ``window`` consecutive item words (a shorter item is one window); ``spans``,
    where they stand; ``items``, the distinct item ids as sorted strings; and
    ``contaminated``, true when hit words make up ``least_share`` of the text.

    Null and empty texts have no words and are clean.  Items without words never
    occur; items that share an id count as one.  An item without an id still hits
    words but is not listed.  An empty benchmark leaves all documents clean.
    """
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 64
    total = benchmark.agg(F.sum(size)).first()[0] or 0
    passes = max(1, -(-total // pass_bytes))
    share = F.pmod(F.xxhash64("text"), F.lit(passes))
    parts = []
    for n in range(passes):
        rows = benchmark.where(share == n).select(F.col("item_id").cast("string"), F.col("text").cast("string")).collect()
        search = _search_udf([tuple(r) for r in rows], window, docs)
        parts.append(f"_{column}_{n}")
        docs = docs.withColumn(parts[-1], search(F.col(text).cast("string")))
        if n + 1 < passes:
            docs = checkpointed(docs)
    hit = _covered(F.flatten(F.array(*[F.col(p)["spans"] for p in parts])))
    items = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.array(*[F.col(p)["items"] for p in parts])))))
    n_words = F.col(parts[0])["n_words"]
    found = F.struct(
        n_words.alias("n_words"),
        hit.alias("n_hit"),
        F.flatten(F.array(*[F.col(p)["spans"] for p in parts])).alias("spans"),
        items.alias("items"),
        ((hit > 0) & (hit >= n_words * F.lit(least_share).cast("decimal(9,6)"))).alias("contaminated"),
    )
    return docs.withColumn(column, found).drop(*parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """``docs`` without the contaminated ones; columns stay as they are."""
    marked = mark_contamination(docs, benchmark, window, least_share, column="_contamination")
    return marked.where(~F.col("_contamination.contaminated")).drop("_contamination")
