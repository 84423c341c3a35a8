"""Licence notices in documents, found by diagonal voting.

Every pair of neighbouring words of a text is joined by its hash to the places
where licence templates hold the same pair.  A match at word p of the text and
word q of the template votes for the diagonal p - q: a whole notice puts all its
votes on one diagonal, and words added or left out move the rest to one nearby.
Neighbouring diagonals are merged, and a span counts when enough of the template
is matched inside it.  Only votes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginlens.llm.words import words_column, words_of

# Phrases that must stand word for word, and the label each one gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices that may differ in a few words, and the label each one gives.
NOTICES = {
    "licensed under the apache license version": "apache-notice",
    "licensed under the gnu general public license version": "gpl-notice",
    "licensed under cc by": "cc-by-notice",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd-text",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license": "gpl-text",
}

# Share of a notice's word pairs that must match.
LEAST_MATCH = 0.8
# Words that may be added or left out between two matching parts of a notice.
DRIFT = 2


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for template, (text, label) in enumerate(texts.items()):
            words = [w.decode() for w in words_of(text)]
            if len(words) < 2:
                raise ValueError(f"a licence template needs two words or more: {text!r}")
            rows += [(exact, template, label, len(words), q, f"{a} {b}") for q, (a, b) in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(rows, "exact boolean, template int, label string, length int, q int, pair string")


def _word_pairs(words: Column) -> Column:
    """Each word with the next one; the last entry is null."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per notice found in ``docs`` (columns doc_id and text).

    Returns ``doc_id``, ``text_hash`` (XXH64 of the text), ``label``, ``exact`` (a
    phrase that stands word for word), ``first`` and ``last`` word of the span
    (from 0) and ``matched``, the share of the template's word pairs in it.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_column(F.col("text")).alias("words"))
    pairs = words.select("doc_id", "text_hash", F.posexplode(_word_pairs(F.col("words"))).alias("p", "pair"))
    places = F.broadcast(_templates(docs.sparkSession, phrases, notices).withColumn("hash", F.xxhash64("pair")))  # the templates' word pairs
    same = (F.xxhash64(pairs["pair"]) == places["hash"]) & (pairs["pair"] == places["pair"])
    votes = pairs.join(places, same).withColumn("diagonal", F.col("p") - F.col("q"))
    of = ["doc_id", "text_hash", "exact", "template", "label", "length"]
    diagonals = votes.groupBy(*of, "diagonal").agg(F.collect_set("q").alias("pairs"))
    # a phrase has the diagonal to itself; the diagonals of a notice join while the next one is near
    order = Window.partitionBy("doc_id", "text_hash", "exact", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("exact"), 0).otherwise(DRIFT)
    merged = diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("long")).over(order))
    found = merged.groupBy(*of, "span").agg(
        F.min(F.col("diagonal") + F.array_min("pairs")).alias("first"),
        F.max(F.col("diagonal") + F.array_max("pairs") + 1).alias("last"),
        F.size(F.array_distinct(F.flatten(F.collect_list("pairs")))).alias("n"),
    )
    matched = F.col("n") / (F.col("length") - 1)
    verified = F.when(F.col("exact"), F.col("n") == F.col("length") - 1).otherwise(matched >= LEAST_MATCH)
    return found.where(verified).select("doc_id", "text_hash", "label", "exact", "first", "last", matched.alias("matched"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document with its licence labels.

    ``n_words``; ``n_base``, the places where a phrase stands, ``first_word`` and
    ``last_word``, the smallest and largest word such a place starts at (null
    without one); ``base_labels``, the labels of those phrases, and ``labels``, those
    of the notices too, sorted and comma-joined; ``score``, the best match of any
    template, 0 to 1.

    Null and empty texts have no words and no labels.  Repeated rows give repeated
    results; rows that share an id but not their text are scanned on their own.
    """
    docs = docs.select(F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    base = F.col("exact")
    found = find_notices(docs, phrases, notices).groupBy("doc_id", "text_hash").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("matched").alias("score"),
    )
    found = found.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    counts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_column(F.col("text"))).cast("long").alias("n_words"))
    joined = counts.join(found, counts["doc_id"].eqNullSafe(found["_id"]) & (counts["text_hash"] == found["_hash"]), "left")
    zero = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return joined.fillna(zero).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
