"""The corpus operators applied to the tables of a folder, one function of ``(spark, location)`` each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm import (
    curve_search,
    decontamination,
    embedding_dedup,
    license_scan,
    line_dedup,
    mixing,
    sharding,
    simhash_dedup,
    source_divergence,
    token_counts,
    token_records,
    toxicity,
    vector_codes,
)
from marginlens.functions.joins import broadcast_if_bounded
from marginlens.sources.storage import checkpointed, fresh_location

WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_path(tokenizer: str | None = None) -> str:
    """The given tokenizer file, or the word tokenizer in the folder that TOKENIZER_DIR names."""
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def token_record_digests(spark: SparkSession, location: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as binary token records, read them back, and return where each lies.

    ``start`` counts the token ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    target = fresh_location(spark, "token-records")
    token_records.write_records(_table(spark, location, "documents"), target, tokenizer_path(tokenizer))
    found = token_records.token_positions(spark, target)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "file", "offset", "length")


def simhash_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the smallest doc_id of its near-duplicate group."""
    groups = simhash_dedup.simhash_groups(_table(spark, location, "documents"), shingle=4, max_bits=4)
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """For every document, its words inside 13-word passages of the benchmark, and whether they are 5 % or more."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    found = decontamination.mark_contamination(docs, _table(spark, location, "benchmark"), window=13, least_share=0.05)
    c = F.col("contamination")
    return found.select(
        "doc_id",
        c["n_words"].alias("n_words"),
        c["n_hit"].alias("n_hit"),
        F.size(c["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"),
        c["contaminated"].alias("contaminated"),
    )


def license_labels(spark: SparkSession, location: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(_table(spark, location, "documents"))


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Every document's chance to be drawn for a mixture of 60 % of all words, raked by source, language and topic, and whether it is."""
    mixed = mixing.mix_documents(_table(spark, location, "documents"), share=0.6)
    return mixed.select("doc_id", "source", "lang", "mix.*")


def balanced_shards(spark: SparkSession, location: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, copies of a text together."""
    placed = sharding.assign_shards(_table(spark, location, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def documents_without_boilerplate(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    cleaned = line_dedup.remove_shared_lines(_table(spark, location, "documents"), min_sites=10)
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def embedding_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Every vector with its number of near vectors (cosine 0.9 or more) and the smallest vec_id of its group."""
    return embedding_dedup.near_vectors(_table(spark, location, "embeddings"), least=0.9)


def token_totals(spark: SparkSession, location: str, tokenizer: str | None = None) -> DataFrame:
    """Documents and tokens of all documents by source and language, kept current through four batches of changes.

    All documents arrive.  Those labelled with quality 0 are withdrawn, return with the
    first half of their text, and are then revised to the whole of it.
    """
    path = tokenizer_path(tokenizer)
    version = os.path.basename(path).removesuffix(".json")
    store = fresh_location(spark, "token-totals")
    docs = _table(spark, location, "documents").select("doc_id", "source", "lang", "text")
    poor = _table(spark, location, "labels").where("quality = 0").select("doc_id")
    # always shuffled, once: whether the ids could be broadcast must not depend on the corpus
    junk = checkpointed(docs.join(poor.hint("shuffle_hash"), "doc_id", "left_semi"))
    half = junk.withColumn("text", F.expr("left(text, length(text) div 2)"))
    added, gone = F.lit(1).alias("change"), F.lit(-1).alias("change")
    batches = {
        "arrived": docs.select("*", added),
        "withdrawn": junk.select("*", gone),
        "returned": half.select("*", added),
        "revised": half.select("*", gone).union(junk.select("*", added)),
    }
    for batch, changes in batches.items():
        token_counts.commit_batch(changes, store, batch, path, version)
    return token_counts.corpus_totals(spark, store)


def toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its probability of being toxic and severely so, and whether it counts as toxic."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, _table(spark, location, "labels"))
    p = F.col("toxicity")
    return scored.select("doc_id", p["toxic"].alias("p_toxic"), p["severe"].alias("p_severe"), p["rejected"].alias("toxic"))


def source_divergences(spark: SparkSession, location: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the terms that set each one apart."""
    return source_divergence.source_divergence(_table(spark, location, "documents"), min_df=3, top=200)


def compressed_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Every vector as a code of eight parts, with its error, that of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(_table(spark, location, "embeddings"), parts=8, codes=16, rounds=6, scale=4096)
    c = F.col("compressed")
    coded = coded.select("vec_id", "label", c["length"].alias("length"), F.lower(F.hex(c["codes"])).alias("code"), c["error"].alias("error"))
    coded = checkpointed(coded)
    digests = [
        (length, hashlib.sha256(",".join(str(v) for entries in parts for v in entries.flat).encode()).hexdigest())
        for length, parts in books.items()
    ]
    digests = F.broadcast(spark.createDataFrame(digests, "length int, codebooks_sha256 string"))  # one row for each vector length
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    found = coded.join(broadcast_if_bounded(by_label), F.col("label").eqNullSafe(F.col("of_label"))).join(digests, "length")
    return found.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every vector whose id is divisible by 20."""
    vectors = _table(spark, location, "embeddings").select("vec_id", "embedding")
    return curve_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)
