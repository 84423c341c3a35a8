"""Toxic documents, found by a classifier chain.

The chain has a linear model for each category of toxicity and runs them in order.  A
later model takes the probabilities of the earlier categories beside the text, and the
last one decides.  Each is trained on out-of-fold probabilities, those of models that
have not seen the document, so it does not learn to trust an earlier model more than
it deserves.  Where labels tell only toxic from clean, the chain first judges whether a
text is severely toxic.

A text is described by its distinct words: whole words and their beginnings, so
that inflected and compound forms of a word count together.  The models are
fitted on a bounded sample of labelled documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.words import words_of
from marginlens.sources.storage import checkpointed

# Stands before a single category: documents with more of its terms than half of those labelled with it.
SEVERE = "severe"
# Labelled documents that the chain is fitted on.
FIT_ROWS = 10_000
# Terms the models weigh: those whose presence differs most between toxic and clean documents.
TERMS = 256
# Documents of either kind that a term must stand in to be weighed.
LEAST_DOCS = 5
FOLDS = 4
# A clean document that is rejected weighs as much as this many toxic ones that are missed.
CLEAN_WEIGHT = 3
# Bytes of the beginnings that count as terms of a word.
_BEGINNINGS = (3, 4, 5, 6)
# Strength of the pull of all weights towards zero.
RIDGE = 1.0
# Documents described at a time.
BATCH = 256


def terms_of(text: str | None) -> np.ndarray:
    """The distinct terms of a text as hashes: its words and their beginnings."""
    terms = set()
    for word in set(words_of(text)):
        terms.add(word + b" ")
        terms.update([word[:n] for n in _BEGINNINGS])
    return np.fromiter(map(crc32, terms), np.uint32, len(terms))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the last one is the intercept."""
    x = np.column_stack((x, np.ones(len(x))))
    ridge = np.full(x.shape[1], RIDGE)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ weights)
        gradient = x.T @ (p - y) + ridge * weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def predict_linear(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ weights[:-1] + weights[-1])


def term_matrix(terms: np.ndarray, found: Sequence[np.ndarray]) -> np.ndarray:
    """Which of ``terms`` (sorted hashes) each document holds, given the terms of each."""
    x = np.zeros((len(found), len(terms)), dtype=np.float32)
    for row, held in zip(x, found):
        row[np.isin(terms, held)] = 1
    return x


@dataclass(frozen=True)
class Chain:
    """``terms`` are sorted hashes; ``models`` holds the weights of each category by name, in order.

    Documents whose probability of the last category is ``least`` or more are rejected.
    """

    terms: np.ndarray
    models: dict[str, np.ndarray]
    least: float = 0.5

    def probabilities(self, found: Sequence[np.ndarray]) -> pd.DataFrame:
        """One column for each category; each model sees the columns before its own."""
        x = term_matrix(self.terms, found)
        for weights in self.models.values():
            x = np.column_stack((x, predict_linear(x, weights)))
        return pd.DataFrame(x[:, len(self.terms) :], columns=list(self.models))


def _least_mistakes(p: np.ndarray, toxic: np.ndarray) -> float:
    """The probability that parts toxic from clean with the least weight of mistakes, in the middle of the widest such gap."""
    order = np.argsort(p, kind="stable")
    p, toxic = p[order], toxic[order]
    mistakes = np.cumsum(toxic)[:-1] + CLEAN_WEIGHT * np.cumsum((1 - toxic)[::-1])[::-1][1:]  # with the cut behind each row
    gap = np.diff(p)
    best = np.lexsort((-gap, np.where(gap > 0, mistakes, np.inf)))[0]
    return float((p[best] + p[best + 1]) / 2)


def fit_chain(terms: np.ndarray, x: np.ndarray, labels: pd.DataFrame) -> Chain:
    """The chain fitted on the terms that labelled documents hold (``x``) and their labels, a column for each category.

    Where all labels of a category are alike there is nothing to learn, and every
    document gets that label.
    """
    labels, last = labels.astype(float), labels.columns[-1]
    if len(labels.columns) == 1:
        toxic = labels[last] == 1
        telling = x[toxic].sum(0) * (~toxic).sum() > x[~toxic].sum(0) * toxic.sum()
        held = x[:, telling].sum(1)
        severe = toxic & (held > np.median(held[toxic])) if toxic.any() else toxic
        labels = pd.DataFrame({SEVERE: severe.astype(float), last: labels[last]})
    # shuffled, as ids may follow a pattern that labels share
    fold, models, least = np.random.default_rng(0).permutation(len(x)) % FOLDS, {}, 0.5
    for category in labels:
        y = labels[category].to_numpy()
        if not len(y) or y.min() == y.max():
            models[category] = np.append(np.zeros(x.shape[1]), 30.0 if len(y) and y[0] else -30.0)
            x = np.column_stack((x, y))
            continue
        models[category] = fit_linear(x, y)
        unseen = np.zeros(len(x))
        for n in range(FOLDS):
            out = fold == n
            unseen[out] = predict_linear(x[out], fit_linear(x[~out], y[~out]))
        x = np.column_stack((x, unseen))
        least = _least_mistakes(unseen, y)
    return Chain(terms, models, least)


def _labelled_terms(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int) -> DataFrame:
    """Terms and labels of at most ``rows`` labelled documents, chosen by a hash of their id."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(categories[-1]).isNotNull())
    highest = [F.coalesce(F.max(c), F.lit(0)).cast("double").alias(c) for c in categories]
    chosen = known.groupBy("doc_id").agg(*highest).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), BATCH):
                part = batch.iloc[lo : lo + BATCH]
                yield part.assign(terms=[terms_of(t).tobytes() for t in part["text"]]).drop(columns="text")

    fields = ", ".join(f"`{c}` double" for c in categories)
    return checkpointed(texts.mapInPandas(describe, f"doc_id long, {fields}, terms binary").limit(rows))


def _telling_terms(found: DataFrame, category: str) -> np.ndarray:
    """Terms whose share of documents differs most between the two kinds, measured in standard errors.

    Terms are counted where the documents lie, and only the chosen ones are read back.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            held = [np.frombuffer(t, np.uint32) for t in part["terms"]]
            bad = np.repeat(part["bad"].to_numpy(), [len(t) for t in held])
            terms, at = np.unique(np.concatenate(held), return_inverse=True)
            yield pd.DataFrame({"term": terms.astype(np.int64), "docs": np.bincount(at), "bad": np.bincount(at, bad)})

    n, n_bad = found.agg(F.count("*"), F.sum(category)).first()
    if not n_bad or n == n_bad:
        return np.empty(0, np.uint32)
    counts = found.select(F.col(category).alias("bad"), "terms").mapInPandas(count, "term long, docs long, bad double")
    counts = counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("bad").alias("bad")).where(F.col("docs") >= LEAST_DOCS)
    share = F.col("docs") / n
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)) * (1 / n_bad + 1 / (n - n_bad)))
    gap = F.abs(F.col("bad") / n_bad - (F.col("docs") - F.col("bad")) / (n - n_bad)) / error
    best = counts.orderBy(gap.desc(), "term").limit(TERMS).select("term").collect()
    return np.sort(np.array([r.term for r in best], dtype=np.uint32))


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("toxic",), fit_rows: int = FIT_ROWS) -> Chain:
    """The chain for ``categories``, columns of ``labels``, from at most ``fit_rows`` labelled documents.

    The driver holds one bit for each document and chosen term, however long the texts are.
    """
    found = _labelled_terms(docs, labels, categories, fit_rows)
    terms = _telling_terms(found, categories[-1])

    def hold(held: pd.Series) -> pd.Series:
        x = term_matrix(terms, [np.frombuffer(t, np.uint32) for t in held])
        return pd.Series([row.tobytes() for row in np.packbits(x.astype(bool), axis=1)])

    rows = found.select("doc_id", *categories, F.pandas_udf(hold, "binary")("terms").alias("bits")).toPandas()
    rows = rows.sort_values(["doc_id", "bits"], ignore_index=True)
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -(-len(terms) // 8))
    return fit_chain(terms, np.unpackbits(bits, axis=1, count=len(terms)).astype(np.float32), rows[list(categories)])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("toxic",), fit_rows: int = FIT_ROWS, column: str = "toxicity"
) -> DataFrame:
    """``docs`` with a struct ``column``: the probability of each category, and ``rejected``.

    A document is rejected when its probability of the last category reaches the value
    that parts the two kinds best among labelled documents the model has not seen.  A
    single category follows ``severe``, which is derived from it.

    ``labels`` has ``doc_id`` and a column for each category (1 or 0; rows without a
    label of the last one are ignored, other nulls are 0, and of several labels of a
    document the highest counts).  Without any toxic label no document is toxic.

    Null and empty texts have no words and get the chance of a text without any
    telling word.  Equal texts get equal scores; other columns stay as they are,
    but for one named ``column``, which is replaced.
    """
    chain = train_chain(docs, labels, categories, fit_rows)
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.models) + ", rejected boolean")
    def score(text: pd.Series) -> pd.DataFrame:
        chain = sent.value
        scores = chain.probabilities([terms_of(t) for t in text])
        return scores.assign(rejected=scores.iloc[:, -1] >= chain.least)

    return docs.withColumn(column, score(F.col("text").cast("string")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected ones; columns stay as they are."""
    return score_toxicity(docs, labels, column="_toxicity").where("not _toxicity.rejected").drop("_toxicity")
