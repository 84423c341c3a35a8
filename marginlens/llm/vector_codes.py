"""Compresses vectors to one small code for each of their parts.

Components become integers.  Every vector is cut into equal parts, and each part is
replaced by the number of the nearest entry in the codebook of its position.  The
codebooks are fitted by k-means in exact integer arithmetic, with all vectors in each
round, so the same vectors always give the same codes.

The nearest entry is found by slicing: for each dimension the coordinates of the
entries are sorted, and beside each stands a bit mask of the entries up to it.  The
distance to some entry is the initial radius.  Entries within it of a point form a
range in every dimension, the difference of two masks; the AND of these masks holds
all entries that can be nearest, and only they are measured.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A mask has a bit for each entry.
MAX_CODES = 64
LIMB = 10**30


def _small(top: float, length: int) -> bool:
    """Whether squared distances between vectors of components up to ``top`` fit int64."""
    return top < 2**30 and (2 * top + 2) ** 2 * length < 2**62


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * value) as integers; as Python's own where int64 could overflow later on."""
    if _small(np.abs(values).max(initial=0.0) * float(scale), values.shape[1]):
        return np.floor(values * scale).astype(np.int64)
    return np.frompyfunc(lambda v: math.floor(Fraction(v) * scale), 1, 1)(values)


def _reach(squared: np.ndarray) -> np.ndarray:
    """The root of squared distances, rounded up."""
    if squared.dtype == object:
        return np.frompyfunc(lambda d: math.isqrt(d) + 1, 1, 1)(squared)
    return np.sqrt(squared.astype(np.float64)).astype(np.int64) + 1


class Codebook:
    """Entries of one part, with their coordinates sorted by dimension and the masks that go with them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.ordered = np.take_along_axis(entries, order, 0)
        self.masks = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        self.masks[1:] = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """A mask for each point of the entries that lie within its radius in every dimension."""
        found = np.full(len(points), 2**64 - 1, np.uint64)
        for d in range(points.shape[1]):
            low = np.searchsorted(self.ordered[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.ordered[:, d], points[:, d] + radius, "right")
            found &= self.masks[high, d] ^ self.masks[low, d]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point and its squared distance; of equal distances the first entry."""
        if not points.shape[1]:
            return np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        # the entry next to the point in one dimension gives the initial radius
        wide = int(np.argmax(self.ordered[-1] - self.ordered[0]))
        order = np.argsort(self.entries[:, wide], kind="stable")
        near = order[np.minimum(np.searchsorted(self.ordered[:, wide], points[:, wide]), len(order) - 1)]
        distance = ((points - self.entries[near]) ** 2).sum(1)
        found = self.candidates(points, _reach(distance))
        for code in range(len(self.entries)):
            rows = np.flatnonzero(found >> np.uint64(code) & np.uint64(1))
            d = ((points[rows] - self.entries[code]) ** 2).sum(1)
            closer = (d < distance[rows]) | ((d == distance[rows]) & (code < near[rows]))
            near[rows[closer]], distance[rows[closer]] = code, d[closer]
        return near, distance


def _cut(length: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equal where its length allows."""
    ends = [length * n // parts for n in range(parts + 1)]
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def finite(embedding: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    missing = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embedding.isNotNull() & ~missing


def _by_length(vectors: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of one length at a time: the length, their places and their values."""
    lengths = vectors.map(len).to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        values = np.array([vectors.iloc[n] for n in places], np.float64).reshape(len(places), length)
        yield int(length), places, values


def _limbs(value: int) -> Iterator[tuple[int, int]]:
    """The digits of a number to base LIMB that are not 0, all with its sign: sums too large for a decimal add up by digit."""
    sign, rest, at = (-1 if value < 0 else 1), abs(value), 0
    while rest:
        rest, digit = divmod(rest, LIMB)
        if digit:
            yield at, sign * digit
        at += 1


Books = dict[int, list[np.ndarray]]


def _refined(rows: DataFrame, books: Books, scale: int) -> Books:
    """One round of k-means: each entry becomes the mean, rounded down, of the parts nearest to it."""

    def sums(batches):
        totals: dict[tuple, list] = {}
        for batch in batches:
            for length, _, values in _by_length(batch["embedding"]):
                points = _whole(values, scale)
                for part, (span, entries) in enumerate(zip(_cut(length, len(books[length])), books[length])):
                    near, _ = Codebook(entries).nearest(points[:, span])
                    for code in np.unique(near):
                        mine = points[near == code, span]
                        total = totals.setdefault((length, part, int(code)), [0] * (mine.shape[1] + 1))
                        for d, value in enumerate([len(mine), *mine.sum(0).tolist()]):
                            total[d] += value
        cells = [
            (*key, d, limb, Decimal(share)) for key, total in totals.items() for d, value in enumerate(total) for limb, share in _limbs(value)
        ]
        yield pd.DataFrame(cells, columns=["length", "part", "code", "at", "limb", "total"])

    keys = ["length", "part", "code", "at", "limb"]
    schema = "length int, part int, code int, at int, limb int, total decimal(38,0)"
    found = rows.select("embedding").mapInPandas(sums, schema).groupBy(*keys).agg(F.sum("total").alias("total"))
    totals: dict[tuple, Counter] = {}
    for length, part, code, at, limb, total in found.collect():  # a number for each component of each entry
        totals.setdefault((length, part, code), Counter())[at] += int(total) * LIMB**limb
    new = {length: [entries.astype(object) for entries in parts] for length, parts in books.items()}
    for (length, part, code), total in totals.items():
        new[length][part][code] = [total[d] // total[0] for d in range(1, new[length][part].shape[1] + 1)]
    for length, parts in new.items():
        if _small(max((abs(v) for entries in parts for v in entries.flat), default=0), length):
            new[length] = [entries.astype(np.int64) for entries in parts]
    return new


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    codes: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> tuple[DataFrame, Books]:
    """The rows of ``vectors`` with column ``compressed`` (length, codes, error), and the codebooks.

    ``codes`` holds a byte for each part and ``error`` the summed squared distances of
    the parts from their entries, null where it exceeds a long.  Codebooks start as the
    vectors with the smallest ids and are refined in ``rounds`` rounds; entries without
    parts stay as they are.

    Vectors that are null or hold null or non-finite components are left out.  Vectors of
    each length have codebooks of their own, by length in the result; parts of a length
    that cannot be cut equally differ by one component.  Rows that share an id are
    ordered by their vectors.  No vectors give no rows and no codebooks.
    """
    if not 1 <= codes <= MAX_CODES:
        raise ValueError(f"codes must be between 1 and {MAX_CODES}")
    value = F.col(embedding).cast("array<double>")
    kept = vectors.where(finite(value))
    rows = kept.select(F.col(vec_id).alias("vec_id"), value.alias("embedding"))
    first = Window.partitionBy(F.size("embedding")).orderBy("vec_id", "embedding")
    seeds = rows.withColumn("at", F.row_number().over(first)).where(F.col("at") <= codes).orderBy("at").toPandas()
    books: Books = {}
    for length, _, values in _by_length(seeds["embedding"]):
        points = _whole(values, scale)
        books[length] = [points[:, span] for span in _cut(length, parts)]
    for _ in range(rounds if books else 0):
        books = _refined(rows, books, scale)

    @F.pandas_udf("length int, codes binary, error long")
    def compress(embedding: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"length": embedding.map(len), "codes": None, "error": None}, dtype=object)
        for length, places, values in _by_length(embedding):
            points = _whole(values, scale)
            spans = zip(_cut(length, parts), books[length])
            near, distance = zip(*(Codebook(entries).nearest(points[:, span]) for span, entries in spans))
            found.iloc[places, 1] = [bytes(row) for row in np.stack(near, 1).astype(np.uint8)]
            found.iloc[places, 2] = [e if e < 2**63 else None for e in sum(d.astype(object) for d in distance)]
        return found

    return kept.withColumn("compressed", compress(value)), books
