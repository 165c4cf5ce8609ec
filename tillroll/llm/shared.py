"""Helpers that several text operators use: settled tables, word hashes and links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.sources.files import settle

#: Odd multipliers that mix the hashes of neighbouring words into one hash.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of at most ``rows``, which bounds what a task holds as Python objects."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def join_counted(rows: DataFrame, groups: DataFrame, key: str, frequent: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, one settled row per value of ``key``, however skewed ``rows`` are.

    ``groups`` has a column ``n`` that counts the rows of each value.  Values with
    more than one in ``frequent`` of all these rows, so fewer than ``frequent`` of them, are sent to every
    task; only the rest is shuffled by ``key``.  ``n`` is left out of the result.
    """
    least = (groups.agg(F.sum("n")).first()[0] or 0) / frequent
    common = F.broadcast(groups.where(F.col("n") > least).drop("n"))
    others = rows.join(common, key, "left_anti").join(groups.where(F.col("n") <= least).drop("n"), key)
    return rows.join(common, key).unionByName(others)


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash per word, in order.

    Words are runs of bytes other than ASCII white space, compared with A-Z
    lower-cased; null text has no words.
    """
    words = (text or b"").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash for every run of ``k`` words, in order (none for shorter texts)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(k):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[i % len(_MIX)] + words[i:i + n]
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX[0]


def shingle_set(text: bytes | None, k: int) -> np.ndarray:
    """Sorted distinct ``k``-word shingles; a text of 1 to ``k - 1`` words is one shingle."""
    words = word_hashes(text)
    return np.unique(shingles(words, min(k, len(words)) or k))


def components(edges: DataFrame, job: str) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, the smallest node that can be reached, for every node of an
    edge between two different nodes.  Alternates the large-star and small-star
    steps, which re-hang neighbours on the smallest node seen, until nothing
    changes; each round is a few distributed joins and writes its edges.
    """
    def stars(pairs: DataFrame) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        return pairs.join(lowest, "a")

    edges = settle(edges.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), job)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (stars(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        small = stars(large)
        edges = settle(small.select("a", F.col("low").alias("b"))
                       .unionByName(small.where("b <> low").select(F.col("b").alias("a"),
                                                                   F.col("low").alias("b")))
                       .distinct(), job)
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            roots = edges.select("b", "b").distinct()
            return edges.union(roots).toDF("node", "component")
        before = after
