"""Word sequences of a fixed length that repeat across documents, found by difference-cover anchors.

Comparing every window of a corpus would move a hash for each of its words.
Here only short windows at certain positions are hashed first: those whose
position modulo a period lies in a difference cover.  Whatever the positions of
two equal windows, the cover has a pair of places inside them that lie equally
far from their starts, so equal windows always share an anchor.  Only around anchors that
occur in several documents are whole windows hashed and compared.

Exact copies are told by a digest of all words and never reach the anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.llm.shared import join_counted, settle

#: Every remainder modulo the period is a difference of two members of the cover.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, given :func:`running_sums`."""
    if len(sums) <= length:
        return np.empty(0, np.int64)
    inverse = _powers(1 << (len(sums) - 1).bit_length())[1]
    found = (sums[length:] - sums[:-length]) * inverse[:len(sums) - length]
    return ((found ^ (found >> np.uint64(32))) * np.uint64(_BASE)).view(np.int64)


def running_sums(words: list[bytes]) -> np.ndarray:
    """Sums of word hashes, each weighted by the power of its place."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(hashes * _powers(1 << len(words).bit_length())[0][:len(words)], out=sums[1:])
    return sums


def anchors(sums: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the cover and the hashes of the short windows there."""
    hashes = window_hashes(sums, window - PERIOD + 1)
    at = np.flatnonzero(np.isin(np.arange(len(hashes)) % PERIOD, COVER))
    return at, hashes[at]


def _around(at: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """Starts of all windows that hold an anchor at one of ``at``."""
    edges = np.zeros(n_words + 1, int)
    np.add.at(edges, np.maximum(at - PERIOD + 1, 0), 1)
    np.add.at(edges, at + 1, -1)
    return np.flatnonzero(np.cumsum(edges)[:n_words - window + 1] > 0)


def _prints(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                keys.append(np.unique(anchors(running_sums(words), window)[1]) if len(words) >= window else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_words", "digest", "keys"])
    return run


def _windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hash the windows around the shared anchors, ``keys``, of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, hashes = [], []
            for text, keys in zip(batch.column("text"), batch.column("keys")):
                words = text.as_py().split()
                sums = running_sums(words)
                at, found = anchors(sums, window)
                start = _around(at[np.isin(found, keys.values.to_numpy())], window, len(words))
                starts.append(start.astype(np.int32))
                hashes.append(window_hashes(sums, window)[start])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("text"),
                 pa.array(starts, pa.list_(pa.int32())), pa.array(hashes, pa.list_(pa.int64()))],
                ["row", "doc_id", "text", "starts", "hashes"])
    return run


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Remove the words under the windows that begin at ``starts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, left = [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = text.as_py().split()
                edges = np.zeros(len(words) + 1, int)
                starts = starts.values.to_numpy()
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + window, -1)
                keep = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                removed.append(len(words) - len(keep))
                left.append(b" ".join([words[i] for i in keep]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(removed, pa.int64()), pa.array(left, pa.binary())],
                ["row", "n_removed", "left"])
    return run


def cut_repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word under a window that a document with a smaller ``doc_id`` holds too.

    A window is ``window`` (more than 31) consecutive words of one document; words are runs
    without ASCII white space, compared exactly.  Windows are judged on the texts as
    they are, so a passage counts even where its own earlier copy is removed.
    Null, empty and short texts have no window.  Rows with one ``doc_id`` never
    take words from each other, and a row without ``doc_id`` neither takes nor loses any.
    Windows are compared by 64-bit hashes.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; others are ignored):
    ``doc_id``, ``n_words``, ``n_removed``, ``digest`` (SHA-256 of all its words joined by one
    space) and ``remaining``, the words left joined by one space, or null where
    nothing was removed, so that unchanged texts need not be moved.
    """
    if window <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                        F.col("text").cast("binary").alias("text"))
    rows = settle(texts.mapInArrow(_prints(window), "doc_id long, text_hash long, n_words long, digest string, "
                                                    "keys array<long>")
                  .withColumn("row", F.monotonically_increasing_id()), "substring_dedup")

    # Of equal word sequences the one with the smallest doc_id stands for all.
    long_rows = rows.where(F.col("doc_id").isNotNull() & (F.col("n_words") >= window))
    firsts = settle(long_rows.groupBy("digest").agg(F.min(F.struct("doc_id", "row", "text_hash")).alias("first"),
                                                    F.count("*").alias("n")), "substring_dedup")
    single = firsts.select("first.*")
    keys = rows.select("row", "keys").join(single.select("row"), "row").select("row", F.explode("keys").alias("key"))
    shared = settle(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "substring_dedup")
    near = join_counted(keys, shared, "key").groupBy("row").agg(F.collect_list("key").alias("keys"))
    candidates = settle(
        texts.where("text is not null").dropDuplicates(["doc_id", "text_hash"])
        .join(near.join(single, "row"), ["doc_id", "text_hash"]).select("row", "doc_id", "text", "keys")
        .mapInArrow(_windows(window), "row long, doc_id long, text binary, starts array<int>, hashes array<long>"),
        "substring_dedup")
    windows = (candidates.select("row", "doc_id", F.explode(F.arrays_zip("starts", "hashes")).alias("w"))
               .select("row", "doc_id", F.col("w.starts").alias("start"), F.col("w.hashes").alias("key")))
    lowest = settle(windows.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                               F.count("*").alias("n")).where("low < high").drop("high"),
                    "substring_dedup")
    later = (join_counted(windows, lowest, "key").where("doc_id > low")
             .groupBy("row").agg(F.collect_list("start").alias("starts")))
    cut = (candidates.select("row", "text").join(later, "row")
           .mapInArrow(_cut(window), "row long, n_removed long, left binary"))

    # A later copy loses every word; a repeated row shares the result of the row that stands for it.
    known = join_counted(long_rows.select("row", "digest"), firsts, "digest").select("row", "first")
    copied = F.coalesce(F.col("doc_id") > F.col("first.doc_id"), F.lit(False))
    own = F.when(~copied, F.col("first.row"))
    figures = (rows.select("row", "doc_id", "n_words", "digest").join(known, "row", "left")
               .select("doc_id", "n_words", "digest", copied.alias("copied"),
                       F.coalesce(own, -F.col("row") - 1).alias("row"))  # rows without a result stay spread out
               .join(cut, "row", "left"))
    n_removed = F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0)))
    remaining = F.when(F.col("copied"), F.lit("")).otherwise(F.col("left").cast("string"))
    return figures.select("doc_id", "n_words", n_removed.alias("n_removed"), "digest", remaining.alias("remaining"))
