"""Benchmark items that leaked into documents, found by greedy string tiling.

A leaked test may have been cut up and put together in another order.  Tiling
still finds it: the longest common runs of words are marked first, each word at
most once, and the share of the test's words under marks is its coverage.

Only documents that share a run of ``SEED`` words with some item are tiled.  A
bitmap of fixed size, made from all items, tells each task which runs may
matter; what passes is joined with the items' runs.  All further work is on
those short stretches of words, not on whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import settle, shingles, slices, word_hashes

#: Words in the shortest run that counts as copied.
SEED = 5
#: Bits in the map of item runs, as a power of two: 2 MB.
BITMAP = 24

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _runs(words: np.ndarray, powers: np.ndarray, free: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of all runs of ``n`` words without a marked one."""
    starts = np.arange(len(words) - n + 1)
    used = np.concatenate([[0], np.cumsum(~free)])
    starts = starts[used[starts + n] == used[starts]]
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(words * powers[:len(words)])])
    # Sums carry the power of the place they start at; bring all to the highest one.
    return starts, (sums[starts + n] - sums[starts]) * powers[len(powers) - 1 - starts]


def tiles(item: np.ndarray, text: np.ndarray, shortest: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two sequences of word hashes.

    Returns (start in item, start in text, length) of common runs that do not
    overlap in either sequence, the longest marked first; ties go to the earliest
    place in the item, then in the text.  Runs under ``shortest`` words do not count.
    """
    powers = np.full(max(len(item), len(text), 1), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    found, high = [], min(len(item), len(text))
    while high >= shortest:
        # The longest common run, by halving: a common run of n words holds one of n - 1.
        low, best = shortest - 1, None
        while low < high:
            n = (low + high + 1) // 2
            a, in_item = _runs(item, powers, free_item, n)
            b, in_text = _runs(text, powers, free_text, n)
            hit = np.isin(in_item, in_text)
            if hit.any():
                low, best = n, (a[hit], in_item[hit], b, in_text)
            else:
                high = n - 1
        if best is None:
            break
        for start, value in zip(*best[:2]):
            for other in best[2][best[3] == value]:
                if free_item[start:start + low].all() and free_text[other:other + low].all():
                    found.append((int(start), int(other), low))
                    free_item[start:start + low] = free_text[other:other + low] = False
    return found


def _stretches(words: np.ndarray, hit: np.ndarray) -> np.ndarray:
    """The words under the ``SEED``-word runs that ``hit`` marks; each gap becomes one 0."""
    cover = np.zeros(len(words) + 1, int)
    starts = np.flatnonzero(hit)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + SEED, -1)
    inside = np.cumsum(cover[:-1]) > 0
    first_out = ~inside & np.concatenate([[False], inside[:-1]])
    return np.where(inside, words, np.uint64(0))[inside | first_out]


def _slots(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - BITMAP)).astype(np.int64)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(t) for t in batch.column("text").to_pylist()]
        runs = [np.unique(shingles(w, SEED)) for w in words]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), *(pa.array([_signed(x) for x in part], pa.list_(pa.int64()))
                                        for part in (words, runs))], ["item_id", "item_words", "runs"])


def _finder(words_with_bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep documents that hold a run the bitmap knows, cut down to such stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = words_with_bits
        for batch in slices(batches):
            keep, stretches, runs = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = word_hashes(text)
                all_runs = shingles(words, SEED)
                slots = _slots(all_runs)
                hit = (bitmap[slots >> 6] >> (slots & 63)) & 1 == 1
                if hit.any():
                    keep.append(i)
                    stretches.append(_signed(_stretches(words, hit)))
                    runs.append(_signed(np.unique(all_runs[hit])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(keep, pa.int32())),
                 *(pa.array(part, pa.list_(pa.int64())) for part in (stretches, runs))],
                ["row", "stretches", "runs"])
    return run


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        covered = []
        for item, text in zip(batch.column("item_words"), batch.column("stretches")):
            item, text = (x.values.to_numpy().view(np.uint64) for x in (item, text))
            covered.append(sum(n for _, _, n in tiles(item, text)) / len(item))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("item_id"), pa.array(covered, pa.float64())],
            ["row", "item_id", "coverage"])


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Tell for every document which benchmark item it holds most of.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  Words are runs without ASCII white space, A-Z
    lower-cased.  ``coverage`` is the share of an item's words under tiles of at
    least five words, so passages count in any order; a document is
    ``contaminated`` when that reaches ``least`` for some item.  Items of fewer
    than five words cannot be told from ordinary phrases and never match.

    Returns one row per row of ``docs``: ``doc_id``, ``item_id`` (the best covered
    one, ties to the smallest; null if none shares a run or the item has no id),
    ``coverage`` and ``contaminated``.  Null or empty texts hold nothing.
    """
    spark = docs.sparkSession
    known = settle(items.where(F.col("text").isNotNull())
                   .select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
                   .mapInArrow(_items, "item_id long, item_words array<long>, runs array<long>")
                   .where(F.size("runs") > 0)
                   .withColumn("item", F.monotonically_increasing_id()), "decontamination")
    runs = known.select("item", F.explode("runs").alias("run"))
    slot = F.shiftrightunsigned("run", 64 - BITMAP)
    bits = (runs.select(F.shiftright(slot, 6).alias("word"),
                        F.expr(f"shiftleft(1L, cast(shiftrightunsigned(run, {64 - BITMAP}) & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())  # at most 2**18 rows
    bitmap = np.zeros(1 << (BITMAP - 6), np.int64)
    bitmap[bits["word"]] = bits["bits"]

    rows = settle(docs.select(F.col("doc_id").cast("long"), "text")
                  .withColumn("row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
                  .select("row", F.col("text").cast("binary"))
                  .mapInArrow(_finder(bitmap), "row struct<doc_id: long, text_hash: long>, "
                                               "stretches array<long>, runs array<long>"), "decontamination")
    pairs = (rows.select("row", F.explode("runs").alias("run")).join(runs, "run")
             .select("row", "item").distinct())
    best = (pairs.join(rows.select("row", "stretches").dropDuplicates(["row"]), "row")
            .join(known.select("item", "item_id", "item_words"), "item")
            .select("row", "item_id", "item_words", "stretches")
            .mapInArrow(_tile, "row struct<doc_id: long, text_hash: long>, item_id long, coverage double")
            .groupBy("row").agg(F.max(F.struct("coverage", (-F.col("item_id")).alias("last"))).alias("best")))
    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"))
            .select(F.struct("doc_id", "text_hash").alias("row"))
            .join(best, "row", "left")
            .select("row.doc_id", (-F.col("best.last")).alias("item_id"),
                    F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
                    F.coalesce(F.col("best.coverage") >= least, F.lit(False)).alias("contaminated")))
