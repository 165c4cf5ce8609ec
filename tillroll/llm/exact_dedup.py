"""Exact copies, with the most frequent texts settled apart from the rest.

A text that fills a large share of the corpus would put all its rows into one
shuffle partition.  A Misra-Gries summary finds every such text in one pass
with a fixed number of counters; exact figures for those few are broadcast and
decided where the rows lie.  Only the remaining digests are shuffled.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import settle


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        digests = [hashlib.sha256((t or b"").lower()).hexdigest() for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.string())],
                                         ["doc_id", "digest"])


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Digests that may fill more than ``2 / counters`` of all rows; at most ``counters`` rows.

    Every task keeps a Misra-Gries summary: when it holds more than
    ``counters`` digests, all counts drop by the next largest count.  The summed
    counts fall short of the truth by at most ``rows / counters``.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            seen.update(batch.column("digest").to_pylist())
            if len(seen) > counters:
                drop = seen.most_common(counters + 1)[-1][1]
                seen = Counter({d: c - drop for d, c in seen.items() if c > drop})
        yield pa.RecordBatch.from_pydict({"digest": pa.array(list(seen), pa.string()),
                                          "seen": pa.array(list(seen.values()), pa.int64())})

    rows = digests.count()
    return (digests.select("digest").mapInArrow(summarise, "digest string, seen long")
            .groupBy("digest").agg(F.sum("seen").alias("seen"))
            .where(F.col("seen") > rows / counters).select("digest"))


def mark_exact_copies(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """Decide for every row of ``docs`` (``doc_id``, ``text``) whether it stays.

    Texts are equal when identical after lower-casing A-Z only; null counts as
    empty text.  Of equal texts the row with the largest ``doc_id`` stays; a null
    ``doc_id`` counts as smallest, and of rows that tie on it exactly one stays.
    Other columns are ignored.  Returns one row per input row: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased
    UTF-8 text.  An empty table gives an empty result.
    """
    digests = settle(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
                     .mapInArrow(_digests, "doc_id long, digest string")
                     .withColumn("row", F.monotonically_increasing_id()), "exact_dedup")
    heavy = settle(frequent_digests(digests, counters), "exact_dedup")

    def winners(rows: DataFrame) -> DataFrame:
        return rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("best"),
                                          F.count("*").alias("group_size"))

    # At most `counters` digests are frequent, so both broadcasts have a fixed bound.
    common = digests.join(F.broadcast(heavy), "digest", "left_semi")
    others = digests.join(F.broadcast(heavy), "digest", "left_anti")
    decided = (common.join(F.broadcast(winners(common)), "digest")
               .unionByName(others.join(winners(others), "digest")))
    return decided.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                          (F.col("row") == F.col("best.row")).alias("kept"),
                          F.col("digest").alias("text_sha256"))
