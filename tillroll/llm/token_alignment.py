"""How two tokenizers cut the same text: aligned groups of tokens and links between ids.

Each tokenizer cuts the bytes of a text at the ends of its tokens.  Where both cut,
a group of tokens ends, and inside a group tokens whose bytes overlap are linked.
The common ends come from a galloping intersection: the shorter list of ends drives
an exponential and then a binary search through the longer one, and the ranks
it finds tell which tokens overlap.

Texts are aligned a few hundred at a time, end to end, so that every step is one
pass over arrays.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_pairs import byte_level_encoding
from tillroll.llm.shared import join_counted, settle

#: Texts aligned together.
TOGETHER = 200


def gallop(long: np.ndarray, values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many of ``long``, ascending, are less than each of ``values``; at least ``start`` are."""
    low, high = start.copy(), start.copy()
    going, step = np.arange(len(values)), 1
    while len(going):  # double the step until a value is no longer passed
        going = going[high[going] < len(long)]
        going = going[long[high[going]] < values[going]]
        low[going] = high[going] + 1
        high[going] = np.minimum(high[going] + step, len(long))
        step *= 2
    going = np.flatnonzero(low < high)
    while len(going):  # then halve what lies between
        middle = (low[going] + high[going]) // 2
        less = long[middle] < values[going]
        low[going[less]], high[going[~less]] = middle[less] + 1, middle[~less]
        going = going[low[going] < high[going]]
    return low


def ranks(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """How many of ``long`` are less than each of ``short``, both ascending.

    Every value gallops on from the rank of one before it: first those far apart,
    then the ones half way between them, and so on.
    """
    found = np.zeros(len(short), np.int64)
    if len(short):
        found[:1] = gallop(long, short[:1], found[:1])
    stride = 1 << len(short).bit_length()
    while stride > 1:
        between = np.arange(stride // 2, len(short), stride)
        found[between] = gallop(long, short[between], found[between - stride // 2])
        stride //= 2
    return found


class Overlaps(NamedTuple):
    """How two lists of token ends over the same bytes meet."""
    last_a: np.ndarray    # the last token of each group, in both lists
    last_b: np.ndarray
    link_a: np.ndarray    # overlapping tokens, in order
    link_b: np.ndarray


def overlaps(a: np.ndarray, b: np.ndarray) -> Overlaps:
    """Groups and links of tokens that end at ``a`` and at ``b``; both lists end at the same byte."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    rank = ranks(short, long)
    common = np.flatnonzero(long[rank] == short) if len(short) else rank
    if short is a:
        last_a, last_b, before = common, rank[common], rank
    else:  # turn ranks of b in a into ranks of a in b
        last_a, last_b = rank[common], common
        before = np.cumsum(np.bincount(rank, minlength=len(a)))[:len(a)]
        before[last_a] -= 1
    # A token overlaps all from the first that ends after its start to the first that reaches its end.
    after = before.copy()
    after[last_a] += 1
    first = np.concatenate([[0], after[:-1]])[:len(a)]
    n = before - first + 1
    link_a = np.repeat(np.arange(len(a)), n)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(n) - n - first, n)
    return Overlaps(last_a, last_b, link_a, link_b)


class Aligner:
    """Aligns the tokens of a byte-level tokenizer, a, and of a SentencePiece model, b."""

    def __init__(self, byte_level: str | None, pieces: str | None):
        from sentencepiece import SentencePieceProcessor
        self.encoding = byte_level_encoding(byte_level)
        self.model = SentencePieceProcessor(
            model_file=pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        self.b_bytes = [self._piece_bytes(i) for i in range(self.model.get_piece_size())]
        self.b_size = np.array([len(piece) for piece in self.b_bytes])
        n_a, n_b = self.encoding.n_vocab, len(self.b_bytes)
        self.a_size = np.zeros(n_a, int)
        for piece in self.encoding.token_byte_values():
            self.a_size[self.encoding.encode_single_token(piece)] = len(piece)
        # An id as text with what may follow it: another one of its group, the other tokenizer's ids or the next group.
        self.names = [f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(n)]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Figures (tokens of a and b, groups, links) and group texts of ``texts``, then the distinct
        links of all: the text's place and both ids in one number each, and how often."""
        a_ids, b_ids = [], []
        for text, found in zip(texts, self.model.encode([t or "" for t in texts], num_threads=1)):
            spaced = f" {text}"
            if not text or b"".join([self.b_bytes[i] for i in found]) != spaced.encode():
                a_ids.append([]), b_ids.append([])
            else:
                a_ids.append(self.encoding.encode_ordinary(spaced)), b_ids.append(found)
        n_a, n_b = (np.array([len(ids) for ids in x], np.int64) for x in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a_ids, n_a), (b_ids, n_b)))
        met = overlaps(np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]))

        # The ids in the order in which they are written: a group's a, then its b.
        written = np.empty(len(a) + len(b), np.int64)
        ends_a, ends_b = np.zeros(len(a), int), np.zeros(len(b), int)
        ends_a[met.last_a] = ends_b[met.last_b] = 1
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        written[np.arange(len(a)) + np.concatenate([[0], met.last_b + 1])[group_a]] = a + ends_a * len(self.a_size)
        written[np.arange(len(b)) + (met.last_a + 1)[group_b]] = 2 * len(self.a_size) + b + ends_b * len(self.b_size)
        stops = np.cumsum(n_a + n_b)
        groups = ["".join([self.names[i] for i in written[stop - n:stop].tolist()])[:-1]
                  for stop, n in zip(stops, n_a + n_b)]

        owner = np.repeat(np.arange(len(texts)), n_a)
        link_owner = owner[met.link_a]
        figures = np.stack([n_a, n_b, np.bincount(owner[met.last_a], minlength=len(texts)),
                            np.bincount(link_owner, minlength=len(texts))])
        links, times = np.unique((link_owner << 48) | (a[met.link_a] << 24) | b[met.link_b], return_counts=True)
        return figures, groups, links, times


@lru_cache(maxsize=1)
def _aligner(byte_level: str | None, pieces: str | None) -> Aligner:
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align the tokens of two tokenizers over every whole text of ``docs``.

    ``byte_level`` and ``pieces`` are tokenizer files that every executor can read (default:
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR
    names there).  Both encode a space and the text; special tokens' names are ordinary text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``) and ``links``, the distinct linked ids ``a`` and
    ``b``, each with their number of links ``times``.  Null and empty texts, and texts whose bytes a
    tokenizer does not keep, have zeros and nothing else.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                figures, groups, links, times = aligner.align(part.column("text").to_pylist())
                sizes = np.searchsorted(links >> 48, np.arange(len(part) + 1))
                fields = [(links >> 24 & 0xFFFFFF), links & 0xFFFFFF, times]
                pairs = pa.StructArray.from_arrays([pa.array(f.astype(np.int32)) for f in fields], ["a", "b", "times"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, figures.astype(np.int64)), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pairs)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "links array<struct<a: int, b: int, times: int>>")


def weigh_links(aligned: DataFrame, frequent: int = 100_000) -> DataFrame:
    """Compare the links of each row with those of the whole corpus.

    ``aligned`` has ``links`` as :func:`align_tokens` returns them; its other columns stay.  The
    count of two ids is how many links of all rows hold them.  Adds ``n_best``, the
    row's links whose count is the highest that their ``b`` has, and ``count_sum``, the sum of
    the counts of its links; both are 0 for rows without links.  The ``frequent`` most common pairs of ids,
    which make up nearly all links, are looked up where the rows lie.
    """
    rows = settle(aligned.withColumn("_row", F.monotonically_increasing_id()), "token_alignment")
    links = rows.select("_row", F.explode("links").alias("link")).select("_row", "link.*")
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("count"), F.count("*").alias("n"))
    counts = settle(counts, "token_alignment")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = settle(counts.join(highest, "b").select(
        F.struct("a", "b").alias("pair"), "count", (F.col("count") == F.col("highest")).alias("best"), "n"),
        "token_alignment")
    weighed = (join_counted(links.select("_row", F.struct("a", "b").alias("pair"), "times"), pairs, "pair", frequent)
               .groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    return (rows.drop("links").join(weighed, "_row", "left").drop("_row")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")}))
