"""Pack tokenised documents into training sequences of a fixed length.

How many documents have each length decides how well they can be packed, not
which documents they are.  So a plan is made for the histogram of lengths,
whose size is fixed: patterns of up to three lengths that fill a sequence
exactly get repeat counts by non-negative least squares, and what rounding
leaves over goes, longest first, where it fits best.  Documents then take the
places that the plan has for their length, in parallel.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.byte_pairs import byte_level_encoding
from tillroll.llm.shared import settle

def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise whole texts and cut those that exceed ``capacity``.

    ``tokenizer`` is a byte-level tokenizer file that every executor can read
    (default: ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names there).  A
    document is its text's ids and ``end_id``; null text counts as empty.  A long
    document is cut from its end into pieces of exactly ``capacity`` ids, so only
    the first may be shorter.  Rows without a ``doc_id`` and repeated rows are
    documents like any other.  Returns ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids`` (little-endian unsigned 32-bit numbers).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                owner, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    found = np.array([*encoding.encode_ordinary(text or ""), end_id], "<u4")
                    total = len(found)
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        owner.append(i), piece.append(p), start.append(a), length.append(b - a)
                        ids.append(found[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(owner, pa.int32())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def full_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """All groups of two or three of the ``present`` lengths that add up to ``capacity``; 0 is no length."""
    is_there = np.zeros(capacity + 1, bool)
    is_there[present] = True
    is_there[0] = True
    a, b = np.meshgrid(np.flatnonzero(is_there), present, indexing="ij")
    c = capacity - a - b
    fits = (a <= b) & (b <= c)
    fits[fits] = is_there[c[fits]]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeat counts whose patterns come closest to ``histogram`` in least squares.

    Each step scales every count by the ratio of what the histogram offers for
    the pattern to what all patterns use, which keeps counts non-negative and
    never worsens the fit.
    """
    def offered(h: np.ndarray) -> np.ndarray:
        return h[patterns].sum(axis=1)

    target = histogram.astype(float)
    target[0] = 0
    x, goal = np.ones(len(patterns)), offered(target)
    for _ in range(steps):
        used = np.bincount(patterns.ravel(), np.repeat(x, 3), minlength=len(histogram))
        used[0] = 0
        x *= goal / np.maximum(offered(used), 1e-12)
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences, as (lengths, repeats), that hold exactly the lengths ``histogram`` counts."""
    capacity = len(histogram) - 1
    left = histogram.astype(int).copy()
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = full_patterns(np.flatnonzero(left), capacity) if left.any() else np.empty((0, 3), int)
    if len(patterns):
        repeats = fit_repeats(patterns, left)
        for i in np.argsort(-repeats, kind="stable"):
            lengths = [int(n) for n in patterns[i] if n]
            times = min(int(np.rint(repeats[i])), *(left[n] // lengths.count(n) for n in lengths))
            if times > 0:
                plan.append((tuple(lengths), int(times)))
                for n in lengths:
                    left[n] -= times

    # The rest, longest first: open sequences are kept by their free space, equal ones together.
    open_by_space: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    spaces = np.zeros(capacity + 1, bool)
    for n in np.flatnonzero(left)[::-1]:
        n, count = int(n), int(left[n])
        while count:
            fitting = np.flatnonzero(spaces[n:])
            if len(fitting):
                space = n + int(fitting[0])
                lengths, times = open_by_space[space].popitem()
            else:
                space, lengths, times = capacity, (), -(-count // (capacity // n))
            # Equal documents fill a sequence together as far as they fit.
            each = min(space // n, max(1, count // times))
            taken = min(times, count // each)
            if taken < times and lengths:
                open_by_space[space][lengths] += times - taken
            if not open_by_space[space]:
                spaces[space] = False
            rest = space - n * each
            open_by_space[rest][lengths + (n,) * each] += taken
            spaces[rest] = True
            count -= taken * each
    return plan + [item for group in open_by_space.values() for item in group.items()]


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every row of ``pieces`` a place in a sequence of at most ``capacity`` tokens.

    ``pieces`` has ``length`` from 1 to ``capacity``; its other columns stay.  Adds
    ``sequence_id`` and ``offset``; the rows of a sequence follow each other from
    offset 0 without a gap.  An empty table stays empty.
    """
    rows = settle(pieces.withColumn("_row", F.monotonically_increasing_id()), "packing")
    counted = rows.groupBy("length").count().collect()  # one row per length, at most `capacity`
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counted:
        histogram[length] = count

    # For each length, runs of places: rank `first` and on go to sequence `sequence` and on.
    runs, sequence = [], 0
    taken: dict[int, int] = defaultdict(int)
    for lengths, times in plan_sequences(histogram):
        offset = 0
        for n in lengths:
            runs.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    # Rank the rows of a length: ranks inside small slices plus the sizes of the slices before.
    slices = max(1, int(np.sqrt(histogram.max())))
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64("_row"), F.lit(slices)))
    before = (sliced.groupBy("length", "_slice").count()
              .withColumn("_before", F.sum("count").over(
                  Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)))
              .select("length", "_slice", F.coalesce("_before", F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy("length", "_slice").orderBy("_row")) - 1
    ranked = (sliced.withColumn("_inside", inside).join(before, ["length", "_slice"])
              .withColumn("_rank", F.col("_inside") + F.col("_before")))

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            run = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(runs[run, 2] + rank - runs[run, 1]), pa.array(runs[run, 3])],
                [*names, "sequence_id", "offset"])

    placed = [T.StructField(c, T.LongType()) for c in ("sequence_id", "offset")]
    return ranked.select(*names, "_rank").mapInArrow(place, T.StructType([*pieces.schema.fields, *placed]))
