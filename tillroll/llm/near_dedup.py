"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each document becomes a set of word shingles, and the set a few hundred
   minima.  Runs of minima form band keys; of every minimum two bits are kept.
2. Documents that share a band key are compared by their packed bits.  The
   share of equal bits, corrected for chance collisions, estimates similarity,
   and everything that might be similar falls into one cluster.
3. Inside a cluster full sets decide which documents are linked.

Groups can be huge, so neither step lists all their pairs: a search starts at
one member, reaches all members linked to it and goes on from those, and only
compares with members not reached yet.  Groups over ``BLOCK`` members are cut
into blocks, and each pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import components, settle, shingle_set, slices

#: Bands of minima; the rows in a band follow from the threshold.
BANDS = 40
#: Chance that two documents exactly at the threshold share no band.
MISS = 1e-5
#: Members of a group, and bytes of their texts, that one task compares with another such block.
BLOCK, BLOCK_BYTES = 1000, 8_000_000
#: How far an estimate may lie below the threshold and still be confirmed: five standard deviations.
MARGIN = 0.13

_PAIRS = np.uint64(0x5555555555555555)


def band_rows(percent: int) -> int:
    """The most rows a band can have while at most ``MISS`` of the pairs at the threshold are missed."""
    rows = 1
    while (1 - (percent / 100) ** (rows + 1)) ** BANDS <= MISS:
        rows += 1
    return rows


def _minima(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each multiplier the smallest product with any shingle, modulo 2**32."""
    low = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(low, np.multiply.outer(multipliers, short[at:at + 512]).min(axis=1), out=low)
    return low


def _sketcher(k: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(20)
        multipliers = rng.integers(1, 2**31, BANDS * rows, np.uint32) * np.uint32(2) + np.uint32(1)
        mixers = rng.integers(1, 2**63, (BANDS, rows), np.uint64) * np.uint64(2) + np.uint64(1)
        width = -(-BANDS * rows // 32)
        for batch in slices(batches):
            sizes, names, bands, bits = [], [], [], []
            for text in batch.column("text").to_pylist():
                full = shingle_set(text, k)
                sizes.append(len(full))
                if not len(full):
                    names.append(None), bands.append(None), bits.append(None)
                    continue
                low = _minima(full, multipliers)
                keys = (low.reshape(BANDS, rows) * mixers).sum(axis=1, dtype=np.uint64)
                keys = (keys ^ (keys >> np.uint64(31))) * mixers[:, 0] + np.arange(BANDS, dtype=np.uint64)
                packed = np.zeros(width * 32, np.uint64)
                packed[:len(low)] = low & np.uint32(3)
                packed = packed.reshape(width, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2))
                names.append(_set_name(full))
                bands.append(keys.astype(np.int64))
                bits.append(np.bitwise_or.reduce(packed, axis=1).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "set_name", "bands", "bits"])
    return run


def _set_name(full: np.ndarray) -> bytes:
    from xxhash import xxh3_128_digest
    return xxh3_128_digest(full.tobytes())


def search(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member that each of ``n`` members can be reached from over links.

    ``near(i, others)`` says which of ``others`` are linked to ``i``.
    """
    root, left = np.full(n, -1), np.arange(n)
    while len(left):
        start, left = left[0], left[1:]
        root[start], queue = start, [start]
        while queue and len(left):
            hit = near(queue.pop(), left)
            found, left = left[hit], left[~hit]
            root[found] = start
            queue.extend(found)
    return root


def similar_bits(bits: list[bytes], minima: int, least: float) -> np.ndarray:
    """Search by estimated similarity of packed two-bit signatures."""
    packed = np.frombuffer(b"".join(bits), np.uint64).reshape(len(bits), -1)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        differ = packed[others] ^ packed[i]
        differ = np.bitwise_count((differ | (differ >> np.uint64(1))) & _PAIRS).sum(axis=1)
        equal = 1 - differ / minima
        return (equal - 0.25) / 0.75 >= least  # a quarter of different minima agree in two bits
    return search(len(bits), near)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Search by exact Jaccard similarity of full sets: 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    values, member = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(len(values), np.int64)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        own = member[starts[i]:starts[i + 1]]
        mark[own] = 1
        fits = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        common = np.zeros(len(others), np.int64)
        common[fits] = [mark[member[starts[j]:starts[j + 1]]].sum() for j in others[fits]]
        mark[own] = 0
        return fits & (100 * common >= percent * (sizes[others] + sizes[i] - common))
    return search(len(sets), near)


def _linked(column: str, roots: Callable[[list], np.ndarray]) -> Callable:
    """Turn rows of ``members`` (doc_id, ``column``) into links between each member and its root."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                ids = members.values.field("doc_id").to_numpy()
                root = roots(members.values.field(column).to_pylist())
                moved = root != np.arange(len(ids))
                a.append(ids[moved]), b.append(ids[root[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])
    return run


def _block_pairs(members: DataFrame, parts) -> DataFrame:
    """Give every row the pairs of blocks (``i``, ``j``) that it takes part in."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: (j != own) | (F.col("parts") == 1))
    pairs = F.transform(others, lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    return (members.withColumn("parts", F.greatest(F.lit(1), F.ceil(parts)).cast("int"))
            .select("*", F.explode(pairs).alias("pair")).select("*", "pair.i", "pair.j").drop("pair", "parts"))


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Words are runs without ASCII white space, A-Z lower-cased; a document's set
    holds its distinct ``k``-word shingles, or its whole word sequence when that
    is shorter.  Null, empty and blank texts have an empty set and no links.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns are
    ignored): ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept``, true where the two agree.  Rows
    with one ``doc_id`` count as one document.  A row without ``doc_id`` cannot be
    linked: its ``component_id`` is null and it is kept.
    """
    rows = band_rows(percent)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    sketches = settle(texts.mapInArrow(
        _sketcher(k, rows), "doc_id long, n_shingles long, set_name binary, bands array<long>, bits binary"),
        "near_dedup")
    known = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))

    # Equal sets are one node from here on, named by their smallest doc_id.
    firsts = known.groupBy("set_name").agg(F.min("doc_id").alias("first"))
    named = known.join(firsts, "set_name")
    copies = named.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    # A repeated row would cancel itself in the exclusive or below, so each set is there once.
    nodes = (named.where("doc_id = first").dropDuplicates(["set_name"])
             .withColumn("node", F.xxhash64("set_name")))

    keys = nodes.select("node", F.explode("bands").alias("key"))
    shared = (keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("node").alias("who"))
              .where("n > 1")
              .groupBy("n", "who").agg(F.min("key").alias("key")))  # one key for each set of members
    candidates = keys.join(shared.select("key", "n"), "key").join(nodes.select("node", "doc_id", "bits"), "node")
    groups = (_block_pairs(candidates, F.col("n") / BLOCK).groupBy("key", "i", "j")
              .agg(F.collect_list(F.struct("doc_id", "bits")).alias("members")))
    least, minima = percent / 100 - MARGIN, BANDS * rows
    likely = groups.select("members").mapInArrow(
        _linked("bits", lambda bits: similar_bits(bits, minima, least)), "a long, b long")
    clusters = components(likely, "near_dedup").withColumnRenamed("node", "doc_id")

    weighed = clusters.join(nodes.select("doc_id", "n_shingles"), "doc_id")
    sizes = weighed.groupBy("component").agg(
        F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") * 8 / BLOCK_BYTES).alias("size"))
    placed = _block_pairs(clusters.join(sizes, "component"), F.col("size")).drop("size")
    sets = (texts.join(placed, "doc_id").groupBy("component", "i", "j")
            .agg(F.collect_set(F.struct("doc_id", "text")).alias("members")))  # repeated rows once
    links = sets.select("members").mapInArrow(
        _linked("text", lambda found: similar_sets([shingle_set(t, k) for t in found], percent)), "a long, b long")

    found = components(links.unionByName(copies), "near_dedup").withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
