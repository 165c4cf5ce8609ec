"""Text quality as an ordered grade, by cumulative-link (ordinal) regression.

Graded ratings are ordered: mistaking grade 0 for 2 is worse than for 1.  One
set of weights over hashed words gives every text a position on a line, and
ordered thresholds cut that line into grades.  From the position follow the
expected grade and the chance of reaching any grade, which selection uses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Buckets for hashed words; buckets for hashed three-byte runs follow them.
WORDS, RUNS = 1 << 20, 1 << 12
#: Documents of the sample that must hold a word before it gets a weight.
SEEN = 8
#: Pull of every weight towards 0.
PENALTY = 5e-3


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a whole text and their values, at most ``WORDS + RUNS`` of each.

    Words count once however often they occur, since one slur is enough; runs of
    three bytes count by their share, which shows symbols, tables and repetition.
    """
    text = (text or b"").lower()
    words = {xxh3_64_intdigest(w.strip(b".,;:!?\"'()")) % WORDS for w in set(text.split())}
    codes = np.frombuffer(b" " + text + b"  ", np.uint8).astype(np.uint32)
    runs = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    shares = np.bincount((runs * np.uint32(2654435761)) >> np.uint32(20), minlength=RUNS) / len(runs)
    present = np.flatnonzero(shares)
    index = np.concatenate([np.fromiter(words, np.int64, len(words)), present + WORDS])
    return index, np.concatenate([np.ones(len(words)), 4 * np.sqrt(shares[present])])


class GradeModel:
    """Shared weights and ordered thresholds: P(grade >= j) = sigmoid(x . w - threshold[j])."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def tails(self, position: np.ndarray) -> np.ndarray:
        """Chance of reaching grades 1, 2, ..., one row per position."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - position[:, None], -50, 50)))


def fit_grades(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray,
               steps: int = 150, penalty: float = PENALTY) -> GradeModel:
    """Fit to the likelihood of the ordered grades by gradient steps (Adam) over all rows.

    All grades count alike however many rows have them.  Thresholds stay ordered
    because their distances are exponentials.
    """
    row = np.repeat(np.arange(len(rows)), [len(index) for index, _ in rows])
    index, value = (np.concatenate(part) for part in zip(*rows))
    used = np.bincount(index, minlength=WORDS + RUNS) >= SEEN
    row, value, index = row[used[index]], value[used[index]], (np.cumsum(used) - 1)[index[used[index]]]

    levels, size = int(grades.max()), int(used.sum())
    share = 1 / (np.bincount(grades, minlength=levels + 1).clip(1) * (levels + 1))[grades]
    at = np.arange(len(rows))
    state = np.concatenate([np.zeros(size), [-1.0], np.zeros(levels - 1)])  # weights, first threshold, log distances
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, distances = state[:size], np.exp(state[size + 1:])
        thresholds = state[size] + np.concatenate([[0], np.cumsum(distances)])
        position = np.bincount(row, value * weights[index], minlength=len(rows))
        tails = GradeModel(weights, thresholds).tails(position)
        tails = np.hstack([np.ones((len(rows), 1)), tails, np.zeros((len(rows), 1))])
        slopes = tails * (1 - tails)
        chance = np.maximum(tails[at, grades] - tails[at, grades + 1], 1e-9)
        up, down = (share * slopes[at, grades + j] / chance for j in (0, 1))
        by_threshold = (np.bincount(grades + 1, down, minlength=levels + 2)
                        - np.bincount(grades, up, minlength=levels + 2))[1:levels + 1]
        gradient = np.concatenate([
            np.bincount(index, value * (up - down)[row], minlength=size) - penalty * weights,
            [by_threshold.sum()], np.cumsum(by_threshold[:0:-1])[::-1] * distances])
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient ** 2 - square)
        state += 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(WORDS + RUNS, np.float32)
    weights[used] = state[:size]
    return GradeModel(weights, state[size] + np.concatenate([[0], np.cumsum(np.exp(state[size + 1:]))]))


def learn_grades(rated: DataFrame, most: int = 4000) -> GradeModel | None:
    """Learn from about ``most`` rows of ``rated`` (``doc_id``, ``text``, ``grade`` from 0 up).

    Rows without a grade are left out.  When there are more, a hash of ``doc_id``
    picks the sample; its hashed features are all that reaches the driver.  With
    fewer than two grades there is no model.
    """
    rated = rated.where("grade is not null")
    share = most / max(rated.count(), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("grade"),
                 pa.array([i.astype(np.uint32).tobytes() for i, _ in found], pa.binary()),
                 pa.array([v.astype(np.float16).tobytes() for _, v in found], pa.binary())],
                ["doc_id", "grade", "index", "value"])

    picked = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = (picked.select("doc_id", F.col("grade").cast("int"), F.col("text").cast("binary"))
              .mapInArrow(run, "doc_id long, grade int, index binary, value binary").toPandas()
              .sort_values(["doc_id", "grade", "index"]))
    if sample.grade.nunique() < 2:
        return None
    rows = [(np.frombuffer(i, np.uint32).astype(np.int64), np.frombuffer(v, np.float16).astype(float))
            for i, v in zip(sample["index"], sample["value"])]
    return fit_grades(rows, sample.grade.to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel | None, least: int = 1, chance: float = 0.65) -> DataFrame:
    """Expected grade of every whole text, and whether it likely reaches grade ``least``.

    Returns one row per row of ``docs``: ``doc_id``, ``expected_grade``,
    ``p_least`` (the chance to reach ``least``) and ``keep`` (``p_least`` is at least
    ``chance``).  Null text counts as empty.  Without a model nothing is known: the
    two figures are null and every document is kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model:
                found = (features(t) for t in batch.column("text").to_pylist())
                tails = model.tails(np.array([model.weights[i] @ v for i, v in found]))
                grade, tail = pa.array(tails.sum(axis=1)), pa.array(tails[:, least - 1])
                keep = pa.array(tails[:, least - 1] >= chance)
            else:
                grade = tail = pa.nulls(len(batch), pa.float64())
                keep = pa.array([True] * len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), grade, tail, keep],
                                             ["doc_id", "expected_grade", "p_least", "keep"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, expected_grade double, p_least double, keep boolean")
