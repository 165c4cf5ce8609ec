"""Language identification in two steps: first the family, then the language.

Languages of one family share words and letter runs, so a single classifier
over all languages confuses them most.  Here one-versus-rest linear support
vector machines choose a family, and inside it a machine for every pair of
languages only looks at what tells those two apart.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.shared import slices

#: Languages by family; a language listed nowhere is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "pl", "ru", "sk", "uk"],
}

#: Buckets that runs of three bytes are hashed into.
BUCKETS = 4096
#: The name for texts without any letter.
UNDETERMINED = "und"

_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (bool(_ASCII_LETTER.search(text))
                           or any(map(str.isalpha, text.decode("utf-8", "ignore"))))


def features(texts: list[bytes | None]) -> np.ndarray:
    """Square roots of the shares of hashed three-byte runs of whole texts, one row per text."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts):
        codes = np.frombuffer(b" " + (text or b"").lower() + b"  ", np.uint8).astype(np.uint32)
        runs = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
        runs = (runs * np.uint32(2654435761)) >> np.uint32(20)
        row[:] = np.bincount(runs, minlength=BUCKETS)
        np.sqrt(row / len(runs), out=row)
    return out


def linear_svm(x: np.ndarray, positive: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Weights (the last one is the offset) that minimise the squared hinge loss.

    Both classes count alike whatever their sizes; accelerated gradient descent.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    rate = 1 / (2 * 2 + penalty)  # rows have length sqrt(2), counting the offset's 1
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        pull = share * y * slack
        new = ahead - rate * (penalty * ahead - 2 * np.append(pull @ x, pull.sum()))
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


class LanguageModel:
    """Family machines and, per family, a machine for each pair of languages."""

    def __init__(self, x: np.ndarray, langs: np.ndarray, families: dict[str, list[str]]):
        family_of = {lang: name for name, members in families.items() for lang in members}
        self.members: dict[str, list[str]] = {}
        for lang in sorted(set(langs)):
            self.members.setdefault(family_of.get(lang, lang), []).append(lang)
        named = np.array([family_of.get(lang, lang) for lang in langs])
        self.families = list(self.members)
        self.family_weights = [linear_svm(x, named == f) for f in self.families]
        self.pair_weights = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                rows = (langs == a) | (langs == b)
                self.pair_weights[a, b] = linear_svm(x[rows], langs[rows] == a)

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each row and a score from 0 to 1."""
        def sure(weights: np.ndarray) -> np.ndarray:
            return 1 / (1 + np.exp(-4 * (x @ weights[:-1] + weights[-1])))

        by_family = np.stack([sure(w) for w in self.family_weights], axis=1)
        if len(self.families) == 1:
            by_family[:] = 1
        family = by_family.argmax(axis=1)
        langs, scores = np.empty(len(x), object), by_family.max(axis=1)
        for i, name in enumerate(self.families):
            members = self.members[name]
            against = np.ones((len(x), len(members), len(members)))
            for a, b in combinations(range(len(members)), 2):
                p = sure(self.pair_weights[members[a], members[b]])
                against[:, a, b], against[:, b, a] = p, 1 - p
            worst = against.min(axis=2)
            rows = family == i
            langs[rows] = np.array(members, object)[worst.argmax(axis=1)[rows]]
            scores[rows] *= worst.max(axis=1)[rows]
        return list(langs), scores


def fit_languages(labelled: DataFrame, per_language: int = 800, most: int = 8000,
                  families: dict[str, list[str]] = FAMILIES) -> LanguageModel | None:
    """Train on whole texts of each ``lang`` of ``labelled``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without a language or
    letters teach nothing.  A hash of ``doc_id`` picks up to ``per_language`` documents of
    every language, and ``most`` in all, from the ids alone; only their texts are
    fetched.  One task learns from their features, so the driver holds nothing but
    the weights.  Without any usable row there is no model.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (usable.select("doc_id", "lang").distinct().withColumn("rank", rank).where(F.col("rank") <= per_language)
              .orderBy("rank", "lang").limit(most).select("doc_id", "lang"))
    sample = (usable.join(F.broadcast(chosen), ["doc_id", "lang"])  # at most `most` rows
              .groupBy("doc_id", "lang").agg(F.min("text").cast("binary").alias("text")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = features(part.column("text").to_pylist()).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "x"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, rows = [], []
        for batch in batches:
            langs += batch.column("lang").to_pylist()
            rows += [np.frombuffer(x.as_buffer(), np.float16) for x in batch.column("x")]
        if rows:
            x = np.stack(rows, dtype=np.float32, casting="safe")
            rows.clear()
            model = LanguageModel(x, np.array(langs, object), families)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = (sample.select("lang", "text").mapInArrow(describe, "lang string, x binary")
             .repartition(1).sortWithinPartitions("lang", "x").mapInArrow(learn, "model binary").collect())
    return pickle.loads(found[0].model) if found else None


def predict_languages(docs: DataFrame, model: LanguageModel | None, carry: list[str]) -> DataFrame:
    """The columns ``carry`` of ``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text when there is no model.
    """
    kept = [c for c in carry if c not in ("lang_pred", "score")]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    # Texts that are returned anyway are sent to Python once.
    sent = docs.select(*kept, *([] if "text" in kept else ["text"]))
    sent_text = sent.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column(sent_text).cast(pa.binary()).to_pylist()
            langs, scores = (model.predict(features(texts)) if model
                             else ([UNDETERMINED] * len(texts), np.zeros(len(texts))))
            letters = np.array([has_letter(t) for t in texts])
            langs = [name if ok else UNDETERMINED for name, ok in zip(langs, letters)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:len(kept)], pa.array(langs, pa.string()),
                 pa.array(np.where(letters, scores, 0.0), pa.float64())],
                [*kept, "lang_pred", "score"])

    return sent.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """True for the fixed quarter of documents that no model may learn from; false without ``doc_id``."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(crc % parts == part, F.lit(False))


def identify_languages(docs: DataFrame, carry: list[str] = ("doc_id",), **settings) -> DataFrame:
    """Learn from the labelled documents outside the held-out part and predict every document.

    Returns the columns ``carry`` of ``docs``, ``held_out``, ``lang_pred`` and
    ``score``, one row per row of ``docs``.  ``lang`` is only read for training, and
    a prediction depends on nothing but the text.
    """
    marked = docs.withColumn("held_out", held_out())
    model = fit_languages(marked.where(~F.col("held_out") & F.col("doc_id").isNotNull()), **settings)
    return predict_languages(marked, model, [*(c for c in carry if c != "held_out"), "held_out"])
