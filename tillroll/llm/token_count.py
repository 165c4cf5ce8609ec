"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer cuts a text into the vocabulary pieces with the highest
total score.  To count them, an Aho-Corasick automaton lists every piece that
ends at each character, and a Viterbi pass carries the best score so far
together with the number of pieces behind it.

No piece goes on after a word into the next space, so words can be counted one
by one and frequent words only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The character that stands for a space inside pieces.
SPACE = "▁"
#: How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a Python worker remembers, and the longest word it remembers.
REMEMBERED, LONGEST = 1_000_000, 40


class PieceCounter:
    """Counts the pieces of texts under ``vocabulary``, (piece, score) pairs.

    Of equally good cuts the tokenizer keeps the one it meets first going from
    left to right: the last piece then starts earliest.  A character that is no
    piece itself counts as one byte piece for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.by_word = all(SPACE not in piece.lstrip(SPACE) for piece, _ in vocabulary)
        self.known: dict[str, int] = {}

    def best_cut(self, text: str) -> int:
        """The number of pieces in the best cut of ``text``, by one Viterbi pass."""
        scores, counts = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        matches = self.automaton.iter(text)
        end, match = next(matches, (len(text), None))
        for at, char in enumerate(text):
            best, count = None, 0
            while end == at:  # the automaton lists longer pieces first, so they win ties
                length, score = match
                start = at + 1 - length
                if best is None or scores[start] + score > best:
                    best, count = scores[start] + score, counts[start] + 1
                end, match = next(matches, (len(text), None))
            if char not in self.single and (best is None or scores[at] + self.unknown > best):
                best, count = scores[at] + self.unknown, counts[at] + len(char.encode("utf-8", "replace"))
            scores[at + 1], counts[at + 1] = best, count
        return counts[-1]

    def count(self, text: str) -> int:
        """Pieces of a text, which starts with a space of its own as every word does."""
        if not text:
            return 0
        if not self.by_word or "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            return self.best_cut(SPACE + text.replace(" ", SPACE))
        total, known = 0, self.known
        for word in text.split(" "):
            pieces = known.get(word)
            if pieces is None:
                pieces = self.best_cut(SPACE + word)
                if len(word) <= LONGEST:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = pieces
            total += pieces
        return total


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Ordinary pieces and their scores from a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(read_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Count the unigram pieces of every whole text of ``docs``.

    ``vocabulary`` is a SentencePiece model file that every executor can read
    (default: ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names
    there); its pieces and scores are taken as a unigram vocabulary.  Returns
    ``doc_id`` and ``n_tokens``, one row per row of ``docs``; null and empty texts
    have 0 tokens, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for batch in batches:
            counts = [counter.count(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long")
