"""Spelling variants: words one edit apart, found by composing finite-state machines.

The vocabulary becomes a minimal acyclic acceptor.  Composed with a transducer that
makes exactly one edit and with the acceptor again, it accepts just the pairs
of words that are one edit apart, and walking the composition lists them without
comparing words.

Two such words agree on the first half of their letters or on the last half.  A half leads
from the initial state to one state, so each half, from the front or from the
back, is a machine of its own, built and composed by one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import settle

#: Runs of these letters are words.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Words of a group that one task holds on either side of the composition.
BLOCK = 20_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000


def count_words(docs: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n`` of all words of whole texts with at least ``letters`` letters and ``least`` occurrences.

    Words are runs of letters from A to Z and from U+00C0 to U+00FF; only A-Z are
    lower-cased.  Null and empty texts have none, and repeated rows count each time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.string()),
                                               "n": pa.array(list(seen.values()), pa.int64())})
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(LETTERS.findall((text.as_py() or b"").lower().decode()))
                if len(seen) > COUNTED:
                    yield found()
                    seen.clear()
        yield found()

    return (docs.select(F.col("text").cast("binary")).mapInArrow(run, "word string, n long").where(F.length("word") >= letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


class Acceptor:
    """The minimal acyclic automaton of a set of words.

    ``arcs[state]`` maps letters to states, ``final`` holds the states where a word ends.  States
    with the same continuations are one state.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: set[int] = set()
        self._register: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], bool]] = [({}, False)]   # states still open, along the last word
        last = ""
        for word in [*sorted(set(words)), None]:
            shared = 0
            while word is not None and shared < min(len(last), len(word)) and last[shared] == word[shared]:
                shared += 1
            while len(path) > shared + 1:
                state = self._close(*path.pop())
                path[-1][0][last[len(path) - 1]] = state
            if word is None:
                break
            path += [({}, False) for _ in word[shared:]]
            path[-1] = (path[-1][0], True)
            last = word
        self.start = self._close(*path[0])

    def _close(self, arcs: dict[str, int], final: bool) -> int:
        key = (final, *arcs.items())
        state = self._register.setdefault(key, len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            if final:
                self.final.add(state)
        return state


class OneEdit:
    """The composition of an acceptor, a transducer for one edit, and a second acceptor.

    The edit replaces a letter or inserts one, so that the second word is as long as the first or longer by one.
    """

    def __init__(self, left: Acceptor, right: Acceptor):
        self.left, self.right = left, right
        self._known: dict[tuple[int, int], bool] = {}

    def _both(self, p: int, q: int) -> list[tuple[str, int, int]]:
        """Letters that lead on from both states, and where."""
        there = self.right.arcs[q]
        return [(letter, state, there[letter]) for letter, state in self.left.arcs[p].items() if letter in there]

    def _meet(self, p: int, q: int) -> bool:
        """Whether both acceptors accept some common ending from these states on."""
        known, todo = self._known, [(p, q)]
        while todo:
            at = todo[-1]
            if at not in known:
                after = [(a, b) for _, a, b in self._both(*at)]
                ends = at[0] in self.left.final and at[1] in self.right.final
                if ends or any(known.get(state) for state in after):
                    known[at] = True
                elif open_states := [state for state in after if state not in known]:
                    todo.append(open_states[0])
                    continue
                else:
                    known[at] = False
            todo.pop()
        return known[p, q]

    def _endings(self, p: int, q: int) -> Iterator[str]:
        """What both acceptors accept from these states on, after the edit."""
        path, todo = [], [("", p, q, 0)] if self._meet(p, q) else []
        while todo:
            letter, p, q, depth = todo.pop()
            path[depth:] = [letter]
            if p in self.left.final and q in self.right.final:
                yield "".join(path)
            todo += [(letter, a, b, depth + 1) for letter, a, b in self._both(p, q) if self._meet(a, b)]

    def pairs(self) -> Iterator[tuple[str, str]]:
        """All accepted pairs of words, each once."""
        path, todo = [], [("", self.left.start, self.right.start, 0)]
        while todo:
            letter, p, q, depth = todo.pop()
            path[depth:] = [letter]
            for new, state in self.right.arcs[q].items():
                edits = [("", p)] + [(old, own) for old, own in self.left.arcs[p].items() if old != new]
                for old, own in edits:
                    for end in self._endings(own, state):
                        if old or end[:1] != new:  # of equal letters in a row the last one counts as inserted
                            before = "".join(path)
                            yield before + old + end, before + new + end
            todo += [(letter, a, b, depth + 1) for letter, a, b in self._both(p, q)]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each group, how many words are near and the most frequent one of them."""
    for batch in batches:
        words, counts, best = [], [], []
        for at in range(len(batch)):
            group = batch.slice(at, 1).to_pylist()[0]
            half, front, length = group["half"], group["front"], group["length"]
            cut = slice(len(half), None) if front else slice(None, -len(half))
            left, right = ({m["word"][cut]: (m["word"], m["n"]) for m in group["members"] if m[side]}
                           for side in ("as_left", "as_right"))
            near: dict[str, tuple[int, tuple[int, str]]] = {}

            def add(word: str, other: str, n: int) -> None:
                seen, top = near.get(word, (0, (0, "")))
                near[word] = seen + 1, min(top, (-n, other)) if seen else (-n, other)

            for a, b in OneEdit(Acceptor(list(left)), Acceptor(list(right))).pairs():
                if not front and b[:len(a)] == a:
                    continue  # these agree on their first half too
                (word, n), (other, m) = left[a], right[b]
                add(word, other, m)
                if len(other) > length:
                    add(other, word, n)
            words += near
            counts += [seen for seen, _ in near.values()]
            best += [{"n": -n, "word": word} for _, (n, word) in near.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(counts, pa.int64()),
             pa.array(best, pa.struct([("n", pa.int64()), ("word", pa.string())]))], ["word", "n_near", "best"])


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones: ``n_near`` and the near word of largest ``n`` (ties: the smallest word).

    ``words`` has distinct ``word`` of two letters or more and ``n``.  Words are near if they differ by exactly one inserted,
    deleted or replaced letter.  Returns ``word``, ``n_near``, ``near`` and ``near_n``.
    """
    # The shorter word of a pair has `length` letters; the longer one takes part there too.
    size = F.length("word")
    places = F.array(*[F.struct(length.alias("length"), F.lit(front).alias("front"), half.alias("half"))
                       for length in (size, size - 1)
                       for front, half in ((True, F.left("word", F.floor(length / 2).cast("int"))),
                                           (False, F.right("word", F.ceil(length / 2).cast("int"))))])
    placed = words.select("word", "n", F.explode(places).alias("place")).select("word", "n", "place.*").where("half <> ''")
    group = ["length", "front", "half"]
    parts = placed.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.count("*").alias("n"))
    sized = placed.join(parts.where("n > 1").drop("n"), group)
    # A group over a block is cut up; every block of shorter words then meets every block of all words.
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    as_left = F.when(F.length("word") == F.col("length"), F.transform(every, lambda j: F.struct(
        own.alias("i"), j.alias("j"), F.lit(True).alias("as_left"), (j == own).alias("as_right"))))
    as_right = F.filter(F.transform(every, lambda i: F.struct(
        i.alias("i"), own.alias("j"), F.lit(False).alias("as_left"), F.lit(True).alias("as_right"))),
        lambda r: (r["i"] != own) | (F.length("word") != F.col("length")))
    roles = F.concat(F.coalesce(as_left, F.array().cast("array<struct<i:int,j:int,as_left:boolean,as_right:boolean>>")),
                     as_right)
    groups = (sized.select("word", "n", *group, F.explode(roles).alias("role")).select("*", "role.*")
              .groupBy(*group, "i", "j")
              .agg(F.collect_list(F.struct("word", "n", "as_left", "as_right")).alias("members"))
              .where(F.exists("members", lambda m: m["as_left"]) & (F.size("members") > 1)))
    found = groups.select(*group, "members").mapInArrow(
        _near, "word string, n_near long, best struct<n: long, word: string>")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                      F.min(F.struct((-F.col("best.n")).alias("n"), "best.word")).alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")))


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Trace each word to the spelling it is a variant of.

    ``words`` has distinct ``word`` and ``n``, as :func:`count_words` returns them.  A word's ``form`` is
    its near word of largest ``n``, ties to the smallest, if that is at least ``times`` the word's own; else
    it has none.  ``root`` follows the forms to the last, and is the word itself without one.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    words = settle(words.select("word", "n"), "spelling")
    is_variant = F.col("near_n") >= times * F.col("n")
    found = settle(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_variant, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, F.col("near_n")).alias("form_n")), "spelling")
    # Counts grow along the forms, so the chains are short; each round doubles the steps taken.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = settle(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
