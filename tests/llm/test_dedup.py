"""Duplicate operators against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tillroll.llm import exact_dedup, line_dedup, near_dedup

SCHEMA = "doc_id long, text string, digest string, component string, at int"


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "x", "y", 7) for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def copies():
    """Made-up word sequences: a base, copies with a few changed words, strangers and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "x " * 4000]
    for _ in range(6):
        base = rng.choices(words, k=80)
        for changes in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for at in rng.sample(range(80), changes):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def linked(texts, k, percent):
    """Smallest index that each text can be reached from, comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root, [len(s) for s in sets]


@pytest.mark.parametrize("k,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, copies, k, percent):
    rows = near_dedup.near_duplicates(table(spark, copies), k, percent).collect()
    root, sizes = linked(copies, k, percent)
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in rows} == {
        i: (root[i], sizes[i]) for i in range(len(copies))}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_in_blocks(spark, copies, monkeypatch):
    """Groups larger than a block give the same components."""
    monkeypatch.setattr(near_dedup, "BLOCK", 2)
    rows = near_dedup.near_duplicates(table(spark, copies), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(linked(copies, 3, 85)[0]))


def test_near_duplicates_of_repeated_rows(spark, copies):
    """Rows that all occur twice are linked like single ones."""
    ids = list(range(len(copies)))
    rows = near_dedup.near_duplicates(table(spark, copies * 2, ids * 2), 3, 85).collect()
    root = linked(copies, 3, 85)[0]
    assert sorted((r.doc_id, r.component_id) for r in rows) == sorted(2 * list(enumerate(root)))


def test_near_duplicates_odd_ids_and_no_rows(spark):
    rows = near_dedup.near_duplicates(table(spark, ["a b c d"] * 4, [None, 5, 5, 3])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in rows) == [
        (-1, -1, True), (3, 3, True), (5, 3, False), (5, 3, False)]
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize("counters", [2, 1000])
def test_exact_copies(spark, counters):
    texts = ["Same"] * 40 + ["sAME", None, "", "É", "é", "a", "A", "long " * 50_000]
    rows = exact_dedup.mark_exact_copies(table(spark, texts), counters).collect()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), h) for h, ids in groups.items() for i in ids}
    assert {tuple(r) for r in rows} == expected and len(rows) == len(texts)


def test_exact_copies_keep_one_of_repeated_rows(spark):
    rows = exact_dedup.mark_exact_copies(table(spark, ["a"] * 3 + ["b"], [1, 1, None, None])).collect()
    assert sorted((r.text_sha256[:2], r.keep_id or -1, r.kept) for r in rows) == [
        ("3e", -1, True), ("ca", 1, False), ("ca", 1, False), ("ca", 1, True)]
    assert exact_dedup.mark_exact_copies(table(spark, [])).count() == 0


def test_repeated_passages(spark):
    passage = "first line\nsecond line\nthird line\nfourth line"
    texts = [f"intro\n{passage}\nend", f"other\n{passage}", passage, "second line\nthird line\nmore", None, "",
             "\n\n\n\n", "one\n\n\n\ntwo"]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_passages(table(spark, texts)).collect()}
    assert [rows[i].text for i in range(len(texts))] == [texts[0], "other", "", *texts[3:]]
    assert [rows[i].lines_removed for i in range(4)] == [0, 4, 4, 0]
    assert rows[1].digest == "x" and rows[1].at == 7


def test_single_lines_between_blank_ones_may_repeat(spark):
    texts = ["one\n\nReferences\n\ntwo", "three\n\nReferences\n\nfour", "five\r\n\r\nReferences\r\n\r\nsix",
             "a\n\nb\n\nc\nend", "start\na\nb\n \nc\nmore"]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_passages(table(spark, texts)).collect()}
    assert [rows[i].text for i in range(5)] == [*texts[:4], "start\nmore"]
    assert [rows[i].lines_removed for i in range(5)] == [0, 0, 0, 0, 4]


def test_repeated_passages_odd_ids_and_no_rows(spark):
    rows = line_dedup.drop_repeated_passages(table(spark, ["a\nb\nc"] * 3, [None, 2, 2])).collect()
    assert sorted((r.doc_id or -1, r.text) for r in rows) == [(-1, "a\nb\nc"), (2, ""), (2, "")]
    assert line_dedup.drop_repeated_passages(table(spark, [])).count() == 0
