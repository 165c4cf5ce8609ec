"""Spelling variants, repeated windows and aligned tokens against brute force on small tables."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import spelling, substring_dedup, token_alignment


def docs(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "clash", 1, [2]) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, row int, keys array<int>")


# --- spelling variants ---------------------------------------------------------------------


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def vocabulary() -> dict[str, int]:
    """Made-up words of few letters, so that many are one edit apart."""
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))): rng.choice([5, 6, 25, 30, 150, 800]) for _ in range(500)}
    return words | {"x" * 3000: 9, "x" * 3001: 50, "separate": 7}


@pytest.mark.parametrize("block", [20_000, 3])
def test_variants_match_all_pairs(spark, vocabulary, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rows = {r.word: r for r in spelling.group_variants(spark.createDataFrame(
        list(vocabulary.items()), "word string, n long")).collect()}
    assert rows.keys() == vocabulary.keys()
    forms = {}
    for word, n in vocabulary.items():
        others = [w for w in vocabulary if abs(len(w) - len(word)) < 2 and near(w, word)]
        best = min(others, key=lambda w: (-vocabulary[w], w), default=None)
        forms[word] = best if best and vocabulary[best] >= 5 * n else None
        assert (rows[word].n_near, rows[word].form, rows[word].form_n) == (
            len(others), forms[word], vocabulary.get(forms[word])), word
    for word, row in rows.items():
        while forms[word]:
            word = forms[word]
        assert row.root == word


def test_minimal_acceptor_shares_endings():
    found = spelling.Acceptor(["walking", "talking", "walked", "talked"])
    assert len(found.arcs) == len("walking") + 1 + 1  # both beginnings share all; "ed" has one state of its own


def test_counted_words(spark):
    texts = [None, "", "Éclair éclair ÉCLAIR", "letters, LETTERS; short"] * 5
    assert {r.word: r.n for r in spelling.count_words(docs(spark, texts)).collect()} == {
        "Éclair": 10, "éclair": 5, "letters": 10}
    assert spelling.group_variants(spelling.count_words(docs(spark, []))).count() == 0


# --- repeated windows ----------------------------------------------------------------------


def cut(texts, ids, window):
    """Remaining words of each text, comparing all windows."""
    words = [(t or "").encode().split() for t in texts]
    lowest = {}
    for doc_id, own in zip(ids, words):
        for i in range(len(own) - window + 1) if doc_id is not None else ():
            key = tuple(own[i:i + window])
            lowest[key] = min(lowest.get(key, doc_id), doc_id)
    out = []
    for doc_id, own in zip(ids, words):
        gone = set()
        for i in range(len(own) - window + 1) if doc_id is not None else ():
            if lowest[tuple(own[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        out.append(b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    return out


@pytest.mark.parametrize("window", [32, 50])
def test_windows_match_brute_force(spark, window):
    """Made-up texts that share passages around the window's length at random places."""
    rng = random.Random(window)
    words = [f"w{i}" for i in range(2000)]
    shared = [rng.choices(words, k=rng.randint(window - 3, 3 * window)) for _ in range(12)] + [["same"] * 90]
    texts = [None, "", " \n", "word", "a b " * 60]
    for _ in range(80):
        parts = [rng.choices(words, k=rng.randint(0, 70)) + rng.choice(shared) for _ in range(rng.randint(1, 4))]
        texts.append("  ".join(w for part in parts for w in part))
    texts += texts[5:25] + [texts[7]] * 30
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    ids[10] = ids[20] = ids[30]      # several rows with one id
    ids[15] = ids[-1] = None
    rows = substring_dedup.cut_repeated_windows(docs(spark, texts + texts[:9], ids + ids[:9]), window).collect()
    expected = []
    for doc_id, text, left in zip(ids + ids[:9], texts + texts[:9], cut(texts, ids, window) + cut(texts, ids, window)[:9]):
        every = " ".join(w.decode() for w in (text or "").encode().split())
        expected.append((doc_id, hashlib.sha256(every.encode()).hexdigest(), len(every.split(" ")) if every else 0,
                         None if left == every else left))
    key = lambda row: tuple(map(str, row))
    assert sorted(((r.doc_id, r.digest, r.n_words, r.remaining) for r in rows), key=key) == sorted(expected, key=key)
    assert all(r.n_removed == (0 if r.remaining is None else r.n_words - len(r.remaining.split())) for r in rows)


def test_no_documents_no_windows(spark):
    assert substring_dedup.cut_repeated_windows(docs(spark, [])).count() == 0


# --- aligned tokens ------------------------------------------------------------------------


def test_ends_match_brute_force():
    rng = np.random.default_rng(4)
    for size in [1, 2, 3, 10, 200, 200, 200]:
        total = size * 4
        a, b = (np.unique(np.append(rng.integers(1, total, rng.integers(1, size + 1)), total)) for _ in range(2))
        met = token_alignment.overlaps(a, b)
        assert list(a[met.last_a]) == list(b[met.last_b]) == sorted(set(a) & set(b))
        spans = [list(zip([0, *ends[:-1]], ends)) for ends in (a, b)]
        links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        assert list(zip(met.link_a, met.link_b)) == links


def test_alignment_of_whole_texts(spark):
    """Figures recomputed text by text with both libraries and plain loops over bytes."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = token_alignment.byte_level_encoding()
    texts = [None, "", " ", "the cat", "the cat", "a  b \n c", "né à Köln 東京 🙂", "a▁b", "<|endoftext|> </s>", "internationalisation " * 300]
    expected, counts = [], Counter()
    for text in texts:
        a_ids, b_ids = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        a = [letters.decode_single_token_bytes(i) for i in a_ids]
        b = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in ((i, b_model.id_to_piece(i)) for i in b_ids)]
        if not text or b"".join(a) != b"".join(b):
            expected.append((0, 0, "", []))
            continue
        of_a, of_b = ([i for i, piece in enumerate(pieces) for _ in piece] for pieces in (a, b))
        links = [(a_ids[i], b_ids[j]) for i, j in sorted(set(zip(of_a, of_b)))]
        groups, own = [], ([], [])
        for at in range(len(of_a)):
            ends = [at + 1 == len(of) or of[at + 1] != of[at] for of in (of_a, of_b)]
            for side, (end, of, ids) in enumerate(zip(ends, (of_a, of_b), (a_ids, b_ids))):
                if end:
                    own[side].append(str(ids[of[at]]))
            if all(ends):
                groups.append("|".join(",".join(ids) for ids in own))
                own = ([], [])
        expected.append((len(a), len(b), ";".join(groups), links))
        counts.update(links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = token_alignment.weigh_links(token_alignment.align_tokens(docs(spark, texts)), frequent=5).collect()
    for r in rows:
        n_a, n_b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links))
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.n_best == sum(counts[x] == highest[x[1]] for x in links)
        assert r.count_sum == sum(counts[x] for x in links)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert token_alignment.weigh_links(token_alignment.align_tokens(docs(spark, []))).count() == 0
