"""Tokens, packing, languages, grades, leaks, archives and URLs on small tables."""

from __future__ import annotations

import os
import random
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import (decontamination, language, packing, quality, revisits, token_count, url_filter)

ODD_TEXTS = [None, "", "word", " a  b ", "tab\there \n\n  and  there", "it's <|endoftext|> 12 34", "né à Köln 東京 🙂",
             "a\u00a0b \u2003 c", "x" * 5000, "the end. " * 400]


def docs(spark, texts, ids=None):
    rows = [(i, t, "clash") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_unigram_tokenizer():
    """The counter agrees with a library's own unigram model over the same vocabulary."""
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram
    vocabulary = token_count.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    model = Tokenizer(Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    counter = token_count.PieceCounter(vocabulary)
    rng = random.Random(1)
    texts = ["the cat sat on the mat", "  spaces   inside ", "internationalisation of words, words and words."]
    texts += ["".join(rng.choices("abcdefghinorst  ", k=60)) for _ in range(200)]
    for text in texts:
        assert counter.count(text) == len(model.encode("▁" + text.replace(" ", "▁")).ids), text


def test_ties_take_the_longest_last_piece_and_unknown_characters_count_bytes():
    counter = token_count.PieceCounter([("▁", -1), ("a", -1), ("aa", -2), ("▁a", -2)])
    assert counter.count("aa") == 2  # "▁", "aa" rather than three pieces of the same score
    assert counter.count("a🙂") == 1 + 4


def test_count_tokens_odd_rows(spark):
    rows = token_count.count_tokens(docs(spark, ODD_TEXTS)).collect()
    assert [r.doc_id for r in rows] == list(range(len(ODD_TEXTS))) and rows[0].n_tokens == rows[1].n_tokens == 0
    assert token_count.count_tokens(docs(spark, [])).count() == 0


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack(packing.token_pieces(docs(spark, ODD_TEXTS), capacity=64), capacity=64).collect()
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4")
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 64 for r in own[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert packing.pack(packing.token_pieces(docs(spark, []))).count() == 0


def test_plan_uses_every_length_and_few_sequences():
    rng = np.random.default_rng(2)
    for rows in (1, 50, 20_000):
        histogram = np.bincount(rng.integers(1, 257, rows), minlength=257)
        plan, used = packing.plan_sequences(histogram), np.zeros(257, int)
        for lengths, times in plan:
            assert sum(lengths) <= 256 and times > 0
            np.add.at(used, list(lengths), times)
        assert (used == histogram).all()
        least = -(-(histogram * np.arange(257)).sum() // 256)
        assert sum(times for _, times in plan) <= 1.02 * least + 2


@pytest.fixture(scope="module")
def languages(spark):
    """Made-up sentences from short word lists of four languages."""
    words = {"en": "the of and with house water this", "de": "der die und mit haus wasser nicht",
             "fr": "le la et avec maison eau pas", "es": "el los y con casa agua pero"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(list(words) * 60)]
    rows += [(900, None, "en"), (901, "12 34 !", "en"), (902, "", None), (None, "der die und", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_on_held_out_documents(languages):
    found = {r.doc_id: r for r in language.identify_languages(languages).collect()}
    truth = {r.doc_id: r.lang for r in languages.collect() if r.doc_id is not None and r.doc_id < 900}
    held = [i for i in truth if found[i].held_out]
    assert len(held) > 30 and all(found[i].lang_pred == truth[i] for i in held)
    assert [found[i].lang_pred for i in (900, 901, 902, None)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_without_labels(spark, languages):
    assert {r.lang_pred for r in language.identify_languages(languages.where("doc_id = 900")).collect()} == {"und"}
    assert language.identify_languages(languages.limit(0)).count() == 0


def test_every_language_is_learnt(spark, monkeypatch):
    monkeypatch.setattr(language, "LanguageModel", lambda x, langs, families: set(langs))
    labelled = spark.range(1200).selectExpr("id as doc_id", "'some words' as text", "concat('l', id) as lang")
    assert len(language.fit_languages(labelled)) == 1200


def test_languages_hold_few_texts_at_a_time(spark, monkeypatch):
    """However many rows arrive at once, features are made for at most 500 of them."""
    def features(texts, make=language.features):
        assert len(texts) <= 500
        return make(texts)

    rows = spark.range(3000, numPartitions=1).selectExpr(
        "id as doc_id", "concat(if(id % 2 = 0, 'the house of water ', 'der die und haus '), id) as text",
        "if(id % 2 = 0, 'en', 'de') as lang")
    model = language.fit_languages(rows, per_language=50)
    sent = []
    monkeypatch.setattr(type(rows), "mapInArrow", lambda df, run, schema: sent.append((df.columns, run)))
    language.predict_languages(rows, model, ["doc_id", "text"])
    (columns, run), = sent
    assert columns == ["doc_id", "text"]        # no second copy of the texts
    monkeypatch.setattr(language, "features", features)
    batch = pa.RecordBatch.from_pylist([r.asDict() for r in rows.select("doc_id", "text").collect()])
    found = [row for part in run(iter([batch])) for row in part.to_pylist()]
    assert [r["doc_id"] for r in found] == list(range(3000))
    assert all(r["lang_pred"] == ("de" if r["doc_id"] % 2 else "en") for r in found)


def test_grades_on_held_out_documents(spark):
    """Made-up texts: plain words, shouting, and insults, graded 2, 1 and 0."""
    rng = random.Random(4)
    extra = {2: "fine clear words", 1: "$$$ ### %%%", 0: "fool rubbish liar"}
    rows = [(i, " ".join(rng.choices([f"w{n}" for n in range(50)], k=20) + rng.choices(extra[i % 3].split(), k=4)), i % 3)
            for i in range(600)]
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.learn_grades(rated.where("doc_id < 400"))
    found = {r.doc_id: r for r in quality.grade_documents(rated.where("doc_id >= 400"), model).collect()}
    assert np.mean([found[i].keep == (i % 3 > 0) for i in range(400, 600)]) > 0.97
    assert np.mean([round(found[i].expected_grade) == i % 3 for i in range(400, 600)]) > 0.9
    odd = quality.grade_documents(docs(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.p_least <= 1 for r in odd)
    assert quality.learn_grades(rated.where("grade = 1")) is None
    assert [r.keep for r in quality.grade_documents(docs(spark, [None]), None).collect()] == [True]


def test_tiles_mark_the_longest_runs_first():
    item, text = np.arange(1, 31, dtype=np.uint64), np.array([*range(21, 31), 99, *range(1, 13), 98, 1, 2, 3], np.uint64)
    assert decontamination.tiles(item, text) == [(0, 11, 12), (20, 0, 10)]
    assert decontamination.tiles(item, text[:0]) == []


def test_leaks_in_any_order(spark):
    words = [f"w{i}" for i in range(40)]
    item = " ".join(words)
    shuffled = " ".join(["Intro", *words[25:], "and", *words[:25], "end"]).upper()
    texts = [f"before {item} after", shuffled, " ".join(words[:20]), "other text of no importance", None, "", item]
    items = spark.createDataFrame([(3, item), (1, "w1 w2"), (8, None), (9, item)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.find_leaks(docs(spark, texts), items).collect()}
    assert [rows[i].contaminated for i in range(7)] == [True, True, False, False, False, False, True]
    assert rows[0].item_id == 3 and rows[2].coverage == 0.5 and rows[3].item_id is None
    assert decontamination.find_leaks(docs(spark, texts), items.limit(0)).where("contaminated").count() == 0


def test_leaked_items_without_an_id(spark):
    item = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(None, item), (4, "w1 w2 w3 w4 w5 x y z")], "item_id long, text string")
    found = decontamination.find_leaks(docs(spark, [item]), items).first()
    assert (found.item_id, found.coverage, found.contaminated) == (None, 1.0, True)


def test_revisits_take_the_latest_earlier_response(spark):
    def at(hour):
        return datetime(2024, 1, 1 + hour // 24, hour % 24)

    url, other = "http://Site.org:80/a?y=2&x=1#top", "http://site.org/a?x=1&y=2"
    def tag(value):
        return {"ETag": value, "Content-Length": "9"}

    rows = [(1, url, at(0), "response", tag("a"), "old"), (2, other, at(5), "response", tag("b"), "new"),
            (3, other, at(4), "revisit", {"etag": "a", "Content-Length": "0", "Age": "1"}, None),
            (4, url, at(30), "revisit", tag("b"), None), (5, url, at(31), "revisit", tag("c"), None),
            (6, url, at(0), "revisit", tag("a"), None), (7, None, at(9), "revisit", None, None),
            (8, url, None, "revisit", None, None), (9, url, at(6), "response", tag("z"), None),
            (10, url, at(7), "revisit", None, None)]
    records = spark.createDataFrame(
        rows, "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string")
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r.outcome, r.response_id, r.body) for i, r in found.items()} == {
        3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"), 5: ("changed", 2, None), 6: ("no response", None, None),
        7: ("no response", None, None), 8: ("no response", None, None), 10: ("resolved", 2, "new")}
    assert found[3].headers == {"etag": "a", "Age": "1", "Content-Length": "9"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_suffix_figures_count_every_labelled_url(spark):
    """Made-up hosts: their figures do not depend on the rows that the trees are fitted on."""
    labelled = spark.range(6000).selectExpr("concat('http://h', id % 300, '.org/', id) as url", "cast(id % 300 < 150 as int) as bad")
    model = url_filter.learn_urls(labelled, most=200)
    assert {(r.n, r.bad) for r in model.suffixes[2].collect()} == {(20, 20.0), (20, 0.0)}
    assert model.suffixes[2].count() == 300 and model.average == 0.5


def test_url_rules_and_learnt_verdicts(spark):
    urls = ["HTTP://WWW.Example.com/en/1?q=1", "http://example.com/en/", "http://m.example.com/fr/", "http://x.net/es/a",
            "http://x.net/en/a", "http://example.com", "no url", None, "a://b.com/x://c.net/es/"]
    urls += [f"http://bad-{i % 3}.spam.org/{i}" for i in range(60)] + [f"http://good{i % 3}.site.org/a/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, label string")
    labelled = pages.selectExpr("url", "cast(url like '%spam%' as int) as bad")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, labelled).collect()}
    assert [(rows[i].rule, rows[i].verdict) for i in (0, 1, 2, 3, 8)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/es/", "block"),
        ("com/", "allow")]
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in (5, 6, 7)] == [
        ("example.com", "", None), ("", "", None), ("", "", None)]
    assert {rows[i].verdict for i in range(9, 69)} == {"block"} and {rows[i].verdict for i in range(69, 129)} == {"allow"}
    unlabelled = url_filter.judge_urls(pages, labelled.limit(0)).where("rule is null")
    assert {r.verdict for r in unlabelled.collect()} == {"allow"}
