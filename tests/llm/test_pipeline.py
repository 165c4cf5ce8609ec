"""Stages of the corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in rows], SCHEMA)


def test_unlabelled_documents_stay(spark):
    docs = documents(spark, [(1, "some plain words"), (2, "12 34"), (3, None), (4, "né à Köln")])
    rows = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in rows) == [(1, None), (4, None)]


def test_one_of_repeated_rows_stays(spark):
    """Rows with one ``doc_id``, or none, are judged one by one."""
    words = [f"w{i}" for i in range(60)]
    text, near = " ".join(words), " ".join([*words, "more"])
    docs = documents(spark, [(7, text), (7, text), (None, near), (None, "another text"), (None, "another text"), (9, near)])
    rows = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, "another text"), (7, text)]
    lines = documents(spark, [(5, "a\nb\nc"), (5, "a\nb\nc"), (None, "d\ne\nf"), (None, "d\ne\nf\n\n")])
    assert corpus_pipeline.drop_repeated_lines(spark, lines, "").count() == 2


def test_leaked_rows_without_an_id_go(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(None, item), (None, "another text"), (3, item)])
    assert [r.text for r in corpus_pipeline.drop_leaked_items(spark, docs, str(tmp_path)).collect()] == ["another text"]


def test_own_columns_keep_their_values(spark):
    """Columns named like those that the operators add are the corpus's own."""
    texts = ["some plain words", "a\nb\nc\nd", "a\nb\nc\ne", "one more text"]
    docs = documents(spark, enumerate(texts)).selectExpr(
        "*", "doc_id * 2 AS row_key", "'high' AS score", "'xx' AS lang_pred", "true AS held_out", "9 AS lines_removed")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns[:len(columns)] == columns, name
    rows = docs.collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2, 3]
    assert all((r.row_key, r.score, r.lang_pred, r.held_out, r.lines_removed) == (2 * r.doc_id, "high", "xx", True, 9)
               for r in rows)


def test_whole_run(spark, tmp_path):
    """Copies, a leaked item, repeated lines and texts without letters, through all stages."""
    item = " ".join(f"item{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    plain = [" ".join(f"{kind}{i}" for i in range(50)) for kind in ("red", "blue")]
    rows = [(1, plain[0]), (2, plain[0] + " end"), (3, plain[1]), (4, item), (5, None), (6, "12"), (7, "a\nb\nc"), (8, "a\nb\nc")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [1, 3, 7]
    assert {r.sequence_id for r in packed} == {packed[0].sequence_id}


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
