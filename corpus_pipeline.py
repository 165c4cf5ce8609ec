"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before it
kept.  ``run`` writes every stage's result as Parquet in the shared folder of
the cluster and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import corpus, decontamination, language, line_dedup, near_dedup, packing
from tillroll.llm.shared import settle

#: Column that tells all rows apart, also those with the same ``doc_id`` or none.
ROW = "_pipeline_row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with the keys that the first stage gave its rows, or with new, settled ones."""
    if ROW in docs.columns:
        return docs
    return settle(docs.withColumn(ROW, F.monotonically_increasing_id()), "pipeline_rows")


def apart(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs``, and all others inside one column, where no operator's own column can clash."""
    others = [c for c in docs.columns if c not in columns]
    return docs.select(*columns, F.struct(*others, F.lit(0).alias("_none")).alias("_others"))


def together(docs: DataFrame, columns: list[str]) -> list[Column]:
    """The original ``columns`` of rows that :func:`apart` took apart."""
    return [F.col(f"`{c}`") if c in docs.columns else F.col("_others")[c].alias(c) for c in columns]


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``rejected``."""
    return docs.join(rejected.select(ROW), ROW, "left_anti").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter, and name the language where it is missing and can be told.

    Null and empty texts have no letter.  Repeated rows are judged one by one, and an
    empty table stays empty.
    """
    rows = apart(docs, "doc_id", "text", "lang")
    found = language.identify_languages(rows, carry=rows.columns)
    predicted = F.nullif("lang_pred", F.lit(language.UNDETERMINED))  # null as well when no label taught anything
    kept = (found.where(predicted.isNotNull() | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", predicted)))
    return kept.select(*together(rows, docs.columns), F.monotonically_increasing_id().alias(ROW))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds, and documents that consist of them.

    Null and empty texts stay.  Of repeated rows only one keeps its passages.
    """
    docs = with_row_keys(docs)
    rows = apart(docs, "doc_id", "text", "n_chars", ROW)
    found = (line_dedup.drop_repeated_passages(rows, ROW)
             .where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
             .drop("lines_removed").withColumn("n_chars", F.length("text").cast("long")))
    return found.select(*together(rows, docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest ``doc_id``.

    Of repeated rows one stays; null and empty texts are no duplicates of anything.
    """
    docs = with_row_keys(docs)
    found = near_dedup.near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"), k=5, percent=80)
    groups = found.select(F.col("doc_id").alias(ROW), "component_id").join(docs.select(ROW, "doc_id"), ROW)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    firsts = groups.groupBy("component_id").agg(F.min(rank)[ROW].alias("first"))
    return without(docs, groups.join(firsts, "component_id").where(F.col(ROW) != F.col("first")))


def drop_leaked_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item; null and empty texts hold none."""
    items = corpus.read(spark, data_dir, "benchmark")
    docs = with_row_keys(docs)
    found = decontamination.find_leaks(docs.select(F.col(ROW).alias("doc_id"), "text"), items)
    return without(docs, found.where("contaminated").withColumnRenamed("doc_id", ROW))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document, placed in sequences of 1024 tokens; null text counts as empty."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("language", identify_language),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("leaked_items", drop_leaked_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = corpus.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
