"""The text operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and works on every row and whole text
of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (decontamination, exact_dedup, language, line_dedup, near_dedup, packing,
                          quality, substring_dedup, token_alignment, token_count)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by at least 85 % common three-word shingles, with the one that stays."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents"), k=3, percent=85)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of three or more lines that an earlier document holds."""
    return line_dedup.drop_repeated_passages(read(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the copy that stays in its place."""
    return exact_dedup.mark_exact_copies(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in sequences of 1024 tokens."""
    pieces = packing.token_pieces(read(spark, data_dir, "documents"))
    placed = packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify_languages(read(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return token_count.count_tokens(read(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark item that each document holds most of."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def graded_labels(labels: DataFrame) -> DataFrame:
    """One grade per labelled document: 0 toxic, 1 clean but poor, 2 clean and good.

    A document with several labels gets its lowest grade; labels without a
    document or without a figure that decides the grade are left out.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.when(F.col("quality") == 0, 1)
                                                .when(F.col("quality") == 1, 2))
    return (labels.select("doc_id", grade.alias("grade")).where("doc_id is not null and grade is not null")
            .groupBy("doc_id").agg(F.min("grade").alias("grade")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected grade of every document, learnt from labelled ones; toxic text is not kept."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    rated = docs.join(graded_labels(read(spark, data_dir, "labels")), "doc_id")
    return quality.grade_documents(docs, quality.learn_grades(rated))


def documents_without_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the runs of 50 words that an earlier one holds."""
    found = substring_dedup.cut_repeated_windows(read(spark, data_dir, "documents"))
    kept = F.when(F.col("remaining").isNull(), F.col("digest")).otherwise(F.sha2("remaining", 256))
    return found.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links between their tokens are."""
    aligned = token_alignment.align_tokens(read(spark, data_dir, "documents"))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.weigh_links(aligned.withColumn("groups_sha256", groups).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
