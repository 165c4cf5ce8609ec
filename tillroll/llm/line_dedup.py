"""Passages that repeat across documents, found by overlapping three-line windows.

A single line may well repeat by chance; three lines in a row are a copied
passage.  Blank lines between them say nothing and are passed over.  Every
window of three other lines is hashed, windows that occur more than
once in the corpus are found by one grouping, and the lines that later
occurrences cover are removed.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines in a window, blank ones not counted.
WINDOW = 3
#: White space that does not count around a line; a line of nothing else is blank.
SPACE = " \t\r\f\v\u00a0\u3000"


def drop_repeated_passages(docs: DataFrame, row: str | None = None) -> DataFrame:
    """Remove lines of ``docs`` that repeat a passage seen earlier.

    Lines end at ``\\n`` and are compared without surrounding white space.  A
    passage is a window of three lines that follow each other when blank lines are
    left out.  Its first occurrence, by ``doc_id`` and line, stays; all lines from
    the first to the last of later occurrences go, blank ones between them too,
    overlapping windows together.  Documents of fewer than three such lines never
    change, nor does null or empty text.  Null ``doc_id`` counts as
    smallest, and rows equal in ``doc_id`` and text are one document: they all
    stay and change alike.  With ``row``, the name of a column that differs in
    every row, each row is a document of its own.

    Returns every row with all its columns, the remaining ``text`` (empty if no
    line remains) and ``lines_removed``.
    """
    columns = [c for c in docs.columns if c != "lines_removed"]
    lines = F.split(F.col("text"), "\n", -1)
    keyed = docs.select(*columns, F.struct(
        "doc_id", (F.col(row) if row else F.xxhash64("text")).alias("own")).alias("_doc"))

    hashes = F.transform(lines, lambda line, at: F.struct(
        at.alias("at"), F.xxhash64(F.trim(line, F.lit(SPACE))).alias("line")))
    blank = F.xxhash64(F.lit(""))
    windows = (keyed.select("_doc", F.filter(hashes, lambda h: h["line"] != blank).alias("h"))
               .where(F.size("h") >= WINDOW)
               .select("_doc", F.explode(F.arrays_zip(
                   F.slice("h", F.lit(1), F.size("h") - 2).alias("a"),
                   F.slice("h", F.lit(2), F.size("h") - 2).alias("b"),
                   F.slice("h", F.lit(3), F.size("h") - 2).alias("c"))).alias("w"))
               .select("_doc", F.col("w.a.at").alias("at"), F.col("w.c.at").alias("end"),
                       F.col("w.a.line").alias("a"), F.col("w.b.line").alias("b"), F.col("w.c.line").alias("c")))
    repeated = (windows.groupBy("a", "b", "c")
                .agg(F.min(F.struct("_doc", "at")).alias("first"),
                     F.max(F.struct("_doc", "at")).alias("last"))
                .where(F.col("first") != F.col("last")).drop("last"))
    covered = (windows.join(repeated, ["a", "b", "c"])
               .where(F.struct("_doc", "at") != F.col("first"))
               .groupBy("_doc").agg(F.collect_set(F.struct("at", "end")).alias("spans"))
               .select("_doc", F.array_distinct(F.flatten(F.transform(
                   "spans", lambda s: F.sequence(s["at"], s["end"])))).alias("_covered")))

    joined = keyed.join(covered, keyed["_doc"].eqNullSafe(covered["_doc"]), "left").drop("_doc")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_covered"))
    # The outer transform over one element names the lines, so that the text is split once.
    text = F.when(F.col("_covered").isNull(), F.col("text")).otherwise(
        F.transform(F.array(lines), lambda split: F.array_join(F.transform(left, lambda i: split[i]), "\n"))[0])
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in columns],
                         F.coalesce(F.size("_covered"), F.lit(0)).alias("lines_removed"))
