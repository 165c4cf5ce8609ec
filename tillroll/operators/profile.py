"""Column profiles of a table.

Exact distinct values are counted column by column: each count reads only its own
column, removes repeats inside each task and then shuffles the values, so a value that
fills a third of a column costs one row per task, not one task for the value, and a
task holds the values of one column at a time.  The other figures come from one aggregate
over the table, exploded into one row per column.
For very large tables :func:`approx_profile_distinct` uses HyperLogLog++
sketches that are merged, never shuffled by value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import r2

PCT = T.DecimalType(10, 2)


def _pct(part: Column, rows: Column) -> Column:
    return F.coalesce(r2(F.try_divide(part * F.lit(100), rows.cast("decimal(20,0)")), PCT),
                      F.lit(0).cast(PCT))


def _explode(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*structs)))


def _column_counts(df: DataFrame, table_name: str, position: int) -> DataFrame:
    """One row with the rows, distinct non-NULL values and NULLs of the column at ``position``, from 1 on."""
    column = F.col(f"`{df.columns[position - 1]}`")
    per_value = df.groupBy(column.alias("value")).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(F.lit(table_name).alias("table_name"), F.lit(position).alias("position"),
                         F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
                         F.count("value").alias("unique_values"),
                         F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("null_count"))


def profile_tables(tables: list[tuple[str, DataFrame, set[str] | None]]) -> DataFrame:
    """Per table and column: position, Spark type name, declared nullability,
    rows, exact distinct non-NULL values, NULL count and NULL share.

    All columns of all tables are counted in one job, each on its own; so a table that
    is the result of much work should be stored first.  ``not_null`` names the columns declared NOT NULL
    (parquet reads every column as nullable); ``None`` marks all nullable.
    """
    spark = tables[0][1].sparkSession
    meta = [(name, c, i, df.schema[c].dataType.simpleString(), c not in (not_null or set()))
            for name, df, not_null in tables for i, c in enumerate(df.columns, 1)]
    columns = spark.createDataFrame(
        meta, "table_name string, column_name string, position int, data_type string, nullable boolean")
    counts = reduce(DataFrame.unionByName, [_column_counts(df, name, i) for name, df, _ in tables
                                            for i in range(1, len(df.columns) + 1)])
    return (columns.join(F.broadcast(counts), ["table_name", "position"])  # one row per column
            .select("table_name", "column_name", "position", "data_type", "nullable", "row_count", "unique_values",
                    "null_count", _pct(F.col("null_count"), F.col("row_count")).alias("null_percentage")))


def profile_table(df: DataFrame, table_name: str, not_null: set[str] | None = None) -> DataFrame:
    """The profile of one table; see :func:`profile_tables`."""
    return profile_tables([(table_name, df, not_null)])


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType))


def profile_numeric(df: DataFrame, table_name: str) -> DataFrame:
    """Per integer or decimal column: uniqueness share, min, max and mean."""
    value_type = T.DecimalType(38, 2)
    cols = [c for c in df.columns if _is_numeric(df.schema[c].dataType)]
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        # A sum no wider than needed leaves the division enough decimals to round once.
        x = F.col(c) if isinstance(df.schema[c].dataType, T.DecimalType) else F.col(c).cast(T.DecimalType(19, 0))
        exprs += [F.countDistinct(F.col(c)).alias(f"_d{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"),
                  F.sum(x).alias(f"_s{i}"), F.count(c).alias(f"_c{i}")]
    agg = df.agg(*exprs)
    structs = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                        _pct(F.col(f"_d{i}"), F.col("_rows")).alias("uniqueness_pct"),
                        F.col(f"_lo{i}").cast(value_type).alias("min_value"),
                        F.col(f"_hi{i}").cast(value_type).alias("max_value"),
                        r2(F.try_divide(F.col(f"_s{i}"), F.col(f"_c{i}").cast("decimal(20,0)")), value_type)
                        .alias("mean_value"))
               for i, c in enumerate(cols)]
    return _explode(agg, structs)


def _text_value(col: str) -> Column:
    """A value as text.  Spark writes dates as yyyy-MM-dd and times as
    yyyy-MM-dd HH:mm:ss, adding a fraction only when it is not zero."""
    return F.col(col).cast("string")


def profile_top_values(df: DataFrame, table_name: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of each text, date and timestamp column,
    ties broken by the smaller value as text.

    Values are counted per (column, value) across the cluster; the per-column
    top-k then keeps at most ``k`` rows per column in every task before the
    final shuffle, so no task ever receives a whole column.
    """
    kinds = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)
    cols = [c for c in df.columns if isinstance(df.schema[c].dataType, kinds)]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, rank int, value string, count bigint")
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _text_value(c).alias("value"))
        for c in cols])).alias("cell")).select("cell.*").filter(F.col("value").isNotNull())
    counted = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.col("value").asc())
    return (counted.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select(F.lit(table_name).alias("table_name"), "column_name", F.col("rank").cast("int"), "value",
                    "count"))


def profile_completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, columns and the share of cells that are not NULL."""
    cols = df.columns
    filled = sum((F.count(F.col(c)) for c in cols), F.lit(0))
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), filled.alias("_filled"))
    cells = F.col("row_count") * F.lit(len(cols))
    return agg.select(F.lit(table_name).alias("table_name"), "row_count",
                      F.lit(len(cols)).cast("int").alias("column_count"),
                      _pct(F.col("_filled"), cells).alias("completeness_pct"))


def approx_profile_distinct(df: DataFrame, table_name: str, relative_error: float = 0.01) -> DataFrame:
    """Per column: exact rows and NULLs, approximate distinct non-NULL values.

    Cells are unpivoted to (column, value as text) and each column keeps one
    HyperLogLog++ sketch (relative standard deviation ``relative_error``);
    tasks merge partial sketches, so the shuffle carries sketches, not values.
    Text compares exactly, so distinct text stays distinct.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    nulls = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"_n{i}").alias("null_count")) for i in range(len(cols))])))
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("value")) for i, c in enumerate(cols)])))
    sketches = (cells.groupBy("position")
                .agg(F.approx_count_distinct("value", relative_error).alias("approx_unique_values")))
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "position int, column_name string")
    return (nulls.join(F.broadcast(names), "position")
            .join(sketches, "position", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("_rows").alias("row_count"), "null_count",
                    _pct(F.col("null_count"), F.col("_rows")).alias("null_percentage"),
                    F.coalesce("approx_unique_values", F.lit(0)).alias("approx_unique_values"))
            .orderBy("position"))
