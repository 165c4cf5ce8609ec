"""Reading from and writing to an external relational database over JDBC.

Reads are split into parallel slices on a numeric column, so each executor
pulls its own range; writes go in batches per partition.  The database, its
URL, credentials and driver are the caller's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """A table, or a ``(SELECT ...) AS q`` query, read in ``num_partitions``
    slices of ``partition_column`` between the bounds.

    Without bounds the slices are found first with one MIN/MAX query.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table_or_query, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table_or_query}) b",
            properties=props).first()
        lower_bound, upper_bound = int(bounds.lo or 0), int(bounds.hi or 0)
    return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound + 1, numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
               num_partitions: int | None = None, properties: dict[str, str] | None = None) -> None:
    """Write rows in batches of ``batch_size``; ``num_partitions`` caps the
    number of concurrent connections."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)
