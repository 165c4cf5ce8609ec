"""Writing tables and reports.

:func:`save_table` never leaves a half-written table readable: each write goes
to a new version folder, and a commit marker naming it is created only after
the write succeeded.  Readers take the newest marker, so a failed or
interrupted refresh leaves the previous version in place.  A version that only
adds rows keeps the folders of the one before and adds its own.  Nothing is ever
deleted; pruning old versions is left to the owner of the folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import run_folder, run_stamp

COMMITS = "_commits"


def _stamp() -> str:
    """A stamp that sorts in time order, unique per call."""
    return datetime.now().strftime("%Y%m%d_%H%M%S_%f") + "_" + uuid.uuid4().hex[:6]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically: write a sibling, then rename it to
    ``path``, which must not exist yet."""
    fs, target, jvm = _hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{_stamp()}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, target):
        raise RuntimeError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target, jvm = _hadoop_fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def exists(spark: SparkSession, path: str) -> bool:
    fs, target, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(target))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, target, _ = _hadoop_fs(spark, path)
    fs.mkdirs(target)


def publish_folder(spark: SparkSession, staged: str, final: str) -> bool:
    """Move a fully written folder to its final name in one rename.  Returns
    False (and leaves ``staged`` alone) when ``final`` already exists."""
    fs, target, jvm = _hadoop_fs(spark, final)
    if fs.exists(target):
        return False
    fs.mkdirs(target.getParent())
    return bool(fs.rename(jvm.org.apache.hadoop.fs.Path(staged), target))


def save_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
               fmt: str = "parquet", options: dict[str, str] | None = None, append: bool = False) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root`` and make
    it current by adding a commit marker.  Returns the version folder.

    The marker is created only after the data is complete, so readers never
    see a partial version, and a new version replaces the earlier one for
    every reader without deleting it.  With ``append``, the new version is the earlier
    one plus ``df``: no stored file is read or written again.
    """
    kept = current_folders(df.sparkSession, root, name) if append else []
    stamp = _stamp()
    table = f"{root.rstrip('/')}/{name}"
    version = f"{table}/v_{stamp}"
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(version)
    write_text(df.sparkSession, f"{table}/{COMMITS}/{stamp}", "\n".join([*kept, version]))
    return version


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from finished files: they survive the loss of any
    executor and never repeat the work behind ``df``.
    """
    path = f"{run_folder(df.sparkSession, job)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_part(df: DataFrame, root: str, name: str, part: str) -> None:
    """Add ``df`` as part ``part`` of the growing table ``name`` under ``root``; earlier parts stay untouched.

    The part appears in one rename once it is complete.  Adding a part that is
    there already does nothing, so an interrupted append can simply be repeated.
    """
    final = f"{root.rstrip('/')}/{name}/{part}"
    if not exists(df.sparkSession, final):
        staged = f"{root.rstrip('/')}/_staging/{name}_{_stamp()}"
        df.write.parquet(staged)
        publish_folder(df.sparkSession, staged, final)


def load_parts(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All parts of a table that :func:`append_part` built."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{root.rstrip('/')}/{name}")


def current_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of the newest committed version of a saved table, more than one if rows were appended."""
    fs, folder, _ = _hadoop_fs(spark, f"{root.rstrip('/')}/{name}/{COMMITS}")
    if not fs.exists(folder):
        return []
    marks = sorted(st.getPath().getName() for st in fs.listStatus(folder)
                   if not st.getPath().getName().endswith(".tmp"))
    if not marks:
        return []
    return read_text(spark, f"{root.rstrip('/')}/{name}/{COMMITS}/{marks[-1]}").splitlines()


def load_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    """The current version of a saved table, or None if it was never saved.
    Pass ``schema`` for a table that may be empty and partitioned (such a
    write leaves no file to read a schema from)."""
    folders = current_folders(spark, root, name)
    if not folders:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*folders)


def save_json(df: DataFrame, root: str, name: str, stamp: str | None = None) -> str:
    """Save a small result as JSON under ``root/name/run_id=<stamp>``."""
    stamp = stamp or run_stamp()
    path = f"{root.rstrip('/')}/{name}/run_id={stamp}"
    df.write.mode("errorifexists").json(path)
    return path


# CSV layout of exported tables: a header; NULL as an empty cell; fields with
# commas, quotes or line breaks quoted, quotes doubled; empty text as a quoted
# cell; yyyy-MM-dd dates; text kept exactly (Spark's writer would
# otherwise strip leading and trailing spaces).
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
# What an unquoted empty cell is read as; no cell holds this text, so a quoted
# empty cell stays apart as empty text.
NO_VALUE = "\0"


def write_csv(df: DataFrame, root: str, name: str) -> str:
    """Export ``df`` as CSV file ``name`` under ``root``.  Each export is a new
    version that replaces the earlier one for readers of :func:`read_csv_export`.

    Times are yyyy-MM-dd HH:mm:ss, followed by the fraction of a second if there is one.
    """
    times = {f.name: F.col(f.name).cast("string") for f in df.schema
             if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    return save_table(df.withColumns(times) if times else df, root, name, fmt="csv", options=CSV_OPTIONS)


def read_csv_export(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    folders = current_folders(spark, root, name)
    return read_csv(spark, folders[0]) if folders else None


# A quoted cell, from the delimiter before it to the one after it, quotes inside it doubled.
QUOTED_CELL = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|\r?\z)'


def _splittable_files(spark: SparkSession, path: str) -> list[str]:
    """The files that are larger than one read task and whose every line is a whole record.

    A line is one when nothing but whole quoted cells has quotes in it.  Files with an odd
    carriage return or a line of blanks don't count: there a reader of lines could see other records.
    """
    task_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    lines = (spark.read.option("lineSep", "\n").text(path).where(F.col("_metadata.file_size") > task_bytes)
             .select("value", F.col("_metadata.file_path").alias("file")))
    line, returns = F.col("value"), F.col("value").endswith("\r")
    odd = (F.regexp_replace(line, QUOTED_CELL, "$1").contains('"') | line.rlike(r"\r.")
           | line.rlike(r"(?s)\r[\r\n]") | line.rlike(r"\A\s+\z") & (line != "\r"))
    files = lines.groupBy("file").agg(F.count_if(odd).alias("odd"), F.count_if(returns).alias("returns"),
                                      F.count(F.lit(1)).alias("lines"))
    return [r.file for r in files.where("odd = 0 AND returns IN (0, lines)").collect()]


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, every column as text; bind columns by name
    afterwards (the header, not the position, decides).  An empty cell is NULL, a
    quoted empty one is empty text.  In a folder of files, all need the same header.

    A line break inside a cell means that a file can only be read from its start, by one task.
    Large files are therefore searched for such cells first, and those without any are
    read by many tasks.
    """
    reader = (spark.read.option("header", True).option("enforceSchema", False).option("quote", '"')
              .option("escape", '"').option("inferSchema", False).option("nullValue", NO_VALUE)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    whole = reader.option("multiLine", True).csv(path)
    files = _splittable_files(spark, path)
    if not files:
        return whole
    split = F.col("_metadata.file_path").isin(files)
    by_line = reader.option("multiLine", False).schema(whole.schema).csv(path)
    return by_line.where(split).unionByName(whole.where(~split))
