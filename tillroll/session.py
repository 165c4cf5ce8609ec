"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the jobs in this library.

    Adaptive execution stays on so that joins against small dimension results
    become broadcasts at run time (after their real size is known) and skewed
    join partitions -- one customer can hold a large share of all orders --
    are split.  Timestamps are zone-less, but the session zone is pinned so
    that any zoned conversion is repeatable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can read and write.

    This is the cluster's ``spark.checkpoint.dir``.  Only when the setting is
    absent and Spark runs in local mode (tests, a laptop) does this create a
    private temporary folder and register it as the checkpoint folder; on a
    cluster a missing setting is an error, because a machine-local folder
    would not be visible to the other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tillroll-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_stamp(now: datetime | None = None) -> str:
    """A ``YYYYmmdd_HHMMSS`` stamp plus a short unique suffix for one run."""
    now = now or datetime.now()
    return f"{now:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_folder(spark), "tillroll", job, run_stamp())
