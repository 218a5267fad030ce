"""Where jobs put the tables they write when the caller names no location.

On a cluster every executor must see the same storage, so outputs go under
the shared folder the session names in ``spark.checkpoint.dir``. Each run gets
a fresh sub-folder, so a job never touches files an earlier run made.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the configured folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return os.path.join(checkpoint_root(spark), "panelchurn", job, uuid.uuid4().hex)


def stable_folder(spark: SparkSession, job: str, source: str) -> str:
    """Where ``job`` keeps what it makes of the inputs in ``source``: the same place in every run."""
    return os.path.join(checkpoint_root(spark), "panelchurn", job, hashlib.sha256(source.encode()).hexdigest()[:16])


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder on any file system that Spark can read; none if it isn't there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []


def newest_version(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """Number and folder of the newest whole version of a table; -1 and None if there is none.

    A version counts from the moment its ``_SUCCESS`` marker is there, which
    Spark writes last. Readers so switch from one version to the next at once
    and never see half of one, or one whose writer stopped.
    """
    found = [(int(m[1]), m[0]) for m in (re.fullmatch(r"version=(\d+)-\w+", n) for n in names_in(spark, table)) if m]
    for number, name in sorted(found, reverse=True):
        path = os.path.join(table, name)
        if "_SUCCESS" in names_in(spark, path):
            return number, path
    return -1, None


def write_version(df: DataFrame, table: str, number: int | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Replaces what ``newest_version`` finds in ``table`` by ``df``; returns the new version's folder.

    Older versions stay for readers that still use them; nothing is deleted.
    """
    if number is None:
        number = newest_version(df.sparkSession, table)[0] + 1
    path = os.path.join(table, f"version={number}-{uuid.uuid4().hex}")
    df.write.partitionBy(*partition_by).parquet(path)
    return path
