"""Writers for the tables and documents the jobs produce.

Every writer runs on the executors; nothing is gathered on the Spark driver.
A writer replaces the table at its location, which is what a scheduled job
that refreshes its output wants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelchurn.sources.tables import CSV_FORMAT


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing an earlier table there.

    Returns the table read back, so later steps start from the stored rows and
    not from the lineage that produced them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzip-compressed CSV files with a header line, replacing earlier output.

    A null leaves its field empty and empty text is ``""``; white space around
    text is kept, since it can matter (``" Basic"`` is not a known plan).
    Numbers, dates and times read back unchanged.
    """
    # Spark's own format of times drops what is below a millisecond.
    text = [F.col(f"`{f.name}`").cast("string").alias(f.name) for f in df.schema]
    df.select(*text).write.mode("overwrite").options(**CSV_FORMAT, compression="gzip").csv(path)


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row result as a single JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)


def write_sorted(df: DataFrame, path: str, order_by: list[str]) -> DataFrame:
    """Write ``df`` so that reading its files in name order yields ``order_by`` order.

    A global sort range-partitions the rows; Spark names the output files by
    partition number, and partition ``i`` holds keys below partition ``i+1``.
    """
    df.orderBy(*order_by).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    return spark.read.parquet(path)
