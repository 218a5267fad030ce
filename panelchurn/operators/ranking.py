"""Exact ranks over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelchurn.sources import ensure_checkpoint_dir


def with_rank(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` with ``rank``, from 1 on by ``order``, which must tell all rows apart.

    Spark would sort everything in one task for a window over the whole table.
    Here each task ranks one range of the order, and the sizes of the ranges
    before it, one number per task, are added.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranges.withColumn("rank", place).join(F.broadcast(starts), "_range")
    return ranked.withColumn("rank", F.col("rank") + F.col("_start")).drop("_range", "_start")
