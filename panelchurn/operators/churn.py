"""First-churn filtering and the time-based train/test split.

Training must never see what happens after a customer's first churn, and the
split must respect time. Both are expressed as windows partitioned by customer,
so they reuse the partitioning the feature windows already paid for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelchurn.operators.features import MODEL_FEATURES

SPLIT_MONTH = 9
TRAIN = "train"
TEST = "test"

MODE_TRUNCATE = "truncate"
MODE_FIRST_POSITIVE = "first_positive"


def _per_customer(key: str) -> Window:
    return Window.partitionBy(key)


def first_churn_date(key: str = "customer_id", label: str = "churn", order: str = "date") -> Column:
    """The customer's earliest date with label 1; null when it never churns."""
    return F.min(F.when(F.col(label) == 1, F.col(order))).over(_per_customer(key))


def keep_first_churn(features: DataFrame, mode: str = MODE_TRUNCATE, key: str = "customer_id",
                     label: str = "churn", order: str = "date") -> DataFrame:
    """Cut each history at its first churn.

    ``truncate`` keeps label-0 rows before the first churn and the churn row
    itself, dropping everything after it. ``first_positive`` keeps every
    label-0 row, after the churn too, plus the first churn row. Rows with a
    null label are dropped in both modes. Features must be computed before
    this cut so that they still see the full history.
    """
    with_first = features.withColumn("_first_churn", first_churn_date(key, label, order))
    first = F.col("_first_churn")
    y, d = F.col(label), F.col(order)
    if mode == MODE_TRUNCATE:
        keep = ((y == 0) & (first.isNull() | (d < first))) | (d == first)
    elif mode == MODE_FIRST_POSITIVE:
        keep = (y == 0) | (d == first)
    else:
        raise ValueError(f"unknown mode {mode!r}; use {MODE_TRUNCATE!r} or {MODE_FIRST_POSITIVE!r}")
    return with_first.where(keep).drop("_first_churn")


def add_churn_month(kept: DataFrame, key: str = "customer_id") -> DataFrame:
    """Add ``churn_month``: the largest month the customer keeps after the cut."""
    return kept.withColumn("churn_month", F.max("month").over(_per_customer(key)))


def add_split(kept: DataFrame, split_month: int = SPLIT_MONTH, key: str = "customer_id",
              label: str = "churn") -> DataFrame:
    """Add ``split``: label-1 rows go by their customer's last kept month,
    label-0 rows by their own month; below ``split_month`` is training.

    The cutoff compares months only and ignores the year, so a customer can
    have rows in both splits.
    """
    with_month = add_churn_month(kept, key)
    y = F.col(label)
    is_train = ((y == 1) & (F.col("churn_month") < split_month)) | (
        (y == 0) & (F.col("month") < split_month)
    )
    return with_month.withColumn("split", F.when(is_train, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def temporal_split(features: DataFrame, mode: str = MODE_TRUNCATE,
                   split_month: int = SPLIT_MONTH) -> DataFrame:
    """Feature table to the kept rows, each tagged with its split."""
    return add_split(keep_first_churn(features, mode), split_month)


def require_two_classes(split: DataFrame, label: str = "churn") -> None:
    """Fail unless the training split holds both labels."""
    labels = {
        r[0]
        for r in split.where(F.col("split") == TRAIN).select(label).distinct().limit(3).collect()
    }
    if labels != {0, 1}:
        raise ValueError(f"training split must hold both classes, found {sorted(labels)}")


def design_matrix(split: DataFrame, label: str = "churn") -> DataFrame:
    """Key, split, the 13 model features as doubles (nulls kept) and the label."""
    return split.select(
        "customer_id",
        "date",
        "split",
        *[F.col(f).cast("double").alias(f) for f in MODEL_FEATURES],
        F.col(label).cast("int").alias(label),
    )
