"""Jobs refuse inputs they cannot handle correctly, instead of returning wrong numbers."""

from __future__ import annotations

import datetime as dt

import pytest

from panelchurn.operators import churn
from panelchurn.operators.features import MODEL_FEATURES
from panelchurn.operators.preprocess import impute_by_group
from panelchurn.operators.price_index import clean_price_index
from panelchurn.sources import INDEX_SCHEMA


def test_conflicting_index_values_fail(spark):
    feed = spark.createDataFrame(
        [
            ("PX", 2023, "M05", "2023 May", 297.2),
            ("PX", 2023, "M05", "2023 May", 297.2),  # an identical copy is fine
            ("PX", 2023, "M13", "2023 Annual", 1.0),
        ],
        INDEX_SCHEMA,
    )
    assert [tuple(r) for r in clean_price_index(feed).collect()] == [("PX", 2023, 5, 297.2)]
    conflicting = feed.union(spark.createDataFrame([("PX", 2023, "M05", "2023 May", 299.0)], INDEX_SCHEMA))
    with pytest.raises(Exception, match="conflicting values"):
        clean_price_index(conflicting).collect()


def _design(spark, rows):
    cols = ["split", *MODEL_FEATURES, "churn"]
    types = ", ".join(["split string"] + [f"{f} double" for f in MODEL_FEATURES] + ["churn int"])
    return spark.createDataFrame([dict(zip(cols, r, strict=True)) for r in rows], types)


def test_feature_null_in_a_whole_split_fails(spark):
    full = [1.0] * len(MODEL_FEATURES)
    gap = [1.0] * (len(MODEL_FEATURES) - 1) + [None]
    rows = [("train", *full, 0), ("train", *full, 1), ("test", *gap, 0), ("test", *gap, 1)]
    with pytest.raises(ValueError, match="cpi_slope_3m"):
        impute_by_group(_design(spark, rows), "split")
    # With one value present in the test split, its median fills the others.
    rows[2] = ("test", *full[:-1], 4.0, 0)
    filled = impute_by_group(_design(spark, rows), "split").where("split = 'test'").collect()
    assert [r["cpi_slope_3m"] for r in filled] == [4.0, 4.0]


def test_training_split_with_one_class_fails(spark):
    rows = spark.createDataFrame(
        [("A", dt.date(2023, 1, 1), 0, "train"), ("B", dt.date(2023, 2, 1), 0, "train"),
         ("B", dt.date(2023, 9, 1), 1, "test")],
        "customer_id string, date date, churn int, split string",
    )
    with pytest.raises(ValueError, match="both classes"):
        churn.require_two_classes(rows)
