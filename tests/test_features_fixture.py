"""Hand-computed feature, cut and split results on a seven-row panel.

Customer A (issued 2022-12-15) has a gap from April to September and churns
in March; customer B (issued 2023-08-01) starts in August with no plan.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelchurn.operators import churn, features

D = dt.date
ROWS = [
    ("A", D(2023, 1, 1), D(2022, 12, 15), 10.0, "Basic", 0),
    ("A", D(2023, 2, 1), D(2022, 12, 15), 20.0, "Standard", 0),
    ("A", D(2023, 3, 1), D(2022, 12, 15), 60.0, "Premium", 1),
    ("A", D(2023, 4, 1), D(2022, 12, 15), None, "Gold", 1),
    ("A", D(2023, 9, 1), D(2022, 12, 15), 50.0, "Basic", 0),
    ("B", D(2023, 8, 1), D(2023, 8, 1), 100.0, None, 0),
    ("B", D(2023, 9, 1), D(2023, 8, 1), 200.0, "Basic", 0),
]
SCHEMA = ("customer_id string, date date, issuing_date date, transaction_amount double, "
          "plan_type string, churn int")
# key: tenure, code, lag, mean, slope, split under truncate, split under first_positive
EXPECTED = {
    ("A", D(2023, 1, 1)): (1, 1.0, None, None, None, "train", "train"),
    ("A", D(2023, 2, 1)): (2, 2.0, 10.0, 10.0, None, "train", "train"),
    ("A", D(2023, 3, 1)): (3, 3.0, 20.0, 15.0, None, "train", "test"),
    ("A", D(2023, 4, 1)): (4, None, 60.0, 30.0, 25.0, None, None),
    ("A", D(2023, 9, 1)): (9, 1.0, None, 40.0, None, None, "test"),
    ("B", D(2023, 8, 1)): (0, None, None, None, None, "train", "train"),
    ("B", D(2023, 9, 1)): (1, 1.0, 100.0, 100.0, None, "test", "test"),
}


@pytest.fixture()
def feature_rows(spark):
    # Shuffled on purpose: results must not depend on input order.
    panel = spark.createDataFrame([ROWS[i] for i in (4, 1, 6, 0, 3, 5, 2)], SCHEMA).repartition(3)
    index = spark.createDataFrame(
        [("S", 2023, m, 300.0 + m) for m in range(1, 13)], "series_id string, year int, month int, value double"
    )
    return features.build_features(panel, index)


def test_window_features_match_hand_values(feature_rows):
    got = {
        (r["customer_id"], r["date"]): (
            r["months_since_issuing"], r["plan_type_encoded"], r["transaction_amount_lag_1m"],
            r["transaction_amount_mean_prev_3m"], r["transaction_amount_slope_3m"],
        )
        for r in feature_rows.collect()
    }
    assert got == {k: v[:5] for k, v in EXPECTED.items()}


def test_cpi_windows_ignore_calendar_gaps(feature_rows):
    row = feature_rows.where((F.col("customer_id") == "A") & (F.col("date") == D(2023, 9, 1))).first()
    # The previous rows are April, March and February, whatever the gap.
    assert row["cpi"] == 309.0
    assert row["cpi_lag_1m"] == 304.0
    assert row["cpi_mean_prev_3m"] == pytest.approx((304.0 + 303.0 + 302.0) / 3)
    assert row["cpi_slope_3m"] == pytest.approx((304.0 - 302.0) / 2)


@pytest.mark.parametrize("mode, column", [(churn.MODE_TRUNCATE, 5), (churn.MODE_FIRST_POSITIVE, 6)])
def test_cut_and_split(feature_rows, mode, column):
    got = {(r["customer_id"], r["date"]): r["split"] for r in churn.temporal_split(feature_rows, mode).collect()}
    expected = {k: v[column] for k, v in EXPECTED.items() if v[column] is not None}
    assert got == expected


def test_null_label_rows_are_dropped(spark):
    panel = spark.createDataFrame(
        [("C", D(2023, 1, 1), D(2020, 1, 1), 5.0, "Basic", None), ("C", D(2023, 2, 1), D(2020, 1, 1), 5.0, "Basic", 0)],
        SCHEMA,
    )
    index = spark.createDataFrame([("S", 2023, 1, 1.0)], "series_id string, year int, month int, value double")
    kept = churn.keep_first_churn(features.build_features(panel, index))
    assert [r["date"] for r in kept.collect()] == [D(2023, 2, 1)]


def test_index_with_two_series_fails_without_a_choice(spark):
    panel = spark.createDataFrame([ROWS[0]], SCHEMA)
    index = spark.createDataFrame(
        [("S", 2023, 1, 1.0), ("T", 2023, 1, 2.0)], "series_id string, year int, month int, value double"
    )
    with pytest.raises(Exception, match="several series"):
        features.build_features(panel, index).collect()
    chosen = features.add_direct_features(panel, index, series_id="T").first()
    assert chosen["cpi"] == 2.0


def test_missing_index_month_gives_null(spark):
    panel = spark.createDataFrame([ROWS[0], ROWS[1]], SCHEMA)
    index = spark.createDataFrame([("S", 2023, 2, 7.0)], "series_id string, year int, month int, value double")
    got = {r["date"]: r["cpi"] for r in features.build_features(panel, index).collect()}
    assert got == {D(2023, 1, 1): None, D(2023, 2, 1): 7.0}


def _index(spark):
    return spark.createDataFrame(
        [("S", 2023, m, 300.0 + m) for m in range(1, 13)], "series_id string, year int, month int, value double"
    )


def test_editing_one_customer_leaves_others_alone(spark):
    panel = spark.createDataFrame(ROWS, SCHEMA)
    edited = spark.createDataFrame(
        [(r[0], r[1], r[2], (r[3] or 0.0) + 1000.0, r[4], r[5]) if r[0] == "A" else r for r in ROWS], SCHEMA
    )
    before = {tuple(r) for r in features.build_features(panel, _index(spark)).where("customer_id = 'B'").collect()}
    after = {tuple(r) for r in features.build_features(edited, _index(spark)).where("customer_id = 'B'").collect()}
    assert before == after and len(before) == 2


def test_features_ignore_partitioning(spark, small_folder):
    from panelchurn.plans import inputs

    panel = inputs.clean_panel(spark, small_folder)
    index = inputs.clean_index(spark, small_folder)
    one = features.build_features(panel.repartition(1), index).collect()
    many = features.build_features(panel.repartition(11, "date"), index).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)
