"""Exact medians against NumPy, with and without narrowing."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelchurn.operators import medians
from panelchurn.operators.medians import approx_medians, exact_medians


def _frame(spark, groups):
    rows = [(g, None if v is None else float(v)) for g, values in groups.items() for v in values]
    return spark.createDataFrame(rows, "g string, value double").repartition(5)


def _expected(values):
    present = [v for v in values if v is not None and not np.isnan(v)]
    return (len(present), float(np.median(present)) if present else None)


@pytest.mark.parametrize("held", [20_000, 150, 20])
def test_exact_medians_match_numpy(spark, held):
    rng = np.random.default_rng(7)
    groups = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "odd": [5.0, 1.0, 3.0],
        "ties": [2.0] * 400 + [1.0] * 100 + [3.0] * 99,
        "skewed": list(rng.lognormal(3.0, 2.0, 3000)),
        "wide": list(rng.normal(0.0, 1.0, 5001)) + [None] * 50 + [float("nan")] * 3,
        "nulls": [None, None],
        "one": [42.0],
        "two values": [0.0] * 800 + [1.0] * 800,
        "far": [float("-inf")] * 3 + [1.0] * 700 + [float("inf")] * 900,
    }
    frame = _frame(spark, groups).withColumn("opposite", -F.col("value"))
    rows = exact_medians(frame, ["value", "opposite"], ["g"], held=held).collect()
    got = {r["g"]: (r["non_null"], r["median"]) for r in rows if r["position"] == 1}
    assert {r["g"]: r["median"] and -r["median"] for r in rows if r["feature"] == "opposite"} == {g: m for g, (_, m) in got.items()}
    for g, values in groups.items():
        n, med = _expected(values)
        assert got[g][0] == n
        if med is None:
            assert got[g][1] is None
        else:
            assert got[g][1] == pytest.approx(med, rel=1e-12, abs=1e-12)


def test_brackets_come_from_a_part_of_the_rows(spark, monkeypatch):
    monkeypatch.setattr(medians, "SAMPLE", 500)
    rng = np.random.default_rng(5)
    groups = {"a": list(rng.normal(0.0, 1.0, 30_001)), "b": list(rng.integers(0, 9, 20_000)), "c": [7.0]}
    frame = _frame(spark, groups)
    shares = []
    sample = type(frame).sample
    monkeypatch.setattr(type(frame), "sample", lambda self, share, seed: shares.append(share) or sample(self, share, seed=seed))
    rows = exact_medians(frame, ["value"], ["g"], held=3000).collect()
    assert {r.g: r.median for r in rows} == {g: np.median(values) for g, values in groups.items()}
    assert shares and max(shares) < 0.5


def test_approx_median_rank_is_close(spark):
    rng = np.random.default_rng(3)
    values = list(rng.normal(100.0, 15.0, 20_000))
    got = approx_medians(_frame(spark, {"a": values}), ["value"], ["g"]).first()
    rank = sum(v < got["median"] for v in values)
    assert got["median"] in set(values)
    assert abs(rank - len(values) / 2) <= 0.01 * len(values)


def test_approx_feature_medians_rank_bound(spark, small_folder):
    from panelchurn.plans.preprocess_jobs import approx_feature_medians
    from panelchurn.plans.sql_blocks import DESIGN_LONG_CTE
    from tests.conftest import reference_rows

    _, values = reference_rows(
        small_folder, "WITH" + DESIGN_LONG_CTE + " SELECT split, position, value FROM design_long"
    )
    for r in approx_feature_medians(spark, small_folder).collect():
        present = [v for s, p, v in values if s == r["split"] and p == r["position"] and v is not None]
        assert r["non_null"] == len(present)
        below = sum(v < r["median"] for v in present)
        equal = sum(v == r["median"] for v in present)
        n = len(present)
        assert equal > 0
        assert below - 0.01 * n <= n / 2 <= below + equal + 0.01 * n


def test_whole_tables(spark):
    frame = _frame(spark, {"a": range(1001), None: range(1000)})
    assert exact_medians(frame, ["value"], held=50).collect()[0].median == 500.0
    by_group = exact_medians(frame, ["value"], ["g"], held=50).collect()
    assert {r.g: r.median for r in by_group} == {"a": 500.0, None: 499.5}
    assert exact_medians(frame.where("false"), ["value"], ["g"]).collect() == []
    assert exact_medians(frame.where("false"), ["value"]).collect()[0].median is None
