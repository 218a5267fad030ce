"""Features by each month's own deadline, on made-up feeds with many late lines and corrections."""

from __future__ import annotations

import datetime as dt
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelchurn.operators.point_in_time import known_versions
from panelchurn.plans.feature_jobs import POINT_IN_TIME_FEATURES_SQL, point_in_time_features
from panelchurn.sources import read_panel
from tests.conftest import assert_same_rows


def feed(folder, lines) -> str:
    """Writes lines of (customer, year, month, months until loaded) that are made up for the test."""
    rng = random.Random(5)
    rows = []
    for number, (customer, year, month, delay) in enumerate(lines):
        months = year * 12 + month - 1 + delay
        rows.append({
            "record_id": number, "customer_id": customer, "date": f"{year}-{month:02}-01", "issuing_date": "2020-03-05",
            "plan_type": rng.choice(["basic", "standard", "premium", None]), "transaction_amount": rng.choice([None, rng.random() * 90]),
            "churn": rng.randint(0, 1), "loaded_at": dt.datetime(months // 12, months % 12 + 1, rng.randint(1, 28)),
        })
    schema = pa.schema([
        ("record_id", pa.int64()), ("customer_id", pa.int64()), ("date", pa.string()), ("issuing_date", pa.string()),
        ("plan_type", pa.string()), ("transaction_amount", pa.float64()), ("churn", pa.int32()), ("loaded_at", pa.timestamp("us"))])
    path = str(folder / "customer_months.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return path


@pytest.mark.parametrize("delays", [[0, 1], [1, 1, 1, 1, 2, 5], [-1, 0, 1, 2, 3, 4, 9]])
def test_late_lines_and_corrections_match_the_reference(spark, small_folder, tmp_path, delays):
    rng = random.Random(len(delays))
    feed(tmp_path, [
        (customer, 2023, month, rng.choice(delays))
        for customer in range(60) for month in range(1, 13) for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))])
    for table in ("price_index", "model_params"):
        shutil.copy(f"{small_folder}/{table}.parquet", tmp_path)
    assert_same_rows(point_in_time_features(spark, str(tmp_path)), str(tmp_path), POINT_IN_TIME_FEATURES_SQL)


def test_lines_in_time_share_one_version(spark, tmp_path):
    path = feed(tmp_path, [(1, 2023, 4, -1), (1, 2023, 4, 0), (1, 2023, 4, 1), (1, 2023, 4, 2), (1, 2023, 4, 2)])
    versions = sorted(known_versions(read_panel(spark, path)).select("since", "record_id").collect())
    assert [since - (2023 * 12 + 4) for since, _ in versions] == [0, 1]
    assert versions[0]["record_id"] == 2
