"""Shared fixtures: a local Spark session, the input folders and a reference-SQL runner."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("customer_months", "price_index", "model_params")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("panelchurn-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="panelchurn-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


def reference_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB over the folder's tables, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = [tuple(_plain(x) for x in r) for r in res.fetchall()]
    return cols, rows


def _plain(x):
    if x is not None and not isinstance(x, (int, float, str, bool)) and hasattr(x, "as_integer_ratio"):
        return float(x)
    return x


def _sort_key(row):
    return tuple(
        (0, round(x, 3)) if isinstance(x, float) else ((1, "") if x is None else (2, str(x))) for x in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, folder: str, sql: str) -> None:
    """The DataFrame holds the same rows and columns as the reference SQL (floats to 1e-9)."""
    cols, ref = reference_rows(folder, sql)
    assert df.columns == cols
    got = sorted((tuple(r) for r in df.collect()), key=_sort_key)
    ref = sorted(ref, key=_sort_key)
    assert len(got) == len(ref)
    bad = [(a, b) for a, b in zip(got, ref) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, bad[:3]
