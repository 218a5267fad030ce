"""Readers and writers: CSV binds by name, and written tables read back unchanged."""

from __future__ import annotations

import math
import os
import tempfile

from panelchurn.plans import inputs
from panelchurn.sources import (
    INDEX_SCHEMA,
    read_panel_csv,
    read_price_index_csv,
    write_csv,
    write_sorted,
    write_table,
)


def test_panel_round_trip_through_csv(spark, small_folder):
    raw = inputs.raw_panel(spark, small_folder)
    folder = tempfile.mkdtemp(prefix="panel-csv-")
    # Columns in another order: the reader must bind them by name.
    write_csv(raw.select(*reversed(raw.columns)), os.path.join(folder, "panel"))
    back = read_panel_csv(spark, os.path.join(folder, "panel"))
    assert back.schema == raw.schema
    assert sorted(map(_comparable, back.collect()), key=repr) == sorted(map(_comparable, raw.collect()), key=repr)


def _comparable(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


def test_price_index_csv_header_names(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="index-csv-"), "index.csv")
    with open(path, "w") as f:
        f.write("Series ID,Year,Period,Label,Value\n")
        f.write("PX,2023,M01,2023 Jan,299.170\n")
        f.write("PX,2023,M13,2023 Annual,\n")
        f.write("PX,2023,M02,2023 Feb,not published\n")
    rows = read_price_index_csv(spark, path).collect()
    assert read_price_index_csv(spark, path).schema == INDEX_SCHEMA
    assert [tuple(r) for r in rows] == [
        ("PX", 2023, "M01", "2023 Jan", 299.17),
        ("PX", 2023, "M13", "2023 Annual", None),
        ("PX", 2023, "M02", "2023 Feb", None),
    ]


def test_tables_round_trip_and_sorted_export(spark, small_folder):
    panel = inputs.clean_panel(spark, small_folder)
    folder = tempfile.mkdtemp(prefix="tables-")
    back = write_table(panel, os.path.join(folder, "panel"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, panel.collect()))
    ordered = write_sorted(panel.repartition(7), os.path.join(folder, "sorted"), ["customer_id", "date"])
    files = sorted(f for f in os.listdir(os.path.join(folder, "sorted")) if f.endswith(".parquet"))
    in_file_order = []
    for name in files:
        in_file_order += [(r[0], r[1]) for r in spark.read.parquet(os.path.join(folder, "sorted", name))
                          .select("customer_id", "date").toLocalIterator()]
    assert in_file_order == sorted(in_file_order)
    assert len(in_file_order) == ordered.count() == panel.count()


def test_csv_files_take_little_space(spark, tmp_path):
    rows = spark.range(50_000).selectExpr("id AS customer_id", "'2024-01-01' AS date", "id % 7 / 3 AS amount").coalesce(1)
    write_csv(rows, str(tmp_path / "rows"))
    assert sum(f.stat().st_size for f in (tmp_path / "rows").glob("part-*")) < 500_000
    assert spark.read.csv(str(tmp_path / "rows"), header=True).count() == 50_000
