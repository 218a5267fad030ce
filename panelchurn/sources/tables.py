"""Readers for the three input tables, with declared column types.

Column types are declared rather than inferred, so a file whose columns drift
fails at the scan instead of producing silently different numbers. Only the
columns a job needs are kept downstream; the Parquet scan prunes the rest.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PANEL_TABLE = "customer_months"
INDEX_TABLE = "price_index"
MODEL_TABLE = "model_params"

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("issuing_date", T.StringType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("churn", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("period", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("background_mean", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The raw monthly customer feed, one row per delivered line."""
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def read_price_index(spark: SparkSession, path: str) -> DataFrame:
    """The raw monthly price index feed."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def read_model_params(spark: SparkSession, path: str) -> DataFrame:
    """A saved model: one row per feature in model order."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


# How CSV files are read and written: quotes are doubled, and white space around text counts.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Header names of a price index CSV export, and the column each one becomes.
INDEX_CSV_NAMES = {"Series ID": "series_id", "Year": "year", "Period": "period", "Label": "label",
                   "Value": "value"}


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType,
                     renames: dict[str, str] | None = None) -> DataFrame:
    """Read CSV files with a header, binding columns by name rather than position.

    Every column is read as text and cast to its declared type; a declared
    column missing from the file is an error, and unknown columns are dropped.
    Dates and other text stay text for the cleaning steps to validate. A field
    with nothing in it is null, ``""`` is empty text. Text keeps line breaks
    within quotes, so a file is read by one task: deliver large feeds as many.
    """
    # Spark would give null for both; no text equals this one.
    empty = uuid.uuid4().hex
    raw = spark.read.options(**CSV_FORMAT, multiLine=True, emptyValue=empty).csv(path)
    for old, new in (renames or {}).items():
        if old in raw.columns:
            raw = raw.withColumnRenamed(old, new)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"column {', '.join(missing)} is missing in {path}")
    text = {f.name: F.when(F.col(f"`{f.name}`") == empty, "").otherwise(F.col(f"`{f.name}`")) for f in schema.fields}
    return raw.select(*[text[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """The monthly customer feed from CSV files."""
    return read_csv_by_name(spark, path, PANEL_SCHEMA)


def read_price_index_csv(spark: SparkSession, path: str) -> DataFrame:
    """A price index CSV export (``Series ID, Year, Period, Label, Value``)."""
    return read_csv_by_name(spark, path, INDEX_SCHEMA, INDEX_CSV_NAMES)


def read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The panel feed and the price index feed from one folder."""
    return (
        read_panel(spark, table_path(folder, PANEL_TABLE)),
        read_price_index(spark, table_path(folder, INDEX_TABLE)),
    )
