"""Building the tables that several jobs start from, out of a folder of inputs.

Each builder returns a lazy plan from the raw tables, so a job that reads the
table once scans the feed once and writes nothing in between. A job that reads
it several times passes it to ``stored`` first, which also cuts the lineage: a
lost executor recomputes from the stored rows, not from the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelchurn.operators import churn, features, panel, price_index
from panelchurn.operators.model import LinearModel
from panelchurn.sources import (
    INDEX_TABLE,
    MODEL_TABLE,
    PANEL_TABLE,
    ensure_checkpoint_dir,
    new_run_folder,
    read_model_params,
    read_panel,
    read_price_index,
    table_path,
    write_table,
)


def raw_panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_panel(spark, table_path(folder, PANEL_TABLE))


def raw_index(spark: SparkSession, folder: str) -> DataFrame:
    return read_price_index(spark, table_path(folder, INDEX_TABLE))


def saved_model(spark: SparkSession, folder: str) -> LinearModel:
    """The validated saved model of a folder."""
    return LinearModel.from_params(read_model_params(spark, table_path(folder, MODEL_TABLE)))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and continue from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame) -> DataFrame:
    """Like ``stored``, but as a Parquet table, for jobs that then read few columns or store very many rows.

    It takes a fraction of the space. Windows and groups by the same key shuffle the rows again.
    """
    return write_table(df, new_run_folder(df.sparkSession, "stored"))


def clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid line of each customer and month."""
    return panel.clean_panel(raw_panel(spark, folder))


def clean_index(spark: SparkSession, folder: str) -> DataFrame:
    return price_index.clean_price_index(raw_index(spark, folder))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean panel with its model features."""
    return features.build_features(clean_panel(spark, folder), clean_index(spark, folder))


def split_rows(spark: SparkSession, folder: str, mode: str = churn.MODE_TRUNCATE) -> DataFrame:
    """Feature rows kept by the first-churn cut, with ``churn_month`` and ``split``."""
    return churn.temporal_split(feature_table(spark, folder), mode)


def design(spark: SparkSession, folder: str) -> DataFrame:
    """The design matrix of both splits."""
    return churn.design_matrix(split_rows(spark, folder))
