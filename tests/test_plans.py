"""Physical-plan checks: scans are pruned, windows are partitioned, nothing runs in Python."""

from __future__ import annotations

import re

from panelchurn.operators.forecast import add_snapshot_lags, latest_rows
from panelchurn.plans import cleaning, feature_jobs, forecast_jobs, inputs, scoring_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan(spark, small_folder):
    text = plan_text(inputs.feature_table(spark, small_folder))
    assert not any(node in text for node in PYTHON_NODES)
    assert "SinglePartition" not in text
    # The index is broadcast; the panel is shuffled once by key and once by customer.
    assert "BroadcastHashJoin" in text
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id#\d+L?, \d+\)", text)) == 1


def test_scan_reads_only_needed_columns(spark, small_folder):
    text = plan_text(cleaning.encode_plan_type(spark, small_folder))
    assert "ReadSchema: struct<plan_type:string>" in text


def test_scoring_is_a_projection(spark, small_folder):
    text = plan_text(scoring_jobs.score_with_training_medians(spark, small_folder))
    assert not any(node in text for node in PYTHON_NODES)
    assert "model_params" not in text


def test_forecast_lags_need_one_shuffle(spark, small_folder):
    # The windows of the features and of the lags share one shuffle by customer.
    text = plan_text(add_snapshot_lags(inputs.feature_table(spark, small_folder)))
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id#\d+L?, \d+\)", text)) == 1
    # None is left above the stored table.
    assert "hashpartitioning(customer_id" not in plan_text(latest_rows(forecast_jobs.lagged_features(spark, small_folder)))
