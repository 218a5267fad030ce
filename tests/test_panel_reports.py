"""Hand-made feed lines for the boundaries of the load-delay and correction reports."""

from __future__ import annotations

import datetime as dt

from panelchurn.operators.panel import clean_panel, duplicate_keys, late_loads
from panelchurn.plans import inputs, report_jobs
from panelchurn.sources import PANEL_SCHEMA

T = dt.datetime


def _feed(spark, rows):
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_late_boundary_and_delay_days(spark):
    feed = _feed(spark, [
        (1, 10, "2023-1-1", "2020-01-01", "Basic", 5.0, 0, T(2023, 2, 28, 23, 59, 59)),
        (2, 11, "2023-01-01", "2020-01-01", "Basic", 5.0, 0, T(2023, 3, 1, 0, 0, 0)),
        (2, 11, "2023-01-01", "2020-01-01", "Basic", 5.0, 0, T(2023, 3, 1, 0, 0, 0)),  # a copy
        (3, 12, "2023-01-01", "2020-01-01", "Basic", 5.0, 0, T(2023, 1, 20, 8, 0, 0)),
        (4, 13, "2023/01/01", "2020-01-01", "Basic", 5.0, 0, T(2023, 9, 1)),  # rejected: bad date
    ])
    row = late_loads(feed).collect()
    assert [tuple(r) for r in row] == [(dt.date(2023, 1, 1), 3, 1, 28)]


def test_corrections_keep_the_latest_line(spark):
    feed = _feed(spark, [
        (1, 10, "2023-02-01", "2020-01-01", "Basic", 5.0, 0, T(2023, 3, 2)),
        (2, 10, "2023-2-1", "2020-01-01", "Premium", 7.0, 1, T(2023, 3, 9)),  # the correction
        (3, 10, "2023-02-01", "2020-01-01", "Standard", float("nan"), 0, T(2023, 3, 9)),  # same load time
        (4, 10, "2023-02-01", "2020-13-01", "Gold", 9.0, 0, T(2023, 4, 1)),  # rejected: bad issuing date
    ])
    rows = clean_panel(feed).collect()
    assert len(rows) == 1
    r = rows[0]
    # Ties on load time go to the larger record id; NaN amounts become null.
    assert (r["record_id"], r["plan_type"], r["transaction_amount"]) == (3, "Standard", None)
    d = duplicate_keys(feed).first()
    assert (d["lines"], d["distinct_amounts"], d["first_loaded"], d["last_loaded"]) == (
        3, 2, T(2023, 3, 2), T(2023, 3, 9))


def test_plan_report_counts_customers_without_keeping_them(spark, monkeypatch):
    day = dt.date
    rows = [(1, day(2023, 1, 1), "Basic", 0), (1, day(2023, 1, 9), "Basic", 1), (1, day(2023, 1, 20), "Gold", 1),
            (2, day(2023, 1, 1), "Basic", 0), (2, day(2023, 2, 1), "Gold", 1), (3, day(2023, 2, 1), None, None)]
    monkeypatch.setattr(inputs, "clean_panel", lambda *_: spark.createDataFrame(rows, "customer_id long, date date, plan_type string, churn int"))
    report = report_jobs.churn_rate_by_plan(spark, "")
    january, february = day(2023, 1, 1), day(2023, 2, 1)
    assert {(r.month_start, r.plan_code): (r.customers, r.first_churns) for r in report.collect()} == {
        (january, 1): (2, 1), (january, None): (1, 0), (february, None): (2, 1)}
    # Counting distinct values would copy each row for each of the counts.
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()


def test_only_repeated_keys_have_their_lines_counted(spark):
    loaded = dt.datetime(2023, 2, 2)
    lines = [(1, 7, "2023-01-01", 5.0), (1, 7, "2023-01-01", 5.0), (2, 8, "2023-01-01", 5.0), (3, 8, "2023-1-1", float("nan")),
             (4, 8, "2023-01-01", 6.0), (5, None, "2023-01-01", 1.0), (6, None, "2023-01-01", 2.0)]
    raw = spark.createDataFrame([(i, c, d, None, None, a, 0, loaded) for i, c, d, a in lines], PANEL_SCHEMA)
    found = duplicate_keys(raw)
    assert [tuple(r) for r in found.collect()] == [(8, dt.date(2023, 1, 1), 3, 2, loaded, loaded)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
