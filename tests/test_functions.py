"""Column functions on small hand-made rows, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelchurn.functions import (
    add_months_stepwise,
    customer_key_text,
    encode_plan,
    nan_to_null,
    parse_ymd,
    period_month,
    safe_ratio,
    tenure_months,
)


def test_parse_ymd_accepts_only_real_dash_dates(spark):
    cases = {
        "2023-7-1": dt.date(2023, 7, 1),
        "2023-07-01": dt.date(2023, 7, 1),
        "2024-02-29": dt.date(2024, 2, 29),
        "2023-02-29": None,
        "2023-13-01": None,
        "2023/07/01": None,
        "07/01/2023": None,
        "": None,
        "n/a": None,
        " 2023-07-01": None,
        "2023-07-01 ": None,
        "2023-07-01\n": None,
        "2023-007-01": None,
        "02023-07-01": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_ymd("s").alias("d")).collect()}
    assert got == cases


def test_tenure_ignores_days_and_can_be_negative(spark):
    rows = [
        (dt.date(2023, 1, 1), dt.date(2022, 12, 15), 1),
        (dt.date(2023, 1, 1), dt.date(2023, 1, 31), 0),
        (dt.date(2023, 1, 1), dt.date(2023, 3, 1), -2),
        (dt.date(2023, 9, 1), dt.date(2014, 6, 1), 111),
        (dt.date(2023, 9, 1), None, None),
    ]
    df = spark.createDataFrame(rows, "d date, i date, expected int")
    got = df.select(tenure_months("d", "i").alias("t"), "expected").collect()
    assert all(r["t"] == r["expected"] for r in got)


def test_plan_codes_are_exact_matches(spark):
    texts = ["Basic", "Standard", "Premium", "basic", "PREMIUM", "Standard ", " Basic", "Gold", "",
             None, "Premium|" + "x" * 500]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r["c"] for r in df.select(encode_plan("p").alias("c")).collect()]
    assert got == [1.0, 2.0, 3.0] + [None] * 8


def test_period_month_and_key_text(spark):
    df = spark.createDataFrame([("M07", 900000001), ("M13", 1000110335), ("M1x", 5)], "p string, c bigint")
    got = df.select(period_month("p").alias("m"), customer_key_text("c").alias("k")).collect()
    assert [(r["m"], r["k"]) for r in got] == [(7, "900000001"), (13, "1000110335"), (None, "5")]


def test_month_steps_clamp_at_each_step(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 31),), (dt.date(2023, 12, 1),)], "d date")
    got = df.select(add_months_stepwise("d", 1).alias("a"), add_months_stepwise("d", 2).alias("b")).collect()
    assert (got[0]["a"], got[0]["b"]) == (dt.date(2023, 2, 28), dt.date(2023, 3, 28))
    assert (got[1]["a"], got[1]["b"]) == (dt.date(2024, 1, 1), dt.date(2024, 2, 1))


def test_nan_to_null_and_safe_ratio(spark):
    df = spark.createDataFrame([(float("nan"), 1, 0), (2.0, 3, 4), (None, 0, None)], "x double, a int, b int")
    got = df.select(nan_to_null("x").alias("x"), safe_ratio("a", "b").alias("r")).collect()
    assert [(r["x"], r["r"]) for r in got] == [(None, 0.0), (2.0, 0.75), (None, 0.0)]
    assert df.select(F.avg(nan_to_null("x"))).first()[0] == 2.0


def _python_rule(text):
    """The date rule in plain Python: Y{4}-M{1,2}-D{1,2}, a real calendar day, nothing else."""
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def test_parse_ymd_agrees_with_the_rule_on_generated_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    digits = st.text(alphabet="0123456789", min_size=0, max_size=5)
    pieces = st.tuples(digits, st.sampled_from(["-", "/", " -", ""]), digits, st.sampled_from(["-", "/"]),
                       digits, st.sampled_from(["", " ", "x"]))
    texts = st.lists(pieces.map(lambda p: "".join(p)), min_size=50, max_size=50)

    @settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(texts)
    def check(values):
        # Made-up date-like strings, most of them malformed on purpose.
        # Year 0 is a proleptic date in Spark but outside Python's date range: leave it out.
        values = [v for v in values if not v.startswith("0000")]
        values += ["1999-2-28", "2000-02-29", "1900-02-29", "2023-4-31"]
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = [r["d"] for r in df.select(parse_ymd("s").alias("d")).collect()]
        assert got == [_python_rule(v) for v in values]

    check()
