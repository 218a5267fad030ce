"""Secret spans against Python's regular expressions. All credentials here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import string
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelchurn.llm.jobs import document_secrets
from panelchurn.llm.secret_scan import KINDS, WINDOW, find_secrets, span_list, top_entropy

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PARTS = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", " = ", '"', "'", "abc", "abcdef12", "x" * 7, "AKIA",
         "AKIA" + "Z9" * 8, "AKIAAKIA" + "Q" * 12, "0123456789abcdef" * 2, "deadbeef", "é", "\U0001f600", "\n", "token=secret", "."]


def plain_spans(text: str) -> list[str]:
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans)]


def test_patterns(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 20))) for _ in range(1500)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = find_secrets(docs).select("doc_id", "start", span_list(F.col("secrets")).alias("spans")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = [s for s in row.spans.split(",") if s and not s.startswith("entropy")]
        assert got == plain_spans(texts[row.doc_id] or ""), texts[row.doc_id]
        assert row.start == 1


def test_counts_by_kind(spark, tmp_path):
    digits = "0123456789abcdef" * 2
    texts = [f"token=abcdef1 secret: abcdef2 {digits}", "AKIA" + "Z9" * 8, f"{digits} {digits} password=hunter22", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_secrets(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in rows} == {0: (2, 0, 1), 1: (0, 1, 0), 2: (1, 0, 2), 3: (0, 0, 0)}


def test_random_strings_are_found_and_allowed_ones_are_not(spark):
    texts = [
        "see é q9Zx7LmP2vRt5KsW8bNc4Y end", "donaudampfschifffahrtsgesellschaftskapitaen", "zzzzzzzzzzzzzzzzzzzzzzzzzzz1",
        "123e4567-e89b-12d3-a456-426614174000", "docs/guides/installation/overview", "exampleq9Zx7LmP2vRt5KsW8bNc4Y",
        "key 9F8E7D6C5B4A39281706F5E4D3C2", "-" * 60,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_secrets(docs).select("doc_id", span_list(F.col("secrets")).alias("spans")).collect()}
    assert got == {0: "entropy:6:28", 1: "", 2: "", 3: "", 4: "", 5: "", 6: "entropy:4:32", 7: ""}


def test_nearly_all_random_strings_of_the_shortest_length_are_found(spark):
    rng = random.Random(5)
    letters = string.ascii_letters + string.digits
    # The ends hold a digit, as strings of letters alone pass for words.
    for chars, end in (("0123456789ABCDEF", "F7"), (letters, "x7"), (letters + "-_", "_7")):
        texts = ["".join(rng.choices(chars, k=WINDOW - 2)) + end for _ in range(1000)]
        docs = spark.createDataFrame([(t,) for t in texts], "text string")
        assert find_secrets(docs).where("size(secrets) > 0").count() > 960


def test_names_and_paths_with_digits_are_no_secrets(spark):
    texts = ["getting-started-with-python-3", "docs/v2/installation-guide", "2024-01-15-release-notes-for-users", "my_long_variable_name_2"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert find_secrets(docs).where("size(secrets) > 0").count() == 0


def test_window_entropy_is_exact(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcDEF012", k=rng.randint(WINDOW, 90))) for _ in range(100)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", top_entropy(F.col("t")).alias("e")).collect()
    for row in rows:
        windows = (Counter(row.t[i : i + WINDOW]) for i in range(len(row.t) - WINDOW + 1))
        want = max(-sum(n / WINDOW * math.log2(n / WINDOW) for n in w.values()) for w in windows)
        assert row.e == pytest.approx(want, abs=1e-9)


def test_very_long_texts(spark):
    rng = random.Random(7)
    # Made-up content: an embedded image, words joined by hyphens, and a file of checksums.
    # Without x, as a long random text would hold the placeholder "xxxx" by chance.
    image = "".join(rng.choices((string.ascii_letters + string.digits + "+/").translate({120: None, 88: None}), k=1_000_000))
    sums = "\n".join("".join(rng.choices("0123456789abcdef", k=64)) for _ in range(20_000))
    texts = [image, "-".join(["word"] * 200_000), sums]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, _base int, _random int")
    began = time.monotonic()
    found = {r.doc_id: r.secrets for r in find_secrets(docs).collect()}
    assert time.monotonic() - began < 120
    assert [tuple(s) for s in found[0]] == [(0, KINDS.index("entropy"), len(image))]
    assert found[1] == []
    assert [tuple(s) for s in found[2]] == [(65 * i, KINDS.index("hex"), 65 * i + 64) for i in range(20_000)]


def test_candidates_that_touch_other_spans_are_left_out(spark):
    key = "q9Zx7LmP2vRt5KsW8bNc4Y"  # made up
    digits = "0123456789abcdef" * 2
    texts = [f"{key} token={key} {key}", f"{key}/{digits} {key}", f"{digits}/{key}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_secrets(docs).select("doc_id", span_list(F.col("secrets")).alias("spans")).collect()}
    assert got == {0: "entropy:0:22,assign:23:51,entropy:52:74", 1: "hex:23:55,entropy:56:78", 2: "hex:0:32"}


def test_plan_has_no_python_and_empty_tables_pass(docs, no_docs):
    found = find_secrets(docs)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == docs.count()
    assert find_secrets(no_docs).count() == 0
