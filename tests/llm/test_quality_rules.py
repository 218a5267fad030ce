"""Rule counts against a plain version, and the forest on made-up junk."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelchurn.llm.quality_rules import IsolationForest, fit_rules, rule_statistics
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    many = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 2000 else set()
    covered = {i + k for i, w in enumerate(windows) if w in many for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts(spark, docs, texts):
    more = [(200, "a b c a b c a | # a\na b\na b\n \n \na b"), (201, "x x x x"), (202, "x x x")]
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    got = {r.doc_id: tuple(r.rule_counts)[:5] for r in rule_statistics(frame).collect()}
    want = {i: plain_counts(t) for i, t in [*texts, *more]}
    del got[9], want[9]
    assert got == want


def judged(stats, rules):
    return stats.withColumn("verdict", rules.verdict(stats.sparkSession, F.col("rule_counts"))).select("doc_id", "verdict.*")


def test_forest_sets_junk_apart(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        text = prose(rng, rng.randint(60, 200))
        bad = i % 25 == 0
        rows.append((i, " ".join(w + "#|#" for w in text.split()) if bad else text, int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    stats = rule_statistics(docs).cache()
    rules = fit_rules(stats, docs.where("doc_id % 2 = 0"))
    kept = {r.doc_id: r.kept for r in judged(stats, rules).where("doc_id % 2 = 1").collect()}
    assert np.mean([kept[i] == (i % 25 > 0) for i in kept]) > 0.97


def test_without_labels_only_the_base_rules_reject(docs, no_docs):
    stats = rule_statistics(docs)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    for rows in (labels, labels.where("false")):
        assert judged(stats, fit_rules(stats, rows)).where(F.col("kept") == F.col("base_failed")).count() == 0
    nothing = rule_statistics(no_docs)
    assert judged(nothing, fit_rules(nothing, labels)).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 300])
def test_equal_rows_and_tiny_samples(rows):
    forest = IsolationForest.fit(np.ones((rows, 3)), trees=5)
    assert len(set(forest.score(np.ones((4, 3))))) == 1
