"""Held-out accuracy of the quality vote on made-up junk."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from panelchurn.llm.quality_votes import fit_voters, quality_score
from tests.llm.conftest import prose


def test_held_out_accuracy_and_texts_without_terms(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text = prose(rng, rng.randint(20, 200))
        if i % 6 == 0:
            text = rng.choice([text.upper().replace(" ", "!! "), " ".join(w + "%%%" for w in text.split()), text[:60] * 20])
        rows.append((i, text, int(i % 6 > 0)))
    rows += [(1000, None, 1), (1001, "", 0), (1002, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.select("doc_id", F.col("label").alias("quality")).where("doc_id % 4 > 0")
    voters = fit_voters(docs, labels)
    scored = docs.select("doc_id", "label", quality_score(spark, voters, F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id % 4 == 0 and r.doc_id < 1000]
    assert np.mean([(r.score >= 0.3) == r.label for r in held]) > 0.97


def test_no_labels_and_no_rows(spark, docs, no_docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert fit_voters(docs, labels.where("false")) is None
    assert {r[0] for r in docs.select(quality_score(spark, None, F.col("text"))).collect()} == {0.5}
    voters = fit_voters(docs, labels)
    assert {round(r[0], 6) for r in docs.select(quality_score(spark, voters, F.col("text"))).collect()} == {1.0}
    assert no_docs.select(quality_score(spark, voters, F.col("text"))).count() == 0
