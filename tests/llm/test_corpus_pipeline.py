"""The corpus pipeline on small tables that the test writes, with planted cases."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import COMMON, prose, sentence


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(6)
    item = prose(rng, 20)
    clean = {i: prose(rng, 120) for i in range(400)}
    shared = {500 + i: f"{prose(rng, 60)}\n{COMMON}\n{prose(rng, 60)}" for i in range(8)}
    dropped = {600 + i: clean[i] for i in range(5)}
    dropped |= {620 + i: " ".join(w + "#|#" for w in prose(rng, 90).split()) for i in range(12)}
    dropped |= {700: prose(rng, 60) + " " + item + " " + prose(rng, 60), 701: None, 702: "", 703: "too short"}
    rows = list((clean | shared | dropped).items())
    docs = spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i < 620), 0) for i, _ in rows if i % 2], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    folder = str(tmp_path)
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{folder}/{name}.parquet")

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not set(got) & set(dropped)
    # The forest may err on a few texts.
    lost = (set(clean) | set(shared)) - set(got)
    assert len(lost) <= 0.02 * len(clean), len(lost)
    assert all(r.decodes and r.n_tokens == len(r.tokens) for r in got.values())
    for i in set(got) & set(shared):
        assert got[i].n_chars == len(shared[i]) - (i < 507) * (len(COMMON) + 1)


def test_stages_take_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
