"""Rearranged texts against plain string slicing, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from panelchurn.llm.fill_in_middle import fill_in_middle, restore, restored


def plain(text: str, key: object) -> tuple:
    """The expected row, by slicing a list of tokens."""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    code = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(code[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts(spark, docs, texts):
    rng = random.Random(4)
    made = ["".join(rng.choices(["a", "Zz", "é", "\n", "<", "<P", "S>", "M>", "\U0001f600", " ", "<S>"], [9, 9, 9, 9, 9, 2, 2, 2, 9, 9, 1], k=rng.randint(0, 9)))
            for _ in range(400)]
    more = spark.createDataFrame([(1000 + i, t, "x", 1) for i, t in enumerate(made)], docs.schema)
    source = dict(texts) | {1000 + i: t for i, t in enumerate(made)}
    rows = docs.unionByName(more).withColumn("fim", fill_in_middle(F.col("text"), F.col("doc_id")))
    rows = rows.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars", F.col("fim.text").alias("output"), "fim.sha256",
                       restore(F.col("fim.text"), F.col("fim.form")).alias("back")).collect()
    assert len(rows) == len(source)
    for doc_id, *found, digest, back in rows:
        text = source[doc_id] or ""
        assert tuple(found) == plain(text, doc_id)
        assert digest == hashlib.sha256(found[-1].encode()).hexdigest()
        assert back == text
    assert {"plain", "psm", "spm"} == {row.form for row in rows}


def test_shares_and_empty_table(spark, no_docs):
    numbers = spark.range(500).select(F.lit("some words").alias("text"), "id")
    forms = numbers.select(fill_in_middle(F.col("text"), F.col("id"), plain=0, spm=100)["form"]).distinct().collect()
    assert [f[0] for f in forms] == ["spm"]
    assert numbers.select(fill_in_middle(F.col("text"), F.lit(None))["n"]).distinct().collect()[0][0] == 3
    assert no_docs.select(fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0


def test_restoring_other_texts():
    assert restored("no sentinels", "psm") is None
    assert restored("no sentinels", "plain") == "no sentinels"
