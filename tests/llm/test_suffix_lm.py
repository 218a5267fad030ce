"""The suffix tree against plain counting, and its held-out likelihood against single words."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelchurn.llm import suffix_lm
from panelchurn.llm.suffix_lm import DEPTH, score_texts
from tests.llm.conftest import SYLLABLES


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


@pytest.fixture(scope="module")
def scored(docs):
    return {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 == 1).collect()}


def test_counts_and_base_score(scored, texts):
    learnt = Counter(t for i, text in texts if i % 5 != 1 for t in tokens(text))
    total = sum(learnt.values())
    assert set(scored) == {i for i, _ in texts}
    for i, text in texts:
        row, own = scored[i], tokens(text)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i % 5 == 1, len(own), total)
        assert row.n_known == sum(learnt[t] > 0 for t in own)
        base = sum(math.log10((learnt[t] + 0.5) / (total + 0.5 * (len(learnt) + 1))) for t in own)
        assert row.base_score == pytest.approx(base, rel=1e-9)


def test_held_out_texts_score_close_to_their_true_probability(spark):
    rng = random.Random(2)
    rows, truth = [], {}
    for i in range(200):
        sizes = [rng.randint(3, 7) for _ in range(100)]
        rows.append((i, " ".join("".join(rng.choices(SYLLABLES, k=k)) for k in sizes)))
        truth[i] = -sum(math.log10(5) + k * math.log10(len(SYLLABLES)) for k in sizes)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = score_texts(docs, F.col("doc_id") % 5 == 1).where("held_out").collect()
    assert len(held) == 40
    assert all(1.15 * truth[r.doc_id] < r.score < 0.95 * truth[r.doc_id] for r in held)


def test_score_follows_the_longest_context(scored, texts):
    """The same distributions by plain recursion over contexts."""
    streams = {i: b"\n" * DEPTH + b" ".join(tokens(t)[:-1]) + b"\n" for i, t in texts}
    counts = defaultdict(Counter)
    for i, s in streams.items():
        for at in range(DEPTH, len(s) if i % 5 != 1 else 0):
            for d in range(DEPTH + 1):
                counts[s[at - d : at]][s[at]] += 1

    @cache
    def in_tree(context: bytes) -> bool:
        own = counts.get(context, Counter())
        total = own.total()
        gain = sum(k * math.log(k / total / chance(context[1:], g)) for g, k in own.items())
        return total >= suffix_lm.MIN_COUNT and gain >= suffix_lm.MIN_GAIN

    @cache
    def chance(context: bytes, following: int) -> float:
        before = chance(context[1:], following) if context else 1 / 256
        if context and not in_tree(context):
            return before
        own = counts[context]
        return (own[following] + suffix_lm.PRIOR * before) / (own.total() + suffix_lm.PRIOR)

    for i, s in streams.items():
        want = sum(math.log10(chance(s[at - DEPTH : at], s[at])) for at in range(DEPTH, len(s)))
        assert scored[i].score == pytest.approx(want, rel=1e-5)
        assert sum(chance(s[-DEPTH - 1 : -1], following) for following in range(256)) == pytest.approx(1)


def test_a_context_counts_however_large_the_corpus(spark):
    """A phrase seen 40 times is learnt from texts that hold a hundred thousand times as many other bytes."""
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices(SYLLABLES, k=4)) for _ in range(5000))) for i in range(100)]
    rows += [(i, "xqzjkvw") for i in range(100, 140)]
    docs = spark.createDataFrame([*rows, (200, "xqzjkvw")], "doc_id long, text string")
    score = score_texts(docs, F.col("doc_id") == 200).where("doc_id = 200").first().score
    assert score > -7


def test_no_rows_and_nothing_to_learn_from(docs, no_docs):
    assert score_texts(no_docs, F.lit(False)).count() == 0
    row = score_texts(docs.where("doc_id = 3"), F.lit(True)).first()
    assert (row.train_tokens, row.n_known, row.n_tokens) == (0, 0, 2)
    assert row.score == pytest.approx(-4 * math.log10(256), rel=1e-5)


def test_words_move_in_one_list_for_each_block_and_part(spark):
    words = [f"word{i}" for i in range(3000)]
    docs = spark.createDataFrame([(i, " ".join(words[i % 2 :: 2])) for i in range(8)], "doc_id long, text string").repartition(4)
    blocks = suffix_lm.text_blocks(docs, F.lit(False)).localCheckpoint()
    counted = suffix_lm.word_counts(blocks, 5).collect()
    assert sum(r["n_distinct"] for r in counted) == 3001
    assert len(counted) == blocks.count() and all(len(r["totals"]) <= 5 for r in counted)


def test_merging_frees_the_lists_it_has_read():
    rng = np.random.default_rng(1)
    size = 500_000
    tracemalloc.start()
    try:
        grams, counts = suffix_lm._merged((rng.integers(0, 2**63, size, np.uint64), np.ones(size, np.int64)) for _ in range(2))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.sum() == 2 * size and (np.diff(grams) > 0).all()
    assert peak < 58 * 2 * size
