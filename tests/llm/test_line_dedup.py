"""Line dedup against a plain two-pass version, and runs that span partitions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelchurn.llm.line_dedup import DROP, OPEN, SUMMARY, apply_bitmaps, keep_bitmaps, mark_runs

WHITE = " \t\n\v\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))


def expected(texts, min_docs=5):
    holders = {}
    for doc, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(doc)
    common = {k: max(d) for k, d in holders.items() if len(d) >= min_docs}
    return {
        doc: "\n".join(line for line in (text or "").split("\n") if common.get(key(line), doc) == doc)
        for doc, text in texts
    }


def test_matches_plain_version(docs, texts):
    rows = apply_bitmaps(docs, keep_bitmaps(docs)).collect()
    got = {r.doc_id: r.text or "" for r in rows}
    want = expected(texts)
    assert got == want
    source = dict(texts)
    for r in rows:
        assert r.line_dedup.n_lines == len((source[r.doc_id] or "").split("\n"))
        assert r.line_dedup.n_dropped >= 0
        assert (r.line, r.doc) == ("x", 1)
    assert sum(r.line_dedup.n_dropped for r in rows) > 30


def test_empty_table_and_repeated_rows(docs, no_docs, texts):
    assert keep_bitmaps(no_docs).count() == 0
    assert apply_bitmaps(no_docs, keep_bitmaps(no_docs)).count() == 0
    twice = docs.union(docs)
    rows = apply_bitmaps(twice, keep_bitmaps(twice)).collect()
    assert len(rows) == 2 * len(texts)
    want = expected(texts)
    assert all((r.text or "") == want[r.doc_id] for r in rows)


def test_rows_without_id_are_the_smallest_document(spark):
    line = "a line that is certainly long enough to be looked at"
    docs = spark.createDataFrame([(i if i else None, line) for i in range(5)], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in apply_bitmaps(docs, keep_bitmaps(docs)).collect()}
    assert kept == {None: "", 1: "", 2: "", 3: "", 4: line}


@pytest.mark.parametrize("seed", range(20))
def test_runs_cut_at_any_place_give_the_same_lines(seed):
    rng = random.Random(seed)
    rows = sorted({(rng.randint(0, 6), 0, -rng.randint(0, 12), 0, rng.randint(0, 3), 9) for _ in range(90)})
    rows = np.array([(a, b, -c, d, e, f) for a, b, c, d, e, f in rows], np.int64)
    holders = {k: set(rows[rows[:, 0] == k, 2]) for k in set(rows[:, 0])}
    want = {tuple(r) for r in rows if len(holders[r[0]]) >= 5 and r[2] != max(holders[r[0]])}

    # Partitions never split a document's lines of one run.
    places = [i for i in range(1, len(rows)) if tuple(rows[i, :3]) != tuple(rows[i - 1, :3])]
    cuts = [0, *sorted(rng.sample(places, 4)), len(rows)]
    got, late, shared = set(), [], {}
    for a, b in zip(cuts, cuts[1:]):
        blocks = np.array_split(rows[a:b], rng.randint(1, 5))
        for kind, found in mark_runs(iter(blocks), 5):
            for r in found:
                if kind == DROP:
                    got.add(tuple(r))
                elif kind == OPEN:
                    late.append(tuple(r))
                else:
                    assert kind == SUMMARY
                    n, owner = shared.get(r[0], (0, -1))
                    shared[r[0]] = (n + r[4], max(owner, r[2]))
    got |= {r for r in late if shared[r[0]][0] >= 5 and r[2] != shared[r[0]][1]}
    assert got == want
    assert len(shared) <= 2 * (len(cuts) - 1)


def test_null_text_is_one_empty_line(docs):
    row = apply_bitmaps(docs, keep_bitmaps(docs)).where(F.col("doc_id") == 0).first()
    assert (row.line_dedup.n_lines, row.line_dedup.n_dropped) == (1, 0)


def test_columns_with_clashing_names_stay(spark):
    line = "a line that is certainly long enough to be looked at"
    docs = spark.createDataFrame([(i, line, i, "k", "r") for i in range(5)], "doc_id long, text string, line_dedup_keep int, keep string, row string")
    kept = apply_bitmaps(docs, keep_bitmaps(docs))
    assert kept.columns == [*docs.columns, "line_dedup"]
    assert {tuple(r)[:5] for r in kept.collect()} == {(i, line if i == 4 else "", i, "k", "r") for i in range(5)}
