"""Leak search against plain edit distance."""

from __future__ import annotations

import random

from panelchurn.llm.decontaminate import Item, find_leaks, normalized, without_leaks
from tests.llm.conftest import sentence


def best_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = rng.choice([text[:at] + text[at + 1 :], text[:at] + "q" + text[at:], text[:at] + "z" + text[at + 1 :]])
    return text


def test_leaks_with_up_to_the_budgeted_edits(spark):
    rng = random.Random(1)
    items = [(i, sentence(rng, 18)) for i in range(6)] + [(6, None), (7, ""), (8, "the")]
    rows, want = [], set()
    for doc in range(70):
        i = rng.randrange(6)
        copy = edited(rng, items[i][1], rng.randint(0, 14)) if doc % 3 else ""
        text = f"{sentence(rng, 25)}\n  {copy.upper()}  {sentence(rng, 25)}"
        rows.append((doc, text, 0))
        for item, source in items[:6]:
            distance = best_distance(normalized(source), normalized(text))
            if distance <= int(0.1 * len(normalized(source))):
                want.add((doc, item, distance))
    rows += [(100, None, 0), (101, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in find_leaks(docs, benchmark).collect()} == want
    assert len(want) > 20
    assert {tuple(r) for r in find_leaks(docs, benchmark, block_chars=200).collect()} == want
    clean = {r.doc_id for r in without_leaks(docs, benchmark).collect()}
    assert clean == {r[0] for r in rows} - {doc for doc, _, _ in want}
    assert without_leaks(docs, benchmark).columns == docs.columns


def test_distance_of_one_item():
    rng = random.Random(2)
    for _ in range(200):
        source = sentence(rng, 10)
        text = sentence(rng, 3) + edited(rng, source, rng.randint(0, 12)) + sentence(rng, 3)
        distance = best_distance(source, text)
        item = Item(1, source, 0.1)
        assert item.distance(text) == (distance if distance <= item.budget else None)


def test_short_items(spark):
    items = [(1, "Who wrote Faust?"), (2, "I am he"), (3, "war"), (4, "2024"), (5, "中国最长的河流是哪一条河流？"), (6, "日本の首都は"), (7, "中国")]
    texts = [
        "He asked: who  wrote\nFaust? Nobody knew.", "who wrote Faost?", "So I am he.", "Hi am hers, i am hex", "war in 2024",
        "问题：中国最长的河流是哪一条河流？答案", "昔の日本の首都はどこ", "中国",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in find_leaks(docs, benchmark).collect()} == {(0, 1, 0), (1, 1, 1), (2, 2, 0), (5, 5, 0), (6, 6, 0)}
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == {3, 4, 7}


def test_empty_tables(docs, no_docs, spark):
    benchmark = spark.createDataFrame([(1, "an item that is long enough to be looked for")], "item_id long, text string")
    assert find_leaks(no_docs, benchmark).count() == 0
    assert find_leaks(docs, benchmark.where("false")).count() == 0
    assert without_leaks(docs, benchmark.where("false")).count() == docs.count()
