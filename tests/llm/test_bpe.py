"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from panelchurn.llm import bpe

PARTS = ["a", "b", " ", "  ", "\n", " \n", "\t", "'s", "'ll", "é", "1", "23", "!!", " the", "ing", "\xa0", "　",
         "日本", "\U0001f600", "\x1c", "²", "<|endoftext|>", "hello"]


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(tokens):
    ranks = {token: i for i, token in enumerate(tokens)}
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts(tokens, reference):
    encoder = bpe.Encoder(tokens)
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 25)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == reference.encode_ordinary(text), repr(text)
    for text in ("ab" * 50_000 + "c", " " * 20_000, "x" * 30_000 + " y"):
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == reference.encode_ordinary(text)


def test_columns(spark, docs, texts, reference):
    vocabulary = bpe.Vocabulary(spark, bpe.default_ranks())
    encoded = docs.select("doc_id", vocabulary.encode(F.col("text")).alias("ids"))
    rows = encoded.select("doc_id", "ids", vocabulary.decode(F.col("ids")).alias("back")).collect()
    source = dict(texts)
    coded = dict(docs.select("doc_id", vocabulary.round_trip(F.col("text"))).collect())
    assert all(coded[row.doc_id].ids == row.ids and coded[row.doc_id].bytes == row.back for row in rows)
    assert len(rows) == len(source)
    for row in rows:
        text = source[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
    assert docs.where("false").select(vocabulary.encode(F.col("text"))).count() == 0


def test_words_are_merged_once(tokens, reference, monkeypatch):
    """A known word next to other signs, and one met again after the store is full, are not merged anew."""
    monkeypatch.setattr(bpe, "WORDS", 4)
    monkeypatch.setattr(bpe, "PIECES", 2)
    encoder = bpe.Encoder(tokens)
    merged, merge = [], encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda piece: merged.append(piece) or merge(piece))
    for text in ("a zyxwvut b c d e", "a zyxwvut!! zyxwvut", "f g h i", "a zyxwvut 12 l'm", "a zyxwvut?"):
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == reference.encode_ordinary(text)
    assert merged.count(b" zyxwvut") == 1
