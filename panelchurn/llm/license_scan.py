"""Licence notices in texts, found by MinHash over overlapping windows and verified word by word.

A text matches a template if it holds at least ``SHARE`` of the template's
five-word shingles in one place. Windows as long as the template, at most an
eighth of their length apart, get ``BANDS`` MinHash values each; one equal
value makes a candidate. A matching text has a window whose shingles are half
the template's or more by Jaccard similarity, so it is missed with a
probability of at most 0.5 ** 16. Candidates are verified exactly.

Licences of one family differ in a few words only, which the share hardly
shows. A match therefore also has to hold the marks of its licence, such as the
version number.

Windows are only cut where they can matter: for each template some anchor
words occur in so many of its shingles that no match can do without all of
them. Null and empty texts match nothing. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelchurn.llm.license_templates import MARKS, NOTICES

SHINGLE = 5
SHARE = 0.8
BANDS = 16
#: Words shorter than this are no anchors, as most texts have them.
ANCHOR_CHARS = 6
#: Words after a mark that may tell another licence, as in "or any later version". A mark counts where that many are in sight.
AFTER = 4
#: Values that turn one hash into ``BANDS`` independent orders: multiples of the golden ratio's 64-bit fraction.
ORDERS = [(i * 0x9E3779B97F4A7C15 + 2**63) % 2**64 - 2**63 for i in range(BANDS)]


def template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def anchor_words(templates: list[list[str]]) -> list[set[str]]:
    """For each template, words without which less than ``SHARE`` of its shingles are left."""
    missing = []
    for words in templates:
        shingles = [set(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)]
        missing.append((shingles, (1 - SHARE) * len(shingles)))
    chosen: set[str] = set()

    def lacks(shingles: list[set[str]], need: float) -> bool:
        return sum(bool(s & chosen) for s in shingles) <= need

    while any(lacks(*m) for m in missing):
        gain: dict[str, int] = {}
        for shingles, need in missing:
            if lacks(shingles, need):
                left = [s for s in shingles if not s & chosen]
                for word in sorted(set().union(*left)):
                    if len(word) >= ANCHOR_CHARS or all(len(w) < ANCHOR_CHARS for s in left for w in s):
                        gain[word] = gain.get(word, 0) + any(word in s for s in left)
        chosen.add(max(gain, key=lambda w: (gain[w], len(w), w)))
    return [{w for w in words if w in chosen} for words in templates]


def marks_pattern(license: str) -> str:
    """A regular expression for lower-case words, one space apart, that hold all marks of a licence.

    Where the text ends, ``AFTER`` full stops stand for the words that could follow.
    """
    return "^" + "".join(rf"(?=.*\b{mark}\b(?: \S+){{{AFTER}}})" for mark in MARKS.get(license, ()))


def shingle_hashes(words: Column) -> Column:
    """Distinct hashes of the five-word shingles of an array of words."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - SHINGLE + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.concat_ws(" ", F.slice(words, i, SHINGLE)))))


def minhashes(hashes: Column) -> Column:
    """The smallest hash under each of the orders."""
    return F.transform(F.array(*map(F.lit, ORDERS)), lambda order: F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(order))))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text", notices=NOTICES) -> DataFrame:
    """One row per document and licence: the id, ``license``, ``share`` of the best template's shingles, ``first_word``.

    ``first_word`` is the number of the word at which the best window begins, counted from 0.
    Rows that repeat an id are one document.
    """
    spark = docs.sparkSession
    templates = [template_words(notice) for _, notice in notices]
    anchors = anchor_words(templates)
    lengths = sorted({len(words) for words in templates})
    known = spark.createDataFrame(
        [(license, marks_pattern(license), len(words), words) for (license, _), words in zip(notices, templates)],
        "license string, marks string, length int, words array<string>",
    ).select("license", "marks", "length", shingle_hashes(F.col("words")).alias("shingles"))
    bands = known.select("license", "marks", "length", "shingles", F.posexplode(minhashes(F.col("shingles"))).alias("band", "least"))

    every = sorted(set().union(*anchors))
    lowered = F.lower(text)
    words = (
        docs.where(lowered.rlike("|".join(every)))
        .select(F.col(id_column).alias("id"), F.filter(F.split(lowered, r"[^\p{L}\p{N}]+"), lambda w: w != "").alias("words"))
    )
    places = F.array(*(
        F.struct(F.lit(n).alias("length"), F.lit(max(1, n // 8)).alias("step"), _starts(F.col("words"), n, max(1, n // 8), own).alias("starts"))
        for n in lengths
        for own in [sorted(set().union(*(a for a, t in zip(anchors, templates) if len(t) == n)))]
    ))
    windows = (
        words.select("id", "words", F.explode(places).alias("place"))
        .select("id", "words", "place.length", "place.step", F.explode("place.starts").alias("start"))
        .select(
            "id", "length", "step", "start",
            shingle_hashes(F.slice("words", F.col("start") + 1, F.col("length"))).alias("own"),
            # A match may begin between this window and its neighbours.
            F.slice("words", F.greatest(F.col("start") - F.col("step"), F.lit(0)) + 1, F.col("length") + 2 * F.col("step") + AFTER).alias("near"))
        .where(F.size("own") > 0)
    )
    signed = windows.select("id", "length", "step", "start", "near", F.posexplode(minhashes(F.col("own"))).alias("band", "least"))
    # The templates are part of the library, so their table is small.
    candidates = signed.join(F.broadcast(bands), ["length", "band", "least"])
    inside = F.slice("near", F.lit(1), F.col("length") + 2 * F.col("step"))
    share = F.size(F.array_intersect(shingle_hashes(inside), "shingles")) / F.size("shingles")
    ends = F.size("near") < F.col("length") + 2 * F.col("step") + AFTER
    in_sight = F.concat(F.concat_ws(" ", "near"), F.when(ends, " ." * AFTER).otherwise(""))
    best = F.max(F.struct(F.col("share"), (-F.col("start")).alias("before")))
    return (
        candidates.where(F.rlike(in_sight, F.col("marks")))
        .select("id", "license", "start", share.alias("share")).where(F.col("share") >= SHARE)
        .groupBy("id", "license").agg(best.alias("best"))
        .select(F.col("id").alias(id_column), "license", "best.share", (-F.col("best.before")).alias("first_word"))
    )


def _starts(words: Column, length: int, step: int, anchors: list[str]) -> Column:
    """Where windows of ``length`` words begin that hold one of the anchors, on a grid of ``step`` words."""
    numbered = F.transform(words, lambda word, at: F.when(word.isin(anchors), at))
    grid = F.transform(
        F.filter(numbered, lambda at: at.isNotNull()),
        lambda at: F.sequence(F.greatest(F.floor((at - length) / step).cast("int") + 1, F.lit(0)), F.floor(at / step).cast("int")))
    return F.transform(F.array_distinct(F.flatten(grid)), lambda cell: cell * step)
