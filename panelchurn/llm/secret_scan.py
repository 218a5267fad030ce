"""Secrets in texts: passwords and tokens in assignments, access keys, hex keys, and other random-looking strings.

Three patterns find the usual forms. Any other run of key characters is a
candidate: a window slides over it, and the Shannon entropy of the window is
kept up to date from the counts of the characters that enter and leave. A
candidate with a window above the limit of its character class is reported,
unless the allow-list knows it.

Positions are code points, ends are exclusive. Null and empty texts have no
spans. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")
BASE_KINDS = KINDS[:3]
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character classes with the entropy in bits from which a window looks random. The first that fits a candidate counts.
#: About 98% of random strings reach it that are one window long, the shortest candidates.
CLASSES = (("[0-9a-fA-F]+", 2.94), ("[A-Za-z0-9]+", 3.68), (".+", 3.72))
#: Candidates that are no secrets: words, numbers, rulers, UUIDs, paths of words, and placeholders.
ALLOWED = (
    r"[A-Za-z/_=-]+|[0-9_=+/-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(?i:.*(example|sample|placeholder|xxxx).*)"
)
#: Matches whose positions are found in one fold. A fold copies its state at each step, so one over all matches
#: would take the square of their number.
RUN = 200

SPANS = "array<struct<start: int, rank: int, end: int, match: string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spans(text: Column, pattern: str, kind: str, group: int = 0, min_group: int = 0) -> Column:
    """Where ``pattern`` matches, leftmost first and without overlap, with the matches; never empty patterns.

    A match whose ``group`` is shorter than ``min_group`` is left out. The
    lengths of the matches and of the texts between them give the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), groups.alias("group"))

    def size(part: Column) -> Column:
        return F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), part["match"].alias("match")))
        wanted = part["match"].isNotNull() & (F.length(part["group"]) >= min_group)
        found = F.when(wanted, F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct((state["at"] + size(part)).alias("at"), found.alias("found"))

    def located(run: Column, begin: Column) -> Column:
        state = F.struct(begin.alias("at"), F.array().cast(SPANS).alias("found"))
        return F.aggregate(run, state, add, lambda last: last["found"])

    def total(sizes: Column) -> Column:
        return F.aggregate(sizes, F.lit(0), lambda sum_, size_: sum_ + size_)

    def joined(runs: Column) -> Column:
        sizes = F.transform(runs, lambda run: total(F.transform(run, size)))
        begins = _with(sizes, lambda known: F.transform(known, lambda _, i: total(F.slice(known, F.lit(1), i))))
        return F.flatten(F.zip_with(runs, begins, located))

    runs = _with(parts, lambda every: F.transform(
        F.sequence(F.lit(1), F.size(every), F.lit(RUN)), lambda first: F.slice(every, first, F.lit(RUN))))
    return F.when(text.rlike(pattern), _with(runs, joined)).otherwise(F.array().cast(SPANS))


def _touches(span: Column, others: Column) -> Column:
    """Whether ``span`` overlaps one of ``others``, which are in order and don't overlap each other."""

    def skip(before: Column, step: Column) -> Column:
        ends = F.get(others, before + step - 1)["end"]
        return F.when(ends <= span["start"], before + step).otherwise(before)

    steps = F.array(*(F.lit(2**k) for k in reversed(range(30))))
    before = F.aggregate(steps, F.lit(0), skip)
    return (F.size(others) > 0) & F.coalesce(F.get(others, before)["start"] < span["end"], F.lit(False))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def _count(counts: Column, char: Column) -> Column:
    return F.ascii(F.substr(counts, F.ascii(char) + 1, F.lit(1)))


def _counted(counts: Column, char: Column, count: Column) -> Column:
    return F.overlay(counts, F.char(count), F.ascii(char) + 1, F.lit(1))


def top_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest entropy in bits of any ``window`` neighbouring characters of ``text``, which has as many at least.

    With n characters c times each, it is log2(window) less the sum of c * log2(c) over the window's length. The
    window slides in one pass: the character that leaves and the one that enters change two counts and the sum.
    ``text`` is ASCII and ``window`` below 128, so that the counts fit a string with one character for each code.
    """

    def enter(state: Column, char: Column) -> Column:
        count = _count(state["counts"], char)
        total = state["sum"] - _weight(count) + _weight(count + 1)
        return F.struct(_counted(state["counts"], char, count + 1).alias("counts"), total.alias("sum"))

    def slide(chars: Column) -> Callable[[Column, Column], Column]:
        def step(state: Column, char: Column) -> Column:
            first = F.get(chars, state["at"])
            out = _count(state["counts"], first)
            into = _count(state["counts"], char) - F.when(first == char, 1).otherwise(0)
            total = state["sum"] - _weight(out) + _weight(out - 1) - _weight(into) + _weight(into + 1)
            counts = _counted(_counted(state["counts"], first, out - 1), char, into + 1)
            return F.struct(
                (state["at"] + 1).alias("at"), counts.alias("counts"), total.alias("sum"),
                F.least(state["least"], total).alias("least"))

        return step

    def least(chars: Column) -> Column:
        none = F.struct(F.lit("\0" * 128).alias("counts"), F.lit(0.0).alias("sum"))
        begin = F.aggregate(
            F.slice(chars, 1, window), none, enter,
            lambda s: F.struct(F.lit(0).alias("at"), s["counts"].alias("counts"), s["sum"].alias("sum"), s["sum"].alias("least")))
        return F.aggregate(F.slice(chars, window + 1, F.size(chars)), begin, slide(chars), lambda state: state["least"])

    return F.lit(math.log2(window)) - _with(F.filter(F.split(text, ""), lambda c: c != ""), least) / window


def looks_random(candidate: Column) -> Column:
    """Whether some window of a candidate exceeds the limit of the candidate's character class."""
    limit = F.lit(None).cast("double")
    for chars, bits in reversed(CLASSES):
        limit = F.when(candidate.rlike(f"^({chars})$"), bits).otherwise(limit)
    return F.when(candidate.rlike(f"^({ALLOWED})$"), False).otherwise(top_entropy(candidate) >= limit)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the array ``secrets`` of ``start``, ``rank`` (place in ``KINDS``) and ``end``.

    Candidates that touch a span of the first three kinds are not reported again. A column ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.struct(
        spans(whole, ASSIGN, "assign", 2, ASSIGNED_CHARS).alias("assign"), spans(whole, ACCESS, "access").alias("access"),
        spans(whole, HEX, "hex").alias("hex"))

    def all_kinds(known: Column) -> Column:
        by_kind = [known[kind] for kind in BASE_KINDS]

        def is_secret(span: Column) -> Column:
            return ~reduce(or_, (_touches(span, others) for others in by_kind)) & looks_random(span["match"])

        return F.concat(*by_kind, F.filter(spans(whole, CANDIDATE, "entropy"), is_secret))

    secrets = F.transform(_with(base, all_kinds), lambda s: F.struct(*(s[c].alias(c) for c in ("start", "rank", "end"))))
    return docs.select(*(c for c in docs.columns if c not in (text, "secrets")), F.array_sort(secrets).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])))
