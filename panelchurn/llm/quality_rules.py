"""Rule statistics of a text, and an isolation forest that finds texts whose statistics stand out.

``rule_statistics`` measures each text. ``IsolationForest`` is fitted on a
sample of those rows: every tree splits a small subsample at random until its
rows are apart, so a row that differs from the rest is isolated after few
splits. ``calibrate`` sets the score above which a text counts as junk from
labelled rows.

Null and empty texts have all statistics zero. Without labelled rows of both
kinds no threshold can be set, and the forest rejects nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_other")

#: Trees of a forest and rows in each tree's subsample; together they bound the rows a fit reads.
TREES = 200
SUBSAMPLE = 256
#: To lose a share of the good texts is as bad as to keep this many times that share of the bad ones.
GOOD_WEIGHT = 4


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()
    body = text.translate(None, WHITE_SPACE)
    chars = len(body.decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        chars,
        len(body) - len(body.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(body) - len(body.translate(None, UPPER)),
        len(body.translate(None, LETTERS)),
    )


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text holds more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    repeated = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= repeated
    return int(covered.sum())


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = np.array([text_counts(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(COUNTS))


def rule_counts(text: Column) -> Column:
    """The counts of a text column, as a struct with the fields ``COUNTS``."""
    return _counts(text.cast("binary"))


def rule_statistics(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids of ``docs`` with the struct column ``rule_counts``."""
    return docs.select(id_column, rule_counts(F.col(text)).alias("rule_counts"))


def shares(counts: pd.DataFrame) -> np.ndarray:
    """The forest's features: shares that do not depend on a text's length.

    Each share starts from a few imagined units without the trait, so that a
    short text does not stand out by one repeated line or capital letter.
    """
    words = counts["n_words"] + 20
    chars = counts["word_chars"] + 100
    return np.column_stack([
        chars / words,
        counts["n_symbols"] / chars,
        counts["n_upper"] / chars,
        counts["n_other"] / chars,
        counts["n_dup_lines"] / (counts["n_lines"] + 10),
        counts["n_repeat_words"] / words,
    ]).astype(np.float64)


@dataclass
class IsolationForest:
    """Random trees as flat arrays; one row per tree, one column per node of a full binary tree."""

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray
    expected: float

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, subsample: int = SUBSAMPLE, seed: int = 7) -> IsolationForest:
        """Grow ``trees`` trees, each over ``subsample`` rows drawn from ``rows``."""
        rng = np.random.default_rng(seed)
        size = min(subsample, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (depth + 1) - 1
        feature = np.full((trees, nodes), -1, np.int16)
        split = np.zeros((trees, nodes))
        length = np.zeros((trees, nodes))
        for tree in range(trees):
            todo = [(0, 0, rows[rng.choice(len(rows), size, replace=False)])]
            while todo:
                node, level, own = todo.pop()
                low, high = own.min(axis=0), own.max(axis=0)
                varied = np.flatnonzero(high > low)
                if level == depth or len(own) < 2 or not len(varied):
                    length[tree, node] = level + mean_path(len(own))
                    continue
                f = rng.choice(varied)
                at = rng.uniform(low[f], high[f])
                left = own[:, f] <= at
                feature[tree, node], split[tree, node] = f, at
                todo += [(2 * node + 1, level + 1, own[left]), (2 * node + 2, level + 1, own[~left])]
        return cls(feature, split, length, mean_path(size))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, between 0 and 1; short paths give high scores."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, split, length in zip(self.feature, self.split, self.length):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                right = rows[each, np.maximum(feature[node], 0)] > split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        return 2.0 ** (-total / (len(self.feature) * max(self.expected, 1e-9)))


def mean_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary search tree of ``n`` rows."""
    if n < 2:
        return 0.0
    return 2.0 * (np.log(n - 1) + np.euler_gamma) - 2.0 * (n - 1) / n


@dataclass
class Rules:
    """A fitted forest and the score above which it rejects a text."""

    forest: IsolationForest | None
    threshold: float

    def verdict(self, spark: SparkSession, counts: Column) -> Column:
        """A struct of ``anomaly_score``, ``base_failed`` and ``kept`` for a column of rule counts.

        The base rules reject texts of fewer than 50 words, and those with more
        than half of their words in repeated three-word windows.
        """
        words, repeated = counts["n_words"], counts["n_repeat_words"]
        failed = (words < 50) | (100 * repeated > 50 * words)
        score = anomaly_score(spark, self.forest, counts)
        kept = ~failed & (score <= self.threshold)
        return F.struct(score.alias("anomaly_score"), failed.alias("base_failed"), kept.alias("kept"))


def fit_rules(stats: DataFrame, labels: DataFrame, by: str = "doc_id", label: str = "quality") -> Rules:
    """Fit a forest to a sample of ``stats`` and set its threshold from all labelled rows."""
    forest = fit_forest(stats, by)
    score = anomaly_score(stats.sparkSession, forest, F.col("rule_counts"))
    labelled = stats.join(labels.select(by, F.col(label).alias("label")), by).select("label", score.alias("anomaly_score"))
    return Rules(forest, calibrate(labelled, "label"))


def fit_forest(stats: DataFrame, by: str = "doc_id", trees: int = TREES, subsample: int = SUBSAMPLE) -> IsolationForest | None:
    """A forest over about ``trees * subsample`` rows of ``stats``, drawn by the hash of ``by``; None if there are none."""
    share = min(1.0, trees * subsample / max(stats.count(), 1))
    draw = F.xxhash64(by, "rule_counts")
    sample = stats.select("rule_counts.*", draw.alias("draw")).where(F.pmod(draw, F.lit(2**40)) <= int(share * 2**40)).toPandas()
    rows = shares(sample.sort_values(["draw", *COUNTS]))
    return IsolationForest.fit(rows, trees, subsample) if len(rows) else None


def anomaly_score(spark: SparkSession, forest: IsolationForest | None, counts: Column) -> Column:
    """The forest's score of each row of counts; zero without a forest."""
    if forest is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def score(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(shared.value.score(shares(counts)))

    return score(counts)


def calibrate(scored: DataFrame, label: str) -> float:
    """The score that best separates label 1 (good) from label 0.

    It maximizes the share of bad rows above it less ``GOOD_WEIGHT`` times the
    share of good rows above it, and lies midway between the scores that it parts. The scores are counted in steps of 0.001, so the driver
    gets at most a thousand rows. Infinity if either label is missing.
    """
    steps = (
        scored.where(F.col(label).isin(0, 1))
        .groupBy(F.round("anomaly_score", 3).alias("score"))
        .agg(F.sum(label).alias("good"), F.sum(1 - F.col(label)).alias("bad"))
        .orderBy("score").toPandas()
    )
    if not len(steps) or not steps["good"].sum() or not steps["bad"].sum():
        return float("inf")
    gain = GOOD_WEIGHT * steps["good"].cumsum() / steps["good"].sum() - steps["bad"].cumsum() / steps["bad"].sum()
    best = gain.idxmax()
    return float(steps["score"].iloc[best : best + 2].mean())
