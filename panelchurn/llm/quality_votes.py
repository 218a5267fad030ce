"""Text quality by a vote of the most similar labelled texts.

A text's terms are its pairs of neighbouring bytes, with the words that it
repeats as one more term. Latent-semantic analysis of a bounded sample of
labelled texts (``SAMPLE`` at most) turns term weights into short vectors. The
sample's vectors go to all executors, where each text is compared with every
one of them, a block of texts at a time. The nearest ``NEIGHBOURS`` vote with
their similarity as weight.

Null and empty texts have no terms; they get the sample's share of good texts.
Without labelled texts every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from panelchurn.llm.quality_rules import repeated_words

SAMPLE = 4096
DIMENSIONS = 48
NEIGHBOURS = 15
#: Columns that the 65,536 byte pairs are hashed to; the last column counts repeats.
TERMS = 1024
BLOCK = 1024


def term_weights(text: bytes | None) -> np.ndarray:
    """The square root of each term's share of the text, so that the vector has length 1."""
    shares = np.zeros(TERMS + 1, np.float32)
    if not text or len(text) < 2:
        return shares
    octets = np.frombuffer(text, np.uint8).astype(np.uint32)
    pairs = (octets[:-1] << 8 | octets[1:]) * np.uint32(2654435761) >> np.uint32(22)
    shares[:TERMS] = np.bincount(pairs, minlength=TERMS) / len(pairs)
    words = text.split()
    twice = sum(a == b for a, b in zip(words, words[1:]))
    shares[TERMS] = (repeated_words(words) + 2 * twice) / max(len(words), 1)
    return np.sqrt(shares / shares.sum())


@F.arrow_udf(BinaryType())
def _weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([term_weights(t).astype(np.float32).tobytes() for t in texts.to_pylist()], pa.binary())


@dataclass
class Voters:
    """Latent vectors of labelled texts, with what is needed to place another text among them."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, weights: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> Voters:
        """Project term weights on the main axes of the sample."""
        mean = weights.mean(axis=0)
        values, axes = np.linalg.eigh(weights.T @ weights / len(weights) - np.outer(mean, mean))
        axes = axes[:, np.argsort(values)[::-1][:dimensions]].astype(np.float32)
        return cls(mean, axes, _unit((weights - mean) @ axes), labels.astype(np.float32))

    def score(self, weights: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of good labels among the nearest vectors, weighted by similarity."""
        likeness = _unit((weights - self.mean) @ self.axes) @ self.vectors.T
        k = min(neighbours, len(self.labels))
        nearest = np.argpartition(likeness, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(likeness, nearest, axis=1), 1e-6)
        score = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.where(weights.any(axis=1), score, self.labels.mean())


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_voters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "quality",
               text: str = "text", sample: int = SAMPLE) -> Voters | None:
    """Voters from at most ``sample`` of the ``labels`` rows, drawn by the hash of their ids; None without any."""
    drawn = (
        labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(id_column).agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64(id_column), id_column).limit(sample)
    )
    rows = (
        docs.select(id_column, F.col(text).cast("binary").alias("text")).join(F.broadcast(drawn), id_column)
        .select(id_column, "label", _weights("text").alias("weights")).toPandas().sort_values(id_column)
    )
    if not len(rows):
        return None
    return Voters.fit(np.frombuffer(b"".join(rows["weights"]), np.float32).reshape(len(rows), -1), rows["label"].to_numpy())


def quality_score(spark: SparkSession, voters: Voters | None, text: Column) -> Column:
    """Score between 0 and 1 for each text; higher means that a good label is likelier."""
    if voters is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(voters)

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.zeros(0)]
            for at in range(0, len(texts), BLOCK):
                block = np.stack([term_weights(t) for t in texts[at : at + BLOCK].to_pylist()])
                parts.append(shared.value.score(block))
            yield pa.array(np.clip(np.concatenate(parts), 0, 1), pa.float64())

    return score(text.cast("binary"))
