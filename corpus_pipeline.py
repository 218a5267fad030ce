"""Cleans a corpus of documents for training and encodes it, stage by stage.

Each stage takes the documents that the stage before it kept, and ``run``
writes its result as Parquet in the shared checkpoint folder before the next
one reads it. A stopped run can so be looked at, and a lost executor repeats
one stage's tasks only. Rows without an id go through all stages like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelchurn.llm import bpe, decontaminate, jobs, line_dedup, quality_rules, simhash
from panelchurn.sources.storage import new_run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; they are calibrated on the labelled ones among ``docs``."""
    _, rules = jobs.fit_quality_rules(spark, sf_dir, docs)
    return docs.where(rules.verdict(spark, quality_rules.rule_counts(F.col("text")))["kept"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that at least five share; the one with the largest id keeps them."""
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.one_per_group(docs, jobs.near_duplicates(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, edited ones included."""
    return decontaminate.without_leaks(docs, jobs.read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids in place of its text, and whether they decode to it; columns of the new names give way."""
    vocabulary = bpe.Vocabulary(spark, bpe.default_ranks())
    others = [c for c in docs.columns if c not in ("text", "tokens", "n_tokens", "decodes")]
    coded = docs.select(F.struct(*others).alias("doc"), "text", vocabulary.round_trip(F.col("text")).alias("coded"))
    intact = F.col("coded.bytes") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select("doc.*", F.col("coded.ids").alias("tokens"), F.size("coded.ids").alias("n_tokens"), intact.alias("decodes"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the encoded documents."""
    folder = new_run_folder(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
