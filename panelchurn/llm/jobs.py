"""The text operators over whole tables, each with its production settings.

Every job takes (spark, folder); the folder holds the tables ``documents``,
``pages``, ``labels``, ``benchmark`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelchurn.llm import (
    bpe,
    decontaminate,
    fill_in_middle,
    license_scan,
    line_dedup,
    quality_rules,
    quality_votes,
    secret_scan,
    simhash,
    suffix_lm,
    url_filter,
    whitening,
)
from panelchurn.sources import table_path
from panelchurn.sources.storage import ensure_checkpoint_dir


#: Verdicts for parts of the web: host and path start.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Score from which a text counts as good.
GOOD_SCORE = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC of its id's text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def fit_quality_rules(spark: SparkSession, folder: str, docs: DataFrame) -> tuple[DataFrame, quality_rules.Rules]:
    """The stored rule counts of ``docs``, and rules calibrated on those with a quality label."""
    ensure_checkpoint_dir(spark)
    stats = quality_rules.rule_statistics(docs).checkpoint()
    return stats, quality_rules.fit_rules(stats, read(spark, folder, "labels"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind the decision."""
    stats, rules = fit_quality_rules(spark, folder, read(spark, folder, "documents"))
    judged = stats.withColumn("verdict", rules.verdict(spark, F.col("rule_counts")))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"rule_counts.{c}" for c in counts), "verdict.*")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the bytes they decode to."""
    vocabulary = bpe.Vocabulary(spark, bpe.default_ranks())
    coded = read(spark, folder, "documents").select("doc_id", vocabulary.round_trip(F.col("text")).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their edit distance."""
    return decontaminate.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of texts that differ in 3 bits at most, by 3-word shingles."""
    ensure_checkpoint_dir(docs.sparkSession)
    return simhash.near_duplicate_groups(simhash.fingerprints(docs, shingle=3).checkpoint(), radius=3)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its group of near duplicates."""
    return near_duplicates(read(spark, folder, "documents")).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to others that hold them too, and a digest of what stays."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return kept.select("doc_id", "line_dedup.*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that decides it, if any."""
    return url_filter.judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learnt from the labelled ones outside the held-out fold."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    voters = quality_votes.fit_voters(docs, labels.where(fold() != 0))
    scored = docs.select("doc_id", (fold() == 0).alias("held_out"), quality_votes.quality_score(spark, voters, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document, learnt from the documents outside the held-out fold."""
    return suffix_lm.score_texts(read(spark, folder, "documents"), fold() == 1)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences whose notice or text stands in a document, with the share of its wording found."""
    return license_scan.find_licenses(read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of likely secrets in each document, with counts by kind and a digest of those that patterns find."""
    found = secret_scan.find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    # Spark passes the place in the array to a function's second parameter, so the ranks are taken out first.
    ranks = F.transform("secrets", lambda s: s["rank"])
    of_kind = [
        (F.size("secrets") - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{kind}")
        for k, kind in enumerate(secret_scan.KINDS)
    ]
    base = F.filter("secrets", lambda s: s["rank"] < len(secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *of_kind, F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"))


def middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged to fill in its middle, with digests of the result and of the text restored from it."""
    arranged = fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id"))
    docs = read(spark, folder, "documents").select("doc_id", arranged.alias("fim"))
    restored = fill_in_middle.restore(F.col("fim.text"), F.col("fim.form"))
    return docs.select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.col("fim.sha256").alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and component: its whitened value, with the exact spread of the embedding.

    The deviation is null where it has no room in 64 bits.
    """
    ensure_checkpoint_dir(spark)
    vectors, fitted = whitening.fit(read(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    size = len(fitted.explained) if fitted else 0
    white = fitted.apply(F.col("embedding")) if size else F.lit(None).cast(whitening.WHITENED)
    rows = vectors.select("vec_id", white.alias("white")).checkpoint()
    error = rows.agg(whitening.identity_error(F.col("white.components"), size)).first()[0] if size else None
    explained = F.array(*map(F.lit, fitted.explained)) if size else F.array().cast("array<double>")
    return rows.select("vec_id", "white.deviation", F.posexplode("white.components").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count if fitted else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
