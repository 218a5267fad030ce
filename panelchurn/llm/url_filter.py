"""Allow or block web addresses: by rules where one fits, else by boosted trees on the address's form.

A rule names a host and a path start, like ``example.net/en/``. It fits the
host, its subdomains and all longer paths, and the longest rule that fits wins.
Addresses under a rule are the labelled examples from which the trees learn.

A null address, or one without ``://``, has an empty host and path. If the
labelled addresses are all allowed or all blocked, so are the others; without
any labelled address they are allowed. Everything is built from DataFrame
functions and MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelchurn.operators.joins import join_lookup
from panelchurn.sources.storage import ensure_checkpoint_dir

#: Labelled addresses that a fit reads, about.
SAMPLE = 50_000
TREES = 20
DEPTH = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("length", "host_length", "host_labels", "depth", "digit_share", "hyphens", "parameters", "entropy",
            "suffix_length", "suffix_share", "suffix_hosts")


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of the rules that fits, as its text; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + rule_host) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def entropy(text: Column) -> Column:
    """Shannon entropy of the text's characters in bits; 0 for an empty text."""
    size = F.length(text)

    def add(total: Column, char: Column) -> Column:
        share = (size - F.length(F.replace(text, char, F.lit("")))) / size
        return total - share * F.log2(share)

    chars = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return F.when(size > 0, F.aggregate(chars, F.lit(0.0), add)).otherwise(0.0)


def with_features(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``url`` and ``host``) plus the columns ``FEATURES``.

    A host's suffix is its last label. How many addresses and hosts share it is
    counted over all pages and given in powers of two: the trees shall tell
    common suffixes from rare ones, but not learn single suffixes by heart.
    """
    url = F.coalesce("url", F.lit(""))
    pages = pages.withColumn("suffix", F.substring_index("host", ".", -1))
    suffixes = pages.groupBy("suffix").agg(F.count("*").alias("pages"), F.approx_count_distinct("host").alias("hosts"))
    total = pages.count()
    joined = join_lookup(pages, suffixes, "suffix")
    return joined.select(
        *[c for c in pages.columns if c != "suffix"],
        F.length(url).alias("length"),
        F.length("host").alias("host_length"),
        (_count(F.col("host"), ".") + 1).alias("host_labels"),
        _count(path_of(F.col("url")), "/").alias("depth"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1))).alias("digit_share"),
        _count(F.col("host"), "-").alias("hyphens"),
        (_count(url, "&") + _count(url, "?")).alias("parameters"),
        entropy(url).alias("entropy"),
        F.length("suffix").alias("suffix_length"),
        F.round(F.log2(F.col("pages") / max(total, 1))).alias("suffix_share"),
        F.round(F.log2("hosts")).alias("suffix_hosts"),
    )


def fit_trees(labelled: DataFrame, label: str, sample: int = SAMPLE) -> GBTClassificationModel | float:
    """Boosted trees on about ``sample`` rows with ``features``, or the only label (0 if there are no rows)."""
    ensure_checkpoint_dir(labelled.sparkSession)
    counts = {row[0]: row[1] for row in labelled.groupBy(label).count().collect()}
    if len(counts) < 2:
        return float(next(iter(counts), 0))
    share = min(1.0, sample / sum(counts.values()))
    drawn = labelled.where(F.pmod(F.xxhash64("url"), F.lit(2**40)) <= int(share * 2**40))
    # Stored, as each round of the trees reads it again.
    drawn = drawn.select("features", label).checkpoint()
    return GBTClassifier(featuresCol="features", labelCol=label, maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=1).fit(drawn)


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) for each address.

    ``rules`` maps a rule's text to its verdict. Columns of ``pages`` with one of the new names are replaced.
    """
    new = ("url", "host", "path", "rule", "verdict")
    rows = pages.select(F.struct(*(F.col(c) for c in pages.columns)).alias("row"), F.col(url).alias("url"))
    rows = rows.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    rows = rows.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(rows))
    blocked = F.lit(0.0)
    for rule, verdict in rules.items():
        blocked = F.when(F.col("rule") == rule, float(verdict == "block")).otherwise(blocked)
    model = fit_trees(rows.where("rule is not null").select("url", "features", blocked.alias("blocked")), "blocked")
    judged = rows.withColumn("prediction", F.lit(model)) if isinstance(model, float) else model.transform(rows)
    is_blocked = F.when(F.col("rule").isNotNull(), blocked).otherwise(F.col("prediction")) == 1
    return judged.select(
        *(F.col("row")[c].alias(c) for c in pages.columns if c not in new[1:]), "host", "path", "rule",
        F.when(is_blocked, "block").otherwise("allow").alias("verdict"))
