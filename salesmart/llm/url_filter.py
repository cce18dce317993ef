"""URL filter: explicit rules first, then logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import SharedTables

# URLs that the classifier learns from at most (about): a classifier of this size gains nothing from more.
TRAINING_URLS = 20_000
FEATURES = 2 ** 14
GRAM = 4


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``? #`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def with_rule(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``pages(host, path)`` with ``rule`` and ``ruled``, the verdict of the longest rule that fits.

    A rule ``(verdict, host, path)`` fits its host and all subdomains if the
    path starts with the rule's. Of rules of one length, the longer host wins.
    """
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, ruled = F.when(fits, host + path).otherwise(rule), F.when(fits, verdict).otherwise(ruled)
    return pages.withColumn("rule", rule).withColumn("ruled", ruled)


def with_features(pages: DataFrame) -> DataFrame:
    """Hashed n-grams of the characters of host and path, each kept apart by a mark at its start."""
    letters = pages.withColumn("_chars", F.split(F.concat(F.lit("^"), "host", F.lit(">"), "path", F.lit("$")), ""))
    grams = NGram(n=GRAM, inputCol="_chars", outputCol="_grams").transform(letters)
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="features").transform(grams)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], training: int = TRAINING_URLS) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` and ``block_chance`` of every ``url``.

    Where no rule fits, a logistic regression decides that was trained on a
    bounded sample of the URLs that have a rule. ``block_chance`` is its
    estimate for every URL. Without URLs of both verdicts to learn from, the chance
    is the share of blocked ones (0 without any). A null or malformed URL has
    an empty host and path and is judged like any other.
    """
    pages = with_rule(pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))), rules)
    seen = {r["ruled"]: r["count"] for r in pages.where("ruled is not null").groupBy("ruled").count().collect()}
    blocked, known = seen.get("block", 0), sum(seen.values())
    if 0 < blocked < known:
        chance = F.pmod(F.xxhash64("host", "path"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, training / known))
        # all tasks look for the sample, which is stored before few of them fit the model to it
        sample = SharedTables(pages.sparkSession).keep(pages.where(F.col("ruled").isNotNull() & chance).select("host", "path", "ruled"))
        sample = with_features(sample).select("features", (F.col("ruled") == "block").cast("double").alias("label"))
        model = LogisticRegression(maxIter=30, regParam=1e-3).fit(sample.coalesce(8))
        judged = model.transform(with_features(pages))
        judged = judged.withColumn("block_chance", vector_to_array("probability")[1])
    else:
        judged = pages.withColumn("block_chance", F.lit(blocked / known if known else 0.0))
    learned = F.when(F.col("block_chance") > 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("ruled", learned)).select(
        *[c for c in pages.columns if c not in ("rule", "ruled", "verdict", "block_chance")],
        "rule", "verdict", "block_chance")
