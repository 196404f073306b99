"""URL filter: host and path rules, and gradient-boosted trees for the rest.

The most specific rule decides a URL that any rule fits. Those URLs are also
the labelled examples from which boosted trees learn, so that URLs without a
rule are judged by how they look: length, depth, digits, entropy, parameters
and how often others with their host's last label are blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Decides URLs of ``host`` and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"), Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/"))
#: About so many labelled URLs are enough to fit the trees; more are sampled.
TRAINING_ROWS = 20_000
#: URLs that a suffix's share of blocked ones is smoothed with.
PRIOR_WEIGHT = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("length", "host_length", "depth", "host_depth", "digit_ratio", "hyphens", "parameters", "entropy", "suffix_blocked")


def with_rules(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``url``, its ``host`` and ``path``, and the longest fitting
    ``rule`` with its verdict as ``ruled``; null where none fits."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    split = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")).select(
        "page_id", "url", F.translate(F.regexp_extract("url", parts, 1), UPPER, LOWER).alias("host"), F.regexp_extract("url", parts, 2).alias("path"))

    def fits(rule: Rule) -> Column:
        host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        return F.when(host & F.startswith("path", F.lit(rule.path)), F.struct(
            F.lit(len(rule.host + rule.path)).alias("size"), F.lit(len(rule.host)).alias("host_size"),
            F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))

    best = F.array_max(F.array(*map(fits, rules)))
    return split.withColumn("best", best).select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruled"))


def with_features(urls: DataFrame) -> DataFrame:
    """Add :data:`FEATURES` to the output of :func:`with_rules`."""
    def count(text: str, pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    size = F.greatest(F.length("url"), F.lit(1))
    shares = F.transform(F.array_distinct(F.split("url", "")), lambda c: (F.length("url") - F.length(F.replace("url", c, F.lit("")))) / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    suffix = F.element_at(F.split("host", r"\."), -1)
    blocked = urls.where("ruled IS NOT NULL").groupBy(suffix.alias("suffix")).agg(
        F.count("*").alias("n"), F.sum((F.col("ruled") == BLOCK).cast("double")).alias("blocked"))
    share = (F.coalesce("blocked", F.lit(0.0)) + PRIOR_WEIGHT / 2) / (F.coalesce("n", F.lit(0)) + PRIOR_WEIGHT)
    return urls.withColumn("suffix", suffix).join(blocked, "suffix", "left").select(
        *urls.columns, F.length("url").alias("length"), F.length("host").alias("host_length"),
        count("path", "/").alias("depth"), count("host", r"\.").alias("host_depth"), (count("url", "[0-9]") / size).alias("digit_ratio"),
        count("url", "-").alias("hyphens"), count("url", "[?&=]").alias("parameters"), entropy.alias("entropy"), share.alias("suffix_blocked"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``, the
    trees' probability that the URL should be blocked, for each row.

    A null URL, or one without ``://``, has an empty host and path and is left
    to the trees. Where the rules label no URL, or all alike, there is nothing
    to learn: the one verdict they gave, or else ``allow``, holds for all.
    """
    urls = with_features(with_rules(pages, rules))
    seen = {r["ruled"]: r["count"] for r in with_rules(pages, rules).where("ruled IS NOT NULL").groupBy("ruled").count().collect()}
    if len(seen) < 2:
        only = next(iter(seen), ALLOW)
        return urls.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit(only)).alias("verdict"), F.lit(float(only == BLOCK)).alias("score"))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(urls)
    examples = (assembled.where("ruled IS NOT NULL").where(F.pmod(F.xxhash64("page_id", "url"), F.lit(sum(seen.values()))) < training_rows)
                .select("features", (F.col("ruled") == BLOCK).cast("double").alias("label")))
    trees = GBTClassifier(maxIter=20, maxDepth=4, seed=1, cacheNodeIds=False).fit(examples)
    blocked = vector_to_array("probability")[1]
    return trees.transform(assembled).select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(blocked > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"), blocked.alias("score"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read_table(spark, root, "pages"))
