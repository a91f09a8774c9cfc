"""Allowing and blocking of pages by their URLs.

Written rules name a host (with all its subdomains) and the beginning of a path; the longest fitting rule decides.  URLs
that no rule covers are judged by association: FP-growth finds combinations of URL tokens among the pages that the rules
have labelled, and combinations that nearly always go with one verdict are looked up through an index by token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rule (host and beginning of the path) and its verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: A combination counts when this share of the labelled pages has it and this share of those has the same verdict.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
MAX_TOKENS = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: every domain it lies in, and the words of its path with their depth; numbers are left out."""
    labels = F.split(host, "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, -i, i), ".")))
    words = F.filter(F.transform(F.split(path, "/"), lambda part, i: F.concat(F.lit("path"), i, F.lit(":"), part)),
                     lambda token: ~token.rlike(":$|:[0-9]"))
    return F.array_distinct(F.concat(domains, words))


def rule_verdicts(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits a URL and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        where, slash, start = text.partition("/")
        fits = ((host == where) | host.endswith("." + where)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def mined_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that go with one verdict, from rows ``(tokens, verdict)``: ``antecedent, verdict, confidence``.

    Their number is bounded by the support, not by the rows.  An empty input gives no combinations.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return (found.associationRules.where(F.size("antecedent") <= MAX_TOKENS)
            .where(F.col("consequent")[0].startswith("verdict:") & ~F.exists("antecedent", lambda t: t.startswith("verdict:")))
            .select("antecedent", F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "support"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, default: str = "allow",
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """A verdict for the ``url`` of every row: ``page_id, host, path, rule, verdict, confidence``.

    The longest fitting rule decides.  Elsewhere the mined combination of the highest confidence does (ties: more tokens,
    then ``block``), and ``default`` where none matches.  Null URLs and those without ``://`` have an empty host and
    path.  Equal rows get equal results; other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = rule_verdicts(F.col("host"), F.col("path"), rules)
    judged = parts.withColumn("rule", rule).withColumn("verdict", verdict)
    tokens = url_tokens(F.col("host"), F.col("path"))

    combinations = mined_rules(judged.where("rule is not null").select(tokens.alias("tokens"), "verdict"), min_support, min_confidence)
    index = combinations.select(F.explode("antecedent").alias("token"), F.size("antecedent").alias("size"),
                                F.xxhash64(F.array_sort("antecedent")).alias("combination"), "verdict", "confidence")
    # equal token lists are looked up once
    shapes = judged.where("rule is null").select(F.array_sort(tokens).alias("tokens")).distinct()
    matches = (shapes.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .groupBy("tokens", "combination", "size", "verdict", "confidence").agg(F.count("*").alias("found"))
               .where("found = size")
               .groupBy("tokens").agg(F.max(F.struct("confidence", "size", "verdict")).alias("best")))
    return (judged.withColumn("tokens", F.when(F.col("rule").isNull(), F.array_sort(tokens)))
            .join(matches, "tokens", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "best.verdict", F.lit(default)).alias("verdict"),
                    F.when(F.col("rule").isNull(), F.col("best.confidence")).alias("confidence")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that covers it and its verdict."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
