"""URL verdicts from written rules, and from rules mined for the urls that none of them fits.

A written rule names a host, which stands for its subdomains too, and the start of a path;
the longest that fits decides. Those decisions are the labels for mining: FP-growth finds
the combinations of url tokens that go with a verdict, and rules below a support or
confidence are dropped. Each mined rule is filed under its rarest token, so that a url is
held only against the rules whose rarest token it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.session import materialize
from scorewright.sources.tables import read_table

#: (host, start of the path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
VERDICT = "verdict="


def url_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with host (A-Z lower-cased) and path; both empty without ``://`` or for null."""
    parts = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": host, "path": F.regexp_extract(url, parts, 2)})


def apply_rules(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` (host, path) with the longest rule that fits, as text, and its verdict."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    rule = verdict = F.lit(None).cast("string")
    for host, path, decision in reversed(ordered):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        rule = F.when(fits, F.lit(host + path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return pages.withColumns({"rule": rule, "rule_verdict": verdict})


def url_tokens(pages: DataFrame) -> DataFrame:
    """``pages`` with the distinct tokens of host and path: each label of the host, and each
    part of the path with digits as one sign."""
    labels = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(F.regexp_replace("path", r"[0-9]+", "#"), "[/.]"), lambda x: F.concat(F.lit("path:"), x))
    both = F.filter(F.array_distinct(F.concat(labels, parts)), lambda x: F.length(x) > 5)
    return pages.withColumn("tokens", both)


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """(antecedent, mined_verdict, confidence, support) from rows with tokens and a verdict."""
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), F.col("rule_verdict")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    decides = F.startswith(F.col("consequent")[0], F.lit(VERDICT))
    return model.associationRules.filter(decides).select(
        "antecedent", F.substring_index(F.col("consequent")[0], "=", -1).alias("mined_verdict"), "confidence", "support"
    )


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, min_support: float = 0.01, min_confidence: float = 0.7, default: str = "allow") -> DataFrame:
    """One row per row of ``urls`` (page_id, url): page_id, host, path, rule, verdict.

    Where no written rule fits, the mined rule of highest confidence, then support, decides,
    and ``default`` where none fits either, or where there was nothing to learn from. Null
    urls and urls without ``://`` have an empty host and path. Repeated rows are judged alike.
    """
    judged = materialize(url_tokens(apply_rules(url_parts(urls.select("page_id", "url")), rules)).drop("url"))
    labelled = judged.filter(F.col("rule_verdict").isNotNull())
    open_urls = judged.filter(F.col("rule_verdict").isNull()).select("tokens").distinct()
    if labelled.isEmpty():
        return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", F.lit(default)).alias("verdict"))
    mined = materialize(mine_rules(labelled, min_support, min_confidence))

    frequency = labelled.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    filed = (
        mined.select("*", F.explode("antecedent").alias("token"))
        .join(frequency, "token")
        .groupBy("antecedent", "mined_verdict", "confidence", "support")
        .agg(F.min(F.struct("n", "token")).alias("rarest"))
        .withColumn("token", F.col("rarest.token"))
    )
    fitting = (
        open_urls.select("tokens", F.explode("tokens").alias("token"))
        .join(filed, "token")
        .filter(F.size(F.array_except("antecedent", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "support", F.size("antecedent").alias("width"), "mined_verdict")).alias("best"))
        .select("tokens", F.col("best.mined_verdict").alias("mined_verdict"))
    )
    return judged.join(fitting, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", "mined_verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to keep, judged by their url alone."""
    return judge_urls(read_table(spark, folder, "pages"))
