"""URL filtering by policy rules and by association rules mined from labelled URLs.

Policy rules name a host and a path prefix and decide every URL below them. URLs that no
policy rule reaches are judged by combinations of URL tokens that frequent-pattern mining
found to go with one verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = ("allow", "block")


@dataclass(frozen=True)
class PolicyRule:
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """The host after the first ``://``, ASCII letters lower-cased; empty when there is none."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, up to the query or fragment; empty when there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def policy_match(host: Column, path: Column, rules: list[PolicyRule]) -> Column:
    """The longest policy rule that fits, as a struct (rule, verdict), or null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: labels of its host, and words of its path by place."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.filter(F.split(F.translate(path, UPPER, LOWER), "[/._-]+"), lambda x: x != "")
    words = F.transform(parts, lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    return F.array_distinct(F.concat(labels, words))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float,
               min_examples: int) -> DataFrame:
    """Mines rules ``tokens -> verdict`` from rows of (tokens, verdict).

    A rule needs the share ``min_support`` of all rows and ``min_examples`` rows behind it.

    Returns rule_tokens, verdict, confidence, support and ``index_token``, the rule's rarest
    token. Rules that do not beat their verdict's overall share (lift of at most 1) go.
    """
    marked = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    support = min(1.0, max(min_support, min_examples / max(labelled.count(), 1)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(marked)
    counts = (model.freqItemsets.where(F.size("items") == 1)
              .select(F.get("items", F.lit(0)).alias("index_token"), F.col("freq").alias("token_count")))
    rules = (model.associationRules
             .where(F.get("consequent", F.lit(0)).startswith("verdict:") & (F.col("lift") > 1))
             .select(F.sort_array("antecedent").alias("rule_tokens"),
                     F.substring_index(F.get("consequent", F.lit(0)), ":", -1).alias("verdict"),
                     "confidence", "support"))
    rare = (rules.select("*", F.explode("rule_tokens").alias("index_token")).join(counts, "index_token")
            .groupBy("rule_tokens", "verdict", "confidence", "support")
            .agg(F.min_by("index_token", F.struct("token_count", "index_token")).alias("index_token")))
    return rare


def judge_urls(pages: DataFrame, policy: list[PolicyRule], min_support: float = 0.002,
               min_confidence: float = 0.9, min_examples: int = 5, default: str = "allow") -> DataFrame:
    """Adds host, path, rule, verdict and learned_rule to ``pages``, by their ``url``.

    ``policy`` decides first; the URLs it decides are the labelled examples from which the
    token rules are mined. Of the mined rules whose tokens a URL holds, the most confident
    wins, then the best supported. ``default`` is the verdict where nothing applies, as for
    null URLs. Columns of ``pages`` with those names are replaced.
    """
    new = ["host", "path", "rule", "verdict", "learned_rule"]
    url = F.col("row.url")
    rows = pages.select(F.struct("*").alias("row")).select(
        "row", url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("policy", policy_match(F.col("host"), F.col("path"), policy))
    tokens = url_tokens(F.col("host"), F.col("path")).alias("tokens")
    rules = mine_rules(rows.where("policy is not null").select(tokens, "policy.verdict"),
                       min_support, min_confidence, min_examples)
    # Each distinct open URL is looked up once, by the rarest token of every rule.
    open_urls = rows.where("policy is null and host != ''").select("host", "path").distinct()
    hits = (open_urls.select("host", "path", tokens)
            .select("*", F.explode("tokens").alias("index_token"))
            .join(rules, "index_token")
            .where(F.size(F.array_except("rule_tokens", "tokens")) == 0))
    best = F.max_by(F.struct("verdict", "rule_tokens"),
                    F.struct("confidence", "support", "verdict", "rule_tokens"))
    learned = hits.groupBy("host", "path").agg(best.alias("learned"))
    return (rows.join(learned, ["host", "path"], "left").select(
        *[F.col("row")[c].alias(c) for c in pages.columns if c not in new],
        "host", "path", F.col("policy.rule").alias("rule"),
        F.coalesce("policy.verdict", "learned.verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("policy").isNull(), F.col("learned.rule_tokens")).alias("learned_rule")))
