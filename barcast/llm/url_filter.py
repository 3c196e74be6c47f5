"""URL filtering with manual allow/block rules, falling back to mined association rules.

Frequent token itemsets are mined with FP-growth for short URLs and Apriori for long ones. Each
candidate is then counted over all labelled URLs. Rules that have too little support or confidence,
or are made redundant by a shorter rule, are pruned. The rest go into an inverted index keyed by
their rarest token, so a URL is checked only against rules that share a token with it.
No Python runs on the executors.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.joins import broadcast_if_few
from barcast.session import materialize, get_parallelism

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")


@dataclass(frozen=True)
class MiningSettings:
    """Settings for association rule mining.

    A rule has up to `max_rule_tokens` tokens and must be supported by at least a `min_support`
    fraction of the distinct labelled URLs, and by no fewer than `min_urls`. FP-growth enumerates
    every frequent subset of a basket, so baskets longer than `basket_tokens` use Apriori instead,
    with the same result.
    """

    min_support: float = 0.002
    min_urls: int = 20
    min_confidence: float = 0.95
    max_rule_tokens: int = 3
    basket_tokens: int = 10


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path; both are empty for null or without `://`."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct alphabetic tokens, prefixed with `host:`, `path:` or `query:`."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1)

    def tokenize(prefix: str, component: Column) -> Column:
        tokens = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(
            F.array_distinct(tokens), lambda token: F.concat(F.lit(prefix), token)
        )

    return F.concat(
        *map(tokenize, ("host:", "path:", "query:"), (*host_and_path(url), query))
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, and the longest matching `rule` with its `verdict`.

    Ties go to the earlier rule. If no rule matches, `rule` and `verdict` are null.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return (
        pages.select("page_id", "url")
        .withColumns(dict(zip(("host", "path"), host_and_path(F.col("url")))))
        .withColumns({"rule": longest_match[0], "verdict": longest_match[1]})
    )


def mine_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine association rules from the `url` and `verdict` columns of `labelled`.

    The result is materialized and has `tokens`, `verdict`, `confidence`, `support` and the index
    `key`. Duplicate rows count once; verdicts other than allow and block are ignored.
    """
    examples = labelled.select("url", "verdict").filter(
        F.col("verdict").isin(ALLOW, BLOCK)
    )
    examples = materialize(examples.dropna().distinct())
    n_examples = max(examples.count(), 1)
    min_count = max(
        settings.min_urls, math.ceil(settings.min_support * n_examples - 1e-6), 1
    )

    count_exprs = F.count("*").alias("urls"), F.count_if(
        F.col("verdict") == BLOCK
    ).alias("blocked")
    n_urls = F.col("urls")
    n_blocked = F.col("blocked")
    exploded = examples.withColumn("token", F.explode(url_tokens(F.col("url"))))
    frequent_tokens = materialize(
        exploded.groupBy("token").agg(*count_exprs).filter(n_urls >= min_count)
    )
    # A token seen with only one verdict already has confidence 1, so no longer rule can improve it.
    mixed_tokens = broadcast_if_few(
        frequent_tokens.filter(n_blocked.between(1, n_urls - 1)), 50_000
    )
    baskets = materialize(
        exploded.join(mixed_tokens, "token")
        .groupBy("url", "verdict")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .drop("url")
    )
    candidates = materialize(
        _candidate_itemsets(baskets.select("tokens"), min_count, settings)
        .withColumn("token", F.explode("tokens"))
        .join(mixed_tokens, "token")
        .groupBy(F.col("tokens").alias("combination"))
        .agg(F.min_by("token", F.struct("urls", "token")).alias("key"))
    )
    itemset_counts = (
        baskets.groupBy("tokens")
        .agg(*count_exprs)
        .repartition(get_parallelism(labelled.sparkSession))
        .withColumn("key", F.explode("tokens"))
        .join(broadcast_if_few(candidates, 50_000), "key")
        .filter(F.size(F.array_except("combination", "tokens")) == 0)
        .groupBy(F.col("combination").alias("tokens"), "key")
        .agg(F.sum(n_urls).alias("urls"), F.sum(n_blocked).alias("blocked"))
    )
    singletons = frequent_tokens.withColumn(
        "tokens", F.array("token")
    ).withColumnRenamed("token", "key")
    support_count = F.when(F.col("verdict") == BLOCK, n_blocked).otherwise(
        n_urls - n_blocked
    )
    rules = materialize(
        itemset_counts.unionByName(singletons)
        .withColumn("verdict", F.explode(F.lit([ALLOW, BLOCK])))
        .withColumns(
            {
                "confidence": support_count / n_urls,
                "support": support_count / n_examples,
            }
        )
        .filter(
            (support_count >= min_count)
            & (F.col("confidence") >= settings.min_confidence)
        )
        .select("tokens", "verdict", "confidence", "support", "key")
    )
    redundant_rules = _join_matching_rules(rules, rules).filter(
        (F.size("mined.tokens") < F.size("tokens"))
        & (F.col("mined.verdict") == F.col("verdict"))
        & (F.col("mined.confidence") >= F.col("confidence"))
    )
    return materialize(rules.join(redundant_rules, ["tokens", "verdict"], "left_anti"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labelled: DataFrame | None = None,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` per row.

    A matching manual rule takes precedence. Otherwise the highest-confidence mined rule applies,
    with ties broken by higher support, then in favour of blocking. Unmatched URLs, including nulls,
    are allowed. Rules are mined from `labelled` or, if it is omitted, from the pages matched by
    manual rules. Duplicate rows and rows with null ids are classified like any other.
    """
    manual_results = apply_rules(pages, rules)
    mined_rules = mine_rules(manual_results if labelled is None else labelled, settings)
    unmatched_urls = (
        manual_results.filter(F.col("rule").isNull()).select("url").distinct()
    )
    best_matches = (
        _join_matching_rules(
            unmatched_urls.withColumn("tokens", url_tokens(F.col("url"))), mined_rules
        )
        .groupBy("url")
        .agg(F.max("mined").alias("mined"))
    )
    # Materializing makes this side a plain shuffle, so Spark can split partitions skewed by a URL.
    return manual_results.join(materialize(best_matches), "url", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("mined.tokens", " & ").alias("mined_rule"),
        "mined.confidence",
    )


def _candidate_itemsets(
    baskets: DataFrame, min_count: int, settings: MiningSettings
) -> DataFrame:
    """Return sorted itemsets of two or more `tokens`, including all in `min_count` or more baskets.

    Any itemset that frequent occurs in more than `long_threshold` long baskets or in at least
    `min_count - long_threshold` short ones.
    """
    is_long = F.size("tokens") > settings.basket_tokens
    n_long, n_short = baskets.agg(F.count_if(is_long), F.count_if(~is_long)).first()
    long_threshold = min(n_long, min_count // 2)
    candidates = baskets.limit(0)
    if n_short >= min_count - long_threshold:
        fp_growth = FPGrowth(
            itemsCol="tokens",
            minSupport=(min_count - long_threshold - 0.5) / n_short,
            numPartitions=get_parallelism(baskets.sparkSession),
        )
        itemsets = fp_growth.fit(baskets.filter(~is_long)).freqItemsets
        candidates = candidates.union(itemsets.select(F.sort_array("items")))
    if n_long > long_threshold:
        candidates = candidates.union(
            _apriori_itemsets(
                baskets.filter(is_long), long_threshold + 1, settings.max_rule_tokens
            )
        )
    return candidates.filter(F.size("tokens").between(2, settings.max_rule_tokens))


def _apriori_itemsets(baskets: DataFrame, min_count: int, max_tokens: int) -> DataFrame:
    """Mine sorted itemsets of up to `max_tokens` in `min_count` or more baskets, level by level."""
    basket_counts = baskets.groupBy(F.col("tokens").alias("basket")).agg(
        F.count("*").alias("urls")
    )
    prefixes = materialize(basket_counts).repartition(
        get_parallelism(baskets.sparkSession)
    )
    prefixes = prefixes.withColumn("tokens", F.array().cast("array<string>"))
    itemsets = baskets.limit(0)
    suffix = F.slice("basket", F.col("place") + 2, F.size("basket")).alias("basket")
    for _ in range(max_tokens):
        prefixes = prefixes.select("*", F.posexplode("basket").alias("place", "token"))
        prefixes = prefixes.select(
            suffix, "urls", F.array_append("tokens", F.col("token")).alias("tokens")
        )
        support_counts = prefixes.groupBy("tokens").agg(F.sum("urls").alias("urls"))
        frequent = materialize(
            support_counts.filter(F.col("urls") >= min_count).select("tokens")
        )
        if frequent.isEmpty():
            break
        prefixes = prefixes.join(
            broadcast_if_few(frequent, 50_000), "tokens", "left_semi"
        )
        itemsets = itemsets.union(frequent)
    return itemsets


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule (as `mined`) whose tokens are a subset of the row's `tokens`."""
    rule = F.struct("confidence", "support", "verdict", "tokens")
    rule_index = rules.select(F.col("key").alias("token"), rule.alias("mined"))
    return (
        df.withColumn("token", F.explode("tokens"))
        .join(broadcast_if_few(rule_index, 50_000), "token")
        .filter(F.size(F.array_except("mined.tokens", "tokens")) == 0)
    )
