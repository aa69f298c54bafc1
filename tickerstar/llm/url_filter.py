"""Filter URLs with allowlist and blocklist rules, falling back to mined association rules."""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession

from tickerstar.functions.sql import exprs, quoted
from tickerstar.llm.frames import settle
from tickerstar.llm.words import ascii_lower, extract_words
from tickerstar.operators.sets import union_all
from tickerstar.operators.skew import lookup

ALLOW, BLOCK = "allow", "block"
MINED_RULES_SCHEMA = "antecedent array<string>, verdict string, confidence double, support bigint, rarest string"

# Captures the host, path and query after the first `://`.
_URL = quoted(r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)")
_HOST = f"coalesce({ascii_lower(f'regexp_extract(url, {_URL}, 1)')}, '')"
_PATH = f"coalesce(regexp_extract(url, {_URL}, 2), '')"
_QUERY = f"coalesce(regexp_extract(url, {_URL}, 3), '')"
# A token is a word prefixed with its URL component, such as `host:casino`.
_TOKENS = "array_distinct(concat({}))".format(
    ", ".join(
        f"transform({extract_words(component)}, word -> concat('{name}:', word))"
        for name, component in {"host": _HOST, "path": _PATH, "query": _QUERY}.items()
    )
)
_EXPLODE_SUBSETS = (
    "explode(transform(antecedent, item -> array_remove(antecedent, item))) AS shorter"
)


def host_contains_any(words: Iterable[str]) -> str:
    """Build a SQL predicate for whether the host of `url` contains any of the lowercase words."""
    return f"arrays_overlap({extract_words(_HOST)}, array({', '.join(map(quoted, words))}))"


def create_listed_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of `host`, `path` and `verdict`. Long lists can be read from files instead."""
    schema = pa.schema(dict.fromkeys(("host", "path", "verdict"), pa.string()))
    rows = [dict(zip(schema.names, rule)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns `page_id`, `host`, `path`, the listed `rule`, `verdict` and the applied `mined_rule`.

    A listed rule matches its host and all subdomains by path prefix, and the longest match takes
    precedence. If none matches, the highest-confidence mined rule whose tokens all occur in the URL
    applies, falling back to `default`. Ties between rules resolve to `block`.

    A null URL, or one without `://`, has an empty host and path and no tokens. Every row is
    returned and classified by its URL alone, even if its id is null or duplicated.
    """
    page_urls = pages.selectExpr("page_id", "coalesce(url, '') AS url")
    urls = settle(page_urls.select("url").distinct())
    verdicts = apply_listed_rules(urls, listed_rules).join(
        _apply_mined_rules(urls, mined_rules), "url", "full"
    )
    # Materialize the verdicts so Spark can split join partitions skewed by a very frequent URL.
    return page_urls.join(settle(verdicts), "url", "left").selectExpr(
        "page_id",
        f"{_HOST} AS host",
        f"{_PATH} AS path",
        "rule",
        f"coalesce(verdict, mined.verdict, {quoted(default)}) AS verdict",
        "IF(rule IS NULL, array_join(mined.antecedent, ' '), NULL) AS mined_rule",
    )


def apply_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return `url`, `rule` and `verdict` for each distinct `url` that matches a listed rule.

    A rule without a host or a verdict is skipped, and one without a path matches every path.
    """
    rules = listed_rules.filter("host <> '' AND verdict IS NOT NULL").selectExpr(
        f"{ascii_lower('host')} AS domain", "coalesce(path, '') AS prefix", "verdict"
    )
    max_depth = rules.agg(
        *exprs(r"coalesce(max(size(split(domain, '\\.'))), 1)")
    ).first()[0]
    domains_expr = (
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    parsed = urls.selectExpr("url", f"{_HOST} AS host", f"{_PATH} AS path")
    candidates = parsed.selectExpr(
        "url", "path", f"explode(array_distinct({domains_expr})) AS domain"
    )
    return (
        lookup(candidates, rules, ["domain"], "inner", salt_by=["url"])
        .filter("startswith(path, prefix)")
        .selectExpr("url", "verdict", "concat(domain, prefix) AS rule")
        .groupBy("url")
        .agg(*exprs("max(struct(length(rule), verdict, rule)) AS best"))
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.001,
    min_urls: int = 8,
    min_confidence: float = 0.9,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine association rules from rows of `url` and `verdict`, returned as `MINED_RULES_SCHEMA`.

    A rule must be supported by a `min_support` fraction, and at least `min_urls`, of the distinct
    labelled URLs. It is pruned if its confidence is no higher than with one token removed.

    A URL's basket contains all its frequent tokens, with tokens that always co-occur merged into one
    item. FP-growth enumerates every frequent itemset, which is exponential in the basket size. If any
    basket has more than `basket_tokens` items, level-wise mining is used instead and gives the same
    rules. Rows with a null are skipped, duplicates count once, and a URL with both verdicts counts
    for both.
    """
    spark = labelled_urls.sparkSession
    examples = labelled_urls.filter(
        f"url IS NOT NULL AND verdict IN ('{ALLOW}', '{BLOCK}')"
    )
    examples = settle(examples.select("url", "verdict").distinct())
    n_examples = examples.count()
    min_count = max(ceil(min_support * n_examples), min_urls)
    if n_examples < min_count:
        return spark.createDataFrame([], MINED_RULES_SCHEMA)

    url_tokens = examples.selectExpr("url", "verdict", f"explode({_TOKENS}) AS token")
    frequent_tokens = _find_frequent_tokens(url_tokens, min_count)
    baskets = settle(
        lookup(url_tokens, frequent_tokens, ["token"], "inner", salt_by=["url"])
        .groupBy("url", "verdict")
        .agg(*exprs("array_sort(collect_set(item)) AS items"))
        .select("items", "verdict")
    )
    n_baskets, max_basket_size = baskets.agg(
        *exprs("count(*)", "max(size(items))")
    ).first()
    if n_baskets < min_count:
        return spark.createDataFrame([], MINED_RULES_SCHEMA)

    if max_basket_size <= basket_tokens:
        rules = _mine_with_fp_growth(baskets, n_baskets, min_count, min_confidence)
    else:
        rules = _mine_levelwise(baskets, min_count, min_confidence)
    rules = _expand_items_to_tokens(
        settle(_prune_rules(settle(rules))), frequent_tokens
    )
    return settle(_with_rarest_token(rules, frequent_tokens))


def _find_frequent_tokens(url_tokens: DataFrame, min_count: int) -> DataFrame:
    """Return each frequent `token`, `n_urls` and `item`, the smallest token with the same URL set."""
    hash_exprs = ", ".join(
        f"bit_xor(xxhash64({seed}, url, verdict))" for seed in (0, 1)
    )
    token_counts = url_tokens.groupBy("token").agg(
        *exprs("count(*) AS n_urls", f"array({hash_exprs}) AS holders")
    )
    item_expr = "min(token) OVER (PARTITION BY n_urls, holders) AS item"
    return settle(
        token_counts.filter(f"n_urls >= {min_count}").selectExpr(
            "token", "n_urls", item_expr
        )
    )


def _mine_with_fp_growth(
    baskets: DataFrame, n_baskets: int, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine all rules that meet the support and confidence thresholds using FP-growth."""
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets, minConfidence=min_confidence
    )
    model = fp_growth.fit(baskets.selectExpr("array_append(items, verdict) AS items"))
    return model.associationRules.filter(
        f"consequent[0] IN ('{ALLOW}', '{BLOCK}')"
    ).selectExpr(
        "array_sort(antecedent) AS antecedent",
        "consequent[0] AS verdict",
        "confidence",
        f"CAST(round(support * {n_baskets}) AS bigint) AS support",
    )


def _mine_levelwise(
    baskets: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine frequent, confident rules with no redundant items, one antecedent length at a time.

    An item is redundant if removing it adds no counterexamples. It cannot increase the confidence
    of that rule or any extension of it, so those would all be pruned and need not be counted.
    """
    unpivot_expr = (
        f"stack(2, '{ALLOW}', n_allowed, n_blocked, '{BLOCK}', n_blocked, n_allowed)"
    )
    verdict_sums = exprs("sum(n_allowed) AS n_allowed", "sum(n_blocked) AS n_blocked")
    # Each row is a candidate itemset from a basket, with the later items that can extend it.
    candidates = baskets.selectExpr(
        "CAST(array() AS array<string>) AS antecedent",
        "items AS later",
        f"IF(verdict = '{ALLOW}', 1, 0) AS n_allowed",
        f"IF(verdict = '{BLOCK}', 1, 0) AS n_blocked",
    )
    levels: list[DataFrame] = []
    while True:
        candidates = settle(
            candidates.filter("size(later) > 0")
            .groupBy("antecedent", "later")
            .agg(*verdict_sums)
        )
        candidates = candidates.selectExpr(
            "*", "posexplode(later) AS (at, item)"
        ).selectExpr(
            "array_append(antecedent, item) AS antecedent",
            "slice(later, at + 2, size(later)) AS later",
            "n_allowed",
            "n_blocked",
        )
        itemset_counts = candidates.groupBy("antecedent").agg(*verdict_sums)
        rules = itemset_counts.selectExpr(
            "antecedent", f"{unpivot_expr} AS (verdict, support, n_against)"
        )
        rules = rules.filter(f"support >= {min_count}")
        levels.append(
            settle(_filter_minimal_rules(rules, levels[-1]) if levels else rules)
        )
        extendable = levels[-1].filter("n_against > 0").select("antecedent")
        if extendable.isEmpty():
            break
        candidates = lookup(
            candidates,
            extendable.distinct(),
            ["antecedent"],
            "inner",
            salt_by=["later"],
        )
    confidence_expr = "support / (support + n_against) AS confidence"
    rules = union_all(levels).selectExpr(
        "antecedent", "verdict", confidence_expr, "support"
    )
    return rules.filter(f"confidence >= {min_confidence}D")


def _filter_minimal_rules(rules: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Keep rules where removing any item gives a `previous_level` rule with more counterexamples."""
    parent_rules = previous_level.selectExpr(
        "antecedent AS shorter", "verdict", "n_against AS rival"
    )
    return (
        rules.selectExpr("*", _EXPLODE_SUBSETS)
        .join(parent_rules, ["shorter", "verdict"])
        .groupBy(*rules.columns)
        .agg(*exprs("count_if(n_against < rival) AS n_useful"))
        .filter("n_useful = size(antecedent)")
        .drop("n_useful")
    )


def _prune_rules(rules: DataFrame) -> DataFrame:
    parent_rules = rules.selectExpr(
        "antecedent AS shorter", "verdict", "confidence AS rival"
    )
    return (
        rules.selectExpr("*", _EXPLODE_SUBSETS)
        .join(parent_rules, ["shorter", "verdict"], "left")
        .groupBy(*rules.columns)
        .agg(*exprs("coalesce(max(rival), 0) AS rival"))
        .filter("confidence > rival")
        .drop("rival")
    )


def _expand_items_to_tokens(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Expand each rule into token-level rules using the Cartesian product of its items' tokens."""
    max_length = rules.agg(*exprs("coalesce(max(size(antecedent)), 1)")).first()[0]
    tokens_by_item = frequent_tokens.groupBy("item").agg(
        *exprs("collect_list(token) AS tokens")
    )
    expanded = (
        rules.selectExpr("*", "explode(antecedent) AS item")
        .join(tokens_by_item, "item")
        .groupBy(*rules.columns)
        .agg(*exprs("collect_list(tokens) AS choices"))
    )
    token_columns = [f"pick_{i}" for i in range(max_length)]
    for i, column in enumerate(token_columns):
        expanded = expanded.selectExpr(
            "*", f"explode_outer(get(choices, {i})) AS {column}"
        )
    antecedent_expr = (
        f"array_sort(array_compact(array({', '.join(token_columns)}))) AS antecedent"
    )
    return expanded.selectExpr(antecedent_expr, "verdict", "confidence", "support")


def _with_rarest_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    rule_tokens = rules.selectExpr("*", "explode(antecedent) AS token").join(
        frequent_tokens, "token"
    )
    return rule_tokens.groupBy(*rules.columns).agg(
        *exprs("min(struct(n_urls, token)).token AS rarest")
    )


def _apply_mined_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    best_rule_expr = "max(struct(confidence, verdict, support, antecedent)) AS mined"
    return _match_rules(urls, mined_rules).groupBy("url").agg(*exprs(best_rule_expr))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match URLs to rules using an inverted index keyed by each rule's rarest token."""
    url_tokens = urls.selectExpr("*", f"{_TOKENS} AS tokens")
    url_tokens = url_tokens.selectExpr("*", "explode(tokens) AS rarest")
    candidates = lookup(url_tokens, rules, ["rarest"], "inner", salt_by=["url"])
    return candidates.filter(
        "forall(antecedent, token -> array_contains(tokens, token))"
    )
