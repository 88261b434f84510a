"""Allow or block URLs with a rule list and mined association rules, using only Spark built-ins.

Pages have a `page_id` and a `url`. As with documents, rows with a null id are dropped, and duplicate
ids are resolved by keeping the greatest URL.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.llm.corpus import literal_table, lookup, deduplicate_by_key
from fiscalake.llm.rolling import ascii_lower
from fiscalake.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

LISTED_RULES_SCHEMA = "verdict string, host string, path string"
MINED_RULES_SCHEMA = "antecedent array<array<string>>, verdict string, confidence double, support double, rarest array<string>"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_VERDICT_PREFIX = "verdict:"

# Sample size for estimating the frequent itemset count, in 64-bit bitmap words (one bit per basket).
_SAMPLE_WORDS = 32


class TooManyItemsetsError(ValueError):
    """Raised when the URL tokens form too many frequent itemsets to mine in a reasonable time."""


def apply_rule_list(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each page's `host` and `path`, and the matching `rule` and `verdict` from `rules` (`LISTED_RULES_SCHEMA`).

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, with ties
    going to block rules; `rule` and `verdict` are null if none matches. A URL that is null or has no `://`
    gets an empty host and path. Rules containing a null are ignored.
    """
    pages = deduplicate_by_key(pages.select("page_id", "url"), "page_id", "url")
    pages = pages.withColumns({"host": ascii_lower(_part(1)), "path": _part(2)})
    rules = rules.select(
        "verdict",
        ascii_lower(F.col("host")).alias("domain"),
        F.col("path").alias("prefix"),
    ).dropna()
    rules = lookup(
        rules.withColumn("rule", F.concat("domain", "prefix")),
        "rule-list",
        2 * F.octet_length("rule"),
    )

    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host_suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    best_rule = F.max(
        F.struct(F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict")
    )
    matches = (
        pages.select("page_id", "path", F.explode(host_suffixes).alias("domain"))
        .join(rules, "domain")
        .where(F.col("path").startswith(F.col("prefix")))
        .groupBy("page_id")
        .agg(best_rule.alias("best"))
    )
    return pages.join(
        matches.select("page_id", "best.rule", "best.verdict"), "page_id", "left"
    )


def mine_association_rules(
    labelled: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    min_count: int = 3,
    max_itemsets: int = 500_000,
) -> DataFrame:
    """Mine association rules from URL tokens to verdicts, given rows with `url` and `verdict`.

    Each rule (`MINED_RULES_SCHEMA`) must meet `min_support` (a fraction of all rows), `min_count` and
    `min_confidence`. A rule is pruned if removing one of its tokens gives at least the same confidence.
    Rows with a null verdict are ignored; duplicate rows are all counted.

    FP-growth enumerates every subset of a frequent itemset, so redundant items are removed first. A token with
    100% confidence becomes a rule by itself, and tokens that always co-occur form one equivalence class. An
    antecedent lists classes and matches URLs with a token from each. The cost still doubles with each independent
    token in a frequent itemset, so the itemset count is estimated up front, and `TooManyItemsetsError` is raised
    if it exceeds `max_itemsets`.
    """
    examples = labelled.where(F.col("verdict").isNotNull()).select(
        F.monotonically_increasing_id().alias("example"),
        "verdict",
        _url_tokens().alias("tokens"),
    )
    examples, metrics = materialize_with_metrics(
        examples, "labelled-urls", rows=F.count("*")
    )
    min_rows = max(min_count, min_support * metrics["rows"])
    if metrics["rows"] < max(min_rows, 1):
        return literal_table(labelled.sparkSession, MINED_RULES_SCHEMA, [])

    occurrences = examples.select(
        "example", "verdict", F.explode_outer("tokens").alias("token")
    )
    # Two XOR-aggregated hashes (128 bits in total) fingerprint the set of examples containing each token.
    example_hashes = {
        f"mark{seed}": F.xxhash64(F.lit(seed), "example") for seed in range(2)
    }
    frequent_tokens = (
        occurrences.groupBy("token", "verdict")
        .agg(
            F.count("*").alias("count"),
            *(
                F.bit_xor(hash_col).alias(name)
                for name, hash_col in example_hashes.items()
            ),
        )
        .groupBy("token")
        .agg(
            F.sum("count").alias("urls"),
            F.when(F.count("*") == 1, F.min("verdict")).alias("certain"),
            F.concat_ws(":", F.sum("count"), *map(F.bit_xor, example_hashes)).alias(
                "item"
            ),
        )
        .where(F.col("urls") >= min_rows)
    )
    frequent_tokens = lookup(
        frequent_tokens, "frequent-tokens", F.octet_length(F.concat("token", "item"))
    )
    items = F.collect_set(F.when(F.col("certain").isNull(), F.col("item")))
    baskets = (
        occurrences.join(frequent_tokens, "token", "left")
        .groupBy("example", "verdict")
        .agg(
            F.array_append(items, F.concat(F.lit(_VERDICT_PREFIX), "verdict")).alias(
                "items"
            )
        )
    )
    baskets = materialize(baskets.select("items"), "baskets")
    support_threshold = (min_rows - 1e-6) / metrics["rows"]
    if (
        estimate := estimate_frequent_itemset_count(baskets, support_threshold)
    ) > max_itemsets:
        raise TooManyItemsetsError(
            f"about {estimate:,.0f} itemsets are frequent; raise min_support or max_itemsets"
        )
    itemsets = materialize(
        FPGrowth(minSupport=support_threshold).fit(baskets).freqItemsets, "itemsets"
    )
    exact_rules = (
        frequent_tokens.dropna()
        .selectExpr("array(item)", "string(certain)", "1D", "urls")
        .distinct()
    )
    token_classes = frequent_tokens.groupBy("item", "urls").agg(
        F.expr("sort_array(collect_list(token)) AS tokens")
    )
    return (
        _prune_redundant_rules(_derive_verdict_rules(itemsets, min_confidence))
        .union(exact_rules)
        .withColumn("item", F.explode("antecedent"))
        .join(token_classes, "item")
        .groupBy(F.col("antecedent").alias("items"), "verdict", "confidence", "hits")
        .agg(
            F.expr("sort_array(collect_list(tokens)) AS antecedent"),
            F.expr("min((urls, tokens)).tokens AS rarest"),
        )
        .selectExpr(
            "antecedent",
            "verdict",
            "confidence",
            f"hits / {metrics['rows']} AS support",
            "rarest",
        )
    )


def estimate_frequent_itemset_count(baskets: DataFrame, min_support: float) -> float:
    """Estimate the number of frequent itemsets in `items` from a fixed sample of baskets.

    Each basket containing a frequent itemset contributes 1 / support count, so the itemset is counted once.
    Each prefix of a randomly ordered basket represents all its subsets of that size; bitmaps give the supports.
    """
    hashed = baskets.withColumn(
        "lot", F.xxhash64("items", F.monotonically_increasing_id())
    )
    numbered = (
        hashed.orderBy("lot")
        .limit(64 * _SAMPLE_WORDS)
        .coalesce(1)
        .withColumn("row", F.monotonically_increasing_id())
    )
    sample, metrics = materialize_with_metrics(
        numbered, "basket-sample", n=F.count("*")
    )
    basket_items = sample.select("row", F.explode("items").alias("item"))
    bitmap_words = (
        F.expr(f"bit_or(IF(row div 64 = {i}, shiftleft(1L, int(row % 64)), 0))")
        for i in range(_SAMPLE_WORDS)
    )
    support_sql = "aggregate(set.bits, 0, (count, word) -> count + bit_count(word))"
    total_sql = f"set.total + IF(set.size > 0 AND {support_sql} >= {min_support * metrics['n']}, set.ways / {support_sql}, 0)"
    basket_estimate_sql = f"""
        aggregate(
            holders,
            struct(array_repeat(-1L, {_SAMPLE_WORDS}) AS bits, 0 AS size, 1D AS ways, 0D AS total),
            (set, next) -> struct(
                zip_with(set.bits, next.bits, (one, other) -> one & other) AS bits,
                set.size + 1 AS size,
                set.ways * (size(holders) - set.size) / (set.size + 1) AS ways,
                {total_sql} AS total
            ),
            set -> {total_sql}
        )
    """
    return (
        basket_items.join(
            basket_items.groupBy("item").agg(F.array(*bitmap_words).alias("bits")),
            "item",
        )
        .groupBy("row")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(xxhash64(row, item) AS lot, bits))) AS holders"
            )
        )
        .agg(F.expr(f"coalesce(sum({basket_estimate_sql}), 0)"))
        .first()[0]
    )


def apply_mined_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best mined rule's `verdict`, `confidence` and matched tokens for each page with a match.

    Rules are indexed by their rarest token class, so each URL is only joined to likely matches.
    Matches are ranked by confidence, then support, with ties going to block rules.
    """
    pages = deduplicate_by_key(pages.select("page_id", "url"), "page_id", "url")
    rules = rules.withColumn("rule", F.xxhash64(F.to_json("antecedent"), "verdict"))
    rules = lookup(
        rules,
        "mined-rules",
        4 * F.octet_length(F.array_join(F.flatten("antecedent"), " ")),
    )
    rule_index = lookup(
        rules.select("rule", F.explode("rarest").alias("token")),
        "rule-index",
        F.octet_length("token"),
    )
    matched_tokens = F.transform(
        "antecedent", lambda tokens: F.array_max(F.array_intersect(tokens, "tokens"))
    )
    best_rule = F.max(
        F.struct(
            "confidence", "support", F.col("verdict") == BLOCK, "verdict", "antecedent"
        )
    )
    return (
        pages.select("page_id", _url_tokens().alias("tokens"))
        .withColumn("token", F.explode_outer("tokens"))
        .join(rule_index, "token")
        .join(rules, "rule")
        .withColumn("antecedent", F.sort_array(matched_tokens))
        .where(F.forall("antecedent", lambda token: token.isNotNull()))
        .groupBy("page_id")
        .agg(best_rule.alias("best"))
        .select("page_id", "best.verdict", "best.confidence", "best.antecedent")
    )


def filter_urls(
    pages: DataFrame,
    rule_list: DataFrame,
    labelled: DataFrame | None = None,
    **mining_kwargs,
) -> DataFrame:
    """Assign each page a verdict from the rule list, falling back to the best mined rule and then to `ALLOW`.

    Rules are mined from `labelled` if provided, otherwise from the rule list's verdicts on `pages`.
    `mining_kwargs` are passed to `mine_association_rules`.
    The result has `page_id`, `host`, `path`, the listed `rule` and the `verdict`. If a mined rule determined
    the verdict, its tokens (`mined_rule`) and `confidence` are also set.
    """
    list_verdicts = materialize(apply_rule_list(pages, rule_list), "listed-urls")
    mined_rules = mine_association_rules(
        list_verdicts if labelled is None else labelled, **mining_kwargs
    )
    mined_verdicts = apply_mined_rules(
        list_verdicts.where("rule IS NULL"), mined_rules
    ).withColumnRenamed("verdict", "mined")
    return list_verdicts.join(mined_verdicts, "page_id", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "mined", F.lit(ALLOW)).alias("verdict"),
        F.array_join("antecedent", " ").alias("mined_rule"),
        "confidence",
    )


def _part(group_index: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group_index)


def _url_tokens() -> Column:
    """Return the URL's distinct tokens, each prefixed with its component (host, path or query)."""

    def tokenize_component(component: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_part(group_index)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def _derive_verdict_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return verdict rules meeting `min_confidence`, with their `hits`. Spark's built-in rules also predict tokens."""
    is_verdict = f"startswith(item, '{_VERDICT_PREFIX}')"
    split_itemsets = itemsets.selectExpr(
        f"sort_array(filter(items, item -> NOT {is_verdict})) AS antecedent",
        f"substr(get(filter(items, item -> {is_verdict}), 0), {len(_VERDICT_PREFIX) + 1}) AS verdict",
        "freq AS hits",
    )
    antecedent_counts = split_itemsets.where("verdict IS NULL").selectExpr(
        "antecedent", "hits AS fits"
    )
    candidates = split_itemsets.where("verdict IS NOT NULL").join(
        antecedent_counts, "antecedent"
    )
    rules = candidates.selectExpr(
        "antecedent", "verdict", "hits / fits AS confidence", "hits"
    )
    return materialize(rules.where(F.col("confidence") >= min_confidence), "rules")


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Keep rules with higher confidence than every parent rule (the same rule with one token removed)."""
    parent_antecedents = F.transform(
        "antecedent", lambda token: F.array_remove("antecedent", token)
    )
    parents = rules.select(
        F.col("antecedent").alias("shorter"),
        "verdict",
        F.col("confidence").alias("to_beat"),
    )
    return (
        rules.withColumn("shorter", F.explode(parent_antecedents))
        .join(parents, ["shorter", "verdict"], "left")
        .groupBy(*rules.columns)
        .agg(F.max("to_beat").alias("to_beat"))
        .where("to_beat IS NULL OR confidence > to_beat")
        .drop("to_beat")
    )
