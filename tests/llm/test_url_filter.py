"""Tests for URL filtering and association rule mining, using synthetic URLs."""

import random
import re
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest

from fiscalake.llm.corpus import literal_table
from fiscalake.llm.queries import URL_RULES, url_verdicts
from fiscalake.llm.url_filter import (
    LISTED_RULES_SCHEMA,
    MINED_RULES_SCHEMA,
    TooManyItemsetsError,
    apply_mined_rules,
    apply_rule_list,
    estimate_frequent_itemset_count,
    filter_urls,
    mine_association_rules,
)
from tests.helpers import to_multiset, create_df
from tests.llm.texts import (
    ascii_lower,
    capture_query_plans,
    prose,
    with_clashing_columns,
)


def by_the_list(page_id: int, url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        (h + p, verdict)
        for verdict, h, p in URL_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def to_verdict_tuples(rows) -> list[tuple]:
    return [(*row[:4], row.rule and row.verdict) for row in rows]


def pages(spark, *urls, also=()):
    return with_clashing_columns(
        create_df(spark, "page_id long, url string", *enumerate(urls), *also)
    )


def expand_rules(rules_df) -> list[tuple]:
    """Expand each rule over the Cartesian product of its antecedent's token classes."""
    return [
        (" ".join(sorted(tokens)), *rule[1:4])
        for rule in rules_df.collect()
        for tokens in product(*rule.antecedent)
    ]


def test_applies_listed_rules_then_mined_rules_without_python_udfs(
    spark, data_dir, monkeypatch
):
    table = pq.read_table(f"{data_dir}/pages.parquet").to_pydict()
    result_df, plans = capture_query_plans(
        monkeypatch, lambda: url_verdicts(spark, data_dir)
    )
    rows = result_df.collect()
    assert to_multiset(to_verdict_tuples(rows)) == to_multiset(
        list(map(by_the_list, table["page_id"], table["url"]))
    )
    assert (
        {row.verdict for row in rows}
        == {row.verdict for row in rows if row.mined_rule}
        == {"allow", "block"}
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)


def test_filter_urls_handles_edge_cases(spark):
    long_url = "http://a.net/es/" + prose(20_000, 1).replace(" ", "/")
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://a.com",
        "http://a.com?x=/en/",
        "http://notexample.com/en/x",
    ]
    urls += [
        "HTTP://A.WWW.Example.COM/en/",
        "x://É.example.com/EN/",
        "//?u=http://b.net/fr/\n1#://c",
    ]
    urls += [
        "http://a.com:80/",
        long_url,
        long_url,
        long_url,
        "http://" + "a." * 50_000 + "net/fr/",
    ]
    pages_df = pages(spark, *urls, also=((4, urls[4]), (None, long_url)))
    rows = (
        filter_urls(pages_df, literal_table(spark, LISTED_RULES_SCHEMA, URL_RULES))
        .sort("page_id")
        .collect()
    )
    assert to_verdict_tuples(rows) == [by_the_list(*row) for row in enumerate(urls)]
    assert [row.verdict for row in rows[:4]] == ["allow"] * 4


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(1)
    baskets = [set(rng.sample("abcdef", 3)) for _ in range(200)]
    verdicts = [
        "block" if {"a", "b"} <= basket or rng.random() < 0.05 else "allow"
        for basket in baskets
    ]
    strong_rules = {}
    for tokens in (
        tokens for size in (1, 2, 3) for tokens in combinations("abcdef", size)
    ):
        labels = [
            verdict
            for basket, verdict in zip(baskets, verdicts)
            if basket.issuperset(tokens)
        ]
        for verdict in set(labels):
            if labels.count(verdict) >= max(10, 0.9 * len(labels)):
                strong_rules[tokens, verdict] = (
                    labels.count(verdict) / len(labels),
                    labels.count(verdict) / 200,
                )
    expected = [
        (" ".join(f"path:{token}" for token in tokens), verdict, *metrics)
        for (tokens, verdict), metrics in strong_rules.items()
        if all(
            strong_rules.get((subset, verdict), [0])[0] < metrics[0]
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]
    urls = [":///" + "/".join(basket) for basket in baskets]
    rules_df = mine_association_rules(
        create_df(
            spark, "url string, verdict string", *zip(urls, verdicts), (":///a", None)
        ),
        0.05,
    )
    assert to_multiset(expand_rules(rules_df)) == to_multiset(expected)

    test_baskets = [
        tokens for size in range(7) for tokens in combinations("abcdef", size)
    ]
    expected_verdicts = []
    for page_id, tokens in enumerate(test_baskets):
        matching_rules = [
            rule
            for rule in expected
            if set(rule[0].split()) <= {f"path:{token}" for token in tokens}
        ]
        expected_verdicts += [
            (page_id, *rule[1:3])
            for rule in sorted(matching_rules, key=lambda rule: (*rule[2:], rule[1]))[
                -1:
            ]
        ]
    result_df = apply_mined_rules(
        pages(spark, *(":///" + "/".join(tokens) for tokens in test_baskets)), rules_df
    )
    assert to_multiset(result_df.drop("antecedent")) == to_multiset(expected_verdicts)


def test_block_rule_wins_ties(spark):
    pages_df = pages(spark, "http://a.b.c/de")
    listed_rules_df = create_df(
        spark,
        LISTED_RULES_SCHEMA,
        ("allow", "a.b.c", "/"),
        ("block", "b.c", "/de"),
        ("allow", "b.c", "/de"),
    )
    assert to_multiset(
        apply_rule_list(pages_df, listed_rules_df).select("rule", "verdict")
    ) == to_multiset([("b.c/de", "block")])
    verdicts = {"host:a": "allow", "host:b": "block", "host:c": "allow"}
    mined_rules_df = create_df(
        spark,
        MINED_RULES_SCHEMA,
        *(
            ([[token]], verdict, 0.9, 0.1, [token])
            for token, verdict in verdicts.items()
        ),
    )
    assert apply_mined_rules(pages_df, mined_rules_df).first().verdict == "block"


def test_frequent_itemset_estimate_is_close_to_exact_count(spark):
    rng = random.Random(2)
    baskets = [
        [item for item in "abcdefghij" if rng.random() < 0.6] for _ in range(300)
    ]
    itemset_counts = to_multiset(
        [
            itemset
            for basket in baskets
            for size in range(1, 11)
            for itemset in combinations(basket, size)
        ]
    )
    estimate = estimate_frequent_itemset_count(
        create_df(spark, "items array<string>", *zip(baskets)), 14.5 / 300
    )
    assert estimate == pytest.approx(
        sum(count >= 15 for count in itemset_counts.values()), rel=0.25
    )


def test_too_many_optional_query_parameters_raise_before_mining(spark):
    rng = random.Random(3)
    urls = [
        ":///?" + "&".join(f"p{i}" for i in range(20) if rng.random() < 0.8)
        for _ in range(500)
    ]
    with pytest.raises(TooManyItemsetsError, match="raise min_support"):
        mine_association_rules(
            create_df(
                spark,
                "url string, verdict string",
                *zip(urls, ["allow", "block"] * 250),
            )
        )


def test_blocks_token_combination_but_not_individual_tokens(spark):
    host_verdicts = [
        ("free-bets", "block"),
        ("free-books", "allow"),
        ("history-of-bets", "allow"),
    ]
    examples = [
        (f"http://{host}.test/{page}", verdict)
        for host, verdict in host_verdicts
        for page in range(9)
    ]
    labelled_df = create_df(spark, "url string, verdict string", *examples)
    urls = [
        "http://bets.free.example/",
        "http://free.example/",
        "http://books.example/",
    ]
    rows = (
        filter_urls(
            pages(spark, *urls),
            literal_table(spark, LISTED_RULES_SCHEMA, []),
            labelled_df,
        )
        .sort("page_id")
        .collect()
    )
    assert [row[4:6] for row in rows] == [
        ("block", "host:bets host:free"),
        ("allow", None),
        ("allow", "host:books"),
    ]


def test_mining_uses_all_tokens_of_long_templated_urls(spark):
    shared_params, blocked_params = (
        "&".join(f"{name}{i}" for i in range(40)) for name in ("shared", "own")
    )
    templates = [
        (f"free/bets/now?{blocked_params}&{shared_params}", "block"),
        ("free", "allow"),
        ("bets/now", "allow"),
    ]
    examples = [
        (f":///{suffix}", verdict)
        for suffix, verdict in [*templates * 6, *[(f"?{shared_params}", "allow")] * 2]
    ]
    rules_df = mine_association_rules(
        create_df(spark, "url string, verdict string", *examples)
    )
    expected = [
        "path:bets path:free",
        "path:free path:now",
        *(f"query:own{i}" for i in range(40)),
    ]
    expected += [
        f"path:{word} query:shared{i}"
        for word in ("free", "bets", "now")
        for i in range(40)
    ]
    assert rules_df.count() == 4
    assert to_multiset(expand_rules(rules_df)) == to_multiset(
        [(tokens, "block", 1.0, 0.3) for tokens in expected]
    )


def test_filter_urls_handles_empty_input(spark):
    assert (
        filter_urls(
            pages(spark), literal_table(spark, LISTED_RULES_SCHEMA, URL_RULES)
        ).collect()
        == []
    )
