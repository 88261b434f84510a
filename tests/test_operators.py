"""Test graph operators, running totals and currency conversion against brute-force implementations."""

from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import accumulate
from random import Random

import pytest

from fiscalake.functions.money import convert_currency
from fiscalake.operators import graph
from fiscalake.operators.totals import running_total
from tests.helpers import to_multiset, create_df, settings


def find_root_and_depth(parents: dict, node: int) -> tuple:
    visited = []
    while parents[node] is not None and node not in visited:
        visited.append(node)
        node = parents[node]
    return (None, None) if node in visited else (node, len(visited))


@pytest.mark.parametrize("chain", [0, 1, 4, 5, 16, 300])
def test_trace_to_root_resolves_chains_and_returns_null_for_cycles(spark, chain):
    parents = {node: node - 1 if node else None for node in range(chain)} | {
        -1: -2,
        -2: -3,
        -3: -1,
        -4: -1,
        -5: -4,
    }
    edges_df = create_df(
        spark,
        "scope int, node int, parent int",
        *((0, *edge) for edge in parents.items())
    )
    roots_df = graph.trace_to_root(edges_df, ["scope"], "node", "parent")
    assert to_multiset(roots_df) == to_multiset(
        [(0, node, *find_root_and_depth(parents, node)) for node in parents]
    )


def test_self_referencing_unknown_and_out_of_scope_parents_are_ignored(spark):
    edges = [(0, 1, 1), (0, 2, 0), (0, 2, 3), (0, 2, 1), (0, 3, None), (1, 4, 1)]
    edges_df = create_df(spark, "scope int, node int, parent int", *edges)
    parents_df = graph.select_min_valid_parent(edges_df, ["scope"], "node", "parent")
    assert to_multiset(parents_df) == to_multiset(
        [(0, 1, None), (0, 2, 1), (0, 3, None), (1, 4, None)]
    )


@pytest.mark.parametrize("small_scope", [0, 6, 1000])
def test_traced_roots_are_independent_of_small_scope_threshold(spark, small_scope):
    rng = Random(2)
    scopes = [scope for scope in range(40) for _ in range(scope % 12)]
    edges = [
        (scope, rng.randrange(6), rng.choice([None, *range(7)])) for scope in scopes
    ]
    edges += [(99, node, node + 1) for node in range(70)]
    expected = []
    for scope in {edge[0] for edge in edges}:
        scope_edges = [edge[1:] for edge in edges if edge[0] == scope]
        nodes = {node for node, _ in scope_edges}
        parents = {
            node: min(
                (p for n, p in scope_edges if n == node and p in nodes - {node}),
                default=None,
            )
            for node in nodes
        }
        expected += [
            (scope, node, *find_root_and_depth(parents, node)) for node in nodes
        ]
    edges_df = create_df(spark, "scope int, node int, parent int", *edges)
    assert to_multiset(
        graph.trace_to_root_by_scope(edges_df, ["scope"], "node", "parent", small_scope)
    ) == to_multiset(expected)


def test_ancestors_handles_long_chains_diamonds_and_cycles(spark):
    edges = [(node, node - 1) for node in range(20)]
    edges += [(20, 3), (20, 7), (20, 7), (21, 22), (22, 21), (23, 23), (24, None)]
    expected = {(node, node) for node, _ in edges}
    for _ in edges:
        expected |= {
            (node, ancestor)
            for node, parent in edges
            for descendant, ancestor in expected
            if descendant == parent
        }
    assert to_multiset(
        graph.ancestors(
            create_df(spark, "node int, parent int", *edges), "node", "parent"
        )
    ) == to_multiset(list(expected))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(3)
    path = rng.sample(range(400), 400)
    edges = [
        *((0, src, dst) for src, dst in zip(path, path[1:])),
        *((1, 999, leaf) for leaf in range(300)),
        *((2, *rng.sample(range(500), 2)) for _ in range(260)),
    ]
    components = {}
    for scope, src, dst in edges:
        merged = components.get((scope, src), {src}) | components.get(
            (scope, dst), {dst}
        )
        components |= {(scope, node): merged for node in merged}
    labels = graph.connected_components(
        create_df(spark, "scope int, a int, b int", *edges, (3, 1, 1)),
        ["scope"],
        "a",
        "b",
    )
    assert to_multiset(labels) == to_multiset(
        [(*node, min(component)) for node, component in components.items()]
    )


def test_running_total_accumulates_across_partitions(spark):
    sizes = {"a": 700, None: 300, "b": 1}
    amounts = {
        group: [
            Decimal(Random(n).randint(-500, 9000)) / 100 for n in range(sizes[group])
        ]
        for group in sizes
    }
    rows = [
        (group, position, amount)
        for group, values in amounts.items()
        for position, amount in enumerate(values)
    ]
    expected_totals = [
        total for values in amounts.values() for total in accumulate(values)
    ]
    shuffled_df = create_df(
        spark,
        "g string, position int, amount decimal(19,2)",
        *Random(1).sample(rows, len(rows))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = running_total(shuffled_df, ["g"], ["position"], "amount")
    assert to_multiset(totals_df) == to_multiset(
        [(*row, total) for row, total in zip(rows, expected_totals)]
    )


def test_currency_conversion_rounds_exact_product_once(spark):
    rng = Random(5)
    rates = ("0.499999999999999", "0.5", "-1.5")
    pairs = [
        (Decimal(amount), Decimal(rate))
        for amount in ("0.01", "-0.01")
        for rate in rates
    ]
    for _ in range(50):
        pairs.append(
            (
                Decimal(rng.randrange(10**19)).scaleb(-2),
                Decimal(rng.randrange(10**24)).scaleb(-15),
            )
        )
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    input_df = create_df(spark, "amount decimal(19,2), rate decimal(24,15)", *pairs)
    converted_df = input_df.select("*", convert_currency("amount", "rate"))
    assert to_multiset(converted_df) == to_multiset(
        [
            (*pair, context.quantize(context.multiply(*pair), Decimal("0.01")))
            for pair in pairs
        ]
    )
