"""Test frequent itemset mining and graph algorithms against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from starcart.mining import queries
from starcart.operators import baskets, communities
from starcart.operators.graphs import basket_pagerank, connected_components
from starcart.sources.scratch import ScratchSpace
from tests import shops
from tests.support import (
    cart,
    final_plan,
    make_df,
    line,
    rows,
    settings,
    shuffles,
    sorted_rows,
    write_shop,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def random_baskets(sizes, catalog):
    """Sample sorted baskets of the given sizes, adding best seller 0 to about half of them."""
    rng = random.Random(5)
    samples = (rng.sample(catalog, size) + [0] * rng.randrange(2) for size in sizes)
    return [sorted(set(items)) for items in samples]


def make_baskets_df(spark, transactions):
    return make_df(spark, "basket long, items array<long>", enumerate(transactions))


@pytest.mark.parametrize("min_count", [1, 3])
def test_pair_counts_are_exact_for_small_and_large_baskets(spark, min_count):
    transactions = random_baskets(
        [1, 2, 3, 9, 40] * 25 + [64, 65, 70, 150], range(-60, 140)
    )
    counts = Counter(pair for items in transactions for pair in combinations(items, 2))
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_count
    )
    assert (
        sorted_rows(
            baskets.find_frequent_pairs(make_baskets_df(spark, transactions), min_count)
        )
        == expected
    )


def test_infrequent_products_are_pruned_before_materializing_pairs(spark, monkeypatch):
    transactions = [
        [0, 1 + n % 5, *range(100 + 20 * n, 120 + 20 * n)] for n in range(200)
    ]
    materialized = {}
    materialize = baskets.materialize
    monkeypatch.setattr(
        baskets,
        "materialize",
        lambda df, label: materialized.setdefault(label, materialize(df, label)),
    )
    pairs_df = baskets.find_frequent_pairs(make_baskets_df(spark, transactions), 3)
    assert sorted_rows(pairs_df) == [(0, item, 40) for item in range(1, 6)]
    assert (
        materialized["frequent-entries"].count(),
        materialized["pairs"].count(),
    ) == (400, 5)


def test_finds_frequent_itemsets_of_any_size(spark):
    transactions = (
        random_baskets([1, 2, 4, 7] * 30, range(-4, 12)) + [[1, 2, 3, 4, 5, 6]] * 5
    )
    counts = Counter(
        subset
        for items in transactions
        for size in range(1, len(items) + 1)
        for subset in combinations(items, size)
    )
    actual = rows(
        baskets.find_frequent_itemsets(make_baskets_df(spark, transactions), 5)
    )
    assert sorted(actual) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 5
    )


def test_centrality_matches_exact_pagerank_solution(spark, odd_shop):
    items_by_cart = {
        record["id"]: {entry["id"] for entry in record["products"] or [] if entry}
        - {None}
        for record in shops.make_edge_case_tables()["raw_carts"]
    }
    edge_weights = Counter(
        pair for items in items_by_cart.values() for pair in permutations(items, 2)
    )
    products = sorted({product for product, _ in edge_weights})
    adjacency = np.array([[edge_weights[a, b] for b in products] for a in products])
    weighted_degrees = adjacency.sum(axis=0)
    coefficients = np.eye(len(products)) - 0.85 * adjacency / weighted_degrees
    solution = np.linalg.solve(
        coefficients, np.full(len(products), 0.15 / len(products))
    )

    result = sorted_rows(queries.product_centrality(spark, odd_shop))

    assert [row[:3] for row in result] == list(
        zip(products, (adjacency > 0).sum(axis=0), weighted_degrees)
    )
    assert [row[3] for row in result] == pytest.approx(solution, rel=1e-3)


def spy_on_iterations(monkeypatch, inspect_fn):
    """Return a list that records ``inspect_fn(df)`` on each call to ``ScratchSpace.measure``."""
    captured = []
    original_measure = ScratchSpace.measure

    def measure_spy(scratch, df, /, **aggregates):
        captured.append(inspect_fn(df))
        return original_measure(scratch, df, **aggregates)

    monkeypatch.setattr(ScratchSpace, "measure", measure_spy)
    return captured


def test_pagerank_iteration_shuffles_scores_but_not_baskets(spark, monkeypatch):
    iterations = spy_on_iterations(monkeypatch, shuffles)
    basket_pagerank(make_baskets_df(spark, random_baskets([2, 3, 5] * 700, range(12))))
    iteration_shuffles = [
        shuffle for iteration in iterations[1:] for shuffle in iteration
    ]
    assert (
        iteration_shuffles and max(shuffle.rows for shuffle in iteration_shuffles) <= 12
    )
    assert not any(
        shuffle.columns & {"basket", "baskets", "items"}
        for shuffle in iteration_shuffles
    )


def test_centrality_is_independent_of_block_and_partition_count(spark, monkeypatch):
    catalog = [-(2**63), 2**63 - 1, *range(-40, 40)]
    transactions = random_baskets([1, 2, 9, 30] * 40 + [70], catalog)
    baskets_df = make_baskets_df(spark, transactions)
    single_block = sorted_rows(basket_pagerank(baskets_df))
    monkeypatch.setattr("starcart.operators.blocks.MAX_BLOCK_ENTRIES", 400)
    monkeypatch.setattr("starcart.operators.spread.ROWS_PER_TASK", 100)

    multi_block = sorted_rows(basket_pagerank(baskets_df))

    assert [row[:2] for row in multi_block] == [row[:2] for row in single_block]
    assert [row[2] for row in multi_block] == pytest.approx(
        [row[2] for row in single_block], rel=1e-12
    )
    pairs = {pair for items in transactions for pair in permutations(items, 2)}
    assert dict(rows(baskets.partner_counts(baskets_df))) == Counter(
        item for item, _ in pairs
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(-50, 150), 200)
    star_edges = [(900, leaf) for leaf in range(500, 800)]
    edges = [*zip(path, path[1:]), *star_edges, *star_edges, (1_000, 1_000)]
    roots = dict(rows(connected_components(make_df(spark, "a long, b long", edges))))
    path_nodes = range(-49, 150)
    star_nodes = [*range(501, 800), 900]
    assert roots == dict.fromkeys(path_nodes, -50) | dict.fromkeys(star_nodes, 500)


def test_planted_communities_are_recovered_despite_a_best_seller(spark, tmp_path):
    rng = random.Random(8)
    ground_truth = [set(range(start, start + 10)) for start in (10, 20, 30, 40, 50)]
    transactions = [rng.sample(sorted(group), 3) for group in ground_truth * 120]
    transactions = [items + [1] * rng.randrange(2) for items in transactions]
    transactions += [rng.sample(range(10, 60), 2) for _ in range(60)]
    rarely_sold, never_sold = 70, 80
    transactions += [[rarely_sold, 30, 31], [None, 99], []]
    catalog = [1, *range(10, 60), rarely_sold, never_sold]
    shop = write_shop(
        tmp_path,
        raw_carts=[
            cart(i, 1, *map(line, items)) for i, items in enumerate(transactions)
        ],
        raw_products=[
            {"id": product, "category": f"c{product // 10}"} for product in catalog
        ],
    )

    result_df = queries.product_communities(spark, shop)

    members = defaultdict(set)
    for product, community in rows(
        result_df.filter("produto_id > 1"), "produto_id", "community_id"
    ):
        members[community].add(product)
    ground_truth[2].add(rarely_sold)
    assert sorted(members.values(), key=min) == [*ground_truth, {never_sold}]
    assert rows(result_df.filter(f"produto_id = {rarely_sold}"), "main_category") == [
        ("c3",)
    ]


def modularity(edges, labels):
    internal_edges = sum(labels[a] == labels[b] for a, b in edges)
    volumes = Counter(labels[node] for edge in edges for node in edge)
    return internal_edges / len(edges) - sum(
        (vol / 2 / len(edges)) ** 2 for vol in volumes.values()
    )


def test_nodes_are_reassigned_while_modularity_improves(spark, monkeypatch):
    rng = random.Random(9)
    ground_truth = {node: node % 3 for node in range(120)}
    pairs = combinations(ground_truth, 2)
    edges = [
        (a, b) for a, b in pairs if rng.random() < (0.25 if a % 3 == b % 3 else 0.02)
    ]
    graph_sizes = []
    original_best_communities = communities._best_communities

    def best_communities_spy(edges_df, members, weight):
        graph_sizes.append(members.count())
        return original_best_communities(edges_df, members, weight)

    monkeypatch.setattr(communities, "_best_communities", best_communities_spy)
    graph_df = make_df(
        spark, "a long, b long, weight long", [(*edge, 1) for edge in edges]
    )
    labels = dict(rows(communities.find_communities(graph_df), "node", "community"))

    assert graph_sizes.count(len(ground_truth)) > 5
    assert modularity(edges, labels) >= modularity(edges, ground_truth) - 0.01


def test_remaining_items_are_assigned_transitively_or_form_new_communities(spark):
    transactions = (
        [[1, 2]] * 5
        + [[8, 9]] * 40
        + [[2, 3], [3, 4], [4, 5], [20, 21], [20, 21, 22], [30]]
    )
    assigned_df = make_df(
        spark, "node long, community long", [(1, 1), (2, 1), (8, 8), (9, 8)]
    )
    members = defaultdict(set)
    for item, label in rows(
        communities.assign_remaining_items(
            make_baskets_df(spark, transactions), assigned_df
        )
    ):
        members[label].add(item)
    assert sorted(members.values(), key=min) == [{1, 2, 3, 4, 5}, {8, 9}, {20, 21, 22}]


def test_community_iterations_do_not_broadcast_node_tables(spark, monkeypatch):
    plans = spy_on_iterations(monkeypatch, final_plan)
    edges_df = make_df(spark, "a long, b long, weight long", [(1, 2, 5), (8, 9, 5)])
    baskets_df = make_baskets_df(spark, [[1, 2], [8, 9]] * 5 + [[2, 3]])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        result_df = communities.assign_remaining_items(
            baskets_df, communities.find_communities(edges_df)
        )
    assert dict(rows(result_df)) == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}
    assert plans and not any("Broadcast" in plan for plan in plans)
