"""Tests of graph algorithms against brute force, on topologies missing from the sample ledger."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from flowtally.operators.audiences import audience_overlap
from flowtally.operators.graphs import (
    connected_components,
    earliest_arrivals,
    find_forest_roots,
    page_rank,
)
from tests.support import assert_rows_equal, at


def test_forest_roots_of_deep_chain_and_wide_tree(spark):
    chain_edges = [(node, node - 1) for node in range(1, 300)]
    star_edges = [(node, 1000) for node in range(1001, 1200)]
    roots_df = find_forest_roots(
        spark.createDataFrame(chain_edges + star_edges, "node BIGINT, parent BIGINT")
    )
    expected = [(*edge, 0, edge[0]) for edge in chain_edges] + [
        (*edge, 1000, 1) for edge in star_edges
    ]
    assert_rows_equal(roots_df, expected)


def test_connected_components_of_long_path_cycle_and_self_loop(spark):
    path = Random(4).sample(range(200), 200)
    edges = [*pairwise(path), (302, 301), (301, 300), (300, 302), (400, 400)]
    labels = connected_components(
        spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    )
    assert_rows_equal(
        labels, [*((node, 0) for node in range(1, 200)), (301, 300), (302, 300)]
    )


def test_page_rank_with_sharded_hub_and_dangling_nodes(spark, large_cluster_plans):
    rng = Random(5)
    edges = {(0, node) for node in range(1, 30)} | {(99, 0)}
    edges |= {tuple(rng.sample(range(12), 2)) for _ in range(20)}
    out_degree = Counter(src for src, _ in edges)
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    edges_df = spark.createDataFrame(list(edges), "src BIGINT, dst BIGINT")
    ranks_df = page_rank(edges_df, iterations=6, edges_per_shard=4)
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)


def test_earliest_arrivals_respect_time_order_and_improve_via_longer_paths(spark):
    transfers = [
        ("source", "early", 9),  # before the start time
        ("source", "hub", 50),
        ("source", "a", 10),
        ("a", "b", 10),  # same timestamp as the previous hop
        ("b", "hub", 20),
        ("hub", "end", 30),  # reachable only via the longer path
        ("hub", "missed", 19),
        ("end", "source", 40),
    ]
    edges_df = spark.createDataFrame(
        [(src, dst, at(time)) for src, dst, time in transfers],
        "src STRING, dst STRING, time TIMESTAMP",
    )
    arrivals_df = earliest_arrivals(
        edges_df, spark.sql("SELECT 'source' AS node"), at(10)
    )
    assert_rows_equal(
        arrivals_df.selectExpr("node", "unix_seconds(reached_at)"),
        [("source", 10), ("a", 10), ("b", 10), ("hub", 20), ("end", 30)],
    )


@pytest.mark.parametrize("union_per_shared", [10, 3])
def test_audience_overlap_finds_every_pair(
    spark, large_cluster_plans, union_per_shared
):
    rng = Random(6)
    audiences = {
        f"agent{n:02}": {"everywhere", *map(str, rng.sample(range(90), size))}
        for n, size in enumerate([0, 0, 1, 2, 4, 5, 9, 10, 16, 31, 32, 60, 89] * 4)
    }
    calls = [(agent, user) for agent, users in audiences.items() for user in users]
    responses = spark.createDataFrame(
        calls * 2, "aa_address STRING, trigger_address STRING"
    )
    expected = [
        (a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(audiences.items(), 2)
        if len(x | y) <= union_per_shared * len(x & y)
    ]
    assert_rows_equal(audience_overlap(responses, union_per_shared), expected)
