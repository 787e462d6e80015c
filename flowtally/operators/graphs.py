"""Iterative graph algorithms over edge tables.

Each iteration is a join and an aggregation, so a node's neighbours are never collected into one row.
State is checkpointed to the shared scratch folder between iterations, which truncates lineage and
lets a run survive executor loss.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from flowtally.functions.columns import named
from flowtally.operators.joins import (
    broadcast_if_few,
    hot_keys,
    join_skewed,
    lookup,
    shuffle_partitions,
    union_all,
)
from flowtally.sources.scratch import (
    materialize_with,
    scratch_table,
    scratch_table_with_metrics,
)


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """For each (`node`, `parent`) edge of a forest, add the node's `root` and `depth`.

    Each iteration replaces a node's known ancestor with that ancestor's own (pointer jumping), so
    a chain of length n takes about log2(n) iterations.
    """
    paths = edges.selectExpr(
        "node", "parent", "parent AS root", "1L AS depth", "false AS settled"
    )
    while True:
        ancestors = paths.selectExpr(
            "node AS root",
            "root AS next_root",
            "depth AS further",
            "settled AS next_settled",
        )
        extended = join_skewed(
            paths.where("NOT settled"), ancestors, "root"
        ).selectExpr(
            "node",
            "parent",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(further, 0) AS depth",
            "coalesce(next_settled, true) AS settled",
        )
        paths, metrics = scratch_table_with_metrics(
            extended.unionByName(paths.where("settled")),
            unsettled="count_if(NOT settled)",
        )
        if not metrics["unsettled"]:
            return paths.drop("settled")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes of an undirected graph (`src`, `dst`) with the smallest node in their component.

    Returns (`node`, `component`) for every node except that smallest one. Edges are rewired to
    smaller nodes until each component is a star, which converges in few iterations even on
    long paths (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    pairs = edges.selectExpr("greatest(src, dst) AS high", "least(src, dst) AS low")
    pairs, metrics = scratch_table_with_metrics(
        pairs.where("high != low").distinct(), moved="count(*)"
    )
    while metrics["moved"]:
        # Large-star step: connect a node's larger neighbours to its smallest neighbour.
        min_neighbours = pairs.groupBy("high").agg(*named(lowest="min(low)"))
        large_star = scratch_table(
            join_skewed(
                pairs, min_neighbours.withColumnRenamed("high", "low"), "low"
            ).selectExpr(
                "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
            )
        )
        # Small-star step: connect a node's smaller neighbours to the smallest of them.
        min_neighbours = large_star.groupBy("high").agg(*named(lowest="min(low)"))
        small_star = join_skewed(large_star, min_neighbours, "high").selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        pairs, metrics = scratch_table_with_metrics(
            small_star.groupBy("high", "low").agg(*named(moved="bool_or(moved)")),
            moved="count_if(moved)",
        )
    return pairs.selectExpr("high AS node", "low AS component")


def _build_weighted_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build edges between numeric node ids, weighted by their `share` of the source's score.

    The edges of a high-degree source are split across several `shard`s. Every node also gets
    a zero-weight self-loop, so that nodes without incoming edges stay in the scores.
    """
    sources = nodes.selectExpr(
        "node AS src", "number", "degree", "shards AS own_shards"
    )
    targets = nodes.selectExpr("node AS dst", "number AS target", "shards")
    shard_expr = "pmod(hash(target), own_shards)"
    return (
        lookup(
            join_skewed(edges, sources, "src"),
            targets,
            "dst",
            hot=hot_keys(edges, "dst"),
        )
        .selectExpr(
            "number",
            f"{shard_expr} AS shard",
            "target",
            "shards",
            "1 / degree AS share",
        )
        .union(nodes.selectExpr("number", "0L", "number", "shards", "0D"))
    )


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = 10_000,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in a graph of distinct (`src`, `dst`) edges.

    Scores start uniform and sum to 1. A dangling node's score is redistributed to all nodes.
    The edges are partitioned once and cached; each iteration only shuffles or broadcasts scores.
    """
    edges = scratch_table(edges)
    degrees = (
        edges.selectExpr("stack(2, src, 1, dst, 0) AS (node, leaving)")
        .groupBy("node")
        .agg(
            *named(
                degree="sum(leaving)",
                shards=f"sum(leaving) div {edges_per_shard:d} + 1",
            )
        )
    )
    nodes, metrics = scratch_table_with_metrics(
        degrees.withColumn("number", monotonically_increasing_id()),
        count="greatest(count(*), 1)",
        edges="coalesce(sum(degree), 0)",
    )
    spark = edges.sparkSession
    num_nodes = metrics["count"]
    num_partitions = min(
        metrics["edges"] // edges_per_shard + 1, shuffle_partitions(spark)
    )
    weighted_edges = (
        _build_weighted_edges(edges, nodes)
        .repartition(num_partitions, "number", "shard")
        .persist()
    )
    scores = nodes.selectExpr("number", "shards", f"1 / {num_nodes} AS score")
    try:
        for _ in range(iterations):
            shard_scores = scores.selectExpr(
                "number", "score", "explode(sequence(0, shards - 1)) AS shard"
            )
            contributions, metrics = materialize_with(
                weighted_edges.join(
                    broadcast_if_few(shard_scores, num_nodes), ["number", "shard"]
                )
                .groupBy("target", "shards")
                .agg(*named(received=f"{damping!r}D * sum(score * share)")),
                passed_on="coalesce(sum(received), 0)",
            )
            # Redistribute uniformly the rank mass that was not propagated along an edge.
            score_expr = f"received + {(1 - metrics['passed_on']) / num_nodes!r}D"
            scores = contributions.selectExpr(
                "target AS number", "shards", f"{score_expr} AS score"
            )
    finally:
        weighted_edges.unpersist()
    return nodes.join(broadcast_if_few(scores, num_nodes), "number").select(
        "node", "score"
    )


def earliest_arrivals(
    transfers: DataFrame, sources: DataFrame, start: datetime
) -> DataFrame:
    """Find each `node`'s earliest `reached_at` along time-ordered transfers (`src`, `dst`, `time`).

    The `node`s of `sources` are reached at `start`. Each iteration expands only the nodes whose
    arrival time improved in the previous one, until none improves.
    """
    edges = transfers.where(col("time") >= lit(start)).where("src != dst")
    edges = scratch_table(edges.distinct())
    hot_src_keys = hot_keys(edges, "src")
    arrivals = sources.select("node", *named(reached_at=lit(start), improved="true"))
    while True:
        arrivals, metrics = materialize_with(arrivals, improved="count_if(improved)")
        if not metrics["improved"]:
            return arrivals.drop("improved")
        frontier = arrivals.where("improved").selectExpr("node AS src", "reached_at")
        frontier = broadcast_if_few(frontier, metrics["improved"])
        candidates = (
            join_skewed(edges, frontier, "src", how="inner", hot=hot_src_keys)
            .where("time >= reached_at")
            .selectExpr("dst AS node", "time AS offered")
        )
        arrivals = (
            union_all(candidates, arrivals)
            .groupBy("node")
            .agg(*named(known="min(reached_at)", offered="min(offered)"))
            .selectExpr(
                "node",
                "least(known, offered) AS reached_at",
                "least(known, offered) IS DISTINCT FROM known AS improved",
            )
        )
