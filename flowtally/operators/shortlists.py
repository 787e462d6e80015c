"""Select top-k candidates for many leaderboards without a row per leaderboard and agent.

The agents of each scope are hash-partitioned into shards of bounded size, and each leaderboard is
replicated to every shard of its scope. A task processes one leaderboard at a time, summing its
blocks per agent and emitting the local top k. Any agent in the global top k is also in its shard's
top k, so no candidate is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from flowtally.functions.columns import named
from flowtally.functions.money import BLOCK_USD, CENT_PRECISION_LIMIT
from flowtally.operators.activity import COUNTERS, USD_AMOUNTS
from flowtally.operators.joins import union_all

SHARD_ROWS = 500_000

_LEADERBOARDS_PER_BATCH = 100


def _make_shard_top_k_fn(columns: Sequence[str]) -> Callable:
    """Build the `mapInArrow` function. It is nested so executors need not import this package."""

    def compute_shard_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        leaderboards = table.select([*columns, "keys"]).filter(table["keys"].is_valid())
        subtotals = (
            table.drop_columns(leaderboards.column_names)
            .filter(table["key"].is_valid())
            .sort_by("key")
        )
        if not len(leaderboards) or not len(subtotals):
            return
        key_runs = pc.run_end_encode(subtotals["key"].combine_chunks())
        row_ranges = dict(
            zip(
                key_runs.values.to_pylist(),
                pairwise([0, *key_runs.run_ends.to_pylist()]),
            )
        )
        agent_id_by_row = (
            pc.rank(subtotals["address"].fill_null(""), tiebreaker="dense")
            .to_numpy()
            .astype(int)
        )
        measure_cols = subtotals.drop_columns(["key", "address"]).column_names
        measure_arrays = {
            name: subtotals[name].fill_null(0).to_numpy().astype(float)
            for name in measure_cols
        }
        is_priced = {
            name: subtotals[f"{name}_cents"].is_valid().to_numpy()
            for name in USD_AMOUNTS
        }

        def sum_by_group(
            name: str, row_indices: np.ndarray, group_ids: np.ndarray
        ) -> np.ndarray:
            """Sum a measure per group. USD totals match `usd_from_parts`, with NaN for null."""
            if name in COUNTERS:
                return np.bincount(group_ids, measure_arrays[name][row_indices]).astype(
                    np.int64
                )
            dollars = (
                np.bincount(group_ids, measure_arrays[f"{name}_blocks"][row_indices])
                * BLOCK_USD
            )
            cents = np.bincount(group_ids, measure_arrays[f"{name}_cents"][row_indices])
            has_cent_precision = abs(dollars) < CENT_PRECISION_LIMIT
            usd = np.where(
                has_cent_precision, (dollars * 100 + cents) / 100, dollars + cents / 100
            )
            return np.where(
                np.bincount(group_ids, is_priced[name][row_indices]) > 0, usd, np.nan
            )

        def select_top_agents(leaderboard_index: int) -> dict[str, np.ndarray] | None:
            keys, metric, k = (
                leaderboards[c][leaderboard_index].as_py()
                for c in ("keys", "metric", "places")
            )
            if not (
                matched_ranges := [
                    np.arange(*row_ranges[key]) for key in keys if key in row_ranges
                ]
            ):
                return None
            row_indices = np.concatenate(matched_ranges)
            agent_ids = agent_id_by_row[row_indices]
            is_active = np.bincount(agent_ids) > 0
            agent_ids = (np.cumsum(is_active) - 1)[agent_ids]
            scores = sum_by_group(metric, row_indices, agent_ids)
            if len(scores) > k:
                scores = np.where(np.isnan(scores), -np.inf, scores)
                kth_score = np.partition(scores, -k)[-k]
                is_top_k = scores > kth_score
                is_top_k[np.flatnonzero(scores == kth_score)[: k - is_top_k.sum()]] = (
                    True
                )
                row_mask = is_top_k[agent_ids]
                row_indices, agent_ids = row_indices[row_mask], agent_ids[row_mask]
            _, first_indices, group_ids = np.unique(
                agent_ids, return_index=True, return_inverse=True
            )
            measures = {
                name: sum_by_group(name, row_indices, group_ids)
                for name in (*USD_AMOUNTS, *COUNTERS)
            }
            return {
                "board": np.full(len(first_indices), leaderboard_index),
                "row": row_indices[first_indices],
                **measures,
            }

        for results in batched(
            filter(None, map(select_top_agents, range(len(leaderboards)))),
            _LEADERBOARDS_PER_BATCH,
        ):
            arrays = {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
            candidates = leaderboards.select(columns).take(arrays.pop("board"))
            candidates = candidates.append_column(
                "address", subtotals["address"].take(arrays.pop("row"))
            )
            for name, column in arrays.items():
                candidates = candidates.append_column(
                    name, pa.array(column, from_pandas=True)
                )
            yield from candidates.to_batches()

    return compute_shard_top_k


def top_agents_per_shard(
    leaderboard_blocks: DataFrame, block_subtotals: DataFrame, row_count: int
) -> DataFrame:
    """Return activity totals for the top `places` agents by `metric`, per leaderboard and shard.

    `leaderboard_blocks` has one row per leaderboard and `block` in its range. `block_subtotals` has
    `row_count` subtotals by block and agent. Nulls rank last; ties are broken by ascending address.
    """
    columns = [name for name in leaderboard_blocks.columns if name != "block"]
    series_expr = "concat_ws(' ', block.timeframe, block.scope) AS series"
    subtotals = block_subtotals.selectExpr("*", series_expr)
    # Small enough to broadcast once filtered: at most one row per `SHARD_ROWS` subtotals.
    shard_counts = subtotals.groupBy("series").agg(
        *named(shards=f"ceil(count(*) / {SHARD_ROWS})")
    )
    multi_shard_series = broadcast(shard_counts.where("shards > 1"))
    key_expr = "concat_ws(' ', shard, block.length, block.number, series)"
    sharded_subtotals = (
        subtotals.join(multi_shard_series, "series", "left")
        .selectExpr("*", "pmod(xxhash64(address), coalesce(shards, 1)) AS shard")
        .selectExpr("* EXCEPT (block, shards)", f"{key_expr} AS key")
    )
    replicated_leaderboards = (
        leaderboard_blocks.selectExpr("*", series_expr)
        .groupBy(*columns, "series")
        .agg(*named(blocks="collect_list(block)"))
        .join(multi_shard_series, "series", "left")
        .selectExpr("*", "explode(sequence(0L, coalesce(shards, 1) - 1)) AS shard")
        .selectExpr(
            *columns,
            "series",
            "shard",
            f"transform(blocks, block -> {key_expr}) AS keys",
        )
    )
    # Use more partitions than there are full shards, so that few hash to the same partition.
    shards = union_all(sharded_subtotals, replicated_leaderboards).repartition(
        1 + 4 * row_count // SHARD_ROWS, "series", "shard"
    )
    schema = [
        *(
            f"{name} {dtype}"
            for name, dtype in leaderboard_blocks.select(*columns).dtypes
        ),
        "address STRING",
        *(f"{name} DOUBLE" for name in USD_AMOUNTS),
        *(f"{name} BIGINT" for name in COUNTERS),
    ]
    return shards.drop("series", "shard").mapInArrow(
        _make_shard_top_k_fn(columns), ", ".join(schema)
    )
