"""Aggregate each agent's activity over any period range from partial sums of aligned blocks.

A block covers `length` periods starting at `number` * `length`. Each length divides the next, so
even a long range decomposes into only a few blocks of each length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit

from flowtally.functions.columns import named, sums
from flowtally.functions.money import usd_from_parts, usd_parts
from flowtally.functions.periods import TIMEFRAMES, period_day
from flowtally.operators.activity import COUNTERS, USD_AMOUNTS
from flowtally.operators.batch_reports import (
    ASSET_SCOPE,
    FactsByTimeframe,
    with_period_bounds,
)
from flowtally.operators.filters import HAS_USD_FLOW
from flowtally.operators.joins import hot_keys_agg_expr, join_salted, union_all
from flowtally.operators.shortlists import top_agents_per_shard
from flowtally.sources.scratch import Metrics, scratch_table, scratch_table_with_metrics

# Short blocks fit within a day and are computed on demand. Long blocks can be precomputed.
SHORT_BLOCK_LENGTHS = {"hourly": (1, 4), "daily": (1,)}
LONG_BLOCK_LENGTHS = {"hourly": (24, 96, 384, 1536, 6144), "daily": (4, 16, 64, 256)}

# The scope of all rows with a positive USD flow.
PRICED_SCOPE = "priced"

_SUBTOTAL_COLUMNS = (
    *(f"{name}_{part}" for name in USD_AMOUNTS for part in ("blocks", "cents")),
    *COUNTERS,
)
_BLOCK_KEY_EXPR = "struct(timeframe, scope, length, number) AS block"


def compute_period_subtotals(activity: DataFrame) -> DataFrame:
    """Compute subtotals per `period`, `scope` and agent that can be re-aggregated losslessly."""
    scopes = f"stack(3, 'all', {ASSET_SCOPE}, if({HAS_USD_FLOW}, '{PRICED_SCOPE}', NULL)) AS scope"
    return (
        activity.selectExpr("*", scopes)
        .where("scope IS NOT NULL")
        .groupBy("period", "scope", "address")
        .agg(*usd_parts(*USD_AMOUNTS), *sums(*COUNTERS))
    )


def explode_blocks(subtotals: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Emit each row once per block length, with the `number` of the block containing its period."""
    length_col = explode(lit(list(lengths)).cast("array<bigint>"))
    return subtotals.withColumn("length", length_col).selectExpr(
        "*", "floor(period / length) AS number"
    )


def aggregate_blocks(df: DataFrame) -> DataFrame:
    return df.groupBy("length", "number", "scope", "address").agg(
        *sums(*_SUBTOTAL_COLUMNS)
    )


def _explode_covering_blocks(queries: DataFrame) -> DataFrame:
    """Explode each query into the minimal set of blocks covering `first` through `last`."""

    def build_levels_clause(timeframe: str) -> str:
        lengths = SHORT_BLOCK_LENGTHS[timeframe] + LONG_BLOCK_LENGTHS[timeframe]
        pairs = zip_longest(lengths, lengths[1:], fillvalue="NULL")
        structs = (
            f"struct({length}L AS length, bigint({parent}) AS parent)"
            for length, parent in pairs
        )
        return f"WHEN '{timeframe}' THEN array({', '.join(structs)})"

    # A block is needed if the range contains it but not its parent, so it must be near a boundary.
    boundary_blocks = """array_union(sequence(low, least(low + parent div length, high)),
                               sequence(greatest(high - parent div length, low), high))"""
    parent_start = "(number * length - pmod(number * length, parent))"
    return (
        queries.selectExpr(
            "*",
            f"inline(CASE timeframe {' '.join(map(build_levels_clause, TIMEFRAMES))} END)",
        )
        .selectExpr(
            "*", "ceil(first / length) AS low", "floor((last + 1) / length) - 1 AS high"
        )
        .where("low <= high")
        .selectExpr(
            "*",
            f"explode(if(parent IS NULL, sequence(low, high), {boundary_blocks})) AS number",
        )
        .where(
            f"parent IS NULL OR {parent_start} < first OR {parent_start} + parent > last + 1"
        )
    )


def _semi_join_requested(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join to day or block keys, broadcast as there are under two per period of history."""
    return df.join(broadcast(keys.distinct()), keys.columns, "left_semi")


@dataclass(frozen=True)
class ActivityRangeAggregator:
    """Computes range sums from a full scan of each timeframe's `activity` table."""

    activity: FactsByTimeframe

    def sums(self, queries: DataFrame) -> DataFrame:
        """Sum activity per agent for each query (`timeframe`, `scope` and period range)."""
        query_blocks, block_subtotals, metrics = self._subtotals(
            queries, hot=hot_keys_agg_expr("block")
        )
        return (
            join_salted(block_subtotals, query_blocks, ["block"], metrics["hot"])
            .groupBy(*queries.columns, "address")
            .agg(*usd_from_parts(*USD_AMOUNTS), *sums(*COUNTERS))
        )

    def leading_sums(self, queries: DataFrame) -> DataFrame:
        """Return `sums` for agents that may rank in a query's top `places` by its `metric`."""
        query_blocks, block_subtotals, metrics = self._subtotals(
            queries, row_count="count(*)"
        )
        return top_agents_per_shard(query_blocks, block_subtotals, metrics["row_count"])

    def _subtotals(
        self, queries: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, DataFrame, Metrics]:
        """Return each query's blocks, their per-agent subtotals, and metrics on the subtotals."""
        covering_blocks = _explode_covering_blocks(
            with_period_bounds(queries, self._ends())
        )
        query_blocks = scratch_table(
            covering_blocks.selectExpr(*queries.columns, _BLOCK_KEY_EXPR)
        )
        block_dfs = []
        for timeframe in self.activity:
            timeframe_blocks = query_blocks.where(col("timeframe") == timeframe)
            block_keys = timeframe_blocks.select("block.length", "block.number")
            block_dfs.append(
                self._blocks(timeframe, block_keys).withColumn(
                    "timeframe", lit(timeframe)
                )
            )
        block_subtotals, metrics = scratch_table_with_metrics(
            union_all(*block_dfs).selectExpr(
                _BLOCK_KEY_EXPR, "address", *_SUBTOTAL_COLUMNS
            ),
            **aggregates,
        )
        return query_blocks, block_subtotals, metrics

    def _ends(self) -> FactsByTimeframe:
        """Return rows that include the first and last period of each timeframe."""
        return self.activity

    def _blocks(self, timeframe: str, block_keys: DataFrame) -> DataFrame:
        lengths = SHORT_BLOCK_LENGTHS[timeframe] + LONG_BLOCK_LENGTHS[timeframe]
        subtotals = compute_period_subtotals(self.activity[timeframe])
        return aggregate_blocks(
            _semi_join_requested(explode_blocks(subtotals, lengths), block_keys)
        )


@dataclass(frozen=True)
class StoredRangeAggregator(ActivityRangeAggregator):
    """Computes the same sums from stored `long_blocks` and the days at the range boundaries.

    The requested blocks drive dynamic partition pruning on both tables.
    """

    long_blocks: FactsByTimeframe
    first_and_last_days: FactsByTimeframe

    def _ends(self) -> FactsByTimeframe:
        return self.first_and_last_days

    def _blocks(self, timeframe: str, block_keys: DataFrame) -> DataFrame:
        lengths = SHORT_BLOCK_LENGTHS[timeframe]
        short_keys = block_keys.where(col("length").isin(*lengths))
        days = short_keys.select(
            *named(day=period_day("number * length", TIMEFRAMES[timeframe]))
        )
        subtotals = compute_period_subtotals(
            _semi_join_requested(self.activity[timeframe], days)
        )
        short_blocks = aggregate_blocks(
            _semi_join_requested(explode_blocks(subtotals, lengths), short_keys)
        )
        return short_blocks.unionByName(
            _semi_join_requested(self.long_blocks[timeframe], block_keys)
        )
