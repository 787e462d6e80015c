"""Rankings and running totals that never shuffle a whole table or a whole group to one task."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, desc_nulls_last, expr, row_number

from flowtally.functions.columns import named
from flowtally.operators.joins import join_null_safe, join_skewed
from flowtally.sources.scratch import materialize, scratch_table

SortOrder = Sequence[str | Column]

# An aggregate function name and its input expression.
RunningAggregate = tuple[Literal["sum", "max"], str]


def descending_order(metric: str, tiebreaker: str) -> SortOrder:
    """Order by `metric` descending (nulls last), then `tiebreaker` in byte order (nulls first)."""
    return [desc_nulls_last(metric), tiebreaker]


def _position(order: SortOrder, within: Sequence[str] = ()) -> Column:
    return row_number().over(Window.partitionBy(*within).orderBy(*order))


def _select_position_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr("bigint(position) AS position", *columns)


def top_k(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows, ranked from 1. Only those rows are ranked in a single task."""
    top_rows = df.orderBy(*order).limit(limit)
    return _select_position_first(
        top_rows.withColumn("position", _position(order)), df.columns
    )


def top_k_per_group(
    df: DataFrame, within: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked from 1.

    Spark applies limits up to 1,000 to each group before the shuffle, so a task emits at most
    `limit` rows per group regardless of the group's size.
    """
    ranked = df.withColumn("position", _position(order, within))
    return _select_position_first(ranked.where(f"position <= {limit}"), df.columns)


def rank_all(df: DataFrame, order: SortOrder) -> DataFrame:
    """Assign global row numbers in sort order, starting at 1.

    After a distributed sort, each partition is numbered independently. The partition sizes,
    collected as one row per partition, then give each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted_df.groupBy("_slice").agg(
        *named(size="count(*)", last_serial="max(_serial)")
    )
    offsets, cumulative_count = {}, 0
    for partition_id, row_count, max_row_id in sorted(partition_stats.collect()):
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_row_id
    offset_literals = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return sorted_df.selectExpr(
        f"_serial + array({offset_literals})[_slice] AS position", *df.columns
    )


def rank_per_group(df: DataFrame, within: Sequence[str], order: SortOrder) -> DataFrame:
    """Assign row numbers within each group in sort order, starting at 1.

    As in `rank_all`, the rows are shuffled once, and a large group spans several partitions.
    """
    sorted_df = scratch_table(
        df.orderBy(*within, *order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    group_keys = ["_slice", *within]
    cumulative_count = (
        f"sum(count(*)) OVER (PARTITION BY {', '.join(within)} ORDER BY _slice)"
    )
    offsets = sorted_df.groupBy(*group_keys).agg(
        *named(_shift=f"{cumulative_count} - max(_serial)")
    )
    with_offsets = join_skewed(sorted_df, scratch_table(offsets), *group_keys, hot=())
    return with_offsets.selectExpr("_serial + _shift AS position", *df.columns)


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    order: SortOrder,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add named running sums or maxima within each group, up to and including the current row.

    Rows are evenly range-partitioned, so a large group spans several partitions. A window runs over
    each partition and is combined with the group's carry-over from preceding partitions. Only a
    partition's first group can have started earlier, so at most one row per partition is broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    group_keys = ["_slice", *within]
    carry_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_aggs = {}
    carry_exprs = {}
    local_exprs = {}
    combined_exprs = {}
    for output_col, (agg_func, value_expr) in aggregates.items():
        local_col = f"_own_{output_col}"
        carry_col = f"_carried_{output_col}"
        partition_aggs[local_col] = f"{agg_func}({value_expr})"
        carry_exprs[carry_col] = expr(f"{agg_func}({local_col})").over(carry_window)
        local_exprs[local_col] = expr(partition_aggs[local_col]).over(local_window)
        combined_exprs[output_col] = {
            "sum": f"coalesce({local_col} + {carry_col}, {local_col}, {carry_col})",
            "max": f"greatest({local_col}, {carry_col})",
        }[agg_func]
    carryovers = (
        partitioned.groupBy(*group_keys)
        .agg(*named(**partition_aggs))
        .select(*group_keys, *named(**carry_exprs))
        .dropna(how="all", subset=list(carry_exprs))
    )
    joined = join_null_safe(
        partitioned.withColumns(local_exprs), broadcast(carryovers), group_keys, "left"
    )
    return joined.select(*df.columns, *named(**combined_exprs))


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Literal["sum", "max"],
    value_expr: str,
    *,
    order: SortOrder,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a single running sum or maximum. See `with_running_aggregates`."""
    return with_running_aggregates(
        df, {output_col: (agg_func, value_expr)}, order=order, within=within
    )
