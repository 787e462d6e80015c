"""Keep pre-aggregated sums over long blocks of periods in sync with a stored activity table.

Only complete blocks are stored, so updates within the latest day affect none of them. A block
containing a changed day is recomputed from that day and its unchanged stored sub-blocks, which
avoids rescanning all its rows.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame

from flowtally.functions.columns import is_in
from flowtally.functions.periods import TIMEFRAMES, Grain
from flowtally.operators.block_sums import (
    LONG_BLOCK_LENGTHS,
    StoredRangeAggregator,
    aggregate_blocks,
    explode_blocks,
    compute_period_subtotals,
)
from flowtally.operators.flows import high_water_mark
from flowtally.sources.store import Store

# A block is identified by (length, number).
Block = tuple[int, int]


def _is_in_blocks(blocks: set[Block]) -> Column:
    return is_in(
        "concat(length, '/', number)",
        (f"{length}/{number}" for length, number in blocks),
    )


def _recompute_stale_blocks(
    store: Store, grain: Grain, stale_blocks: set[Block]
) -> DataFrame:
    """Recompute stale blocks: the shortest from activity rows, longer ones from sub-blocks."""
    lengths = LONG_BLOCK_LENGTHS[grain.name]
    sub_block_lengths = {parent: child for child, parent in pairwise(lengths)}
    days, sub_blocks = set(), set()
    for length, number in stale_blocks:
        periods = range(number * length, (number + 1) * length)
        if step := sub_block_lengths.get(length):
            sub_blocks.update((step, period // step) for period in periods[::step])
        else:
            days.update(map(grain.day_of, periods))
    # No block boundary falls inside a shortest block, so pre-aggregate its periods before shuffling.
    block_start = f"period - pmod(period, {lengths[0]}) AS period"
    activity_df = (
        store.activity(grain)
        .read_partitions(days)
        .selectExpr("* EXCEPT (period)", block_start)
    )
    recomputed_df = compute_period_subtotals(activity_df).selectExpr(
        "*", "1L AS covers"
    )
    unchanged_df = (
        store.block_sums(grain)
        .read()
        .where(_is_in_blocks(sub_blocks - stale_blocks))
        .selectExpr(
            "* EXCEPT (length, number)", "number * length AS period", "length AS covers"
        )
    )
    exploded_df = explode_blocks(recomputed_df.unionByName(unchanged_df), lengths)
    return aggregate_blocks(
        exploded_df.where("length > covers").where(_is_in_blocks(stale_blocks))
    )


def refresh_block_sums(store: Store, grain: Grain) -> None:
    """Update the block sums to the activity table's latest commit; a no-op if already current."""
    activity = store.activity(grain)
    table = store.block_sums(grain)
    saved_state = table.state()
    write_id = activity.pointer.current().write_id
    if not (
        changed_days := activity.partitions(
            written_after=saved_state.get("write_id", 0)
        )
    ):
        return
    last_period = high_water_mark(
        activity.read_partitions([max(activity.partitions())]), "period"
    )
    lengths = LONG_BLOCK_LENGTHS[grain.name]

    def get_complete_blocks(periods: set[int], up_to: int) -> set[Block]:
        blocks = {
            (length, period // length) for length in lengths for period in periods
        }
        return {
            (length, number)
            for length, number in blocks
            if (number + 1) * length <= up_to + 1
        }

    stale_blocks = get_complete_blocks(
        set(map(grain.first_period_of, changed_days)), last_period
    )
    if (saved_period := saved_state.get("last_period")) is not None:
        stale_blocks |= get_complete_blocks(
            {saved_period}, last_period
        ) - get_complete_blocks({saved_period}, saved_period)
    state = {"write_id": write_id, "last_period": last_period}
    if stale_blocks:
        table.replace_partitions(
            _recompute_stale_blocks(store, grain, stale_blocks), state
        )
    else:
        table.pointer.save_state(**state)


def load_stored_ranges(store: Store) -> StoredRangeAggregator:
    """Refresh stale block sums and return a range aggregator over the stored activity."""
    activity_dfs = {}
    block_sum_dfs = {}
    boundary_dfs = {}
    for timeframe, grain in TIMEFRAMES.items():
        refresh_block_sums(store, grain)
        table = store.activity(grain)
        days = sorted(table.partitions())
        activity_dfs[timeframe], block_sum_dfs[timeframe] = (
            table.read(),
            store.block_sums(grain).read(),
        )
        boundary_dfs[timeframe] = table.read_partitions({*days[:1], *days[-1:]})
    return StoredRangeAggregator(activity_dfs, block_sum_dfs, boundary_dfs)
