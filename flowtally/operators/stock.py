"""Holding times of agents' funds, using first-in, first-out (FIFO) lot matching.

Instead of simulating each leg, inflow and outflow units are numbered sequentially and matched by
offset. This needs only running aggregates, so even the busiest agent is distributed across many
tasks.
"""

from pyspark.sql import DataFrame

from flowtally.functions.columns import named
from flowtally.operators.joins import union_all
from flowtally.operators.ordering import with_running_aggregates
from flowtally.sources.scratch import materialize

_HOLDING_KEY = ("address", "asset")


def _build_fifo_lots(legs: DataFrame) -> DataFrame:
    """Convert each timestamp's inflow and funded outflow to unit offset ranges `[start, stop)`."""
    flows = legs.groupBy(*_HOLDING_KEY, "event_time").agg(
        *named(
            got="sum(if(direction = 'in', amount, 0))",
            paid="sum(if(direction = 'out', amount, 0))",
        )
    )
    window_args = {"order": ["event_time"], "within": _HOLDING_KEY}
    running_totals = with_running_aggregates(
        flows, {"all_got": ("sum", "got"), "all_paid": ("sum", "paid")}, **window_args
    )
    # The cumulative unfunded amount equals the largest overdraft so far.
    unfunded_aggs = {
        "unfunded": ("max", "greatest(all_paid - all_got, 0)"),
        "unfunded_before": ("max", "greatest((all_paid - paid) - (all_got - got), 0)"),
    }
    return with_running_aggregates(
        running_totals, unfunded_aggs, **window_args
    ).selectExpr(
        *_HOLDING_KEY,
        "event_time",
        "unfunded",
        """stack(2, true, all_got - got, all_got,
                    false, all_paid - paid - unfunded_before, all_paid - unfunded)
           AS (inward, start, stop)""",
    )


def _holding_durations(lots: DataFrame) -> DataFrame:
    """Sum `amount` by holding duration in `seconds`, which is null for remaining inventory.

    At each lot's start offset, the amount is the overlap of the latest inflow and outflow ranges.
    """
    # An unbounded sentinel outflow with no timestamp matches any remaining inventory.
    sentinel_aggs = named(
        start="max(stop)",
        stop=f"{2**63 - 1}L",
        inward="false",
        unfunded="max(unfunded)",
    )
    sentinel_lots = lots.where("NOT inward").groupBy(*_HOLDING_KEY).agg(*sentinel_aggs)
    latest_lot_aggs = {
        "inflow": ("max", "if(inward, struct(stop, event_time), NULL)"),
        "outflow": ("max", "if(inward, NULL, struct(stop, event_time))"),
    }
    all_lots = union_all(lots.where("stop > start"), sentinel_lots)
    overlap_expr = "greatest(least(coalesce(inflow.stop, 0), coalesce(outflow.stop, 0)) - start, 0)"
    duration_expr = "unix_seconds(outflow.event_time) - unix_seconds(inflow.event_time)"
    return (
        with_running_aggregates(
            all_lots, latest_lot_aggs, order=["start", "inward"], within=_HOLDING_KEY
        )
        .groupBy(*_HOLDING_KEY, *named(seconds=duration_expr))
        .agg(
            *named(
                amount=f"sum({overlap_expr})",
                unfunded="max(unfunded)",
                since=f"min(if({overlap_expr} > 0, inflow.event_time, NULL))",
            )
        )
    )


def _durations_at_or_above_median(durations: DataFrame) -> DataFrame:
    """Return each holding's matched durations at or above the amount-weighted median."""
    matched = durations.where("seconds IS NOT NULL AND amount > 0")
    # Seed the running sum with minus half the total, so it reaches 0 at the median.
    seed_rows = matched.groupBy(*_HOLDING_KEY).agg(
        *named(amount="sum(amount) div 2 - sum(amount)")
    )
    excess_agg = {"excess": ("sum", "amount")}
    running_totals = with_running_aggregates(
        union_all(matched, seed_rows),
        excess_agg,
        order=["seconds"],
        within=_HOLDING_KEY,
    )
    return running_totals.where("excess >= 0").selectExpr(
        *_HOLDING_KEY, "seconds AS past_half"
    )


def holding_times(legs: DataFrame) -> DataFrame:
    """Compute FIFO-matched amounts and holding time statistics per agent and asset.

    Inflows precede outflows with the same timestamp. Outflow in excess of inventory counts as
    `unfunded_amount` and is never matched to later inflows. The mean and median are weighted by
    amount, and are null if nothing was matched.
    """
    durations = materialize(_holding_durations(materialize(_build_fifo_lots(legs))))
    matched_amount_expr = "sum(if(seconds IS NULL, 0, amount))"
    weighted_seconds_expr = "double(sum(CAST(amount AS DECIMAL(19)) * seconds))"
    return (
        union_all(durations, _durations_at_or_above_median(durations))
        .groupBy(*_HOLDING_KEY)
        .agg(
            *named(
                matched_amount=matched_amount_expr,
                unfunded_amount="max(unfunded)",
                remaining_amount="sum(if(seconds IS NULL, amount, 0))",
                mean_seconds=f"try_divide({weighted_seconds_expr}, {matched_amount_expr})",
                median_seconds="min(past_half)",
                oldest_remaining="min(if(seconds IS NULL, since, NULL))",
            )
        )
    )
