"""Data quality and reconciliation checks for the ledger and its derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, sequence

from flowtally.functions.assets import normalize_asset
from flowtally.functions.columns import named, sums
from flowtally.functions.money import usd_sum
from flowtally.functions.periods import (
    DAILY,
    HOURLY,
    HOURS_PER_DAY,
    period_day,
    period_of,
)
from flowtally.operators.activity import ACTIVITY_KEY, MEASURES, USD_AMOUNTS
from flowtally.operators.flows import flow_legs, outputs_to_agents
from flowtally.operators.joins import hot_keys, join_skewed, lookup
from flowtally.operators.ordering import rank_all, with_running_aggregate
from flowtally.sources.ledger import Ledger
from flowtally.sources.scratch import materialize_with, scratch_table_with_metrics


def ledger_defects(ledger: Ledger) -> DataFrame:
    """Return responses that the rollups would skip or might miscount, one row per `defect`.

    'missing_trigger_unit' and 'missing_response_unit': the referenced unit is not in the ledger.
    'no_inflow': the trigger has no output to the agent.
    'answered_early': the response unit's timestamp precedes its trigger's.
    """
    responses = ledger.responses.withColumnRenamed("aa_address", "address")
    trigger_times = ledger.units.selectExpr(
        "unit AS trigger_unit", "timestamp AS triggered_at"
    )
    response_times = ledger.units.selectExpr(
        "unit AS last_unit", "timestamp AS answered_at"
    )
    # Fall back to the trigger unit when the response unit is null, to avoid skew on null join keys.
    unit_defects = (
        responses.join(trigger_times, "trigger_unit", "left")
        .selectExpr("*", "coalesce(response_unit, trigger_unit) AS last_unit")
        .join(response_times, "last_unit", "left")
        .selectExpr(
            "aa_response_id",
            """stack(3,
                'missing_trigger_unit', triggered_at IS NULL,
                'missing_response_unit', answered_at IS NULL AND response_unit IS NOT NULL,
                'answered_early', answered_at < triggered_at) AS (defect, found)""",
            "address",
        )
        .where("found")
        .drop("found")
    )
    payments = (
        outputs_to_agents(ledger)
        .selectExpr("unit AS trigger_unit", "address")
        .distinct()
    )
    without_inflow = responses.join(payments, ["trigger_unit", "address"], "left_anti")
    return unit_defects.unionByName(
        without_inflow.selectExpr("aa_response_id", "'no_inflow' AS defect", "address")
    )


def late_responses(calls: DataFrame) -> DataFrame:
    """Return calls that arrived after one from a later hour, whose own hour needs a backfill."""
    arrivals = calls.selectExpr("aa_response_id", "aa_address AS address", "event_time")
    with_watermark = with_running_aggregate(
        arrivals, "front", "max", "event_time", order=["aa_response_id"]
    )
    hour = period_of("event_time", HOURLY)
    return with_watermark.where(hour < period_of("front", HOURLY)).select(
        "aa_response_id",
        "address",
        *named(
            period=hour,
            seconds_late="unix_seconds(front) - unix_seconds(event_time)",
            late_for_day=period_of("event_time", DAILY) < period_of("front", DAILY),
        ),
    )


def high_water_marks(ledger: Ledger, checks: DataFrame) -> DataFrame:
    """Return the publishable high-water marks of the 'hourly', 'daily' and 'snapshot' series.

    For activity, `last_response_id` is the maximum id in a closed period and `pending` counts
    the responses above it. `overtaken` counts those below it that belong to the open period,
    which an incremental job resuming from that id would miss.
    """
    legs = flow_legs(ledger).select(
        "aa_response_id", *named(hour=period_of("event_time", HOURLY))
    )
    legs, metrics = materialize_with(legs, open_hour="coalesce(max(hour), 0)")
    open_period_starts = {
        HOURLY: metrics["open_hour"],
        DAILY: HOURLY.day_of(metrics["open_hour"]) * HOURS_PER_DAY,
    }

    watermarks = checks.agg(
        *named(
            series="'snapshot'",
            last_period=coalesce(period_of("max(checked_at)", HOURLY), lit(0)),
        )
    )
    for grain, hour in open_period_starts.items():
        closed_maxima = legs.where(f"hour < {hour}").agg(
            F.max("hour"), F.max("aa_response_id")
        )
        last_hour, last_id = (value or 0 for value in closed_maxima.first())
        pending = ledger.responses.where(f"aa_response_id > {last_id}").select(
            "aa_response_id"
        )
        out_of_order = legs.where(
            f"hour >= {hour} AND aa_response_id < {last_id}"
        ).drop("hour")
        watermark = pending.unionByName(out_of_order.distinct()).agg(
            *named(
                series=f"'{grain.name}'",
                last_period=f"{last_hour // grain.unit_hours}L",
                last_response_id=f"{last_id}L",
                pending=f"count_if(aa_response_id > {last_id})",
                overtaken=f"count_if(aa_response_id < {last_id})",
            )
        )
        watermarks = watermarks.unionByName(watermark, allowMissingColumns=True)
    return watermarks


def hourly_daily_reconciliation(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Subtract the sum of the hourly rows from each daily row, for every measure.

    Amounts must match. USD values can differ due to rounding. Counters can differ due to users
    active in multiple hours and to hours with only outflows.
    """
    hourly_by_day = hourly.withColumn("period", period_day("period", HOURLY))
    signed = daily.selectExpr(*ACTIVITY_KEY, *MEASURES, "1 AS sign").unionByName(
        hourly_by_day.selectExpr(*ACTIVITY_KEY, *MEASURES, "-1 AS sign")
    )
    diff_exprs = {
        f"{name}_gap": (
            usd_sum(f"sign * {name}") if name in USD_AMOUNTS else f"sum(sign * {name})"
        )
        for name in MEASURES
    }
    return (
        signed.groupBy(*ACTIVITY_KEY)
        .agg(
            *named(
                published="bool_or(sign > 0)", hours="count_if(sign < 0)", **diff_exprs
            )
        )
        .where("published")
        .drop("published")
    )


def balance_flow_reconciliation(ledger: Ledger, checks: DataFrame) -> DataFrame:
    """Return holdings whose balance change between consecutive checks differs from their net flow.

    Fees and payments without a response are the usual causes. Opening balances, closing balances
    and legs are keyed by interval and summed in a single aggregation.
    """
    check_times = rank_all(checks.select("checked_at").distinct(), ["checked_at"])
    intervals, bounds = scratch_table_with_metrics(
        check_times.selectExpr("position", "checked_at AS from_time")
        .join(
            check_times.selectExpr("position - 1 AS position", "checked_at AS to_time"),
            "position",
        )
        .drop("position"),
        first="coalesce(unix_seconds(min(from_time)), 0)",
        last="coalesce(unix_seconds(max(to_time)), 0)",
    )
    key_columns = ["from_time", "to_time", "address", "asset"]

    endpoints = intervals.selectExpr(
        "*", "stack(2, from_time, -1, to_time, 1) AS (checked_at, sign)"
    )
    balances = join_skewed(checks, endpoints, "checked_at", how="inner")
    balances = balances.withColumn("asset", normalize_asset("asset"))

    hours = sequence(period_of("from_time", HOURLY), period_of("to_time", HOURLY))
    ledger_in_range = ledger.within((bounds["first"], bounds["last"] + 1))
    legs = lookup(
        flow_legs(ledger_in_range).withColumn("hour", period_of("event_time", HOURLY)),
        intervals.withColumn("hour", explode(hours)),
        "hour",
        hot=hot_keys(ledger_in_range.units, f"timestamp div {HOURLY.unit_seconds}"),
    ).where("event_time >= from_time AND event_time < to_time")

    entries = balances.selectExpr(
        *key_columns, "sign * balance AS balance_change", "0L AS net_flow"
    ).union(
        legs.selectExpr(*key_columns, "0L", "if(direction = 'in', amount, -amount)")
    )
    return (
        entries.groupBy(*key_columns)
        .agg(*sums("balance_change", "net_flow"))
        .selectExpr("*", "balance_change - net_flow AS unexplained")
        .where("unexplained != 0")
    )
