"""Filters on activity and snapshot tables, written to allow Parquet predicate pushdown."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flowtally.functions.periods import HOURLY, Grain, period_start

HAS_USD_FLOW = "usd_amount_in > 0 OR usd_amount_out > 0"

# Timestamps end at year 9999, but callers may pass any large number for an open-ended range.
_MAX_EPOCH_HOUR = 70_000_000


def filter_period_range(
    facts: DataFrame, start: int, end: int, grain: Grain = HOURLY
) -> DataFrame:
    """Filter to periods from `start` to `end`, inclusive.

    Spark cannot infer a partition filter from `period`, so the range is also applied to the
    `day` column of stored tables to enable partition pruning.
    """
    if not isinstance(start, int) or not isinstance(end, int):
        raise ValueError(f"a range needs two whole periods, got {start!r} and {end!r}")
    if "day" in facts.columns:
        facts = facts.where(
            f"day BETWEEN {grain.day_of(start)} AND {grain.day_of(end)}"
        )
    return facts.where(f"period BETWEEN {start} AND {end}")


def filter_checks_in_range(checks: DataFrame, start: int, end: int) -> DataFrame:
    """Filter balance checks to the hours from `start` to `end`, inclusive."""
    start_time, end_time = (
        period_start(f"{max(-_MAX_EPOCH_HOUR, min(hour, _MAX_EPOCH_HOUR))}L", HOURLY)
        for hour in (start, end + 1)
    )
    return checks.where(
        (col("checked_at") >= start_time) & (col("checked_at") < end_time)
    )


def filter_by_period(facts: DataFrame, hour: int) -> DataFrame:
    """Filter to exactly one hour, with no fallback to an earlier hour if it is missing."""
    return filter_period_range(facts, hour, hour)


def filter_by_address(facts: DataFrame, address: str | None) -> DataFrame:
    return facts.where(col("address") == lit(address))


def filter_by_asset(facts: DataFrame, asset_id: str | None) -> DataFrame:
    """Filter to one token, or to the native coin if `asset_id` is None."""
    return facts.where(
        col("asset").isNull() if asset_id is None else col("asset") == asset_id
    )


def filter_positive_usd_flow(activity: DataFrame) -> DataFrame:
    return activity.where(HAS_USD_FLOW)


def filter_positive_usd_balance(snapshots: DataFrame) -> DataFrame:
    return snapshots.where("usd_balance > 0")
