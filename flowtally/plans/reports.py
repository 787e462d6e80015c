"""Standard reports, read from the tables in `store_dir` if given, otherwise from the raw inputs.

`flowtally.reporting` runs the same reports on a store with any combination of parameters.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowtally.functions.periods import DAILY, HOURLY, HOURS_PER_DAY
from flowtally.operators import reports
from flowtally.plans.defaults import Clock, resolve_report_token, value_or_default
from flowtally.plans.tables import ReportTables


def _resolve_hour_range(
    start: int | None, end: int | None, days: int = 30
) -> dict[str, int]:
    """Return an hour range, defaulting to the last `days` days up to the previous hour."""
    clock = Clock()
    default_start = clock.hours_ago(days * HOURS_PER_DAY)
    default_end = clock.hours_ago(1)
    return {
        "start": value_or_default(start, default_start),
        "end": value_or_default(end, default_end),
    }


def _resolve_snapshot_range(start: int | None, end: int | None) -> dict[str, int]:
    """Return an hour range, starting at midnight two days ago by default."""
    return _resolve_hour_range(
        value_or_default(start, Clock().midnight(days_ago=2)), end
    )


def _resolve_day_range(start: int | None, end: int | None) -> dict[str, int]:
    """Return a day range, defaulting to the 30 days ending yesterday."""
    clock = Clock()
    return {
        "start": value_or_default(start, clock.days_ago(30)),
        "end": value_or_default(end, clock.days_ago(1)),
    }


def address_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    address: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return an agent's hourly activity per asset (default: most active agent, last 30 days)."""
    tables = ReportTables(spark, data_dir, store_dir)
    filters = _resolve_hour_range(start, end) | {"address": tables.agent(address)}
    return reports.address_activity(
        tables.activity(HOURLY, **filters), tables.metadata(), **filters
    )


def address_activity_daily_token(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    address: str | None = None,
    token: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return an agent's daily activity in one token (default: most active agent, last 30 days)."""
    tables = ReportTables(spark, data_dir, store_dir)
    asset = resolve_report_token(token)
    filters = _resolve_day_range(start, end) | {
        "grain": DAILY,
        "address": tables.agent(address),
        "asset": asset,
    }
    return reports.address_activity(
        tables.activity(**filters), tables.metadata(), **filters
    )


def address_tvl(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    address: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return an agent's hourly balances per asset (default: most active agent)."""
    tables = ReportTables(spark, data_dir, store_dir)
    hour_range = _resolve_snapshot_range(start, end)
    return reports.address_tvl(
        tables.snapshots(**hour_range),
        tables.metadata(),
        address=tables.agent(address),
        **hour_range,
    )


def total_tvl(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return the hourly total value locked (TVL) across all agents."""
    tables = ReportTables(spark, data_dir, store_dir)
    hour_range = _resolve_snapshot_range(start, end)
    return reports.total_tvl(
        tables.snapshots(**hour_range), tables.metadata(), **hour_range
    )


def total_tvl_native(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return the hourly total native coin balance across all agents."""
    tables = ReportTables(spark, data_dir, store_dir)
    hour_range = _resolve_snapshot_range(start, end)
    return reports.total_tvl(
        tables.snapshots(**hour_range), tables.metadata(), **hour_range, asset=None
    )


def total_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return hourly activity aggregated across all agents and assets."""
    tables = ReportTables(spark, data_dir, store_dir)
    hour_range = _resolve_hour_range(start, end)
    return reports.total_activity(
        tables.activity(HOURLY, **hour_range), tables.metadata(), **hour_range
    )


def total_activity_daily_native(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return daily native coin activity aggregated across all agents, including raw amounts."""
    tables = ReportTables(spark, data_dir, store_dir)
    filters = _resolve_day_range(start, end) | {"grain": DAILY, "asset": None}
    return reports.total_activity(
        tables.activity(**filters), tables.metadata(), **filters
    )


def top_agents(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    metric: str = "usd_amount_in",
    start: int | None = None,
    end: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the top agents over an hour range (default: top 50 by USD inflow)."""
    tables = ReportTables(spark, data_dir, store_dir)
    hour_range = _resolve_hour_range(start, end)
    activity_df = tables.activity(HOURLY, **hour_range)
    return reports.top_agents(
        activity_df, tables.metadata(), metric=metric, **hour_range, limit=limit
    )


def top_agents_daily_token(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    token: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return the top 50 agents by each activity metric for one token over a day range."""
    tables = ReportTables(spark, data_dir, store_dir)
    filters = _resolve_day_range(start, end) | {
        "grain": DAILY,
        "asset": resolve_report_token(token),
    }
    return reports.top_agents_by_each_metric(
        tables.activity(**filters), tables.metadata(), **filters
    )


def top_agents_by_tvl(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Rank all agents by their USD balance in the previous hour."""
    tables = ReportTables(spark, data_dir, store_dir)
    hour = Clock(now).hours_ago(1)
    return reports.top_agents_by_tvl(
        tables.snapshots(hour, hour), tables.metadata(), period=hour
    )


def top_agents_by_tvl_token(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    token: str | None = None,
    period: int | None = None,
) -> DataFrame:
    """Rank all agents holding a token by its USD balance at an hour (default: noon yesterday)."""
    tables = ReportTables(spark, data_dir, store_dir)
    hour = value_or_default(period, Clock().midnight(days_ago=1) + 12)
    return reports.top_agents_by_tvl(
        tables.snapshots(hour, hour),
        tables.metadata(),
        period=hour,
        asset=resolve_report_token(token),
    )


def top_agents_combined(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    metric: str = "usd_amount_in",
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Rank all agents by `metric` over an hour range, including their TVL in the final hour."""
    tables = ReportTables(spark, data_dir, store_dir)
    hour_range = _resolve_hour_range(start, end, days=1)
    end_hour = hour_range["end"]
    activity_df = tables.activity(HOURLY, **hour_range)
    snapshots_df = tables.snapshots(end_hour, end_hour)
    return reports.top_agents_combined(
        activity_df, snapshots_df, metric=metric, **hour_range, period=end_hour
    )


def top_agents_combined_by_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None,
    limit: int = 5000,
) -> DataFrame:
    """Return the top agents by TVL, capped at 1,000, with their activity for the previous day."""
    tables = ReportTables(spark, data_dir, store_dir)
    clock = Clock(now)
    day, hour = clock.days_ago(1), clock.hours_ago(1)
    activity_df = tables.activity(DAILY, day, day)
    snapshots_df = tables.snapshots(hour, hour)
    return reports.top_agents_combined(
        activity_df,
        snapshots_df,
        metric="usd_balance",
        grain=DAILY,
        limit=limit,
        now=clock.now,
    )


def top_assets_by_tvl(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the top 50 assets by USD value locked in agents in the previous hour."""
    tables = ReportTables(spark, data_dir, store_dir)
    hour = Clock(now).hours_ago(1)
    return reports.top_assets_by_tvl(
        tables.snapshots(hour, hour), tables.metadata(), period=hour
    )


def top_assets_by_inflow(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the top 50 assets by USD inflow to agents in the previous hour."""
    tables = ReportTables(spark, data_dir, store_dir)
    hour = Clock(now).hours_ago(1)
    activity_df = tables.activity(HOURLY, hour, hour)
    return reports.top_assets_by_inflow(activity_df, tables.metadata(), period=hour)
