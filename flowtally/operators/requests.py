"""Validate a table of report requests and resolve their parameters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from flowtally.functions.periods import DAILY, HOURLY, period_of
from flowtally.operators.catalog import resolve_assets
from flowtally.operators.reports import (
    ACTIVITY_METRICS,
    COMBINED_METRICS,
    DEFAULT_LIMIT,
    MAX_LIMIT,
)

# Supported report types. Time series reports require a period range.
SERIES_REPORTS = ("address_activity", "address_tvl", "total_tvl", "total_activity")
REPORTS = (
    *SERIES_REPORTS,
    "top_agents",
    "top_agents_by_tvl",
    "top_agents_combined",
    "top_assets_by_tvl",
    "top_assets_by_inflow",
    "asset_catalog",
)

# Any value that is not exactly 'daily' falls back to 'hourly'.
TIMEFRAME = "if(timeframe = 'daily', 'daily', 'hourly')"


def with_selection(requests: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the `selection`, `asset_id`, `decimals` and `symbol` columns to the requests."""
    selection_expr = "if(asset_given, if(asset IS NULL, 'native', 'token'), 'all')"
    asset_cols = ("asset_id", "decimals", "symbol")
    asset_exprs = {name: expr(f"if(asset_given, {name}, NULL)") for name in asset_cols}
    resolved = resolve_assets(requests, "asset", metadata)
    return resolved.withColumns({"selection": expr(selection_expr), **asset_exprs})


def resolve_requested_assets(requests: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each request's selection type ('all', 'native' or 'token') and resolved asset."""
    return with_selection(requests, metadata).select(
        "request_id", "selection", "asset_id", "decimals", "symbol"
    )


def with_status(requests: DataFrame) -> DataFrame:
    """Add a `status` column with the first validation error, or 'ok' for a valid request."""
    status_expr = f"""CASE
        WHEN report IS NULL OR report NOT IN {REPORTS} THEN 'unknown_report'
        WHEN report = 'top_agents' AND (metric IN {ACTIVITY_METRICS}) IS NOT TRUE
          OR report = 'top_agents_combined' AND (metric IN {COMBINED_METRICS}) IS NOT TRUE
            THEN 'unknown_metric'
        WHEN report IN {SERIES_REPORTS} AND (from_period IS NULL OR to_period IS NULL)
            THEN 'missing_range'
        WHEN row_limit < 0 THEN 'negative_limit'
        ELSE 'ok' END"""
    return requests.withColumn("status", expr(status_expr))


def with_status_and_defaults(requests: DataFrame) -> DataFrame:
    """Add `status` and fill in default parameter values."""
    limit_expr = f"""CASE
        WHEN row_limit > 0 THEN least(row_limit, {MAX_LIMIT})
        WHEN report != 'top_agents_combined' THEN {DEFAULT_LIMIT} END"""
    previous_hour, previous_day = (
        period_of("requested_at", grain) - 1 for grain in (HOURLY, DAILY)
    )
    previous_period = when(expr("timeframe = 'daily'"), previous_day).otherwise(
        previous_hour
    )
    return with_status(requests).withColumns(
        {
            "timeframe": expr(TIMEFRAME),
            "from_period": coalesce("from_period", previous_period),
            "to_period": coalesce("to_period", previous_period),
            "at_period": coalesce("at_period", previous_hour),
            "row_limit": expr(limit_expr),
        }
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's `status` and, if it is valid, its parameters with defaults applied.

    Defaults match those of the report functions, evaluated as of the request time.
    """
    parameters = ("timeframe", "from_period", "to_period", "at_period", "row_limit")
    return with_status_and_defaults(requests).selectExpr(
        "request_id",
        "status",
        *(f"if(status = 'ok', {p}, NULL) AS {p}" for p in parameters),
    )
