"""Batch-process a log of report requests against the store and write the results back to it."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from flowtally.functions.columns import is_in, named
from flowtally.functions.money import usd_sum
from flowtally.functions.periods import DAILY, HOURLY, Grain, period_day
from flowtally.jobs.block_sums import load_stored_ranges
from flowtally.operators import batch_rankings, batch_reports
from flowtally.operators.batch_reports import RANGE_COLUMNS
from flowtally.operators.joins import union_all
from flowtally.operators.requests import REPORTS, with_status, with_status_and_defaults
from flowtally.parallel import run_concurrently
from flowtally.sources.scratch import scratch_scope
from flowtally.sources.store import Store
from flowtally.sources.tables import Table

# A result's USD total uses the first of these columns present in its schema.
_USD_COLUMNS = (
    "usd_amount_in",
    "usd_balance",
    "total_usd_amount_in",
    "total_usd_balance",
)

_SINGLE_HOUR_RANGE = ("at_period", "at_period")

# These reports have one row per request and agent, and are written without a rebalance shuffle.
_FULL_RANKING_REPORTS = ("top_agents_by_tvl", "top_agents_combined")


def _catalog_requests(valid: DataFrame) -> DataFrame:
    return valid.where("report = 'asset_catalog'").select("request_id")


_OPERATORS = {
    "address_activity": batch_reports.batch_address_activity,
    "address_tvl": batch_reports.batch_address_tvl,
    "total_activity": batch_reports.batch_total_activity,
    "total_tvl": batch_reports.batch_total_tvl,
    "top_agents": batch_rankings.batch_top_agents,
    "top_agents_by_tvl": batch_rankings.batch_top_agents_by_tvl,
    "top_agents_combined": batch_rankings.batch_top_agents_combined,
    "top_assets_by_tvl": batch_rankings.batch_top_assets_by_tvl,
    "top_assets_by_inflow": batch_rankings.batch_top_assets_by_inflow,
    "asset_catalog": _catalog_requests,
}


def _prune_partitions(
    table: Table, requests: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Read only the partitions that fall within at least one request's range."""
    stored_partitions = table.partitions() or {0}
    ranges = requests.where(start <= end).select(
        *named(
            first=greatest(start, lit(min(stored_partitions))),
            last=least(end, lit(max(stored_partitions))),
        )
    )
    # Safe to collect: at most one row per stored day or hour.
    partitions_df = (
        ranges.where("first <= last")
        .distinct()
        .selectExpr("explode(sequence(first, last))")
    )
    requested_partitions = [value for (value,) in partitions_df.distinct().collect()]
    return table.read().where(is_in(table.partition_by[0], requested_partitions))


@scratch_scope()
def serve_requests(requests: DataFrame, metadata: DataFrame, store: Store) -> None:
    """Write the results of valid requests by report, and the rejected requests with their status.

    Each table is fully overwritten, so a rerun leaves one result per request. The catalogue is
    identical for all requests and is stored once, alongside their ids. Each report reads only the
    stored days, hours and period blocks that its requests cover.
    """
    requests_with_status = with_status(requests)
    valid = requests_with_status.where("status = 'ok'").drop("status")
    ranges = load_stored_ranges(store)
    valid_with_defaults = with_status_and_defaults(requests).where("status = 'ok'")

    def write_report(report: str) -> None:
        report_requests = valid_with_defaults.where(col("report") == report)

        def read_snapshots(bounds: tuple[str, str]) -> DataFrame:
            return _prune_partitions(
                store.snapshots, report_requests, *map(col, bounds)
            )

        def read_activity(
            grain: Grain, bounds: tuple[str, str] = RANGE_COLUMNS
        ) -> DataFrame:
            grain_requests = (
                report_requests.where(col("timeframe") == grain.name)
                if bounds == RANGE_COLUMNS
                else report_requests
            )
            day_bounds = (period_day(f"double({bound})", grain) for bound in bounds)
            return _prune_partitions(store.activity(grain), grain_requests, *day_bounds)

        match report:
            case "address_activity" | "total_activity":
                tables = read_activity(HOURLY), read_activity(DAILY), metadata
            case "address_tvl" | "total_tvl":
                tables = read_snapshots(RANGE_COLUMNS), metadata
            case "top_agents":
                tables = ranges, metadata
            case "top_agents_combined":
                tables = ranges, read_snapshots(_SINGLE_HOUR_RANGE)
            case "top_agents_by_tvl" | "top_assets_by_tvl":
                tables = read_snapshots(_SINGLE_HOUR_RANGE), metadata
            case "top_assets_by_inflow":
                tables = read_activity(HOURLY, _SINGLE_HOUR_RANGE), metadata
            case _:
                tables = ()
        results = _OPERATORS[report](valid, *tables)
        if report not in _FULL_RANKING_REPORTS:
            results = results.hint("rebalance", "request_id")
        store.answers(report).replace(results)

    write_rejected = partial(
        store.rejected_requests.replace, requests_with_status.where("status != 'ok'")
    )
    write_catalog = partial(store.served_catalog.replace, metadata)
    run_concurrently(
        store.spark,
        [
            write_rejected,
            write_catalog,
            *(partial(write_report, name) for name in REPORTS),
        ],
    )


def read_request_result(store: Store, report: str, request_id: int) -> DataFrame:
    """Return the rows that `serve_requests` stored for one request."""
    results = store.answers(report).read().where(f"request_id = {request_id:d}")
    if report == "asset_catalog":
        return store.served_catalog.read().where(lit(not results.isEmpty()))
    return results.drop("request_id")


def serving_summary(requests: DataFrame, store: Store) -> DataFrame:
    """Return each request's status, with its stored result's row count, USD total and top agent."""
    summary_dfs = [with_status(requests).select("request_id", "status")]
    for report in REPORTS:
        results = store.answers(report).read()
        usd_expr = next(
            (name for name in _USD_COLUMNS if name in results.columns), "double(NULL)"
        )
        top_agent_expr = (
            "if(position = 1, address, NULL)"
            if "top_agents" in report
            else "string(NULL)"
        )
        row_count = (
            store.served_catalog.read().count() if report == "asset_catalog" else 1
        )
        summary_dfs.append(
            results.select(
                "request_id",
                *named(usd=usd_expr, leader=top_agent_expr, size=f"{row_count}L"),
            )
        )
    return (
        union_all(*summary_dfs)
        .groupBy("request_id")
        .agg(
            *named(
                status="max(status)",
                row_count="if(max(status) = 'ok', coalesce(sum(size), 0), NULL)",
                usd_total=usd_sum("usd"),
                top_address="max(leader)",
            )
        )
    )
