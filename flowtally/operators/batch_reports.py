"""Process all time series requests in one batch, each with its own parameters.

Results match the corresponding report in `reports`, keyed by `request_id`. A request that is
invalid or matches no data produces no rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from flowtally.functions.columns import named, sums
from flowtally.functions.money import usd_sums
from flowtally.operators.activity import AMOUNTS, COUNTERS, ACTIVITY_KEY, MEASURES
from flowtally.operators.catalog import enrich_with_metadata
from flowtally.operators.joins import hot_keys, join_skewed, hint_sort_merge, union_all
from flowtally.operators.requests import TIMEFRAME, with_selection
from flowtally.sources.scratch import scratch_table

# Maps each timeframe to its fact table.
FactsByTimeframe = Mapping[str, DataFrame]

RANGE_COLUMNS = ("from_period", "to_period")

# A request's scope identifies the assets it selects. Each fact is in two: 'all' and its asset's.
REQUEST_SCOPE = "concat_ws(':', selection, asset_id) AS scope"
ASSET_SCOPE = "coalesce('token:' || asset, 'native')"
_FACT_SCOPES = f"stack(2, 'all', {ASSET_SCOPE}) AS scope"


def explode_scopes(facts: FactsByTimeframe) -> DataFrame:
    """Union the fact tables with a `timeframe` column, emitting one row per fact and `scope`."""
    tables = [df.withColumn("timeframe", lit(name)) for name, df in facts.items()]
    return union_all(*tables).selectExpr("*", _FACT_SCOPES)


def with_period_bounds(queries: DataFrame, facts: FactsByTimeframe) -> DataFrame:
    """Keep queries that overlap their fact table's range, adding clamped `first` and `last`."""
    bounds = [
        df.selectExpr(
            f"'{name}' AS timeframe", "min(period) AS first", "max(period) AS last"
        )
        for name, df in facts.items()
    ]
    return (
        queries.join(broadcast(union_all(*bounds)), "timeframe")
        .where(
            "from_period <= to_period AND from_period <= last AND to_period >= first"
        )
        .selectExpr(
            *queries.columns,
            "greatest(from_period, first) AS first",
            "least(to_period, last) AS last",
        )
    )


def _explode_request_periods(
    requests: DataFrame, report: str, facts: FactsByTimeframe, metadata: DataFrame
) -> DataFrame:
    """Explode requests into one row per `period`. Without daily facts, all are treated as hourly.

    This turns the range join into an equi-join, so a request is only paired with matching facts.
    """
    timeframe = TIMEFRAME if "daily" in facts else "'hourly'"
    queries = with_selection(
        requests.where(f"report = '{report}'"), metadata
    ).selectExpr(
        "request_id",
        "address",
        "decimals",
        REQUEST_SCOPE,
        f"{timeframe} AS timeframe",
        *RANGE_COLUMNS,
    )
    periods = with_period_bounds(queries, facts).selectExpr(
        "*", "explode(sequence(first, last)) AS period"
    )
    return periods.drop("first", "last", *RANGE_COLUMNS)


def _agent_series(
    requests: DataFrame,
    report: str,
    facts: FactsByTimeframe,
    metadata: DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    request_periods = _explode_request_periods(requests, report, facts, metadata)
    # Force a sort-merge join: both sides are far larger than Spark's file-based size estimates.
    joined = explode_scopes(facts).join(
        hint_sort_merge(request_periods), ["timeframe", "scope", "period", "address"]
    )
    hot_assets = hot_keys(facts["hourly"], "asset")
    return enrich_with_metadata(
        joined.select("request_id", *ACTIVITY_KEY, *measures), metadata, hot_assets
    )


def batch_address_activity(
    requests: DataFrame, hourly: DataFrame, daily: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return the time series for each `address_activity` request."""
    facts = {"hourly": hourly, "daily": daily}
    return _agent_series(requests, "address_activity", facts, metadata, MEASURES)


def batch_address_tvl(
    requests: DataFrame, snapshots: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return the time series for each `address_tvl` request."""
    measures = ["balance", "usd_balance"]
    return _agent_series(
        requests, "address_tvl", {"hourly": snapshots}, metadata, measures
    )


def _total_series(
    requests: DataFrame,
    report: str,
    facts: FactsByTimeframe,
    metadata: DataFrame,
    amounts: Sequence[str],
    counters: Sequence[str] = (),
) -> DataFrame:
    """Aggregate totals once per scope and period, then join them to all matching requests."""
    key_columns = ["timeframe", "scope", "period"]
    usd_columns = [f"usd_{amount}" for amount in amounts]
    raw_sums = named(
        **{amount: f"sum(if(scope = 'all', NULL, {amount}))" for amount in amounts}
    )
    totals = (
        explode_scopes(facts)
        .groupBy(*key_columns)
        .agg(*raw_sums, *usd_sums(*usd_columns), *sums(*counters))
    )
    request_periods = _explode_request_periods(requests, report, facts, metadata)
    return join_skewed(
        request_periods, scratch_table(totals), *key_columns, how="inner"
    ).select("request_id", "period", *amounts, *usd_columns, *counters, "decimals")


def batch_total_activity(
    requests: DataFrame, hourly: DataFrame, daily: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return each `total_activity` request's series; raw amounts are null for the 'all' scope."""
    facts = {"hourly": hourly, "daily": daily}
    return _total_series(requests, "total_activity", facts, metadata, AMOUNTS, COUNTERS)


def batch_total_tvl(
    requests: DataFrame, snapshots: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return each `total_tvl` request's series; the raw balance is null for the 'all' scope."""
    return _total_series(
        requests, "total_tvl", {"hourly": snapshots}, metadata, ["balance"]
    )
