"""Hourly snapshots of agent balances. Their USD sum is the total value locked (TVL)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from flowtally.functions.assets import normalize_asset
from flowtally.functions.columns import named
from flowtally.functions.periods import HOURLY, period_of, period_start
from flowtally.operators.joins import join_skewed
from flowtally.operators.valuation import Pricing

_SELF_ISSUED = "definer_address <=> address"


def _uncapped_asset_issuers(definitions: DataFrame) -> DataFrame:
    return definitions.where("coalesce(cap, 0) = 0").select("asset", "definer_address")


def _normalize_balances(balances: DataFrame) -> DataFrame:
    return balances.withColumn("asset", normalize_asset("asset"))


def drop_self_issued(balances: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the holdings that count toward TVL, with the native coin normalized to null.

    Uncapped tokens held by their own definer are excluded: the holder can issue any amount, so
    the balance does not reflect value. Zero, negative and undefined holdings are kept.
    """
    return filter_locked_holdings(_normalize_balances(balances), definitions)


def filter_locked_holdings(df: DataFrame, definitions: DataFrame) -> DataFrame:
    """Like `drop_self_issued`, for any DataFrame with an `address` and a normalized `asset`."""
    joined = join_skewed(df, _uncapped_asset_issuers(definitions), "asset")
    return joined.where(f"NOT {_SELF_ISSUED}").select(*df.columns)


def _with_usd_balance(
    balances: DataFrame,
    definitions: DataFrame,
    pricing: Pricing,
    at_hour: Column | None,
) -> DataFrame:
    valued = pricing.value(
        _normalize_balances(balances),
        ["balance"],
        at_hour,
        _uncapped_asset_issuers(definitions),
    )
    return valued.selectExpr(
        *balances.columns, "usd_balance", f"{_SELF_ISSUED} AS self_issued"
    )


def value_balances(
    balances: DataFrame,
    definitions: DataFrame,
    pricing: Pricing,
    at_hour: Column | None = None,
) -> DataFrame:
    """Add `usd_balance` and a `self_issued` flag to all holdings using a single join."""
    pricing = pricing if balances.isStreaming else pricing.expecting(balances)
    return _with_usd_balance(balances, definitions, pricing, at_hour)


def first_checks_per_hour(checks: DataFrame) -> DataFrame:
    """Return the rows of each hour's earliest balance check, with that hour as `period`."""
    hour = period_of("checked_at", HOURLY)
    # Safe to broadcast: one timestamp per hour of history, regardless of the number of holdings.
    earliest = (
        checks.groupBy(hour)
        .agg(*named(checked_at="min(checked_at)"))
        .select("checked_at")
    )
    return checks.join(broadcast(earliest), "checked_at", "left_semi").withColumn(
        "period", hour
    )


def hourly_holdings(checks: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return locked holdings at each hour's earliest check. Hours without a check have no rows."""
    return drop_self_issued(first_checks_per_hour(checks), definitions)


def _build_snapshots(
    balances: DataFrame, definitions: DataFrame, pricing: Pricing
) -> DataFrame:
    """Return locked holdings with the start time of their `period` and USD value at that time."""
    valued = _with_usd_balance(balances, definitions, pricing, col("period"))
    other_columns = [
        name for name in valued.columns if name not in ("period", "self_issued")
    ]
    date = named(date=period_start("period", HOURLY))
    return valued.where("NOT self_issued").select("period", *date, *other_columns)


def balance_snapshot(
    balances: DataFrame, definitions: DataFrame, pricing: Pricing, hour: int
) -> DataFrame:
    """Build the snapshot for one epoch hour from the current balances."""
    with_period = balances.selectExpr("*", f"{hour:d}L AS period")
    return _build_snapshots(with_period, definitions, pricing.expecting(balances))


def hourly_snapshots(
    checks: DataFrame, definitions: DataFrame, pricing: Pricing
) -> DataFrame:
    """Build one snapshot for each hour that has a balance check, keeping its `checked_at`."""
    return _build_snapshots(
        first_checks_per_hour(checks), definitions, pricing.expecting(checks)
    )
