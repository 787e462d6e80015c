"""Plans that snapshot and analyze agent balances and total value locked (TVL)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowtally.jobs.snapshots import snapshot_checks, snapshot_if_due
from flowtally.jobs.statements import rebuild_statements
from flowtally.operators import holdings
from flowtally.operators.balances import hourly_holdings, hourly_snapshots
from flowtally.operators.valuation import CurrentPricing, HistoricPricing
from flowtally.plans.defaults import Clock
from flowtally.sources.inputs import Inputs
from flowtally.sources.store import Store, drop_storage_columns


def _read_balances_and_definitions(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.table("balances"), inputs.table("asset_definitions")


def _read_checks_and_definitions(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.table("balance_checks"), inputs.table("asset_definitions")


def balance_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None
) -> DataFrame:
    """Return this hour's snapshot, first writing it from current balances if it is missing."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    clock = Clock(now)
    snapshot_if_due(
        *_read_balances_and_definitions(inputs),
        CurrentPricing.read(inputs),
        store,
        clock.now
    )
    return drop_storage_columns(store.snapshots.read_partitions([clock.hours_ago(0)]))


def balances_hourly(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write a snapshot for each new hour with a balance check and return all stored snapshots."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    snapshot_checks(
        *_read_checks_and_definitions(inputs), CurrentPricing.read(inputs), store
    )
    return drop_storage_columns(store.snapshots.read())


def balances_as_of_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots valued at historical rates as of the start of each hour."""
    inputs = Inputs(spark, data_dir)
    return hourly_snapshots(
        *_read_checks_and_definitions(inputs), HistoricPricing.read(inputs)
    ).drop("checked_at")


def agent_statements(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Rebuild and store each agent's daily balances and USD values since the earliest flow."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    rebuild_statements(inputs, HistoricPricing.read(inputs), store)
    return store.statements.read()


def tvl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify current holdings as counted in TVL, unpriced or self-issued."""
    inputs = Inputs(spark, data_dir)
    return holdings.tvl_coverage(
        *_read_balances_and_definitions(inputs), CurrentPricing.read(inputs)
    )


def agent_tvl_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's hourly TVL, forward-filling and flagging hours with no snapshot."""
    inputs = Inputs(spark, data_dir)
    snapshots = hourly_snapshots(
        *_read_checks_and_definitions(inputs), CurrentPricing.read(inputs)
    )
    return holdings.agent_tvl_gap_filled(snapshots)


def tvl_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each agent's TVL change between snapshots into price and holding effects."""
    inputs = Inputs(spark, data_dir)
    holdings_df = hourly_holdings(*_read_checks_and_definitions(inputs))
    return holdings.tvl_change_attribution(holdings_df, HistoricPricing.read(inputs))


def asset_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each asset's locked holdings across agents."""
    return holdings.asset_concentration(
        *_read_balances_and_definitions(Inputs(spark, data_dir))
    )
