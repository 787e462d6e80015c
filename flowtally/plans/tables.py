"""Source tables for reports, read from a store or computed from the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.functions.periods import DAILY, HOURLY, TIMEFRAMES, Grain
from flowtally.jobs.block_sums import load_stored_ranges
from flowtally.operators.activity import activity_view, hourly_and_daily, volume_rollup
from flowtally.operators.balances import hourly_snapshots
from flowtally.operators.block_sums import ActivityRangeAggregator
from flowtally.operators.catalog import ALL, AssetSelector, resolve_asset
from flowtally.operators.filters import filter_checks_in_range
from flowtally.operators.flows import find_most_active_agent
from flowtally.operators.valuation import CurrentPricing
from flowtally.sources.inputs import Inputs
from flowtally.sources.scratch import scratch_table
from flowtally.sources.store import Store


class ReportTables:
    """Report sources. With a `store_dir`, the ledger is only read to find the default agent."""

    def __init__(self, spark: SparkSession, data_dir: str, store_dir: str | None):
        self._inputs = Inputs(spark, data_dir)
        self._store = Store(spark, store_dir) if store_dir else None

    def requests(self) -> DataFrame:
        return self._inputs.table("report_requests")

    def metadata(self) -> DataFrame:
        if self._store and self._store.catalog.is_written():
            return self._store.catalog.read()
        return self._inputs.table("asset_metadata")

    def activity(
        self,
        grain: Grain,
        start: int,
        end: int,
        address: str | None = None,
        asset: AssetSelector = ALL,
    ) -> DataFrame:
        """Return activity for a period range, optionally for a single agent or asset.

        The result may include rows outside these filters.
        """
        if self._store:
            return self._store.activity(grain).read()
        asset = asset if asset is ALL else resolve_asset(asset, self.metadata()).id
        ledger = self._inputs.ledger()
        return activity_view(ledger, self._pricing(), grain, start, end, address, asset)

    def snapshots(self, start: int, end: int) -> DataFrame:
        """Return snapshots for a range of hours. The result may include rows outside the range."""
        if self._store:
            return self._store.snapshots.read()
        return self._snapshots_of(
            filter_checks_in_range(self._inputs.table("balance_checks"), start, end)
        )

    def all_activity(self) -> list[DataFrame]:
        """Return the full hourly and daily activity tables, materialized for reuse."""
        if self._store:
            return [self._store.activity(grain).read() for grain in (HOURLY, DAILY)]
        return list(
            map(scratch_table, hourly_and_daily(self._inputs.ledger(), self._pricing()))
        )

    def activity_ranges(self) -> ActivityRangeAggregator:
        """Return an aggregator for per-agent sums over arbitrary period ranges."""
        if self._store:
            return load_stored_ranges(self._store)
        return ActivityRangeAggregator(dict(zip(TIMEFRAMES, self.all_activity())))

    def hourly_volumes(self) -> DataFrame:
        """Return all hourly activity, with at least the amount and USD value columns."""
        if self._store:
            return self._store.activity(HOURLY).read()
        return volume_rollup(self._inputs.ledger(), self._pricing(), HOURLY)

    def all_snapshots(self) -> DataFrame:
        """Return all snapshots, materialized for reuse."""
        if self._store:
            return self._store.snapshots.read()
        return scratch_table(self._snapshots_of(self._inputs.table("balance_checks")))

    def agent(self, address: str | None) -> str | None:
        """Return the given address, defaulting to the most active agent."""
        return (
            find_most_active_agent(self._inputs.table("responses"))
            if address is None
            else address
        )

    def _pricing(self) -> CurrentPricing:
        return CurrentPricing.read(self._inputs)

    def _snapshots_of(self, checks: DataFrame) -> DataFrame:
        return hourly_snapshots(
            checks, self._inputs.table("asset_definitions"), self._pricing()
        )
