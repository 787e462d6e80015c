"""Plans that build activity rollups from the ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowtally.functions.periods import DAILY, HOURLY, WEEKLY, Grain
from flowtally.jobs import activity as jobs
from flowtally.jobs.revisions import publish_versions
from flowtally.operators import activity, catalog, flows
from flowtally.operators.valuation import CurrentPricing, HistoricPricing
from flowtally.parallel import run_concurrently
from flowtally.plans.defaults import DEFAULT_NUM_BATCHES
from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import LEDGER_TABLES
from flowtally.sources.store import Store, drop_storage_columns
from flowtally.streaming.intake import ledger_for_updates, pricing_for_updates
from flowtally.streaming.replay import compute_split_points


def flow_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment into or out of an agent, with its associated response."""
    return flows.flow_legs(Inputs(spark, data_dir).ledger())


def flow_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly flow statistics by direction, including the open hour."""
    return activity.flow_stats(flow_legs(spark, data_dir), HOURLY)


def _backfill(inputs: Inputs, store: Store, grain: Grain) -> DataFrame:
    jobs.backfill_activity(inputs.ledger(), CurrentPricing.read(inputs), store, grain)
    return drop_storage_columns(store.activity(grain).read())


def activity_hourly(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Backfill activity for all closed hours at current rates and return the stored table."""
    return _backfill(Inputs(spark, data_dir), Store(spark, store_dir), HOURLY)


def activity_daily(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Backfill activity for all closed days at current rates and return the stored table."""
    return _backfill(Inputs(spark, data_dir), Store(spark, store_dir), DAILY)


def activity_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity for closed Monday-to-Sunday weeks, keyed by the Monday's epoch day."""
    inputs = Inputs(spark, data_dir)
    return activity.activity_rollup(
        inputs.ledger(), CurrentPricing.read(inputs), WEEKLY
    )


def activity_as_of_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly activity valued at historical rates as of the end of each hour."""
    inputs = Inputs(spark, data_dir)
    return activity.activity_rollup(
        inputs.ledger(), HistoricPricing.read(inputs), HOURLY
    )


def _refresh(
    inputs: Inputs, store: Store, grain: Grain, instalments: int, filed: bool | None
) -> DataFrame:
    inputs.verify(*LEDGER_TABLES, "rate_history", "asset_metadata")
    loaders = (ledger_for_updates, pricing_for_updates)
    tasks = [partial(loader, inputs, store, filed) for loader in loaders]
    ledger, pricing = run_concurrently(inputs.spark, tasks)
    new_responses = ledger.responses_after(jobs.ActivityUpdater(store, grain).cursor)
    for upper_bound in (
        *compute_split_points(new_responses, "aa_response_id", instalments),
        None,
    ):
        jobs.refresh_activity(ledger, pricing, store, grain, upper_bound)
    return drop_storage_columns(store.activity(grain).read())


def refresh_activity_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    instalments: int = DEFAULT_NUM_BATCHES,
    filed: bool | None = None,
) -> DataFrame:
    """Incrementally refresh the hourly table in batches, each resuming from the saved cursor.

    Rows are valued at historical rates, so batch boundaries do not affect the result. A large
    ledger or quote feed is first staged in the store so that each batch reads only the days it
    needs; a small one is scanned in place. Set `filed` to True or False to force or skip staging.
    """
    return _refresh(
        Inputs(spark, data_dir), Store(spark, store_dir), HOURLY, instalments, filed
    )


def refresh_activity_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    instalments: int = DEFAULT_NUM_BATCHES,
    filed: bool | None = None,
) -> DataFrame:
    """Incrementally refresh the daily table in batches, using a separate cursor."""
    return _refresh(
        Inputs(spark, data_dir), Store(spark, store_dir), DAILY, instalments, filed
    )


def activity_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    filed: bool | None = None,
) -> DataFrame:
    """Publish versioned daily activity and return the rows each version inserted or corrected.

    A large ledger is first staged in the store so that later runs read only the affected days.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    pricing = CurrentPricing.read(inputs)
    publish_versions(ledger_for_updates(inputs, store, filed), pricing, store)
    return store.activity_revisions.read()


def restate_activity(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Restate stored daily USD values using fetched token decimals and return the changed rows.

    If the store has no daily activity, it is first backfilled using the old catalog.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    old = CurrentPricing.read(inputs)
    if store.activity(DAILY).read().isEmpty():
        jobs.backfill_activity(inputs.ledger(), old, store, DAILY)
    updated = catalog.upsert_metadata(old.metadata, inputs.table("metadata_fetches"))
    return jobs.restate_activity(
        store, DAILY, old.metadata, CurrentPricing(old.rates, updated)
    )
