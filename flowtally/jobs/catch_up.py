"""Bring the whole store up to date. Run this job at start-up and then on a schedule."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from flowtally.functions.columns import named
from flowtally.functions.money import usd_sum
from flowtally.functions.periods import DAILY, HOURLY
from flowtally.jobs.activity import ActivityUpdater, new_legs
from flowtally.jobs.block_sums import refresh_block_sums
from flowtally.jobs.catalog import add_missing_tokens, current_catalog
from flowtally.jobs.snapshots import snapshot_if_due
from flowtally.operators.catalog import distinct_assets
from flowtally.operators.flows import high_water_mark
from flowtally.operators.joins import union_all
from flowtally.operators.valuation import CurrentPricing, Pricing
from flowtally.parallel import run_concurrently
from flowtally.sources.inputs import Inputs, require_non_empty
from flowtally.sources.ledger import responses_after
from flowtally.sources.scratch import scratch_scope
from flowtally.sources.store import Store


def _backfill_catalog(inputs: Inputs, store: Store, legs: DataFrame | None) -> None:
    """Add missing catalogue entries for tokens in use. Those without metadata are retried later."""
    initial_df = inputs.table("asset_metadata")
    unlisted_table = store.unlisted_tokens
    if legs is not None:
        assets_df = distinct_assets(union_all(legs, unlisted_table.read()))
        unlisted_table.replace(
            assets_df.join(current_catalog(store, initial_df), "asset", "left_anti")
        )
    add_missing_tokens(
        store, initial_df, unlisted_table.read(), inputs.table("metadata_fetches")
    )


def update_activity(
    updater: ActivityUpdater, legs: DataFrame | None, newest: int, pricing: Pricing
) -> None:
    """Apply `new_legs` output to an activity table and its block sums, up to response `newest`."""
    if legs is not None:
        updater.add(responses_after(legs, updater.cursor), newest)
    updater.publish(pricing)
    refresh_block_sums(updater.store, updater.grain)


@scratch_scope()
def catch_up(inputs: Inputs, store: Store, now: datetime | None = None) -> None:
    """Backfill the catalogue, then update hourly activity, daily activity and the snapshot.

    Nothing is written until exchange rates are available, because stored rows keep their USD
    values. New responses are joined to the ledger once and reused for the catalogue and both grains.
    """
    inputs.verify("balances", "asset_definitions", "asset_metadata", "metadata_fetches")
    ledger = inputs.ledger()
    rates_df = inputs.table("rates")
    require_non_empty(rates_df, "exchange rates")
    for table in (store.activity(HOURLY), store.activity(DAILY), store.snapshots):
        table.create()

    updaters = [ActivityUpdater(store, grain) for grain in (HOURLY, DAILY)]
    cursor = min(updater.cursor for updater in updaters)
    max_response_id = high_water_mark(ledger.responses_after(cursor), "aa_response_id")
    legs_df = new_legs(ledger, cursor, max_response_id)
    _backfill_catalog(inputs, store, legs_df)
    pricing = CurrentPricing(rates_df, store.catalog.read())

    def take_snapshot() -> None:
        balances_df = inputs.table("balances")
        definitions_df = inputs.table("asset_definitions")
        snapshot_if_due(balances_df, definitions_df, pricing, store, now)

    update_tasks = [
        partial(update_activity, updater, legs_df, max_response_id, pricing)
        for updater in updaters
    ]
    run_concurrently(inputs.spark, [*update_tasks, take_snapshot])


def store_summary(store: Store) -> DataFrame:
    """Return the row count, agent count, period range and USD total of the three main tables."""
    tables = {
        "activity_hourly": (store.activity(HOURLY), "usd_amount_in"),
        "activity_daily": (store.activity(DAILY), "usd_amount_in"),
        "balance_snapshot": (store.snapshots, "usd_balance"),
    }
    summary_dfs = [
        table.read().agg(
            *named(
                job=f"'{job}'",
                row_count="count(*)",
                agents="count(DISTINCT address)",
                first_period="coalesce(min(period), 0)",
                last_period="coalesce(max(period), 0)",
                usd_total=usd_sum(usd_col),
                unpriced_rows=f"count_if({usd_col} IS NULL)",
            )
        )
        for job, (table, usd_col) in tables.items()
    ]
    return union_all(*summary_dfs)
