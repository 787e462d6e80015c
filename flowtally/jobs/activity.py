"""Backfill and incrementally update the stored activity tables.

An update has two steps: append the new legs as sender tallies, then recompute the affected rows and
newly closed periods from all their tallies. Processed responses are never rejoined to the ledger,
and a late-arriving response corrects the row it belongs to. Each step is a single commit that also
saves its cursor, so an interrupted update resumes at the pending step.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from flowtally.functions.columns import is_in, named
from flowtally.functions.periods import Grain, closing_hour, period_day
from flowtally.jobs.totals import all_added, publish_counted
from flowtally.operators.activity import (
    AMOUNTS,
    COUNTERS,
    ACTIVITY_KEY,
    USD_AMOUNTS,
    activity_rollup,
    add_up_tallies,
    merge_flows,
    sender_tallies,
    value_activity,
)
from flowtally.operators.flows import flow_legs, high_water_mark
from flowtally.operators.joins import join_skewed, union_all
from flowtally.operators.valuation import Pricing
from flowtally.parallel import run_concurrently
from flowtally.sources.ledger import Ledger
from flowtally.sources.scratch import (
    Metrics,
    materialize_with,
    scratch_scope,
    scratch_table,
)
from flowtally.sources.store import Store, with_write_time
from flowtally.sources.tables import Table

_log = logging.getLogger(__name__)


def with_storage_columns(activity: DataFrame, grain: Grain) -> DataFrame:
    """Add the write timestamp and the `day` partition column to activity rows."""
    return with_write_time(activity).withColumn("day", period_day("period", grain))


def build_batch_tallies(legs: DataFrame, grain: Grain, batch: int) -> DataFrame:
    """Aggregate a batch of legs into sender tallies, with `day` and `batch` columns for storage."""
    storage_cols = {
        "day": period_day("period", grain),
        "batch": lit(batch).cast("long"),
    }
    return sender_tallies(legs, grain).withColumns(storage_cols)


def _union_row_versions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union existing rows as `old` structs and updates as `new` structs, with their day and key."""
    row_struct = f"struct({', '.join(existing_df.columns)})"
    old_df = existing_df.selectExpr("day", *ACTIVITY_KEY, f"{row_struct} AS old")
    return union_all(
        old_df, updates_df.selectExpr("day", *ACTIVITY_KEY, f"{row_struct} AS new")
    )


def _as_merge_target(
    table: Table, compare_cols: Sequence[str] = (*AMOUNTS, *COUNTERS)
) -> Table:
    """Return the table configured to upsert the output of `_union_row_versions`.

    An existing row is replaced only if one of `compare_cols` changed. The shuffle that clusters
    the files also co-locates each row's versions, so no join is needed. Each row gets the `outcome`
    and `old_usd` columns that `publish_counted` expects.
    """
    is_unchanged = " AND ".join(f"old.{name} <=> new.{name}" for name in compare_cols)
    outcome_expr = f"""CASE WHEN old IS NULL THEN 'added'
                       WHEN NOT (new IS NULL OR {is_unchanged}) THEN 'corrected' END AS outcome"""

    def merge_versions(versions_df: DataFrame) -> DataFrame:
        return (
            versions_df.groupBy(*table.partition_by, *table.sort_by)
            .agg(*named(old="any_value(old, true)", new="any_value(new, true)"))
            .selectExpr("*", outcome_expr)
            .selectExpr("*", "if(outcome IS NULL, old, new) AS chosen")
            .selectExpr("chosen.*", "outcome", "old.usd_amount_in AS old_usd")
        )

    return replace(table, combine=merge_versions)


def aggregate_sender_tallies(
    tallies_df: DataFrame, fresh_from: int | None, *aggregates: Column
) -> DataFrame:
    """Apply `add_up_tallies`, skipping the shuffle for periods at or after `fresh_from`, if given.

    Those periods occur in a single batch, so they already have one tally per sender.
    """
    if fresh_from is None:
        return add_up_tallies(tallies_df, *aggregates)
    agg_df = add_up_tallies(tallies_df.where(f"period < {fresh_from:d}"), *aggregates)
    return agg_df.union(
        tallies_df.where(f"period >= {fresh_from:d}").select(*agg_df.columns)
    )


def _get_rows_to_publish(
    tallies_df: DataFrame, fresh_from: int | None, published: dict[str, Any]
) -> DataFrame:
    """Return all rows of newly closed periods, plus updated rows of previously closed periods.

    A row's latest batch id shows whether it was updated, which avoids a join skewed by
    high-volume agents.
    """
    max_batch = named(batch="max(batch)")
    rollup_df = merge_flows(
        aggregate_sender_tallies(tallies_df, fresh_from, *max_batch), *max_batch
    )
    if (prev_open_period := published.get("open_period")) is not None:
        rollup_df = rollup_df.where(
            f"period >= {prev_open_period:d} OR batch > {published['cursor']:d}"
        )
    return rollup_df.drop("batch")


@scratch_scope()
def backfill_activity(
    ledger: Ledger, pricing: Pricing, store: Store, grain: Grain
) -> None:
    """Compute all closed periods from the ledger and overwrite their day partitions."""
    activity_df = with_storage_columns(activity_rollup(ledger, pricing, grain), grain)
    store.activity(grain).replace_partitions(activity_df)


class ActivityUpdater:
    """Incrementally updates a stored activity table from batches of legs.

    The cursor is a response id for refreshes and a micro-batch counter for streams. A table must
    therefore always use the same `feed`; any other is rejected.
    """

    def __init__(self, store: Store, grain: Grain, feed: str = "refresh"):
        self.store = store
        self.grain = grain
        self._feed = feed
        self._table = store.activity(grain)
        self._tallies = store.sender_tallies(grain)
        self._tallies.pointer.require_feed(feed)

    @property
    def cursor(self) -> int:
        """The high-water mark of the legs added so far."""
        return self._tallies.state().get("cursor", 0)

    def add(self, legs: DataFrame, cursor: int) -> None:
        """Append tallies for the legs from the saved cursor to `cursor`, unless already applied."""
        saved_state = self._tallies.state()
        if cursor <= saved_state.get("cursor", 0):
            return
        is_published = self._table.state().get("cursor") == saved_state.get("cursor")
        pending = (
            saved_state.get("due", [])[-1:] if is_published else saved_state["due"]
        )

        def build_state(metrics: Metrics) -> dict[str, Any]:
            """Build the commit state. `due` lists the periods to publish, then the open period."""
            due = sorted({*pending, *metrics["periods"]})
            fresh_from = next(
                (period for period in due if not pending or period > pending[-1]), None
            )
            return {
                "feed": self._feed,
                "cursor": cursor,
                "due": due,
                "fresh_from": fresh_from,
            }

        tallies_df = build_batch_tallies(legs, self.grain, cursor)
        self._tallies.append(tallies_df, build_state, periods="collect_set(period)")

    @scratch_scope()
    def publish(self, pricing: Pricing) -> None:
        """Price the rows updated or closed by new legs, and upsert them into their day partitions.

        Existing rows whose flows are unchanged keep their USD values.
        """
        tally_state = self._tallies.state()
        published = self._table.state()
        grain = self.grain
        if published.get("cursor") == tally_state.get("cursor"):
            return
        *closed_periods, open_period = tally_state["due"] or [None]
        state = {"cursor": tally_state["cursor"], "open_period": open_period}
        if not closed_periods:
            self._table.pointer.save_state(**state)
            return
        days = set(map(grain.day_of, closed_periods))
        tallies_df = self._tallies.read_partitions(days).where(
            is_in("period", closed_periods)
        )
        pricing = pricing.during(
            *map(grain.closing_hour_of, (closed_periods[0], closed_periods[-1]))
        )
        build_rollup = partial(
            scratch_table,
            _get_rows_to_publish(tallies_df, tally_state.get("fresh_from"), published),
        )
        prepare_pricing = partial(
            pricing.prepared_for, tallies_df, closing_hour("period", grain)
        )
        rollup_df, pricing = run_concurrently(
            self.store.spark, [build_rollup, prepare_pricing]
        )
        df = with_storage_columns(value_activity(rollup_df, pricing, grain), grain)
        if self._table.is_written():
            target = _as_merge_target(self._table)
            df = _union_row_versions(self._table.read_partitions(days), df)
        else:
            target, df = self._table, all_added(df)
        row_count = publish_counted(target, df, "usd_amount_in", **state)
        _log.info(
            "%s: %d rows for days %s, %s",
            self._table.path,
            row_count,
            sorted(days),
            state,
        )


def _read_legs_between(ledger: Ledger, cursor: int, newest: int) -> DataFrame:
    return flow_legs(ledger.with_responses(ledger.responses_after(cursor, newest)))


def new_legs(ledger: Ledger, cursor: int, newest: int) -> DataFrame | None:
    """Materialise the legs for response ids in (`cursor`, `newest`] for reuse across updates.

    Returns None if the cursor has already reached `newest`.
    """
    if newest <= cursor:
        return None
    return scratch_table(_read_legs_between(ledger, cursor, newest).drop("payee"))


def refresh_activity(
    ledger: Ledger,
    pricing: Pricing,
    store: Store,
    grain: Grain,
    up_to: int | None = None,
) -> None:
    """Process the responses after the table's saved cursor, optionally stopping at id `up_to`.

    Event times may be out of order, but responses must arrive in id order and after their units
    and outputs.
    """
    updater = ActivityUpdater(store, grain)
    cursor = updater.cursor
    max_response_id = high_water_mark(
        ledger.responses_after(cursor, up_to), "aa_response_id"
    )
    if max_response_id > cursor:
        updater.add(
            _read_legs_between(ledger, cursor, max_response_id), max_response_id
        )
    updater.publish(pricing)


def restate_activity(
    store: Store, grain: Grain, old_metadata_df: DataFrame, pricing: Pricing
) -> DataFrame:
    """Revalue stored rows for tokens whose decimals differ between `pricing` and `old_metadata_df`.

    USD values are recomputed from the raw amounts, and only day partitions with a changed value
    are rewritten. Returns the changed rows with their old and new values.
    """
    old_decimals_df = old_metadata_df.selectExpr("asset", "decimals AS old_decimals")
    rescaled_df = (
        pricing.metadata.join(old_decimals_df, "asset", "full")
        .where("greatest(decimals, 0) != greatest(old_decimals, 0)")
        .select("asset")
    )
    table = store.activity(grain)
    pricing = pricing.expecting(table.read())
    old_names = {name: f"old_{name}" for name in USD_AMOUNTS}
    affected_df = join_skewed(
        table.read(), rescaled_df, "asset", how="semi", hot=pricing.hot_assets
    )
    revalued_df = pricing.value(
        affected_df.withColumnsRenamed(old_names),
        AMOUNTS,
        closing_hour("period", grain),
    )
    is_changed = " OR ".join(
        f"{new} IS DISTINCT FROM {old}" for new, old in old_names.items()
    )
    revalued_df, metrics = materialize_with(
        revalued_df, days=f"collect_set(if({is_changed}, day, NULL))"
    )
    changed_df = revalued_df.where(is_changed)
    if metrics["days"]:
        versions_df = _union_row_versions(
            table.read_partitions(metrics["days"]), with_write_time(changed_df)
        )
        _as_merge_target(table, USD_AMOUNTS).replace_partitions(versions_df)
    return changed_df.select(*ACTIVITY_KEY, *old_names.values(), *USD_AMOUNTS)
