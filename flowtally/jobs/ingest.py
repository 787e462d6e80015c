"""Ingest ledger batches into a store partitioned by the day of each row's unit.

Rows may arrive before their units. They are held in an undated partition, which each batch matches
against its own units only. Each batch is written atomically in a single commit.
"""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from flowtally.functions.columns import named
from flowtally.functions.periods import DAILY, period_of
from flowtally.operators.flows import flow_legs
from flowtally.operators.joins import (
    broadcast_if_few,
    hot_keys,
    lookup,
    hint_sort_merge,
    shuffle_partitions,
    union_all,
)
from flowtally.parallel import run_concurrently
from flowtally.sources.inputs import validate_schema
from flowtally.sources.ledger import (
    LEDGER_TABLES,
    UNDATED_PARTITION,
    Ledger,
    StoredLedger,
    select_input_columns,
    day_of,
)
from flowtally.sources.ledger_tables import LedgerTables
from flowtally.sources.scratch import (
    scratch_scope,
    scratch_table,
    scratch_table_with_metrics,
)
from flowtally.sources.store import Store
from flowtally.sources.tables import Table

# Nearly all rows arrive within this many days of their unit. Affects performance, never results.
RECENT_DAYS = 7


def _first_recent_day(tables: LedgerTables) -> int:
    return tables.pointer.state().get("latest_day", 0) - RECENT_DAYS


def _stored_units(tables: LedgerTables, unit_keys: DataFrame) -> list[DataFrame]:
    """Look up stored units by key, scanning older partitions only for keys not in recent ones."""
    days = tables.units.partitions()
    cutoff_day = _first_recent_day(tables)
    matched_dfs = []
    for is_recent in sorted({day >= cutoff_day for day in days}, reverse=True):
        unit_keys, metrics = scratch_table_with_metrics(unit_keys, count="count(*)")
        if not metrics["count"]:
            break
        candidates = tables.units.read().where((col("day") >= cutoff_day) == is_recent)
        matches = candidates.join(
            broadcast_if_few(unit_keys, metrics["count"]), "unit", "left_semi"
        )
        matched_dfs.append(scratch_table(select_input_columns(matches, "units")))
        unit_keys = unit_keys.join(matched_dfs[-1], "unit", "left_anti")
    return matched_dfs


def _get_unit_timestamps(new: Ledger, tables: LedgerTables) -> DataFrame:
    """Return the batch's units, plus at least the stored units its responses and outputs reference.

    If those rows outnumber the stored units, reading all units is cheaper than filtering them.
    """
    stored_count = tables.pointer.state().get("unit_count")
    if stored_count and stored_count <= union_all(new.responses, new.outputs).count():
        existing_units = select_input_columns(tables.units.read(), "units").join(
            new.units, "unit", "left_anti"
        )
        return union_all(new.units, scratch_table(existing_units))
    response_keys = new.responses.selectExpr(
        "stack(2, trigger_unit, response_unit) AS unit"
    ).dropna()
    unit_keys = response_keys.union(new.outputs.select("unit")).distinct()
    return union_all(
        new.units,
        *_stored_units(tables, unit_keys.join(new.units, "unit", "left_anti")),
    )


def _enrich_responses(responses: DataFrame, unit_times: DataFrame) -> DataFrame:
    """Fill in missing unit times. A response gets a `day` once all of its units are resolved."""
    enriched = responses
    for column in ("trigger_unit", "response_unit"):
        lookup_df = unit_times.selectExpr(
            f"unit AS {column}", f"timestamp AS {column}_time"
        )
        enriched = lookup(
            enriched, lookup_df, column, hot=partial(hot_keys, responses, column)
        )
    answer_day = f"greatest(answer_day, {day_of('response_unit_time')})"
    return enriched.selectExpr(
        *select_input_columns(responses, "responses").columns,
        "coalesce(timestamp, trigger_unit_time) AS timestamp",
        f"if(response_unit IS NULL, NULL, {answer_day}) AS answer_day",
    ).selectExpr(
        "*",
        f"if(answer_day = {UNDATED_PARTITION}, {UNDATED_PARTITION}, {day_of('timestamp')}) AS day",
    )


def _join_output_timestamps(
    outputs: DataFrame, unit_times: DataFrame, buckets: int
) -> DataFrame:
    """Add the unit's `timestamp` to each output, sharing one shuffle for the join and bucketing."""
    outputs, unit_times = (
        df.repartition(buckets, "unit") for df in (outputs, unit_times)
    )
    return outputs.join(hint_sort_merge(unit_times), "unit", "left")


def _with_last_id(responses: DataFrame) -> DataFrame:
    daily_max_ids = responses.groupBy("day").agg(*named(last_id="max(aa_response_id)"))
    return responses.drop("last_id").join(broadcast(daily_max_ids), "day")


def _commit(
    tables: LedgerTables,
    writes: Mapping[Table, DataFrame],
    state: dict[str, Any],
    *replaced_days: int,
) -> None:
    """Stage writes to several tables and commit atomically. `replaced_days` may end up empty."""
    write_id = tables.pointer.begin()

    def stage_table(table: Table) -> set[int]:
        cleared_partitions = [
            (day,) for day in table.partitions().intersection(replaced_days)
        ]
        return table.stage(writes[table], write_id, cleared_partitions)["touched"]

    affected_days = run_concurrently(
        tables.units.spark, [partial(stage_table, table) for table in writes]
    )
    tables.pointer.commit(write_id, state)
    for table, days in zip(writes, affected_days):
        table.expire(days)


def _record_batch(state: Mapping[str, Any], batch: int) -> dict[str, Any] | None:
    """Return the batch-tracking state with `batch` added, or None if it was already ingested.

    `whole_before` is a watermark below which all batches are ingested. `ahead` lists the ingested
    batches above it.
    """
    watermark = state.get("whole_before", 0)
    out_of_order = set(state.get("ahead", ()))
    if batch in range(watermark) or batch in out_of_order:
        return None
    out_of_order.add(batch)
    while watermark in out_of_order:
        out_of_order.remove(watermark)
        watermark += 1
    return {"whole_before": watermark, "ahead": sorted(out_of_order)}


@scratch_scope()
def ingest(
    instalment: Ledger,
    store: Store,
    batch: int,
    buckets: int | None = None,
    feed: str = "ingest",
) -> None:
    """Ingest `instalment` as batch number `batch`, skipping it if that number is already stored.

    Batches may arrive in any order. The first one fixes the number of `buckets`, which defaults to
    the shuffle partition count; a backfill join runs one task per bucket. Raises `InputError` if a
    column is missing or has the wrong type.
    """
    for name in LEDGER_TABLES:
        validate_schema(name, getattr(instalment, name).schema)
    tables = store.ledger
    tables.pointer.require_feed(feed)
    if (state := _record_batch(tables.pointer.state(), batch)) is None:
        return
    if "buckets" not in tables.pointer.state():
        buckets = buckets or shuffle_partitions(store.spark)
        tables.pointer.save_state(feed=feed, buckets=buckets, unit_count=0)

    new = Ledger(
        *(
            select_input_columns(getattr(instalment, name), name)
            for name in LEDGER_TABLES
        )
    )
    unit_times = _get_unit_timestamps(new, tables)
    day = expr(day_of("timestamp"))
    outputs = union_all(
        new.outputs, tables.outputs.read_partitions([UNDATED_PARTITION])
    )
    responses = union_all(
        new.responses, tables.responses.read_partitions([UNDATED_PARTITION])
    )
    responses, metrics = scratch_table_with_metrics(
        _enrich_responses(responses, unit_times),
        latest_day=f"max_by(day, if(day = {UNDATED_PARTITION}, NULL, aa_response_id))",
    )
    dfs_with_day = (
        _with_last_id(responses),
        new.units.withColumn("day", day),
        _join_output_timestamps(
            outputs, unit_times, tables.pointer.state()["buckets"]
        ).withColumn("day", day),
    )
    writes = [
        df.withColumn("appended", col("day") != UNDATED_PARTITION)
        for df in dfs_with_day
    ]
    state |= {} if metrics["latest_day"] is None else metrics
    if "unit_count" in (saved_state := tables.pointer.state()):
        state["unit_count"] = saved_state["unit_count"] + new.units.count()
    _commit(tables, dict(zip(tables, writes)), state, UNDATED_PARTITION)


def compact_ledger(store: Store, least_folders: int = 4) -> None:
    """Compact fragmented day partitions older than `RECENT_DAYS` into one file per bucket."""
    tables, writes = store.ledger, {}
    for table in tables:
        days = [
            day
            for (day,) in table.scattered(least_folders)
            if day < _first_recent_day(tables)
        ]
        if days:
            df = table.read_partitions(days).withColumn("appended", lit(False))
            writes[table] = _with_last_id(df) if table is tables.responses else df
    if writes:
        _commit(tables, writes, {})


def control_totals(store: Store) -> DataFrame:
    """Return daily totals for reconciliation against the source. Undated rows get a null period."""
    ledger = StoredLedger.read(store.ledger)
    dfs_by_feed = {
        "responses": ledger.responses.selectExpr(
            "trigger_day AS day", "aa_response_id"
        ),
        "units": ledger.units.select("day"),
        "outputs": ledger.outputs.select("day", "asset", "amount"),
        "legs": flow_legs(ledger).select(*named(day=period_of("event_time", DAILY))),
    }
    return (
        union_all(
            *(df.withColumn("feed", lit(feed)) for feed, df in dfs_by_feed.items())
        )
        .groupBy(*named(period=f"nullif(day, {UNDATED_PARTITION})"))
        .agg(
            *named(
                unit_count="count_if(feed = 'units')",
                response_count="count_if(feed = 'responses')",
                output_count="count_if(feed = 'outputs')",
                leg_count="count_if(feed = 'legs')",
                native_amount="coalesce(sum(if(asset IS NULL, amount, 0)), 0)",
                last_response_id="coalesce(max(aa_response_id), 0)",
            )
        )
    )
