"""Long-running service that incrementally updates hourly activity, daily activity and snapshots.

Each cycle ingests new input files, updates the three tables from the stored ledger using stored
point-in-time rates, and logs its changes. It reads the day partitions affected by the new rows,
and cleans up its scratch tables and any leftovers from earlier cycles of the same run.
"""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from flowtally.functions.columns import named
from flowtally.functions.periods import DAILY, HOURLY
from flowtally.jobs.activity import ActivityUpdater, new_legs
from flowtally.jobs.catch_up import update_activity
from flowtally.jobs.snapshots import snapshot_checks
from flowtally.jobs.totals import Totals, totals_of
from flowtally.operators.valuation import IntervalPricing
from flowtally.parallel import run_concurrently
from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import LEDGER_TABLES, StoredLedger
from flowtally.sources.scratch import scratch_scope
from flowtally.sources.store import Store
from flowtally.streaming.intake import ingest_new_files

_INPUTS = (
    *LEDGER_TABLES,
    "rate_history",
    "balance_checks",
    "asset_definitions",
    "asset_metadata",
)


def get_last_cycle(store: Store) -> int:
    """Return the last logged cycle number, or 0 if the log is empty."""
    return store.cycle_log.state().get("cycle", 0)


def _get_series_totals(store: Store) -> dict[str, Totals]:
    series_tables = {
        "hourly": store.activity(HOURLY),
        "daily": store.activity(DAILY),
        "snapshot": store.snapshots,
    }
    return {name: totals_of(table) for name, table in series_tables.items()}


def _get_last_visible_id(new_responses: DataFrame, time: datetime | None) -> int:
    """Return the id just below that of the first response triggered at or after `time`.

    Falls back to the maximum id if there is no such response, or 0 if there are no responses.
    """
    at_or_after_cutoff = lit(False) if time is None else col("event_time") >= time
    first_excluded_id = F.min(when(at_or_after_cutoff, col("aa_response_id")))
    return (
        new_responses.agg(
            coalesce(first_excluded_id - 1, F.max("aa_response_id"))
        ).first()[0]
        or 0
    )


def _log_cycle(store: Store, cycle: int, initial_totals: dict[str, list]) -> None:
    entries = []
    for series, current in _get_series_totals(store).items():
        previous = Totals(*initial_totals[series])
        entry = named(
            cycle=f"{cycle:d}L",
            series=lit(series),
            rows_added=f"{current.rows_added - previous.rows_added}L",
            rows_corrected=f"{current.rows_corrected - previous.rows_corrected}L",
            last_period=f"{current.last_period or 0}L",
            usd_change=lit((current.usd_cents - previous.usd_cents) / 100),
        )
        entries.append(struct(*entry))
    log_df = store.spark.range(0, 1, 1, 1).select(inline(array(*entries)))
    store.cycle_log.append(log_df, {"cycle": cycle, "unfinished": None})


@scratch_scope()
def run_cycle(inputs: Inputs, store: Store, time: datetime | None = None) -> None:
    """Run the next cycle on all input, or on the input as of `time` (UTC if timezone-naive).

    With a cutoff, the cycle processes earlier balance checks and stops before the first response
    triggered at or after it. The cycle's upper id bound and initial totals are saved first, so
    after an interruption the next call resumes the same cycle and logs its changes exactly once.
    """
    inputs.verify(*_INPUTS)
    time = time and time.replace(tzinfo=time.tzinfo or UTC)
    updaters = [ActivityUpdater(store, grain) for grain in (HOURLY, DAILY)]
    ingest_new_files(inputs, store)
    ledger = StoredLedger.read(store.ledger)
    cursor = min(updater.cursor for updater in updaters)

    if not (cycle_state := store.cycle_log.state().get("unfinished")):
        up_to = _get_last_visible_id(ledger.responses_after(cursor), time)
        cycle_state = {"up_to": up_to, "before": _get_series_totals(store)}
        store.cycle_log.pointer.save_state(unfinished=cycle_state)

    pricing = IntervalPricing.stored(store, inputs.table("asset_metadata"))
    legs = new_legs(ledger, cursor, cycle_state["up_to"])
    checks = inputs.table("balance_checks")
    definitions = inputs.table("asset_definitions")
    checks = checks if time is None else checks.where(col("checked_at") < time)
    steps = [
        partial(update_activity, updater, legs, cycle_state["up_to"], pricing)
        for updater in updaters
    ]
    steps.append(partial(snapshot_checks, checks, definitions, pricing, store))
    run_concurrently(inputs.spark, steps)
    _log_cycle(store, get_last_cycle(store) + 1, cycle_state["before"])


def run_service(
    inputs: Inputs,
    store: Store,
    cycle_times: Iterable[datetime | None],
    first_cycle: int = 1,
) -> None:
    """Run a cycle for each cutoff in `cycle_times`, which may be infinite. None means all input.

    Cycles are numbered from `first_cycle`, and those already logged are skipped, so the same call
    can safely be retried after an interruption.
    """
    if first_cycle > get_last_cycle(store) + 1:
        raise ValueError(
            f"the next cycle is {get_last_cycle(store) + 1}, not {first_cycle}"
        )
    for cycle, time in enumerate(cycle_times, first_cycle):
        if cycle > get_last_cycle(store):
            run_cycle(inputs, store, time)
