"""Plans for running the service: startup, ingestion and data quality audits."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowtally.jobs.catch_up import catch_up, store_summary
from flowtally.jobs.ingest import control_totals, ingest
from flowtally.operators import audits
from flowtally.operators.activity import hourly_and_daily
from flowtally.operators.flows import read_calls
from flowtally.operators.valuation import CurrentPricing
from flowtally.plans.defaults import DEFAULT_NUM_BATCHES, Clock, value_or_default
from flowtally.service import run_service
from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import LEDGER_TABLES, Ledger
from flowtally.sources.store import Store
from flowtally.streaming.replay import split_unordered


def startup_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Bring a store up to date and summarise its three main tables.

    The first run may have to backfill the full history, so a second run resumes from the store
    and processes any data that arrived in the meantime.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    now = Clock(now).now
    catch_up(inputs, store, now)
    catch_up(inputs, store, now)
    return store_summary(store)


def unattended_service(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    cycle_times: Sequence[datetime | None] | None = None,
) -> DataFrame:
    """Update the three main tables once per cycle and return their change log.

    By default, runs a cycle at noon on each of the last three days, then a final one on all input.
    """
    store = Store(spark, store_dir)
    default_times = [Clock().noon(days_ago) for days_ago in (2, 1, 0)]
    run_service(
        Inputs(spark, data_dir),
        store,
        value_or_default(cycle_times, [*default_times, None]),
    )
    return store.cycle_log.read()


def ingest_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    instalments: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Load an archived ledger into a store in batches and return its daily control totals.

    Rows are assigned to batches by hash, so a rerun produces the same batches and is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    table_batches = [
        split_unordered(inputs.table(name), instalments) for name in LEDGER_TABLES
    ]
    for batch_id, tables in enumerate(zip(*table_batches)):
        ingest(Ledger(*tables), store, batch_id)
    return control_totals(store)


def validate_ledger(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Validate the ledger's schema, then store and return the defects found in its responses."""
    inputs = Inputs(spark, data_dir)
    defects_table = Store(spark, store_dir).ledger_defects
    defects_table.replace(audits.ledger_defects(inputs.ledger()))
    return defects_table.read()


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' high-water mark for publishing and the number of responses beyond it."""
    inputs = Inputs(spark, data_dir)
    return audits.high_water_marks(inputs.ledger(), inputs.table("balance_checks"))


def late_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses that arrived after a later hour had begun, with their lateness."""
    return audits.late_responses(read_calls(Inputs(spark, data_dir)))


def hourly_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between daily activity and the sum of hourly activity."""
    inputs = Inputs(spark, data_dir)
    hourly_df, daily_df = hourly_and_daily(inputs.ledger(), CurrentPricing.read(inputs))
    return audits.hourly_daily_reconciliation(hourly_df, daily_df)


def balance_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings whose balance change between two checks does not match their net flow."""
    inputs = Inputs(spark, data_dir)
    return audits.balance_flow_reconciliation(
        inputs.ledger(), inputs.table("balance_checks")
    )
