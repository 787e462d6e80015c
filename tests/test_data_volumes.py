"""Tests that jobs minimize the number and size of shuffles and writes for large tables."""

import re
from datetime import timedelta
from threading import Lock

import pyarrow.parquet as pq
import pytest

from flowtally.functions.periods import DAILY, HOURLY
from flowtally.jobs import activity, ingest
from flowtally.jobs.revisions import publish_versions
from flowtally.operators.flows import flow_legs
from flowtally.sources.ledger import (
    LEDGER_TABLES,
    UNDATED_PARTITION,
    Ledger,
    StoredLedger,
)
from flowtally.sources.ledger_tables import BucketedTable
from flowtally.sources.scratch import scratch_table
from flowtally.sources.tables import Table
from flowtally.streaming.windows import start_activity_windows
from tests.support import (
    assert_activity_equal,
    assert_rows_equal,
    list_data_files,
    get_query_plan,
    stop,
)
from tests.worked_ledger import EXPECTED_DAILY_ROWS, HOUR, EXPECTED_HOURLY_ROWS, TABLES


@pytest.fixture
def write_plans(monkeypatch, large_cluster_plans):
    """Capture the query plan of the latest write to each stored table, keyed by path."""
    plans, stdout_lock = {}, Lock()
    for table_class in (Table, BucketedTable):

        def record_plan(table, df, *args, save=table_class._save):
            with stdout_lock:
                plans[table.path] = get_query_plan(df)
            save(table, df, *args)

        monkeypatch.setattr(table_class, "_save", record_plan)
    return plans


@pytest.fixture
def regrouped_periods(monkeypatch):
    """Capture the periods whose stored partial aggregates are re-aggregated by sender."""
    periods = set()
    original_aggregate = activity.add_up_tallies

    def record_periods(partials_df, *aggregates):
        periods.update(row.period for row in partials_df.collect())
        return original_aggregate(partials_df, *aggregates)

    monkeypatch.setattr(activity, "add_up_tallies", record_periods)
    return periods


def count_shuffles_with_column(column, plan):
    return len(re.findall(rf"\(\d+\) Exchange\nInput .*\b{column}#", plan))


def test_ingest_shuffles_outputs_once(worked, store, write_plans):
    ingest.ingest(worked.ledger(), store, 0)
    assert (
        count_shuffles_with_column("amount", write_plans[store.ledger.outputs.path])
        == 1
    )
    assert_rows_equal(store.ledger.outputs.read().drop("day"), TABLES["outputs"])


def test_revisions_shuffle_senders_once(worked, pricing, store, write_plans):
    publish_versions(worked.ledger(), pricing, store)
    assert (
        count_shuffles_with_column(
            "trigger_address", write_plans[store.activity_revisions.path]
        )
        == 1
    )
    assert_rows_equal(
        store.activity_revisions.read().drop("version", "outcome"), EXPECTED_DAILY_ROWS
    )


def test_refresh_reaggregates_only_hours_spanning_batches(
    worked, pricing, store, regrouped_periods
):
    for up_to in (1, None):
        activity.refresh_activity(worked.ledger(), pricing, store, HOURLY, up_to)
    assert regrouped_periods == {HOUR}
    assert_activity_equal(store.activity(HOURLY).read(), EXPECTED_HOURLY_ROWS)


def test_stored_and_scratch_tables_use_zstd_compression(worked, pricing, store):
    ingest.ingest(worked.ledger(), store, 0)
    activity.refresh_activity(worked.ledger(), pricing, store, DAILY)
    for file in (
        *list_data_files(store.root),
        *scratch_table(worked.table("units")).inputFiles(),
    ):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_batch_larger_than_stored_units_skips_lookup(worked, store, monkeypatch):
    responses, units, outputs = map(worked.table, LEDGER_TABLES)
    ingest.ingest(
        Ledger(responses.limit(0), units.where("unit < 't4'"), outputs.limit(0)),
        store,
        0,
    )
    monkeypatch.setattr(ingest, "_stored_units", stop)
    # One unit appears in both batches.
    ingest.ingest(Ledger(responses, units.where("unit >= 't3'"), outputs), store, 1)
    assert_rows_equal(store.ledger.outputs.read_partitions([UNDATED_PARTITION]), [])
    assert_rows_equal(
        flow_legs(StoredLedger.read(store.ledger)), flow_legs(worked.ledger()).collect()
    )


def test_windows_reaggregate_only_hours_spanning_batches(
    worked, store, regrouped_periods
):
    for batch_id, predicate in enumerate(("aa_response_id = 1", "aa_response_id > 1")):
        store.flow_legs.append_batch(
            flow_legs(worked.ledger()).where(predicate), batch_id
        )
        start_activity_windows(worked, store, HOURLY, timedelta(0)).awaitTermination()
    assert regrouped_periods == {HOUR}
    assert_activity_equal(store.activity_windows(HOURLY).read(), EXPECTED_HOURLY_ROWS)
