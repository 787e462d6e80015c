"""Tests that stream history stays close to the input size and produces exact join results."""

from functools import partial
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from flowtally.functions.periods import DAILY, HOURLY
from flowtally.operators.flows import flow_legs
from flowtally.operators.joins import union_all
from flowtally.plans import activity_sql, streams_sql
from flowtally.sources import files
from flowtally.sources.ledger import LEDGER_TABLES
from flowtally.sources.store import drop_storage_columns
from flowtally.streaming import history, runner
from flowtally.streaming.activity import start_activity, start_top_agents
from flowtally.streaming.legs import start_flow_legs
from flowtally.streaming.live import start_live
from flowtally.streaming.users import start_new_users
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    get_query_plan,
    stop,
)
from tests.worked_ledger import START


@pytest.fixture
def inputs(make_inputs):
    """Build a synthetic ledger of 3,000 calls over two days, with hashes as unit IDs."""
    units = list(enumerate(sha256(bytes(n)).hexdigest() for n in range(3000)))
    return make_inputs(
        responses=[
            (n + 1, f"u{n % 50}", f"a{n % 7}", unit, None, 0) for n, unit in units
        ],
        units=[(unit, START + 50 * n) for n, unit in units],
        outputs=[
            (unit, f"a{(n + k) % 7}", None, 10**9)
            for n, unit in units
            for k in range(3)
        ],
    )


def assert_checkpoint_compact(job, inputs, store):
    def get_dir_size(path):
        return sum(file.stat().st_size for file in get_file_mtimes(path))

    job(inputs, store).awaitTermination()
    assert get_dir_size(store.stream_checkpoint("")) < 2 * get_dir_size(inputs.root)


def test_daily_activity_checkpoint_is_compact(inputs, store):
    assert_checkpoint_compact(partial(start_activity, grain=DAILY), inputs, store)
    actual_df = drop_storage_columns(store.activity(DAILY).read())
    assert_matches_sql(actual_df, activity_sql.ACTIVITY_DAILY, inputs.root)


@pytest.mark.usefixtures("large_cluster_plans")
def test_large_batches_emit_each_leg_once_without_shuffling_history(
    worked, store, monkeypatch
):
    monkeypatch.setattr(history, "MAX_BROADCAST_ROWS", 0)
    feeds = [
        worked.table(name).selectExpr("*", f"'{name}' AS feed")
        for name in LEDGER_TABLES
    ]
    stream_history = history.StreamHistory(worked, store, "job")
    emitted_legs = []
    for batch_id in range(2):
        legs = stream_history.new_legs(
            union_all(*feeds).where(f"pmod(hash(*), 2) = {batch_id}"), batch_id
        )
        assert "Exchange" not in get_query_plan(legs)
        emitted_legs += legs.collect()
    assert_rows_equal(flow_legs(worked.ledger()), emitted_legs)


def make_events_df(inputs):
    feeds = (
        inputs.table(name).selectExpr("*", f"'{name}' AS feed")
        for name in LEDGER_TABLES
    )
    return union_all(*feeds)


@pytest.mark.usefixtures("large_cluster_plans")
def test_large_batches_are_joined_without_sorting_history(worked, store, monkeypatch):
    monkeypatch.setattr(history, "MAX_BROADCAST_ROWS", 0)
    stream_history = history.StreamHistory(worked, store, "job")
    emitted_legs = []
    for batch_id in range(2):
        legs = stream_history.new_legs(
            make_events_df(worked).where(f"pmod(hash(*), 2) = {batch_id}"), batch_id
        )
        assert "Sort" not in get_query_plan(legs)
        emitted_legs += legs.collect()
    assert_rows_equal(flow_legs(worked.ledger()), emitted_legs)


@pytest.mark.usefixtures("large_cluster_plans")
@pytest.mark.parametrize(
    "units, join", [(100, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_for_skewed_buckets(
    make_inputs, store, monkeypatch, units, join
):
    monkeypatch.setattr(history, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(history, "MAX_HASHED_ROWS", 99)
    inputs = make_inputs(
        responses=[(n + 1, "u", f"a{n}", f"t{n % units}", None, 0) for n in range(100)],
        units=[(f"t{n}", START) for n in range(units)],
        outputs=[(f"t{n % units}", f"a{n}", None, 1) for n in range(100)],
    )
    legs = history.StreamHistory(inputs, store, "job").new_legs(
        make_events_df(inputs), 0
    )
    assert join in get_query_plan(legs)
    assert_matches_sql(legs, activity_sql.FLOW_LEGS, inputs.root)


def test_history_is_written_without_sorting_or_dictionary_encoding(inputs, store):
    (outputs,) = history.StreamHistory(inputs, store, "job").keep(
        0, outputs=inputs.table("outputs")
    )
    path = store.stream_history("job", "outputs").path
    buckets = [
        pq.ParquetFile(file)
        for file in get_file_mtimes(path)
        if file.suffix == ".parquet"
    ]
    for bucket in buckets:
        units = bucket.read()["unit"].to_pylist()
        assert units != sorted(units)
        assert not bucket.metadata.row_group(0).column(1).has_dictionary_page
    assert outputs.fullest_bucket == max(bucket.metadata.num_rows for bucket in buckets)


def test_activity_is_aggregated_without_materializing_legs(worked, store, monkeypatch):
    monkeypatch.setattr(runner, "scratch_table", stop)
    start_activity(worked, store, HOURLY).awaitTermination()
    actual_df = drop_storage_columns(store.activity(HOURLY).read())
    assert_matches_sql(actual_df, activity_sql.ACTIVITY_HOURLY, worked.root)


def test_rejects_checkpoint_with_missing_history(worked, store):
    with pytest.raises(ValueError, match="does not lead up to batch 3"):
        history.StreamHistory(worked, store, "job").keep(3, units=worked.table("units"))


def test_live_service_checkpoint_is_compact(inputs, store):
    assert_checkpoint_compact(start_live, inputs, store)
    actual_df = drop_storage_columns(store.activity(DAILY).read())
    assert_matches_sql(actual_df, activity_sql.ACTIVITY_DAILY, inputs.root)


def test_leaderboards_checkpoint_is_compact(inputs, store):
    assert_checkpoint_compact(start_top_agents, inputs, store)
    actual_df = drop_storage_columns(store.leaderboards.read())
    assert_matches_sql(actual_df, streams_sql.SLIDING_LEADERBOARDS, inputs.root)


def test_user_counts_checkpoint_is_compact(inputs, store, monkeypatch):
    monkeypatch.setattr(history, "MAX_BROADCAST_ROWS", 0)
    assert_checkpoint_compact(start_new_users, inputs, store)
    assert_matches_sql(
        store.daily_users.read(), streams_sql.NEW_AND_RETURNING_USERS, inputs.root
    )


def test_flow_legs_checkpoint_is_compact(inputs, store):
    assert_checkpoint_compact(start_flow_legs, inputs, store)
    assert_matches_sql(store.flow_legs.read(), activity_sql.FLOW_LEGS, inputs.root)


def test_flow_legs_append_is_atomic_and_idempotent_after_crash(
    worked, store, monkeypatch
):
    legs = flow_legs(worked.ledger())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "publish_folder", stop)
        store.flow_legs.append_batch(legs, 0)
    assert_rows_equal(store.flow_legs.read(), [])
    for _ in range(2):
        store.flow_legs.append_batch(legs, 0)
    assert_rows_equal(store.flow_legs.read(), legs.collect())


def test_hourly_activity_does_not_use_state_store(inputs, store):
    query = start_activity(inputs, store, HOURLY)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    actual_df = drop_storage_columns(store.activity(HOURLY).read())
    assert_matches_sql(actual_df, activity_sql.ACTIVITY_HOURLY, inputs.root)
