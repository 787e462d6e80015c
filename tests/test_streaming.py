"""Tests for streaming jobs, using small input batches with a restart after each one."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from flowtally.functions.columns import sums
from flowtally.functions.periods import DAILY, HOURLY
from flowtally.jobs.activity import ActivityUpdater
from flowtally.operators.activity import AMOUNTS, COUNTERS, ACTIVITY_KEY
from flowtally.operators.flows import flow_legs
from flowtally.plans import activity_sql, balances_sql, streams
from flowtally.sources.inputs import InputError, Inputs
from flowtally.sources.ledger import LEDGER_TABLES
from flowtally.streaming.activity import start_activity, start_top_agents
from flowtally.streaming.legs import start_flow_legs
from flowtally.streaming.live import start_live
from flowtally.streaming.rates import start_latest_rates
from flowtally.streaming.tvl import start_total_tvl
from flowtally.streaming.users import start_new_users
from flowtally.streaming.windows import start_activity_windows
from tests.support import (
    assert_activity_equal,
    assert_matches_sql,
    assert_rows_equal,
    at,
    list_data_files,
    write_input_files,
    stop,
)
from tests.worked_ledger import (
    DAY,
    HOUR,
    EXPECTED_HOURLY_ROWS,
    LATE_RESPONSE,
    EXPECTED_REPAIRED_HOURLY_ROWS,
    RESPONSES,
    START,
    TABLES,
)


def deliver(job, inputs, store, **tables):
    write_input_files(inputs.root, **tables)
    job(inputs, store).awaitTermination()


@pytest.fixture
def every_batch_twice(monkeypatch):
    """Process each micro-batch twice, simulating a crash just before Spark commits it."""
    foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_twice(writer, process_batch):
        return foreach_batch(
            writer, lambda *args: [process_batch(*args) for _ in range(2)]
        )

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_twice)


def uncommit_last_batch(store, job):
    """Delete the latest commit log entry to simulate a crash between sink write and commit."""
    commits_dir = Path(store.stream_checkpoint(job), "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_batch_reads_only_new_rows_and_joins_them_with_state(make_inputs, store):
    inputs = make_inputs(
        responses=[*RESPONSES, LATE_RESPONSE], outputs=TABLES["outputs"][:-1]
    )
    start_activity(inputs, store, HOURLY).awaitTermination()
    for file in [
        file for name in LEDGER_TABLES for file in list_data_files(inputs.path(name))
    ]:
        file.unlink()
    deliver(
        partial(start_activity, grain=HOURLY),
        inputs,
        store,
        outputs=TABLES["outputs"][-1:],
    )
    assert_activity_equal(store.activity(HOURLY).read(), EXPECTED_REPAIRED_HOURLY_ROWS)


def test_activity_is_corrected_for_late_responses_after_failure(
    make_inputs, store, monkeypatch
):
    run = partial(
        deliver, partial(start_activity, grain=HOURLY), make_inputs(responses=[]), store
    )
    run(responses=RESPONSES[:4])
    assert_activity_equal(store.activity(HOURLY).read(), [])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ActivityUpdater, "publish", stop)
        run(responses=RESPONSES[4:])
    run(responses=[LATE_RESPONSE])
    assert_activity_equal(store.activity(HOURLY).read(), EXPECTED_REPAIRED_HOURLY_ROWS)


def test_running_stream_ingests_new_units_and_outputs(make_inputs, store):
    inputs = make_inputs(responses=[], units=[], outputs=[])
    query = start_activity(inputs, store, HOURLY, every="200 milliseconds")
    try:
        query.processAllAvailable()
        write_input_files(
            inputs.root,
            units=TABLES["units"],
            outputs=TABLES["outputs"],
            responses=RESPONSES,
        )
        # The first call may return on a poll that began before the files were written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_activity_equal(store.activity(HOURLY).read(), EXPECTED_HOURLY_ROWS)


def test_late_response_updates_next_day_leaderboards(
    make_inputs, store, every_batch_twice
):
    unit_times = {
        "eve": START - 1,
        "late": START - 2,
        "morning": START,
        "open": START + 3600,
    }
    inputs = make_inputs(
        responses=[],
        units=list(unit_times.items()),
        outputs=[(unit, "A", "own", 1) for unit in unit_times],
    )
    response_by_unit = {
        unit: (n, "u", "A", unit, None, 0) for n, unit in enumerate(unit_times, 1)
    }
    run = partial(deliver, start_top_agents, inputs, store)
    run(
        responses=[
            response_by_unit["eve"],
            response_by_unit["morning"],
            response_by_unit["open"],
        ]
    )
    run(responses=[response_by_unit["late"]])
    assert_rows_equal(
        store.leaderboards.read().drop("day"),
        [(HOUR - 1, 1, "A", 2.0, 2), (HOUR, 1, "A", 3.0, 3)],
    )


@pytest.mark.parametrize("last", ["responses", "units", "outputs"])
def test_legs_are_written_exactly_once_regardless_of_arrival_order(
    make_inputs, store, last
):
    inputs = make_inputs(**{last: []})
    deliver(start_flow_legs, inputs, store)
    assert_rows_equal(store.flow_legs.read(), [])
    deliver(start_flow_legs, inputs, store, **{last: TABLES[last]})
    uncommit_last_batch(store, "stream_flow_legs")
    deliver(start_flow_legs, inputs, store)
    assert_rows_equal(store.flow_legs.read(), flow_legs(inputs.ledger()).collect())


@pytest.mark.parametrize(
    "hours, expected, late",
    [
        (0, EXPECTED_HOURLY_ROWS, [(8, 50_000_000)]),
        (1, EXPECTED_REPAIRED_HOURLY_ROWS, []),
    ],
)
def test_windows_respect_allowed_lateness(make_inputs, store, hours, expected, late):
    inputs = make_inputs(responses=[])
    window_job = partial(
        start_activity_windows, grain=HOURLY, delay=timedelta(hours=hours)
    )
    deliver(window_job, inputs, store)
    for responses in (RESPONSES[:6], [RESPONSES[6], LATE_RESPONSE]):
        deliver(start_flow_legs, inputs, store, responses=responses)
        deliver(window_job, inputs, store)
    assert_activity_equal(store.activity_windows(HOURLY).read(), expected)
    assert_rows_equal(
        store.late_legs(HOURLY).read().select("aa_response_id", "amount"), late
    )


def test_finalized_and_late_rows_sum_to_hourly_totals(
    spark, sample_dir, every_batch_twice
):
    df = streams.stream_activity_windows(spark, sample_dir)
    assert not df.where("late").isEmpty()
    assert df.groupBy(*ACTIVITY_KEY, "late").count().where("count > 1").isEmpty()
    amounts_sql = f"SELECT {', '.join(ACTIVITY_KEY + AMOUNTS)} FROM ({activity_sql.ACTIVITY_HOURLY})"
    assert_matches_sql(
        df.groupBy(*ACTIVITY_KEY).agg(*sums(*AMOUNTS)), amounts_sql, sample_dir
    )


def test_older_quote_does_not_overwrite_newer_quote(
    make_inputs, store, every_batch_twice
):
    run = partial(deliver, start_latest_rates, make_inputs(rate_history=[]), store)
    run(rate_history=[(1, "a_USD", 2.0, at(20)), (2, "b_USD", 5.0, at(20))])
    run(rate_history=[(3, "a_USD", 1.0, at(10)), (4, "b_USD", None, at(20))])
    rates = store.current_rates.read().drop("valid_from")
    assert_rows_equal(rates, [("a_USD", 1, 2.0), ("b_USD", 4, None)])


def test_total_tvl_uses_earliest_balance_check_per_hour(make_inputs, store):
    run = partial(deliver, start_total_tvl, make_inputs(balance_checks=[]), store)
    for offset, address, holding_count in ((900, "B", 1), (900, "C", 2), (1, "B", 1)):
        run(balance_checks=[(at(START + offset), address, "own", 5)])
        totals = store.total_tvl.read()
        assert_rows_equal(
            totals.selectExpr("unix_seconds(checked_at)", "holdings", "usd_balance"),
            [(START + offset, holding_count, 5.0 * holding_count)],
        )


def test_late_response_backdates_user_first_seen_day(
    make_inputs, store, every_batch_twice
):
    run = partial(deliver, start_new_users, make_inputs(responses=[]), store)
    run(responses=[(1, "u", "A", "t7", None, 0)])
    assert_rows_equal(store.daily_users.read(), [(DAY + 1, "A", 1, 0)])
    run(responses=[(2, "u", "A", "t1", None, 0), (3, "u", "A", "t7", None, 0)])
    uncommit_last_batch(store, "stream_new_users")
    run()
    assert_rows_equal(
        store.daily_users.read(), [(DAY, "A", 1, 0), (DAY + 1, "A", 0, 1)]
    )


def test_live_rows_retain_prices_as_of_write_time(make_inputs, store):
    run = partial(deliver, start_live, make_inputs(responses=RESPONSES[:5]), store)
    run()
    run(
        rate_history=[(9, "GBYTE_USD", 40.0, at(START))],
        metadata_fetches=[(1, at(START), "raw", "RAW", 1)],
        responses=RESPONSES[5:],
        balance_checks=[(at(START + 7200), "A", "base", 3_000_000_000)],
    )
    hourly, daily = (store.activity(grain).read() for grain in (HOURLY, DAILY))
    predicate = "address = 'A' AND asset IS NULL"
    assert_rows_equal(
        hourly.where(predicate).select("period", "usd_amount_in"),
        [(HOUR, 37.0), (HOUR + 1, 80.0)],
    )
    assert_rows_equal(hourly.where("asset = 'raw'").select("usd_amount_out"), [(0.6,)])
    assert_rows_equal(daily.where(predicate).select("usd_amount_in"), [(154.0,)])
    snapshots = store.snapshots.read().where(predicate).select("period", "usd_balance")
    assert_rows_equal(snapshots, [(HOUR + 1, 60.0), (HOUR + 2, 120.0)])


def test_live_snapshot_merges_balance_check_across_batches(
    make_inputs, store, every_batch_twice
):
    run = partial(
        deliver, start_live, make_inputs(responses=[], balance_checks=[]), store
    )
    for batch, expected_addresses in (
        ([(900, "B")], "B"),
        ([(900, "C"), (901, "X")], "BC"),
        ([(900, "D")], "BCD"),
        ([(901, "Y")], "BCD"),
        ([(1, "E")], "E"),
    ):
        run(
            balance_checks=[
                (at(START + offset), address, "own", 5) for offset, address in batch
            ]
        )
        actual_df = store.snapshots.read().select("period", "address", "usd_balance")
        assert_rows_equal(
            actual_df, [(HOUR, address, 5.0) for address in expected_addresses]
        )


def test_live_replay_distributes_responses_evenly_across_batches(spark, sample_dir):
    batches = streams._time_aligned_batches(Inputs(spark, sample_dir), 3)
    batch_sizes = [batch_df.count() for batch_df in batches["responses"]]
    assert max(batch_sizes) < 0.4 * sum(batch_sizes)


def test_stream_rejects_input_with_missing_column(spark, worked, store, tmp_path):
    worked.table("rate_history").drop("rate").write.parquet(
        invalid_path := str(tmp_path / "quotes")
    )
    with pytest.raises(InputError, match="rate_history.rate is missing"):
        start_latest_rates(
            Inputs(spark, worked.root, {"rate_history": invalid_path}), store
        )


def test_history_can_be_replayed_in_single_batch(spark, worked):
    assert_activity_equal(
        streams.stream_activity_hourly(spark, worked.root, instalments=1),
        EXPECTED_HOURLY_ROWS,
    )


def test_live_service_requires_exchange_rates(make_inputs, store):
    with pytest.raises(InputError, match="exchange rates"):
        start_live(make_inputs(rate_history=[]), store)


def test_live_service_amounts_match_batch_jobs(spark, awkward_dir):
    live_df = streams.stream_live_valuation(spark, awkward_dir)
    activity_columns = (*ACTIVITY_KEY, *AMOUNTS, *COUNTERS)
    for series, columns, sql in (
        ("hourly", activity_columns, activity_sql.ACTIVITY_HOURLY),
        ("daily", activity_columns, activity_sql.ACTIVITY_DAILY),
        ("snapshot", (*ACTIVITY_KEY, "balance"), balances_sql.BALANCES_HOURLY),
    ):
        actual_df = live_df.where(f"series = '{series}'").select(*columns)
        assert_matches_sql(
            actual_df, f"SELECT {', '.join(columns)} FROM ({sql})", awkward_dir
        )
