"""Tests for batch job idempotency, crash recovery and incremental processing."""

import re
import time
from dataclasses import replace

import pytest

from flowtally.functions.columns import is_in
from flowtally.functions.periods import DAILY, HOURLY
from flowtally.jobs.activity import (
    ActivityUpdater,
    backfill_activity,
    refresh_activity,
    restate_activity,
)
from flowtally.jobs.catalog import add_missing_tokens, apply_fetches
from flowtally.jobs.catch_up import catch_up, store_summary
from flowtally.jobs.revisions import get_activity_as_of_version, publish_versions
from flowtally.operators.flows import flow_legs
from flowtally.plans.balances import balance_snapshot
from flowtally.sources.inputs import InputError, Inputs
from flowtally.sources.tables import Table
from tests.support import (
    assert_activity_equal,
    assert_rows_equal,
    at,
    get_file_mtimes,
    write_input_files,
    get_query_plan,
    count_scanned_rows,
    settings,
    stopped_at_commit,
)
from tests.worked_ledger import (
    EXPECTED_DAILY_ROWS,
    DAY,
    HOUR,
    EXPECTED_HOURLY_ROWS,
    LATE_RESPONSE,
    EXPECTED_REPAIRED_HOURLY_ROWS,
    RESPONSES,
    START,
)


def test_backfill_is_idempotent(worked, pricing, store):
    for _ in range(2):
        backfill_activity(worked.ledger(), pricing, store, HOURLY)
    activity_df = store.activity(HOURLY).read()
    assert_activity_equal(
        activity_df.where("creation_date IS NOT NULL"), EXPECTED_HOURLY_ROWS
    )


def test_refresh_publishes_hour_once_later_hour_has_flows(worked, pricing, store):
    for up_to, published_count in ((4, 0), (6, 3), (7, 6)):
        refresh_activity(worked.ledger(), pricing, store, HOURLY, up_to)
        assert_activity_equal(
            store.activity(HOURLY).read(), EXPECTED_HOURLY_ROWS[:published_count]
        )
        assert ActivityUpdater(store, HOURLY).cursor == up_to
    assert ActivityUpdater(store, DAILY).cursor == 0

    mtimes_before = get_file_mtimes(store.root)
    refresh_activity(worked.ledger(), pricing, store, HOURLY)
    assert get_file_mtimes(store.root) == mtimes_before


def test_repair_shuffles_stored_rows_once(make_inputs, pricing, store, monkeypatch):
    ledger = make_inputs(responses=[*RESPONSES, LATE_RESPONSE]).ledger()
    refresh_activity(ledger, pricing, store, HOURLY, up_to=7)
    plans, original_save = {}, Table._save

    def capture_plan_and_save(table, df):
        plans[table.path] = get_query_plan(df)
        original_save(table, df)

    monkeypatch.setattr(Table, "_save", capture_plan_and_save)
    refresh_activity(ledger, pricing, store, HOURLY)
    shuffles = re.findall(
        r"(\w+)partitioning\(.*address#", plans[store.activity(HOURLY).path]
    )
    assert shuffles == ["range"]
    assert_activity_equal(store.activity(HOURLY).read(), EXPECTED_REPAIRED_HOURLY_ROWS)


def test_hour_filter_on_tallies_avoids_full_partition_scan(spark, store):
    legs_df = spark.range(480_000).selectExpr(
        f"timestamp_seconds({DAY} * 86400L + id % 24 * 3600) AS event_time",
        "'in' AS direction",
        "'A' AS address",
        "string(NULL) AS asset",
        "string(id) AS trigger_address",
        "1L AS amount",
        "0 AS bounced",
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        ActivityUpdater(store, HOURLY).add(legs_df, 1)
    day_df = store.sender_tallies(HOURLY).read_partitions([DAY])
    two_hours_df = day_df.where(is_in("period", [DAY * 24 + 3, DAY * 24 + 20]))
    assert two_hours_df.count() == 40_000
    assert count_scanned_rows(two_hours_df) <= 80_000


def test_late_response_updates_only_affected_row(make_inputs, pricing, store):
    ledger = make_inputs(responses=[*RESPONSES, LATE_RESPONSE]).ledger()
    refresh_activity(ledger, pricing, store, HOURLY, up_to=7)
    rows_before = set(store.activity(HOURLY).read().collect())

    refresh_activity(ledger, with_doubled_rates(pricing), store, HOURLY)
    rows_after = store.activity(HOURLY).read().collect()
    (repaired,) = set(rows_after) - rows_before
    assert len(rows_after) == len(rows_before)
    assert (repaired.amount_in, repaired.usd_amount_in, repaired.num_users) == (
        19 * 10**8,
        76.0,
        3,
    )


def test_out_of_order_response_is_not_lost_when_cursor_advances(
    make_inputs, pricing, store
):
    out_of_order = [
        ({4: 5, 5: 4}.get(response_id, response_id), *rest)
        for response_id, *rest in RESPONSES
    ]
    ledger = make_inputs(responses=out_of_order).ledger()
    for up_to in (5, None):
        refresh_activity(ledger, pricing, store, HOURLY, up_to)
    assert_activity_equal(store.activity(HOURLY).read(), EXPECTED_HOURLY_ROWS)


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("table", ["sender_tallies", "activity"])
def test_refresh_recovers_from_crash_without_loss_or_duplicates(
    make_inputs, pricing, store, table, after
):
    ledger = make_inputs(responses=[*RESPONSES, LATE_RESPONSE]).ledger()
    refresh_activity(ledger, pricing, store, HOURLY, up_to=2)
    with stopped_at_commit(getattr(store, table)(HOURLY), after):
        refresh_activity(ledger, pricing, store, HOURLY, up_to=7)
    # Later runs may request a different range of responses than the run that crashed.
    for up_to in (3, None):
        refresh_activity(ledger, pricing, store, HOURLY, up_to)
    assert_activity_equal(store.activity(HOURLY).read(), EXPECTED_REPAIRED_HOURLY_ROWS)
    open_hour_df = store.sender_tallies(HOURLY).read().where(f"period = {HOUR + 24}")
    assert_rows_equal(open_hour_df.select("legs_in"), [(1,)])


def with_doubled_rates(pricing):
    return replace(pricing, rates=pricing.rates.selectExpr("pair", "rate * 2 AS rate"))


def test_crash_during_republish_preserves_previous_partition(
    make_inputs, pricing, store
):
    ledger = make_inputs(responses=[*RESPONSES, LATE_RESPONSE]).ledger()
    table = store.activity(HOURLY)
    refresh_activity(ledger, pricing, store, HOURLY, up_to=7)
    previous_version_df = table.read()
    with stopped_at_commit(table):
        refresh_activity(ledger, with_doubled_rates(pricing), store, HOURLY)
    assert_activity_equal(table.read(), EXPECTED_HOURLY_ROWS)
    with stopped_at_commit(table, after=True):
        refresh_activity(ledger, pricing, store, HOURLY)
    refresh_activity(ledger, with_doubled_rates(pricing), store, HOURLY)
    assert_activity_equal(table.read(), EXPECTED_REPAIRED_HOURLY_ROWS)
    assert_activity_equal(previous_version_df, EXPECTED_HOURLY_ROWS)


def test_published_versions_are_immutable(make_inputs, pricing, store):
    inputs = make_inputs()
    publish_versions(inputs.ledger(), pricing, store)
    write_input_files(inputs.root, responses=[LATE_RESPONSE])
    with stopped_at_commit(store.activity_revisions):
        publish_versions(inputs.ledger(), pricing, store)
    with pytest.raises(ValueError, match="never published"):
        get_activity_as_of_version(store, 8)
    publish_versions(inputs.ledger(), with_doubled_rates(pricing), store)

    corrected = (DAY, "A", None, 3_900_000_000, 90_000_000, 156.0, 3.6, 6, 1, 3)
    for version, expected in (
        (1, []),
        (7, EXPECTED_DAILY_ROWS),
        (8, [corrected, *EXPECTED_DAILY_ROWS[1:]]),
    ):
        assert_rows_equal(get_activity_as_of_version(store, version), expected)
    assert_rows_equal(
        store.activity_revisions.read_partitions([8]).select("outcome"),
        [("corrected",)],
    )
    mtimes_before = get_file_mtimes(store.root)
    publish_versions(inputs.ledger(), pricing, store)
    assert get_file_mtimes(store.root) == mtimes_before


@pytest.mark.parametrize("name", ["outputs", "balances", "metadata_fetches"])
def test_catch_up_writes_nothing_if_column_is_missing(
    spark, worked, store, tmp_path, name
):
    worked.table(name).drop("asset").write.parquet(
        invalid_input_path := str(tmp_path / name)
    )
    with pytest.raises(InputError, match=f"{name}.asset is missing"):
        catch_up(Inputs(spark, worked.root, {name: invalid_input_path}), store)
    assert get_file_mtimes(store.root) == {}


def test_snapshot_plan_defaults_to_system_clock(spark, worked, monkeypatch):
    monkeypatch.delenv("FLOWTALLY_NOW")
    start_hour = time.time() // 3600
    assert (
        start_hour
        <= balance_snapshot(spark, worked.root).first().period
        <= time.time() // 3600
    )


def test_activity_table_rejects_second_feed(worked, pricing, store):
    refresh_activity(worked.ledger(), pricing, store, HOURLY, up_to=1)
    with pytest.raises(ValueError, match="maintained by refresh"):
        ActivityUpdater(store, HOURLY, feed="a stream")


def test_restate_updates_only_usd_values_of_rescaled_tokens(worked, pricing, store):
    backfill_activity(worked.ledger(), pricing, store, DAILY)
    new_metadata_df = worked.spark.createDataFrame(
        [("raw", "RAW", 1)], pricing.metadata.schema
    )
    corrected_pricing = replace(
        pricing, metadata=pricing.metadata.union(new_metadata_df)
    )

    changes_df = restate_activity(store, DAILY, pricing.metadata, corrected_pricing)
    assert_rows_equal(changes_df, [(DAY, "A", "raw", 0.0, 6.0, 0.0, 0.6)])
    restated = (DAY, "A", "raw", 0, 3, 0.0, 0.6, 1, 0, 1)
    assert_activity_equal(
        store.activity(DAILY).read(),
        [EXPECTED_DAILY_ROWS[0], restated, *EXPECTED_DAILY_ROWS[2:]],
    )

    mtimes_before = get_file_mtimes(store.root)
    assert_rows_equal(
        restate_activity(store, DAILY, pricing.metadata, corrected_pricing), []
    )
    assert get_file_mtimes(store.root) == mtimes_before


def test_apply_fetches_upserts_full_records_and_ignores_stale_fetches(
    make_inputs, store
):
    inputs = make_inputs(
        metadata_fetches=[
            (1, at(0), "tok", "OLD", 5),
            (2, at(0), "tok", "NEW", None),
            (3, at(0), "raw", "RAW", 1),
            (4, at(0), "own", "SHARE", 0),
        ]
    )
    initial_df = inputs.table("asset_metadata")
    fetches_df = inputs.table("metadata_fetches")
    expected = [
        ("tok", "NEW", None, "updated"),
        ("raw", "RAW", 1, "inserted"),
        ("own", "SHARE", 0, "unchanged"),
        ("nop", "NOPRICE", 4, "unchanged"),
    ]
    assert_rows_equal(apply_fetches(store, initial_df, fetches_df), expected)
    mtimes_before = get_file_mtimes(store.root)
    for replayed_df in (fetches_df, fetches_df.where("fetch_id = 1")):
        unchanged = [(*record, "unchanged") for *record, _ in expected]
        assert_rows_equal(apply_fetches(store, initial_df, replayed_df), unchanged)
    assert get_file_mtimes(store.root) == mtimes_before


def test_add_missing_tokens_inserts_only_unlisted_tokens_in_use_once(
    make_inputs, store
):
    records = [
        (fetch_id, at(0), asset, "X", 1)
        for fetch_id, asset in enumerate(["tok", "raw", "idle"])
    ]
    inputs = make_inputs(metadata_fetches=records)
    initial_df = inputs.table("asset_metadata")
    fetches_df = inputs.table("metadata_fetches")
    for is_added in (True, False):
        catalog_df = add_missing_tokens(
            store, initial_df, flow_legs(inputs.ledger()), fetches_df
        )
        assert_rows_equal(catalog_df.where("name = 'X'"), [("raw", "X", 1, is_added)])


def test_catch_up_requires_exchange_rates(make_inputs, store):
    with pytest.raises(InputError, match="exchange rates"):
        catch_up(make_inputs(rates=[]), store)
    assert get_file_mtimes(store.root) == {}


def test_catch_up_resumes_from_stored_state(make_inputs, store):
    inputs = make_inputs(responses=RESPONSES[:5])
    catch_up(inputs, store, at(START))
    # Metadata arrives late for a token first seen in the previous run.
    write_input_files(
        inputs.root,
        responses=RESPONSES[5:],
        metadata_fetches=[(1, at(0), "raw", "RAW", 1)],
    )
    catch_up(inputs, store, at(START))
    token_activity_df = store.activity(HOURLY).read().where("asset = 'raw'")
    assert_rows_equal(token_activity_df.select("usd_amount_out"), [(0.6,)])
    assert_rows_equal(
        store_summary(store),
        [
            ("activity_hourly", 6, 3, HOUR, HOUR + 1, 78.5, 1),
            ("activity_daily", 5, 3, DAY, DAY, 78.5, 1),
            ("balance_snapshot", 6, 5, HOUR, HOUR, 76.0, 1),
        ],
    )
    mtimes_before = get_file_mtimes(store.root)
    catch_up(inputs, store, at(START + 60))
    assert get_file_mtimes(store.root) == mtimes_before
