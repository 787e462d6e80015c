"""Tests for ledger ingestion and for incremental updates that read the stored ledger."""

import re

import pytest

from flowtally.functions.periods import DAILY, HOURLY
from flowtally.jobs.activity import refresh_activity
from flowtally.jobs.ingest import compact_ledger, control_totals, ingest
from flowtally.operators.flows import flow_legs
from flowtally.sources.inputs import InputError, Inputs
from flowtally.sources.ledger import (
    LEDGER_TABLES,
    UNDATED_PARTITION,
    Ledger,
    StoredLedger,
)
from flowtally.streaming.intake import start_ledger
from tests.support import (
    assert_activity_equal,
    assert_rows_equal,
    get_file_mtimes,
    get_query_plan,
    corrupt_partitions,
    stopped_at_commit,
)
from tests.worked_ledger import (
    DAY,
    LATE_RESPONSE,
    EXPECTED_REPAIRED_HOURLY_ROWS,
    RESPONSES,
    START,
    TABLES,
)


def make_single_table_ledger(inputs, table_name):
    return Ledger(
        *(inputs.table(name).where(str(name == table_name)) for name in LEDGER_TABLES)
    )


def test_out_of_order_batches_are_ingested_exactly_once_despite_crash(
    make_inputs, store
):
    outputs = [*TABLES["outputs"], *[("ghost", "A", None, 5)] * 2]
    inputs = make_inputs(outputs=outputs)
    ingest(make_single_table_ledger(inputs, "outputs"), store, 2)
    with stopped_at_commit(store.ledger.units):
        ingest(make_single_table_ledger(inputs, "units"), store, 0)
    assert_rows_equal(StoredLedger.read(store.ledger).units, [])
    ingest(make_single_table_ledger(inputs, "units"), store, 0)
    ingest(make_single_table_ledger(inputs, "responses"), store, 1)

    mtimes_before = get_file_mtimes(store.root)
    for batch_id in range(3):
        ingest(inputs.ledger(), store, batch_id)
    assert get_file_mtimes(store.root) == mtimes_before
    assert_rows_equal(StoredLedger.read(store.ledger).outputs.drop("day"), outputs)
    assert_rows_equal(
        control_totals(store),
        [
            (DAY, 9, 6, 13, 11, 3_990_000_016, 6),
            (DAY + 1, 1, 1, 1, 1, 10**9, 7),
            (None, 0, 0, 2, 0, 10, 0),
        ],
    )


def test_batch_with_missing_column_writes_nothing(worked, store):
    ledger = worked.ledger()
    with pytest.raises(InputError, match="outputs.asset is missing"):
        ingest(
            Ledger(ledger.responses, ledger.units, ledger.outputs.drop("asset")),
            store,
            0,
        )
    assert get_file_mtimes(store.root) == {}


def test_refresh_accepts_stored_ledger(spark, make_inputs, pricing, store):
    ingest(make_inputs(responses=[*RESPONSES, LATE_RESPONSE]).ledger(), store, 0)
    ledger = Inputs(spark, "nowhere", {"ledger": store.root}).ledger()
    for up_to in (7, None):
        refresh_activity(ledger, pricing, store, HOURLY, up_to)
    assert_activity_equal(store.activity(HOURLY).read(), EXPECTED_REPAIRED_HOURLY_ROWS)


@pytest.mark.usefixtures("large_cluster_plans")
def test_many_late_responses_read_only_affected_partitions(spark, pricing, store):
    # Twelve days of 3,000 calls, each with a next-day response. Days 2 and 7 arrive late.
    calls = spark.range(36_000).selectExpr("id", f"{DAY} + id div 3000 AS day")
    responses = calls.selectExpr(
        f"id + if(day - {DAY} IN (2, 7), 50000, 1) AS aa_response_id",
        "'u' AS trigger_address",
        "'A' AS aa_address",
        "'t' || id AS trigger_unit",
        "'r' || id AS response_unit",
        "0 AS bounced",
    )
    payments = calls.selectExpr(
        "stack(2, 't' || id, day, 'A', 'r' || id, day + 1, 'u') AS (unit, day, address)"
    ).selectExpr(
        "*", "day * 86400 AS timestamp", "string(NULL) AS asset", "1L AS amount"
    )
    ingest(Ledger(responses, payments, payments), store, 0)
    refresh_activity(
        StoredLedger.read(store.ledger), pricing, store, DAILY, up_to=40_000
    )

    corrupt_partitions(store.ledger.responses.path, "day", but={DAY + 2, DAY + 7})
    corrupt_partitions(
        store.ledger.outputs.path, "day", but={DAY + 2, DAY + 3, DAY + 7, DAY + 8}
    )
    corrupt_partitions(store.ledger.units.path, "day", but=())
    refresh_activity(StoredLedger.read(store.ledger), pricing, store, DAILY)
    amounts = store.activity(DAILY).read().select("period", "amount_in", "amount_out")
    assert_rows_equal(amounts, [(DAY + day, 3000, 3000) for day in range(11)])


@pytest.mark.usefixtures("large_cluster_plans")
def test_backfill_avoids_shuffling_outputs_after_catalog_reset(spark, worked, store):
    ingest(worked.ledger(), store, 0, buckets=3)
    for table in spark.catalog.listTables(pattern="flowtally_*"):
        spark.sql(f"DROP TABLE {table.name}")
    legs = flow_legs(StoredLedger.read(store.ledger))
    assert re.findall(r"hashpartitioning\((\w+)#", get_query_plan(legs)) == [
        "paying_unit"
    ]
    assert_rows_equal(legs, flow_legs(worked.ledger()).collect())


def test_response_is_counted_once_before_and_after_response_unit_arrives(worked, store):
    responses, units, outputs = map(worked.table, LEDGER_TABLES)
    first_hour = (START, START + 3600)
    expected = flow_legs(worked.ledger().within(first_hour)).collect()
    batches = [
        Ledger(responses.limit(0), units.where("unit != 'r3'"), outputs.limit(0)),
        Ledger(responses, units.limit(0), outputs),
        Ledger(responses.limit(0), units.where("unit = 'r3'"), outputs.limit(0)),
    ]
    ingest(batches[0], store, 0)
    for batch_id, expected_undated in ((1, [(3,)]), (2, [])):
        ingest(batches[batch_id], store, batch_id)
        undated_df = store.ledger.responses.read_partitions([UNDATED_PARTITION])
        assert_rows_equal(undated_df.select("aa_response_id"), expected_undated)
        assert_rows_equal(
            flow_legs(StoredLedger.read(store.ledger).within(first_hour)), expected
        )


def test_compacting_old_partitions_preserves_rows(make_inputs, store):
    inputs = make_inputs(
        responses=[*RESPONSES, (9, "u", "A", "later", None, 0)],
        units=[*TABLES["units"], ("later", START + 30 * 86400)],
    )
    for batch_id in range(2):
        predicate = f"pmod(hash(*), 2) = {batch_id}"
        ingest(
            Ledger(*(inputs.table(name).where(predicate) for name in LEDGER_TABLES)),
            store,
            batch_id,
        )
    totals_before = control_totals(store).collect()
    assert all(table.scattered(2) >= {(DAY,)} for table in store.ledger)
    compact_ledger(store, least_folders=2)
    assert not any(table.scattered(2) for table in store.ledger)
    assert_rows_equal(control_totals(store), totals_before)
    assert StoredLedger.read(store.ledger).responses_after(5).count() == 3


def test_batch_and_streaming_ingest_cannot_share_ledger(worked, store):
    ingest(make_single_table_ledger(worked, "units"), store, 0)
    with pytest.raises(ValueError, match="maintained by ingest"):
        start_ledger(worked, store)
