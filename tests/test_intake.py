"""Tests that updates scan a small ledger in place and ingest it once it exceeds the size threshold."""

from functools import partial

import pytest

from flowtally.jobs.ingest import ingest
from flowtally.plans.activity import activity_revisions, refresh_activity_hourly
from flowtally.sources.ledger import StoredLedger
from flowtally.streaming import intake
from tests.support import (
    assert_activity_equal,
    assert_rows_equal,
    list_data_files,
    write_input_files,
    corrupt_partitions,
)
from tests.worked_ledger import (
    DAY,
    EXPECTED_HOURLY_ROWS,
    LATE_RESPONSE,
    EXPECTED_REPAIRED_HOURLY_ROWS,
    RESPONSES,
)


@pytest.fixture
def every_ledger_is_large(monkeypatch):
    monkeypatch.setattr(intake, "MAX_SCANNED_BYTES", 0)


def test_growing_ledger_is_ingested_at_threshold_and_not_rescanned(
    spark, make_inputs, store
):
    inputs = make_inputs(responses=RESPONSES[:5])
    refresh = partial(
        refresh_activity_hourly, spark, inputs.root, store_dir=store.root, instalments=1
    )
    assert_activity_equal(refresh(), EXPECTED_HOURLY_ROWS[:3])
    assert (
        not store.ledger.outputs.is_written() and not store.rate_intervals.is_written()
    )

    write_input_files(inputs.root, responses=RESPONSES[5:])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(intake, "MAX_SCANNED_BYTES", 0)
        assert_activity_equal(refresh(), EXPECTED_HOURLY_ROWS)

    for name in ("units", "outputs", "rate_history"):
        for file in list_data_files(inputs.path(name)):
            # Simulate corruption by overwriting the file with zeros.
            file.write_bytes(bytes(file.stat().st_size))
    write_input_files(inputs.root, responses=[LATE_RESPONSE])
    assert_activity_equal(refresh(), EXPECTED_REPAIRED_HOURLY_ROWS)


@pytest.mark.usefixtures("every_ledger_is_large")
def test_revision_reads_only_corrected_and_open_day_partitions(
    spark, make_inputs, store
):
    days = range(20)
    inputs = make_inputs(
        responses=[(day + 1, "u", "A", f"t{day}", None, 0) for day in days],
        units=[(f"t{day}", (DAY + day) * 86400) for day in days],
        outputs=[(f"t{day}", "A", None, 5) for day in days],
    )
    publish = partial(activity_revisions, spark, inputs.root, store_dir=store.root)
    assert publish().count() == 19

    for table in store.ledger:
        corrupt_partitions(table.path, "day", but={DAY + 3, DAY + 19})
    write_input_files(
        inputs.root,
        responses=[(21, "v", "A", "late", None, 0)],
        units=[("late", (DAY + 3) * 86400 + 1)],
        outputs=[("late", "A", None, 2)],
    )
    changes = (
        publish()
        .where("version > 20")
        .select("period", "outcome", "amount_in", "num_users")
    )
    assert_rows_equal(changes, [(DAY + 3, "corrected", 7, 2)])


@pytest.mark.usefixtures("every_ledger_is_large")
def test_updates_do_not_use_ledger_maintained_by_another_job(worked, store):
    ingest(worked.ledger(), store, 0)
    assert not isinstance(intake.ledger_for_updates(worked, store), StoredLedger)
    with pytest.raises(ValueError, match="maintained by ingest"):
        intake.ledger_for_updates(worked, store, filed=True)
