"""Tests for the service's cycle log, crash recovery, incremental reads and file cleanup."""

from collections import Counter
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flowtally.cli import main
from flowtally.functions.periods import DAILY, HOURLY
from flowtally.service import get_last_cycle, run_cycle, run_service
from flowtally.sources import tables
from flowtally.sources.inputs import InputError, Inputs
from flowtally.sources.scratch import get_scratch_root
from tests.support import (
    SimulatedCrash,
    assert_activity_equal,
    assert_rows_equal,
    at,
    list_data_files,
    get_file_mtimes,
    write_input_files,
    corrupt_partitions,
    stop,
)
from tests.worked_ledger import (
    DAY,
    HOUR,
    LATE_RESPONSE,
    EXPECTED_REPAIRED_HOURLY_ROWS,
    RESPONSES,
    EXPECTED_SNAPSHOT_ROWS,
    START,
)

CYCLE_TIMES = [at(START + 3600), at(START + 86400), None]
EXPECTED_CYCLE_LOG = [
    (1, "hourly", 0, 0, 0, 0.0),
    (1, "daily", 0, 0, 0, 0.0),
    (1, "snapshot", 0, 0, 0, 0.0),
    (2, "hourly", 3, 0, HOUR, 38.5),
    (2, "daily", 0, 0, 0, 0.0),
    (2, "snapshot", 6, 0, HOUR + 1, 76.0),
    (3, "hourly", 3, 1, HOUR + 1, 41.0),
    (3, "daily", 5, 0, DAY, 79.5),
    (3, "snapshot", 0, 0, HOUR + 1, 0.0),
]


def test_crash_before_each_commit_causes_no_loss_or_duplicates(
    make_inputs, store, monkeypatch
):
    inputs = make_inputs(responses=[*RESPONSES, LATE_RESPONSE])
    attempts = Counter()
    original_commit = tables.CommitPointer.commit

    def fail_every_other_commit(pointer, *args):
        attempts[pointer.path] += 1
        (stop if attempts[pointer.path] % 2 else original_commit)(pointer, *args)

    with monkeypatch.context() as patch:
        patch.setattr(tables.CommitPointer, "commit", fail_every_other_commit)
        for _ in range(20):
            with suppress(SimulatedCrash, StreamingQueryException):
                run_service(inputs, store, CYCLE_TIMES)
    assert_rows_equal(store.cycle_log.read(), EXPECTED_CYCLE_LOG)
    assert_activity_equal(store.activity(HOURLY).read(), EXPECTED_REPAIRED_HOURLY_ROWS)
    assert_rows_equal(
        store.snapshots.read().drop("period", "date", "creation_date"),
        EXPECTED_SNAPSHOT_ROWS,
    )

    output_tables = [store.activity(HOURLY), store.activity(DAILY), store.snapshots]
    mtimes_before = [get_file_mtimes(table.path) for table in output_tables]
    main(f"service --input {inputs.root} --store {store.root}".split(), inputs.spark)
    assert [get_file_mtimes(table.path) for table in output_tables] == mtimes_before
    idle_cycle_log = [
        (4, name, 0, 0, last_period, 0.0)
        for _, name, _, _, last_period, _ in EXPECTED_CYCLE_LOG[-3:]
    ]
    assert_rows_equal(store.cycle_log.read(), EXPECTED_CYCLE_LOG + idle_cycle_log)


def test_later_cycles_skip_historical_data_and_clean_up_files(
    spark, make_inputs, store, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_WRITES", 1)
    inputs = make_inputs()
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))

    def write_hourly_inputs(hour_offset):
        """Write a call, a quote and a balance check at START + 100 days + `hour_offset` hours."""
        timestamp = START + 100 * 86400 + hour_offset * 3600
        unit = f"new{hour_offset}"
        write_input_files(
            inputs.root,
            responses=[(100 + hour_offset, "u1", "A", unit, None, 0)],
            units=[(unit, timestamp)],
            outputs=[(unit, "A", None, 10**9)],
            rate_history=[
                (100 + hour_offset, "GBYTE_USD", 30.0 + hour_offset, at(timestamp))
            ],
            balance_checks=[(at(timestamp), "D", "own", 5)],
        )

    write_hourly_inputs(0)
    write_hourly_inputs(1)
    run_cycle(inputs, store)
    for name in ("responses", "units", "outputs", "rate_history"):
        for file in list_data_files(inputs.path(name)):
            file.unlink()
    grains = (HOURLY, DAILY)
    for table in (
        *store.ledger,
        *map(store.activity, grains),
        *map(store.sender_tallies, grains),
    ):
        corrupt_partitions(table.path, "day", but={DAY + 100})
    corrupt_partitions(store.snapshots.path, "period", but=())

    scratch_before = set(scratch_dir.iterdir())
    leftover_counts = []
    for hour_offset in range(2, 5):
        write_hourly_inputs(hour_offset)
        run_cycle(inputs, store)
        leftover_counts.append(len(store.leftovers()))
    assert leftover_counts[-1] == leftover_counts[-2]
    assert set(scratch_dir.iterdir()) <= scratch_before
    assert_rows_equal(
        store.cycle_log.read().where(f"cycle = {get_last_cycle(store)}").drop("cycle"),
        [
            ("hourly", 1, 0, HOUR + 2403, 34.0),
            ("daily", 0, 0, DAY + 1, 0.0),
            ("snapshot", 1, 0, HOUR + 2404, 5.0),
        ],
    )


def test_invalid_input_or_skipped_cycle_writes_nothing(spark, worked, store, tmp_path):
    worked.table("balance_checks").drop("asset").write.parquet(
        invalid_input_path := str(tmp_path / "checks")
    )
    with pytest.raises(InputError, match="balance_checks.asset is missing"):
        run_cycle(
            Inputs(spark, worked.root, {"balance_checks": invalid_input_path}), store
        )
    with pytest.raises(ValueError, match="the next cycle is 1"):
        run_service(worked, store, CYCLE_TIMES, first_cycle=2)
    assert get_file_mtimes(store.root) == {}
