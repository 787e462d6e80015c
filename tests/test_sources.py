"""Tests for input readers and scratch storage."""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowtally.parallel import run_concurrently
from flowtally.sources.footers import read_footer_max
from flowtally.sources.inputs import InputError, Inputs
from flowtally.sources.scratch import (
    materialize,
    materialize_with,
    scratch_scope,
    scratch_table,
    get_scratch_root,
)
from flowtally.streaming.rates import start_latest_rates
from tests.support import SimulatedCrash, assert_rows_equal, get_query_plan, stop
from tests.worked_ledger import RATES, START


def test_schema_validation_reports_missing_and_mistyped_columns(spark, tmp_path):
    outputs = spark.createDataFrame(
        [("u", "a", "7")], "unit STRING, address STRING, amount STRING"
    )
    outputs.write.parquet(str(tmp_path / "outputs.parquet"))
    with pytest.raises(
        InputError, match="outputs.asset is missing; outputs.amount is string"
    ):
        Inputs(spark, str(tmp_path)).verify("outputs")


def test_stream_reads_single_file_once_and_rejects_missing_path(
    spark, worked, store, tmp_path
):
    (file,) = Path(worked.path("rate_history")).iterdir()
    inputs = Inputs(spark, str(tmp_path), {"rate_history": str(file)})
    for _ in range(2):
        start_latest_rates(inputs, store).awaitTermination()
    assert store.current_rates.pointer.current().write_id == 1
    assert_rows_equal(store.current_rates.read().select("pair", "rate"), RATES)
    with pytest.raises(InputError, match="must be a folder or a file"):
        inputs.stream("responses")


def test_max_timestamp_is_read_from_parquet_footers(spark, worked):
    path = worked.path("units")
    max_df = read_footer_max(spark, path, spark.read.parquet(path).schema, "timestamp")
    assert "PushedAggregation: [MAX(timestamp)]" in get_query_plan(max_df)
    assert worked.ledger().newest_time() == START + 86400


def test_max_is_none_without_parquet_statistics(spark, tmp_path):
    units = pa.table({"unit": ["u"], "timestamp": [5]})
    pq.write_table(units, tmp_path / "units.parquet", write_statistics=False)
    assert Inputs(spark, str(tmp_path)).greatest("units", "timestamp") is None


def test_scratch_tables_are_written_under_scratch_root(spark):
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(
        scratch_root in file for file in scratch_table(spark.range(5)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables_on_error(spark):
    outer_df = scratch_table(spark.range(1))
    scratch_root = Path(get_scratch_root(spark).removeprefix("file:"))
    paths_before = set(scratch_root.iterdir())
    with pytest.raises(SimulatedCrash), scratch_scope():
        run_concurrently(
            spark, [partial(func, outer_df) for func in (scratch_table, materialize)]
        )
        assert len(set(scratch_root.iterdir()) - paths_before) == 2
        stop()
    assert set(scratch_root.iterdir()) <= paths_before
    assert_rows_equal(outer_df, [(0,)])


def test_materialize_returns_metrics_even_for_empty_input(spark):
    assert materialize_with(spark.range(5), top="max(id)")[1] == {"top": 4}
    assert materialize_with(spark.range(5).where("false"), top="max(id)")[1] == {
        "top": None
    }
