"""Helpers for building small input datasets and for comparing results."""

import math
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from flowtally.sources.schemas import INPUTS
from flowtally.sources.store import drop_storage_columns
from flowtally.sources.tables import CommitPointer, Table

# Fixed current time for the sample data and the edge-case ledger.
NOW = datetime(2024, 10, 7, 14, 40, tzinfo=UTC)

# Force the plans used at scale: shuffle joins and no partition coalescing.
LARGE_CLUSTER_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def write_input_files(data_dir: Path | str, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each named input table under `data_dir`."""
    for name, rows in tables.items():
        fields = [column.split() for column in INPUTS[name].split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        # Write, then rename, so that a running stream never sees a partial file.
        temp_path = table_dir / "_pending"
        pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
        temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    """Return a null-safe sort key that compares floats last, since they may differ slightly."""
    exact_key = [
        (value is None, 0 if isinstance(value, float | None) else value)
        for value in row
    ]
    return exact_key + [value for value in row if isinstance(value, float)]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert sort_rows(df.collect()) == sort_rows(expected)


def assert_activity_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that activity rows match, ignoring order, storage columns and `period_start_date`."""
    assert_rows_equal(drop_storage_columns(df).drop("period_start_date"), expected)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def list_data_files(directory: str) -> set[Path]:
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def corrupt_partitions(table_dir: str, column: str, but: Collection[int]) -> None:
    """Corrupt all partitions except those in `but`, so that a job fails unless it prunes them."""
    files = [
        (file, re.search(rf"/{column}=(-?\d+)/", str(file)))
        for file in list_data_files(table_dir)
    ]
    files_to_corrupt = [file for file, match in files if int(match[1]) not in but]
    assert files_to_corrupt
    for file in files_to_corrupt:
        # Simulate corruption by overwriting the file with zeros.
        file.write_bytes(bytes(file.stat().st_size))


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows Spark decodes from files to compute the DataFrame."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def get_max_broadcast_rows(df: DataFrame) -> int:
    """Return the row count of the largest broadcast that Spark plans from its size estimates."""

    def get_subtree_max(node) -> int:
        row_counts = [
            get_subtree_max(node.children().apply(n))
            for n in range(node.children().size())
        ]
        if node.nodeName() == "BroadcastExchange":
            row_counts.append(node.metrics().apply("numOutputRows").value())
        return max(row_counts, default=0)

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    return get_subtree_max(df._jdf.queryExecution().executedPlan())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_keywords) -> None:
    raise SimulatedCrash


@contextmanager
def stopped_at_commit(table: Table, after: bool = False) -> Iterator[None]:
    """Simulate a crash once a table's files are written, just before or just after the commit."""
    original_commit = CommitPointer.commit

    def crash_on_commit(pointer: CommitPointer, *args) -> None:
        if after or pointer != table.pointer:
            original_commit(pointer, *args)
        if pointer == table.pointer:
            stop()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CommitPointer, "commit", crash_on_commit)
        yield


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _values_match(name: str, found: object, expected: object) -> bool:
    """Compare values, holding USD to machine precision and letting other floats vary with sum order."""
    if not (isinstance(found, float) and isinstance(expected, float)):
        return found == expected
    tolerance = 4e-16 if "usd" in name or "effect" in name else 1e-9
    return math.isclose(found, expected, rel_tol=tolerance) or repr(found) == repr(
        expected
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    actual = _strip_timezones(df.toArrow())
    expected = _strip_timezones(query_duckdb(sql, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sorted_results = [
        sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    ]
    for row, expected_row in zip(*sorted_results):
        assert row == expected_row or all(
            map(_values_match, actual.schema.names, row, expected_row)
        ), (row, expected_row)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
