"""Tests for table commits, crash recovery, file layout and retention."""

from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from flowtally.sources import files, tables
from flowtally.sources.tables import AppendableTable, StateFile, Table
from tests.support import (
    assert_rows_equal,
    list_data_files,
    get_query_plan,
    count_scanned_rows,
    settings,
    stopped_at_commit,
)

SCHEMA = "id BIGINT, day BIGINT"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "t"), SCHEMA, ("day",))


def make_day_df(spark, day, row_id):
    return spark.range(0, 1, 1, 1).selectExpr(f"{row_id}L AS id", f"{day}L AS day")


def fail_on_last_row(df):
    """Add a filter that fails the Spark job on the last test row (id >= 3)."""
    return df.where("id < 3 OR raise_error('task lost') IS NULL")


def test_truncated_state_file_falls_back_to_previous_version(spark, tmp_path):
    state_file = StateFile(spark, str(tmp_path / "marker"))
    state_file.save(cursor=1)
    # Simulate a partial write with truncated JSON.
    Path(f"{state_file.path}.0.json").write_text('{"sequence": 2, "cur')
    assert state_file.load()["cursor"] == 1
    state_file.save(feed="refresh")
    assert state_file.load() == {"sequence": 2, "cursor": 1, "feed": "refresh"}


def test_partition_overwrite_is_atomic(spark, table):
    assert_rows_equal(table.read(), [])
    table.replace_partitions(spark.range(4).selectExpr("id", "id div 2 AS day"))
    table.replace_partitions(make_day_df(spark, 1, 9))
    with pytest.raises(Exception, match="task lost"):
        table.replace_partitions(
            fail_on_last_row(spark.range(4)).selectExpr("id", "0L AS day")
        )
    assert_rows_equal(table.read(), [(0, 0), (1, 0), (9, 1)])
    assert_rows_equal(table.read_partitions([1, 5]), [(9, 1)])
    assert_rows_equal(table.read_partitions([5]), [])
    assert_rows_equal(table.read_partitions([]), [])
    assert table.partitions(written_after=1) == {1}

    table.replace_partitions(make_day_df(spark, -2, 7), also=[(0,)])
    assert_rows_equal(table.read(), [(9, 1), (7, -2)])


def test_partition_pruning_skips_other_days_and_superseded_writes(spark, table):
    for row_id in range(3):
        table.replace_partitions(
            make_day_df(spark, 0, row_id).union(make_day_df(spark, 1, row_id))
        )
    day_df = table.read().where("day = 1")
    assert " Filter" not in get_query_plan(day_df)
    assert count_scanned_rows(day_df) == 1


def test_uncommitted_write_is_never_visible(spark, table):
    table.replace_partitions(make_day_df(spark, 0, 1), {"cursor": 1})
    with stopped_at_commit(table):
        table.replace_partitions(
            make_day_df(spark, 0, 2).union(make_day_df(spark, 1, 2)), {"cursor": 2}
        )
    assert table.state() == {"cursor": 1}
    table.replace_partitions(make_day_df(spark, 2, 3))
    assert_rows_equal(table.read(), [(1, 0), (3, 2)])
    assert [path.split(f"{table.path}/")[1] for path in table.leftovers()] == [
        "day=0/write_id=2",
        "day=1/write_id=2",
    ]


def test_file_count_and_pointer_size_stay_bounded_across_appends(spark, tmp_path):
    table = AppendableTable(spark, str(tmp_path / "t"), SCHEMA, ("day",))
    for batch_id in [0, *range(100)]:
        table.append_batch(make_day_df(spark, 0, batch_id), batch_id)
        assert (
            len(list_data_files(table.path)) <= tables.MAX_APPENDS + tables.KEPT_WRITES
        )
    assert_rows_equal(table.read(), [(batch_id, 0) for batch_id in range(100)])
    assert table.leftovers() == []
    assert all(path.stat().st_size < 200 for path in Path(table.path).glob("_current*"))


def test_recent_versions_are_retained_for_existing_readers(spark, table):
    snapshots = []
    for row_id in range(8):
        table.replace_partitions(make_day_df(spark, 0, row_id))
        snapshots.append(table.read())
    assert len(list_data_files(table.path)) == 1 + tables.KEPT_WRITES
    assert_rows_equal(snapshots[-1 - tables.KEPT_WRITES], [(7 - tables.KEPT_WRITES, 0)])


def test_directories_from_previous_run_are_listed_but_not_deleted(
    spark, table, monkeypatch
):
    table.replace_partitions(make_day_df(spark, 0, 0))
    monkeypatch.setattr(files, "_made_in_this_run", set())
    for row_id in range(2 + tables.KEPT_WRITES):
        table.replace_partitions(make_day_df(spark, 0, row_id))
    assert [path[-1] for path in table.leftovers()] == ["1", "3", "4", "5"]


def test_full_overwrite_can_read_from_same_table_and_is_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), "id BIGINT")
    for step in range(4):
        table.replace(table.read().union(spark.range(step, step + 1)))
    with pytest.raises(Exception, match="task lost"):
        table.replace(fail_on_last_row(table.read()))
    assert_rows_equal(table.read(), [(0,), (1,), (2,), (3,)])
    table.replace(table.read().limit(0))
    assert_rows_equal(table.read(), [])


def test_files_are_clustered_by_address_within_each_day(
    spark, tmp_path, large_cluster_plans
):
    schema = f"{SCHEMA}, address STRING"
    table = Table(
        spark, str(tmp_path / "t"), schema, ("day",), ("address", "id"), clustered=True
    )
    address_expr = "if(id % 3 = 0, 'busiest', md5(string(id % 1000))) AS address"
    skewed_df = spark.range(60_000).selectExpr(
        "id", "id div 30000 AS day", address_expr
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        table.replace_partitions(skewed_df)
    per_file = table.read().groupBy("day", input_file_name().alias("file"))
    file_stats_df = per_file.agg(F.min("address"), F.max("address"), count("*"))
    file_stats = sorted(file_stats_df.drop("file").collect())
    assert len(file_stats) >= 24 and max(row[3] for row in file_stats) < 5_000
    assert all(
        left[2] <= right[1]
        for left, right in pairwise(file_stats)
        if left.day == right.day
    )
    assert count_scanned_rows(table.read().where("address = md5('7')")) <= 2_000
