"""Tests for rankings and running aggregates on data skewed toward one group."""

from itertools import accumulate, groupby
from operator import add
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from flowtally.operators.ordering import (
    descending_order,
    rank_all,
    top_k_per_group,
    with_running_aggregate,
)
from tests.support import assert_rows_equal, get_query_plan, collect_rows

pytestmark = pytest.mark.usefixtures("large_cluster_plans")


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    group_keys = [None] * 8 + ["a", "b"]
    return [
        (rng.choice(group_keys), number, rng.randrange(-50, 50))
        for number in range(600)
    ]


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(rows, "asset STRING, number BIGINT, value BIGINT")


def test_ranks_are_consecutive_across_partitions(frame, rows):
    expected = sorted(rows, key=lambda row: (-row[2], row[1]))
    ranked_df = rank_all(frame, descending_order("value", "number"))
    assert collect_rows(ranked_df) == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]
    assert ranked_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("aggregate, combine", [("sum", add), ("max", max)])
def test_running_aggregate_accumulates_across_partitions(
    frame, rows, aggregate, combine
):
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: row[0] or ""), key=lambda row: row[0]
    ):
        group_rows = list(group)
        totals = accumulate((value for _, _, value in group_rows), combine)
        expected += [(*row, total) for row, total in zip(group_rows, totals)]
    running_df = with_running_aggregate(
        frame, "total", aggregate, "value", order=["number"], within=["asset"]
    )
    assert_rows_equal(running_df, expected)


def test_top_k_applies_group_limit_before_shuffle(frame):
    top_df = top_k_per_group(frame, ["asset"], descending_order("value", "number"), 3)
    assert "row_number(), 3, Partial" in get_query_plan(top_df)
    assert top_df.count() == 9
