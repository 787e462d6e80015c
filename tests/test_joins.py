"""Tests for the join helpers on skewed keys with automatic broadcast joins disabled."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from flowtally.operators.balances import balance_snapshot
from flowtally.operators.joins import (
    broadcast_if_few,
    hot_keys,
    join_salted,
    join_skewed,
    lookup,
)
from flowtally.operators.valuation import (
    HOT_ASSETS_EXPR,
    CurrentPricing,
    HistoricPricing,
)
from flowtally.sources.scratch import materialize_with, scratch_table
from tests.support import (
    assert_rows_equal,
    get_query_plan,
    get_max_broadcast_rows,
    settings,
    stop,
)

pytestmark = pytest.mark.usefixtures("large_cluster_plans")

SKEWED_KEYS = [None] * 2000 + ["hot"] * 2000 + [str(number) for number in range(500)]
NAMES_BY_KEY = {
    None: "native",
    "hot": "popular",
    **{str(n): f"token {n}" for n in range(0, 900, 2)},
}


@pytest.fixture
def facts(spark):
    return spark.createDataFrame(
        enumerate(SKEWED_KEYS), "number BIGINT, asset STRING"
    ).repartition(4)


@pytest.fixture
def names(spark):
    return spark.createDataFrame(NAMES_BY_KEY.items(), "asset STRING, name STRING")


def assert_complete_and_balanced(joined_df):
    assert_rows_equal(
        joined_df,
        [
            (number, key, NAMES_BY_KEY.get(key))
            for number, key in enumerate(SKEWED_KEYS)
        ],
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(F.count("name")).collect()
    )
    assert max(count for _, count in partition_counts) < SKEWED_KEYS.count("hot")


def test_lookup_distributes_hot_keys_across_all_partitions(spark, facts, names):
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        joined_df = lookup(facts, names, "asset", hot=hot_keys(facts, "asset"))
        assert_complete_and_balanced(joined_df)
        partitions_df = joined_df.select(
            "name", spark_partition_id().alias("task")
        ).distinct()
        assert partitions_df.where("name IN ('native', 'popular')").count() == 80


def test_materialize_with_metrics_detects_hot_keys(facts):
    hot_hashes_df = (
        facts.where("asset IS NULL OR asset = 'hot'")
        .select(xxhash64("asset"))
        .distinct()
    )
    assert_rows_equal(
        hot_hashes_df,
        [(key,) for key in materialize_with(facts, hot=HOT_ASSETS_EXPR)[1]["hot"]],
    )
    assert materialize_with(facts.where("number < 0"), hot=HOT_ASSETS_EXPR)[1] == {
        "hot": []
    }


def test_skew_join_handles_hot_keys_separately(facts, names):
    assert_complete_and_balanced(join_skewed(facts, names, "asset"))


def test_salted_join_returns_each_match_once(spark, facts, names):
    duplicated_names_df = names.union(names)
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        joined_df = join_salted(
            facts, duplicated_names_df, ["asset"], hot_keys(facts, "asset")
        )
        assert_rows_equal(joined_df, facts.join(duplicated_names_df, "asset").collect())
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .where("count >= 2000")
            .isEmpty()
        )


@pytest.mark.parametrize("join", [join_skewed, partial(lookup, hot=stop)])
def test_small_dimension_uses_single_join_and_skips_hot_key_detection(
    spark, facts, names, join
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        joined_df = join(facts, scratch_table(names), "asset")
    assert len(re.findall(r"\(\d+\) \w+Join", get_query_plan(joined_df))) == 1
    assert_complete_and_balanced(joined_df)


def test_broadcast_applies_only_to_small_row_counts(facts, names):
    assert "Broadcast" in get_query_plan(facts.join(broadcast_if_few(names), "asset"))
    assert "Broadcast" not in get_query_plan(
        facts.join(broadcast_if_few(names, 10**9), "asset")
    )


@pytest.mark.parametrize("prices", [CurrentPricing, HistoricPricing])
def test_balance_valuation_uses_single_shuffle_join(worked, prices):
    balances_df = worked.table("balances")
    definitions_df = worked.table("asset_definitions")
    plan = get_query_plan(
        balance_snapshot(balances_df, definitions_df, prices.read(worked), 0)
    )
    assert len(re.findall(r"\(\d+\) (SortMerge|ShuffledHash)Join", plan)) == 1


@pytest.mark.parametrize("join", [join_skewed, lookup])
def test_small_file_with_high_row_count_is_not_broadcast(spark, join):
    key_exprs = ["string(id div 100) AS asset", "id % 100 AS hour"]
    prices_df = scratch_table(
        spark.range(200_000).selectExpr(*key_exprs, "id AS price")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        joined_df = join(
            spark.range(99, 102).selectExpr(*key_exprs), prices_df, "asset", "hour"
        )
        assert get_max_broadcast_rows(joined_df) == 0
        assert_rows_equal(joined_df, [("0", 99, 99), ("1", 0, 100), ("1", 1, 101)])


def test_salted_join_does_not_broadcast_replicated_rows(spark, facts, names):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        joined_df = join_salted(
            facts, scratch_table(names), ["asset"], hot_keys(facts, "asset")
        )
        assert get_max_broadcast_rows(joined_df) == 0
