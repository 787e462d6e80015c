"""Tests for reports, using a store populated from the hand-calculated example ledger."""

import re
from functools import partial

import pytest

from flowtally.functions.periods import DAILY
from flowtally.jobs.catch_up import catch_up
from flowtally.operators.reports import resolve_row_limit
from flowtally.plans import reports as plans
from flowtally.reporting import run_report
from flowtally.sources.store import Store
from tests.support import assert_rows_equal, at, get_query_plan, collect_rows
from tests.worked_ledger import DAY, HOUR, START, TABLES

PERIOD_RANGE = {"start": HOUR, "end": HOUR + 1}
NEXT_HOUR = at(START + 2 * 3600)


@pytest.fixture(scope="module")
def filled_store(spark, worked):
    store = Store(spark)
    catch_up(worked, store, now=at(START + 3600))
    return store


@pytest.fixture(scope="module")
def report(filled_store):
    return partial(run_report, filled_store)


def test_address_activity_filters_by_token_symbol(report):
    assert collect_rows(
        report("address_activity", address="A", asset="TOKEN", **PERIOD_RANGE)
    ) == [(HOUR, "A", "tok", 0, 400, 0.0, 2.0, 2, 0, 1, 2, "TOKEN")]


def test_time_series_is_sorted_by_period_ascending(report):
    series_df = report("address_activity", address="A", **PERIOD_RANGE)
    assert [row.period for row in series_df.collect()] == [
        HOUR,
        HOUR,
        HOUR + 1,
        HOUR + 1,
    ]


@pytest.mark.parametrize("asset", ["GBYTE", "base", "token", "", "it's"])
def test_unmatched_asset_filter_returns_no_rows(report, asset):
    assert (
        collect_rows(
            report("address_activity", address="A", asset=asset, **PERIOD_RANGE)
        )
        == []
    )


def test_address_tvl_filters_by_native_coin(report):
    assert collect_rows(
        report("address_tvl", address="A", asset=None, **PERIOD_RANGE)
    ) == [(HOUR + 1, "A", None, 3_000_000_000, 60.0, 9, "GBYTE")]


def test_totals_include_raw_amounts_only_when_filtered_by_asset(report):
    assert collect_rows(report("total_tvl", **PERIOD_RANGE)) == [(HOUR + 1, 76.0)]
    assert collect_rows(report("total_tvl", asset=None, **PERIOD_RANGE)) == [
        (HOUR + 1, 3_500_000_000, 70.0, 9)
    ]
    assert collect_rows(report("total_activity", **PERIOD_RANGE)) == [
        (HOUR, 38.5, 3.8, 7, 1, 4),
        (HOUR + 1, 40.0, 6.0, 3, 0, 3),
    ]
    assert collect_rows(
        report("total_activity", start=DAY, end=DAY, grain=DAILY, asset="raw")
    ) == [(DAY, 0, 3, 0.0, 6.0, 1, 0, 1, None)]


def test_top_agents_by_tvl_defaults_to_previous_hour(report):
    ranking_df = report("top_agents_by_tvl", now=NEXT_HOUR).drop("period")
    assert collect_rows(ranking_df) == [
        (1, "A", 61.0),
        (2, "E", 10.0),
        (3, "D", 5.0),
        (4, "B", 0.0),
        (5, "C", None),
    ]


def test_ranking_is_empty_for_hour_without_snapshot(report):
    assert collect_rows(report("top_agents_by_tvl", period=HOUR + 2)) == []


def test_top_agents_ranks_unpriced_agents_last(report):
    assert collect_rows(
        report("top_agents", metric="usd_amount_in", **PERIOD_RANGE)
    ) == [
        (1, "A", 77.0, 9.8, 8, 1, 5),
        (2, "B", 1.5, 0.0, 1, 0, 1),
        (3, "C", None, None, 1, 0, 1),
    ]


def test_combined_ranking_breaks_ties_by_tvl(report):
    run_combined = partial(
        report, "top_agents_combined", period=HOUR + 1, **PERIOD_RANGE
    )
    assert collect_rows(run_combined(metric="usd_amount_in")) == [
        (1, "A", 77.0, 9.8, 8, 1, 5, 61.0),
        (2, "B", 1.5, 0.0, 1, 0, 1, 0.0),
        (3, "E", 0.0, 0.0, 0, 0, 0, 10.0),
        (4, "D", 0.0, 0.0, 0, 0, 0, 5.0),
    ]
    assert collect_rows(
        run_combined(metric="usd_balance", limit=2).select("address")
    ) == [("A",), ("E",)]


def test_top_assets(report):
    assert collect_rows(report("top_assets_by_tvl", now=NEXT_HOUR).drop("period")) == [
        (1, None, 3_500_000_000, 70.0, 9, "GBYTE"),
        (2, "own", 5, 5.0, 0, "SHARE"),
        (3, "tok", 200, 1.0, 2, "TOKEN"),
        (4, "nop", 5000, None, 4, "NOPRICE"),
    ]
    assert collect_rows(
        report("top_assets_by_inflow", now=NEXT_HOUR).drop("period")
    ) == [
        (1, None, 2_000_000_000, 40.0, 9, "GBYTE"),
        (2, "raw", 0, 0.0, None, None),
        (3, "nop", 5000, None, 4, "NOPRICE"),
    ]


def test_asset_catalog(report):
    assert_rows_equal(report("asset_catalog"), TABLES["asset_metadata"])


def test_row_limit_applies_default_and_maximum():
    assert [resolve_row_limit(limit) for limit in (None, 0, 7, 5000)] == [
        50,
        50,
        7,
        1000,
    ]


@pytest.mark.parametrize(
    "name, parameters",
    [
        ("top_agents", {"metric": "amount_in"}),
        ("top_agents", {"metric": "usd_balance"}),
        ("top_agents", {"metric": "num_users", "limit": -1}),
        ("top_agents", {"metric": "num_users", "limit": "ten"}),
        ("top_agents_combined", {"metric": "bounced_count"}),
        ("total_tvl", {"start": HOUR}),
        ("total_tvl", {"start": HOUR, "end": None}),
        ("asset_catalog", {"limit": 1}),
        ("top_assets_by_volume", {}),
    ],
)
def test_invalid_parameters_are_rejected(report, name, parameters):
    with pytest.raises(ValueError):
        report(name, **parameters)


def test_reports_prune_partitions_and_columns_and_push_down_filters(report):
    plan = get_query_plan(report("address_activity", address="A", **PERIOD_RANGE))
    assert re.search(rf"PartitionFilters: .*day#\d+L >= {DAY}.*day#\d+L <= {DAY}", plan)
    assert "EqualTo(address,A)" in plan
    assert "ReadSchema: struct<usd_balance:double>" in get_query_plan(
        report("total_tvl", **PERIOD_RANGE)
    )


def test_standard_reports_need_no_inputs_when_given_a_store(
    spark, filled_store, tmp_path
):
    ranking_df = plans.top_agents(
        spark, str(tmp_path), store_dir=filled_store.root, limit=1
    )
    assert collect_rows(ranking_df) == [(1, "A", 77.0, 9.8, 8, 1, 5)]
