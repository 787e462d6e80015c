import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtally.functions.periods import DAILY, HOURLY
from flowtally.operators import activity, flows
from flowtally.operators.activity import (
    AMOUNTS,
    COUNTERS,
    ACTIVITY_KEY,
    activity_rollup,
    activity_view,
    hourly_and_daily,
    open_period,
)
from flowtally.operators.valuation import HistoricPricing
from flowtally.plans import reports
from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import responses_after
from tests.support import (
    assert_activity_equal,
    assert_rows_equal,
    at,
    write_input_files,
    get_query_plan,
    stop,
)
from tests.worked_ledger import (
    EXPECTED_DAILY_ROWS,
    HOUR,
    EXPECTED_HOURLY_ROWS,
    START,
    TABLES,
)


@pytest.mark.parametrize("build", [activity_rollup, activity_view])
@pytest.mark.parametrize(
    "grain, expected", [(HOURLY, EXPECTED_HOURLY_ROWS), (DAILY, EXPECTED_DAILY_ROWS)]
)
def test_rollups_match_worked_example(worked, pricing, build, grain, expected):
    assert_activity_equal(build(worked.ledger(), pricing, grain), expected)


def test_rollup_is_empty_when_only_period_is_open(worked, pricing):
    ledger = worked.ledger().with_responses(
        responses_after(worked.table("responses"), up_to=4)
    )
    assert_activity_equal(activity_rollup(ledger, pricing, HOURLY), [])


def test_open_period_ignores_many_newer_unrelated_units(make_inputs):
    unrelated_units = [(f"idle{n}", 2 * START + n) for n in range(1500)]
    assert (
        open_period(
            make_inputs(units=TABLES["units"] + unrelated_units).ledger(), HOURLY
        )
        == HOUR + 24
    )


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the query plan of every materialized intermediate result."""
    plans = []
    for module, name in ((activity, "materialize_with"), (flows, "scratch_table")):

        def record_plan(df, materialize=getattr(module, name), **aggregates):
            plans.append(get_query_plan(df))
            return materialize(df, **aggregates)

        monkeypatch.setattr(module, name, record_plan)
    return plans


@pytest.mark.parametrize("end", [HOUR, HOUR + 23, HOUR + 99])
def test_view_finds_closed_periods_without_open_period_lookup(
    worked, pricing, monkeypatch, end
):
    monkeypatch.setattr(activity, "open_period", stop)
    view_df = activity_view(worked.ledger(), pricing, HOURLY, HOUR, end)
    assert_activity_equal(
        view_df, [row for row in EXPECTED_HOURLY_ROWS if row[0] <= end]
    )


def test_view_ignores_latest_unit_without_flows(make_inputs, pricing):
    ledger = make_inputs(units=[*TABLES["units"], ("idle", 2 * START)]).ledger()
    for end in (HOUR + 1, HOUR + 24):
        assert_activity_equal(
            activity_view(ledger, pricing, HOURLY, HOUR, end), EXPECTED_HOURLY_ROWS
        )


def test_view_filters_are_pushed_down_to_ledger(worked, pricing, stored_plans):
    activity_view(worked.ledger(), pricing, HOURLY, address="A", asset="tok")
    (plan,) = stored_plans
    assert "EqualTo(aa_address,A)" in plan
    assert "EqualTo(asset,tok)" in plan


@pytest.mark.parametrize(
    "report",
    [
        reports.address_activity,
        reports.address_activity_daily_token,
        reports.total_activity,
        reports.total_activity_daily_native,
        reports.top_agents,
        reports.top_agents_daily_token,
        reports.top_agents_combined_by_balance,
        reports.top_assets_by_inflow,
    ],
)
@pytest.mark.usefixtures("large_cluster_plans")
def test_reports_filter_ledger_before_joining(
    worked, monkeypatch, stored_plans, report
):
    monkeypatch.setenv("FLOWTALLY_NOW", at(START + 86400).isoformat())
    plan = get_query_plan(report(worked.spark, worked.root)) + "".join(stored_plans)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp,.*LessThan\(timestamp,", plan
    )
    assert not re.search(r"hashpartitioning\(\w*unit#", plan)


def test_historic_pricing_uses_rate_as_of_hour_end(make_inputs):
    end = START + 3600
    inputs = make_inputs(
        rate_history=[
            (1, "GBYTE_USD", 1.0, at(START)),
            (2, "GBYTE_USD", 2.0, at(end)),
            (3, "GBYTE_USD", 4.0, at(end)),  # corrects the previous rate
            (
                4,
                "GBYTE_USD",
                None,
                at(end + 0.000001),
            ),  # must not fall back to an older rate
            (5, "tok_USD", 1.0, at(end + 1)),  # too late for the token's flows
        ]
    )
    rollup_df = activity_rollup(inputs.ledger(), HistoricPricing.read(inputs), HOURLY)
    priced_df = rollup_df.where("usd_amount_in IS NOT NULL").select(
        "period", "asset", "usd_amount_in"
    )
    assert_rows_equal(priced_df, [(HOUR, None, 7.4)])


def brute_force_rollup(responses, units, outputs, period_seconds):
    legs = defaultdict(lambda: ([], []))
    for _, sender, agent, trigger_unit, response_unit, bounced in responses:
        for unit, payee, asset, amount in outputs if trigger_unit in units else ():
            key = (units[trigger_unit] // period_seconds, agent, asset)
            if unit == trigger_unit and payee == agent:
                legs[key][0].append((amount, bounced, sender))
            if unit == response_unit and payee not in (agent, None):
                legs[key][1].append((amount, bounced, sender))
    for key, (inflows, outflows) in legs.items():
        if key[0] < max(period for period, _, _ in legs):
            totals = [
                sum(amount for amount, _, _ in side) for side in (inflows, outflows)
            ]
            _, bounces, senders = zip(*(inflows or outflows))
            yield (*key, *totals, len(senders), sum(bounces), len(set(senders)))


UNIT_IDS = st.sampled_from("pqrs")
CALLS = st.tuples(
    st.sampled_from("uvA"), st.sampled_from("AB"), UNIT_IDS, UNIT_IDS, st.integers(0, 1)
)
PAYMENTS = st.tuples(
    UNIT_IDS,
    st.sampled_from(["A", "B", None]),
    st.sampled_from([None, "tok"]),
    st.integers(1, 99),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    calls=st.lists(CALLS, min_size=6, max_size=12),
    units=st.dictionaries(
        UNIT_IDS, st.sampled_from([0, 3599, 3600, 86400, 90000]), min_size=3
    ),
    outputs=st.lists(PAYMENTS, min_size=10, max_size=20),
)
def test_rollups_match_brute_force(
    spark, pricing, tmp_path_factory, calls, units, outputs
):
    responses = [(response_id, *call) for response_id, call in enumerate(calls, 1)]
    data_dir = tmp_path_factory.mktemp("random")
    write_input_files(
        data_dir, responses=responses, units=list(units.items()), outputs=outputs
    )
    rollups = hourly_and_daily(Inputs(spark, str(data_dir)).ledger(), pricing)
    for rollup_df, period_seconds in zip(rollups, (3600, 86400)):
        expected = brute_force_rollup(responses, units, outputs, period_seconds)
        assert_rows_equal(
            rollup_df.select(*ACTIVITY_KEY, *AMOUNTS, *COUNTERS), expected
        )
