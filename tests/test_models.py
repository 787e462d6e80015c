"""Tests that evaluate the models on held-out data."""

import math
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from flowtally.models.anomalies import score_flow_anomalies
from flowtally.models.bounces import predict_bounce_risk
from flowtally.models.forecast import forecast_activity
from flowtally.models.prices import implied_token_prices
from flowtally.models.segments import segment_agents
from flowtally.operators.flows import flow_legs, read_calls
from flowtally.operators.valuation import CurrentPricing
from flowtally.plans import activity_sql, estimates, users_sql
from flowtally.plans.defaults import Clock
from flowtally.sources.inputs import Inputs
from tests.support import NOW, assert_rows_equal, query_duckdb

LAST_WEEK = Clock(NOW).last_week
START_OF_LAST_WEEK = Clock(NOW).start_of_last_week

MODELS = [
    estimates.bounce_risk,
    estimates.activity_forecast,
    estimates.agent_segments,
    estimates.unusual_flows,
    estimates.implied_token_prices,
]


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_models_return_finite_values_on_edge_case_ledgers(
    spark, awkward_dir, empty_dir, model
):
    assert model(spark, empty_dir).collect() == []
    rows = model(spark, awkward_dir).collect()
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_bounce_risk_outperforms_base_rate(spark, sample_dir):
    scored = estimates.bounce_risk(spark, sample_dir).toPandas()
    calls = query_duckdb(activity_sql.CALLS, sample_dir).to_pandas()
    is_train = calls.seconds < START_OF_LAST_WEEK.timestamp()
    assert sorted(scored.aa_response_id) == sorted(calls.aa_response_id[~is_train])
    assert scored.risk.between(0, 1, inclusive="neither").all()

    bounced = scored.bounced == 1
    area_under_roc = (
        scored.risk.rank()[bounced].mean() - (bounced.sum() + 1) / 2
    ) / sum(~bounced)
    assert area_under_roc >= 0.75
    assert log_loss(bounced, scored.risk) <= 0.9 * log_loss(
        bounced, calls.bounced[is_train].mean()
    )


def test_bounce_risk_has_no_target_leakage(spark, awkward_dir):
    ledger = Inputs(spark, awkward_dir).ledger()
    risks = dict(
        predict_bounce_risk(ledger, START_OF_LAST_WEEK).drop("bounced").collect()
    )
    is_scored = col("aa_response_id").isin(*risks)
    flipped_labels_df = ledger.responses.withColumns(
        {
            "bounced": when(is_scored, 1 - col("bounced")).otherwise(col("bounced")),
            "response_unit": when(~is_scored, col("response_unit")),
        }
    )
    rescored_df = predict_bounce_risk(
        ledger.with_responses(flipped_labels_df), START_OF_LAST_WEEK
    )
    assert dict(rescored_df.drop("bounced").collect()) == pytest.approx(risks, rel=1e-9)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    forecast = estimates.activity_forecast(spark, sample_dir).collect()
    calls = query_duckdb(users_sql.DAILY_CALLS, sample_dir).to_pandas()
    counts = calls.groupby(["address", "period"]).size().to_dict()
    assert len(forecast) == 7 * calls.address[calls.period < LAST_WEEK].nunique()
    error = naive_error = 0
    for address, day, actual, predicted in forecast:
        assert actual == counts.get((address, day), 0)
        assert predicted >= 0
        error += abs(actual - predicted)
        naive_error += abs(actual - counts.get((address, day - 7), 0))
    assert error <= 0.9 * naive_error


def test_forecast_has_no_leakage_from_holdout_week(spark, sample_dir):
    calls_df = read_calls(Inputs(spark, sample_dir))
    without_holdout_df = forecast_activity(
        calls_df.where(col("event_time") < START_OF_LAST_WEEK), LAST_WEEK
    )
    with_holdout_df = forecast_activity(calls_df, LAST_WEEK)
    assert_rows_equal(
        without_holdout_df.drop("actual_calls"),
        with_holdout_df.drop("actual_calls").collect(),
    )


def test_segments_form_compact_clusters(spark, sample_dir):
    agents = estimates.agent_segments(spark, sample_dir).toPandas().set_index("address")
    segment = agents.pop("segment")
    scaled = (agents - agents.mean()) / agents.std(ddof=0)
    centroids = scaled.groupby(segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[range(len(agents)), segment].sum()
        <= 0.65 * (scaled**2).to_numpy().sum()
    )
    assert np.mean(distances.argmin(axis=1) == segment) >= 0.9


def test_segment_features_with_fewer_agents_than_segments(worked):
    features_by_agent = {
        row[0]: row[1:-1] for row in segment_agents(worked.table("responses")).collect()
    }
    assert features_by_agent == {
        "A": pytest.approx((math.log(4), math.log(2), 0.25, 0.75, 0.0)),
        "B": pytest.approx((math.log(2), math.log(2), 0.0, 0.0, 0.5)),
        "C": (0.0, 0.0, 0.0, 0.0, 0.0),
    }


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    # Synthetic hourly metrics: USD in, USD out, triggers, bounces, users.
    anomalies = {
        60: (100.0, 90_000.0, 12, 0, 10),
        90: (80_000.0, 80_000.0, 12, 0, 10),
        120: (100.0, 100.0, 14, 14, 10),
        150: (100.0, 100.0, 900, 0, 10),
        180: (100.0, 100.0, 900, 0, 850),
    }
    rng = Random(8)

    def generate_baseline():
        users = rng.randint(7, 13)
        return rng.uniform(50, 200), rng.uniform(50, 200), users + 2, users % 2, users

    hourly_rows = [
        (hour, "A", *anomalies.get(hour, generate_baseline())) for hour in range(200)
    ]
    hourly_rows += [(hour, "unpriced", None, None, 1, 0, 1) for hour in range(200)]
    hourly_rows += [
        (hour, "new", *anomalies.get(hour, generate_baseline()))
        for hour in (58, 59, 60)
    ]
    schema = """period BIGINT, address STRING, usd_amount_in DOUBLE, usd_amount_out DOUBLE,
                triggers_count BIGINT, bounced_count BIGINT, num_users BIGINT"""
    scored_df = score_flow_anomalies(
        spark.createDataFrame(hourly_rows, schema), history_hours=100
    )
    assert scored_df.where("score IS NOT NULL").count() == len(hourly_rows)
    assert_rows_equal(
        scored_df.where("flagged").select("period", "reason", "active_hours"),
        [
            (60, "drain", 2),
            (60, "drain", 60),
            (90, "inflated_volume", 90),
            (120, "bounces", 100),
            (150, "repeated_calls", 100),
            (180, "user_surge", 100),
        ],
    )


def test_implied_prices_propagate_through_token_swaps(spark, pricing):
    legs_df = spark.createDataFrame(
        [
            (1, "in", None, 10**9, 0),  # 20 USD buys 4 whole NOPRICE
            (1, "out", "nop", 40_000, 0),
            (2, "in", None, 10_000, 0),  # only the fee
            (2, "in", "far", 10, 0),
            (2, "out", "nop", 10_000, 0),
            (3, "in", "far", 1, 1),  # bounced
            (3, "out", None, 10**12, 1),
            (4, "in", "island", 1, 0),  # no path to a quoted asset
            (4, "out", "atoll", 1, 0),
        ],
        "aa_response_id BIGINT, direction STRING, asset STRING, amount BIGINT, bounced INT",
    )
    prices = implied_token_prices(legs_df, pricing).collect()
    assert {row.asset: (row.usd_price, row.hops) for row in prices} == {
        "nop": (pytest.approx(5.0), 1),
        "far": (pytest.approx(0.5), 2),
    }


def test_implied_price_prefers_consensus_over_most_traded_pair(spark, pricing):
    # One unit of the token sells for 10 USD against two assets and for 2,000 USD against a third.
    sales = [("own", 10)] * 3 + [("tok", 2000)] * 3 + [("raw", 1000)] * 4
    legs = [(response_id, "out", *sale, 0) for response_id, sale in enumerate(sales)]
    legs += [(response_id, "in", "new", 1, 0) for response_id in range(len(sales))]
    legs += [(99, "in", "once", 1, 0), (99, "out", "own", 7, 0)]
    schema = "aa_response_id BIGINT, direction STRING, asset STRING, amount BIGINT, bounced INT"
    prices = implied_token_prices(
        spark.createDataFrame(legs, schema), pricing
    ).collect()
    assert {row.asset: (row.usd_price, row.partners, row.thin) for row in prices} == {
        "new": (pytest.approx(10.0), 3, False),
        "once": (pytest.approx(7.0), 1, True),
    }


def test_implied_prices_approximate_held_out_quotes(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    pricing = CurrentPricing.read(inputs)
    quotes = dict(pricing.rates.where("rate > 0").collect())
    native_only_pricing = replace(
        pricing, rates=pricing.rates.where("pair = 'GBYTE_USD'")
    )
    implied_df = implied_token_prices(flow_legs(inputs.ledger()), native_only_pricing)
    listed_tokens = implied_df.where("decimals IS NOT NULL").collect()
    rows = [row for row in listed_tokens if f"{row.asset}_USD" in quotes]
    log_errors = np.abs(
        np.log([row.usd_price / quotes[f"{row.asset}_USD"] for row in rows])
    )
    is_thin = np.array([row.thin for row in rows])
    assert is_thin.mean() <= 0.5
    assert np.mean(log_errors[~is_thin] > math.log(2)) <= 0.05
    assert log_errors[~is_thin].max() <= math.log(10)
    assert len(log_errors) >= 30
    assert np.median(log_errors) <= math.log(1.25)
