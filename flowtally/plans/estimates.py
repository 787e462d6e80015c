"""Plans that produce estimates using sketches and machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowtally.functions.periods import HOURLY
from flowtally.models import anomalies, bounces, forecast, prices, segments
from flowtally.operators import sketches
from flowtally.operators.activity import activity_rollup
from flowtally.operators.flows import flow_legs, read_calls
from flowtally.operators.valuation import CurrentPricing
from flowtally.plans.defaults import Clock, value_or_default
from flowtally.sources.inputs import Inputs
from flowtally.sources.store import Store


def approx_unique_users(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store daily user sketches and estimate 7-day, 30-day and all-time unique users from them."""
    table = Store(spark, store_dir).user_sketches
    table.replace_partitions(
        sketches.daily_user_sketches(read_calls(Inputs(spark, data_dir)))
    )
    return sketches.estimate_recent_users(table.read())


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of payment amounts per asset and direction."""
    return sketches.payment_quantiles(flow_legs(Inputs(spark, data_dir).ledger()))


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: addresses that receive at least 0.2% of all payments on the ledger."""
    return sketches.heavy_recipients(Inputs(spark, data_dir).table("outputs"))


def bounce_risk(
    spark: SparkSession, data_dir: str, *, cutoff: datetime | None = None
) -> DataFrame:
    """Predict each call's bounce probability from `cutoff` onward (default: start of last week)."""
    cutoff = cutoff or Clock().start_of_last_week
    return bounces.predict_bounce_risk(Inputs(spark, data_dir).ledger(), cutoff)


def activity_forecast(
    spark: SparkSession, data_dir: str, *, first_day: int | None = None
) -> DataFrame:
    """Return each agent's predicted and actual daily calls for one week.

    The week starts on `first_day`, which defaults to the previous week's Monday.
    """
    first_day = value_or_default(first_day, Clock().last_week)
    return forecast.forecast_activity(read_calls(Inputs(spark, data_dir)), first_day)


def agent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agents into five segments by usage pattern."""
    return segments.segment_agents(Inputs(spark, data_dir).table("responses"))


def unusual_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each agent's hourly flows for anomalies that suggest exploits or inflated volume."""
    inputs = Inputs(spark, data_dir)
    hourly_activity = activity_rollup(
        inputs.ledger(), CurrentPricing.read(inputs), HOURLY
    )
    return anomalies.score_flow_anomalies(hourly_activity)


def implied_token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer USD prices for unquoted tokens from the assets agents exchange them for."""
    inputs = Inputs(spark, data_dir)
    return prices.implied_token_prices(
        flow_legs(inputs.ledger()), CurrentPricing.read(inputs)
    )
