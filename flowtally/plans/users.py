"""Query plans for user analytics."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import audiences, users
from flowtally.operators.flows import agent_addresses, flow_legs, read_calls
from flowtally.operators.valuation import CurrentPricing, HistoricPricing
from flowtally.sources.inputs import Inputs


def unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct user counts per agent and day, per agent, per day and overall."""
    return users.unique_users(read_calls(Inputs(spark, data_dir)))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's rolling 1-, 7- and 30-day distinct users for every day it was called."""
    return users.rolling_active_users(read_calls(Inputs(spark, data_dir)))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohort retention for each agent."""
    return users.user_retention(read_calls(Inputs(spark, data_dir)))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's top ten senders by USD amount paid."""
    inputs = Inputs(spark, data_dir)
    pricing = CurrentPricing.read(inputs).expecting(inputs.table("outputs"))
    return users.top_users(flow_legs(inputs.ledger(), "in"), pricing)


def user_profit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's USD profit or loss across all agents, using point-in-time rates."""
    inputs = Inputs(spark, data_dir)
    ledger = inputs.ledger()
    pricing = HistoricPricing.read(inputs)
    return users.user_profit_loss(
        flow_legs(ledger), agent_addresses(ledger.responses), pricing
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agent pairs whose user sets have a Jaccard similarity of at least 0.1."""
    return audiences.audience_overlap(Inputs(spark, data_dir).table("responses"))
