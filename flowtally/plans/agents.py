"""Plans that profile agents and track their volumes over time."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.functions.periods import DAILY, HOURLY, Grain
from flowtally.operators import agents, stock, trends
from flowtally.operators.activity import volume_rollup
from flowtally.operators.flows import flow_legs
from flowtally.operators.valuation import CurrentPricing
from flowtally.sources.inputs import Inputs


def _load_volume_rollup(inputs: Inputs, grain: Grain) -> DataFrame:
    return volume_rollup(inputs.ledger(), CurrentPricing.read(inputs), grain)


def agent_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's daily calls and bounces per response rather than per payment."""
    return agents.agent_call_counts(Inputs(spark, data_dir).ledger())


def agent_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each agent's lifetime, calls, users, USD volume, TVL and turnover."""
    inputs = Inputs(spark, data_dir)
    return agents.agent_overview(
        inputs.ledger(),
        _load_volume_rollup(inputs, DAILY),
        inputs.table("balances"),
        inputs.table("asset_definitions"),
        CurrentPricing.read(inputs),
    )


def agent_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative net inflow and drawdown per agent, asset and hour."""
    return trends.agent_net_positions(flow_legs(Inputs(spark, data_dir).ledger()))


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 50 agents by USD inflow, with market share and previous-day rank."""
    return trends.leaderboard_history(
        _load_volume_rollup(Inputs(spark, data_dir), DAILY)
    )


def outflow_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when an agent's outflow was at least 1,000 USD and above its prior 7-day total."""
    return trends.outflow_spikes(_load_volume_rollup(Inputs(spark, data_dir), HOURLY))


def external_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume per asset, split into external and agent-to-agent payments."""
    inputs = Inputs(spark, data_dir)
    ledger = inputs.ledger()
    return trends.external_volume(
        flow_legs(ledger), ledger.responses, CurrentPricing.read(inputs)
    )


def returned_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each agent's daily inflow returned to its payers on the same day."""
    inputs = Inputs(spark, data_dir)
    pricing = CurrentPricing.read(inputs).expecting(inputs.table("outputs"))
    return trends.returned_volume(flow_legs(inputs.ledger()), pricing)


def holding_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holding times per agent to distinguish locked value from pass-through funds."""
    return stock.holding_times(flow_legs(Inputs(spark, data_dir).ledger()))
