"""Plans for graph analysis of the network of agents and users."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import network
from flowtally.operators.balances import value_balances
from flowtally.operators.flows import find_most_active_agent, flow_legs
from flowtally.operators.valuation import CurrentPricing
from flowtally.plans.defaults import Clock
from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import MAX_EPOCH_SECONDS


def agent_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate agent-to-agent payments by payer, payee and asset, with USD values."""
    inputs = Inputs(spark, data_dir)
    ledger = inputs.ledger()
    pricing = CurrentPricing.read(inputs).expecting(ledger.outputs)
    return network.agent_transfers(flow_legs(ledger, "out"), ledger.responses, pricing)


def trigger_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each response through agent-to-agent triggers back to its root call."""
    return network.trigger_chains(Inputs(spark, data_dir).table("responses"))


def origin_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's originating users, including those who call it through other agents."""
    return network.origin_users(Inputs(spark, data_dir).table("responses"))


def agent_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agents into applications (connected components), with each cluster's size and TVL."""
    inputs = Inputs(spark, data_dir)
    balances = inputs.table("balances")
    definitions = inputs.table("asset_definitions")
    holdings_df = value_balances(balances, definitions, CurrentPricing.read(inputs))
    return network.agent_clusters(
        inputs.table("responses"), holdings_df.where("NOT self_issued")
    )


def address_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score agents and users by PageRank centrality in the payment graph."""
    ledger = Inputs(spark, data_dir).ledger()
    return network.address_influence(flow_legs(ledger), ledger.responses)


def fund_tracing(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Find addresses that funds leaving `source` at or after `since` could have reached.

    `source` defaults to the most active agent and `since` to the start of last week.
    """
    ledger = Inputs(spark, data_dir).ledger()
    since = since or Clock().start_of_last_week
    recent_ledger = ledger.within((int(since.timestamp()), MAX_EPOCH_SECONDS))
    source = find_most_active_agent(ledger.responses) if source is None else source
    return network.fund_tracing(
        flow_legs(recent_ledger), ledger.responses, source, since
    )
