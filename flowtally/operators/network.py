"""Graph analyses of payments and triggers between agents."""

from datetime import datetime

from pyspark.sql import DataFrame

from flowtally.functions.columns import named
from flowtally.functions.money import usd_sum
from flowtally.operators.flows import agent_addresses, with_is_agent
from flowtally.operators.graphs import (
    connected_components,
    earliest_arrivals,
    find_forest_roots,
    page_rank,
)
from flowtally.operators.joins import join_skewed, union_all
from flowtally.operators.ordering import with_running_aggregate
from flowtally.operators.valuation import CurrentPricing
from flowtally.sources.scratch import scratch_table, scratch_table_with_metrics


def agent_transfers(
    outflows: DataFrame, responses: DataFrame, pricing: CurrentPricing
) -> DataFrame:
    """Aggregate agent-to-agent payments by payer, payee and asset, counting each once as an outflow."""
    totals = (
        with_is_agent(outflows, "payee", responses)
        .where("is_agent")
        .groupBy(*named(from_address="address", to_address="payee"), "asset")
        .agg(
            *named(
                payments="count(*)",
                amount="sum(amount)",
                first_time="min(event_time)",
                last_time="max(event_time)",
            )
        )
    )
    return pricing.value(totals, ["amount"]).select(
        *totals.columns[:-2], "usd_amount", "first_time", "last_time"
    )


def _find_parent_responses(responses: DataFrame) -> DataFrame:
    """Link each response (`node`) to the latest earlier one that sent its trigger (`parent`).

    A unit normally has one sender, so its min and max sender ids are enough to resolve the parent.
    Only responses that fall between two senders of their trigger need an as-of lookup.
    """
    sent_units = responses.where("response_unit IS NOT NULL").selectExpr(
        "response_unit AS unit", "aa_response_id AS sender"
    )
    sender_bounds = sent_units.groupBy("unit").agg(
        *named(earliest="min(sender)", parent="max(sender)")
    )
    triggers = responses.selectExpr("trigger_unit AS unit", "aa_response_id AS node")
    edges, metrics = scratch_table_with_metrics(
        join_skewed(triggers, sender_bounds, "unit", how="inner")
        .where("earliest < node")
        .selectExpr("node", "parent", "if(parent >= node, unit, NULL) AS unit"),
        undecided="count(unit)",
    )
    resolved = edges.where("unit IS NULL").select("node", "parent")
    if not metrics["undecided"]:
        return resolved
    unresolved = edges.where("unit IS NOT NULL").selectExpr(
        "unit", "node", "node AS moment"
    )
    # A sender is eligible from the next id on, and sorts (null node) before a response with that id.
    sender_events = sent_units.join(
        unresolved.select("unit").distinct(), "unit", "left_semi"
    )
    sender_events = sender_events.selectExpr("*", "sender + 1 AS moment")
    as_of_matches = with_running_aggregate(
        sender_events.unionByName(unresolved, allowMissingColumns=True),
        "parent",
        "max",
        "sender",
        order=["moment", "node"],
        within=["unit"],
    )
    return resolved.unionByName(
        as_of_matches.where("node IS NOT NULL").select("node", "parent")
    )


def _with_chain(responses: DataFrame) -> DataFrame:
    paths = find_forest_roots(_find_parent_responses(responses)).selectExpr(
        "node AS aa_response_id", "parent AS parent_id", "root AS root_id", "depth"
    )
    chains = scratch_table(
        paths.groupBy("root_id")
        .agg(*named(chain_size="count(*) + 1"))
        .join(
            responses.selectExpr(
                "aa_response_id AS root_id", "trigger_address AS origin_address"
            ),
            "root_id",
        )
    )
    roots = chains.selectExpr("*", "root_id AS aa_response_id")
    chain_members = union_all(join_skewed(paths, chains, "root_id"), roots)
    return responses.join(chain_members, "aa_response_id", "left").selectExpr(
        "aa_response_id",
        "parent_id",
        "coalesce(root_id, aa_response_id) AS root_id",
        "coalesce(depth, 0) AS depth",
        "coalesce(origin_address, trigger_address) AS origin_address",
        "coalesce(chain_size, 1) AS chain_size",
        "aa_address AS address",
        "trigger_address",
    )


def trigger_chains(responses: DataFrame) -> DataFrame:
    """Trace every response back through agent-to-agent triggers to the originating call.

    Returns each response's parent, root and depth, the root's sender and the size of the chain.
    """
    return _with_chain(responses).drop("address", "trigger_address")


def origin_users(responses: DataFrame) -> DataFrame:
    """Count direct and originating users per agent; `hidden_users` only call it via other agents."""
    callers = _with_chain(responses).selectExpr(
        "*", "stack(2, trigger_address, true, origin_address, false) AS (who, direct)"
    )
    return (
        callers.groupBy("address", "who")
        .agg(
            *named(
                is_direct="bool_or(direct)",
                is_origin="bool_or(NOT direct)",
                relayed="count_if(direct AND depth > 0)",
                depth="max(depth)",
            )
        )
        .groupBy("address")
        .agg(
            *named(
                direct_users="count_if(is_direct)",
                origin_users="count_if(is_origin)",
                hidden_users="count_if(NOT is_direct)",
                relayed_responses="sum(relayed)",
                max_depth="max(depth)",
            )
        )
    )


def agent_clusters(responses: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Cluster agents that trigger each other into applications, with their size and value locked.

    A cluster's id is its smallest address. Calls from users do not connect agents.
    """
    agents = agent_addresses(responses, "src")
    triggers = responses.selectExpr("trigger_address AS src", "aa_address AS dst")
    components = connected_components(join_skewed(triggers, agents, "src", how="semi"))
    members = scratch_table(
        agents.withColumnRenamed("src", "node")
        .join(components, "node", "left")
        .selectExpr("node AS address", "coalesce(component, node) AS cluster_id")
    )
    agent_tvl = snapshot.groupBy("address").agg(
        *named(usd_balance=usd_sum("usd_balance"))
    )
    clusters = (
        members.join(agent_tvl, "address", "left")
        .groupBy("cluster_id")
        .agg(
            *named(cluster_size="count(*)", cluster_usd_balance=usd_sum("usd_balance"))
        )
    )
    return join_skewed(members, scratch_table(clusters), "cluster_id")


def _payment_edges(legs: DataFrame) -> DataFrame:
    """Convert payment legs to directed edges, from sender to agent or from agent to payee."""
    payer_expr = "if(direction = 'in', trigger_address, address)"
    return legs.selectExpr(f"{payer_expr} AS src", "payee AS dst", "event_time AS time")


def address_influence(legs: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the PageRank centrality of each agent and user over distinct payer-payee edges."""
    edges = _payment_edges(legs).drop("time").where("src != dst").distinct()
    scores = page_rank(edges).withColumnRenamed("node", "address")
    return with_is_agent(scores, "address", responses).select(
        "address", "is_agent", "score"
    )


def fund_tracing(
    legs: DataFrame, responses: DataFrame, source: str | None, since: datetime
) -> DataFrame:
    """Find every address that funds leaving `source` from `since` on could have reached, and when.

    After an exploit, this is the widest set of addresses that may hold the proceeds.
    """
    sources = legs.sparkSession.sql(
        "SELECT string(:source) AS node", {"source": source}
    ).dropna()
    arrivals = with_is_agent(
        earliest_arrivals(_payment_edges(legs), sources, since), "node", responses
    )
    return arrivals.selectExpr("node AS address", "is_agent", "reached_at")
