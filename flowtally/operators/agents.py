"""Agent profiles, based on call counts rather than payment counts."""

from pyspark.sql import DataFrame

from flowtally.functions.columns import named
from flowtally.functions.money import usd_sums
from flowtally.functions.periods import DAILY, period_of
from flowtally.operators.activity import USD_AMOUNTS
from flowtally.operators.balances import value_balances
from flowtally.operators.flows import flow_legs, with_is_agent, with_trigger_time
from flowtally.operators.joins import union_all
from flowtally.operators.valuation import CurrentPricing
from flowtally.sources.ledger import Ledger


def agent_call_counts(ledger: Ledger) -> DataFrame:
    """Count each agent's calls per day. A call counts once regardless of its number of payments.

    `silent_calls` have no response unit, `agent_calls` were sent by agents, and `invisible_calls`
    transferred no funds and so are missing from the activity tables.
    """
    day_key = named(period=period_of("event_time", DAILY))
    calls = with_trigger_time(ledger.responses, ledger.units)
    counts = (
        with_is_agent(calls, "trigger_address", ledger.responses)
        .groupBy(*day_key, *named(address="aa_address"))
        .agg(
            *named(
                calls="count(*)",
                bounced_calls="count_if(bounced = 1)",
                bounce_rate="count_if(bounced = 1) / count(*)",
                silent_calls="count_if(response_unit IS NULL)",
                agent_calls="count_if(is_agent)",
            )
        )
    )
    calls_with_flows = (
        flow_legs(ledger)
        .groupBy(*day_key, "address")
        .agg(*named(visible_calls="count(DISTINCT aa_response_id)"))
    )
    return counts.join(calls_with_flows, ["period", "address"], "left").selectExpr(
        *counts.columns, "calls - coalesce(visible_calls, 0) AS invisible_calls"
    )


def agent_overview(
    ledger: Ledger,
    daily: DataFrame,
    balances: DataFrame,
    definitions: DataFrame,
    pricing: CurrentPricing,
) -> DataFrame:
    """Summarise lifetime, calls, users, volume and TVL for each agent with responses or balances.

    `turnover` is the USD inflow over all closed days divided by the current TVL.
    """
    usage = (
        with_trigger_time(ledger.responses, ledger.units, how="left")
        .groupBy(*named(address="aa_address"))
        .agg(
            *named(
                calls="count(event_time)",
                users="count(DISTINCT if(event_time IS NULL, NULL, trigger_address))",
                first_call="min(event_time)",
                last_call="max(event_time)",
            )
        )
    )
    tvl = value_balances(balances, definitions, pricing).selectExpr(
        "address", "if(self_issued, NULL, usd_balance) AS usd_balance"
    )
    return (
        union_all(usage, daily.select("address", *USD_AMOUNTS), tvl)
        .groupBy("address")
        .agg(
            *named(
                calls="coalesce(sum(calls), 0)",
                users="coalesce(sum(users), 0)",
                first_call="min(first_call)",
                last_call="max(last_call)",
            ),
            *usd_sums(*USD_AMOUNTS, "usd_balance"),
        )
        .selectExpr(
            "*", "if(usd_balance > 0, usd_amount_in / usd_balance, NULL) AS turnover"
        )
    )
