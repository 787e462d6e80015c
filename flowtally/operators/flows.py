"""Derive calls and legs from the raw ledger.

A *call* is a response with the timestamp of its trigger unit. A *leg* is one payment into an agent
(an output of the trigger unit to that agent) or out of it (an output of the response unit to any
other address). Identical outputs are not deduplicated, and both directions use the call's time.
"""

from collections.abc import Callable
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from flowtally.operators.joins import (
    broadcast_if_few,
    fits_broadcast,
    hot_keys,
    join_skewed,
    lookup,
)
from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import Ledger, StoredLedger
from flowtally.sources.scratch import scratch_table

# Applies a broadcast hint to a DataFrame, or returns it unchanged.
JoinHint = Callable[[DataFrame], DataFrame]

# A unit is a hot key if its sample count reaches the threshold: about 500 responses or more.
_SAMPLE_FRACTION = 0.01
_SAMPLE_SKEW_THRESHOLD = 5


def _no_hint(rows: DataFrame) -> DataFrame:
    return rows


def high_water_mark(rows: DataFrame, column: str) -> int:
    """Return the maximum id or period in `column`, or 0 if there is none."""
    return rows.agg(F.max(column)).first()[0] or 0


def agent_addresses(responses: DataFrame, alias: str = "address") -> DataFrame:
    """Return the distinct agent addresses, materialized so Spark has an accurate size estimate."""
    return scratch_table(responses.selectExpr(f"aa_address AS {alias}").distinct())


def with_is_agent(rows: DataFrame, column: str, responses: DataFrame) -> DataFrame:
    """Add `is_agent`: whether the address in `column` has ever handled a trigger."""
    agents = agent_addresses(responses, column).selectExpr("*", "true AS is_agent")
    hot_addresses = hot_keys(
        responses.selectExpr("stack(2, aa_address, trigger_address) AS party"), "party"
    )
    return lookup(rows, agents, column, hot=hot_addresses).fillna({"is_agent": False})


def outputs_to_agents(ledger: Ledger) -> DataFrame:
    """Return the outputs whose payee is an agent. Only these can be inflows."""
    return join_skewed(
        ledger.outputs, agent_addresses(ledger.responses), "address", how="semi"
    )


def find_most_active_agent(responses: DataFrame) -> str | None:
    """Return the agent with the most responses (ties: smallest address), or None if empty."""
    counts = responses.groupBy("aa_address").count()
    top_agent = counts.orderBy(desc("count"), "aa_address").first()
    return top_agent["aa_address"] if top_agent else None


def with_trigger_time(
    responses: DataFrame, units: DataFrame, how: str = "inner"
) -> DataFrame:
    """Build calls by adding the trigger unit's `event_time` to responses whose unit is known."""
    trigger_times = units.selectExpr(
        "unit AS trigger_unit", "timestamp_seconds(timestamp) AS event_time"
    )
    return responses.join(trigger_times, "trigger_unit", how)


def ledger_calls(ledger: Ledger, hint: JoinHint = broadcast_if_few) -> DataFrame:
    """Return a ledger's calls, broadcasting a small filtered table to avoid shuffling the other."""
    responses, units = ledger.responses, ledger.units
    if isinstance(ledger, StoredLedger):
        return responses.where("event_time IS NOT NULL")
    if ledger.narrowed == "responses":
        responses = hint(responses)
    elif ledger.narrowed == "units":
        units = hint(units)
    return with_trigger_time(responses, units)


def read_calls(inputs: Inputs) -> DataFrame:
    """Read calls from a directory of input tables."""
    return with_trigger_time(inputs.table("responses"), inputs.table("units"))


def _join_legs(
    calls: DataFrame, outputs: DataFrame, match: str, direction: str
) -> DataFrame:
    return calls.join(outputs, expr(match)).selectExpr(
        "aa_response_id",
        f"{direction} AS direction",
        "event_time",
        "aa_address AS address",
        "trigger_address",
        "address AS payee",
        "asset",
        "amount",
        "bounced",
    )


def inflow_legs(calls: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return payments from trigger units to their agents."""
    return _join_legs(
        calls, outputs, "unit = trigger_unit AND address = aa_address", "'in'"
    )


def outflow_legs(calls: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return payments from response units, excluding change outputs and hidden (null) payees."""
    return _join_legs(
        calls, outputs, "unit = response_unit AND address != aa_address", "'out'"
    )


def explode_call_directions(calls: DataFrame) -> DataFrame:
    """Explode each call into one row per direction, with an `inward` flag and its `paying_unit`."""
    return calls.selectExpr(
        "*",
        "stack(2, true, trigger_unit, false, response_unit) AS (inward, paying_unit)",
    )


def legs_of_sides(sides: DataFrame, outputs: DataFrame) -> DataFrame:
    """Join the rows from `explode_call_directions` to outputs to get legs in both directions."""
    join_condition = "unit = paying_unit AND inward = (address = aa_address)"
    return _join_legs(sides, outputs, join_condition, "if(inward, 'in', 'out')")


def legs_in_one_pass(
    calls: DataFrame, outputs: DataFrame, hint: JoinHint = _no_hint
) -> DataFrame:
    """Build inflow and outflow legs with a single join that scans and shuffles the outputs once.

    Each call is keyed by both of its units. The payee is checked after the equi-join on unit, so
    the cost of a trigger unit is its response count times its output count.
    """
    return legs_of_sides(hint(explode_call_directions(calls)), outputs)


def _count_responses_and_detect_skew(responses: DataFrame) -> tuple[int, bool]:
    """Return the response count and whether a sample shows skew on trigger or response unit."""
    sampled_unit = f"""CASE WHEN rand(1) < {_SAMPLE_FRACTION} THEN trigger_unit
                       WHEN rand(2) < {_SAMPLE_FRACTION} THEN response_unit END AS unit"""
    unit_counts = responses.selectExpr(sampled_unit).groupBy("unit").count()
    total, max_count = unit_counts.selectExpr(
        "sum(count)", "max(if(unit IS NULL, 0, count))"
    ).first()
    return total or 0, (max_count or 0) >= _SAMPLE_SKEW_THRESHOLD


def _build_all_legs(
    calls: DataFrame, outputs: DataFrame, is_skewed: bool, hint: JoinHint
) -> DataFrame:
    """Build legs in both directions. Under skew, inflows use a separate join on unit and payee.

    The composite join key distributes a hot unit across tasks and avoids the cross product of
    its responses and outputs.
    """
    if not is_skewed:
        return legs_in_one_pass(calls, outputs, hint)
    return inflow_legs(hint(calls), outputs).unionByName(
        outflow_legs(hint(calls), outputs)
    )


def flow_legs(
    ledger: Ledger, direction: Literal["in", "out"] | None = None
) -> DataFrame:
    """Return every payment into or out of an agent, optionally limited to one direction."""
    outputs = ledger.outputs
    if direction:
        return {"in": inflow_legs, "out": outflow_legs}[direction](
            ledger_calls(ledger), outputs
        )
    if ledger.narrowed == "units" and not fits_broadcast(ledger.responses):
        # The call count is only known after the join. If low, broadcast to avoid shuffling outputs.
        calls = scratch_table(ledger_calls(ledger))
        count, is_skewed = _count_responses_and_detect_skew(calls)
        return _build_all_legs(
            calls, outputs, is_skewed, partial(broadcast_if_few, count=count)
        )
    count, is_skewed = _count_responses_and_detect_skew(ledger.responses)
    hint = partial(broadcast_if_few, count=count) if ledger.narrowed else _no_hint
    if ledger.narrowed == "units":
        ledger = ledger.with_responses(ledger.responses)
    return _build_all_legs(ledger_calls(ledger, hint), outputs, is_skewed, hint)
