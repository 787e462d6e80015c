"""Write daily statements for all agents and query them by agent."""

from pyspark.sql import DataFrame

from flowtally.functions.periods import DAILY
from flowtally.operators.filters import filter_by_address, filter_period_range
from flowtally.operators.flows import flow_legs
from flowtally.operators.statements import daily_statements
from flowtally.operators.valuation import Pricing
from flowtally.sources.inputs import Inputs
from flowtally.sources.scratch import scratch_scope
from flowtally.sources.store import Store


@scratch_scope()
def rebuild_statements(inputs: Inputs, pricing: Pricing, store: Store) -> None:
    """Overwrite all statements in one commit, since each depends on the current balance."""
    balances = inputs.table("balances")
    definitions = inputs.table("asset_definitions")
    legs = flow_legs(inputs.ledger())
    store.statements.replace(daily_statements(legs, balances, definitions, pricing))


def agent_statement(store: Store, address: str, start: int, end: int) -> DataFrame:
    """Return an agent's stored statement from epoch day `start` to `end`, oldest first.

    Rows are clustered by agent and sorted by day, so the scan skips all other files and pages.
    """
    statement = filter_by_address(
        filter_period_range(store.statements.read(), start, end, DAILY), address
    )
    return statement.orderBy("period", "asset")
