"""Compute hourly total value locked (TVL) from a stream of balance checks."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.columns import named
from flowtally.functions.money import usd_sum
from flowtally.functions.periods import HOURLY, period_of
from flowtally.operators.balances import value_balances
from flowtally.operators.valuation import CurrentPricing
from flowtally.sources.inputs import Inputs
from flowtally.sources.store import Store
from flowtally.streaming.runner import start


def _get_earliest_per_hour(check_totals: DataFrame) -> DataFrame:
    return (
        check_totals.groupBy(*named(period=period_of("checked_at", HOURLY)))
        .agg(*named(earliest="min(struct(checked_at, holdings, usd_balance))"))
        .select("period", "earliest.*")
        .where("holdings > 0")
    )


def start_total_tvl(
    inputs: Inputs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the holding count and TVL as of each hour's earliest check.

    The state holds one running total per check, so a check may span micro-batches, and a
    late-arriving earlier check replaces its hour's result. Rates and asset definitions are read
    when the job starts.
    """
    pricing = CurrentPricing.read(inputs).expecting(inputs.table("balance_checks"))
    # Don't filter self-issued rows upstream: a check with only those can still be its hour's earliest.
    totals = (
        value_balances(
            inputs.stream("balance_checks"), inputs.table("asset_definitions"), pricing
        )
        .groupBy("checked_at")
        .agg(
            *named(
                holdings="count_if(NOT self_issued)",
                usd_balance=usd_sum("if(self_issued, NULL, usd_balance)"),
            )
        )
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda check_totals, _batch_id: store.total_tvl.replace(
            _get_earliest_per_hour(check_totals)
        )
    )
    return start(writer, store, "stream_total_tvl", every)
