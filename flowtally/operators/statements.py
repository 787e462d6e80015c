"""Daily statements for all holdings, reconstructed by reversing flows from current balances."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowtally.functions.assets import normalize_asset
from flowtally.functions.columns import sums
from flowtally.functions.periods import DAILY, closing_hour
from flowtally.operators.activity import AMOUNTS, ACTIVITY_KEY, flow_amounts
from flowtally.operators.balances import filter_locked_holdings
from flowtally.operators.joins import union_all
from flowtally.operators.valuation import Pricing
from flowtally.sources.scratch import scratch_table, scratch_table_with_metrics

_PERIOD_DESC_WINDOW = "PARTITION BY address, asset ORDER BY period DESC"


def _active_day_balances(entries: DataFrame, first_day: int) -> DataFrame:
    """Compute each holding's opening balance on days with flows and on the last day.

    A row's opening balance also applies to the preceding inactive days, starting at `since`.
    """
    opening_balance_expr = f"sum(balance + (amount_out - amount_in)) OVER ({_PERIOD_DESC_WINDOW} ROWS UNBOUNDED PRECEDING)"
    return (
        entries.groupBy(*ACTIVITY_KEY)
        .agg(*sums(*AMOUNTS, "balance"))
        .fillna(0)
        .selectExpr(
            *ACTIVITY_KEY,
            *AMOUNTS,
            f"{opening_balance_expr} AS opening_balance",
            f"coalesce(lead(period) OVER ({_PERIOD_DESC_WINDOW}) + 1, {first_day:d}) AS since",
        )
    )


def daily_statements(
    legs: DataFrame, balances: DataFrame, definitions: DataFrame, pricing: Pricing
) -> DataFrame:
    """Return opening balance, flows, closing balance and its USD value per holding and ledger day.

    Includes every holding in `balances` or `legs`, except self-issued assets. The closing balance
    on the ledger's last day with flows is the current balance, or 0 if there is none. Fees and
    payments outside of calls are not legs, so earlier balances can differ from snapshots or be
    negative. The result is empty if there are no legs.

    The window runs only over active days. Most days are inactive and are gap-filled afterwards.
    """
    flows, period_bounds = scratch_table_with_metrics(
        flow_amounts(legs, DAILY), first="min(period)", last="max(period)"
    )
    first_day = period_bounds["first"] or 0
    last_day = period_bounds["last"] or 0
    current_balances = balances.withColumn("asset", normalize_asset("asset"))
    holdings = union_all(current_balances, flows.select("address", "asset"))
    closing_balances = holdings.where(
        lit(period_bounds["last"] is not None)
    ).withColumn("period", lit(last_day))
    entries = filter_locked_holdings(union_all(flows, closing_balances), definitions)
    active_days = scratch_table(_active_day_balances(entries, first_day))
    daily_balances = (
        active_days.selectExpr("*", "explode(sequence(since, period)) AS day")
        .selectExpr(
            "day AS period",
            "address",
            "asset",
            "opening_balance",
            *(f"if(day = period, {amount}, 0) AS {amount}" for amount in AMOUNTS),
        )
        .selectExpr("*", "opening_balance + (amount_in - amount_out) AS balance")
    )
    priced = pricing.expecting(active_days).value(
        daily_balances, ["balance"], closing_hour("period", DAILY)
    )
    return priced.withColumnRenamed("balance", "closing_balance")
