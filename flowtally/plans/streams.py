"""Plans that replay the input tables through the streaming jobs and return the stored output.

The input is split into `instalments` batches, and the job is restarted for each batch.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowtally.functions.periods import DAILY, HOURLY, Grain
from flowtally.operators.activity import (
    ACTIVITY_KEY,
    MEASURES,
    merge_flows,
    sender_tallies,
    value_activity,
)
from flowtally.operators.flows import flow_legs, read_calls
from flowtally.operators.joins import union_all
from flowtally.operators.valuation import CurrentPricing
from flowtally.plans.defaults import DEFAULT_NUM_BATCHES
from flowtally.sources.inputs import Inputs
from flowtally.sources.scratch import materialize
from flowtally.sources.store import drop_storage_columns
from flowtally.streaming.activity import start_activity, start_top_agents
from flowtally.streaming.legs import start_flow_legs
from flowtally.streaming.live import start_live
from flowtally.streaming.rates import start_latest_rates
from flowtally.streaming.replay import (
    compute_split_points,
    split_unordered,
    split_by_key,
    replay,
    split_at,
)
from flowtally.streaming.tvl import start_total_tvl
from flowtally.streaming.users import start_new_users
from flowtally.streaming.windows import start_activity_windows


def _response_batches(inputs: Inputs, instalments: int) -> dict[str, list[DataFrame]]:
    return {
        "responses": split_by_key(
            inputs.table("responses"), "aa_response_id", instalments
        )
    }


def _run_activity_stream(inputs: Inputs, grain: Grain, instalments: int) -> DataFrame:
    store = replay(
        inputs,
        _response_batches(inputs, instalments),
        partial(start_activity, grain=grain),
    )
    return drop_storage_columns(store.activity(grain).read())


def stream_activity_hourly(
    spark: SparkSession, data_dir: str, *, instalments: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Build the hourly activity table from a stream of responses, including late arrivals."""
    return _run_activity_stream(Inputs(spark, data_dir), HOURLY, instalments)


def stream_activity_daily(
    spark: SparkSession, data_dir: str, *, instalments: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Build the daily activity table from a stream of responses, including late arrivals."""
    return _run_activity_stream(Inputs(spark, data_dir), DAILY, instalments)


def stream_activity_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    instalments: int = DEFAULT_NUM_BATCHES,
    delay_minutes: int = 0,
) -> DataFrame:
    """Return finalised hourly activity windows, plus `late` rows for legs that missed their window.

    Legs are replayed in arrival order. With no delay, the finalised and late amounts sum to those
    of `activity_hourly`.
    """
    inputs = Inputs(spark, data_dir)
    leg_batches = split_by_key(
        materialize(flow_legs(inputs.ledger())), "aa_response_id", instalments
    )
    job = partial(
        start_activity_windows, grain=HOURLY, delay=timedelta(minutes=delay_minutes)
    )
    store = replay(inputs, {"flow_legs": leg_batches}, job)
    late_flows_df = merge_flows(sender_tallies(store.late_legs(HOURLY).read(), HOURLY))
    late_df = value_activity(late_flows_df, CurrentPricing.read(inputs), HOURLY)
    final_df = drop_storage_columns(store.activity_windows(HOURLY).read())
    return union_all(
        final_df.selectExpr("*", "false AS late"),
        late_df.selectExpr("*", "true AS late"),
    )


def stream_top_agents(
    spark: SparkSession, data_dir: str, *, instalments: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return each hour's top 50 agents by USD inflow over a trailing 24-hour window."""
    inputs = Inputs(spark, data_dir)
    store = replay(inputs, _response_batches(inputs, instalments), start_top_agents)
    return drop_storage_columns(store.leaderboards.read())


def stream_new_users(
    spark: SparkSession, data_dir: str, *, instalments: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return daily counts of new and returning users per agent."""
    inputs = Inputs(spark, data_dir)
    return replay(
        inputs, _response_batches(inputs, instalments), start_new_users
    ).daily_users.read()


def stream_flow_legs(
    spark: SparkSession, data_dir: str, *, instalments: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Build flow legs from independent streams of responses, units and outputs."""
    inputs = Inputs(spark, data_dir)
    batches_by_table = _response_batches(inputs, instalments) | {
        name: split_unordered(inputs.table(name), instalments)
        for name in ("units", "outputs")
    }
    return drop_storage_columns(
        replay(inputs, batches_by_table, start_flow_legs).flow_legs.read()
    )


def stream_latest_rates(
    spark: SparkSession, data_dir: str, *, instalments: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the latest rate for each pair from the quote stream."""
    inputs = Inputs(spark, data_dir)
    quote_batches = split_by_key(inputs.table("rate_history"), "quote_id", instalments)
    return replay(
        inputs, {"rate_history": quote_batches}, start_latest_rates
    ).current_rates.read()


def stream_total_tvl(
    spark: SparkSession, data_dir: str, *, instalments: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Compute hourly total value locked from balance checks split across out-of-order batches."""
    inputs = Inputs(spark, data_dir)
    check_batches = split_unordered(inputs.table("balance_checks"), instalments)
    return replay(
        inputs, {"balance_checks": check_batches}, start_total_tvl
    ).total_tvl.read()


def _time_aligned_batches(
    inputs: Inputs, instalments: int
) -> dict[str, list[DataFrame]]:
    """Split the live feeds at times that divide responses evenly, never before the first quote."""
    time_exprs = {
        "rate_history": "unix_seconds(valid_from)",
        "metadata_fetches": "unix_seconds(fetched_at)",
        "balance_checks": "unix_seconds(checked_at)",
    }
    first_quote = (
        inputs.table("rate_history")
        .selectExpr(f"min({time_exprs['rate_history']})")
        .first()
    )
    calls_df = read_calls(inputs)
    split_ids = compute_split_points(calls_df, "aa_response_id", instalments)
    # Responses have no arrival timestamp, so use the trigger time as a lower bound.
    max_time_exprs = [
        f"max(if(aa_response_id <= {split_id}, unix_seconds(event_time), 0))"
        for split_id in split_ids
    ]
    max_event_times = calls_df.selectExpr(*max_time_exprs).first() or ()
    split_times = [
        max(event_time or 0, first_quote[0] or 0) for event_time in max_event_times
    ]
    batches_by_table = {
        name: split_at(inputs.table(name), expr, split_times)
        for name, expr in time_exprs.items()
    }
    batches_by_table["responses"] = split_at(
        inputs.table("responses"), "aa_response_id", split_ids
    )
    # A balance check spans multiple files, some of which only arrive in a later batch.
    batches_by_table["balance_checks"][-1:] = split_unordered(
        batches_by_table["balance_checks"][-1], 2
    )
    return {
        name: [*batches, batches[0].limit(0)][: instalments + 1]
        for name, batches in batches_by_table.items()
    }


def stream_live_valuation(
    spark: SparkSession, data_dir: str, *, instalments: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return all rows the live service stores, valued at the rate and decimals known at write time.

    `series` is 'hourly' or 'daily' for activity rows, and 'snapshot' for balances.
    """
    inputs = Inputs(spark, data_dir)
    store = replay(inputs, _time_aligned_batches(inputs, instalments), start_live)
    return union_all(
        store.activity(HOURLY)
        .read()
        .selectExpr("'hourly' AS series", *ACTIVITY_KEY, *MEASURES),
        store.activity(DAILY)
        .read()
        .selectExpr("'daily' AS series", *ACTIVITY_KEY, *MEASURES),
        store.snapshots.read().selectExpr(
            "'snapshot' AS series", *ACTIVITY_KEY, "balance", "usd_balance"
        ),
    )
