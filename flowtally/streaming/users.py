"""Compute daily counts of new and returning users from a stream of responses.

The stream history records the days on which each user called each agent. Each micro-batch is
compared with that history, and only the counts for affected days are updated.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.columns import named, sums
from flowtally.functions.periods import DAILY, period_of
from flowtally.operators.joins import join_null_safe
from flowtally.sources.inputs import Inputs
from flowtally.sources.store import Store
from flowtally.streaming.history import StreamHistory
from flowtally.streaming.runner import union_feeds, start_foreach_batch

_JOB_NAME = "stream_new_users"
_USER_KEY = ("trigger_address", "address")


def user_count_changes(
    history: StreamHistory, events: DataFrame, batch: int
) -> DataFrame:
    """Return the deltas to each agent's daily user counts for a batch of responses and units.

    A user counts as new on their first active day and as returning on every later active day. A
    late-arriving call for an earlier day moves the new-user count to that day.
    """
    visit_columns = named(period=period_of("event_time", DAILY), address="aa_address")
    batch_visits = (
        history.new_calls(events, batch)
        .select(*visit_columns, "trigger_address")
        .distinct()
    )
    (visits,) = history.keep(batch, visits=batch_visits)
    visits_df = visits.rows
    if visits.are_few():
        visits_df = join_null_safe(
            visits_df, visits.new().select(*_USER_KEY), _USER_KEY, "left_semi"
        )
    user_window = f"OVER (PARTITION BY {', '.join(_USER_KEY)})"
    is_first_day = f"int(period <=> min(period) {user_window})"
    was_first_day = f"int(period <=> min(if(known, period, NULL)) {user_window})"
    return (
        visits_df.groupBy(*_USER_KEY, "period")
        .agg(*named(known=f"min(batch) < {batch:d}"))
        .selectExpr("*", f"{is_first_day} - {was_first_day} AS new_users")
        .where("NOT known OR new_users != 0")
        .selectExpr(
            "period",
            "address",
            "new_users",
            "int(NOT known) - new_users AS returning_users",
        )
    )


def start_new_users(
    inputs: Inputs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains daily new and returning user counts per agent.

    Late-arriving calls correct the counts for past days.
    """
    daily_users = store.daily_users

    def apply_deltas(deltas: DataFrame, batch: int) -> None:
        (affected_days,) = deltas.selectExpr("collect_set(period)").first()
        if affected_days and daily_users.state().get("batch") != batch:
            combined = daily_users.read_partitions(affected_days).unionByName(deltas)
            totals = combined.groupBy("period", "address").agg(
                *sums("new_users", "returning_users")
            )
            daily_users.replace_partitions(totals, {"batch": batch})

    events = union_feeds(inputs, ("responses", "units"))
    compute_deltas = partial(
        user_count_changes, StreamHistory(inputs, store, _JOB_NAME)
    )
    return start_foreach_batch(
        events, apply_deltas, store, _JOB_NAME, every, compute_deltas
    )
