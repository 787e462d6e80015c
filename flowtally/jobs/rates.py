"""Maintain a table of exchange rate validity intervals.

Intervals are partitioned by end day, with open intervals in a final sentinel partition. Every rate
valid at or after a given time is therefore in the partitions from that day on, however old its
quote. Both updates and the pricing of new rows can prune all earlier partitions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from flowtally.functions.columns import named
from flowtally.functions.periods import DAILY, period_of
from flowtally.operators.joins import hot_keys, lookup, union_all
from flowtally.operators.rates import rate_intervals
from flowtally.sources.ledger import select_input_columns
from flowtally.sources.scratch import scratch_scope, scratch_table_with_metrics
from flowtally.sources.store import Store

OPEN_INTERVAL_END = 2**31 - 1

_KEY = ["pair", "valid_from"]


def _with_end_day(intervals: DataFrame) -> DataFrame:
    end_day = coalesce(period_of("valid_to", DAILY), lit(OPEN_INTERVAL_END))
    return intervals.withColumn("end_day", end_day)


def _get_changed_intervals(
    stored: DataFrame, quotes: DataFrame, start_times: DataFrame
) -> DataFrame:
    """Return the intervals that `quotes` insert, shorten or correct.

    `former_day` is an interval's previous partition, if any. Only intervals that extend past their
    pair's earliest new quote can be affected.
    """
    affected = lookup(
        stored, start_times, "pair", hot=partial(hot_keys, stored, "pair")
    ).where("since IS NOT NULL AND (valid_to IS NULL OR valid_to > since)")
    previous = affected.selectExpr(
        *_KEY, "(valid_to, quote_id) AS former", "end_day AS former_day"
    )
    return (
        _with_end_day(
            rate_intervals(
                quotes.unionByName(select_input_columns(affected, "rate_history"))
            )
        )
        .join(previous, _KEY, "left")
        .where("former IS DISTINCT FROM (valid_to, quote_id)")
        .drop("former")
    )


@scratch_scope()
def merge_quotes(quotes: DataFrame, store: Store) -> None:
    """Upsert quotes of any age into the interval table in one commit. The merge is idempotent.

    Only partitions that gain or lose an interval are rewritten.
    """
    table = store.rate_intervals
    quotes = select_input_columns(quotes, "rate_history")
    start_times, quote_metrics = scratch_table_with_metrics(
        quotes.groupBy("pair").agg(
            *named(since="min(valid_from)", last_id="max(quote_id)")
        ),
        first_day=period_of("min(since)", DAILY),
        cursor="max(last_id)",
    )
    if quote_metrics["cursor"] is None:
        return
    state = {
        "cursor": max(
            quote_metrics["cursor"],
            table.state().get("cursor", quote_metrics["cursor"]),
        )
    }
    if not table.is_written():
        table.replace_partitions(_with_end_day(rate_intervals(quotes)), state)
        return
    recent = table.read().where(f"end_day >= {quote_metrics['first_day']:d}")
    changed, change_metrics = scratch_table_with_metrics(
        _get_changed_intervals(recent, quotes, start_times),
        days="array_union(collect_set(end_day), collect_set(former_day))",
    )
    if days := change_metrics["days"]:
        unchanged = table.read_partitions(days).join(changed, _KEY, "left_anti")
        table.replace_partitions(
            union_all(unchanged, changed), state, [(day,) for day in days]
        )
    elif state != table.state():
        table.pointer.save_state(**state)


def refresh_rate_intervals(
    feed: DataFrame, store: Store, up_to: int | None = None
) -> None:
    """Merge quotes with ids above the saved cursor, optionally capped at `up_to` (inclusive).

    New quotes must arrive in the feed in id order.
    """
    if (cursor := store.rate_intervals.state().get("cursor")) is not None:
        feed = feed.where(col("quote_id") > cursor)
    merge_quotes(feed if up_to is None else feed.where(col("quote_id") <= up_to), store)
