"""Latest rates, as-of rate lookups and daily summaries from the quote feed.

A pair's quote is superseded by one with a later effective time. For the same effective time, the
quote that arrived later is a correction and takes precedence.
"""

from pyspark.sql import DataFrame

from flowtally.functions.columns import named
from flowtally.functions.money import valid_rate_or_null
from flowtally.functions.periods import DAILY, HOURLY, period_of
from flowtally.operators.joins import union_all

_QUOTE_STRUCT = "struct(valid_from, quote_id, rate)"
_BEFORE_VALID_FROM = "valid_from - INTERVAL 1 MICROSECOND"
_MICROS_PER_MINUTE = 60 * 10**6
_MICROS_PER_DAY = DAILY.unit_seconds * 10**6


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each pair, even if its rate is null or zero."""
    return (
        quotes.groupBy("pair")
        .agg(*named(quote=f"max({_QUOTE_STRUCT})"))
        .selectExpr("pair", "quote.quote_id", "quote.rate", "quote.valid_from")
    )


def rate_intervals(quotes: DataFrame) -> DataFrame:
    """Return each pair's corrected quotes, with `valid_to` set to the next quote's `valid_from`.

    To limit skew, quotes are bucketed by minute, and the pair-wide window sees one row per minute.
    """
    corrected_quotes = (
        quotes.groupBy("pair", "valid_from")
        .agg(*named(quote="max(struct(quote_id, rate))"))
        .selectExpr("*", f"unix_micros(valid_from) div {_MICROS_PER_MINUTE} AS minute")
    )
    next_minute_open = "lead(min(valid_from)) OVER (PARTITION BY pair ORDER BY minute)"
    minute_buckets = corrected_quotes.groupBy("pair", "minute").agg(
        *named(next_minute=next_minute_open)
    )
    next_in_minute = (
        "lead(valid_from) OVER (PARTITION BY pair, minute ORDER BY valid_from)"
    )
    return corrected_quotes.join(minute_buckets, ["pair", "minute"]).selectExpr(
        "pair",
        "valid_from",
        f"coalesce({next_in_minute}, next_minute) AS valid_to",
        "quote.*",
    )


def _forward_fill_rates(
    lookup_keys: DataFrame, quotes: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Add to each distinct row of `lookup_keys` the `rate` of the last `quote` at or before it.

    The whole quote struct is forward-filled, so a null rate is not replaced by an older one.
    """
    last_quote = f"last(quote, true) OVER (PARTITION BY {partition_by} ORDER BY {order_by}, quote IS NULL)"
    return (
        union_all(quotes, lookup_keys.distinct())
        .selectExpr("*", f"{last_quote} AS in_force")
        .where("quote IS NULL")
        .selectExpr(*lookup_keys.columns, "in_force.rate")
    )


def rates_as_of_hour(lookup_keys: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add to each distinct row the `rate` of its `pair` as of the start of its epoch `rate_hour`.

    Quotes are first reduced to the last one at or before each hour boundary, so a pair's window
    sees at most one quote per hour regardless of quote volume.
    """
    hour_key = named(rate_hour=period_of(_BEFORE_VALID_FROM, HOURLY) + 1)
    hourly_quotes = quotes.groupBy("pair", *hour_key).agg(
        *named(quote=f"max({_QUOTE_STRUCT})")
    )
    return _forward_fill_rates(lookup_keys, hourly_quotes, "pair", "rate_hour")


def rates_as_of_second(lookup_keys: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add to each distinct row the `rate` of its `pair` as of its epoch `rate_second`.

    The window is partitioned by pair and hour. Each partition starts with the rate from
    `rates_as_of_hour` and has at most one more quote per second.
    """
    hour_expr = f"floor(rate_second / {HOURLY.unit_seconds}) AS rate_hour"
    keys_with_hour = lookup_keys.selectExpr("*", hour_expr)
    opening_rates = rates_as_of_hour(
        keys_with_hour.select("pair", "rate_hour"), quotes
    ).selectExpr("pair", f"rate_hour * {HOURLY.unit_seconds} AS rate_second", "rate")
    intra_hour_rates = (
        quotes.groupBy(
            "pair", *named(rate_second=f"unix_seconds({_BEFORE_VALID_FROM}) + 1")
        )
        .agg(*named(rate=f"max({_QUOTE_STRUCT}).rate"))
        .where(f"rate_second % {HOURLY.unit_seconds} != 0")
    )
    quotes_by_second = opening_rates.union(intra_hour_rates).selectExpr(
        "pair", "rate_second", hour_expr, "struct(rate) AS quote"
    )
    return _forward_fill_rates(
        keys_with_hour, quotes_by_second, "pair, rate_hour", "rate_second"
    ).drop("rate_hour")


def daily_rate_summary(quotes: DataFrame) -> DataFrame:
    """Compute the open, high, low, close (OHLC) and time-weighted mean rate per pair and day.

    Corrections are applied first, and then quotes without a valid rate are dropped. Each quote is
    weighted by its duration; the day's last quote runs until midnight. To limit skew, quotes are
    pre-aggregated by minute and then rolled up by day.
    """
    valid_quotes = (
        quotes.groupBy("pair", "valid_from")
        .agg(*named(rate="max_by(rate, quote_id)"))
        .where(valid_rate_or_null("rate").isNotNull())
        .select(
            "pair",
            "rate",
            *named(
                period=period_of("valid_from", DAILY),
                minute=f"floor(unix_micros(valid_from) / {_MICROS_PER_MINUTE})",
                since="unix_micros(valid_from)",
            ),
        )
    )
    minute_bars = (
        valid_quotes.selectExpr(
            "*",
            "lead(since) OVER (PARTITION BY pair, period, minute ORDER BY since) AS until",
        )
        .groupBy("pair", "period", "minute")
        .agg(
            *named(
                quotes="count(*)",
                open_rate="min_by(rate, since)",
                high_rate="max(rate)",
                low_rate="min(rate)",
                close_rate="max_by(rate, since)",
                opened="min(since)",
                closed="max(since)",
                area="coalesce(sum(rate * (until - since)), 0)",
            )
        )
    )
    day_end = f"(period + 1) * {_MICROS_PER_DAY}"
    next_minute_open = "lead(opened) OVER (PARTITION BY pair, period ORDER BY minute)"
    return (
        minute_bars.selectExpr("*", f"coalesce({next_minute_open}, {day_end}) AS until")
        .groupBy("pair", "period")
        .agg(
            *named(
                quotes="sum(quotes)",
                open_rate="min_by(open_rate, minute)",
                high_rate="max(high_rate)",
                low_rate="min(low_rate)",
                close_rate="max_by(close_rate, minute)",
                mean_rate="sum(area + close_rate * (until - closed)) / (max(until) - min(opened))",
            )
        )
    )
