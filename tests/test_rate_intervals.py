"""Tests for stored rate validity intervals and point-in-time price lookups."""

from itertools import zip_longest
from random import Random

import pytest
from pyspark.sql.functions import timestamp_micros

from flowtally.jobs.rates import OPEN_INTERVAL_END, merge_quotes, refresh_rate_intervals
from flowtally.operators.rates import rates_as_of_second
from flowtally.operators.valuation import IntervalPricing
from flowtally.sources.schemas import INPUTS
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    corrupt_partitions,
    stopped_at_commit,
)
from tests.worked_ledger import DAY, HOUR, START

MICROS_PER_SECOND = 10**6


def make_quotes_df(spark, quotes):
    """Create a DataFrame from quotes with timestamps in epoch microseconds."""
    df = spark.createDataFrame(
        quotes, INPUTS["rate_history"].replace("TIMESTAMP", "BIGINT")
    )
    return df.coalesce(1).withColumn("valid_from", timestamp_micros("valid_from"))


def stored(store):
    validity_exprs = ("unix_micros(valid_from)", "unix_micros(valid_to)")
    return store.rate_intervals.read().selectExpr(
        "pair", *validity_exprs, "quote_id", "rate"
    )


def brute_force_intervals(quotes):
    latest_quotes = {
        (pair, ts): (quote_id, rate) for quote_id, pair, rate, ts in sorted(set(quotes))
    }
    for pair in {pair for pair, _ in latest_quotes}:
        timestamps = sorted(
            ts for quote_pair, ts in latest_quotes if quote_pair == pair
        )
        for valid_from, valid_to in zip_longest(timestamps, timestamps[1:]):
            yield pair, valid_from, valid_to, *latest_quotes[pair, valid_from]


def generate_quotes(rng, count):
    """Generate late quotes and corrections at and near minute, hour and day boundaries."""
    offsets = [
        0,
        1,
        MICROS_PER_SECOND,
        60 * MICROS_PER_SECOND,
        3600 * MICROS_PER_SECOND - 1,
        3600 * MICROS_PER_SECOND,
        3600 * MICROS_PER_SECOND + 1,
    ]
    return [
        (
            quote_id,
            rng.choice(["a_USD", "a_USD", "A_USD", "a_BTC", f"rare{quote_id}_USD"]),
            rng.choice([None, 0.0, 1.0, 1.0, rng.random()]),
            (START + rng.randrange(6) * 86400) * MICROS_PER_SECOND
            + rng.choice(offsets),
        )
        for quote_id in range(-5, count)
    ]


@pytest.mark.usefixtures("large_cluster_plans")
def test_intervals_match_brute_force_for_out_of_order_quotes(spark, store):
    rng, merged_quotes = Random(41), []
    quotes = generate_quotes(rng, 90)
    for batch_size in (8, 30, 3, 60):
        merged_quotes += (batch := rng.choices(quotes, k=batch_size))
        merge_quotes(make_quotes_df(spark, batch), store)
        assert_rows_equal(stored(store), brute_force_intervals(merged_quotes))
    mtimes_before = get_file_mtimes(store.root)
    merge_quotes(make_quotes_df(spark, merged_quotes), store)
    assert get_file_mtimes(store.root) == mtimes_before


def test_refresh_resumes_from_cursor_after_crash(spark, store):
    quotes = generate_quotes(Random(42), 30)
    refresh_rate_intervals(make_quotes_df(spark, quotes), store, up_to=-1)
    with stopped_at_commit(store.rate_intervals):
        refresh_rate_intervals(make_quotes_df(spark, quotes), store, up_to=20)
    assert_rows_equal(stored(store), brute_force_intervals(quotes[:5]))
    refresh_rate_intervals(make_quotes_df(spark, quotes), store)
    assert_rows_equal(stored(store), brute_force_intervals(quotes))
    assert store.rate_intervals.state() == {"cursor": 29}


def test_merging_and_pricing_many_pairs_skip_historical_partitions(
    spark, store, pricing
):
    def make_daily_quotes(first_day, end_day):
        """Build one quote per pair per day, with the day index as rate. Odd pairs end on day 2."""
        df = spark.range(first_day * 2500, end_day * 2500).selectExpr(
            "id AS quote_id",
            "id % 2500 || '_USD' AS pair",
            "double(id div 2500) AS rate",
            f"timestamp_seconds({START} + id div 2500 * 86400) AS valid_from",
        )
        return df.where("id % 2 = 0 OR rate <= 2")

    merge_quotes(make_daily_quotes(0, 20), store)
    corrupt_partitions(
        store.rate_intervals.path, "end_day", but={DAY + 19, OPEN_INTERVAL_END}
    )
    merge_quotes(make_daily_quotes(19, 21), store)

    hours = (HOUR + 20 * 24 - 1, HOUR + 20 * 24)
    assets_df = spark.range(2500).selectExpr("string(id) AS asset")
    lookup_keys_df = assets_df.selectExpr("*", f"explode(array{hours}) AS rate_hour")
    prices_df = (
        IntervalPricing.stored(store, pricing.metadata)
        .during(*hours)
        .prices_at(lookup_keys_df)
    )
    assert_rows_equal(
        prices_df,
        [
            (str(asset_id), hour, 2.0 if asset_id % 2 else rate)
            for asset_id in range(2500)
            for hour, rate in zip(hours, (19.0, 20.0))
        ],
    )


@pytest.mark.usefixtures("large_cluster_plans")
def test_rates_as_of_second_match_brute_force(spark):
    quotes = generate_quotes(Random(43), 90)
    offsets = (-1, 0, 1, 2, 59, 60, 3599, 3600, 3601, 9000)
    seconds = [START + day * 86400 + offset for day in range(7) for offset in offsets]
    lookup_keys = [
        (pair, second) for pair in ("a_USD", "A_USD", "none_USD") for second in seconds
    ]

    def get_expected_rate(pair, second):
        candidates = [
            (t, n, r)
            for n, p, r, t in quotes
            if p == pair and t <= second * MICROS_PER_SECOND
        ]
        return max(candidates)[2] if candidates else None

    lookup_keys_df = spark.createDataFrame(
        lookup_keys * 2, "pair STRING, rate_second BIGINT"
    )
    rates_df = rates_as_of_second(lookup_keys_df, make_quotes_df(spark, quotes))
    assert_rows_equal(
        rates_df, [(*key, get_expected_rate(*key)) for key in lookup_keys]
    )
