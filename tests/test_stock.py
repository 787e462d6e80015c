from collections import defaultdict, deque
from random import Random
from statistics import mean, median_low

import pytest

from flowtally.operators.stock import holding_times
from tests.support import assert_rows_equal


def brute_force_fifo(legs):
    """Yield reference holding-time statistics using a FIFO queue of per-unit arrival times."""
    holdings = defaultdict(lambda: (deque(), [], []))
    for timestamp, direction, address, asset, amount in sorted(
        legs, key=lambda leg: leg[:2]
    ):
        inventory, durations, unfunded = holdings[address, asset]
        for _ in range(amount):
            if direction == "in":
                inventory.append(timestamp)
            elif inventory:
                durations.append(timestamp - inventory.popleft())
            else:
                unfunded.append(timestamp)
    for key, (inventory, durations, unfunded) in holdings.items():
        stats = (
            (float(mean(durations)), median_low(durations))
            if durations
            else (None, None)
        )
        yield *key, len(durations), len(unfunded), len(inventory), *stats, min(
            inventory, default=None
        )


@pytest.mark.usefixtures("large_cluster_plans")
def test_holding_times_match_brute_force_fifo(spark):
    rng = Random(23)
    choice = rng.choice
    agents = ["busy"] * 60 + [str(i) for i in range(60)]
    legs = [
        (
            choice(range(60)),
            choice(["in", "out"]),
            choice(agents),
            asset,
            choice(range(1, 10)),
        )
        for asset in [None, "tok"] * 300
    ]
    schema = (
        "second BIGINT, direction STRING, address STRING, asset STRING, amount BIGINT"
    )
    legs_df = spark.createDataFrame(legs, schema)
    actual_df = holding_times(
        legs_df.selectExpr("*", "timestamp_seconds(second) AS event_time")
    )
    actual_df = actual_df.selectExpr(
        *actual_df.columns[:-1], "unix_seconds(oldest_remaining)"
    )
    assert_rows_equal(actual_df, brute_force_fifo(legs))
