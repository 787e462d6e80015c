from datetime import UTC, datetime

import pytest

from flowtally.functions.periods import (
    DAILY,
    HOURLY,
    WEEKLY,
    closing_hour,
    period_day,
    period_of,
    relative_period,
)
from tests.support import at

MONDAY_START = 19996 * 86400


@pytest.mark.parametrize(
    "grain, seconds, period, day, closes",
    [
        (HOURLY, 0, 0, 0, 1),
        (HOURLY, -0.5, -1, -1, 0),
        (HOURLY, MONDAY_START - 0.001, 479903, 19995, 479904),
        (DAILY, MONDAY_START, 19996, 19996, 479928),
        (WEEKLY, MONDAY_START, 19996, 19996, 480072),
        (WEEKLY, MONDAY_START - 1, 19989, 19989, 479904),
        (WEEKLY, 0, -3, -3, 96),
    ],
)
def test_periods_match_in_spark_and_python(spark, grain, seconds, period, day, closes):
    timestamps_df = spark.createDataFrame([(at(seconds),)], "time TIMESTAMP")
    periods_df = timestamps_df.select(period_of("time", grain).alias("p"))
    row = periods_df.select(
        "p", period_day("p", grain), closing_hour("p", grain)
    ).first()
    assert tuple(row) == (period, day, closes)
    assert relative_period(at(seconds), grain) == period
    assert grain.day_of(period) == day


def test_naive_datetime_is_treated_as_utc():
    assert relative_period(datetime(2024, 10, 7, 14, 40), HOURLY, -1) == 480085


def test_relative_period_defaults_to_current_time():
    start_hour = relative_period(datetime.now(UTC), HOURLY)
    assert start_hour <= relative_period(None, HOURLY) <= start_hour + 1
