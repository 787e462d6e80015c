"""Forecast each agent's daily calls from its recent level and ledger-wide weekly seasonality."""

from pyspark.sql import DataFrame

from flowtally.functions.columns import named
from flowtally.functions.periods import DAILY, DAYS_PER_WEEK, period_of
from flowtally.sources.scratch import Metrics, materialize_with


def _weekday_factors(metrics: Metrics, first_day: int) -> list[float]:
    """Return calls per weekday relative to an average day, indexed by epoch day modulo 7."""
    history = range(
        first_day if metrics["since"] is None else metrics["since"], first_day
    )
    if len(history) < DAYS_PER_WEEK:
        return [1.0] * DAYS_PER_WEEK
    means = [0.0] * DAYS_PER_WEEK
    for offset in range(DAYS_PER_WEEK):
        weekday = history[offset] % DAYS_PER_WEEK
        means[weekday] = metrics[f"calls_{weekday}"] / len(
            history[offset::DAYS_PER_WEEK]
        )
    return [mean * DAYS_PER_WEEK / sum(means) for mean in means]


def forecast_activity(
    calls: DataFrame, first_day: int, days: int = 7, half_life_days: float = 5.0
) -> DataFrame:
    """Return predicted and actual calls for `days` days starting at `first_day`.

    Only earlier calls are used for fitting, and agents without any get no forecast. An agent's
    level is its exponentially weighted, seasonally adjusted daily call rate since its first call.
    Most agents have too few calls to estimate their own weekly seasonality, so it is pooled. The
    forecast is the median of a Poisson count around the level, which minimises absolute error.
    """
    keys = named(address="aa_address", period=period_of("event_time", DAILY))
    is_past = f"period < {first_day:d}"
    daily, metrics = materialize_with(
        calls.groupBy(*keys).agg(*named(calls="count(*)")),
        since=f"min(if({is_past}, period, NULL))",
        **{
            f"calls_{day}": f"sum(if({is_past} AND period % {DAYS_PER_WEEK} = {day}, calls, 0))"
            for day in range(DAYS_PER_WEEK)
        },
    )
    factors = ", ".join(
        f"{factor!r}D" for factor in _weekday_factors(metrics, first_day)
    )

    def factor(day: str) -> str:
        return f"array({factors})[int({day} % {DAYS_PER_WEEK})]"

    def weight(day: str) -> str:
        return f"power(0.5, ({first_day} - {day}) / {half_life_days!r}D)"

    history = f"sequence(min(period), {first_day - 1})"
    exposure = f"aggregate({history}, 0D, (sum, day) -> sum + {weight('day')} * {factor('day')})"
    return (
        daily.where(is_past)
        .groupBy("address")
        .agg(*named(level=f"sum(calls * {weight('period')}) / {exposure}"))
        .selectExpr(
            "*", f"explode(sequence({first_day}L, {first_day + days - 1})) AS period"
        )
        .join(daily.where(f"NOT {is_past}"), ["address", "period"], "left")
        .selectExpr(
            "address",
            "period",
            "coalesce(calls, 0) AS actual_calls",
            f"double(floor(level * {factor('period')} + 1 / 3)) AS predicted_calls",
        )
    )
