"""Detect anomalies by scoring each agent's hourly activity against its own recent history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from flowtally.functions.columns import named, sums
from flowtally.functions.money import usd_sums
from flowtally.operators.activity import COUNTERS, USD_AMOUNTS
from flowtally.sources.scratch import materialize

# Differences between amounts well below this have little effect on the score.
_SMALL_USD = 100

# Signal expression per anomaly type, on a log scale because volumes are heavy-tailed.
_SIGNALS = {
    "drain": f"log1p(greatest(usd_amount_out, 0) / {_SMALL_USD})",
    "inflated_volume": f"log1p(greatest(usd_amount_in, 0) / num_users / {_SMALL_USD})",
    "repeated_calls": "ln(triggers_count / num_users)",
    "user_surge": "ln(num_users)",
}

# Added to each signal's variance, so that a low-variance agent is not flagged for a small change.
_VARIANCE_FLOOR = 0.1

# Weight of the ledger-wide prior in an agent's baseline, in hours of history.
_PRIOR_HOURS = 2


def _compute_global_baseline(totals: DataFrame) -> DataFrame:
    """For each hour, compute each signal's mean and mean square over all agents' earlier hours.

    One pseudo-observation with a mean of 0 and a mean square of 1 handles the cold start. With one
    row per hour, the result is safe to sort in a single task and to broadcast.
    """
    terms = {"hours": "1", "bounces": "bounced_count", "triggers": "triggers_count"}
    for name, signal in _SIGNALS.items():
        terms |= {name: signal, f"{name}_square": f"power({signal}, 2)"}
    window = "OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    past = {name: f"coalesce(sum({name}) {window}, 0)" for name in terms}
    priors = {
        "usual_bounce_rate": f"({past['bounces']} + 1) / ({past['triggers']} + 2)"
    }
    for name in _SIGNALS:
        priors[f"usual_{name}"] = f"{past[name]} / ({past['hours']} + 1)"
        priors[f"usual_{name}_square"] = (
            f"({past[f'{name}_square']} + 1) / ({past['hours']} + 1)"
        )
    per_hour = totals.groupBy("period").agg(
        *named(**{n: f"sum({t})" for n, t in terms.items()})
    )
    return per_hour.select("period", *named(**priors))


def score_flow_anomalies(
    hourly: DataFrame, history_hours: int = 336, threshold: float = 4.0
) -> DataFrame:
    """Return each agent's active hours with an anomaly `score` and its main `reason`.

    Each signal gets a z-score relative to the agent's active hours in the preceding
    `history_hours`, with no look-ahead. The baseline is smoothed with a prior from all agents, so
    even an agent's first hour has a score.

    The 'drain' score is scaled by the share of outflow not covered by the same hour's inflow, and
    'bounces', which often precede an exploit, are compared with a binomial count at the agent's
    baseline rate. `flagged` marks scores at or above `threshold`.
    """
    totals = materialize(
        hourly.groupBy("period", "address")
        .agg(*usd_sums(*USD_AMOUNTS), *sums(*COUNTERS))
        .fillna(0)
    )
    # Compute each rolling sum as the difference of two cumulative sums, which Spark updates
    # incrementally instead of re-aggregating every window frame.
    window = "OVER (PARTITION BY address ORDER BY period RANGE BETWEEN UNBOUNDED PRECEDING AND"

    def rolling_sum(value: str) -> str:
        before_now = f"coalesce(sum({value}) {window} 1 PRECEDING), 0)"
        before_history = (
            f"coalesce(sum({value}) {window} {history_hours + 1:d} PRECEDING), 0)"
        )
        return f"({before_now} - {before_history})"

    history = {
        "active_hours": rolling_sum("1"),
        "past_bounces": rolling_sum("bounced_count"),
        "past_triggers": rolling_sum("triggers_count"),
    }
    scores = {}
    hours = f"(active_hours + {_PRIOR_HOURS})"
    for name, signal in _SIGNALS.items():
        history[f"{name}_sum"] = rolling_sum(signal)
        history[f"{name}_squares"] = rolling_sum(f"power({signal}, 2)")
        mean = f"(({name}_sum + {_PRIOR_HOURS} * usual_{name}) / {hours})"
        mean_square = (
            f"({name}_squares + {_PRIOR_HOURS} * usual_{name}_square) / {hours}"
        )
        variance = f"{mean_square} - {mean} * {mean}"
        scores[name] = f"({signal} - {mean}) / sqrt({variance} + {_VARIANCE_FLOOR})"
    scores["drain"] += " * greatest(1 - try_divide(usd_amount_in, usd_amount_out), 0)"
    rate = "((past_bounces + 2 * usual_bounce_rate) / (past_triggers + 2))"
    expected = f"triggers_count * {rate}"
    scores["bounces"] = (
        f"(bounced_count - {expected}) / sqrt({expected} * (1 - {rate}) + 1)"
    )

    candidates = ", ".join(
        f"struct({z} AS score, '{name}' AS reason)" for name, z in scores.items()
    )
    return (
        totals.select("*", *named(**history))
        .join(broadcast(_compute_global_baseline(totals)), "period")
        .selectExpr("*", f"greatest({candidates}) AS worst")
        .selectExpr(
            *totals.columns,
            "active_hours",
            "worst.score",
            "worst.reason",
            f"worst.score >= {threshold!r}D AS flagged",
        )
    )
