"""Predict a trigger's bounce probability from features available when it is sent."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from flowtally.functions.columns import named
from flowtally.operators.flows import outputs_to_agents, with_trigger_time
from flowtally.operators.joins import hot_keys, lookup
from flowtally.sources.ledger import Ledger
from flowtally.sources.scratch import scratch_table, scratch_table_with_metrics

# Target-encoded with historical bounce rates: the agent, the sender, and the order of magnitude
# of the native coin payment, from which agents take their fee.
_CATEGORICAL_FEATURES = ("aa_address", "trigger_address", "fee_digits")

# Each rate is smoothed towards the global rate, which has the weight of this many calls.
_PRIOR_CALLS = 20
_MIN_RISK = 1e-6


def _build_call_features(ledger: Ledger, cutoff: datetime) -> DataFrame:
    native_paid = (
        outputs_to_agents(ledger)
        .where("asset IS NULL")
        .groupBy(*named(trigger_unit="unit", aa_address="address"))
        .agg(*named(paid="sum(amount)"))
    )
    return (
        with_trigger_time(ledger.responses, ledger.units)
        .join(native_paid, ["trigger_unit", "aa_address"], "left")
        .select(
            "aa_response_id",
            "bounced",
            "aa_address",
            "trigger_address",
            *named(
                fee_digits="string(coalesce(length(paid), 0))",
                past=col("event_time") < lit(cutoff),
            ),
        )
    )


def _with_log_odds(
    calls: DataFrame, stats: dict[str, DataFrame], prior: float
) -> DataFrame:
    """Target-encode each feature as the smoothed log odds of a bounce, in `<feature>_odds`.

    Training calls use leave-one-out rates to prevent target leakage.
    """
    bounces = (
        f"(coalesce(bounces, 0) - if(past, bounced, 0) + {_PRIOR_CALLS * prior!r}D)"
    )
    total = f"(coalesce(calls, 0) - int(past) + {_PRIOR_CALLS})"
    skewed_keys = {feature: hot_keys(calls, feature) for feature in stats}
    for feature, counts in stats.items():
        calls = lookup(calls, counts, feature, hot=skewed_keys[feature]).selectExpr(
            *calls.columns, f"ln({bounces} / ({total} - {bounces})) AS {feature}_odds"
        )
    return calls


def predict_bounce_risk(ledger: Ledger, cutoff: datetime) -> DataFrame:
    """Train on the calls before `cutoff` and predict the bounce `risk` of the remaining calls.

    The model is a logistic regression on target-encoded features. If the training set is empty or
    has only one class, every call gets the smoothed global rate.
    """
    calls, metrics = scratch_table_with_metrics(
        _build_call_features(ledger, cutoff),
        calls="count_if(past)",
        bounces="count_if(past AND bounced = 1)",
    )
    train = calls.where("past")
    test = calls.where("NOT past")
    prior = (metrics["bounces"] + 1) / (metrics["calls"] + 2)
    if not 0 < metrics["bounces"] < metrics["calls"]:
        return test.selectExpr("aa_response_id", "bounced", f"{prior!r}D AS risk")

    counts = named(calls="count(*)", bounces="sum(bounced)")
    stats = {
        name: scratch_table(train.groupBy(name).agg(*counts))
        for name in _CATEGORICAL_FEATURES
    }
    features = [f"{name}_odds" for name in _CATEGORICAL_FEATURES]
    encoded_train = _with_log_odds(train, stats, prior).select(
        "bounced", *named(features=array_to_vector(array(*features)))
    )
    model = LogisticRegression(labelCol="bounced", regParam=1e-4, tol=1e-4).fit(
        encoded_train
    )

    terms = [
        f"{float(weight)!r}D * {name}"
        for weight, name in zip(model.coefficients, features)
    ]
    risk = f"1 / (1 + exp(-({' + '.join(terms)} + {model.intercept!r}D)))"
    return _with_log_odds(test, stats, prior).selectExpr(
        "aa_response_id",
        "bounced",
        f"least(greatest({risk}, {_MIN_RISK}D), 1 - {_MIN_RISK}D) AS risk",
    )
