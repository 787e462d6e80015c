"""Cluster agents into segments by usage pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from flowtally.functions.columns import named
from flowtally.operators.flows import with_is_agent
from flowtally.sources.scratch import materialize_with

_FEATURES = {
    "log_responses": "ln(sum(responses))",
    "log_users": "ln(count(*))",
    "bounce_share": "sum(bounces) / sum(responses)",
    "reply_share": "sum(replies) / sum(responses)",
    "agent_share": "sum(if(is_agent, responses, 0)) / sum(responses)",
}

# A feature with a standard deviation below this is constant apart from floating-point noise.
_MIN_STDDEV = 1e-12


def build_agent_features(responses: DataFrame) -> DataFrame:
    """Compute each agent's log response and user counts and bounce, reply and agent-sent shares."""
    per_sender = responses.groupBy("aa_address", "trigger_address").agg(
        *named(
            responses="count(*)", bounces="sum(bounced)", replies="count(response_unit)"
        )
    )
    return (
        with_is_agent(per_sender, "trigger_address", responses)
        .groupBy(*named(address="aa_address"))
        .agg(*named(**_FEATURES))
    )


def segment_agents(
    responses: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return `build_agent_features` with a `segment` from k-means on the standardised features."""
    agents, metrics = materialize_with(
        build_agent_features(responses),
        **{f"{name}_mean": f"avg({name})" for name in _FEATURES},
        **{f"{name}_spread": f"coalesce(stddev_pop({name}), 0)" for name in _FEATURES},
    )
    scaled_cols = [
        expr(
            f"({name} - {metrics[f'{name}_mean']!r}D) / {metrics[f'{name}_spread']!r}D"
        )
        for name in _FEATURES
        if metrics[f"{name}_spread"] > _MIN_STDDEV
    ]
    # Spark's k-means fails when k exceeds the number of distinct points.
    num_segments = agents.select(*scaled_cols).distinct().limit(num_segments).count()
    if num_segments < 2:
        return agents.withColumn("segment", lit(0))
    points = agents.withColumn("features", array_to_vector(array(*scaled_cols)))
    k_means = KMeans(
        k=num_segments, seed=seed, predictionCol="segment", maxIter=40, tol=0.01
    )
    return k_means.fit(points).transform(points).drop("features")
