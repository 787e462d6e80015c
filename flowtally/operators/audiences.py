"""Find agents with similar user sets, using an exact similarity join that avoids a cross join.

This is a set-similarity join with a positional filter (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008). Each audience is sorted from its least to its most frequent
user. Two audiences can only be similar if, at their first shared user, both have enough users
remaining to reach the required overlap. A sender who calls nearly every agent sorts last in every
audience, so it only generates candidates small enough for one shared user to meet the threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from flowtally.functions.columns import named
from flowtally.operators.joins import hot_keys, join_salted, join_skewed, lookup
from flowtally.operators.ordering import with_running_aggregate
from flowtally.sources.scratch import scratch_table


def _audience_members(responses: DataFrame) -> DataFrame:
    """Return each agent's users with the audience `size` and inclusive suffix length (`left`)."""
    members = scratch_table(
        responses.selectExpr(
            "aa_address AS address", "trigger_address AS member"
        ).distinct()
    )
    frequencies = members.groupBy("member").agg(*named(agents="count(*)"))
    sizes = members.groupBy("address").agg(*named(size="count(*)"))
    hot_addresses = hot_keys(members, "address")
    with_counts = lookup(
        join_skewed(members, frequencies, "member"), sizes, "address", hot=hot_addresses
    )
    frequency_desc = [desc("agents"), "member"]
    ranked = with_running_aggregate(
        with_counts, "left", "sum", "1", order=frequency_desc, within=["address"]
    )
    return scratch_table(ranked.drop("agents"))


def _size_bucket(size: str) -> str:
    """Return a SQL expression for the power-of-two bucket of an audience size."""
    return f"length(bin({size}))"


def _find_candidate_pairs(members: DataFrame, inverse_threshold: int) -> DataFrame:
    """Return candidate pairs and their prefix overlap, with the smaller audience as `x`.

    Audiences of sizes x and y need (x + y) / (inverse_threshold + 1) shared users, so a member's
    position bounds the size of the audiences it can match. The size buckets of both sides are
    part of the join key, which prunes pairs outside those bounds before they are generated.
    """
    bounded = members.selectExpr(
        "*",
        f"{inverse_threshold + 1} * left - size AS largest",
        f"ceil(size / {inverse_threshold}) AS smallest",
    )
    bucket = _size_bucket("size")
    smaller = bounded.where("largest >= size").selectExpr(
        "member",
        f"{bucket} AS x_class",
        f"explode(sequence({bucket}, {_size_bucket('largest')})) AS y_class",
        *(f"{name} AS x_{name}" for name in ("address", "size", "left", "largest")),
    )
    min_bucket = _size_bucket("smallest")
    max_bucket = _size_bucket("least(size, largest)")
    larger = bounded.where("largest >= smallest").selectExpr(
        "member",
        f"explode(sequence({min_bucket}, {max_bucket})) AS x_class",
        f"{bucket} AS y_class",
        *(f"{name} AS y_{name}" for name in ("address", "size", "largest")),
    )
    return (
        join_salted(
            larger,
            smaller,
            ["member", "x_class", "y_class"],
            hot_keys(members, "member"),
        )
        .where("x_size < y_size OR x_size = y_size AND x_address < y_address")
        .where("y_size <= x_largest AND x_size <= y_largest")
        .groupBy("x_address", "x_size", "y_address", "y_size")
        .agg(*named(shared_early="count(*)", x_left="min(x_left)"))
    )


def audience_overlap(responses: DataFrame, inverse_threshold: int = 10) -> DataFrame:
    """Return all agent pairs whose user sets have Jaccard similarity >= 1 / `inverse_threshold`."""
    members = _audience_members(responses)
    # Verify each candidate starting from the last shared user in its prefix. Matching that user
    # again keeps pairs with no further overlap from being dropped by the inner joins.
    suffix_members = join_salted(
        members.selectExpr("address AS x_address", "member", "left"),
        _find_candidate_pairs(members, inverse_threshold),
        ["x_address"],
        hot_keys(members, "address"),
    ).where("left <= x_left")
    return (
        suffix_members.join(
            members.selectExpr("address AS y_address", "member"),
            ["y_address", "member"],
        )
        .groupBy("x_address", "x_size", "y_address", "y_size")
        .agg(*named(shared_users="max(shared_early) + count(*) - 1"))
        .where(
            f"x_size + y_size - shared_users <= {inverse_threshold:d} * shared_users"
        )
        .selectExpr(
            "least(x_address, y_address) AS address_a",
            "greatest(x_address, y_address) AS address_b",
            "if(x_address < y_address, x_size, y_size) AS users_a",
            "if(x_address < y_address, y_size, x_size) AS users_b",
            "shared_users",
            "shared_users / (x_size + y_size - shared_users) AS jaccard",
        )
    )
