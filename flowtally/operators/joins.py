"""Skew-aware joins between tables that all grow with the ledger and have a few hot keys.

Spark chooses the join strategy. These helpers only keep the rows of a *hot* key from landing in a
single task, which is not a concern as long as the other side is small enough to be broadcast.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from flowtally.functions.columns import is_in

MAX_BROADCAST_ROWS = 150_000

# Tables below this size are not worth running a count job on.
_SMALL_TABLE_BYTES = 128 * 2**10

_MAX_HOT_KEYS = 100
_HOT_KEY_MIN_ROWS = 250

# Hashes of hot keys, or a callable that computes them lazily.
HotKeys = Sequence[int] | Callable[[], Sequence[int]]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the source files, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _within_broadcast_threshold(rows: DataFrame) -> bool:
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is within both Spark's broadcast threshold and the row limit.

    Size alone is unreliable: Parquet stores a price per asset and hour in about two bytes, and a
    broadcast takes over a hundred times as many.
    """
    if not _within_broadcast_threshold(rows):
        return False
    return (
        estimated_bytes(rows) <= _SMALL_TABLE_BYTES
        or rows.count() <= MAX_BROADCAST_ROWS
    )


def hint_sort_merge(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so neither side is held in memory regardless of size estimates."""
    return rows.hint("merge")


def _prevent_auto_broadcast(dimension: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a dimension that failed `fits_broadcast`."""
    return (
        hint_sort_merge(dimension)
        if _within_broadcast_threshold(dimension)
        else dimension
    )


def broadcast_if_few(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Hint a broadcast if the row count is small. Spark cannot estimate filter selectivity."""
    count = rows.count() if count is None else count
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe equality, so null keys (the native coin) match. Keys come from `left`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def hot_keys_agg_expr(*keys: str) -> str:
    """Return `hot_keys` as an aggregate expression that can be computed in an existing scan."""
    sketch = f"approx_top_k(xxhash64({', '.join(keys)}), {_MAX_HOT_KEYS}, {10 * _MAX_HOT_KEYS})"
    return f"filter({sketch}, top -> top.count >= {_HOT_KEY_MIN_ROWS}).item"


def hot_keys(rows: DataFrame, *keys: str) -> list[int]:
    """Return the hashes of up to `_MAX_HOT_KEYS` keys that are frequent enough to cause skew."""
    return rows.selectExpr(hot_keys_agg_expr(*keys)).first()[0]


def _resolve_hot_keys(hot: HotKeys) -> Sequence[int]:
    return hot() if callable(hot) else hot


def _is_hot_key(hot: Sequence[int], *keys: str) -> Column:
    return is_in(f"xxhash64({', '.join(keys)})", hot)


def join_skewed(
    facts: DataFrame,
    dimension: DataFrame,
    *keys: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join facts that are cheap to rescan to a dimension with few rows per key (null-safe).

    If the dimension is large, only its `hot_keys` rows are broadcast, so their facts are not shuffled.
    The remaining keys use a regular join. Pass `hot` if it is known, to save a scan of the facts.
    """
    if fits_broadcast(dimension):
        return join_null_safe(facts, broadcast(dimension), keys, how)
    hot = hot_keys(facts, *keys) if hot is None else _resolve_hot_keys(hot)
    if not hot:
        return join_null_safe(facts, _prevent_auto_broadcast(dimension), keys, how)
    is_hot = _is_hot_key(hot, *keys)
    hot_joined = join_null_safe(
        facts.where(is_hot), broadcast(dimension.where(is_hot)), keys, how
    )
    return join_null_safe(
        facts.where(~is_hot), _prevent_auto_broadcast(dimension), keys, how
    ).union(hot_joined)


def lookup(
    facts: DataFrame, dimension: DataFrame, *keys: str, hot: HotKeys = ()
) -> DataFrame:
    """Left join like `join_skewed`, but scan the facts only once, for expensive inputs and streams.

    Rows whose first key is null or in `hot` are matched by a broadcast join. They are also salted,
    so they spread evenly over all tasks if Spark then shuffles the facts for the remaining keys.
    """
    if fits_broadcast(dimension):
        return join_null_safe(facts, broadcast(dimension), keys, "left")
    is_hot = col(keys[0]).isNull() | _is_hot_key(_resolve_hot_keys(hot), keys[0])
    value_struct = (
        f"struct({', '.join(name for name in dimension.columns if name not in keys)})"
    )
    hot_dimension = dimension.where(is_hot).selectExpr(*keys, f"{value_struct} AS _hot")
    full_dimension = _prevent_auto_broadcast(dimension).selectExpr(
        *keys, f"{value_struct} AS _rest", f"hash({keys[0]}) AS _slot"
    )
    salt = when(is_hot, F.hash(*facts.columns)).otherwise(F.hash(keys[0]))
    salted = join_null_safe(facts, broadcast(hot_dimension), keys, "left").withColumn(
        "_slot", salt
    )
    return (
        join_null_safe(salted, full_dimension, [*keys, "_slot"], "left")
        .selectExpr(*facts.columns, "coalesce(_hot, _rest) AS _match")
        .selectExpr(*facts.columns, "_match.*")
    )


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot: Sequence[int]
) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys.

    Where the first key is in `hot`, rows of `left` are salted into as many buckets as there are
    shuffle partitions, and rows of `right` are replicated to each bucket. Spark's size estimates
    ignore that replication, so a sort-merge hint keeps it from choosing a broadcast based on them.
    """
    num_buckets = when(
        _is_hot_key(hot, keys[0]), shuffle_partitions(left.sparkSession)
    ).otherwise(1)
    salted = left.withColumn("_part", pmod(F.hash(*left.columns), num_buckets))
    replicated = right.withColumn("_part", explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(hint_sort_merge(replicated), [*keys, "_part"]).drop("_part")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
