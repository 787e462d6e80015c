"""Replay archived tables through a streaming job, for backfills or test runs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowtally.parallel import run_concurrently
from flowtally.sources.inputs import Inputs
from flowtally.sources.store import Store


def compute_split_points(df: DataFrame, key: str, num_splits: int) -> list[int]:
    """Return approximate quantiles of the integer expression `key` that split `df` evenly."""
    if num_splits < 2:
        return []
    percentiles = ", ".join(f"{i / num_splits}D" for i in range(1, num_splits))
    bounds = df.selectExpr(
        f"percentile_approx({key}, array({percentiles}), 100)"
    ).first()[0]
    return bounds or [0] * (num_splits - 1)


def split_at(df: DataFrame, key: str, bounds: Sequence[int]) -> list[DataFrame]:
    """Split `df` into consecutive `key` ranges at the ascending, upper-inclusive `bounds`."""
    if not bounds:
        return [df]
    inner_ranges = [
        f"{key} > {low}L AND {key} <= {high}L" for low, high in pairwise(bounds)
    ]
    return [
        df.where(predicate)
        for predicate in (
            f"{key} <= {bounds[0]}L",
            *inner_ranges,
            f"{key} > {bounds[-1]}L",
        )
    ]


def split_by_key(df: DataFrame, key: str, num_splits: int) -> list[DataFrame]:
    """Split `df` into ascending `key` ranges with roughly equal row counts."""
    return split_at(df, key, compute_split_points(df, key, num_splits))


def split_unordered(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split `df` by row hash, for tables that do not record arrival order."""
    bounds = [2**32 * i // num_splits - 2**31 for i in range(1, num_splits)]
    return split_at(df, f"hash({', '.join(df.columns)})", bounds)


def replay(
    inputs: Inputs,
    batches_by_table: Mapping[str, Sequence[DataFrame]],
    start_job: Callable[[Inputs, Store], StreamingQuery],
) -> Store:
    """Run a job against a new scratch store, and return that store.

    `batches_by_table` must hold the same number of batches for each streamed table. Each iteration
    writes one batch per table to the store directory named after it, then runs the job until it
    has processed the available data. Other tables are read from `inputs`.
    """
    store = Store(inputs.spark)
    landing_paths = {name: f"{store.root}/{name}" for name in batches_by_table}
    inputs = replace(inputs, locations={**inputs.locations, **landing_paths})
    for batches in zip(*batches_by_table.values(), strict=True):
        writers = zip(
            (batch_df.write.mode("append") for batch_df in batches),
            landing_paths.values(),
        )
        run_concurrently(
            inputs.spark, [partial(writer.parquet, path) for writer, path in writers]
        )
        start_job(inputs, store).awaitTermination()
    return store
