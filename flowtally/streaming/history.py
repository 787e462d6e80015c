"""Join each micro-batch against the full stream history, with no limit on lateness.

Join state can never be evicted, so it is stored as Parquet alongside the checkpoint, which takes a
fraction of the disk space and time of Spark's row-based state store. The tables are bucketed by
join key, so each row is shuffled once, on arrival, and later batches only scan it. The current
batch is the build side of a per-bucket hash join, so the history needs no sorting either.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from flowtally.operators.flows import (
    explode_call_directions,
    legs_of_sides,
    with_trigger_time,
)
from flowtally.operators.joins import (
    MAX_BROADCAST_ROWS,
    estimated_bytes,
    hint_sort_merge,
    shuffle_partitions,
)
from flowtally.parallel import run_concurrently
from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import LEDGER_TABLES
from flowtally.sources.scratch import Metrics, release_shuffles
from flowtally.sources.store import Store
from flowtally.sources.tables import StateFile
from flowtally.streaming.runner import select_feed

# Batches per `era` partition. Compacting their small files never rewrites earlier partitions.
_BATCHES_PER_ERA = 256
# Bytes of units per bucket, sized so that their outputs can be sorted in one task's memory.
_BUCKET_BYTES = 8 * 2**20
# Maximum rows in a task's hash table (about 130 MB), since hash tables cannot spill to disk.
MAX_HASHED_ROWS = 500_000


class BatchArrivals(NamedTuple):
    """A dataset's rows up to and including `batch`, with current and earlier row counts.

    `fullest_bucket` is the maximum number of rows the current batch added to any one bucket.
    """

    rows: DataFrame
    batch: int
    new_count: int
    earlier_count: int
    fullest_bucket: int

    def so_far(self) -> DataFrame:
        return self.rows.drop("batch")

    def earlier(self) -> DataFrame:
        return self._part("<", self.earlier_count)

    def new(self) -> DataFrame:
        """Return the current batch with a size-based broadcast, hash or sort-merge join hint."""
        batch_df = self._part("=", self.new_count)
        if self.are_few():
            return broadcast(batch_df)
        if self.fullest_bucket <= MAX_HASHED_ROWS:
            return batch_df.hint("shuffle_hash")
        return hint_sort_merge(batch_df)

    def are_few(self) -> bool:
        return self.new_count <= MAX_BROADCAST_ROWS

    def _part(self, operator: str, count: int) -> DataFrame:
        """Filter by batch ID, with a constant false predicate if `count` is zero.

        When the optimizer can tell that one side is empty, it skips the join and the other scan.
        """
        return self.rows.where(f"batch {operator} {self.batch:d} AND {count > 0}").drop(
            "batch"
        )


def _join_incrementally(
    join: Callable[[DataFrame, DataFrame], DataFrame],
    left: BatchArrivals,
    right: BatchArrivals,
) -> DataFrame:
    """Return a batch's inner join delta. Each pair is emitted once, when its later row arrives."""
    return join(left.new(), right.so_far()).unionByName(
        join(left.earlier(), right.new())
    )


def _with_task_row_number(rows: DataFrame) -> DataFrame:
    """Add `place`, the 1-based row number within each task.

    `monotonically_increasing_id` stores the per-partition record number in its lower 33 bits.
    """
    return rows.withColumn("place", monotonically_increasing_id() % 2**33 + 1)


@dataclass(frozen=True)
class StreamHistory:
    """The persisted input history of a streaming job. Retrying the last batch is idempotent."""

    inputs: Inputs
    store: Store
    job: str

    def keep(self, batch: int, **datasets: DataFrame) -> list[BatchArrivals]:
        """Append each dataset's batch to its history table, unless a previous attempt did so."""
        tasks = [
            partial(self._keep, batch, self._buckets(), *item)
            for item in datasets.items()
        ]
        batch_arrivals = run_concurrently(self.store.spark, tasks)
        if not all(arrivals.are_few() for arrivals in batch_arrivals):
            release_shuffles(self.store.spark)
        return batch_arrivals

    def new_calls(self, events: DataFrame, batch: int) -> DataFrame:
        """Return the calls completed by a batch of unioned responses and units."""
        feeds = {name: select_feed(events, name) for name in ("responses", "units")}
        return _join_incrementally(with_trigger_time, *self.keep(batch, **feeds))

    def new_legs(self, events: DataFrame, batch: int) -> DataFrame:
        """Return the legs completed by a batch of the three unioned ledger tables."""
        feeds = {name: select_feed(events, name) for name in LEDGER_TABLES}
        responses, units, outputs = self.keep(batch, **feeds)
        calls = _join_incrementally(with_trigger_time, responses, units)
        (sides,) = self.keep(
            batch, sides=explode_call_directions(calls).where("paying_unit IS NOT NULL")
        )
        return _join_incrementally(legs_of_sides, sides, outputs)

    def _buckets(self) -> int:
        """Return the bucket count for all history tables, which is fixed by the first batch.

        It equals the shuffle partition count unless the input size requires more buckets.
        """
        layout = StateFile(
            self.store.spark, f"{self.store.stream_checkpoint(self.job)}/history/layout"
        )
        if "buckets" not in layout.load():
            min_buckets = estimated_bytes(self.inputs.table("units")) // _BUCKET_BYTES
            layout.save(buckets=max(min_buckets, shuffle_partitions(self.store.spark)))
        return layout.load()["buckets"]

    def _keep(
        self, batch: int, buckets: int, name: str, rows: DataFrame
    ) -> BatchArrivals:
        table = replace(
            self.store.stream_history(self.job, name), combine=_with_task_row_number
        )
        state = {"batch": -1, "new": 0, "earlier": 0} | table.state()
        if state["batch"] not in (batch - 1, batch):
            raise ValueError(
                f"{table.path} does not lead up to batch {batch}; use a new store"
            )
        if state["batch"] < batch:
            if "buckets" not in state:
                table.pointer.save_state(buckets=buckets)
            era = batch // _BATCHES_PER_ERA
            batch_df = rows.selectExpr("*", f"{batch:d}L AS batch", f"{era:d}L AS era")
            next_state = {"batch": batch, "earlier": state["earlier"] + state["new"]}

            def build_state(metrics: Metrics) -> dict[str, int]:
                return next_state | {
                    "new": metrics["row_count"],
                    "fullest": metrics["fullest"] or 0,
                }

            table.append(batch_df[table.columns], build_state, fullest="max(place)")
            state = table.state()
        max_bucket_rows = state.get("fullest", state["new"])
        return BatchArrivals(
            table.read().drop("era"),
            batch,
            state["new"],
            state["earlier"],
            max_bucket_rows,
        )
