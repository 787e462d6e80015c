"""The store: all tables maintained by the jobs, under a single root directory."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from flowtally.functions.periods import TIMEFRAMES, Grain
from flowtally.sources import files, schemas
from flowtally.sources.ledger_tables import LedgerTables, UnsortedBucketedTable
from flowtally.sources.scratch import new_scratch_path
from flowtally.sources.tables import AppendableTable, StreamSink, Table

_AGGREGATE_SORT_COLUMNS = ("period", "address", "asset")


def _agent_clustered_layout(*secondary_sort_columns: str) -> dict[str, Any]:
    """Return options that cluster files by agent address, so per-agent reports can skip files."""
    return {"sort_by": ("address", *secondary_sort_columns), "clustered": True}


class Store:
    """Names, schemas and layouts of the stored tables. `root` defaults to a new scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "store")

        self.ledger = LedgerTables.at(spark, f"{self.root}/ledger")
        self.flow_legs = StreamSink(spark, f"{self.root}/flow_legs", schemas.FLOW_LEGS)
        self.ledger_defects = self._table("ledger_defects", schemas.LEDGER_DEFECTS)

        self.catalog = self._table("catalog", schemas.CATALOG)
        self.unlisted_tokens = self._table("unlisted_tokens", schemas.TOKENS)
        self.current_rates = self._table("current_rates", schemas.CURRENT_RATES)
        self.rate_intervals = self._table(
            "rate_intervals",
            schemas.RATE_INTERVALS,
            "end_day",
            sort_by=("pair", "valid_from"),
        )

        self.snapshots = self._table(
            "balances_hourly",
            schemas.SNAPSHOTS,
            "period",
            **_agent_clustered_layout("asset"),
        )
        self.statements = self._table(
            "statements",
            schemas.STATEMENTS,
            **_agent_clustered_layout("period", "asset"),
        )
        self.total_tvl = self._table("total_tvl", schemas.TOTAL_TVL)
        self.leaderboards = self._table(
            "leaderboards", schemas.LEADERBOARDS, "day", sort_by=("period", "position")
        )
        self.user_sketches = self._table(
            "user_sketches", schemas.USER_SKETCHES, "period"
        )
        self.daily_users = self._table("daily_users", schemas.DAILY_USERS, "period")
        self.activity_revisions = self._table(
            "activity_revisions", schemas.ACTIVITY_REVISIONS, "version"
        )

        self.rejected_requests = self._table(
            "rejected_requests", schemas.REJECTED_REQUESTS
        )
        self.served_catalog = self._table(
            "served_catalog", schemas.INPUTS["asset_metadata"]
        )
        self.cycle_log = self._growing("cycle_log", schemas.CYCLE_LOG)

    def activity(self, grain: Grain) -> Table:
        """Return the published activity table for the given grain."""
        layout = _agent_clustered_layout("period", "asset")
        return self._table(f"activity_{grain.name}", schemas.ACTIVITY, "day", **layout)

    def sender_tallies(self, grain: Grain) -> AppendableTable:
        """Return the table of per-batch sender aggregates used to publish and correct activity.

        Files are sorted by period, so recomputing one hour skips the Parquet pages for the rest of
        the day. The senders of each activity row are colocated, which keeps both the files and
        downstream shuffles small.
        """
        name = f"tallies_{grain.name}"
        return self._growing(
            name, schemas.SENDER_AGGREGATES, "day", sort_by=_AGGREGATE_SORT_COLUMNS
        )

    def block_sums(self, grain: Grain) -> Table:
        """Return the table of agent totals per block of periods, used to rank over any range."""
        name = f"block_sums_{grain.name}"
        sort_columns = ("scope", "address")
        return self._table(
            name, schemas.BLOCK_SUMS, "length", "number", sort_by=sort_columns
        )

    def activity_windows(self, grain: Grain) -> AppendableTable:
        """Return the append-only activity table, written once per period and never corrected."""
        return self._growing(f"windows_{grain.name}", schemas.ACTIVITY, "day")

    def window_tallies(self, grain: Grain) -> AppendableTable:
        """Return the table of per-sender aggregates of on-time legs for `activity_windows`."""
        name = f"window_tallies_{grain.name}"
        return self._growing(
            name, schemas.SENDER_AGGREGATES, "day", sort_by=_AGGREGATE_SORT_COLUMNS
        )

    def late_legs(self, grain: Grain) -> AppendableTable:
        """Return the table of legs that arrived after their `activity_windows` period closed."""
        return self._growing(
            f"late_legs_{grain.name}", f"{schemas.FLOW_LEGS}, day BIGINT", "day"
        )

    def answers(self, report: str) -> Table:
        """Return the table of results served for a report, keyed by request ID."""
        return self._table(
            f"answers/{report}", schemas.REPORT_RESULTS[report], sort_by=("request_id",)
        )

    def stream_checkpoint(self, job: str) -> str:
        return f"{self.root}/_streams/{job}"

    def stream_history(self, job: str, name: str) -> UnsortedBucketedTable:
        """Return a streaming job's history table for one dataset, with rows tagged by `batch`."""
        columns, bucket_key = schemas.STREAM_HISTORY[name]
        path = f"{self.stream_checkpoint(job)}/history/{name}"
        schema = f"{columns}, batch BIGINT, era BIGINT"
        return UnsortedBucketedTable(self.spark, path, schema, ("era",), bucket_key)

    def leftovers(self) -> list[str]:
        """List obsolete directories across all tables. A run only deletes the ones it wrote."""
        grain_table_factories = (
            self.activity,
            self.sender_tallies,
            self.block_sums,
            self.activity_windows,
            self.window_tallies,
            self.late_legs,
        )
        checkpoint_paths = files.matching(self.spark, self.stream_checkpoint("*"))
        jobs = [path.rpartition("/")[2] for path in checkpoint_paths]
        tables = [
            *(table for table in vars(self).values() if isinstance(table, Table)),
            *(
                factory(grain)
                for factory in grain_table_factories
                for grain in TIMEFRAMES.values()
            ),
            *map(self.answers, schemas.REPORT_RESULTS),
            *self.ledger,
            *(
                self.stream_history(job, name)
                for job in jobs
                for name in schemas.STREAM_HISTORY
            ),
        ]
        return [path for table in tables for path in table.leftovers()]

    def _table(
        self, name: str, schema: str, *partition_by: str, **layout: Any
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by, **layout)

    def _growing(
        self, name: str, schema: str, *partition_by: str, **layout: Any
    ) -> AppendableTable:
        return AppendableTable(
            self.spark, f"{self.root}/{name}", schema, partition_by, **layout
        )


def with_write_time(df: DataFrame) -> DataFrame:
    return df.withColumn("creation_date", current_timestamp())


def drop_storage_columns(df: DataFrame) -> DataFrame:
    """Drop the write timestamp and the columns used only for file layout."""
    return df.drop("creation_date", "day", "end_day", "batch")
