"""Ingested ledger layout: partitioned by day and optimized for joins and incremental reads."""

from collections.abc import Collection
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flowtally.sources import files, schemas
from flowtally.sources.scratch import COMPRESSION, COMPRESSION_LEVEL_KEY
from flowtally.sources.tables import CommitPointer, PartitionDirectory, AppendableTable


def _format_partition_specs(partitions: Collection[str]) -> list[str]:
    return [
        f"PARTITION ({partition.replace('/', ', ')})"
        for partition in sorted(partitions)
    ]


@dataclass(frozen=True)
class BucketedTable(AppendableTable):
    """A table bucketed by `sort_by`, so that joins on those columns do not shuffle it.

    Spark only reads bucketing metadata from its catalog. The directory is registered as an
    external table on each use, so the catalog need not outlive the session. The bucket count
    (`buckets`) is part of the table state and must be saved before the first write.
    """

    @property
    def _buckets(self) -> int:
        return self.state()["buckets"]

    @property
    def _layout(self) -> str:
        bucket_columns = ", ".join(self.sort_by)
        return f"""OPTIONS (compression '{COMPRESSION}')
            CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self._buckets:d} BUCKETS"""

    def _in_catalog(self) -> str:
        location = files.qualify_path(self.spark, self.path)
        table_name = (
            f"flowtally_{sha256(location.encode()).hexdigest()[:24]}_{self._buckets:d}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({self._stored_schema}) USING parquet
            PARTITIONED BY ({", ".join(self._levels)})
            {self._layout}
            LOCATION '{escaped_location}'""")
        return table_name

    def _scan(
        self, directories: Collection[PartitionDirectory], whole: bool
    ) -> DataFrame:
        if not whole:
            return super()._scan(directories, whole)
        table_name = self._in_catalog()
        catalog_partitions = {
            partition
            for (partition,) in self.spark.sql(
                f"SHOW PARTITIONS {table_name}"
            ).collect()
        }
        current_partitions = {
            "/".join(directory.path.split("/")[-len(self._levels) :])
            for directory in directories
        }
        if new_specs := _format_partition_specs(
            current_partitions - catalog_partitions
        ):
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(new_specs)}"
            )
        if stale_specs := _format_partition_specs(
            catalog_partitions - current_partitions
        ):
            self.spark.sql(
                f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(stale_specs)}"
            )
        return self.spark.table(table_name)

    def _distributed(self, df: DataFrame) -> DataFrame:
        """Repartition to one bucket per task, so each task writes one file per table partition."""
        return df.repartition(self._buckets, *self.sort_by)

    def _save(self, df: DataFrame) -> None:
        self.create()
        data_columns = [name for name in self.columns if name not in self._levels]
        df.select(*data_columns, *self._levels).write.insertInto(self._in_catalog())


@dataclass(frozen=True)
class UnsortedBucketedTable(BucketedTable):
    """A bucketed table for hash joins, which do not need sorted buckets. It is faster to write.

    Sorting within a bucketed write is slow, as Spark hashes both keys on every comparison.
    Parquet dictionary encoding is disabled, since hashes, addresses and amounts quickly overflow
    the dictionaries.
    """

    @property
    def _layout(self) -> str:
        return f"""OPTIONS (compression '{COMPRESSION}', '{COMPRESSION_LEVEL_KEY}' '1',
                            'parquet.enable.dictionary' 'false')
            CLUSTERED BY ({", ".join(self.sort_by)}) INTO {self._buckets:d} BUCKETS"""


@dataclass(frozen=True)
class ResponseTable(AppendableTable):
    """Responses, also partitioned by each directory's maximum id (`last_id`) to prune by cursor."""

    def _save(self, df: DataFrame) -> None:
        super()._save(df, "last_id")


class LedgerTables(NamedTuple):
    """The three ledger tables, which share one commit pointer."""

    responses: ResponseTable
    units: BucketedTable
    outputs: BucketedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "LedgerTables":
        def build_table[T](table_class: type[T], name: str, sort_key: str) -> T:
            path = f"{root}/{name}"
            schema = schemas.LEDGER[name]
            return table_class(
                spark,
                path,
                schema,
                ("day",),
                (sort_key,),
                pointer_path=f"{root}/_current",
            )

        return cls(
            build_table(ResponseTable, "responses", "aa_response_id"),
            build_table(BucketedTable, "units", "unit"),
            build_table(BucketedTable, "outputs", "unit"),
        )

    @property
    def pointer(self) -> CommitPointer:
        return self.units.pointer
