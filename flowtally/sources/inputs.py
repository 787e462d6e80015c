"""Read the input tables, as batches or as streams, with their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowtally.sources import files
from flowtally.sources.footers import try_read_footer_max
from flowtally.sources.ledger import (
    LEDGER_TABLES,
    Ledger,
    StoredLedger,
    select_input_columns,
)
from flowtally.sources.schemas import INPUTS
from flowtally.sources.store import Store

_CATALOG_TABLE_PREFIX = "table:"


class InputError(ValueError):
    """An input table is invalid for the job, for example because of a schema mismatch."""


def validate_schema(name: str, schema: StructType) -> None:
    """Raise `InputError` if a column of the named input table is missing or has the wrong type."""
    actual_types = {column.name: column.dataType.simpleString() for column in schema}
    errors = []
    for expected_field in StructType.fromDDL(INPUTS[name]):
        column, expected_type = (
            expected_field.name,
            expected_field.dataType.simpleString(),
        )
        if column not in actual_types:
            errors.append(f"{name}.{column} is missing")
        elif (
            actual_types[column].replace("timestamp_ntz", "timestamp") != expected_type
        ):
            errors.append(
                f"{name}.{column} is {actual_types[column]}, not {expected_type}"
            )
    if errors:
        raise InputError("; ".join(errors))


@lru_cache(maxsize=256)
def _file_schema(
    spark: SparkSession, path: str, _modified_at: int | None
) -> StructType | None:
    """Infer a table's schema from one of its files, or return None if it has no files yet.

    Schema inference runs a Spark job, so the result is cached until the table is modified.
    """
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory with one `<table>.parquet` file or subdirectory per input table.

    `locations` overrides individual table paths. Use `table:NAME` for a Spark catalog table, which
    may be bucketed. The `ledger` key can point to a store with an ingested ledger.

    Schemas are validated on read. Otherwise, applying the declared schema would fill a missing
    column with nulls, which for `asset` would silently attribute every payment to the native coin.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        self.verify(name)
        if self.path(name).startswith(_CATALOG_TABLE_PREFIX):
            return select_input_columns(self._catalog_table(name), name)
        return select_input_columns(
            self.spark.read.schema(INPUTS[name]).parquet(self.path(name)), name
        )

    def stream(self, name: str) -> DataFrame:
        """Stream files as they arrive in a table's directory. A single-file table is read once."""
        path = self.path(name)
        if path.startswith(_CATALOG_TABLE_PREFIX) or not files.matching(
            self.spark, path
        ):
            raise InputError(
                f"{path} must be a folder or a file to be read as a stream"
            )
        self.verify(name)
        if not files.is_directory(self.spark, path):
            # Spark treats a literal path as a directory, so use a glob to stream a single file.
            directory, separator, filename = path.rpartition("/")
            path = f"{directory}{separator}{{{filename}}}"
        return self.spark.readStream.schema(INPUTS[name]).parquet(path)

    def greatest(self, name: str, column: str) -> int | None:
        """Return a column's maximum from Parquet footer statistics, or None if unavailable."""
        path = self.path(name)
        if (
            path.startswith(_CATALOG_TABLE_PREFIX)
            or (schema := self._file_schema(path)) is None
        ):
            return None
        return try_read_footer_max(self.spark, path, schema, column)

    def ledger(self) -> Ledger:
        if "ledger" in self.locations:
            return StoredLedger.read(Store(self.spark, self.locations["ledger"]).ledger)
        get_max_timestamp = partial(self.greatest, "units", "timestamp")
        return Ledger(*map(self.table, LEDGER_TABLES), newest_time=get_max_timestamp)

    def verify(self, *names: str) -> None:
        """Validate schemas eagerly, before a job writes anything. Skip tables with no files yet."""
        for name in names:
            path = self.path(name)
            if path.startswith(_CATALOG_TABLE_PREFIX):
                validate_schema(name, self._catalog_table(name).schema)
            elif (schema := self._file_schema(path)) is not None:
                validate_schema(name, schema)

    def _file_schema(self, path: str) -> StructType | None:
        return _file_schema(
            self.spark, path, files.get_modification_time(self.spark, path)
        )

    def _catalog_table(self, name: str) -> DataFrame:
        return self.spark.table(self.path(name).removeprefix(_CATALOG_TABLE_PREFIX))


def require_non_empty(df: DataFrame, description: str) -> None:
    """Raise `InputError` if a required table is empty."""
    if df.isEmpty():
        raise InputError(f"cannot run without {description}")
