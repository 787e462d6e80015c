"""The three ledger tables, with filters for reports and incremental updates."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from flowtally.functions.periods import DAILY
from flowtally.sources.ledger_tables import LedgerTables
from flowtally.sources.schemas import INPUTS

LEDGER_TABLES = LedgerTables._fields

# Sentinel day partition for rows whose units have not arrived yet.
UNDATED_PARTITION = -(2**31)

MAX_EPOCH_SECONDS = 2**63 - 1

# Half-open interval [start, end) in epoch seconds.
Span = tuple[int, int]


def responses_after(
    responses: DataFrame, cursor: int = 0, up_to: int | None = None
) -> DataFrame:
    """Return responses with an id above the cursor, and optionally no higher than `up_to`."""
    new_responses = responses.where(f"aa_response_id > {cursor:d}")
    return (
        new_responses
        if up_to is None
        else new_responses.where(f"aa_response_id <= {up_to:d}")
    )


def select_input_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the columns declared in the named input table's schema."""
    return df.selectExpr(*(column.split()[0] for column in INPUTS[name].split(",")))


def day_of(timestamp: str) -> str:
    """Return SQL that maps epoch seconds to a day partition, or null to `UNDATED_PARTITION`."""
    return f"coalesce({timestamp} div {DAILY.unit_seconds}, {UNDATED_PARTITION})"


def _build_range_filter(column: str, spans: tuple[Span, ...]) -> str:
    """Build a predicate that supports pushdown, merging overlapping or adjacent ranges."""
    merged: list[list[int]] = []
    for span in sorted(spans):
        start, end = (
            max(-MAX_EPOCH_SECONDS, min(bound, MAX_EPOCH_SECONDS)) for bound in span
        )
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return " OR ".join(
        f"{column} >= {lower:d}L AND {column} < {upper:d}L" for lower, upper in merged
    )


@dataclass(frozen=True)
class Ledger:
    """Agents' responses to triggers, the units (transactions) involved, and their payments.

    `narrowed` names the table, if any, that has been filtered before joining to the others.
    `newest_time` returns the maximum unit timestamp, or None if that would require a scan.
    """

    responses: DataFrame
    units: DataFrame
    outputs: DataFrame
    narrowed: Literal["responses", "units"] | None = None
    newest_time: Callable[[], int | None] = lambda: None

    def responses_after(self, cursor: int, up_to: int | None = None) -> DataFrame:
        return responses_after(self.responses, cursor, up_to)

    def with_responses(self, responses: DataFrame) -> "Ledger":
        """Return the ledger restricted to a subset of its responses, such as a new batch."""
        return replace(self, responses=responses, narrowed="responses")

    def within(self, *spans: Span) -> "Ledger":
        """Return the ledger restricted to calls in one or more time ranges."""
        units = self.units.where(_build_range_filter("timestamp", spans))
        return replace(self, units=units, narrowed=self.narrowed or "units")


class StoredLedger(Ledger):
    """A ledger partitioned by day by `jobs.ingest`, so a batch reads only the days it needs.

    Units and outputs carry the unit's `day`. Responses carry the `event_time` and `trigger_day`
    of their trigger unit, and the `answer_day` of their response unit.
    """

    @classmethod
    def read(cls, tables: LedgerTables) -> "StoredLedger":
        """Read all three tables as of the same commit."""
        commit = tables.pointer.current()
        responses, units, outputs = (table.read(commit) for table in tables)
        dated_responses = responses.selectExpr(
            *select_input_columns(responses, "responses").columns,
            "timestamp_seconds(timestamp) AS event_time",
            f"{day_of('timestamp')} AS trigger_day",
            "answer_day",
            "day AS filed_day",
            "last_id",
        )
        return cls(dated_responses, units, outputs)

    def responses_after(self, cursor: int, up_to: int | None = None) -> DataFrame:
        return responses_after(
            self.responses.where(f"last_id > {cursor:d}"), cursor, up_to
        )

    def with_responses(self, responses: DataFrame) -> Ledger:
        """Restrict the ledger to `responses`, pruning units and outputs to the days they reference.

        Dynamic partition pruning needs a broadcast side with a filter. Here that side has at most
        one row per day.
        """
        referenced_days = responses.selectExpr(
            "stack(2, trigger_day, answer_day) AS day"
        )
        days = broadcast(
            referenced_days.where(f"day >= {UNDATED_PARTITION}").distinct()
        )
        units, outputs = (
            df.join(days, "day", "semi") for df in (self.units, self.outputs)
        )
        return replace(super().with_responses(responses), units=units, outputs=outputs)

    def within(self, *spans: Span) -> Ledger:
        day_ranges = tuple(
            (start // DAILY.unit_seconds, -(-end // DAILY.unit_seconds))
            for start, end in spans
        )
        pruned_responses = self.responses.where(
            _build_range_filter(
                "filed_day", (*day_ranges, (UNDATED_PARTITION, UNDATED_PARTITION + 1))
            )
        )
        return self.with_responses(
            pruned_responses.where(
                _build_range_filter("unix_seconds(event_time)", spans)
            )
        )
