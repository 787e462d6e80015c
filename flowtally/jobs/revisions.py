"""Publish versioned daily activity, storing each version's changed rows to support time travel.

A version is created for each response that opens a later day than all earlier responses, and for
the latest response. It takes that response's id and covers the closed days of responses up to it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from flowtally.functions.columns import named, sums
from flowtally.functions.periods import DAILY, period_of
from flowtally.operators.activity import (
    AMOUNTS,
    ACTIVITY_KEY,
    MEASURES,
    PARTIAL_AGG_EXPRS,
    partial_aggregates,
)
from flowtally.operators.flows import flow_legs
from flowtally.operators.joins import union_all
from flowtally.operators.valuation import CurrentPricing
from flowtally.sources.ledger import Ledger
from flowtally.sources.scratch import scratch_scope, scratch_table
from flowtally.sources.store import Store

# (version id, day still open in that version)
Version = tuple[int, int]


def _new_versions(
    id_ranges: list[tuple[int, int, int]], published: list[Version]
) -> list[Version]:
    """Derive the versions to publish from the first and last new response id of each day."""
    versions = list(published)
    for first_id, _, day in sorted(id_ranges):
        if not versions or day > versions[-1][1]:
            versions.append((first_id, day))
    latest_id = max(last_id for _, last_id, _ in id_ranges)
    if latest_id > versions[-1][0]:
        versions.append((latest_id, versions[-1][1]))
    return versions[len(published) :]


def _compute_version_deltas(legs: DataFrame) -> DataFrame:
    """Compute per-version deltas of each row's aggregates and distinct sender and payer counts.

    One row per sender holds the versions in which it first appears and first pays, and the
    aggregates of its on-time legs, which all become visible in the earliest version. The few
    late-arriving legs are aggregated separately, without grouping by sender.
    """
    late_aggregates = (
        legs.where("is_late")
        .groupBy("version", *ACTIVITY_KEY)
        .agg(*partial_aggregates())
    )
    per_sender = (
        legs.withColumn("paid_in", expr("if(direction = 'in', version, NULL)"))
        .withColumn("direction", expr("if(is_late, NULL, direction)"))
        .groupBy(*ACTIVITY_KEY, "trigger_address")
        .agg(
            *partial_aggregates(),
            *named(first_seen="min(version)", first_paid="min(paid_in)"),
        )
        .selectExpr(
            "*",
            "stack(2, first_seen, 1, 0, first_paid, 0, 1) AS (version, senders, payers)",
        )
        .withColumns({name: col(name) * col("senders") for name in PARTIAL_AGG_EXPRS})
    )
    return (
        union_all(per_sender, late_aggregates)
        .where("version IS NOT NULL")
        .groupBy("version", *ACTIVITY_KEY)
        .agg(*sums(*PARTIAL_AGG_EXPRS, "senders", "payers"))
    )


def _compute_row_revisions(
    legs: DataFrame, versions: list[Version], days: set[int]
) -> DataFrame:
    """Compute each row's cumulative amounts and counts for every version that adds legs to it.

    A leg becomes visible in the version that closes its day or, if it arrives late, in the first
    version that includes its response.
    """
    # One row per day, listing the given versions in which that day is closed.
    versions_by_day = legs.sparkSession.createDataFrame(
        [
            (day, [version_id for version_id, open_day in versions if open_day > day])
            for day in days
        ],
        "period BIGINT, showing ARRAY<BIGINT>",
    )
    version_expr = """if(aa_response_id <= get(showing, 0), get(showing, 0),
                    get(filter(showing, number -> number >= aa_response_id), 0))"""
    versioned_legs = (
        legs.withColumn("period", period_of("event_time", DAILY))
        .join(broadcast(versions_by_day.coalesce(1)), "period")
        .selectExpr(
            "*",
            f"{version_expr} AS version",
            "aa_response_id > get(showing, 0) AS is_late",
        )
    )
    deltas = _compute_version_deltas(versioned_legs)
    running_window = f"OVER (PARTITION BY {', '.join(ACTIVITY_KEY)} ORDER BY version)"
    return deltas.selectExpr(
        "version",
        *ACTIVITY_KEY,
        f"if(row_number() {running_window} = 1, 'inserted', 'corrected') AS outcome",
        *(
            f"sum({name}) {running_window} AS {name}"
            for name in (*PARTIAL_AGG_EXPRS, "senders", "payers")
        ),
    ).selectExpr(
        "*",
        "if(legs_in > 0, legs_in, legs_out) AS triggers_count",
        "if(legs_in > 0, bounced_in, bounced_out) AS bounced_count",
        "if(legs_in > 0, payers, senders) AS num_users",
    )


def _materialize_legs(ledger: Ledger) -> DataFrame:
    return scratch_table(flow_legs(ledger).drop("payee"))


@scratch_scope()
def publish_versions(ledger: Ledger, pricing: CurrentPricing, store: Store) -> None:
    """Publish all versions after the last published one in a single commit.

    Only the days affected by new responses and the previously open day are reread. The computation
    treats all earlier versions as the last published one.
    """
    table = store.activity_revisions
    last_id, open_day = table.state().get("last_version", (0, None))
    published = [] if open_day is None else [(last_id, open_day)]
    legs = _materialize_legs(ledger.with_responses(ledger.responses_after(last_id)))
    id_aggs = named(first_id="min(aa_response_id)", last_id="max(aa_response_id)")
    # Safe to collect: one row per day.
    per_day = legs.groupBy(*named(day=period_of("event_time", DAILY))).agg(*id_aggs)
    id_ranges = per_day.select("first_id", "last_id", "day").collect()
    if not id_ranges:
        return
    new_versions = _new_versions(id_ranges, published)
    affected_days = {row.day for row in id_ranges}
    pricing = pricing.expecting(legs)
    if published:
        affected_days.add(open_day)
        time_ranges = [
            (day * DAILY.unit_seconds, (day + 1) * DAILY.unit_seconds)
            for day in affected_days
        ]
        legs = _materialize_legs(ledger.within(*time_ranges))
    changes = _compute_row_revisions(
        legs, published + new_versions, affected_days
    ).where(f"version > {last_id}")
    # A version with no changes still gets a partition to record that it exists.
    partitions = [(version_id,) for version_id, _ in new_versions]
    table.replace_partitions(
        pricing.value(changes, AMOUNTS), {"last_version": new_versions[-1]}, partitions
    )


def get_activity_as_of_version(store: Store, version: int) -> DataFrame:
    """Return daily activity as of a published version, with the USD values recorded at the time."""
    table = store.activity_revisions
    if version not in table.partitions():
        raise ValueError(f"version {version} was never published")
    return (
        table.read()
        .where(f"version <= {version:d}")
        .groupBy(*ACTIVITY_KEY)
        .agg(*named(latest=f"max_by(struct({', '.join(MEASURES)}), version)"))
        .select(*ACTIVITY_KEY, "latest.*")
    )
