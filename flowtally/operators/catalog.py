"""Token catalogue operators: look up symbols and decimals, and maintain the metadata."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from flowtally.functions.assets import (
    NATIVE_DECIMALS,
    asset_decimals,
    asset_symbol,
    rate_pair,
)
from flowtally.functions.columns import named
from flowtally.functions.money import valid_rate_or_null
from flowtally.operators.joins import join_skewed, lookup

CATALOG_COLUMNS = ("asset", "name", "decimals")


class AllAssets(Enum):
    """Sentinel that selects every asset, since `None` already denotes the native coin."""

    ALL = "all"


ALL = AllAssets.ALL

AssetSelector = AllAssets | str | None


@dataclass(frozen=True)
class Asset:
    """One asset: a token id or None for the native coin, with its decimals if they are known."""

    id: str | None
    decimals: int | None


def asset_catalog(metadata: DataFrame) -> DataFrame:
    """Return every known token with its symbol (`name`) and decimals."""
    return metadata.select(*CATALOG_COLUMNS)


def enrich_with_metadata(
    df: DataFrame, metadata: DataFrame, hot: Sequence[int] = ()
) -> DataFrame:
    """Add the `decimals` and `symbol` of each row's asset; both are null for an unknown token."""
    catalog = metadata.selectExpr("asset", "decimals", "name AS symbol")
    return lookup(df, catalog, "asset", hot=hot).withColumns(
        {
            "decimals": asset_decimals("asset", "decimals"),
            "symbol": asset_symbol("asset", "symbol"),
        }
    )


def _spellings(metadata: DataFrame) -> DataFrame:
    """Emit two lookup rows per token, keyed by id and by name, with the id taking precedence."""
    return metadata.selectExpr(
        "stack(2, asset, 0, name, 1) AS (text, precedence)",
        "asset AS asset_id",
        "decimals",
        "name AS symbol",
    )


def resolve_assets(df: DataFrame, column: str, metadata: DataFrame) -> DataFrame:
    """Resolve the id or symbol in `column`, adding `asset_id`, `decimals` and `symbol`.

    Matching is exact. Ids take precedence over names, duplicate names resolve to the smallest id,
    and unmatched values pass through as the id. Only null denotes the native coin.
    """
    best_matches = (
        _spellings(metadata)
        .groupBy("text")
        .agg(*named(best="min(struct(precedence, asset_id, decimals, symbol))"))
        .selectExpr(
            f"text AS {column}", "best.asset_id", "best.decimals", "best.symbol"
        )
    )
    return join_skewed(df, best_matches, column).withColumns(
        {
            "asset_id": coalesce("asset_id", column),
            "decimals": asset_decimals(column, "decimals"),
            "symbol": asset_symbol(column, "symbol"),
        }
    )


def resolve_asset(id_or_symbol: str | None, metadata: DataFrame) -> Asset:
    """Resolve one report parameter like `resolve_assets`, enabling predicate pushdown on its id."""
    if id_or_symbol is None:
        return Asset(None, NATIVE_DECIMALS)
    matches = _spellings(metadata).where(col("text") == id_or_symbol)
    best = matches.orderBy("precedence", "asset_id").first()
    return (
        Asset(best["asset_id"], best["decimals"]) if best else Asset(id_or_symbol, None)
    )


def catalog_records(metadata: DataFrame) -> DataFrame:
    """Return catalogue rows with their source `fetch_id`, or null if they were not fetched."""
    fetch_id = (
        "fetch_id" if "fetch_id" in metadata.columns else "bigint(NULL) AS fetch_id"
    )
    return metadata.selectExpr(*CATALOG_COLUMNS, fetch_id)


def upsert_metadata(current: DataFrame, fetches: DataFrame) -> DataFrame:
    """Upsert each token's latest fetched record into the catalogue, replacing the entire row.

    Nothing is deleted, and a fetch never overwrites a record from a newer fetch. `outcome` is
    'inserted', 'updated' or 'unchanged'; `replaced` is also true if a newer fetch returned the
    same values.
    """
    records = (
        catalog_records(current)
        .selectExpr("*", "true AS stored")
        .unionByName(catalog_records(fetches).selectExpr("*", "false AS stored"))
    )
    return (
        records.groupBy("asset")
        .agg(
            *named(
                new="max(struct(fetch_id, name, decimals))",
                old="max(if(stored, struct(fetch_id, name, decimals), NULL))",
            )
        )
        .selectExpr(
            "asset",
            "new.name",
            "new.decimals",
            "new.fetch_id",
            "new IS DISTINCT FROM old AS replaced",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN old.name <=> new.name AND old.decimals <=> new.decimals THEN 'unchanged'
                    ELSE 'updated' END AS outcome""",
        )
    )


def distinct_assets(flows: DataFrame) -> DataFrame:
    """Return the distinct tokens in `flows`, excluding the native coin."""
    return flows.select("asset").where("asset IS NOT NULL").distinct()


def fetches_for_missing_assets(
    flows: DataFrame, metadata: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the fetched records of tokens that occur in `flows` but not in the catalogue."""
    missing = distinct_assets(flows).join(metadata, "asset", "left_anti")
    return fetches.join(missing, "asset", "left_semi")


def missing_assets(legs: DataFrame, metadata: DataFrame, rates: DataFrame) -> DataFrame:
    """Return usage statistics for tokens that occur in `legs` but have no catalogue record.

    The `priced` ones matter most: without decimals, each smallest unit is valued as a whole token.
    """
    token_legs = legs.where("asset IS NOT NULL")
    token_usage = token_legs.groupBy("asset").agg(
        *named(
            legs="count(*)",
            agents="count(DISTINCT address)",
            first_seen="min(event_time)",
        )
    )
    missing = token_usage.join(metadata, "asset", "left_anti")
    return (
        missing.withColumn("pair", rate_pair("asset"))
        .join(rates, "pair", "left")
        .select(*missing.columns, *named(priced=valid_rate_or_null("rate").isNotNull()))
    )
