"""Maintain the stored token catalogue, falling back to `initial` until its first write."""

from pyspark.sql import DataFrame

from flowtally.operators.catalog import fetches_for_missing_assets, upsert_metadata
from flowtally.sources.scratch import materialize_with
from flowtally.sources.store import Store


def current_catalog(store: Store, initial: DataFrame) -> DataFrame:
    return store.catalog.read() if store.catalog.is_written() else initial


def apply_fetches(store: Store, initial: DataFrame, fetches: DataFrame) -> DataFrame:
    """Upsert fetched metadata into the catalogue, and return it with each token's `outcome`."""
    merged_df, metrics = materialize_with(
        upsert_metadata(current_catalog(store, initial), fetches),
        changes="count_if(replaced)",
    )
    if metrics["changes"] or not store.catalog.is_written():
        store.catalog.replace(merged_df)
    return merged_df.drop("fetch_id", "replaced")


def add_missing_tokens(
    store: Store, initial: DataFrame, flows_df: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Insert fetched metadata for tokens in `flows_df` that are missing from the catalogue.

    Existing entries are unchanged. Returns the catalogue, with `added` true for the tokens inserted
    by this run.
    """
    to_insert_df = fetches_for_missing_assets(
        flows_df, current_catalog(store, initial), fetches
    )
    return apply_fetches(store, initial, to_insert_df).selectExpr(
        "asset", "name", "decimals", "outcome = 'inserted' AS added"
    )
