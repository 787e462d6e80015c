"""Plans for the token catalog and the quote feed."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.jobs import rates as rate_jobs
from flowtally.jobs.catalog import add_missing_tokens, apply_fetches
from flowtally.operators import catalog, rates
from flowtally.operators.flows import flow_legs
from flowtally.operators.joins import join_skewed
from flowtally.plans.defaults import DEFAULT_NUM_BATCHES
from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import Ledger
from flowtally.sources.store import Store, drop_storage_columns
from flowtally.streaming.replay import compute_split_points


def _legs_missing_metadata(inputs: Inputs) -> DataFrame:
    """Return flow legs for tokens without metadata, filtering outputs before the ledger join."""
    unmatched_outputs = join_skewed(
        inputs.table("outputs").where("asset IS NOT NULL"),
        inputs.table("asset_metadata").select("asset"),
        "asset",
        how="anti",
    )
    return flow_legs(
        Ledger(inputs.table("responses"), inputs.table("units"), unmatched_outputs)
    )


def asset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every known token with its symbol and decimals."""
    return catalog.asset_catalog(Inputs(spark, data_dir).table("asset_metadata"))


def upsert_metadata(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert fetched registry records into the stored catalog and return each row's outcome."""
    inputs = Inputs(spark, data_dir)
    return apply_fetches(
        Store(spark, store_dir),
        inputs.table("asset_metadata"),
        inputs.table("metadata_fetches"),
    )


def sync_missing_metadata(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Add tokens that appear in agent flows but lack metadata to the stored catalog."""
    inputs = Inputs(spark, data_dir)
    return add_missing_tokens(
        Store(spark, store_dir),
        inputs.table("asset_metadata"),
        _legs_missing_metadata(inputs),
        inputs.table("metadata_fetches"),
    )


def missing_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tokens that appear in agent flows but lack metadata, flagging those with a price."""
    inputs = Inputs(spark, data_dir)
    return catalog.missing_assets(
        _legs_missing_metadata(inputs),
        inputs.table("asset_metadata"),
        inputs.table("rates"),
    )


def daily_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low, close and time-weighted mean rates per pair."""
    return rates.daily_rate_summary(Inputs(spark, data_dir).table("rate_history"))


def refresh_rate_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    instalments: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally refresh the stored rate validity intervals and return the full table.

    The feed is merged in batches, each resuming from the saved cursor.
    """
    feed = Inputs(spark, data_dir).table("rate_history")
    store = Store(spark, store_dir)
    for upper_bound in (*compute_split_points(feed, "quote_id", instalments), None):
        rate_jobs.refresh_rate_intervals(feed, store, upper_bound)
    return drop_storage_columns(store.rate_intervals.read())
