"""A table of current exchange rates, kept up to date from the quote feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowtally.operators.rates import latest_quotes
from flowtally.sources.inputs import Inputs
from flowtally.sources.store import Store
from flowtally.streaming.runner import start


def apply_quotes(store: Store, quotes: DataFrame) -> None:
    """Upsert quotes into the current rates. Stale and duplicate quotes have no effect."""
    store.current_rates.replace(
        latest_quotes(store.current_rates.read().unionByName(quotes))
    )


def start_latest_rates(
    inputs: Inputs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest quote for each pair, by effective time."""
    writer = inputs.stream("rate_history").writeStream.foreachBatch(
        lambda quotes, _batch: apply_quotes(store, quotes)
    )
    return start(writer, store, "stream_latest_rates", every)
