"""Join the response, unit and output streams into flow legs.

There is no watermark, since matching rows may arrive out of order and arbitrarily late. Every row
is retained in `StreamHistory`, and a leg is written in the batch where its last source row arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import LEDGER_TABLES
from flowtally.sources.store import Store
from flowtally.streaming.history import StreamHistory
from flowtally.streaming.runner import union_feeds, start

_JOB_NAME = "stream_flow_legs"


def start_flow_legs(
    inputs: Inputs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each leg exactly once to the store's `flow_legs`, which other streams can consume."""
    history = StreamHistory(inputs, store, _JOB_NAME)

    def append_legs(events: DataFrame, batch: int) -> None:
        store.flow_legs.append_batch(history.new_legs(events, batch), batch)

    writer = union_feeds(inputs, LEDGER_TABLES).writeStream.foreachBatch(append_legs)
    return start(writer, store, _JOB_NAME, every)
