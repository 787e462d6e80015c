"""Pack small records into binary blobs, which are far cheaper to shuffle than individual rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowtally.llm.tasks import iter_and_release_memory

Batches = Iterator[pa.RecordBatch]

PACKED_SCHEMA = "bucket INT, records BINARY"


def make_records(kind: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), kind)
    for name, values in zip(kind.names, fields, strict=True):
        records[name] = values
    return records


def pack(records: np.ndarray, keys: np.ndarray, n_buckets: int) -> dict:
    """Serialize records into one `PACKED_SCHEMA` row per non-empty bucket (`key % n_buckets`)."""
    buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    blobs = pa.Array.from_buffers(pa.binary(), len(bucket_ids), buffers)
    return {"bucket": bucket_ids.astype(np.int32), "records": blobs}


def unpack(blobs: pa.Array, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.drop_null().to_pylist()), kind)


class RecordCombiner:
    """Buffer records of dtype `kind` and `merge` them whenever more than `limit` are pending.

    This keeps memory usage close to the size of the distinct records, even with hot keys.
    """

    def __init__(
        self, kind: np.dtype, merge: Callable[[np.ndarray], np.ndarray], limit: int
    ):
        self._kind = kind
        self._merge = merge
        self._limit = limit
        self._parts = [np.empty(0, kind)]
        self._pending = 0

    def add(self, blobs: pa.Array) -> None:
        self._parts.append(unpack(blobs, self._kind))
        self._pending += len(self._parts[-1])
        if self._pending > self._limit:
            self.merged()

    def merged(self) -> np.ndarray:
        records, self._parts = np.frombuffer(b"".join(self._parts), self._kind), []
        self._parts, self._pending = [self._merge(records)], 0
        return self._parts[0]


def map_buckets(
    df: DataFrame, n_buckets: int, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each bucket through `func` in its own task, with null `records` sorted first."""
    return (
        df.repartitionById(n_buckets, "bucket")
        .sortWithinPartitions(df["records"].isNotNull())
        .mapInArrow(lambda batches: iter_and_release_memory(func(batches)), schema)
    )
