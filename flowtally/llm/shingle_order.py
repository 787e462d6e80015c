"""Sort each document's shingles by corpus-wide frequency, rarest first.

A corpus has about as many shingles as words, so they are counted in packed blocks rather than as
rows. Each shingle is encoded as a *token*: an integer with its frequency in the high bits and its
*key* (48 bits of its hash) in the low bits. Sorting tokens therefore sorts by frequency. Most
shingles occur in only one set; these sort first and can never match, so they get no token.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from xxhash import xxh3_64_intdigest

from flowtally.functions.columns import named
from flowtally.llm.tasks import map_slices, text_or_empty
from flowtally.llm.words import Ragged, shingle_sets
from flowtally.operators.joins import union_all
from flowtally.sources.scratch import (
    release_shuffles,
    scratch_table,
    scratch_table_with_metrics,
)

_SHINGLES_PER_TASK = 1_500_000
_BLOCK_SCHEMA = "bucket INT, set_ids ARRAY<BIGINT>, lengths ARRAY<INT>, packed BINARY"

_TOKEN_BYTES = 8
_KEY_BYTES = 6
_KEY_BITS = 8 * _KEY_BYTES
_STEPS_PER_DOUBLING = 512

# SQL expression for the approximate number of sets containing the shingle in column `token`.
TOKEN_FREQUENCY = f"pow(2, shiftright(token, {_KEY_BITS}) / {_STEPS_PER_DOUBLING})"

# A key is hot if its per-slice counts sum to at least `_CROWD`, ignoring slices in which fewer
# than `_MIN_LOCAL_KEY_COUNT` sets contain it.
_MIN_LOCAL_KEY_COUNT = 3
_CROWD = 1_000
_MAX_HOT_KEYS = 1_000_000


@dataclass(frozen=True)
class OrderedSets:
    """Materialized shingle set tables for a corpus. Identical sets share a 64-bit `set_id`.

    `members` has (`doc_id`, `text_hash`, `set_id`, `n_shingles`) for each row of the corpus.
    `sets` has (`set_id`, `n_shingles`, ascending `tokens`) for sets with enough shared shingles.
    """

    members: DataFrame
    sets: DataFrame


def _shingle_keys(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _KEY_BITS)).view(np.int64)


def _set_ids(sets: Ragged) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, sets.lists()), np.uint64).view(np.int64)


def _deduplicate_sets(sets: Ragged, set_ids: np.ndarray) -> Ragged:
    return sets.where(np.repeat(~pd.Index(set_ids).duplicated(), sets.lengths))


def _summarize_shingle_sets(documents: pa.RecordBatch, width: int) -> dict:
    """Return each document's set id and size, with the batch's frequent keys on the first row."""
    sets = shingle_sets(documents["text"], width)
    set_ids = _set_ids(sets)
    keys, counts = np.unique(
        _shingle_keys(_deduplicate_sets(sets, set_ids).values), return_counts=True
    )
    is_frequent = counts >= _MIN_LOCAL_KEY_COUNT
    key_counts = pa.StructArray.from_arrays(
        [keys[is_frequent], counts[is_frequent]], ["key", "holders"]
    )
    offsets = np.append(0, np.full(len(set_ids), len(key_counts))).astype(np.int32)
    return {
        "doc_id": documents["doc_id"],
        "text_hash": documents["text_hash"],
        "set_id": set_ids,
        "n_shingles": sets.lengths,
        "repeats": pa.ListArray.from_arrays(offsets, key_counts),
    }


def _find_hot_keys(summaries: DataFrame) -> pd.Series:
    """Return a lower bound on the frequency of each key that is too frequent for one task."""
    hot_keys = (
        summaries.selectExpr("inline(repeats)")
        .groupBy("key")
        .agg(*named(holders="sum(holders)"))
        .where(f"holders >= {_CROWD}")
        .orderBy(desc("holders"), "key")
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    return pd.Series(hot_keys["holders"].to_numpy(), hot_keys["key"].to_numpy())


def _blocks(
    set_ids: np.ndarray, sets: Ragged, buckets: np.ndarray, value_bytes: int
) -> dict:
    """Pack set values into one row per non-empty bucket, along with their set ids and lengths."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    composite_keys = buckets[order].astype(np.int64) * len(set_ids) + sets.rows[order]
    starts = np.flatnonzero(np.diff(composite_keys, prepend=-1))
    run_buckets, run_sets = np.divmod(composite_keys[starts], len(set_ids))
    bucket_ids, first_runs, run_counts = np.unique(
        run_buckets, return_index=True, return_counts=True
    )
    packed = (
        sets.values[order].astype("<i8").view(np.uint8).reshape(-1, 8)[:, :value_bytes]
    )
    blocks = [block.tobytes() for block in np.split(packed, starts[first_runs])[1:]]
    return {
        "bucket": bucket_ids.astype(np.int32),
        "set_ids": Ragged(set_ids[run_sets], run_counts).to_arrow(),
        "lengths": Ragged(
            np.diff(starts, append=len(composite_keys)).astype(np.int32), run_counts
        ).to_arrow(),
        "packed": pa.array(blocks, pa.binary()),
    }


def _unpack(blocks: pa.Table, value_bytes: int) -> tuple[np.ndarray, Ragged]:
    """Decode `_blocks` output into set ids and values, with one entry per set per block."""
    packed = np.frombuffer(b"".join(blocks["packed"].drop_null().to_pylist()), np.uint8)
    values = np.pad(
        packed.reshape(-1, value_bytes), [(0, 0), (0, 8 - value_bytes)]
    ).view("<i8")
    set_ids, lengths = (
        pc.list_flatten(blocks[name]).to_numpy() for name in ("set_ids", "lengths")
    )
    return set_ids, Ragged(values.ravel(), lengths)


def _apply_per_bucket(
    blocks: DataFrame, buckets: int, func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Repartition by `bucket` and apply `func` to all rows of each bucket in its own task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if bucket_batches := list(batches):
            yield pa.record_batch(func(pa.Table.from_batches(bucket_batches)))

    return blocks.repartitionById(buckets, "bucket").mapInArrow(
        process_partition, schema
    )


def _partition_keys(
    texts: pa.Array, width: int, buckets: int, hot_keys: pd.Series
) -> dict:
    """Hash-partition keys for counting. Hot keys need no count and are partitioned by set id."""
    sets = shingle_sets(texts, width)
    set_ids = _set_ids(sets)
    sets = _deduplicate_sets(sets, set_ids)
    keys = Ragged(_shingle_keys(sets.values), sets.lengths)
    is_hot = hot_keys.index.get_indexer(keys.values) >= 0
    partition_keys = np.where(is_hot, set_ids.view(np.uint64)[keys.rows], sets.values)
    return _blocks(set_ids, keys, partition_keys % np.uint64(buckets), _KEY_BYTES)


def _count_and_partition_tokens(
    blocks: pa.Table, buckets: int, hot_keys: pd.Series
) -> dict:
    """Count one bucket's keys, encode shared keys as tokens and partition them by set id."""
    set_ids, keys = _unpack(blocks, _KEY_BYTES)
    keys = _deduplicate_sets(keys, set_ids)
    unique_keys, counts = np.unique(keys.values, return_counts=True)
    frequencies = pd.concat(
        [hot_keys, pd.Series(counts[counts > 1], unique_keys[counts > 1])]
    )
    frequencies = frequencies[~frequencies.index.duplicated()]
    log_frequencies = (np.log2(frequencies.to_numpy()) * _STEPS_PER_DOUBLING).astype(
        np.int64
    )
    tokens = log_frequencies << _KEY_BITS | frequencies.index.to_numpy()

    token_idx = frequencies.index.get_indexer(keys.values)
    shared = Ragged(token_idx, keys.lengths).where(token_idx >= 0)
    shared = Ragged(tokens[shared.values], shared.lengths)
    return _blocks(set_ids, shared, (set_ids % buckets)[shared.rows], _TOKEN_BYTES)


def _gather_tokens(blocks_and_sizes: pa.Table) -> dict:
    """Return the id, size and sorted tokens of each set in a bucket."""
    sizes = blocks_and_sizes.select(["set_id", "n_shingles"]).drop_null()
    set_ids, chunks = _unpack(blocks_and_sizes, _TOKEN_BYTES)
    set_idx = pd.Index(sizes["set_id"].to_numpy()).get_indexer(set_ids)[chunks.rows]
    lengths = np.bincount(set_idx, minlength=len(sizes))
    tokens = Ragged(chunks.values[np.argsort(set_idx)], lengths).sorted()
    return {name: sizes[name].to_numpy() for name in sizes.column_names} | {
        "tokens": tokens.to_arrow()
    }


def order_shingles(documents: DataFrame, width: int, keep: str) -> OrderedSets:
    """Count `width`-word shingles across documents and materialize the sets that satisfy `keep`."""
    spark = documents.sparkSession
    texts = documents.select(
        *named(
            doc_id="bigint(doc_id)", text_hash="xxhash64(text)", text=text_or_empty()
        )
    )
    summaries, metrics = scratch_table_with_metrics(
        map_slices(
            texts,
            lambda batch: _summarize_shingle_sets(batch, width),
            "doc_id BIGINT, text_hash BIGINT, set_id BIGINT, n_shingles BIGINT,"
            " repeats ARRAY<STRUCT<key: BIGINT, holders: BIGINT>>",
        ),
        shingles="coalesce(sum(n_shingles), 0)",
    )
    hot_keys = spark.sparkContext.broadcast(_find_hot_keys(summaries))
    buckets = metrics["shingles"] // _SHINGLES_PER_TASK + 1
    keys = map_slices(
        texts.select("text"),
        lambda batch: _partition_keys(batch["text"], width, buckets, hot_keys.value),
        _BLOCK_SCHEMA,
    )
    tokens = _apply_per_bucket(
        keys,
        buckets,
        lambda blocks: _count_and_partition_tokens(blocks, buckets, hot_keys.value),
        _BLOCK_SCHEMA,
    )
    sizes = summaries.groupBy("set_id").agg(
        *named(n_shingles="max(n_shingles)", bucket=f"int(pmod(set_id, {buckets}))")
    )
    schema = "set_id BIGINT, n_shingles BIGINT, tokens ARRAY<BIGINT>"
    token_sets = _apply_per_bucket(
        union_all(tokens, sizes), buckets, _gather_tokens, schema
    )
    sets = scratch_table(token_sets.where(keep))
    release_shuffles(spark)
    return OrderedSets(summaries.drop("repeats"), sets)
