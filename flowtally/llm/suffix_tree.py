"""Language-model scoring with a word-level probabilistic suffix tree.

The tree stores variable-length contexts. A context is retained if it is frequent and its next-token
distribution diverges from that of its suffix (Ron, Singer and Tishby, "The Power of Amnesia",
1996). Each token is predicted from the longest retained suffix of the preceding words, whose
discounted distribution backs off to shorter contexts and finally to the add-one smoothed root.

A text is tokenized into its words, with A-Z lowercased, followed by one end token. Tokens and token
sequences are identified by 64-bit hashes. All counts cover the full training corpus. The tree grows
with the corpus, so it is stored in tables. Scoring broadcasts their most frequent rows and joins
the rest.

Sequences are shuffled as packed rows for counting and lookup. The bucket count scales with the
input, and each task holds only its bucket's distinct sequences in memory while streaming the rest.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, struct, when

from flowtally.functions.columns import is_in, named, sums
from flowtally.llm.packing import (
    PACKED_SCHEMA,
    Batches,
    RecordCombiner,
    map_buckets,
    pack,
    make_records,
    unpack,
)
from flowtally.llm.sieve import Sieve
from flowtally.llm.tasks import map_slices, text_or_empty
from flowtally.llm.words import Ragged, hash_words_with_boundaries
from flowtally.operators.joins import union_all
from flowtally.sources.scratch import release_shuffles, scratch_table, temporary_tables

_ROTATION = 21
_HOT_SEQUENCES = 100
_COPIES_PER_LIST = 2**16

# Tokens per bucket when counting sequences. A lookup bucket holds a quarter as many sequences.
_BUCKET_SIZE = 1_500_000

_COUNT_DTYPE = np.dtype(
    [("context", np.int64), ("token", np.int64), ("count", np.int64)]
)
_LOOKUP_REQUEST_DTYPE = np.dtype([("row", np.int64), ("key", np.int64)])

# The terms that each occurrence of a stored sequence contributes to a text's scores.
_SCORE_TERMS = ("n_known", "logs", "lift")
_SEQUENCE_DTYPE = np.dtype(
    [("key", np.int64), *((name, np.float64) for name in _SCORE_TERMS)]
)
# Per-text partial sums are returned in fixed point, so their total is independent of row order.
_LOOKUP_RESULT_DTYPE = np.dtype(
    [("row", np.int64), *((name, np.float64) for name in _SCORE_TERMS)]
)
_FIXED_POINT_UNIT = 2**-36
_SUMS_SCHEMA = "row BIGINT, n_known DOUBLE, logs DOUBLE, lift DOUBLE, doc_id BIGINT, n_tokens BIGINT"


@dataclass(frozen=True)
class Level:
    """One tree level: `size` sequences of equal length, each a context plus the next token.

    `sequences` holds each sequence's hash `key`, its `count`, whether it is itself `retained` as a
    context, and its `lift`: the amount each occurrence adds to a text's log10 probability under the
    root distribution. `head` holds the `_SCORE_TERMS` of the most frequent sequences, indexed by
    key, and `tail` holds the rest, with up to two rows per sequence. `sieve` is a Bloom filter
    containing every sequence that can be extended.
    """

    sequences: DataFrame
    size: int
    head: pd.DataFrame
    tail: DataFrame
    sieve: Sieve


@dataclass(frozen=True)
class SuffixTree:
    """A trained tree. `levels[0]` holds all `n_types` tokens; each later level adds one word."""

    n_tokens: int
    n_types: int
    levels: Sequence[Level]


def _words_with_boundaries(texts: pa.Array) -> Ragged:
    """Hash each text's words, adding a start marker (context only) and an end marker (a token)."""
    words = hash_words_with_boundaries(texts)
    return Ragged(words.values.view(np.int64), words.lengths)


def _sequence_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Compute sequence keys as the bit-rotated context key XOR the token key."""
    bits = contexts.view(np.uint64)
    return (bits << _ROTATION | bits >> (64 - _ROTATION)).view(np.int64) ^ tokens


def _sequence_key_sql(context_col: str) -> str:
    """Return the SQL equivalent of `_sequence_keys` for `context_col` and the `token` column."""
    rotated = f"shiftleft({context_col}, {_ROTATION}) | shiftrightunsigned({context_col}, {64 - _ROTATION})"
    return f"({rotated}) ^ token"


def _suffix_keys(words: Ragged, length: int) -> np.ndarray:
    """Return the key of the `length`-gram ending at each word; invalid if too few words precede."""
    keys = words.values
    for _ in range(length - 1):
        keys = _sequence_keys(np.roll(keys, 1), words.values)
    return keys


def _deterministic_sum(expr: str) -> str:
    """Return SQL for an order-independent sum of doubles, splitting each into two integer parts."""
    scaled = f"({expr}) * {2**20}"
    high = f"rint({scaled})"
    low = f"rint(({scaled} - rint({scaled})) * {2**32})"
    return f"((sum({high}) + sum({low}) / {2**32}) / {2**20})"


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return the `count` for each token `key`."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = _words_with_boundaries(batch["text"])
        keys = words.values[words.from_position(1)]
        return dict(zip(("key", "count"), np.unique(keys, return_counts=True)))

    return (
        map_slices(texts, count_batch, "key BIGINT, count BIGINT")
        .groupBy("key")
        .agg(*sums("count"))
    )


def _aggregate_counts(
    contexts: np.ndarray, tokens: np.ndarray, counts: np.ndarray | None
) -> np.ndarray:
    """Sum `counts` (1 each if None) into one `_COUNT_DTYPE` record per distinct sequence."""
    group_ids, keys = pd.factorize(_sequence_keys(contexts, tokens))
    indices = np.empty(len(keys), np.int64)
    indices[group_ids] = np.arange(len(group_ids))
    return make_records(
        _COUNT_DTYPE, contexts[indices], tokens[indices], np.bincount(group_ids, counts)
    )


def _count_slice(
    batch: pa.RecordBatch, length: int, parent_filter: Sieve, n_buckets: int
) -> dict:
    """Count the sequences in a slice whose context and suffix both pass `parent_filter`.

    This pruning is safe because a frequent sequence always has a frequent context and suffix.
    """
    words = _words_with_boundaries(batch["text"])
    suffix_keys = _suffix_keys(words, length - 1)
    is_candidate = parent_filter.passes(suffix_keys)
    context_ends = np.flatnonzero(
        is_candidate[:-1] & is_candidate[1:] & words.from_position(length - 1)[1:]
    )
    counts = _aggregate_counts(
        suffix_keys[context_ends], words.values[context_ends + 1], None
    )
    return pack(counts, _sequence_keys(counts["context"], counts["token"]), n_buckets)


def _count_bucket(batches: Batches, min_count: int) -> Batches:
    def merge_counts(records: np.ndarray) -> np.ndarray:
        return _aggregate_counts(*(records[name] for name in _COUNT_DTYPE.names))

    combiner = RecordCombiner(_COUNT_DTYPE, merge_counts, _BUCKET_SIZE)
    for batch in batches:
        combiner.add(batch["records"])
    counts = combiner.merged()
    frequent = counts[counts["count"] >= min_count]
    yield pa.record_batch({name: frequent[name] for name in _COUNT_DTYPE.names})


def _count_sequences(
    texts: DataFrame, length: int, parent_filter: Sieve, min_count: int, n_tokens: int
) -> DataFrame:
    """Return `key`, `context`, `token` and `count` of sequences seen at least `min_count` times."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(parent_filter)
    n_buckets = 1 + n_tokens // _BUCKET_SIZE
    packed = map_slices(
        texts,
        lambda batch: _count_slice(batch, length, broadcast_filter.value, n_buckets),
        PACKED_SCHEMA,
    )
    count_bucket = partial(_count_bucket, min_count=min_count)
    counts = map_buckets(
        packed, n_buckets, count_bucket, "context BIGINT, token BIGINT, count BIGINT"
    )
    return counts.selectExpr(f"{_sequence_key_sql('context')} AS key", "*")


def _skew_left_join(
    sequences: DataFrame, lookup_df: DataFrame, hot: Sequence[int]
) -> DataFrame:
    """Left join on the first column of `lookup_df`, using a broadcast join for the `hot` keys.

    In the shuffle join, rows with a hot join key use their own `key` instead, which distributes
    them evenly across partitions and matches nothing.
    """
    join_key, *value_cols = lookup_df.columns
    hot_df = lookup_df.where(is_in(join_key, hot)).select(
        join_key, struct(*value_cols).alias("if_hot")
    )
    shuffle_df = lookup_df.select(
        col(join_key).alias("slot"), struct(*value_cols).alias("if_not")
    )
    return (
        sequences.join(broadcast(hot_df), join_key, "left")
        .withColumn(
            "slot", when(is_in(join_key, hot), col("key")).otherwise(col(join_key))
        )
        .join(shuffle_df, "slot", "left")
        .selectExpr(*sequences.columns, "coalesce(if_hot, if_not) AS found")
        .select(*sequences.columns, "found.*")
    )


def _grow(
    parents: DataFrame,
    counts: DataFrame,
    discount: float,
    min_gain: float,
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Prune the next level's contexts by gain and smooth the distributions of those retained.

    Returns that level's sequences and the `backoff` weight of each retained `context`, which scales
    its suffix's probabilities. Each sequence has its `suffix` key, its token's `probability`, and
    its `lift`: the log10 ratio of that probability to the backoff estimate.
    """
    counts = materialize(counts)
    release_shuffles(counts.sparkSession)
    # Only frequent sequences can skew the joins by being the context or suffix of many others.
    hot_keys = [
        row.key
        for row in parents.orderBy(desc("count")).select("key").take(_HOT_SEQUENCES)
    ]
    contexts = parents.selectExpr(
        "key AS context", "count AS total", "suffix AS shorter"
    )
    with_context = _skew_left_join(counts, contexts, hot_keys).selectExpr(
        "key", "context", "count", "total", f"{_sequence_key_sql('shorter')} AS suffix"
    )
    suffixes = parents.selectExpr("key AS suffix", "probability AS inherited")
    candidates = materialize(_skew_left_join(with_context, suffixes, hot_keys))
    candidates = candidates.withColumn(
        "own", F.expr(f"(count - {discount!r}D) / total")
    )
    leftover_mass = f"(total - sum(count) + count(*) * {discount!r}D) / total"
    context_aggs = named(
        n_listed="count(*)",
        unlisted="total - sum(count)",
        backoff=f"{leftover_mass} / (1 - {_deterministic_sum('inherited')})",
        listed_gain=_deterministic_sum("count * ln(own / inherited)"),
    )
    # Weight by observed counts so that the mass reserved by smoothing does not count as divergence.
    retained = scratch_table(
        candidates.groupBy("context", "total")
        .agg(*context_aggs)
        .where(f"listed_gain + unlisted * ln(backoff) > {min_gain!r}D * n_listed")
        .select("context", "total", "backoff")
    )
    sequences = _skew_left_join(
        candidates, retained.drop("total"), hot_keys
    ).selectExpr(
        "key",
        "count",
        "suffix",
        "if(backoff IS NULL, inherited, own) AS probability",
        "coalesce(log10(own / inherited / backoff), 0) AS lift",
    )
    return scratch_table(sequences), retained


def _build_level(
    sequences: DataFrame,
    retained: DataFrame,
    bloom_filter: Sieve,
    min_head_count: int,
    is_first: bool,
) -> Level:
    """Build a level, adding each retained context's log10 backoff weight to its lift.

    This is valid because exactly one token follows each occurrence of a context. Scoring needs the
    count of every unigram, but only the lifts of longer sequences.
    """
    unigram_cols = named(n_known="1D", logs="log10(count + 1)") if is_first else []
    backoffs = retained.selectExpr(
        "context AS key", "total AS count", "log10(backoff) AS lift"
    )
    entries = union_all(
        sequences.select("key", "count", "lift", *unigram_cols),
        backoffs.select("*", *named(n_known="0D", logs="0D", retained="true")),
    ).fillna({"n_known": 0.0, "logs": 0.0, "retained": False})
    score_cols = ["key", *_SCORE_TERMS]
    frequent = (
        entries.where(f"count >= {min_head_count}")
        .select(*score_cols)
        .toArrow()
        .to_pandas()
    )
    return Level(
        entries.groupBy("key", "count").agg(
            *named(retained="max(retained)"), *sums("lift")
        ),
        sequences.count(),
        frequent.groupby("key", sort=False).sum(),
        entries.where(
            f"count < {min_head_count} AND (n_known > 0 OR lift != 0)"
        ).select(*score_cols),
        bloom_filter,
    )


def train_suffix_tree(
    documents: DataFrame,
    *,
    max_depth: int = 3,
    min_count: int = 4,
    min_gain: float = 2.0,
    discount: float = 0.9,
    broadcast_frequency: float = 5e-7,
) -> SuffixTree:
    """Train a tree with contexts of up to `max_depth` words on the `text` of every row.

    A context stores the tokens that follow it at least `min_count` times, regardless of corpus
    size. It is retained if its count times its Kullback-Leibler divergence from its suffix exceeds
    `min_gain` nats per stored token. Null texts are treated as empty, duplicate rows are all
    counted, and an empty input produces a tree in which every token has probability 1.

    Sequences with a relative frequency of at least `broadcast_frequency` are also held in memory,
    at most `1 / broadcast_frequency` per length. This avoids a join for them during scoring and
    does not change the model.
    """
    if not 0 < discount < 1 or broadcast_frequency <= 0:
        raise ValueError(
            "the discount must be in (0, 1) and broadcast_frequency positive"
        )
    spark = documents.sparkSession
    texts = documents.select(*named(text=text_or_empty()))
    with temporary_tables(spark) as materialize:
        vocabulary = scratch_table(_count_tokens(texts))
        n_tokens, n_types = vocabulary.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        min_head_count = max(min_count, math.ceil(broadcast_frequency * n_tokens))

        # The empty context has key 0, so a unigram's key is its token hash.
        root_probability = f"(count + 1) / {n_tokens + n_types + 1}"
        sequences = vocabulary.select(
            "*", *named(suffix="0L", probability=root_probability, lift="0D")
        )
        levels = []
        while sequences is not None:
            frequent = sequences.where(col("count") >= min_count)
            bloom_filter, (occurrences,) = (
                Sieve.of(frequent),
                frequent.agg(F.sum("count")).first(),
            )
            if occurrences and len(levels) < max_depth:
                release_shuffles(spark)
                counts = _count_sequences(
                    texts, len(levels) + 2, bloom_filter, min_count, occurrences
                )
                next_sequences, retained = _grow(
                    frequent, counts, discount, min_gain, materialize
                )
            else:
                placeholder_cols = named(context="0L", total="0L", backoff="1D")
                next_sequences, retained = None, spark.range(0).select(
                    *placeholder_cols
                ).limit(0)
            levels.append(
                _build_level(
                    sequences,
                    retained,
                    bloom_filter,
                    min_head_count,
                    is_first=not levels,
                )
            )
            sequences = next_sequences
    release_shuffles(spark)
    return SuffixTree(n_tokens, n_types, levels)


def _union_sums_and_packed(text_sums: pa.RecordBatch, packed: dict) -> dict:
    """Union `_SUMS_SCHEMA` and `PACKED_SCHEMA` rows, filling missing columns with nulls."""
    combined = pa.concat_tables(
        [pa.table(text_sums), pa.table(packed)], promote_options="default"
    )
    return {name: combined[name].combine_chunks() for name in combined.column_names}


def _select_text_sums(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.select(["row", *_SCORE_TERMS, "doc_id", "n_tokens"]).filter(
        batch["row"].is_valid()
    )


def _score_slice(
    batch: pa.RecordBatch, levels: Sequence[tuple[pd.DataFrame, Sieve]], n_buckets: int
) -> dict:
    """Return per-text sums over each level's head, plus packed lookup requests for the tails."""
    words = _words_with_boundaries(batch["text"])
    row_ids = batch["row"].to_numpy()
    totals = dict.fromkeys(_SCORE_TERMS, 0)
    requests = []
    suffix_keys = words.values
    for length, (head, bloom_filter) in enumerate(levels, 1):
        suffix_keys = (
            suffix_keys
            if length == 1
            else _sequence_keys(np.roll(suffix_keys, 1), words.values)
        )
        is_candidate = words.from_position(max(1, length - 1)) & (
            length == 1 or bloom_filter.passes(suffix_keys)
        )
        keys = Ragged(suffix_keys, words.lengths).where(is_candidate)
        indices = head.index.get_indexer(keys.values)
        head_indices = Ragged(indices, keys.lengths).where(indices >= 0)
        tail_keys = keys.where(indices < 0)
        for name in _SCORE_TERMS if length == 1 else ["lift"]:
            totals[name] += head_indices.sums(
                head[name].to_numpy()[head_indices.values]
            )
        requests.append(
            make_records(
                _LOOKUP_REQUEST_DTYPE,
                np.repeat(row_ids, tail_keys.lengths),
                tail_keys.values,
            )
        )
    requests = np.concatenate(requests)
    text_sums = {
        "row": row_ids,
        **totals,
        "doc_id": batch["doc_id"],
        "n_tokens": words.lengths - 1,
    }
    return _union_sums_and_packed(
        pa.record_batch(text_sums), pack(requests, requests["key"], n_buckets)
    )


def _pack_tails(batches: Batches, n_buckets: int) -> Batches:
    for batch in batches:
        records = make_records(
            _SEQUENCE_DTYPE, *(column.to_numpy() for column in batch.columns)
        )
        yield pa.record_batch(pack(records, records["key"], n_buckets))


def _look_up_bucket(batches: Batches, n_buckets: int) -> Batches:
    """Resolve lookup requests against one tail bucket, passing existing per-text sums through."""
    tail_chunks, tail = [], None
    for batch in batches:
        requests = unpack(batch["records"], _LOOKUP_REQUEST_DTYPE)
        results = np.empty(0, _LOOKUP_RESULT_DTYPE)
        if tail is None:
            tail_chunks.append(unpack(batch["listed"], _SEQUENCE_DTYPE))
        if len(requests):
            if tail is None:
                tail = (
                    pd.DataFrame(np.concatenate(tail_chunks))
                    .groupby("key", sort=False)
                    .sum()
                )
            indices = tail.index.get_indexer(requests["key"])
            group_ids, row_ids = pd.factorize(requests["row"][indices >= 0])
            terms = (
                tail[name].to_numpy()[indices[indices >= 0]] for name in _SCORE_TERMS
            )
            fixed_point_sums = (
                np.bincount(group_ids, np.rint(values / _FIXED_POINT_UNIT))
                for values in terms
            )
            results = make_records(_LOOKUP_RESULT_DTYPE, row_ids, *fixed_point_sums)
        yield pa.record_batch(
            _union_sums_and_packed(
                _select_text_sums(batch), pack(results, results["row"], n_buckets)
            )
        )


def _aggregate_lookup_results(batches: Batches) -> Batches:
    """Aggregate each text's lookup results into one additional row of partial sums."""

    def sum_by_row(results: np.ndarray) -> np.ndarray:
        return np.asarray(
            pd.DataFrame(results).groupby("row", sort=False).sum().to_records()
        )

    combiner = RecordCombiner(_LOOKUP_RESULT_DTYPE, sum_by_row, _BUCKET_SIZE // 4)
    for batch in batches:
        combiner.add(batch["records"])
        yield _select_text_sums(batch)
    results = combiner.merged()
    totals = {name: results[name] * _FIXED_POINT_UNIT for name in _SCORE_TERMS}
    null_cols = dict.fromkeys(
        ("doc_id", "n_tokens"), pa.nulls(len(results), pa.int64())
    )
    yield pa.record_batch({"row": results["row"], **totals, **null_cols})


def _sums_per_text(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Sum the `_SCORE_TERMS` for each distinct row and count its occurrences as `copies`.

    Rows are keyed by a hash of their id and text, so keys are stable across task retries.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_levels = sc.broadcast(
        [(level.head, level.sieve) for level in tree.levels]
    )
    size = max(sum(level.size for level in tree.levels), documents.count())
    n_buckets = max(sc.defaultParallelism, 1 + 4 * size // _BUCKET_SIZE)
    texts = documents.select(*named(doc_id="bigint(doc_id)", text=text_or_empty()))
    sums_and_requests = map_slices(
        texts.selectExpr("*", "xxhash64(doc_id IS NULL, doc_id, text) AS row"),
        lambda batch: _score_slice(batch, broadcast_levels.value, n_buckets),
        f"{_SUMS_SCHEMA}, {PACKED_SCHEMA}",
    )
    tails = union_all(*(level.tail for level in tree.levels))
    packed_tails = tails.mapInArrow(
        partial(_pack_tails, n_buckets=n_buckets), PACKED_SCHEMA
    )
    lookup_input = union_all(
        sums_and_requests, packed_tails.withColumnRenamed("records", "listed")
    )
    bucket_col = {"bucket": F.expr(f"coalesce(bucket, int(pmod(row, {n_buckets})))")}
    per_copy_aggs = named(
        **{
            name: f"{_deterministic_sum(name)} / count(n_tokens)"
            for name in _SCORE_TERMS
        }
    )
    document_aggs = named(
        doc_id="max(doc_id)", n_tokens="max(n_tokens)", copies="count(n_tokens)"
    )
    look_up = partial(_look_up_bucket, n_buckets=n_buckets)
    lookup_results = map_buckets(
        lookup_input.withColumns(bucket_col),
        n_buckets,
        look_up,
        f"{_SUMS_SCHEMA}, {PACKED_SCHEMA}",
    )
    partial_sums = map_buckets(
        lookup_results.withColumns(bucket_col),
        n_buckets,
        _aggregate_lookup_results,
        _SUMS_SCHEMA,
    )
    return partial_sums.groupBy("row").agg(*document_aggs, *per_copy_aggs)


def score_texts(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Score the full `text` of every row, including duplicates. Reads only `doc_id` and `text`.

    Returns `doc_id`, `n_tokens`, `n_known` (the number of in-vocabulary tokens) and two log10
    probabilities: `base_score` under the root distribution and `score` under the full tree. A null
    or blank text consists of only the end token.
    """
    base_score = f"logs - n_tokens * {math.log10(tree.n_tokens + tree.n_types + 1)!r}D"
    # Restore duplicate rows with two explodes to keep the intermediate arrays small.
    return (
        _sums_per_text(documents, tree)
        .selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_LIST})) AS restored"
        )
        .selectExpr(
            "*", f"explode(sequence(1L, least(copies - restored, {_COPIES_PER_LIST})))"
        )
        .selectExpr(
            "doc_id",
            "n_tokens",
            "bigint(rint(n_known)) AS n_known",
            f"{base_score} AS base_score",
            f"{base_score} + lift AS score",
        )
    )
