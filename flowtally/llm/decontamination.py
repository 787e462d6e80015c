"""Detect and remove benchmark contamination using a word-level suffix automaton.

The words of each text are streamed through an automaton of the benchmark items, which tracks the
longest match ending at each word. A match counts once it forms a *window*: it reaches a length
threshold or covers an entire shorter item. Texts are matched without a shuffle, so neither
duplicates nor frequent passages cause task skew.

A-Z is lower-cased, and words are separated by any non-alphanumeric ASCII character.
"""

from collections import defaultdict
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    expr,
    sha2,
    struct,
    transform,
    when,
    zip_with,
)

from flowtally.functions.columns import named
from flowtally.llm.suffix_automaton import ROOT, SuffixAutomaton
from flowtally.llm.tasks import sliced_udf, text_or_empty, temp_column_name
from flowtally.llm.words import WordSpans, Ragged
from flowtally.operators.joins import join_skewed, union_all
from flowtally.operators.ordering import with_running_aggregate
from flowtally.sources.scratch import scratch_table

WINDOW = 10
# The automaton for a shard of this size uses about 300 MB in each Python worker.
SHARD_BYTES = 4 * 2**20

_WORD_BYTE = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_UNKNOWN = -1

_SPANS = "ARRAY<STRUCT<start_word: INT, end_word: INT, start_byte: INT, end_byte: INT>>"
_OVERLAP = f"""STRUCT<n_words: BIGINT, n_hit: BIGINT, longest_match: BIGINT,
                      item_ids: ARRAY<STRING>, spans: {_SPANS}>"""
_SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")


def _find_runs(
    mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of True values, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[text_offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


class BenchmarkIndex:
    """A suffix automaton over benchmark items, with an index of the states containing windows.

    A state contains at most one window, because its n-grams all differ in length and a whole item
    is the longest n-gram of its state. The root state is the sentinel for "no window".
    """

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window: int):
        tokens = WordSpans(texts, _WORD_BYTE)
        encoded = tokens.spellings.dictionary_encode()
        word_ids = Ragged(encoded.indices.to_numpy(), np.diff(tokens.firsts))
        items = [words.tolist() for words in word_ids.lists()]
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(items)
        self._shortest = min([window, *filter(None, map(len, items))])

        suffix_links = np.array(self._automaton.links)
        self._widths = np.zeros(len(suffix_links), np.int32)
        self._owners: dict[int, list[str | None]] = defaultdict(list)
        for item_id, words in zip(item_ids, items):
            for state in set(self._window_states(words, min(window, len(words)))):
                self._widths[state] = min(window, len(words))
                self._owners[state].append(item_id)

        # For each state, find the longest window among the suffixes that belong to other states.
        self._shorter = np.zeros(len(suffix_links), np.int32)
        for state in np.argsort(self._automaton.lengths)[1:]:
            link = suffix_links[state]
            self._shorter[state] = link if self._widths[link] else self._shorter[link]

    def _window_states(self, words: list[int], width: int) -> list[int]:
        """Return the states of an item's n-grams of `width` words."""
        suffix_links = self._automaton.links
        lengths = self._automaton.lengths
        window_states: dict[int, int] = {}
        for match_state, length in self._automaton.matches(words):
            if length >= width:
                state = match_state
                while (
                    state not in window_states and lengths[suffix_links[state]] >= width
                ):
                    state = suffix_links[state]
                window_states[match_state] = window_states.get(state, state)
        return list(window_states.values())

    def _window_ends(
        self, tokens: WordSpans
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return window end positions, with the longest window's state and match length at each.

        An out-of-vocabulary word resets the automaton to its root, so runs between such words are
        skipped if they are too short to contain a window.
        """
        word_ids = (
            pc.index_in(tokens.spellings, self._vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        starts, ends = _find_runs(word_ids != _UNKNOWN, tokens.firsts)
        is_long_enough = ends - starts >= self._shortest
        run_lengths = (ends - starts)[is_long_enough]
        runs = Ragged(np.repeat(starts[is_long_enough], run_lengths), run_lengths)
        positions = np.insert(runs.values + runs.positions, runs.offsets[:-1], -1)

        matches = self._automaton.matches(
            np.append(word_ids, _UNKNOWN)[positions].tolist()
        )
        states, lengths = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        has_window = (self._widths[states] > 0) & (self._widths[states] <= lengths)
        window_states = np.where(has_window, states, self._shorter[states])
        hit_indices = np.flatnonzero(window_states)
        return positions[hit_indices], window_states[hit_indices], lengths[hit_indices]

    def _item_ids(self, window_states: np.ndarray) -> list[str]:
        """Return the sorted IDs of items with one of these windows or a suffix window of one."""
        visited = {ROOT}
        for state in set(window_states.tolist()):
            while state not in visited:
                visited.add(state)
                state = self._shorter[state]
        return sorted(
            {item_id for state in visited for item_id in self._owners.get(state, ())}
            - {None}
        )

    def overlaps(self, texts: pa.Array) -> pa.StructArray:
        """Compute the overlap struct for each text, as described in `find_contamination`."""
        tokens = WordSpans(texts, _WORD_BYTE)
        text_offsets = tokens.firsts
        size = len(tokens) + 1
        window_ends, window_states, match_lengths = self._window_ends(tokens)
        start_counts = np.bincount(
            window_ends + 1 - self._widths[window_states], minlength=size
        )
        is_hit = (
            np.cumsum(start_counts - np.bincount(window_ends + 1, minlength=size))[:-1]
            > 0
        )

        starts, ends = _find_runs(is_hit, text_offsets)
        spans = Ragged(starts, np.diff(starts.searchsorted(text_offsets)))
        word_bounds = np.array([starts, ends]) - text_offsets[spans.rows]
        byte_bounds = np.array([tokens.starts[starts], tokens.ends[ends - 1]])
        bounds = np.vstack(
            [word_bounds, byte_bounds - tokens.text_starts[spans.rows]]
        ).astype(np.int32)

        windows_by_text = Ragged(
            window_states, np.diff(window_ends.searchsorted(text_offsets))
        )
        longest_match = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_match, windows_by_text.rows, match_lengths)
        fields = {
            "n_words": np.diff(text_offsets),
            "n_hit": spans.sums(ends - starts).astype(np.int64),
            "longest_match": longest_match,
            "item_ids": pa.array(
                map(self._item_ids, windows_by_text.lists()), pa.list_(pa.string())
            ),
            "spans": pa.ListArray.from_arrays(
                spans.offsets.astype(np.int32),
                pa.StructArray.from_arrays([*bounds], _SPAN_FIELDS),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the items into one or more shards, each within `shard_bytes` excluding its last item."""
    items = benchmark.select(*named(item_id="string(item_id)", text=text_or_empty()))
    size_sql = "octet_length(text) + coalesce(octet_length(item_id), 0) + 1"
    total_bytes = items.selectExpr(f"sum({size_sql})").first()[0] or 0
    if total_bytes <= shard_bytes:
        return [items]
    with_offsets = with_running_aggregate(
        items, "so_far", "sum", size_sql, order=["item_id", "text"]
    )
    shard_col = expr(f"(so_far - ({size_sql})) div {shard_bytes:d}")
    shard_ids = with_offsets.select(shard_col).distinct().collect()
    return [with_offsets.where(shard_col == shard_id) for (shard_id,) in shard_ids]


def _broadcast_index(shard: DataFrame, window: int) -> Broadcast:
    items = shard.select("item_id", "text").toArrow()
    index = BenchmarkIndex(
        items["item_id"].to_pylist(), items["text"].combine_chunks(), window
    )
    return shard.sparkSession.sparkContext.broadcast(index)


def _make_overlap_udf(
    spark: SparkSession, index: Broadcast
) -> Callable[[Column], Column]:
    return sliced_udf(spark, lambda texts: index.value.overlaps(texts), _OVERLAP)


def _materialize_shard_overlaps(
    documents: DataFrame, shard: DataFrame, window: int
) -> DataFrame:
    """Materialize a shard's `overlap` with each distinct matching text, keyed by text `digest`."""
    index = _broadcast_index(shard, window)
    text = text_or_empty()
    columns = named(
        digest=sha2(text, 256),
        overlap=_make_overlap_udf(shard.sparkSession, index)(text),
    )
    hits_sql = "explode(filter(array(overlap), found -> found.n_hit > 0)) AS overlap"
    overlaps = scratch_table(
        documents.select(*columns).selectExpr("digest", hits_sql).distinct()
    )
    index.unpersist()
    return overlaps


def _merge_overlaps_sql(overlaps: str) -> str:
    """Build SQL that combines an array of overlaps, merging adjacent or overlapping spans."""
    last_span = "element_at(done, -1)"
    merged_span = f"""struct({last_span}.start_word, greatest({last_span}.end_word, next.end_word) AS end_word,
                         {last_span}.start_byte, greatest({last_span}.end_byte, next.end_byte) AS end_byte)"""
    spans = f"""aggregate(
        sort_array(flatten({overlaps}.spans)), CAST(array() AS {_SPANS}),
        (done, next) -> if(size(done) = 0 OR {last_span}.end_word < next.start_word,
                           array_append(done, next),
                           array_append(slice(done, 1, size(done) - 1), {merged_span})))"""
    return f"""struct(
        {overlaps}[0].n_words AS n_words,
        aggregate({spans}, 0L, (hit, span) -> hit + span.end_word - span.start_word) AS n_hit,
        array_max({overlaps}.longest_match) AS longest_match,
        sort_array(array_distinct(flatten({overlaps}.item_ids))) AS item_ids,
        {spans} AS spans)"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    output: str = "overlap",
    *,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add the overlap between each row's full `text` and a `benchmark` of `item_id` and `text`.

    The `output` struct replaces any column of that name. It contains the text's `n_words`, the
    number of words covered by a window (`n_hit`), the `longest_match` containing a window (0 if
    none), the sorted `item_ids` of those windows as strings, and the `spans` of matched words as
    half-open ranges of word and UTF-8 byte offsets.

    Null text has no words, and duplicate documents are preserved. Items that share an ID are listed
    once; items with a null ID match but are not listed. An empty benchmark matches nothing.

    At most `shard_bytes` of items are indexed and broadcast at a time. For a larger benchmark, each
    additional shard requires another pass over the texts, and its matches are then joined back.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("the window and shard_bytes must be at least 1")
    first_shard, *other_shards = _shard_benchmark(benchmark, shard_bytes)
    shard_overlaps = [
        _materialize_shard_overlaps(documents, shard, window) for shard in other_shards
    ]
    overlap_udf = _make_overlap_udf(
        documents.sparkSession, _broadcast_index(first_shard, window)
    )
    if not shard_overlaps:
        return documents.withColumn(output, overlap_udf(text_or_empty()))

    overlaps_by_digest = (
        union_all(*shard_overlaps)
        .groupBy("digest")
        .agg(*named(others="collect_list(overlap)"))
    )
    keyed_documents = documents.select(
        *named(row=struct("*"), digest=sha2(text_or_empty(), 256))
    )
    all_overlaps = array_append(
        coalesce("others", array()), overlap_udf(text_or_empty("row.text"))
    )
    temp_col = temp_column_name(documents)
    return (
        join_skewed(keyed_documents, scratch_table(overlaps_by_digest), "digest")
        .select("row.*", all_overlaps.alias(temp_col))
        .withColumn(output, expr(_merge_overlaps_sql(temp_col)))
        .drop(temp_col)
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    max_coverage: float = 0.5,
    **match_options: int,
) -> DataFrame:
    """Remove matched spans from `text` and drop rows with over `max_coverage` of words matched.

    Other columns and uncontaminated rows, including those with null or empty text, are unchanged.
    `match_options` are forwarded to `find_contamination`.
    """
    overlap_col = temp_column_name(documents)
    spans = col(overlap_col).spans

    def remove_spans(text: Column) -> Column:
        starts = array_prepend(spans.end_byte, 0)
        ends = array_append(spans.start_byte, F.length(text))
        clean_segments = zip_with(
            starts, ends, lambda start, end: text.substr(start + 1, end - start)
        )
        return array_join(clean_segments.cast("array<string>"), "")

    cleaned_text = transform(array(text_or_empty().cast("binary")), remove_spans)[0]
    return (
        find_contamination(documents, benchmark, overlap_col, **match_options)
        .where(
            f"{overlap_col}.n_hit <= {float(max_coverage)!r}D * {overlap_col}.n_words"
        )
        .withColumn(
            "text", when(F.size(spans) > 0, cleaned_text).otherwise(col("text"))
        )
        .drop(overlap_col)
    )
