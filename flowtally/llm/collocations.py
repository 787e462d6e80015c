"""Extract phrase collocations from a weighted, word-level de Bruijn graph for each language.

Each edge is an n-gram of the maximum length, weighted by its count. Its source node is the prefix
without the last word, and its target node is the suffix without the first. Every occurrence of a
node either continues along an edge or ends a text segment, so its count is its outgoing edge weight
plus the number of segments that end there. The nodes are in turn the edges of a graph of shorter
n-grams, and so on down to unigrams.

A path without branches or segment ends is compacted into one row, which represents a phrase of any
length whose words only ever occur together (Chikhi et al., "Compacting de Bruijn Graphs", 2016).

A-Z is lower-cased, segments end at `.,;:!?` and line breaks, and words are separated by spaces and
tabs. Phrases are compared as strings, and all counts are exact.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from flowtally.functions.columns import named, sums
from flowtally.llm.sieve import Sieve
from flowtally.llm.tasks import map_slices, text_or_empty
from flowtally.llm.words import WordSpans, extend_hashes, hash_spellings
from flowtally.operators.graphs import find_forest_roots
from flowtally.operators.joins import hot_keys, join_skewed, lookup, union_all
from flowtally.operators.ordering import with_running_aggregate
from flowtally.sources.scratch import release_shuffles, scratch_table, temporary_tables

UNKNOWN_LANGUAGE = "und"

_SEGMENT_DELIMITER = rb"[.,;:!?\x0A-\x0D]"
_WORD_BYTE = rb"[^.,;:!?\x0A-\x0D\x20\x09]"

# The source (prefix) and target (suffix) nodes of a `phrase` of `length` words.
_SOURCE = "substring_index(phrase, ' ', length - 1)"
_TARGET = "substring_index(phrase, ' ', 1 - length)"


@dataclass(frozen=True)
class PhraseGraph:
    """The subgraph of frequent phrases for each `lang`.

    `paths` holds the `words` of each compacted path and the `count` shared by all its edges.
    `nodes` holds the `length` and `count` of each shorter `phrase`, and `totals` holds the total
    word count `n`.
    """

    max_words: int
    paths: DataFrame
    nodes: DataFrame
    totals: DataFrame

    def phrases(self) -> DataFrame:
        """Return all frequent phrases of up to `max_words` words: the nodes and the path edges."""
        ngram_size = self.max_words
        ngram_lambda = f"start -> array_join(slice(words, start, {ngram_size}), ' ')"
        edge_sql = f"explode(transform(sequence(1, size(words) - {ngram_size - 1}), {ngram_lambda})) AS phrase"
        edges = self.paths.selectExpr(
            "lang", edge_sql, f"{ngram_size} AS length", "count"
        )
        return self.nodes.unionByName(edges)


class _Segments:
    """A batch of tokenized texts. `joints` indexes the start of each bigram within a segment."""

    def __init__(self, batch: pa.RecordBatch):
        tokens = WordSpans(batch["text"], _WORD_BYTE)
        words = tokens.spellings.dictionary_encode()
        languages = batch["lang"].dictionary_encode()
        self._spellings = words.dictionary
        self._names = languages.dictionary
        self._words = words.indices.to_numpy()
        self._languages = np.repeat(
            languages.indices.to_numpy(), np.diff(tokens.firsts)
        )

        is_segment_start = np.zeros(len(tokens) + 1, bool)
        is_segment_start[
            tokens.starts.searchsorted(
                np.flatnonzero(tokens.matching(_SEGMENT_DELIMITER))
            )
        ] = 1
        is_segment_start[tokens.firsts] = 1
        self.joints = np.flatnonzero(~is_segment_start[1:])

    def joint_keys(self) -> np.ndarray:
        """Hash each bigram together with its language."""
        word_hashes = hash_spellings(self._spellings)
        keys = hash_spellings(self._names)
        keys = extend_hashes(
            keys[self._languages[self.joints]], word_hashes[self._words[self.joints]]
        )
        return extend_hashes(keys, word_hashes[self._words[self.joints + 1]]).view(
            np.int64
        )

    def longest_phrases(self, max_words: int) -> dict:
        """Count the longest phrase starting at each word: either an edge or a segment suffix."""
        is_segment_end = np.ones(len(self._words), bool)
        is_segment_end[self.joints] = False
        segment_ends = np.flatnonzero(is_segment_end)
        remaining = (
            np.repeat(segment_ends, np.diff(segment_ends, prepend=-1))
            - np.arange(len(is_segment_end))
            + 1
        )
        lengths = np.minimum(remaining, max_words)
        parts = [
            self._counted(np.flatnonzero(lengths == n), n)
            for n in range(1, max_words + 1)
        ]
        return {
            name: pa.concat_arrays([part[name] for part in parts]) for name in parts[0]
        }

    def _counted(self, starts: np.ndarray, length: int) -> dict:
        phrase_ids = self._languages[starts].astype(np.int64)
        for offset in range(length):
            phrase_ids, _ = pd.factorize(
                phrase_ids * len(self._spellings) + self._words[starts + offset]
            )
        counts = np.bincount(phrase_ids)
        phrase_starts = np.empty(len(counts), np.int64)
        phrase_starts[phrase_ids] = starts
        words = [
            self._spellings.take(self._words[phrase_starts + offset])
            for offset in range(length)
        ]
        return {
            "lang": self._names.take(self._languages[phrase_starts]),
            "phrase": pc.binary_join_element_wise(*words, " "),
            "length": pa.array(np.full(len(counts), length, np.int32)),
            "count": pa.array(counts),
        }


def _build_frequent_bigram_filter(texts: DataFrame, min_count: int) -> Sieve:
    """Build a filter that accepts every bigram seen at least `min_count` times in its language."""

    def count_bigrams(batch: pa.RecordBatch) -> dict:
        keys, counts = np.unique(_Segments(batch).joint_keys(), return_counts=True)
        return {"key": keys, "count": counts}

    bigram_counts = (
        map_slices(texts, count_bigrams, "key BIGINT, count BIGINT")
        .groupBy("key")
        .agg(*sums("count"))
    )
    return Sieve.of(
        scratch_table(bigram_counts.where(col("count") >= min_count).select("key"))
    )


def _count_longest_phrases(
    texts: DataFrame, bigram_filter: Sieve, max_words: int
) -> DataFrame:
    """Return partial counts of edges and segment suffixes, also splitting segments at rare bigrams.

    No frequent phrase contains a rare bigram, so this prunes most of the graph without changing
    the counts of frequent phrases.
    """
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bigram_filter)

    def count_phrases(batch: pa.RecordBatch) -> dict:
        segments = _Segments(batch)
        segments.joints = segments.joints[
            broadcast_filter.value.passes(segments.joint_keys())
        ]
        return segments.longest_phrases(max_words)

    return map_slices(
        texts, count_phrases, "lang STRING, phrase STRING, length INT, count BIGINT"
    )


def _weights(
    longest_phrases: DataFrame,
    max_words: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Count phrases of each length, longest first, as outgoing edge weight plus segment ends."""
    levels, prefix_counts = [], []
    for length in range(max_words, 0, -1):
        occurrences = union_all(
            longest_phrases.where(f"length = {length}"), *prefix_counts
        )
        level = materialize(occurrences.groupBy("lang", "phrase").agg(*sums("count")))
        levels.append(
            level.selectExpr("lang", "phrase", f"{length} AS length", "count")
        )
        prefix_counts = [levels[-1].withColumn("phrase", expr(_SOURCE))]
    return levels


def _compact_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Merge edges into paths at nodes where one in-edge and one out-edge carry the full count."""
    edge_sql = "struct(lang, phrase)"
    join_keys = ["lang", "phrase", "count"]
    outgoing = edges.selectExpr(
        "lang", f"{_SOURCE} AS phrase", "count", f"{edge_sql} AS node"
    )
    incoming = edges.selectExpr(
        "lang", f"{_TARGET} AS phrase", "count", f"{edge_sql} AS parent"
    )
    links = outgoing.join(nodes, join_keys, "left_semi").join(
        incoming.join(nodes, join_keys, "left_semi"), join_keys
    )
    descendants = find_forest_roots(scratch_table(links)).selectExpr(
        "root.*", "struct(depth, substring_index(node.phrase, ' ', -1) AS word) AS step"
    )
    # A path lies within one segment of one text, which bounds the size of the collected list.
    steps = descendants.groupBy("lang", "phrase").agg(
        *named(steps="sort_array(collect_list(step))")
    )
    return (
        edges.join(links.select("node.*"), ["lang", "phrase"], "left_anti")
        .join(steps, ["lang", "phrase"], "left")
        .selectExpr(
            "lang",
            "split(phrase, ' ') || coalesce(steps.word, array()) AS words",
            "count",
        )
    )


def build_phrase_graph(
    documents: DataFrame, min_count: int = 100, max_words: int = 5
) -> PhraseGraph:
    """Build the graph of phrases that occur at least `min_count` times within a `lang`.

    Each row's full `text` is counted, including overlapping occurrences and duplicate rows. A null
    language becomes `UNKNOWN_LANGUAGE`, null text is treated as empty, and other columns are
    ignored. An empty table produces an empty graph.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1 and max_words at least 2")
    spark = documents.sparkSession
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = documents.select(*named(lang=language, text=text_or_empty()))
    bigram_filter = _build_frequent_bigram_filter(texts, min_count)
    release_shuffles(spark)
    with temporary_tables(spark) as materialize:
        levels = _weights(
            materialize(_count_longest_phrases(texts, bigram_filter, max_words)),
            max_words,
            materialize,
        )
        totals = scratch_table(levels[-1].groupBy("lang").agg(*named(n="sum(count)")))
        frequent_phrases = scratch_table(
            union_all(*levels).where(col("count") >= min_count)
        )
    edges, nodes = (
        frequent_phrases.where(f"length {op} {max_words}") for op in ("=", "<")
    )
    return PhraseGraph(
        max_words, scratch_table(_compact_paths(edges, nodes)), nodes, totals
    )


def _drop_subsumed_phrases(phrases: DataFrame) -> DataFrame:
    """Return multi-word phrases, excluding those that only occur within one longer phrase.

    All intermediate phrases then share the same count, so checking one-word extensions is enough.
    """
    subphrases = phrases.selectExpr(
        "lang", f"stack(2, {_SOURCE}, {_TARGET}) AS phrase", "count"
    )
    return phrases.where("length > 1").join(
        subphrases.distinct(), subphrases.columns, "left_anti"
    )


def rank_collocations(graph: PhraseGraph, limit: int = 2_000) -> DataFrame:
    """Return the top `limit` phrases per language by `score`, then count `a`, then byte order.

    Splitting a phrase gives a prefix and a suffix with counts `l` and `r`. The split's score is
    1000 a n / (l r), rounded down: the ratio of observed to expected co-occurrences (lift), in
    thousandths. Each phrase is scored by its lowest-scoring split, with ties going to the first.
    """
    candidates = scratch_table(
        _drop_subsumed_phrases(graph.phrases()).withColumnRenamed("count", "a")
    )
    splits = scratch_table(
        join_skewed(candidates, graph.totals, "lang")
        .selectExpr("*", "explode(sequence(1, length - 1)) AS cut")
        .selectExpr(
            "*",
            "substring_index(phrase, ' ', cut) AS front",
            "substring_index(phrase, ' ', cut - length) AS back",
        )
    )
    prefix_counts = graph.nodes.selectExpr("lang", "phrase AS front", "count AS l")
    suffix_counts = graph.nodes.selectExpr("lang", "phrase AS back", "count AS r")
    with_prefix_counts = join_skewed(splits, prefix_counts, "lang", "front")
    # Use decimals because both products can overflow 64 bits.
    score_sql = "(CAST(a AS DECIMAL(19)) * n * 1000) div (CAST(l AS DECIMAL(19)) * r)"
    scored = scratch_table(
        lookup(
            with_prefix_counts,
            suffix_counts,
            "back",
            "lang",
            hot=hot_keys(splits, "back"),
        )
        .groupBy("lang", "phrase", "a", "n")
        .agg(*named(weakest=f"min(struct({score_sql} AS score, cut, l, r))"))
        .select("lang", "phrase", "a", "n", "weakest.*")
    )
    order = [desc("score"), desc("a"), "phrase"]
    return (
        with_running_aggregate(scored, "rank", "sum", "1", order=order, within=["lang"])
        .where(col("rank") <= limit)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
