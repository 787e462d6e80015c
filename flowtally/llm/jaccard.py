"""Exact Jaccard similarity self-join on word shingles, and clustering of near-duplicate documents.

With shingles sorted by ascending frequency, two similar sets must share a token within a short
prefix of each. Sets are joined on these prefix tokens, and candidate pairs that pass the length,
positional and suffix filters are verified once (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008).

Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle width
yields one shingle. A null or blank text yields none and never matches. Only `doc_id` and `text`
are read, each row is treated as a separate document, and empty input gives empty results. Sets and
shingles are compared by their 64-bit and 48-bit hashes, respectively.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr

from flowtally.functions.columns import named
from flowtally.llm.shingle_order import TOKEN_FREQUENCY, OrderedSets, order_shingles
from flowtally.llm.words import Ragged
from flowtally.operators.graphs import connected_components
from flowtally.operators.joins import hot_keys, join_skewed
from flowtally.sources.scratch import scratch_table, scratch_table_with_metrics

_SETS_PER_SHARD = 128
_SUFFIX_PIECES = 16
_MAX_BROADCAST_ROWS = 2_000_000

# To limit skew, shard the sets containing a frequent token and replicate the other side of the join.
_SHARD_COUNT_SQL = f"ceil({TOKEN_FREQUENCY} / {_SETS_PER_SHARD})"
_EXPLODE_SHARDS_SQL = f"explode(sequence(0L, {_SHARD_COUNT_SQL} - 1)) AS shard"


@dataclass(frozen=True)
class SimilarPairs:
    """Result of a similarity join, with identical shingle sets deduplicated.

    `members` has each row's (`doc_id`, `set_id`, `n_shingles`). `links` has one (`set_id`,
    `other_id`, `jaccard`) row for each pair of distinct sets that meets the threshold.
    """

    members: DataFrame
    links: DataFrame


def _overlap(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def suffix_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted sets by splitting both at a few pivots."""
    pivots = left[:: len(left) // _SUFFIX_PIECES + 1]
    segment_sizes = [
        np.diff(side.searchsorted(pivots), append=len(side)) for side in (left, right)
    ]
    return int(np.minimum(*segment_sizes).sum())


def _overlap_with_suffix_filter(
    left: np.ndarray, right: np.ndarray, needed: int
) -> int:
    """Return the overlap of two sorted sets, or 0 if the filters show it cannot reach `needed`."""
    if min(len(left), len(right)) < needed:
        return 0
    left_split = len(left) - needed + 1
    right_split = right.searchsorted(left[left_split - 1], side="right")
    prefix_overlap = _overlap(left[:left_split], right[:right_split])
    if prefix_overlap + suffix_bound(left[left_split:], right[right_split:]) < needed:
        return 0
    return prefix_overlap + _overlap(left[left_split:], right[right_split:])


class _PrefixJoin:
    """Finds and verifies candidate pairs (`set_id`, `other_id`) among a corpus's ordered sets."""

    def __init__(self, documents: DataFrame, threshold: float, width: int):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError("the threshold must be in (0, 1] and the width at least 1")
        self._ratio = Fraction(threshold).limit_denominator(10**6)
        min_overlap = self._times_threshold("n_shingles")
        self.ordered: OrderedSets = order_shingles(
            documents, width, keep=f"size(tokens) >= {min_overlap}"
        )
        self.prefixes = self.ordered.sets.selectExpr(
            "set_id",
            "n_shingles",
            "size(tokens) AS n_shared",
            f"slice(tokens, 1, size(tokens) - {min_overlap} + 1) AS prefix",
        )

    def _times_threshold(self, count: str) -> str:
        """Return a SQL expression for the threshold times `count`, rounded up."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return f"((({count}) * {numerator} + {denominator - 1}) div {denominator})"

    def _suffices(self, overlap: str) -> str:
        return f"{overlap} >= {self._times_threshold(f'n_shingles + other_size - ({overlap})')}"

    def _may_link(self) -> str:
        """Return SQL for the length filter and the positional filter at the first shared token."""
        min_size = self._times_threshold("greatest(n_shingles, other_size)")
        positional_filter = self._suffices("least(rest, other_rest)")
        return f"least(n_shingles, other_size) >= {min_size} AND {positional_filter}"

    @staticmethod
    def _postings(prefixes: DataFrame) -> DataFrame:
        """Return one row per prefix `token`, with `rest` counting the tokens from there onward."""
        return (
            prefixes.selectExpr("*", "posexplode(prefix) AS (place, token)")
            .selectExpr(
                "*",
                "n_shared - place AS rest",
                f"pmod(set_id, {_SHARD_COUNT_SQL}) AS shard",
            )
            .drop("prefix", "place", "n_shared")
        )

    def pairs_with_hubs(self) -> DataFrame:
        """Pair the sets sharing a prefix token with its hub, the set with the lowest share of rarer tokens.

        This yields at most one pair per posting and connects most of a near-duplicate cluster.
        """
        postings = self._postings(self.prefixes)
        hub_expr = "max(struct(rest / n_shingles AS share, set_id, n_shingles, rest))"
        hubs = (
            postings.groupBy("token")
            .agg(*named(hub=hub_expr, holders="count(*)"))
            .where("holders > 1")
            .selectExpr(
                "token",
                _EXPLODE_SHARDS_SQL,
                "hub.set_id AS other_id",
                "hub.n_shingles AS other_size",
                "hub.rest AS other_rest",
            )
        )
        return (
            postings.join(hubs, ["token", "shard"])
            .where(f"set_id != other_id AND {self._may_link()}")
            .select(
                *named(
                    set_id="least(set_id, other_id)",
                    other_id="greatest(set_id, other_id)",
                )
            )
            .distinct()
        )

    def _contested(self, labelled_prefixes: DataFrame) -> DataFrame:
        """Return the postings that may pass the positional filter against a different `label`.

        In the smaller set of such a pair, the token is *early*: enough tokens remain to match a set
        of the same size. Late postings of a token, such as those of pages that only share a
        template, therefore never need to be compared with each other. Their `shard` numbers follow
        those of the early postings, and `reach` is the number of shards a posting must probe.
        """
        is_early = (
            f"rest >= {self._times_threshold('2 * n_shingles - rest')} AS is_early"
        )
        postings = self._postings(labelled_prefixes).selectExpr("*", is_early)
        label_aggs = named(
            holders="count(*)",
            early="count_if(is_early)",
            other_size="min(if(is_early, n_shingles, NULL))",
            other_rest="max(if(is_early, rest, NULL))",
        )
        token_aggs = named(
            labels="count(*)",
            main_label="max_by(label, holders)",
            early_shards=f"ceil(sum(early) / {_SETS_PER_SHARD})",
            late_shards=f"ceil(sum(holders - early) / {_SETS_PER_SHARD})",
            other_size="min(other_size)",
            other_rest="max(other_rest)",
        )
        token_stats = (
            postings.groupBy("token", "label")
            .agg(*label_aggs)
            .groupBy("token")
            .agg(*token_aggs)
        )
        # Materialize so that a retried task cannot break a tie between labels differently.
        token_stats = scratch_table(
            token_stats.where("labels > 1 AND early_shards > 0")
        )
        shard_expr = "if(is_early, pmod(set_id, early_shards), early_shards + pmod(set_id, late_shards))"
        return scratch_table(
            postings.join(
                token_stats.selectExpr("*", _EXPLODE_SHARDS_SQL), ["token", "shard"]
            )
            .where(f"is_early OR {self._suffices('least(rest, other_rest)')}")
            .selectExpr(
                "token",
                "set_id",
                "n_shingles",
                "rest",
                "label",
                "main_label",
                f"{shard_expr} AS shard",
                "early_shards + if(is_early, late_shards, 0) AS reach",
            )
        )

    def pairs_across(self, labelled_prefixes: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets have different `label`s.

        A token's most common label is excluded from the probe side, so pairs within that label are
        never generated.
        """
        postings = self._contested(labelled_prefixes)
        probes = postings.where("label != main_label").selectExpr(
            "token",
            "explode(sequence(0L, reach - 1)) AS shard",
            "set_id AS other_id",
            "n_shingles AS other_size",
            "rest AS other_rest",
            "label AS other_label",
        )
        return (
            postings.join(probes, ["token", "shard"])
            .where(
                f"(label = main_label OR label < other_label) AND {self._may_link()}"
            )
            .selectExpr(
                "least(set_id, other_id) AS set_id",
                "greatest(set_id, other_id) AS other_id",
                "least(n_shingles, other_size) AS n_shingles",
                "greatest(n_shingles, other_size) AS other_size",
                "least(rest, other_rest) AS rest",
            )
            .groupBy("set_id", "other_id", "n_shingles", "other_size")
            # Reapply the positional filter: matches so far plus all tokens after the last match.
            .agg(*named(most="count(*) + min(rest) - 1"))
            .where(self._suffices("most"))
            .select("set_id", "other_id")
        )

    def verify(self, materialized_pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their `jaccard` similarity."""
        numerator, denominator = self._ratio.as_integer_ratio()

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                total_sizes = (
                    batch["n_shingles"].to_numpy() + batch["other_size"].to_numpy()
                )
                min_overlap = -(total_sizes * -numerator // (numerator + denominator))
                token_lists = (
                    Ragged.from_arrow(batch[name]).lists()
                    for name in ("tokens", "others")
                )
                overlap = np.fromiter(
                    map(_overlap_with_suffix_filter, *token_lists, min_overlap),
                    np.int64,
                )
                jaccard = pa.array(overlap / (total_sizes - overlap))
                scored = batch.select(["set_id", "other_id"]).append_column(
                    "jaccard", jaccard
                )
                yield scored.filter(overlap >= min_overlap)

        sets = self.ordered.sets
        other_sets = sets.select(
            *named(other_id="set_id", other_size="n_shingles", others="tokens")
        )
        # Detect skewed keys on the narrow pairs, before the token arrays are joined in.
        skewed_keys = hot_keys(materialized_pairs, "other_id")
        with_tokens = join_skewed(materialized_pairs, sets, "set_id", how="inner")
        return join_skewed(
            with_tokens, other_sets, "other_id", how="inner", hot=skewed_keys
        ).mapInArrow(verify_batches, "set_id BIGINT, other_id BIGINT, jaccard DOUBLE")


def find_similar_pairs(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> SimilarPairs:
    """Find all pairs of shingle sets that meet the similarity threshold.

    Near-duplicates produce many pairs; `similarity_components` avoids enumerating them.
    """
    join = _PrefixJoin(documents, threshold, width)
    candidates = join.pairs_across(join.prefixes.withColumn("label", col("set_id")))
    members = join.ordered.members.drop("text_hash")
    return SimilarPairs(members, join.verify(scratch_table(candidates)))


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its component id, if it has one."""
    mapping = components.selectExpr(f"node AS {column}", "component")
    joined = join_skewed(df, mapping, column)
    return joined.withColumn(column, coalesce("component", column)).drop("component")


def _assign_groups(documents: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `n_shingles` and its component's minimum row as `first`.

    Verified hub pairs form provisional components. All remaining candidates between different
    components are then verified, so the only pairs skipped are those already known to be connected.
    """
    join = _PrefixJoin(documents, threshold, width)
    edge_cols = named(src="set_id", dst="other_id")
    initial_label = named(label="set_id")

    hub_pairs = scratch_table(join.pairs_with_hubs())
    components = connected_components(join.verify(hub_pairs).select(*edge_cols))
    labelled_prefixes = scratch_table(
        _relabel(join.prefixes.select("*", *initial_label), "label", components)
    )
    remaining_pairs, metrics = scratch_table_with_metrics(
        join.pairs_across(labelled_prefixes).join(
            hub_pairs, ["set_id", "other_id"], "left_anti"
        ),
        pairs="count(*)",
    )
    members = scratch_table(
        _relabel(join.ordered.members.select("*", *initial_label), "label", components)
    )
    if metrics["pairs"]:
        cross_edges = scratch_table(join.verify(remaining_pairs).select(*edge_cols))
        merged = connected_components(
            _relabel(_relabel(cross_edges, "src", components), "dst", components)
        )
        members = scratch_table(_relabel(members, "label", merged))

    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
    representatives = members.groupBy("label").agg(*named(first=f"min({sort_key})"))
    return join_skewed(members, representatives, "label").selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        f"if(n_shingles = 0, {sort_key}, first) AS first",
    )


def similarity_components(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its component.

    Rows with null ids are matched normally; a component of only such rows has a null `component_id`.
    """
    members = _assign_groups(documents, threshold, width)
    return members.selectExpr("doc_id", "n_shingles", "first.doc_id AS component_id")


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, with its columns unchanged.

    Rows with the same id and text are deduplicated. Texts are only shuffled if there are more
    than `_MAX_BROADCAST_ROWS` duplicates.
    """
    is_representative = "doc_id <=> first.doc_id AND text_hash = first.text_hash"
    duplicate_keys, metrics = scratch_table_with_metrics(
        _assign_groups(documents, threshold, width)
        .groupBy("doc_id", "text_hash")
        .agg(*named(stays=f"bool_or({is_representative})", copies="count(*)"))
        .where("NOT stays OR copies > 1"),
        keys="count(*)",
        repeated="count_if(stays)",
    )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast(keys) if metrics["keys"] <= _MAX_BROADCAST_ROWS else keys
        join_condition = (
            "rows.doc_id <=> keys.doc_id AND xxhash64(rows.text) = keys.text_hash"
        )
        return documents.alias("rows").join(
            keys.alias("keys"), expr(join_condition), how
        )

    unique_docs = filter_by_keys(duplicate_keys, "left_anti")
    if not metrics["repeated"]:
        return unique_docs
    exact_duplicates = filter_by_keys(duplicate_keys.where("stays"), "left_semi")
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))
