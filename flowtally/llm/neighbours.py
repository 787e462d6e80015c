"""Maximum inner product search (MIPS) over sharded vectors, using vantage-point trees.

An extra coordinate maps each tree's vectors onto a sphere, where a larger inner product means a
smaller distance (Bachrach et al., 2014), so the triangle inequality can prune subtrees
(Yianilos, 1993). Pruning works best when norms are similar, so each shard builds one tree per
norm band (Yan et al., 2018).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from flowtally.llm.tasks import iter_and_release_memory, ship_package
from flowtally.operators.ordering import top_k_per_group

# Relative tolerances that prevent floating-point error from pruning tied candidates.
_PRODUCT_MARGIN = 1e-12
_DISTANCE_MARGIN = 1e-6

# Maximum ratio between the largest and smallest norm in a band.
_BAND_RATIO = 1.25
# Minimum number of vectors per shard when adding shards to increase parallelism.
_MIN_SHARD_SIZE = 4_096

_TASK_ORDER = ("width", "shard", "is_query")


@dataclass(frozen=True)
class _Split:
    """Internal tree node that splits points at distance `radius` from `vantage`.

    Each child is either another split or a leaf array of row indices.
    """

    vantage: np.ndarray
    radius: float
    inside: "_Split | np.ndarray"
    outside: "_Split | np.ndarray"


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class VantagePointTree:
    """Vector index that is most efficient when the vectors have similar norms."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self.ids, self.vectors = ids, vectors
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self.longest = norms.max()
        extra_coord = np.sqrt(1 - (norms / self.longest) ** 2)
        self._points = np.column_stack([vectors / self.longest, extra_coord])
        self.root = self._grow(np.arange(len(ids)), leaf_size)

    def _grow(self, rows: np.ndarray, leaf_size: int) -> _Split | np.ndarray:
        if len(rows) <= leaf_size:
            return rows
        # Use the point farthest from the parent's vantage point: boundary points split best.
        vantage = self._points[rows[-1]]
        distances = _chord_distance(self._points[rows] @ vantage)
        order = np.argsort(distances, kind="stable")
        mid = len(rows) // 2
        inside, outside = (
            self._grow(rows[side], leaf_size) for side in np.split(order, [mid])
        )
        return _Split(vantage, distances[order[mid]], inside, outside)


class TreeSearch:
    """Batched top-`k` search of one tree, with results in `rows` and `scores`.

    `compared` counts the query-vector pairs that were not pruned.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._ids = ids
        self._queries = queries
        self._k, self._relaxation = k, relaxation
        self._norms = np.hypot.reduce(queries, axis=1, initial=0)
        self._ceilings = self._norms * tree.longest
        self.scores = np.full((len(ids), k), -np.inf)
        self.rows = np.full((len(ids), k), -1)
        self.compared = 0
        self._home = np.empty(len(ids), int)
        query_idx = np.arange(len(ids))
        self._visit_home(tree.root, query_idx)
        self._visit_others(tree.root, query_idx, np.zeros(len(ids)))

    def _beyond(self, node: _Split, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's signed distance to the node's boundary (negative inside)."""
        return (
            _chord_distance(
                self._queries[query_idx] @ node.vantage[:-1] / self._norms[query_idx]
            )
            - node.radius
        )

    def _visit_home(self, node: _Split | np.ndarray, query_idx: np.ndarray) -> None:
        """Search the leaf containing each query to get an initial pruning radius."""
        if isinstance(node, _Split):
            is_inside = self._beyond(node, query_idx) < 0
            self._visit_home(node.inside, query_idx[is_inside])
            self._visit_home(node.outside, query_idx[~is_inside])
        else:
            self._home[query_idx] = node[0]
            self._scan(node, query_idx)

    def _visit_others(
        self, node: _Split | np.ndarray, query_idx: np.ndarray, min_dist: np.ndarray
    ) -> None:
        """Search a subtree's remaining leaves, pruning on the distance lower bound `min_dist`."""
        search_radius = (
            _chord_distance(self.scores[query_idx, -1] / self._ceilings[query_idx])
            + _DISTANCE_MARGIN
        )
        in_range = min_dist * self._relaxation <= search_radius
        query_idx = query_idx[in_range]
        min_dist = min_dist[in_range]
        if not isinstance(node, _Split):
            self._scan(node, query_idx[self._home[query_idx] != node[0]])
        elif len(query_idx):
            signed_dist = self._beyond(node, query_idx)
            self._visit_others(
                node.inside, query_idx, np.maximum(min_dist, signed_dist)
            )
            self._visit_others(
                node.outside, query_idx, np.maximum(min_dist, -signed_dist)
            )

    def _scan(self, leaf: np.ndarray, query_idx: np.ndarray) -> None:
        tree, k = self._tree, self._k
        self.compared += len(query_idx) * len(leaf)
        not_self = self._ids[query_idx, None] != tree.ids[leaf]
        approx_scores = np.where(
            not_self, self._queries[query_idx] @ tree.vectors[leaf].T, -np.inf
        )
        threshold = np.partition(
            np.hstack([approx_scores, self.scores[query_idx]]), -k, axis=1
        )[:, -k]
        threshold -= _PRODUCT_MARGIN * self._ceilings[query_idx]
        query_pos, leaf_pos = np.nonzero(
            not_self & (approx_scores >= threshold[:, None])
        )
        query_rows = query_idx[query_pos]
        rows = leaf[leaf_pos]
        # Sum in coordinate order, unlike a matrix product, so that identical vectors tie exactly.
        scores = np.cumsum(self._queries[query_rows] * tree.vectors[rows], axis=1)[
            :, -1
        ]

        updated = np.unique(query_rows)
        query_rows = np.concatenate([query_rows, np.repeat(updated, k)])
        rows = np.concatenate([rows, self.rows[updated].ravel()])
        scores = np.concatenate([scores, self.scores[updated].ravel()])
        order = np.lexsort((tree.ids[rows], -scores, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], updated)[:, None] + np.arange(k)
        ]
        self.rows[updated], self.scores[updated] = rows[top_k], scores[top_k]


class ShardIndex:
    """Top-`k` index for one shard, with one tree per norm band in descending norm order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, leaf_size: int):
        # Duplicate vectors tie, so keep only the k + 1 smallest ids (one may be the query itself).
        vector_bytes = pd.Series(map(bytes, vectors))
        rows = np.flatnonzero(vector_bytes.groupby(vector_bytes).cumcount() <= k)
        log_norms = np.log(np.hypot.reduce(vectors[rows], axis=1, initial=0))
        bands = (log_norms.max() - log_norms) // math.log(_BAND_RATIO)
        rows_by_band = (rows[bands == band] for band in np.unique(bands))
        self._trees = [
            VantagePointTree(ids[idx], vectors[idx], leaf_size) for idx in rows_by_band
        ]
        self._k = k

    def search(
        self, ids: np.ndarray, queries: np.ndarray, relaxation: float
    ) -> pa.RecordBatch:
        """Return each query's top `k` matches in this shard.

        A query stops at the first band whose norms are too small to reach its k-th best score.
        """
        shape = (len(ids), self._k)
        norms = np.hypot.reduce(queries, axis=1, initial=0)
        scores = np.full(shape, -np.inf)
        matches = np.zeros(shape, np.int64)
        for tree in self._trees:
            query_idx = np.flatnonzero(
                norms * tree.longest * (1 + _PRODUCT_MARGIN) >= scores[:, -1]
            )
            if not len(query_idx):
                break
            result = TreeSearch(
                tree, ids[query_idx], queries[query_idx], self._k, relaxation
            )
            all_scores = np.hstack([scores[query_idx], result.scores])
            all_matches = np.hstack([matches[query_idx], tree.ids[result.rows]])
            top_k = np.lexsort((all_matches, -all_scores))[:, : self._k]
            scores[query_idx] = np.take_along_axis(all_scores, top_k, axis=1)
            matches[query_idx] = np.take_along_axis(all_matches, top_k, axis=1)
        valid = np.nonzero(scores > -np.inf)
        columns = {
            "query_id": ids[valid[0]],
            "vec_id": matches[valid],
            "score": scores[valid],
        }
        return pa.record_batch(columns)


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches where the `_TASK_ORDER` key changes, yielding (key, slice) pairs."""
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in _TASK_ORDER])
        boundaries = 1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(keys[start]), batch[start:end]


def _to_embedding_matrix(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique ids and the lexicographically largest vector for each."""
    ids = rows["vec_id"].to_numpy()
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(ids), -1)
    )
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = np.lexsort((*-vectors.T[::-1], ids)) if has_duplicates else np.argsort(ids)
    ids, first_idx = np.unique(ids[order], return_index=True)
    return ids, vectors[order[first_idx]]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "x IS NOT NULL AND abs(x) < double('inf')"
    return df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS width"
    ).where(
        f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite})"
        " AND exists(embedding, x -> x != 0)"
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    relaxation: float = 1.0,
    shard_bytes: int = 32 * 2**20,
    block_size: int = 8_192,
    leaf_size: int = 256,
) -> DataFrame:
    """Find each query's top `k` vectors by inner product, excluding self-matches.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Returns (`query_id`,
    `rank`, `vec_id`, `score`) with exact scores and ties broken by id. A subtree is pruned when
    `relaxation` times its distance lower bound exceeds the current k-th best distance. A value
    of 1 gives exact search; higher values trade recall for speed.

    Each vector is shuffled and indexed once. A task holds one shard of about `shard_bytes` (as
    doubles) and streams all queries through it in batches of `block_size`. Vectors are
    hash-partitioned by id, so duplicate embeddings do not cause skew.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite component. Vectors of different dimensions are never compared, repeated ids are
    deduplicated, and an empty input produces no rows.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    ship_package(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id", "width")
        .agg(F.max("embedding").alias("embedding"))
    )
    n_vectors, total_bytes = vectors.selectExpr(
        "count(*)", "8 * coalesce(sum(width), 0)"
    ).first()
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        n_vectors // _MIN_SHARD_SIZE,
    )
    n_shards = max(1, parallelism, math.ceil(total_bytes / shard_bytes))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_shard, index = None, None
        for (*shard, is_query), group in groupby(
            _group_sorted_batches(batches), key=lambda item: item[0]
        ):
            chunks = (chunk for _, chunk in group)
            if not is_query:
                ids, embeddings = _to_embedding_matrix(pa.Table.from_batches(chunks))
                indexed_shard = shard
                index = ShardIndex(ids, embeddings, k, leaf_size)
            elif shard == indexed_shard:
                for chunk in chunks:
                    for start in range(0, len(chunk), block_size):
                        yield index.search(
                            *_to_embedding_matrix(chunk[start : start + block_size]),
                            relaxation,
                        )

    shard_expr = f"int(pmod(xxhash64(vec_id), {n_shards}))"
    all_shards_expr = f"explode(sequence(0, {n_shards - 1}))"
    sharded_vectors = vectors.selectExpr("*", f"{shard_expr} AS shard", "0 AS is_query")
    replicated_queries = queries.selectExpr(
        "*", f"{all_shards_expr} AS shard", "1 AS is_query"
    )
    shard_results = (
        sharded_vectors.unionByName(replicated_queries)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(*_TASK_ORDER)
        .mapInArrow(
            lambda batches: iter_and_release_memory(search_partition(batches)),
            "query_id BIGINT, vec_id BIGINT, score DOUBLE",
        )
    )
    top_k = top_k_per_group(shard_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.selectExpr("query_id", "int(position) AS rank", "vec_id", "score")


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved (1 if there are none), for tuning."""
    n_expected = ground_truth.count()
    hits = ground_truth.join(retrieved, ["query_id", "vec_id"], "left_semi")
    return hits.count() / n_expected if n_expected else 1.0
