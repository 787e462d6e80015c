import math

import numpy as np
import pytest

from flowtally.llm import queries
from flowtally.llm.neighbours import (
    TreeSearch,
    VantagePointTree,
    nearest_neighbours,
    recall,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = [
            (
                -float(np.cumsum(np.multiply(vectors[query_id], vector))[-1]),
                candidate_id,
            )
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        ]
        for rank, (neg_dot_product, candidate_id) in enumerate(
            sorted(candidates)[:k], 1
        ):
            yield query_id, rank, candidate_id, -neg_dot_product


def test_unrelaxed_search_is_exact_with_unequal_norms_ties_and_duplicates(spark):
    rng = np.random.default_rng(3)
    points = np.vstack(
        [
            rng.normal(size=(300, 4)) * rng.lognormal(size=(300, 1)),
            rng.integers(1, 4, (100, 4)),
            np.tile([3.1, -2.7, 0.3, 5.9], (200, 1)),
        ]
    )
    vectors = dict(zip(rng.permutation(600).tolist(), points.tolist()))
    df = table(spark, vectors.items())
    size_options = {"shard_bytes": 200 * 32, "block_size": 25, "leaf_size": 4}
    result_df = nearest_neighbours(
        df, df.where("vec_id < 60"), 7, relaxation=1, **size_options
    )
    assert_rows_equal(result_df, brute_force_neighbours(vectors, range(60), 7))


@pytest.mark.parametrize("norms", ["lognormal", "one long"])
def test_default_is_exact_and_relaxed_search_has_high_recall_with_unequal_norms(
    spark, norms
):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(2000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if norms == "lognormal":
        points *= rng.lognormal(sigma=0.5, size=(2000, 1))
    else:
        points[-1] *= 3
    vectors = dict(enumerate(points.tolist()))
    df = table(spark, vectors.items())
    result_df = nearest_neighbours(df, df.where("vec_id < 20"))
    expected = list(brute_force_neighbours(vectors, range(20), 20))
    assert recall(result_df, spark.createDataFrame(expected, result_df.schema)) == 1
    assert_rows_equal(result_df, expected)
    assert (
        recall(nearest_neighbours(df, df.where("vec_id < 20"), relaxation=2), result_df)
        >= 0.9
    )


def test_pruning_and_relaxation_each_reduce_comparisons():
    points = np.random.default_rng(4).normal(size=(4000, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids = np.arange(len(points))
    tree = VantagePointTree(ids, points, leaf_size=16)
    exact, relaxed = (
        TreeSearch(tree, ids[:100], points[:100], 10, factor) for factor in (1, 2)
    )
    assert (exact.rows == np.argsort(-points[:100] @ points.T)[:, 1:11]).all()
    assert relaxed.compared < 0.6 * exact.compared < 0.6 * 0.3 * 100 * 4000
    assert np.mean([len({*a} & {*b}) for a, b in zip(exact.rows, relaxed.rows)]) >= 9


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0, 5.0]),
        (4, [9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [7.0, 7.0])]
    )
    result_df = nearest_neighbours(df, df.where("vec_id IS DISTINCT FROM 3"))
    assert_rows_equal(
        result_df, [(1, 1, 2, 2.0), (1, 2, 3, -1.0), (2, 1, 3, 3.0), (2, 2, 1, 2.0)]
    )


def test_handles_empty_inputs_and_rejects_invalid_relaxation(spark):
    empty_df = table(spark, [])
    single_df = table(spark, [(1, [1.0])])
    for vectors_df, query_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert_rows_equal(nearest_neighbours(vectors_df, query_df), [])
    with pytest.raises(ValueError):
        nearest_neighbours(single_df, single_df, relaxation=0.5)


def test_recall_on_sample_data(spark, sample_dir):
    df = queries.read_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = dict(df.collect())
    result_df = queries.embedding_neighbours(spark, sample_dir)
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(result_df, spark.createDataFrame(list(expected), result_df.schema))
        >= 0.9
    )
