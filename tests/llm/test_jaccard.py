from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtally.llm import jaccard, queries, shingle_order
from flowtally.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
    suffix_bound,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    apply_random_edits,
    prose,
    shingles_of,
)
from tests.support import assert_rows_equal


def brute_force_links(texts, threshold_pct=75, width=5):
    shingle_sets = [shingles_of(text, width) for text in texts]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            yield a, b, intersection_size / union_size


def brute_force_components(texts, threshold_pct=75, width=5):
    labels = list(range(len(texts)))
    for a, b, _ in brute_force_links(texts, threshold_pct, width):
        min_label, max_label = sorted((labels[a], labels[b]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (i, len(shingles_of(text, width)), labels[i]) for i, text in enumerate(texts)
    ]


def generate_overlapping_texts():
    rng = Random(5)
    base_text = prose(rng, 100)
    shared_prefix = prose(rng, 60)
    chain_words = prose(rng, 300).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text] * 40,
        *(apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(300)),
        *(f"{shared_prefix} {prose(rng, rng.randint(1, 30))}" for _ in range(60)),
        # A chain of sliding windows in which only adjacent ones meet the similarity threshold.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 12)),
        # One pair exactly at the threshold, and one just below it.
        *(" ".join(f"a{n}" for n in range(length)) for length in (79, 104)),
        *(" ".join(f"b{n}" for n in range(length)) for length in (78, 104)),
        long_text := prose(rng, 60_000),
        apply_random_edits(rng, long_text, 500),
    ]
    rng.shuffle(texts)
    return texts


def generate_dense_texts():
    """Generate short texts from a small vocabulary, so that many pairs fall near any threshold."""
    rng = Random(6)
    return [prose(rng, rng.randint(4, 16), 24) for _ in range(250)]


@pytest.mark.usefixtures("large_cluster_plans")
def test_components_match_brute_force_with_high_frequency_shingles(spark, monkeypatch):
    monkeypatch.setattr(shingle_order, "_CROWD", 50)
    monkeypatch.setattr(shingle_order, "_SHINGLES_PER_TASK", 30_000)
    texts = generate_overlapping_texts()
    components_df = similarity_components(make_corpus_df(spark, enumerate(texts)))
    assert_rows_equal(components_df, brute_force_components(texts))


def test_components_include_edges_between_non_hub_nodes(spark):
    texts = generate_dense_texts()
    components_df = similarity_components(
        make_corpus_df(spark, enumerate(texts)), threshold=0.65, width=1
    )
    assert_rows_equal(components_df, brute_force_components(texts, 65, 1))


def test_similarity_join_returns_each_pair_once(spark):
    texts = generate_dense_texts()
    result = find_similar_pairs(
        make_corpus_df(spark, enumerate(texts)), threshold=0.55, width=1
    )
    set_id_by_doc = dict(result.members.select("doc_id", "set_id").collect())
    expected = {
        (*sorted((set_id_by_doc[a], set_id_by_doc[b])), similarity)
        for a, b, similarity in brute_force_links(texts, 55, 1)
        if similarity < 1
    }
    assert len(expected) > 50
    assert_rows_equal(result.links, expected)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplication_keeps_one_unmodified_row_per_group(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(jaccard, "_MAX_BROADCAST_ROWS", broadcast_rows)
    text = prose(Random(7), 80)
    expected = [
        (3, text),
        (4, None),
        (5, None),
        (6, " "),
        (7, "b"),
        (None, "only unnamed"),
    ]
    duplicates = [
        (3, text),
        (9, f"{text} more"),
        (None, text.upper()),
        (7, text),
        (8, "B"),
    ]
    assert_rows_equal(
        drop_near_duplicates(make_corpus_df(spark, duplicates + expected)),
        make_corpus_df(spark, expected).collect(),
    )


def test_tables_without_shingles(spark):
    assert_rows_equal(similarity_components(make_corpus_df(spark, [])), [])
    blank_df = make_corpus_df(spark, [(1, None), (2, ""), (None, "")])
    assert_rows_equal(
        similarity_components(blank_df), [(1, 0, 1), (2, 0, 2), (None, 0, None)]
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.sets(st.integers(0, 80)), st.sets(st.integers(0, 80)))
def test_suffix_bound_never_underestimates_overlap(left, right):
    bound = suffix_bound(np.array(sorted(left)), np.array(sorted(right)))
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    documents = (
        queries.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    )
    expected = [
        (documents[index].doc_id, num_shingles, documents[root_index].doc_id)
        for index, num_shingles, root_index in brute_force_components(
            [row.text for row in documents]
        )
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("bare_templates", [0, 1])
def test_pages_sharing_only_a_template_are_not_paired(spark, bare_templates):
    rng = Random(8)
    template = prose(rng, 84)
    texts = [f"{template} {prose(rng, 20, 10**9)}" for _ in range(2000)]
    corpus_df = make_corpus_df(spark, enumerate(texts + [template] * bare_templates))
    prefix_join = jaccard._PrefixJoin(corpus_df, 0.75, 5)
    prefixes_df = prefix_join.prefixes.selectExpr("*", "set_id AS label")
    (num_copies,) = (
        prefix_join._contested(prefixes_df)
        .selectExpr("coalesce(sum(reach), 0)")
        .first()
    )
    assert num_copies <= 7 * len(texts) * bare_templates
    assert prefix_join.pairs_across(prefixes_df).count() == len(texts) * bare_templates
