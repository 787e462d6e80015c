from random import Random

import pytest
from pyspark.sql.functions import concat, lit, regexp_replace

from flowtally.llm.fingerprints import (
    fingerprint_to_hex,
    containment,
    fingerprint,
    fingerprint_similarity,
    merge,
    resemblance,
    sketch,
    with_sketch,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    apply_random_edits,
    prose,
    shingles_of,
)
from tests.support import get_query_plan


def evaluate_pairs(spark, pairs, *columns):
    return spark.createDataFrame(pairs, "a STRING, b STRING").select(*columns).collect()


def test_unsampled_sketches_give_exact_containment_and_resemblance(spark):
    rng = Random(9)
    text = prose(rng, 200)
    pairs = [(text, apply_random_edits(rng, text, 9)), (text[:300], text)]
    pairs += zip(EDGE_CASE_TEXTS[3:], EDGE_CASE_TEXTS[4:])
    a, b = sketch("a", 1), sketch("b", 1)
    for pair, actual in zip(
        pairs, evaluate_pairs(spark, pairs, containment(a, b), resemblance(a, b))
    ):
        left, right = map(shingles_of, pair)
        assert actual == (
            len(left & right) / len(left),
            len(left & right) / len(left | right),
        )


def test_sketch_contains_exactly_the_hashes_below_sampling_threshold(spark):
    pairs = [(prose(Random(length), length), "") for length in (*range(1, 20), 4000)]
    for all_hashes, sampled_hashes in evaluate_pairs(
        spark, pairs, sketch("a", 1), sketch("a")
    ):
        assert sampled_hashes == [value for value in all_hashes if value < 2**63 / 8]
    assert len(sampled_hashes) == pytest.approx(500, rel=0.2)


def test_containment_detects_excerpt_in_long_text(spark):
    rng = Random(11)
    excerpt = prose(rng, 600)
    unrelated = prose(rng, 600)
    long_text = f"{prose(rng, 150_000)} {excerpt}"
    pairs = [
        (excerpt, long_text),
        (f"{excerpt} {unrelated}", long_text),
        (unrelated, long_text),
    ]
    a, b = sketch("a"), sketch("b")
    containment_scores, resemblance_scores = zip(
        *evaluate_pairs(spark, pairs, containment(a, b), resemblance(a, b))
    )
    assert containment_scores == (1, pytest.approx(0.5, abs=0.12), 0)
    assert max(resemblance_scores) < 0.01


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    pairs = []
    for length in (6, 7, 8, 900):
        words = prose(Random(length), length).split()
        pairs.append(
            (" ".join(words[: length // 2 + 2]), " ".join(words[length // 2 - 2 :]))
        )
    full_text = concat("a", lit(" "), regexp_replace("b", r"^(\S+ ){4}", ""))
    for fraction in (0.125, 0.01):
        merged = merge(sketch("a"), sketch("b"), fraction)
        assert all(
            row[0]
            for row in evaluate_pairs(
                spark, pairs, merged == sketch(full_text, fraction)
            )
        )


def test_edge_case_rows(spark):
    sketched_df = with_sketch(
        make_corpus_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    hex_values = [
        row[0]
        for row in sketched_df.select(fingerprint_to_hex(fingerprint("text"))).collect()
    ]
    assert hex_values[: len(EDGE_CASE_TEXTS)] == hex_values[len(EDGE_CASE_TEXTS) :]
    assert (
        hex_values[0]
        == hex_values[1]
        == hex_values[2]
        != hex_values[3]
        != hex_values[4]
        == hex_values[5]
    )
    assert [len(value) // 16 - 1 for value in hex_values] == [
        len(row.sketch) for row in sketched_df.collect()
    ]
    assert "EvalPython" not in get_query_plan(sketched_df)
    assert with_sketch(make_corpus_df(spark, [])).collect() == []


def test_empty_texts_are_similar_only_to_each_other(spark):
    pairs = [(None, " "), ("", "x"), ("x", ""), ("x", "X "), ("x", "y")]
    actual = evaluate_pairs(
        spark, pairs, fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    )
    assert actual == [(1,), (0,), (0,), (1,), (0,)]


def test_containment_of_short_excerpt_is_one_or_null(spark):
    words = prose(Random(12), 1000).split()
    pairs = [
        (" ".join(words[start : start + 10]), " ".join(words))
        for start in range(0, 990, 10)
    ]
    actual = evaluate_pairs(spark, pairs, containment(sketch("a"), sketch("b")))
    assert {score for (score,) in actual} == {1, None}
