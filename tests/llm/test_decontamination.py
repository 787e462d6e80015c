"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtally.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    find_contamination,
)
from flowtally.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    lowercase_ascii,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan

QUESTION = "Which río runs through the old town of Ombrelle, and where does it end?"


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def brute_force_overlap(text, items, window_size):
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_normalized_words(item)
        width = min(window_size, len(item))
        ngrams = {
            item[start : start + width] for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def assert_overlap(actual, text, items, window_size):
    hit_positions = [
        i
        for span in actual["spans"]
        for i in range(span["start_word"], span["end_word"])
    ]
    assert (
        actual["n_words"],
        hit_positions,
        actual["item_ids"],
    ) == brute_force_overlap(text, items, window_size)
    assert actual["n_hit"] == len(hit_positions)
    words = split_normalized_words(text)
    encoded = (text or "").encode()
    for span in actual["spans"]:
        span_text = encoded[span["start_byte"] : span["end_byte"]].decode()
        assert (
            split_normalized_words(span_text)
            == words[span["start_word"] : span["end_word"]]
        )


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id BIGINT, text STRING").coalesce(1)
    )


SMALL_ALPHABET_TEXTS = st.text("abc", max_size=14)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(SMALL_ALPHABET_TEXTS, max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if text[start:end] in " ".join(items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.matches(text.encode())] == expected
    assert len(automaton.lengths) <= 2 * sum(map(len, items)) + 1


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(SMALL_ALPHABET_TEXTS.map(" ".join), max_size=6),
    st.lists(st.text("abcd", max_size=25).map(" ".join), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_overlapping_and_nested_windows_match_brute_force(items, texts, window_size):
    item_ids = list(map(str, range(len(items))))
    index = BenchmarkIndex(item_ids, pa.array(items, pa.string()), window_size)
    for text, actual in zip(
        texts, index.overlaps(pa.array(texts)).to_pylist(), strict=True
    ):
        assert_overlap(actual, text, list(enumerate(items)), window_size)


@pytest.mark.parametrize("shard_bytes", [10**6, 150])
@pytest.mark.usefixtures("large_cluster_plans")
def test_edge_cases_match_brute_force_regardless_of_shard_size(spark, shard_bytes):
    rng = Random(32)
    passage = prose(rng, 40).split()
    items = [
        (10, " ".join(passage[:25])),
        (9, " ".join(passage[12:])),
        (9, QUESTION),
        (2, "Two"),
    ]
    items += [
        (None, "la " * 12),
        (3, None),
        (4, "?!"),
        (5, "one two three"),
        (5, "one two three"),
    ]
    long_text = f"{prose(rng, 100_000)} {QUESTION.upper()} {' '.join(passage)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        "-".join(passage[10:27]),
        " ".join(passage[:9]),
    ]
    corpus_df = make_corpus_df(spark, [(None, text) for text in texts])
    result_df = find_contamination(
        corpus_df, make_benchmark_df(spark, items), "found", shard_bytes=shard_bytes
    )
    assert result_df.columns == corpus_df.columns
    rows = result_df.collect()
    assert sorted(row.text or "" for row in rows) == sorted(
        text or "" for text in texts
    )
    for row in rows:
        assert_overlap(row.found, row.text, items, 10)
    assert max(row.found.longest_match for row in rows) == 28


def test_removes_spans_and_drops_heavily_contaminated_documents(spark):
    prefix = f"Été {prose(Random(1), 20)}: "
    suffix = f"? {prose(Random(2), 20)} "
    leaked_text = QUESTION.removesuffix("?")
    texts = [
        prefix + leaked_text + suffix + leaked_text,
        f"Quiz. {QUESTION}",
        prefix,
        None,
        "",
    ]
    cleaned_df = decontaminate(
        make_corpus_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, QUESTION)]),
    )
    expected = [(0, prefix + suffix), (2, prefix), (3, None), (4, "")]
    assert_rows_equal(
        cleaned_df, [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected]
    )
    assert "Exchange" not in get_query_plan(cleaned_df)


def test_empty_tables(spark):
    assert_rows_equal(
        find_contamination(
            make_corpus_df(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
        ),
        [],
    )
    result_df = find_contamination(
        make_corpus_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert_rows_equal(result_df.select("overlap.*"), [(14, 0, 0, [], [])])
