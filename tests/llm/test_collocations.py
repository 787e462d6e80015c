import re
from collections import Counter, defaultdict
from random import Random

import pytest

from flowtally.llm.collocations import (
    PhraseGraph,
    build_phrase_graph,
    rank_collocations,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

FIXED_PHRASE = "these nine words are only ever seen all together"


def documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang STRING, text STRING").coalesce(3)
    )


def brute_force_counts(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercase_ascii(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for length in range(1, max_words + 1):
                ngrams = zip(*(words[start:] for start in range(length)))
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def brute_force_ranking(rows, min_count, max_words, limit):
    for lang, freqs in brute_force_counts(rows, max_words).items():
        total_words = sum(freq for words, freq in freqs.items() if len(words) == 1)
        candidates = {
            words: freq
            for words, freq in freqs.items()
            if len(words) > 1 and freq >= min_count
        }
        subsumed = {
            ngram[start:end]
            for ngram, freq in candidates.items()
            for end in range(len(ngram) + 1)
            for start in range(end)
            if end - start < len(ngram) and freq >= freqs[ngram[start:end]]
        }
        entries = []
        for words in candidates.keys() - subsumed:
            freq, splits = freqs[words], [
                (k, freqs[words[:k]], freqs[words[k:]]) for k in range(1, len(words))
            ]
            score, _, *split_freqs = min(
                (1000 * freq * total_words // (x * y), k, x, y) for k, x, y in splits
            )
            entries.append((" ".join(words), freq, *split_freqs, total_words, score))
        entries.sort(key=lambda entry: (-entry[-1], -entry[1], entry[0].encode()))
        yield from (
            (lang, rank, *entry) for rank, entry in enumerate(entries[:limit], 1)
        )


@pytest.fixture(scope="module")
def rows():
    rng = Random(31)
    phrases = [
        "New York",
        "new york CITY",
        "ice\tcream",
        "é ￿",
        "é 😀",
        FIXED_PHRASE,
        ",",
        "a.b",
        "\n",
    ]

    def generate_text(num_phrases):
        choices = (
            [*phrases, prose(rng, 3, 4), prose(rng, 1, 500)] for _ in range(num_phrases)
        )
        return " ".join(map(rng.choice, choices))

    languages = ["en", "en", "de", None, "und", ""]
    random_rows = [(rng.choice(languages), generate_text(25)) for _ in range(90)]
    return [
        *random_rows,
        *[(None, text) for text in EDGE_CASE_TEXTS] * 5,
        ("en", generate_text(20_000)),
        ("mute", None),
    ]


@pytest.mark.usefixtures("large_cluster_plans")
def test_counts_paths_and_ranking_match_brute_force(spark, rows):
    graph = build_phrase_graph(documents(spark, rows), min_count=5)
    assert_rows_equal(
        graph.phrases(),
        [
            (lang, " ".join(words), len(words), count)
            for lang, counts in brute_force_counts(rows, 5).items()
            for words, count in counts.items()
            if count >= 5
        ],
    )
    fixed_phrase_count = sum(
        (text or "").count(FIXED_PHRASE) for lang, text in rows if lang == "en"
    )
    compacted_paths = graph.paths.where("lang = 'en' AND words[0] IN ('these', 'nine')")
    assert_rows_equal(
        compacted_paths, [("en", FIXED_PHRASE.split(), fixed_phrase_count)]
    )
    assert_rows_equal(
        rank_collocations(graph, limit=300), brute_force_ranking(rows, 5, 5, 300)
    )


def test_ranking_matches_brute_force_without_rare_ngram_pruning(
    spark, rows, monkeypatch
):
    monkeypatch.setattr("flowtally.llm.sieve._MAX_WORDS", 1)
    graph = build_phrase_graph(documents(spark, rows), min_count=2, max_words=3)
    assert_rows_equal(
        rank_collocations(graph, limit=10**6), brute_force_ranking(rows, 2, 3, 10**6)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**13 + 1
    left_freq = 3 * 10**13 + 7
    right_freq = 2 * 10**13 + 3
    total_words = 10**17 + 9
    counts = [
        ("en", "x y", 2, freq),
        ("en", "x", 1, left_freq),
        ("en", "y", 1, right_freq),
    ]
    graph = PhraseGraph(
        5,
        spark.createDataFrame([], "lang STRING, words ARRAY<STRING>, count BIGINT"),
        spark.createDataFrame(
            counts, "lang STRING, phrase STRING, length INT, count BIGINT"
        ),
        spark.createDataFrame([("en", total_words)], "lang STRING, n BIGINT"),
    )
    score = 1000 * freq * total_words // (left_freq * right_freq)
    assert_rows_equal(
        rank_collocations(graph),
        [("en", 1, "x y", freq, left_freq, right_freq, total_words, score)],
    )


@pytest.mark.parametrize("texts", [[], [None, "", " . "]])
def test_corpus_without_words_has_no_collocations(spark, texts):
    graph = build_phrase_graph(documents(spark, [(None, text) for text in texts]))
    assert_rows_equal(rank_collocations(graph), [])
