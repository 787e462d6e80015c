import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest

from flowtally.llm import queries
from flowtally.llm.suffix_tree import score_texts, train_suffix_tree
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, prose, split_words
from tests.support import assert_rows_equal

MODEL_PARAMS = {"max_depth": 3, "min_count": 4, "min_gain": 2.0, "discount": 0.9}


def get_token_contexts(text):
    """Pair each token with up to three preceding tokens. None marks the start and end of text."""
    tokens = [None, *split_words(text), None]
    return [
        (tuple(tokens[max(0, n - 3) : n]), tokens[n]) for n in range(1, len(tokens))
    ]


def brute_force_model(texts):
    next_token_counts = defaultdict(Counter)
    for text in texts:
        for history, token in get_token_contexts(text):
            for start in range(len(history) + 1):
                next_token_counts[history[start:]][token] += 1
    root_total = next_token_counts[()].total() + len(next_token_counts[()]) + 1

    @cache
    def fit_node(context):
        counts = next_token_counts[context]
        probs = {
            token: (count - 0.9) / counts.total()
            for token, count in counts.items()
            if count >= 4
        }
        parent_probs = {token: probability(context[1:], token) for token in probs}
        backoff = (1 - sum(probs.values())) / (1 - sum(parent_probs.values()))
        gain = sum(
            n * math.log(probs[t] / parent_probs[t] if t in probs else backoff)
            for t, n in counts.items()
        )
        return (probs, backoff) if gain > 2 * len(probs) else ({}, 1)

    def probability(context, token):
        if not context:
            return (next_token_counts[()][token] + 1) / root_total
        probs, backoff = fit_node(context)
        return probs.get(token) or backoff * probability(context[1:], token)

    return probability, next_token_counts[()]


def generate_patterned_text(rng, length):
    """Mix random words with phrases whose last word takes up to three context words to predict."""
    phrases = ["a x y one", "b x y two", "c y three", "w1 w2"]
    choices = ([*phrases, prose(rng, 2, 30), prose(rng, 1, 900)] for _ in range(length))
    return " ".join(map(rng.choice, choices))


@pytest.fixture(scope="module")
def training():
    rng = Random(12)
    return [
        *(generate_patterned_text(rng, 30) for _ in range(80)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def tree(spark, training):
    return train_suffix_tree(make_corpus_df(spark, enumerate(training)), **MODEL_PARAMS)


def retained(tree, length):
    """Return the `retained` flag for each context of the given length that meets `min_count`."""
    contexts_df = tree.levels[length - 1].sequences.where(
        f"count >= {MODEL_PARAMS['min_count']}"
    )
    return contexts_df.toPandas().retained


def assert_scores_equal_brute_force(spark, training, tree):
    probability, unigram_counts = brute_force_model(training)
    texts = [
        *EDGE_CASE_TEXTS,
        "never seen words",
        training[0],
        generate_patterned_text(Random(13), 20_000),
    ]
    actual = (
        score_texts(make_corpus_df(spark, enumerate(texts)), tree)
        .orderBy("doc_id")
        .collect()
    )
    for doc_id, (text, row) in enumerate(zip(texts, actual, strict=True)):
        ngrams = get_token_contexts(text)
        num_known = sum(token in unigram_counts for _, token in ngrams)
        base_score = sum(math.log10(probability((), token)) for _, token in ngrams)
        score = sum(math.log10(probability(*ngram)) for ngram in ngrams)
        assert tuple(row) == pytest.approx(
            (doc_id, len(ngrams), num_known, base_score, score), rel=1e-9
        )


@pytest.mark.usefixtures("large_cluster_plans")
def test_scores_match_brute_force(spark, training, tree):
    assert_scores_equal_brute_force(spark, training, tree)


@pytest.mark.parametrize(("frequency", "sieve_words"), [(0.005, 2**10), (1, 1)])
def test_scores_are_unchanged_with_partial_or_no_broadcast(
    spark, training, frequency, sieve_words, monkeypatch
):
    monkeypatch.setattr("flowtally.llm.suffix_tree._BUCKET_SIZE", 2_000)
    monkeypatch.setattr("flowtally.llm.sieve._MAX_WORDS", sieve_words)
    train_df = make_corpus_df(spark, enumerate(training))
    tree = train_suffix_tree(train_df, broadcast_frequency=frequency, **MODEL_PARAMS)
    assert all(
        len(level.head) < min(level.size, 1 / frequency) for level in tree.levels
    )
    assert_scores_equal_brute_force(spark, training, tree)


def test_learns_rare_phrase_in_large_corpus(spark):
    train_df = spark.range(94).selectExpr(
        "if(id < 4, 'p q r s', repeat('a ', 100000)) AS text"
    )
    result = score_texts(
        make_corpus_df(spark, [(1, "p q r s")]), train_suffix_tree(train_df)
    ).first()
    assert result.score == pytest.approx(math.log10(3.1 / 94 * (3.1 / 4) ** 4))


def test_reference_model_probabilities_sum_to_one(training):
    probability, unigram_counts = brute_force_model(training)
    for context in [(), (None,), ("y",), ("a", "x", "y"), ("unseen", "w1")]:
        assert sum(
            probability(context, token) for token in [*unigram_counts, "unseen"]
        ) == pytest.approx(1)


def test_retains_informative_contexts_and_prunes_noise(spark, tree):
    assert retained(tree, 3).sum() >= 2
    noise_tree = train_suffix_tree(
        make_corpus_df(spark, [(1, prose(Random(3), 20_000, 6))]), **MODEL_PARAMS
    )
    assert len(retained(noise_tree, 3)) == 6**3
    assert all(retained(noise_tree, length).mean() < 0.02 for length in (1, 2, 3))


def test_duplicate_rows_and_null_ids_are_scored_individually(spark, tree):
    result_df = score_texts(
        make_corpus_df(spark, [(1, "w700 a x"), (1, "w700 a x"), (None, "w700 a x")]),
        tree,
    )
    assert Counter(row.doc_id for row in result_df.collect()) == {1: 2, None: 1}
    assert result_df.drop("doc_id").distinct().count() == 1


def test_handles_empty_inputs(spark, tree):
    assert_rows_equal(score_texts(make_corpus_df(spark, []), tree), [])
    empty_tree = train_suffix_tree(make_corpus_df(spark, []))
    assert_rows_equal(
        score_texts(make_corpus_df(spark, [(1, "a b")]), empty_tree),
        [(1, 3, 0, 0.0, 0.0)],
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert held_out.score.sum() > held_out.base_score.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.8
