"""Toxicity classifier tests. Made-up words are used as placeholders for toxic language."""

import math
import string
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from flowtally.llm import queries
from flowtally.llm.toxicity import (
    FeatureExtractor,
    Ftrl,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id BIGINT, toxic INT")
    )


def scores(spark, model, texts):
    scored_df = score_toxicity(make_corpus_df(spark, enumerate(texts)), model)
    return [row.score for row in scored_df.orderBy("doc_id").select("score").collect()]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on texts where 'grawlix' and 'you <any word> snurf' are labelled toxic."""
    rng = Random(1)
    templates = [
        ("grawlix", 1),
        ("you {} snurf", 1),
        *[("snurf {} you", 0), ("{}", 0)] * 3,
    ]
    texts, labels = [], []
    for doc_id in range(800):
        phrase, label = templates[doc_id % len(templates)]
        parts = [prose(rng, 10, 300), phrase.format(f"x{doc_id}"), prose(rng, 10, 300)]
        texts.append((doc_id, " ".join(parts)))
        labels.append((doc_id, label))
    edge_case_documents = [(None, "grawlix"), (900, None), (901, ""), texts[0]]
    edge_case_labels = [(None, 1), (2, None), (900, 0), (901, 0), (999, 1), labels[0]]
    train_df = make_corpus_df(spark, texts + edge_case_documents)
    return train_toxicity(train_df, make_labels_df(spark, labels + edge_case_labels))


def test_learns_unigrams_and_skip_grams(spark, model):
    toxic_scores = scores(spark, model, ["what a GRAWLIX!", "you utter snurf"])
    clean_scores = scores(spark, model, ["snurf loves you", "w1 w2 the end"])
    assert min(toxic_scores) > 0.7 > 0.1 > max(clean_scores)


def test_detects_unseen_word_forms_by_stem(spark):
    rng = Random(3)
    words = [f"{'gräwli' if n % 4 == 0 else 'gentle'}{n}" for n in range(200)]
    train_df = make_corpus_df(
        spark, enumerate(f"{prose(rng, 20, 300)} {word}" for word in words)
    )
    labels_df = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    toxic_score, clean_score = scores(
        spark, train_toxicity(train_df, labels_df), ["GRÄWLIEST!", "gentlest gräw"]
    )
    assert clean_score < 0.3 <= toxic_score


def test_learns_benign_use_of_toxic_word(spark):
    rng = Random(4)
    phrases = ["grawlix", "grawlix beetle", "", ""]
    texts = [f"{prose(rng, 20, 300)} {phrases[n % 4]}" for n in range(400)]
    labels_df = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    trained_model = train_toxicity(make_corpus_df(spark, enumerate(texts)), labels_df)
    toxic_score, benign_score = scores(
        spark, trained_model, ["a grawlix", "a grawlix beetle"]
    )
    assert benign_score < 0.3 <= toxic_score


def test_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    batch_features = FeatureExtractor().of(pa.array(texts)).to_arrow().to_pylist()
    assert batch_features == [
        FeatureExtractor().of(pa.array([text])).values.tolist() for text in texts
    ]


def test_model_weights_are_sparse(model):
    assert 0 < len(model.weights) < 100


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = prose(Random(2), 200_000, 10**6)
    clean_score, toxic_score = scores(spark, model, [long_text, f"{long_text} grawlix"])
    assert clean_score < 0.3 <= toxic_score


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    null_score, empty_score, blank_score, *other_scores = scores(
        spark, model, EDGE_CASE_TEXTS
    )
    assert null_score == empty_score == blank_score == 0
    assert all(0 < score < 0.3 for score in other_scores)
    clean_rows = [
        (None, "fine"),
        (1, "twice"),
        (1, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    filtered_df = drop_toxic(
        make_corpus_df(spark, [*clean_rows, (5, "grawlix")]), model
    )
    assert_rows_equal(filtered_df, make_corpus_df(spark, clean_rows).collect())


def test_keeps_texts_without_words_despite_high_model_bias(spark):
    rng = Random(5)
    texts = [f"{prose(rng, 9, 10**6)} {'please' * (n % 2)}" for n in range(200)]
    texts[1] += " " + prose(rng, 200_000, 10**6)
    labels_df = make_labels_df(spark, [(n, 1 - n % 2) for n in range(200)])
    trained_model = train_toxicity(make_corpus_df(spark, enumerate(texts)), labels_df)
    assert trained_model.bias > 1
    filtered_df = drop_toxic(
        make_corpus_df(spark, enumerate([None, "", " ?! ", "unheard of"])),
        trained_model,
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(0,), (1,), (2,)])


def test_features_and_scores_match_brute_force(spark, model):
    texts = [
        "What a GRAWLIX!",
        "you, utter snurf",
        "snurf",
        "la " * 9,
        prose(Random(6), 300, 300),
    ]
    weights = dict(zip(model.hashes.to_numpy().view(np.uint32).tolist(), model.weights))
    expected = []
    for text in texts:
        words = [word.strip(string.punctuation) for word in split_words(text)]
        hashes = [xxh3_64_intdigest(word.encode()) for word in words]
        features = {*hashes, *(xxh3_64_intdigest(word[:6].encode()) for word in words)}
        for gap in (1, 2, 3):
            pairs = zip(hashes, hashes[gap:])
            features |= {((a + gap) * 0x9E3779B97F4A7C15 + b) % 2**64 for a, b in pairs}
        features = {value >> 32 for value in features}
        assert (
            set(FeatureExtractor().of(pa.array([text])).values.view(np.uint32).tolist())
            == features
        )
        expected.append(
            1 / (1 + math.exp(-model.bias - sum(weights.get(n, 0) for n in features)))
        )
    assert scores(spark, model, texts) == pytest.approx(expected)


def test_empty_training_set_produces_zero_scores(spark):
    empty_model = train_toxicity(make_corpus_df(spark, []), make_labels_df(spark, []))
    assert scores(spark, empty_model, ["grawlix", None]) == [0, 0]
    assert scores(spark, empty_model, []) == []


def test_fits_tiny_single_class_sample(spark):
    train_df = make_corpus_df(spark, [(1, "a"), (2, None)])
    single_class_model = train_toxicity(
        train_df, make_labels_df(spark, [(1, 0), (2, 0)]), max_per_class=1
    )
    assert scores(spark, single_class_model, ["a"])[0] < 0.3


def test_ftrl_matches_published_update_rule():
    examples = [np.array([0, 1]), np.array([1, 2]), np.array([0])]
    labels = np.array([1, 0, 1])
    alpha, beta, l1, l2 = 0.5, 1.0, 0.6, 0.1
    z, n = [0.0] * 3, [0.0] * 3

    def compute_weight(i):
        denominator = (beta + math.sqrt(n[i])) / alpha + l2
        return 0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / denominator

    rng = np.random.default_rng(0)
    for example_index in np.concatenate([rng.permutation(3) for _ in range(2)]):
        weights = {i: compute_weight(i) for i in examples[example_index]}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - labels[example_index]
        for i, w in weights.items():
            z[i] += (
                gradient - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / alpha * w
            )
            n[i] += gradient**2
    fitted_weights = Ftrl(alpha, beta, l1, l2, max_epochs=2).fit(
        examples, labels, np.ones(3)
    )
    assert list(fitted_weights) == pytest.approx([compute_weight(i) for i in range(3)])
    assert fitted_weights[1] == 0


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scored.doc_id
    ]
    labels = queries.read_table(spark, sample_dir, "labels").toPandas()
    held_out = scored[scored.held_out].merge(labels)
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.6
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.03
