"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). L1 regularization yields sparse weights, which are broadcast to score in one pass.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, ln, xxhash64

from flowtally.functions.columns import named
from flowtally.llm.tasks import sliced_udf, text_or_empty, temp_column_name
from flowtally.llm.words import Ragged, extend_hashes, hash_spellings, split_words
from flowtally.sources.scratch import Metrics, scratch_table_with_metrics

THRESHOLD = 0.3

_CLASS_SIZES = {"clean": "count_if(toxic = 0)", "toxic": "count_if(toxic = 1)"}
_PUNCTUATION = string.punctuation + "¡¿«»“”‘’„…"


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))


def _feature_indices(feature_hashes: Ragged, vocabulary: pd.Index) -> Ragged:
    """Map each text's feature hashes to indices in `vocabulary`, dropping unknown features."""
    indices = vocabulary.get_indexer(feature_hashes.values).astype(np.int32)
    return Ragged(indices, feature_hashes.lengths).where(indices >= 0)


def _sigmoid(logits):
    return 0.5 * (1 + np.tanh(logits / 2))


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int32)


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts a text's unigrams and its word pairs separated by up to `max_skip` words.

    Each word also contributes a stem, its first `stem_length` characters, which needs no
    language-specific rules. This lets the model generalize to word forms not seen in training.
    """

    max_skip: int = 2
    stem_length: int = 6

    def of(self, texts: pa.Array) -> Ragged:
        """Return the distinct 32-bit feature hashes of each text."""
        words, vocabulary = split_words(texts, _normalize_words)
        word_hashes = hash_spellings(vocabulary)[words.values]
        stem_hashes = hash_spellings(
            pc.utf8_slice_codeunits(vocabulary, 0, self.stem_length)
        )
        feature_groups = [
            _truncate_hashes(word_hashes),
            _truncate_hashes(stem_hashes)[words.values],
        ]
        for distance in range(1, self.max_skip + 2):
            # Near the start of a text, where no pair exists, fall back to the word's own hash.
            pair_hashes = extend_hashes(
                np.roll(word_hashes, distance) + np.uint64(distance), word_hashes
            )
            feature_groups.append(
                _truncate_hashes(
                    np.where(words.positions >= distance, pair_hashes, word_hashes)
                )
            )
        return Ragged(
            np.column_stack(feature_groups).ravel(), words.lengths * len(feature_groups)
        ).distinct()


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. Training
    on a small sample runs for multiple epochs, until about `steps` examples have been seen.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    steps: int = 30_000
    max_epochs: int = 20

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, feature_values: np.ndarray
    ) -> np.ndarray:
        """Fit weights to sparse examples, each an array of indices into `feature_values`."""
        z = np.zeros(len(feature_values))
        sqrt_n = np.zeros(len(feature_values))
        rng = np.random.default_rng(0)
        for _ in range(min(self.max_epochs, math.ceil(self.steps / len(examples)))):
            for i in rng.permutation(len(examples)):
                indices = examples[i]
                values = feature_values[indices]
                old_z = z[indices]
                old_sqrt_n = sqrt_n[indices]
                weights = self._weights(old_z, old_sqrt_n)
                gradient = (_sigmoid((weights * values).sum()) - labels[i]) * values
                sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
                z[indices] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
        return self._weights(z, sqrt_n)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model storing only non-zero weights, at most one per training sample feature."""

    features: FeatureExtractor
    hashes: pd.Index
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        feature_hashes = self.features.of(texts)
        indices = _feature_indices(feature_hashes, self.hashes)
        scores = _sigmoid(self.bias + indices.sums(self.weights[indices.values]))
        return pa.array(np.where(feature_hashes.lengths > 0, scores, 0.0))


def _feature_log_ratios(
    sample: DataFrame, class_sizes: Metrics, min_documents: int
) -> pd.Series:
    """Return each feature's toxic-to-clean log frequency ratio; negative if rarer in toxic texts.

    Used as the feature value, this downweights the thousands of neutral features in a long text,
    which would otherwise outweigh its few informative ones (Wang and Manning, "Baselines and
    Bigrams", 2012).
    """
    priors = {
        name: (size + 1) / (sum(class_sizes.values()) + 2)
        for name, size in class_sizes.items()
    }
    toxic_freq, clean_freq = (
        expr(_CLASS_SIZES[name]) / priors[name] + 2 / min(priors.values())
        for name in ("toxic", "clean")
    )
    table = (
        sample.selectExpr("toxic", "explode(hashes) AS hash")
        .groupBy("hash")
        .agg(*named(documents="count(*)", evidence=ln(toxic_freq / clean_freq)))
        .where(f"documents >= {min_documents:d}")
        .toArrow()
        .sort_by("hash")
    )
    return pd.Series(table["evidence"].to_numpy(), table["hash"].to_numpy())


def _build_training_examples(
    sample: DataFrame, vocabulary: pd.Index
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return examples (indices into `vocabulary` plus a bias index) and labels, ordered by id."""
    spark = sample.sparkSession
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    indices_udf = sliced_udf(
        spark,
        lambda hashes: _feature_indices(
            Ragged.from_arrow(hashes), broadcast_vocabulary.value
        ).to_arrow(),
        "array<int>",
    )
    table = sample.select(
        "doc_id", "toxic", *named(places=indices_udf("hashes"))
    ).toArrow()
    examples = [
        row
        for chunk in table["places"].chunks
        for row in Ragged.from_arrow(chunk).lists()
    ]
    order = np.argsort(table["doc_id"].to_numpy())
    bias_index = np.int32(len(vocabulary))
    return [np.append(examples[row], bias_index) for row in order], table[
        "toxic"
    ].to_numpy()[order]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_per_class: int = 5_000,
    min_documents: int = 3,
    features: FeatureExtractor = FeatureExtractor(),
    optimizer: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on the `text` of the documents that `labels` marks as `toxic` (1) or not (0).

    Training uses the full text of at most `max_per_class` documents per class, sampled by a hash of
    `doc_id`, and the features found in at least `min_documents` of them. The bias is corrected for
    downsampling. Null ids and labels are ignored, documents are deduplicated by id, and a document
    is toxic if any of its labels is. With no training examples, the model scores every text 0.
    """
    deduped_labels, label_counts = scratch_table_with_metrics(
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named(toxic="max(int(int(toxic) != 0))")),
        **_CLASS_SIZES,
    )
    clean_labels, toxic_labels = (
        deduped_labels.where(f"toxic = {label}")
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    features_udf = sliced_udf(
        deduped_labels.sparkSession,
        lambda texts: features.of(texts).to_arrow(),
        "array<int>",
    )
    sample, class_sizes = scratch_table_with_metrics(
        documents.select("doc_id", *named(text=text_or_empty()))
        .join(broadcast(clean_labels.union(toxic_labels)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(*named(text="max(text)"))
        .select("doc_id", "toxic", *named(hashes=features_udf("text"))),
        **_CLASS_SIZES,
    )
    if not any(class_sizes.values()):
        return ToxicityModel(
            features, pd.Index([], dtype="int32"), np.zeros(0), -math.inf
        )

    log_ratios = _feature_log_ratios(sample, class_sizes, min_documents)
    feature_values = np.append(log_ratios, log_ratios.to_numpy().max(initial=1))
    weights = (
        optimizer.fit(
            *_build_training_examples(sample, log_ratios.index), feature_values
        )
        * feature_values
    )
    downsampling_factors = {
        name: max(1, total / max_per_class) for name, total in label_counts.items()
    }
    bias = weights[-1] + math.log(
        downsampling_factors["toxic"] / downsampling_factors["clean"]
    )
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features,
        log_ratios.index[nonzero_indices],
        weights[nonzero_indices],
        float(bias),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the probability that each row's full `text` is toxic.

    Rows are scored independently. A null text, or one without words, scores 0 under any model.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = sliced_udf(
        spark, lambda texts: broadcast_model.value.score(texts), "double"
    )
    return documents.withColumn(output_col, score_udf(text_or_empty()))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    score_col = temp_column_name(documents)
    return (
        score_toxicity(documents, model, score_col)
        .where(col(score_col) < threshold)
        .drop(score_col)
    )
