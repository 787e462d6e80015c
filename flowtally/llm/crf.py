"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd

from flowtally.llm.words import Ragged

# The feature names for each item in a chain.
Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF where `weights` score features for label 1 and `transitions[a][b]` scores a -> b."""

    weights: dict[str, float]
    transitions: Sequence[Sequence[float]] = ((0.0, 0.0), (0.0, 0.0))

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely labels using the Viterbi algorithm. Ties go to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        emissions = [sum(map(self.weights.get, item, repeat(0.0))) for item in chain]
        if not emissions:
            return []
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        labels = [score_1 > score_0]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def forward_backward(
    scores: Ragged, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1 and the expected transition counts.

    Runs the forward-backward algorithm on all chains at once. Positive `scores` favour label 1.
    """
    unary = np.exp(np.outer(scores.values, [-0.5, 0.5]))
    pairwise = np.exp(transitions)
    by_position = np.argsort(scores.positions, kind="stable")
    timesteps = np.split(by_position, np.cumsum(np.bincount(scores.positions))[:-1])[1:]

    def normalize(values: np.ndarray, axis=1) -> np.ndarray:
        return values / values.sum(axis=axis, keepdims=True)

    forward = normalize(unary)
    backward = np.ones_like(unary)
    for indices in timesteps:
        forward[indices] = normalize(forward[indices - 1] @ pairwise * unary[indices])
    for indices in reversed(timesteps):
        backward[indices - 1] = normalize(
            (unary[indices] * backward[indices]) @ pairwise.T
        )
    non_initial = np.flatnonzero(scores.positions)
    pair_scores = (
        forward[non_initial - 1, :, None]
        * pairwise
        * (unary * backward)[non_initial, None, :]
    )
    return normalize(forward * backward)[:, 1], normalize(pair_scores, (1, 2)).sum(
        axis=0
    )


def fit_crf(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[bool]],
    *,
    l2: float = 0.3,
    transition_l2: float = 300.0,
    iterations: int = 150,
    learning_rate: float = 0.3,
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized likelihood with Adam. No items give zero weights."""
    items = [item for chain in chains for item in chain]
    if not items:
        return ChainCrf({})
    feature_ids, feature_names = pd.factorize(
        np.array([name for item in items for name in item], object), True
    )
    features = Ragged(feature_ids, np.array([len(item) for item in items]))
    targets = Ragged(
        np.concatenate(labels).astype(int), np.array([len(chain) for chain in chains])
    )
    non_initial = np.flatnonzero(targets.positions)
    observed_transitions = np.bincount(
        2 * targets.values[non_initial - 1] + targets.values[non_initial], minlength=4
    )

    penalties = np.repeat([l2, transition_l2], [len(feature_names), 4])
    parameters, first_moment, second_moment = np.zeros((3, len(penalties)))
    weights = parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    for step in range(1, iterations + 1):
        scores = Ragged(features.sums(weights[feature_ids]), targets.lengths)
        probabilities, expected_transitions = forward_backward(scores, transitions)
        residuals = (targets.values - probabilities)[features.rows]
        transition_gradient = observed_transitions - expected_transitions.ravel()
        gradient = np.append(np.bincount(feature_ids, residuals), transition_gradient)
        gradient -= penalties * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters += (
            learning_rate
            * (1 - step / iterations)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return ChainCrf(dict(zip(feature_names, weights.tolist())), transitions.tolist())
