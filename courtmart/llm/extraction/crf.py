"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

An item is a tuple of feature names. Operations are vectorised across sequences, so the Python loops
run once per position rather than once per item.
"""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from courtmart.llm.tokens import segment_positions

Item = tuple[str, ...]

_MAX_TRAINING_CHAIN_LENGTH = 100


class LinearChainCRF(NamedTuple):
    """CRF weights: ``emissions`` per feature and state, and ``transitions`` per pair of states."""

    features: dict[str, int]
    emissions: np.ndarray
    transitions: np.ndarray


def train(
    sequences: Sequence[Sequence[Item]],
    labels: Sequence[Sequence[int]],
    states: int,
    steps: int = 150,
    l2_penalty: float = 2.0,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised likelihood of ``labels`` with Adam."""
    unique_items, item_ids = _deduplicate_items(sequences)
    feature_index = {
        name: column for column, name in enumerate(sorted(set(chain(*unique_items))))
    }
    design = _build_design_matrix(unique_items, feature_index)
    position_groups = _group_by_position(
        segment_positions(_chain_lengths(sequences)) % _MAX_TRAINING_CHAIN_LENGTH
    )
    targets = np.eye(states)[np.fromiter(chain(*labels), int)]
    observed_counts = sum(
        targets[idx - 1].T @ targets[idx] for idx in position_groups[1:]
    )

    weights = np.zeros((len(feature_index) + states, states))
    emissions = weights[:-states]
    transitions = weights[-states:]
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        marginals, expected_counts = _forward_backward(
            (design @ emissions)[item_ids], transitions, position_groups
        )
        residuals = np.column_stack(
            [np.bincount(item_ids, column) for column in (targets - marginals).T]
        )
        gradient = (
            np.vstack([design.T @ residuals, observed_counts - expected_counts])
            - l2_penalty * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights += (
            0.3 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-8)
        )
    return LinearChainCRF(feature_index, emissions, transitions)


def viterbi(
    model: LinearChainCRF, sequences: Sequence[Sequence[Item]]
) -> list[np.ndarray]:
    """Return the most likely state path for each sequence, preferring the lower state on ties."""
    unique_items, item_ids = _deduplicate_items(sequences)
    lengths = _chain_lengths(sequences)
    later_position_groups = _group_by_position(segment_positions(lengths))[1:]
    best_scores = (
        _build_design_matrix(unique_items, model.features) @ model.emissions
    )[item_ids]
    backpointers = np.zeros(best_scores.shape, int)
    for idx in later_position_groups:
        path_scores = best_scores[idx - 1, :, None] + model.transitions
        backpointers[idx] = path_scores.argmax(axis=1)
        best_scores[idx] += path_scores.max(axis=1)
    states = best_scores.argmax(axis=1)
    for idx in reversed(later_position_groups):
        states[idx - 1] = backpointers[idx, states[idx]]
    return np.split(states, np.cumsum(lengths)[:-1])


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, position_groups: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal state probabilities and the expected transition counts."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    alpha = _normalise_rows(exp_scores)
    beta = np.ones_like(exp_scores)
    expected_counts = np.zeros_like(exp_transitions)
    for idx in position_groups[1:]:
        alpha[idx] = _normalise_rows(alpha[idx - 1] @ exp_transitions * exp_scores[idx])
    for idx in reversed(position_groups[1:]):
        weighted_beta = _normalise_rows(exp_scores[idx] * beta[idx])
        beta[idx - 1] = prev_beta = weighted_beta @ exp_transitions.T
        normaliser = (alpha[idx - 1] * prev_beta).sum(axis=1, keepdims=True)
        expected_counts += exp_transitions * (
            (alpha[idx - 1] / normaliser).T @ weighted_beta
        )
    return _normalise_rows(alpha * beta), expected_counts


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _chain_lengths(sequences: Sequence[Sequence[Item]]) -> np.ndarray:
    return np.fromiter(map(len, sequences), int)


def _group_by_position(positions: np.ndarray) -> list[np.ndarray]:
    """Group item indices by their position within a sequence, in ascending order of position."""
    return np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )


def _deduplicate_items(
    sequences: Sequence[Sequence[Item]],
) -> tuple[list[Item], np.ndarray]:
    """Return the unique items and each input item's index into that list."""
    item_to_id: dict[Item, int] = {}
    item_ids = np.fromiter(
        (item_to_id.setdefault(item, len(item_to_id)) for item in chain(*sequences)),
        int,
    )
    return list(item_to_id), item_ids


def _build_design_matrix(
    items: Sequence[Item], feature_index: dict[str, int]
) -> np.ndarray:
    design = np.zeros((len(items), len(feature_index)))
    for row, item in zip(design, items):
        row[[feature_index[name] for name in item if name in feature_index]] = 1
    return design
