"""A linear-chain conditional random field (CRF), vectorized over a batch of sequences.

Sequences use the ragged layout described in ``arrays``. ``emissions`` has a score for each token and label.
``transitions[a, b]`` scores label b after label a, and its last row scores a sequence's first label.
"""

import numpy as np

from riskloom.llm.arrays import sizes_to_offsets, indices_by_position, ragged_indices


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring label path for each sequence."""
    steps = indices_by_position(offsets)
    best_scores = emissions.copy()
    best_scores[steps[0]] += transitions[-1]
    for tokens in steps[1:]:
        best_scores[tokens] += (
            (best_scores[tokens - 1].T.copy()[:, None, :] + transitions[:-1, :, None])
            .max(axis=0)
            .T
        )
    labels = np.zeros(len(best_scores), np.int64)
    last_tokens = offsets[1:][np.diff(offsets) > 0] - 1
    labels[last_tokens] = best_scores[last_tokens].argmax(axis=1)
    for tokens in reversed(steps[1:]):
        labels[tokens - 1] = (
            best_scores[tokens - 1] + transitions[:-1].T[labels[tokens]]
        ).argmax(axis=1)
    return labels


def expectations(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    steps = indices_by_position(offsets)
    exp_transitions = np.exp(transitions[:-1])
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    expected_counts = np.zeros_like(transitions)
    forward[steps[0]] *= np.exp(transitions[-1])
    for tokens in steps[1:]:
        unnormalized = forward[tokens - 1] @ exp_transitions * exp_emissions[tokens]
        forward[tokens] = unnormalized / unnormalized.sum(axis=1, keepdims=True)
    for tokens in reversed(steps[1:]):
        weighted_backward = exp_emissions[tokens] * backward[tokens]
        weighted_backward /= (
            forward[tokens - 1] @ exp_transitions * weighted_backward
        ).sum(axis=1, keepdims=True)
        backward[tokens - 1] = weighted_backward @ exp_transitions.T
        expected_counts[:-1] += (
            forward[tokens - 1].T @ weighted_backward * exp_transitions
        )
    marginals = forward * backward
    marginals /= marginals.sum(axis=1, keepdims=True)
    expected_counts[-1] = marginals[steps[0]].sum(axis=0)
    return marginals, expected_counts


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    allowed_transitions: np.ndarray,
    n_updates: int = 200,
    batch_size: int = 32,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by maximizing the conditional likelihood with AdaGrad.

    ``features`` has one column of feature indices per token. Disallowed transitions keep a score of ``-inf``.
    """
    weights = np.zeros((n_features, allowed_transitions.shape[1]))
    transitions = np.where(allowed_transitions, 0.0, -np.inf)
    squared_grad_sums = [np.ones_like(weights), np.ones_like(transitions)]
    rng = np.random.default_rng(0)
    lengths = np.diff(offsets)
    for _ in range(n_updates):
        batch_indices = rng.permutation(len(lengths))[:batch_size]
        row_indices, positions = ragged_indices(lengths[batch_indices])
        tokens = offsets[batch_indices[row_indices]] + positions
        emission_grad, transition_grad = expectations(
            weights[features[:, tokens]].sum(axis=0),
            transitions,
            sizes_to_offsets(lengths[batch_indices]),
        )
        emission_grad[np.arange(len(tokens)), labels[tokens]] -= 1
        np.subtract.at(
            transition_grad,
            (np.where(positions > 0, labels[tokens - 1], -1), labels[tokens]),
            1,
        )
        active_features = features[:, tokens].ravel()
        weight_grad = np.column_stack(
            [
                np.bincount(
                    active_features, np.tile(label_grad, len(features)), n_features
                )
                for label_grad in emission_grad.T
            ]
        )
        for params, grad, squared_grad_sum in zip(
            (weights, transitions), (weight_grad, transition_grad), squared_grad_sums
        ):
            squared_grad_sum += grad**2
            params -= 0.5 * grad / np.sqrt(squared_grad_sum)
    return weights.astype(np.float32), transitions.astype(np.float32)
