"""A linear-chain conditional random field (Lafferty et al., 2001) with boolean labels."""

from dataclasses import dataclass

import numpy as np

from propensa.llm.fitting import minimize

# Training splits the labelled sequence into chains of this length and processes them as a vectorised batch.
_CHAIN_LENGTH = 32
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF whose path score sums ``features @ weights`` at true positions and ``transitions[from][to]``."""

    weights: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, features: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Viterbi-decode the best labels for each run of equal ``sequence_ids``; ties resolve to true."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        unary_scores = (features @ np.array(self.weights)).tolist()
        has_previous = [False, *(sequence_ids[1:] == sequence_ids[:-1]).tolist(), False]

        # Score of the best path ending in true minus that of the best path ending in false.
        margins: list[float] = []
        for score, is_continuation in zip(unary_scores, has_previous):
            if is_continuation:
                score += max(false_to_true, margins[-1] + true_to_true) - max(
                    false_to_false, margins[-1] + true_to_false
                )
            margins.append(score)

        labels = [False] * len(margins)
        for t in reversed(range(len(margins))):
            threshold = 0.0
            if has_previous[t + 1]:
                threshold = (
                    false_to_true - true_to_true
                    if labels[t + 1]
                    else false_to_false - true_to_false
                )
            labels[t] = margins[t] >= threshold
        return np.array(labels, bool)


def fit_crf(features: np.ndarray, labels: np.ndarray) -> LinearChainCRF:
    """Maximise the L2-regularised conditional likelihood of one labelled sequence; empty input gives all zeros."""
    n_samples, n_features = features.shape
    tail_start = n_samples - n_samples % _CHAIN_LENGTH
    batches = [
        (
            features[span].reshape(-1, length, n_features),
            labels[span].astype(np.int64).reshape(-1, length),
        )
        for span, length in (
            (slice(tail_start), _CHAIN_LENGTH),
            (slice(tail_start, None), n_samples - tail_start),
        )
        if len(labels[span])
    ]

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss = _L2_PENALTY / 2 * parameters @ parameters
        gradient = _L2_PENALTY * parameters
        for batch in batches:
            batch_loss, batch_gradient = negative_log_likelihood(parameters, *batch)
            loss = loss + batch_loss / n_samples
            gradient = gradient + batch_gradient / n_samples
        return loss, gradient

    *weights, false_to_false, false_to_true, true_to_false, true_to_true = minimize(
        objective, n_features + 4
    ).tolist()
    return LinearChainCRF(
        tuple(weights), ((false_to_false, false_to_true), (true_to_false, true_to_true))
    )


def negative_log_likelihood(
    parameters: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and its gradient for equal-length chains using the forward-backward algorithm.

    ``parameters`` contains the feature weights followed by the four transition scores.
    """
    weights = parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    unary_scores = features @ weights
    emissions = np.exp(
        np.stack([-np.maximum(unary_scores, 0), np.minimum(unary_scores, 0)], axis=-1)
    )
    exp_transitions = np.exp(transitions)

    forward = np.empty_like(emissions)
    scales = np.empty_like(unary_scores)
    for t in range(unary_scores.shape[1]):
        unscaled = emissions[:, t] * (forward[:, t - 1] @ exp_transitions if t else 1)
        scales[:, t] = unscaled[:, 0] + unscaled[:, 1]
        forward[:, t] = unscaled / scales[:, t, None]

    backward = np.ones_like(emissions)
    expected_transitions = np.zeros((2, 2))
    for t in reversed(range(1, unary_scores.shape[1])):
        weighted_backward = emissions[:, t] * backward[:, t] / scales[:, t, None]
        backward[:, t - 1] = weighted_backward @ exp_transitions.T
        expected_transitions += exp_transitions * (
            forward[:, t - 1].T @ weighted_backward
        )

    observed_transitions = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    log_partition = np.log(scales).sum() + np.maximum(unary_scores, 0).sum()
    loss = (
        log_partition
        - (unary_scores * labels).sum()
        - observed_transitions @ transitions.ravel()
    )
    residuals = forward[..., 1] * backward[..., 1] - labels
    return (
        loss,
        np.r_[
            np.tensordot(residuals, features, 2),
            expected_transitions.ravel() - observed_transitions,
        ],
    )
