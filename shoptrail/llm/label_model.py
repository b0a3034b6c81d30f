"""A generative label model for weak supervision, and a linear classifier for its soft labels.

Given a document's latent class, each noisy labelling function (LF) fires at its own rate, which may
depend on one other LF. The dependency tree is also learned (Chow and Liu, 1968), so that correlated
LFs are not double-counted.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from shoptrail.llm import arrays

_EM_ROUNDS = 30
_PSEUDO_COUNT = 0.05
# Strength, in pseudo-documents, of the prior that an LF is independent of its parent.
_INDEPENDENCE = 10
_NEWTON_STEPS = 50
_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured generative model of labelling function (LF) votes.

    ``rates[y, i, a, b]`` is the probability that LF i votes a, given class y and parent vote b.
    ``accuracies`` holds the estimated precision of each LF.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of binary votes."""
        votes = votes.astype(np.intp)
        log_ratios = np.log(self.rates[1] / self.rates[0])
        total_log_ratio = log_ratios[
            np.arange(votes.shape[1]), votes, votes[:, self.parents]
        ].sum(axis=1)
        return sigmoid(total_log_ratio + np.log(self.prior / (1 - self.prior)))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree. Root node 0 is its own parent."""
    parents = np.zeros(len(edge_weights), np.intp)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _fit_maximum_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Fit the model to ``votes`` (the M-step), where ``weights[y]`` holds class y's row weights."""
    lf_indices = np.arange(votes.shape[1])
    one_hot = np.stack([1.0 - votes, votes], axis=2).reshape(
        len(votes), 2 * len(lf_indices)
    )
    joint = (
        np.stack([one_hot.T * weight @ one_hot for weight in weights]) + _PSEUDO_COUNT
    )
    joint = joint.reshape(2, len(lf_indices), 2, len(lf_indices), 2).swapaxes(2, 3)
    marginal = joint.sum(4, keepdims=True)
    parent_marginal = joint.sum(3, keepdims=True)
    total = marginal.sum(3, keepdims=True)
    mutual_info = (joint * np.log(joint * total / (marginal * parent_marginal))).sum(
        axis=(0, 3, 4)
    )
    parents = _maximum_spanning_tree(mutual_info)
    rates = (
        (joint + _INDEPENDENCE * marginal / total) / (parent_marginal + _INDEPENDENCE)
    )[:, lf_indices, parents]
    rates[:, 0] = (marginal / total)[:, 0, 0]
    class_counts = total[:, 0, 0, 0, 0]
    positives = marginal[:, :, 0, 1, 0]
    return LabelModel(
        class_counts[1] / class_counts.sum(),
        parents,
        rates,
        positives[1] / positives.sum(axis=0),
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    """Fit by expectation maximisation to distinct rows of ``votes`` that occur ``counts`` times.

    ``labels`` is NaN for unlabelled rows, which are initialised from ``posteriors``. Any labelled
    rows are upweighted to at least the total weight of the unlabelled rows, which prevents the
    classes from drifting regardless of the amount of unlabelled data.
    """
    is_labelled = ~np.isnan(labels)
    labelled_weight = max(
        counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1), 1
    )
    counts = np.where(is_labelled, labelled_weight * counts, counts)
    for _ in range(_EM_ROUNDS):
        soft_labels = np.where(is_labelled, labels, posteriors)
        model = _fit_maximum_likelihood(
            votes, counts * np.stack([1 - soft_labels, soft_labels])
        )
        posteriors = model.posterior(votes)
    return model


@dataclass(frozen=True)
class FeatureMatrix:
    """A matrix of ``dense`` columns followed by ``width`` sparse binary columns in CSR layout.

    The nonzero sparse columns of row ``i`` are ``indices[offsets[i]:offsets[i + 1]]``.
    """

    dense: np.ndarray
    indices: np.ndarray
    offsets: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        dense_weights, sparse_weights = np.split(weights, [self.dense.shape[1]])
        return (self.dense * dense_weights).sum(1) + arrays.segment_sums(
            sparse_weights[self.indices], self.offsets
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``X.T @ values``."""
        repeated_values = np.repeat(values, np.diff(self.offsets))
        return np.append(
            values @ self.dense, np.bincount(self.indices, repeated_values, self.width)
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system using the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in rhs:
        squared_norm = residual @ residual
        product = matvec(direction)
        if squared_norm <= _TOLERANCE * (rhs @ rhs):
            break
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution


def fit_logistic(
    features: FeatureMatrix,
    targets: np.ndarray,
    prior_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to soft ``targets`` in [0, 1] using Newton's method.

    Each weight is regularised towards its prior with its own L2 penalty.
    """

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features.times(weights)
        cross_entropy = np.logaddexp(0, log_odds) - targets * log_odds
        return cross_entropy.sum() + penalties @ (weights - prior_weights) ** 2 / 2

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(features.times(weights))
        gradient = features.transposed_times(probs - targets) + penalties * (
            weights - prior_weights
        )
        variances = probs * (1 - probs)
        return _solve_conjugate_gradient(
            lambda v: features.transposed_times(variances * features.times(v))
            + penalties * v,
            -gradient,
        )

    weights = prior_weights
    for _ in range(_NEWTON_STEPS):
        step = compute_newton_step(weights)
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
