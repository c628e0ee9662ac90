"""A logistic classifier chain for multi-label data (Read et al., Machine Learning 85, 2011).

Each link takes the sparse features and the predicted probabilities of all earlier labels as input.
It is trained on out-of-fold probabilities, which are as noisy as those seen at inference time.
Training on the true labels or on in-sample predictions would make it rely on them too heavily.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hemwise.llm.kernels.segments import segment_sums
from hemwise.llm.learning.descent import Weights, run_gradient_descent, sigmoid
from hemwise.llm.learning.sparse import SparseRows


@dataclass(frozen=True)
class ChainSettings:
    """Hyperparameters for feature selection and training.

    A feature is selected if it multiplies a label's odds by more than ``min_lift`` and its G-test
    statistic is at least ``min_evidence``.
    """

    folds: int = 4
    min_lift: float = 3.0
    min_evidence: float = 8.0
    steps: int = 200
    rate: float = 0.5
    penalty: float = 0.03


@dataclass(frozen=True)
class ChainLink:
    """One label's logistic model: weights for ``features`` and ``earlier`` labels, plus a bias."""

    features: np.ndarray
    earlier: np.ndarray
    bias: float

    def probabilities(self, rows: SparseRows, earlier: np.ndarray) -> np.ndarray:
        """Predict the label's probability for each row, given the earlier labels' probabilities."""
        feature_logits = segment_sums(
            self.features[rows.columns] * rows.values, rows.offsets
        )
        return sigmoid(feature_logits + earlier @ self.earlier + self.bias)


class _LabelTask(NamedTuple):
    """Training data for one label: ``rows`` of ``width`` features and ``earlier`` predictions."""

    rows: SparseRows
    width: int
    earlier: np.ndarray
    label: np.ndarray


def fit_chain(
    rows: SparseRows, labels: np.ndarray, n_features: int, settings: ChainSettings
) -> list[ChainLink]:
    """Fit a classifier chain with one link per column of ``labels``."""
    links, earlier = [], np.empty((len(labels), 0))
    for label in labels.T.astype(bool):
        task = _LabelTask(rows, n_features, earlier, label)
        links.append(_fit_link(task, np.ones(len(label), bool), settings))
        if len(links) < labels.shape[1]:
            earlier = np.column_stack([earlier, _predict_out_of_fold(task, settings)])
    return links


def predict_chain_probabilities(
    links: Sequence[ChainLink], rows: SparseRows
) -> np.ndarray:
    """Predict the probabilities of all labels, with one column per link."""
    probs = np.empty((len(rows.offsets) - 1, 0))
    for link in links:
        probs = np.column_stack([probs, link.probabilities(rows, probs)])
    return probs


def _predict_out_of_fold(task: _LabelTask, settings: ChainSettings) -> np.ndarray:
    """Predict each row's probability using a link fitted on the other folds."""
    fold_ids = np.arange(len(task.label)) % settings.folds
    probs = np.empty(len(task.label))
    for is_held_out in (fold_ids == fold for fold in range(settings.folds)):
        link = _fit_link(task, ~is_held_out, settings)
        probs[is_held_out] = link.probabilities(task.rows, task.earlier)[is_held_out]
    return probs


def _fit_link(
    task: _LabelTask, is_seen: np.ndarray, settings: ChainSettings
) -> ChainLink:
    """Fit an L2-regularized logistic regression on the selected features and earlier labels.

    ``is_seen`` is a boolean mask of the training rows.
    """
    rows, n_features, earlier, label = task
    selected = _select_features(task, is_seen, settings)
    column_to_weight = np.full(n_features, -1, np.int32)
    column_to_weight[selected] = np.arange(len(selected))
    entry_idx = np.flatnonzero(column_to_weight[rows.columns] >= 0)
    row_idx = np.searchsorted(rows.offsets, entry_idx, "right") - 1
    weight_idx = column_to_weight[rows.columns[entry_idx]]
    values = rows.values[entry_idx]
    feature_weights = np.zeros(len(selected))
    label_weights = np.zeros(earlier.shape[1])
    bias = np.zeros(1)

    def compute_gradients() -> Weights:
        logits = (
            np.bincount(row_idx, feature_weights[weight_idx] * values, len(label))
            + earlier @ label_weights
            + bias
        )
        errors = (sigmoid(logits) - label) * is_seen
        return {
            "own": np.bincount(
                weight_idx, errors[row_idx] * values, len(feature_weights)
            )
            + settings.penalty * feature_weights,
            "carried": errors @ earlier + settings.penalty * label_weights,
            "bias": errors.sum(keepdims=True),
        }

    weights = {"own": feature_weights, "carried": label_weights, "bias": bias}
    run_gradient_descent(weights, compute_gradients, settings.steps, settings.rate)
    dense_weights = np.zeros(n_features, np.float32)
    dense_weights[selected] = feature_weights
    return ChainLink(dense_weights, label_weights, float(bias[0]))


def _select_features(
    task: _LabelTask, is_seen: np.ndarray, settings: ChainSettings
) -> np.ndarray:
    """Select features positively associated with the label, using lift and a G-test."""

    def count_occurrences(row_mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(task.width, np.int64)
        np.add.at(
            counts, task.rows.columns[row_mask.repeat(np.diff(task.rows.offsets))], 1
        )
        return counts

    pos_counts = count_occurrences(is_seen & task.label)
    neg_counts = count_occurrences(is_seen & ~task.label)
    base_rate = task.label[is_seen].sum() / max(is_seen.sum(), 1)
    candidates = np.flatnonzero(
        pos_counts * (1 - base_rate) > settings.min_lift * neg_counts * base_rate
    )
    pos_counts = pos_counts[candidates]
    neg_counts = neg_counts[candidates]
    total = pos_counts + neg_counts
    log_likelihood_ratio = pos_counts * np.log(pos_counts / (total * base_rate))
    log_likelihood_ratio += neg_counts * np.log(
        np.maximum(neg_counts, 1) / (total * (1 - base_rate))
    )
    return candidates[2 * log_likelihood_ratio >= settings.min_evidence]
