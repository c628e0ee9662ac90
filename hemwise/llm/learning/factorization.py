"""Second-order factorization machine for binary classification (Rendle, ICDM 2010)."""

from dataclasses import dataclass

import numpy as np

from hemwise.llm.kernels.segments import owners, segment_sums
from hemwise.llm.learning.descent import Weights, run_gradient_descent, sigmoid
from hemwise.llm.learning.sparse import SparseRows


@dataclass(frozen=True)
class FactorizationSettings:
    """Latent factor rank and training hyperparameters."""

    rank: int = 8
    steps: int = 400
    batch_size: int = 48
    rate: float = 0.03
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Classifier with logit ``bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j`` for sparse ``x``."""

    weights: Weights

    @classmethod
    def untrained(
        cls, num_features: int, settings: FactorizationSettings
    ) -> "FactorizationMachine":
        """Create a model with all weights initialized to zero."""
        shapes = {
            "bias": 1,
            "linear": num_features,
            "factors": (settings.rank, num_features),
        }
        return cls(
            {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}
        )

    def train(
        self, rows: SparseRows, labels: np.ndarray, settings: FactorizationSettings
    ) -> None:
        """Minimize the L2-regularized log loss, starting from small random factors."""
        rng = np.random.default_rng(settings.seed)
        self.weights["factors"][:] = rng.normal(0, 0.01, self.weights["factors"].shape)

        def compute_batch_gradients() -> Weights:
            batch_indices = rng.integers(len(labels), size=settings.batch_size)
            gradients = self.gradients(rows.take(batch_indices), labels[batch_indices])
            for name in ("linear", "factors"):
                gradients[name] += settings.penalty * self.weights[name]
            return gradients

        run_gradient_descent(
            self.weights, compute_batch_gradients, settings.steps, settings.rate
        )

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute each row's logit, in time linear in its number of non-zero features."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean log loss."""
        logits, factor_terms, factor_sums = self._forward(rows)
        errors = (sigmoid(logits) - labels) / len(labels)
        row_indices = owners(rows.offsets)
        weighted_errors = errors[row_indices] * rows.values
        linear_weights = self.weights["linear"]

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.columns, values, len(linear_weights)).astype(
                linear_weights.dtype
            )

        return {
            "bias": errors.sum(keepdims=True),
            "linear": sum_by_feature(weighted_errors),
            "factors": np.stack(
                [
                    sum_by_feature(weighted_errors * other_sums)
                    for other_sums in factor_sums[:, row_indices] - factor_terms
                ]
            ),
        }

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, along with the factor terms and sums needed for the gradients.

        For each factor, the pairwise interactions sum to half of (squared sum - sum of squares).
        """
        factor_terms = self.weights["factors"].take(rows.columns, axis=1) * rows.values
        factor_sums = np.stack(
            [segment_sums(factor, rows.offsets) for factor in factor_terms]
        )
        unary_terms = self.weights["linear"][rows.columns] * rows.values - 0.5 * (
            factor_terms**2
        ).sum(axis=0)
        logits = segment_sums(unary_terms, rows.offsets) + 0.5 * (factor_sums**2).sum(
            axis=0
        )
        return logits + self.weights["bias"], factor_terms, factor_sums
