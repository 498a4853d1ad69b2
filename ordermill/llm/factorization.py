"""A factorization machine for binary features, with a logistic output.

Each feature has a linear weight and a low-rank vector of latent factors. A row's logit is the sum
of the bias, its features' weights and the pairwise inner products of their factors. The pairwise
term is computed in linear time as (square of the sum - sum of the squares) / 2. See Rendle,
"Factorization machines" (ICDM 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from ordermill.llm.ragged import RaggedArray

# Small enough that an unpacked block stays in CPU cache between the two matrix multiplications.
_BLOCK_ROWS = 12


@dataclass(frozen=True)
class OptimizerConfig:
    """Settings for mini-batch Adam. The learning ``rate`` decays to zero over ``steps`` steps.

    Weights get an L1 penalty, which keeps noise features at zero, and factors get an L2 penalty.
    Neither scales with the row count, so their effect shrinks as the training set grows.

    A row can have a thousand unproven features, enough to memorise any labels. Their learning rate
    is scaled by ``unproven_pace``, and their weights and factors get an extra L1 penalty in units
    of the gradient expected from noise alone. For factors this penalty ramps up over the first
    half of training, because an interaction has no gradient once both factor vectors are zero.
    """

    rank: int = 8
    steps: int = 800
    batch_rows: int = 2048
    rate: float = 0.1
    weight_penalty: float = 1.0
    factor_penalty: float = 5.0
    seed: int = 0
    unproven_pace: float = 0.1
    unproven_weight_penalty: float = 3.0
    unproven_factor_penalty: float = 1.0


@dataclass(frozen=True)
class FactorizationMachine:
    """Row ``i`` of ``parameters`` is the weight of feature ``i``, followed by its factors."""

    bias: np.ndarray
    parameters: np.ndarray

    def probabilities(self, rows: RaggedArray) -> np.ndarray:
        """Return the probability of label 1 for each row of distinct feature indices."""
        factor_sums = rows.look_up(self.parameters[:, 1:]).reduce()
        return self._chances(rows.look_up(self._alone()).reduce(), factor_sums)

    def gradients(
        self, rows: RaggedArray | np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bias and parameter gradients of the sample-weighted log loss.

        ``rows`` holds either feature indices or bits packed by ``RaggedArray.to_bits``.
        """
        n_features = len(self.parameters)
        bits = rows.to_bits(n_features) if isinstance(rows, RaggedArray) else rows
        coefs = _to_float32(np.vstack([self._alone(), self.parameters.T[1:]]))
        errors = np.zeros(len(bits))
        totals = np.zeros_like(coefs)
        for start in range(0, len(bits), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            dense = np.unpackbits(bits[block], axis=1, count=n_features).astype(
                np.float32
            )
            sums = coefs @ dense.T
            errors[block] = (
                self._chances(sums[0], sums[1:].T) - labels[block]
            ) * weights[block]
            sums[0] = 1
            totals += _to_float32(sums * errors[block]) @ dense
        grads = totals.T.astype(float)
        # Exclude each feature's interaction with itself.
        grads[:, 1:] -= grads[:, :1] * self.parameters[:, 1:]
        return errors.sum(keepdims=True), grads

    def _alone(self) -> np.ndarray:
        return self.parameters[:, 0] - (self.parameters[:, 1:] ** 2).sum(axis=1) / 2

    def _chances(self, linear_terms: np.ndarray, factor_sums: np.ndarray) -> np.ndarray:
        log_odds = self.bias + linear_terms + (factor_sums**2).sum(axis=1) / 2
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_factorization_machine(
    rows: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    is_unproven: np.ndarray,
    config: OptimizerConfig,
) -> FactorizationMachine:
    """Fit a model to bit-packed rows with binary labels, weighted by ``counts``.

    ``is_unproven`` flags features that are not known to predict the label on their own. With no
    training rows, predicted probabilities are near 0.
    """
    rng = np.random.default_rng(config.seed)
    n_features = len(is_unproven)
    base_rate = (labels @ counts + 0.01) / (counts.sum() + 1)
    feature_counts = np.zeros(n_features)
    for row, count in zip(rows, counts):
        feature_counts += count * np.unpackbits(row, count=n_features)
    init_params = (
        rng.normal(0, 0.01, (n_features, 1 + config.rank))
        * (feature_counts > 0)[:, None]
    )
    model = FactorizationMachine(np.log([base_rate / (1 - base_rate)]), init_params)
    noise = is_unproven * np.sqrt(feature_counts * base_rate * (1 - base_rate))
    lr_scales = np.where(is_unproven, config.unproven_pace, 1.0)[:, None]
    bias_optimizer = _Adam(model.bias)
    optimizer = _Adam(model.parameters)
    # Importance sampling: sample high-count rows more often, then reweight to stay unbiased.
    sample_probs = np.minimum(1, counts * config.batch_rows / max(1, len(rows)))
    for step in range(config.steps):
        batch = np.flatnonzero(rng.random(len(rows)) < sample_probs)
        weights = counts[batch] / sample_probs[batch]
        bias_grad, grads = model.gradients(rows[batch], labels[batch], weights)
        grads[:, 0] += config.weight_penalty * np.sign(model.parameters[:, 0])
        grads[:, 1:] += config.factor_penalty * model.parameters[:, 1:]
        lr = config.rate * (1 - step / config.steps)
        factor_l1 = config.unproven_factor_penalty * min(1, 2 * step / config.steps)
        l1_penalties = np.outer(
            noise, [config.unproven_weight_penalty, *[factor_l1] * config.rank]
        )
        bias_optimizer.descend(bias_grad, lr)
        optimizer.descend(grads, lr * lr_scales, l1_penalties)
    return model


def _to_float32(values: np.ndarray) -> np.ndarray:
    """Cast to float32, flushing tiny values to zero to avoid slow subnormal arithmetic."""
    return np.ascontiguousarray(np.where(abs(values) < 1e-30, 0, values), np.float32)


class _Adam:
    def __init__(self, values: np.ndarray) -> None:
        self._values = values
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def descend(
        self, grad: np.ndarray, lr: ArrayLike, l1_penalty: ArrayLike = 0.0
    ) -> None:
        """Apply one Adam update in place, followed by L1 soft thresholding."""
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * grad
        self._square = 0.999 * self._square + 0.001 * grad**2
        step_size = lr / (np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-12)
        self._values -= step_size * self._mean / (1 - 0.9**self._steps)
        self._values -= np.clip(
            self._values, -step_size * l1_penalty, step_size * l1_penalty
        )
