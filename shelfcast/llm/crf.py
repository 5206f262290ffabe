"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

A tag sequence's score is the sum of the feature weights of its tagged tokens, plus `coupling` for each pair of
adjacent tagged tokens. With start and end features, this is equivalent to a general binary linear-chain CRF.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 30.0
_LBFGS_HISTORY_SIZE = 8


class Marginals(NamedTuple):
    """Marginal probabilities that each token is tagged, and that both it and the previous token are tagged."""

    tagged: np.ndarray
    tagged_pair: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class ChainCrf:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> Marginals:
        """Compute marginals with the forward-backward algorithm.

        `features` has one row of weight indices per template. `is_start` marks the first token of each sequence.
        """
        odds = np.exp(self.scores(features).clip(-_MAX_SCORE, _MAX_SCORE))
        transition = np.exp(np.clip(self.coupling, -_MAX_SCORE, _MAX_SCORE))
        has_prev = 1.0 - is_start
        has_next = 1.0 - np.roll(is_start, -1)[::-1]
        forward = _solve_recurrence(transition * odds * has_prev, odds, has_prev)
        backward = _solve_recurrence(
            transition * odds[::-1] * has_next, odds[::-1], has_next
        )[::-1]
        tag_odds = forward * backward / odds
        prev_forward = np.where(is_start, 0.0, np.roll(forward, 1))
        pair = transition * prev_forward * backward
        return Marginals(
            tag_odds / (1 + tag_odds),
            pair / (1 + prev_forward + backward + pair),
            np.log1p(forward).sum(),
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.weights.take(features).sum(axis=0, dtype=np.float64) + self.bias


def fit_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    n_weights: int,
    penalty: float,
) -> ChainCrf:
    """Fit a CRF by maximising the log-likelihood of `tags` with an L2 penalty of `penalty * ||w||^2 / 2`."""
    feature_ids, encoded = np.unique(features, return_inverse=True)
    encoded, n_pairs = encoded.reshape(features.shape), np.count_nonzero(
        tags & np.roll(tags, 1) & ~is_start
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = ChainCrf(params[:-2], *params[-2:])
        marginals = model.marginals(encoded, is_start)
        residuals = marginals.tagged - tags
        weight_gradient = sum(
            np.bincount(row, residuals, len(feature_ids)) for row in encoded
        )
        loss = (
            marginals.log_partition
            - model.scores(encoded[:, tags]).sum()
            - model.coupling * n_pairs
        )
        gradient = np.r_[
            weight_gradient, residuals.sum(), marginals.tagged_pair.sum() - n_pairs
        ]
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    fitted_params = minimise_lbfgs(loss_and_gradient, np.zeros(len(feature_ids) + 2))
    weights = np.zeros(n_weights, np.float32)
    weights[feature_ids] = fitted_params[:-2]
    return ChainCrf(weights, *fitted_params[-2:].tolist())


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a smooth convex objective that returns its value and gradient."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-12:
            step /= 2
        if loss - trial[0] <= 1e-6 * max(abs(loss), 1):
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        result += (
            alphas.pop() - gradient_delta @ result / (step @ gradient_delta)
        ) * step
    return result


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + 1), starting from r = 0, vectorised over t.

    These maps are closed under composition, so the odd indices form a subproblem of half the size.
    """
    if len(a) <= 1:
        return b.copy()
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    odd_values = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    result = np.empty(len(a))
    prev = odd_values[: (len(a) - 1) // 2]
    result[0], result[1::2], result[2::2] = (
        b[0],
        odd_values,
        (a[2::2] * prev + b[2::2]) / (c[2::2] * prev + 1),
    )
    return result
