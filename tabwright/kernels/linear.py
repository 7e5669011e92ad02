"""Partial aggregates for linear models and correlations, which can be summed across blocks of rows."""

from __future__ import annotations

import numpy as np

_MARGINS_PER_BATCH = 2**15


def pairwise_moments(x: np.ndarray) -> np.ndarray:
    """Return the count and the sums of x_i, x_i^2 and x_i * x_j over the rows where neither column i nor j is NaN."""
    observed = (~np.isnan(x)).astype(np.float64)
    x = np.nan_to_num(x)
    return np.stack(
        [observed.T @ observed, x.T @ observed, (x * x).T @ observed, x.T @ x]
    )


def gram_per_part(
    x: np.ndarray, y: np.ndarray, part_ids: np.ndarray, num_parts: int
) -> np.ndarray:
    """Return the Gram matrix of ``[1, x, y]`` for each group of rows with the same part id."""
    augmented = np.column_stack([np.ones(len(y)), x, y])
    return np.stack(
        [
            augmented[part_ids == i].T @ augmented[part_ids == i]
            for i in range(num_parts)
        ]
    )


def log_loss_terms(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the weighted log loss, its gradient and its flattened Hessian. ``coefficients[0]`` is the intercept."""
    margin = coefficients[0] + x @ coefficients[1:]
    exp_term = np.exp(-np.abs(margin))
    loss = weight @ (np.log1p(exp_term) + np.maximum(margin, 0) - y * margin)
    residual = weight * (np.where(margin > 0, 1, exp_term) / (1 + exp_term) - y)
    curvature = weight * exp_term / (1 + exp_term) ** 2
    cross_terms = curvature @ x
    hessian = np.block(
        [[curvature.sum(), cross_terms], [cross_terms[:, None], (x.T * curvature) @ x]]
    )
    return np.concatenate([[loss, residual.sum()], residual @ x, hessian.ravel()])


def class_loss_terms(x: np.ndarray, label: int, coefficients: np.ndarray) -> np.ndarray:
    """Compute unweighted :func:`log_loss_terms` on rows of one class, for the model in each row of ``coefficients``.

    Pairwise column products are computed once, and a single matrix product turns them into every model's Hessian.
    """
    num_models, num_coefs = coefficients.shape
    triu_i, triu_j = np.triu_indices(num_coefs)
    # Flip the sign by label so that a positive margin means a misclassification in either class.
    signed_x = np.vstack([np.ones(len(x)), x.T]) * (1 - 2 * label)
    loss = np.zeros(num_models)
    gradient = np.zeros((num_models, num_coefs))
    upper = np.zeros((num_models, len(triu_i)))
    for batch in np.array_split(
        signed_x, len(x) * num_models // _MARGINS_PER_BATCH + 1, axis=1
    ):
        margin = coefficients @ batch
        exp_term = np.exp(-np.abs(margin))
        max_prob = 1 / (1 + exp_term)
        loss += np.log1p(exp_term).sum(axis=1) + np.maximum(margin, 0).sum(axis=1)
        gradient += (np.maximum(exp_term, margin > 0) * max_prob) @ batch.T
        upper += (exp_term * max_prob * max_prob) @ (batch[triu_i] * batch[triu_j]).T
    hessian = np.empty((num_models, num_coefs, num_coefs))
    hessian[:, triu_i, triu_j] = hessian[:, triu_j, triu_i] = upper
    return np.column_stack([loss, gradient, hessian.reshape(num_models, -1)])
