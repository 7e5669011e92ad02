"""Lasso regression on a label, with the penalty chosen by cross-validation.

Squared error depends on the data only through its Gram matrix. A single pass computes one small Gram matrix per fold,
and all cross-validation fits (500 by default) are solved from those matrices without rereading the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.errors import InputError
from tabwright.functions.columns import column, vector
from tabwright.kernels.arrays import to_matrix
from tabwright.kernels.linear import gram_per_part
from tabwright.operators.blockwise import sum_over_batches, sample_origin
from tabwright.operators.quadratic import minimise_quadratic


@dataclass(frozen=True)
class LassoFit:
    """A fitted lasso model, minimising half the mean squared error plus ``alpha`` times the coefficients' L1 norm."""

    alpha: float
    intercept: float
    coefficients: dict[str, float]

    @property
    def importances(self) -> dict[str, float]:
        return {
            name: abs(coefficient) for name, coefficient in self.coefficients.items()
        }


def cross_validated_lasso(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    fold_col: str,
    folds: int = 5,
    alphas: int = 100,
    min_alpha_ratio: float = 1e-3,
) -> LassoFit:
    """Select the alpha with the lowest mean validation error across the folds in ``fold_col``, then refit on all rows.

    Candidates are log-spaced from the smallest alpha that zeroes every coefficient down to ``min_alpha_ratio`` times
    that value. Features are not standardised and must not contain missing values.
    """
    origin = sample_origin(df, features)

    def compute_fold_grams(batch: pa.RecordBatch) -> np.ndarray:
        return gram_per_part(
            to_matrix(batch["x"]) - origin,
            batch["y"].to_numpy(),
            batch["fold"].to_numpy(),
            folds,
        )

    train_df = df.select(
        vector(features), column(label).cast("double"), column(fold_col)
    ).toDF("x", "y", "fold")
    fold_grams = sum_over_batches(
        train_df, compute_fold_grams, (folds, len(features) + 2, len(features) + 2)
    )
    total_gram = fold_grams.sum(axis=0)
    if not total_gram[0, 0]:
        raise InputError("there are no rows to fit the lasso on")

    max_alpha = np.abs(_covariances(total_gram)[:-1, -1]).max()
    alpha_grid = max_alpha * np.geomspace(1, min_alpha_ratio, alphas)
    errors = np.zeros(alphas)
    for validation_gram in fold_grams:
        if 0 < validation_gram[0, 0] < total_gram[0, 0]:
            residual_weights = np.column_stack(
                [
                    -_lasso_path(total_gram - validation_gram, alpha_grid),
                    np.ones(alphas),
                ]
            )
            errors += (
                np.einsum(
                    "ai,ij,aj->a", residual_weights, validation_gram, residual_weights
                )
                / validation_gram[0, 0]
            )
    best_index = int(errors.argmin())
    shifted_intercept, *coefficients = _lasso_path(
        total_gram, alpha_grid[: best_index + 1]
    )[-1].tolist()
    intercept = float(shifted_intercept - origin @ coefficients)
    return LassoFit(
        float(alpha_grid[best_index]), intercept, dict(zip(features, coefficients))
    )


def _covariances(gram: np.ndarray) -> np.ndarray:
    means = gram[0, 1:] / gram[0, 0]
    return gram[1:, 1:] / gram[0, 0] - np.outer(means, means)


def _lasso_path(gram: np.ndarray, alphas: np.ndarray) -> np.ndarray:
    """Return the intercept and coefficients for each of the decreasing ``alphas``, warm-starting from the last fit."""
    covariances = _covariances(gram)
    means = gram[0, 1:] / gram[0, 0]
    coefficients, fits = np.zeros(len(means) - 1), []
    for alpha in alphas:
        if alpha > 0:
            penalty = np.full(len(coefficients), alpha)
            coefficients = minimise_quadratic(
                covariances[:-1, :-1], covariances[:-1, -1], penalty, coefficients
            )
        fits.append([means[-1] - means[:-1] @ coefficients, *coefficients])
    return np.array(fits)
