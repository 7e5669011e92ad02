"""Regularised logistic regression using Newton's method, fitting multiple models in shared passes over the data.

MLlib's L-BFGS takes 50 to 80 passes per model on correlated indicator columns. With a few dozen features the Hessian
is small enough to aggregate along with the gradient, so a fit converges in about seven passes, which the 120 fits of
a cross-validated grid search share. The cost per row is quadratic in the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabwright.errors import ConvergenceError, InputError, SettingsError
from tabwright.functions.columns import double_literal_sql, quote_identifier, sum_sql
from tabwright.kernels.arrays import group_indices
from tabwright.kernels.linear import class_loss_terms, log_loss_terms
from tabwright.operators.quadratic import minimise_quadratic
from tabwright.operators.splitting import (
    CLASSES,
    validate_class_weights,
    training_weights,
)
from tabwright.operators.training_rows import TrainingRows

# Newton's method converges quadratically, so the remaining error is much smaller than this step size.
_STEP_TOLERANCE = 2e-3


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for minimising ``c`` times the total log loss plus a penalty. The intercept is not penalised.

    The ``l2`` penalty is half the sum of squared coefficients, and ``l1`` is the sum of their absolute values.
    ``balanced`` weights rows so that both classes contribute equally; ``class_weights`` overrides it with explicit
    weights for class 0 and class 1. A fit that has not converged after ``max_passes`` raises :class:`ConvergenceError`.
    """

    c: float = 1.0
    penalty: str = "l2"
    balanced: bool = True
    class_weights: tuple[float, float] | None = None
    max_passes: int = 100

    def __post_init__(self):
        object.__setattr__(
            self, "class_weights", validate_class_weights(self.class_weights)
        )
        if self.penalty not in ("l1", "l2") or not 0 < self.c < math.inf:
            raise SettingsError(
                f"the penalty must be l1 or l2 and c positive, got {self.penalty!r} and {self.c}"
            )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model that scores batch or streaming data with a native column expression."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    settings: LogisticSettings

    def probability(self) -> Column:
        """Return the probability of class 1, or null if any feature is missing."""
        terms = [
            f"{double_literal_sql(weight)} * {quote_identifier(name)}"
            for name, weight in zip(self.features, self.coefficients)
        ]
        return expr(
            f"nanvl(1 / (1 + exp(-{sum_sql([double_literal_sql(self.intercept), *terms])})), null)"
        )

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self.probability())


class FitSpec(NamedTuple):
    """Specification of one fit: its settings, the ``parts`` to train on and the ``features`` (all by default)."""

    settings: LogisticSettings = LogisticSettings()
    parts: Collection[int] = (0,)
    features: Sequence[str] | None = None


def train_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: LogisticSettings | None = None,
) -> LogisticModel:
    """Fit a single model on all rows of ``df``. Features must not contain missing values."""
    rows = TrainingRows.of(df, features, label).spread_for(1)
    return fit_logistic_models(rows, [FitSpec(settings or LogisticSettings())])[0]


def fit_logistic_models(
    rows: TrainingRows, specs: Sequence[FitSpec]
) -> list[LogisticModel]:
    """Fit multiple models, sharing each pass over the data among those that have not yet converged."""
    solvers = [_NewtonSolver(rows, spec) for spec in specs]
    while active_solvers := [solver for solver in solvers if not solver.converged]:
        for solver, terms in zip(
            active_solvers, _compute_loss_terms(rows, active_solvers)
        ):
            solver.advance(terms)
    return [solver.model() for solver in solvers]


def _row_weights(counts: np.ndarray, spec: FitSpec) -> np.ndarray:
    """Return sample weights indexed by part and class, scaled by ``c``."""
    part_mask = np.isin(np.arange(len(counts)), list(spec.parts))
    class_counts = dict(zip(CLASSES, counts[part_mask].sum(axis=0).tolist()))
    if not all(class_counts.values()):
        raise InputError(
            f"fitting a classifier needs rows of both classes, but the train rows have {class_counts}"
        )
    class_weights = training_weights(
        class_counts, spec.settings.balanced, spec.settings.class_weights
    )
    return spec.settings.c * np.outer(part_mask, class_weights)


def _compute_loss_terms(
    rows: TrainingRows, solvers: Sequence[_NewtonSolver]
) -> list[np.ndarray]:
    """Compute the loss, gradient and Hessian at each solver's trial point in a single pass over the rows."""
    trials = [(solver.columns, solver.weights, solver.trial) for solver in solvers]
    end_offsets = np.cumsum(
        [1 + len(trial) + len(trial) ** 2 for _, _, trial in trials]
    )

    def compute_terms(x: np.ndarray, y: np.ndarray, part: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                log_loss_terms(x[:, cols], y, weights[part, y], coefs)
                for cols, weights, coefs in trials
            ]
        )

    def compute_shared_terms(
        x: np.ndarray, y: np.ndarray, part: np.ndarray
    ) -> np.ndarray:
        cols, weights, coefs = map(np.array, zip(*trials))
        total = 0
        for group_key, row_indices in group_indices(part * len(CLASSES) + y):
            part_id, label = divmod(group_key, len(CLASSES))
            total += weights[:, part_id, label, None] * class_loss_terms(
                x[np.ix_(row_indices, list(cols[0]))], label, coefs
            )
        return total.ravel()

    # Precomputing pairwise column products pays off when more models share them than there are columns.
    share_products = len(trials) > len(solvers[0].trial) and all(
        cols == solvers[0].columns for cols, _, _ in trials
    )
    terms = rows.sum(
        compute_shared_terms if share_products else compute_terms,
        (int(end_offsets[-1]),),
    )
    if not np.isfinite(terms).all():
        raise InputError(
            "the features hold missing or infinite values; fill them before fitting"
        )
    return np.split(terms, end_offsets[:-1])


class _NewtonSolver:
    """Newton solver for a single model. ``trial`` is the point at which the next pass evaluates the loss."""

    def __init__(self, rows: TrainingRows, spec: FitSpec):
        self._features = (
            rows.features if spec.features is None else tuple(spec.features)
        )
        self._settings = spec.settings
        self.columns = [rows.features.index(name) for name in self._features]
        self.weights = _row_weights(rows.counts, spec)
        penalty_mask = np.array([0.0] + [1.0] * len(self._features))
        self._l1 = penalty_mask * (spec.settings.penalty == "l1")
        self._l2 = penalty_mask * (spec.settings.penalty == "l2")
        self._best = np.zeros_like(penalty_mask)
        self._best_objective = math.inf
        self.trial = self._best
        self.converged = False
        self._passes = 0

    def model(self) -> LogisticModel:
        return LogisticModel(
            self._features,
            tuple(self.trial[1:].tolist()),
            float(self.trial[0]),
            self._settings,
        )

    def advance(self, terms: np.ndarray) -> None:
        """Take a Newton step, or backtrack by halving the previous step if it increased the objective."""
        self._passes += 1
        if self._passes > self._settings.max_passes:
            raise ConvergenceError(
                f"no convergence under {self._settings}; scale the features or raise max_passes"
            )
        num_params = len(self.trial)
        loss = terms[0]
        gradient = terms[1 : num_params + 1]
        hessian = terms[num_params + 1 :].reshape(num_params, num_params)
        objective = loss + self._l1 @ np.abs(self.trial) + self._l2 @ self.trial**2 / 2
        if objective > self._best_objective * (1 + 1e-12):
            self.trial = (self._best + self.trial) / 2
            return
        self._best, self._best_objective = self.trial, objective
        target = hessian @ self._best - gradient
        self.trial = minimise_quadratic(
            hessian + np.diag(self._l2), target, self._l1, self._best
        )
        step = self.trial - self._best
        # Scale the step by each feature's typical magnitude to measure its effect on the margins regardless of units.
        feature_scales = np.sqrt(np.diag(hessian) / max(hessian[0, 0], 1e-300))
        self.converged = (
            np.abs(step) * np.maximum(feature_scales, 1)
        ).max() < _STEP_TOLERANCE
