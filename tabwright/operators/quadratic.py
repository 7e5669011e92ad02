"""L1-regularised quadratic solver for fitting linear models from statistics aggregated by Spark."""

from __future__ import annotations

import numpy as np

from tabwright.errors import ConvergenceError

_STEPS_PER_FEATURE = 100


def minimise_quadratic(
    hessian: np.ndarray, target: np.ndarray, l1: np.ndarray, x0: np.ndarray
) -> np.ndarray:
    """Minimise ``x' hessian x / 2 - target' x + l1' |x|`` using the active set method of Osborne et al. (2000).

    The Hessian has one row per feature, regardless of the number of training rows.
    """
    # Add a tiny ridge term so that duplicate columns do not make the matrix singular.
    hessian = hessian + np.diag(1e-12 * np.diag(hessian) + 1e-100)
    x = x0.copy()
    sign = np.sign(x0)
    unpenalised = l1 == 0
    for _ in range(_STEPS_PER_FEATURE * len(x)):
        active = (sign != 0) | unpenalised
        candidate = np.zeros_like(x)
        candidate[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (target - l1 * sign)[active]
        )
        sign_changes = np.flatnonzero((candidate * sign < 0) & ~unpenalised)
        if len(sign_changes):
            step_sizes = x[sign_changes] / (x[sign_changes] - candidate[sign_changes])
            x += step_sizes.min() * (candidate - x)
            x[sign_changes[step_sizes.argmin()]] = sign[
                sign_changes[step_sizes.argmin()]
            ] = 0
            continue
        x = candidate
        negative_gradient = target - hessian @ x
        kkt_violation = np.where(active, 0, np.abs(negative_gradient) - l1 * (1 + 1e-9))
        if kkt_violation.max() <= 0:
            return x
        sign[kkt_violation.argmax()] = np.sign(
            negative_gradient[kkt_violation.argmax()]
        )
    raise ConvergenceError("the L1 fit did not settle on a set of features")
