"""Brute-force reference implementations, written from the algorithms' definitions, for small inputs."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np


def nearest(
    points: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and distances of the k nearest neighbours, using exhaustive search."""
    squared_distances = np.round(((points - query) ** 2).sum(axis=1), 9)
    top_k = np.lexsort((ids, squared_distances))[:k]
    return ids[top_k], np.sqrt(squared_distances[top_k])


def adasyn_sample_counts(
    x: np.ndarray, y: np.ndarray, ids: np.ndarray, k: int = 5
) -> tuple[dict, dict]:
    """Return the synthetic sample count and nearest minority neighbours (IDs and distances) per minority ID."""
    minority = int(y.mean() < 0.5)
    label_by_id = dict(zip(ids, y))
    majority_counts, minority_neighbours = {}, {}
    for index in np.flatnonzero(y == minority):
        others = np.arange(len(y)) != index
        majority_counts[ids[index]] = sum(
            label_by_id[id_] != minority
            for id_ in nearest(x[others], ids[others], x[index], k)[0]
        )
        minority_neighbours[ids[index]] = nearest(
            x[others & (y == minority)], ids[others & (y == minority)], x[index], k
        )
    n_synthetic = len(y) - 2 * len(majority_counts)
    total = sum(majority_counts.values())
    return {
        id_: round(n_synthetic * count / total)
        for id_, count in majority_counts.items()
    }, minority_neighbours


def digamma(n: np.ndarray) -> np.ndarray:
    """Compute the digamma function for positive integers using the harmonic series."""
    return (
        np.concatenate([[0], np.cumsum(1 / np.arange(1, np.max(n)))])[np.asarray(n) - 1]
        - np.euler_gamma
    )


def mutual_information(
    x: np.ndarray, y: np.ndarray, k: int = 3, seed: int = 0
) -> float:
    x = x / (x.std() if np.ptp(x) else 1) + 1e-10 * np.random.default_rng(seed).normal(
        size=len(x)
    )
    terms = []
    for index in range(len(x)):
        distances = np.abs(x - x[index])
        class_distances = np.sort(distances[y == y[index]])
        effective_k = min(k, len(class_distances) - 1)
        terms.append(
            (
                effective_k,
                len(class_distances),
                np.count_nonzero(distances < class_distances[effective_k]),
            )
        )
    k_term, class_size_term, neighbour_term = (
        digamma(np.array(column)).mean() for column in zip(*terms)
    )
    return max(0.0, digamma(len(x)) + k_term - class_size_term - neighbour_term)


def shapiro_wilk(x: np.ndarray) -> float:
    """Compute the W statistic for six or more values, with Royston's corrections to the two outermost weights."""
    n, u = len(x), len(x) ** -0.5
    scores = np.array(
        [NormalDist().inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    outer = scores[-2:] / np.linalg.norm(scores) + [
        0.042981 * u
        - 0.293762 * u**2
        - 1.752461 * u**3
        + 5.682633 * u**4
        - 3.582633 * u**5,
        0.221157 * u
        - 0.147981 * u**2
        - 2.071190 * u**3
        + 4.434685 * u**4
        - 2.706056 * u**5,
    ]
    inner = scores[2:-2] / np.linalg.norm(scores[2:-2]) * np.sqrt(1 - 2 * outer @ outer)
    return float(
        (np.concatenate([-outer[::-1], inner, outer]) @ np.sort(x)) ** 2 / (n * x.var())
    )


def balanced_weights(y: np.ndarray) -> np.ndarray:
    return len(y) / (2 * np.bincount(y)[y])


def logistic_fit(
    x: np.ndarray,
    y: np.ndarray,
    c: float = 1.0,
    penalty: str = "l2",
    balanced: bool = True,
) -> np.ndarray:
    """Return the intercept and coefficients, fitted by accelerated proximal gradient descent with restarts."""
    x_mean = x.mean(axis=0)
    design = np.column_stack([np.ones(len(y)), x - x_mean])
    weights = c * (balanced_weights(y) if balanced else np.ones(len(y)))
    step_size = 4 / np.linalg.eigvalsh((design.T * weights) @ design)[-1]
    current = lookahead = np.zeros(design.shape[1])
    momentum = 0
    for _ in range(50_000):
        updated = lookahead - step_size * design.T @ (
            weights * (probabilities(design[:, 1:], lookahead) - y)
        )
        updated[1:] = (
            updated[1:] / (1 + step_size)
            if penalty == "l2"
            else _soft_threshold(updated[1:], step_size)
        )
        if np.abs(updated - lookahead).max() < 1e-11:
            break
        momentum = (
            0 if (lookahead - updated) @ (updated - current) > 0 else momentum + 1
        )
        current, lookahead = updated, updated + momentum / (momentum + 3) * (
            updated - current
        )
    return np.concatenate([[updated[0] - x_mean @ updated[1:]], updated[1:]])


def probabilities(x: np.ndarray, params: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((params[0] + x @ params[1:]) / 2)


def lasso_fit(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Return the intercept and coefficients, fitted by coordinate descent directly on the rows."""
    centred = x - x.mean(axis=0)
    residual = y - y.mean()
    coefficients = np.zeros(x.shape[1])
    for _ in range(10_000):
        previous = coefficients.copy()
        for index, values in enumerate(centred.T):
            if values.var() > 1e-20:
                residual = residual + values * coefficients[index]
                coefficients[index] = (
                    _soft_threshold(values @ residual / len(y), alpha) / values.var()
                )
                residual = residual - values * coefficients[index]
        if np.abs(coefficients - previous).max() < 1e-11:
            break
    return np.concatenate([[y.mean() - x.mean(axis=0) @ coefficients], coefficients])


def auc(y: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    return float((np.sign(scores[y == 1, None] - scores[y == 0]) + 1).mean() / 2)


def _soft_threshold(value, threshold: float):
    return np.sign(value) * np.maximum(np.abs(value) - threshold, 0)
