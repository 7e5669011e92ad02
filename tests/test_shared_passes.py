import tracemalloc

import numpy as np
import pytest

from tabwright.kernels import linear, shadows
from tabwright.operators.blockwise import sum_over_batches
from tabwright.operators.logistic import FitSpec, LogisticSettings, fit_logistic_models
from tabwright.operators.training_rows import TrainingRows
from tests.support import matrix_frame


@pytest.mark.parametrize("label", [0, 1])
def test_vectorized_loss_terms_match_per_model_results(label):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 4))
    models = rng.normal(size=(30, 5)) * np.arange(30)[:, None] ** 2
    expected = [
        linear.log_loss_terms(x, np.full(3000, label), np.ones(3000), model)
        for model in models
    ]
    np.testing.assert_allclose(
        linear.class_loss_terms(x, label, models), expected, rtol=1e-10, atol=1e-9
    )


def test_shadow_feature_sampling_avoids_allocating_dense_matrix():
    n_rows, n_shadows = 64_000, 50
    frontier = shadows.Frontier(
        0,
        32,
        [np.array([0.25])] * n_shadows,
        [],
        np.zeros(2, int),
        np.array([0, n_shadows]),
    )
    all_rows_bitset = shadows.to_bitsets(np.ones((1, n_rows), bool))
    hashes = np.arange(n_rows)
    tracemalloc.start()
    counts = shadows.count_left_rows(all_rows_bitset, hashes, frontier)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts / n_rows == pytest.approx([0.5, 0.125], abs=0.01)
    assert peak_bytes < 2 * n_rows * (32 + n_shadows)


def test_grid_fit_matches_standalone_fit(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 3))
    df, features = matrix_frame(
        spark, x, x[:, 0] + rng.logistic(size=600) > 1, fold=np.arange(600) % 3
    )
    rows = TrainingRows.of(df, features, "y", "fold", 3)
    specs = [
        FitSpec(LogisticSettings(c), folds, ["x2", "x0"])
        for c in (0.1, 1, 10)
        for folds in ([0, 1], [1, 2])
    ]
    grid = fit_logistic_models(rows, specs)[3]
    single = fit_logistic_models(rows, specs[3:4])[0]
    assert [grid.intercept, *grid.coefficients] == pytest.approx(
        [single.intercept, *single.coefficients], abs=1e-9
    )


@pytest.mark.usefixtures("at_any_size")
def test_sum_over_batches_limits_batch_size_for_packed_blocks(spark):
    blocks = spark.range(0, 40, 1, 1).selectExpr(
        "binary(repeat(string(id % 10), 1000000)) as block"
    )
    n_rows, n_oversized = sum_over_batches(
        blocks, lambda batch: np.array([batch.num_rows, batch.nbytes > 4e6]), (2,)
    )
    assert (n_rows, n_oversized) == (40, 0)
