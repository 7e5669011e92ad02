import numpy as np
import pytest

from tabwright.operators import information, selection
from tabwright.operators.boruta import boruta_rank
from tabwright.operators.information import mutual_information
from tabwright.operators.lasso import cross_validated_lasso
from tabwright.session import ROWS_PER_TASK
from tests import brute_force
from tests.support import column_frame, matrix_frame, session_settings


@pytest.fixture(scope="module")
def planted():
    """Synthetic (x, y): strong and weak continuous signals, noise, an informative flag, a constant and a copy of x0."""
    rng = np.random.default_rng(6)
    y = (rng.random(900) < 0.35).astype(int)
    strong, weak, noise = (
        shift * y + rng.normal(size=900) for shift in (2.0, 0.7, 0.0)
    )
    return (
        np.column_stack(
            [
                strong,
                weak,
                noise,
                rng.random(900) < 0.2 + 0.6 * y,
                np.full(900, 0.1),
                strong,
            ]
        ),
        y,
    )


def test_mutual_information_matches_brute_force(spark, planted):
    x, y = planted
    df, features = matrix_frame(spark, x, y)
    scores = list(mutual_information(df, features, "y", ["id"]).values())
    expected = [brute_force.mutual_information(values, y) for values in x.T]
    assert scores[:3] == pytest.approx(expected[:3], abs=1e-9)
    # Features with tied values need a looser tolerance because the implementations use different jitter.
    assert scores[3:5] == pytest.approx(expected[3:5], abs=0.05)


@pytest.mark.parametrize("ones", [2, 5, 300])
def test_mutual_information_is_independent_of_partitioning(spark, planted, ones):
    x = planted[0]
    y = np.zeros(900, int)
    y[np.argsort(x[:, 0] + x[:, 3])[-ones:]] = 1
    df, features = matrix_frame(spark, x, y)
    baseline = mutual_information(df.coalesce(1), features, "y", ["id"])
    assert baseline["x0"] == pytest.approx(
        brute_force.mutual_information(x[:, 0], y), abs=1e-9
    )
    with session_settings(spark, {ROWS_PER_TASK: 25}):
        assert mutual_information(df, features, "y", ["id"]) == pytest.approx(
            baseline, abs=1e-9
        )


def test_mutual_information_handles_a_million_tied_values(spark):
    df = spark.range(1_000_000).selectExpr(
        "id", "int(id % 2) as y", "double(id % 2 = 1 and id % 5 > 0) as x"
    )
    expected = 0.4 * np.log(2) + 0.5 * np.log(1 / 0.6) + 0.1 * np.log(1 / 3)
    assert mutual_information(df, ["x"], "y", ["id"])["x"] == pytest.approx(
        expected, abs=0.002
    )


def test_mutual_information_shuffles_packed_chunks_in_bounded_runs(spark):
    exprs = [
        "array(0D, double(id % 2), double(id)) as vector",
        "tinyint(id % 3 = 0) as label",
        "xxhash64(id) hash",
    ]
    df = spark.range(0, 50_000, 1, 2).selectExpr(*exprs)
    with session_settings(spark, {ROWS_PER_TASK: 5000}):
        chunks = information._partition_into_runs(df, 50_000, [1.0] * 3).toPandas()
    chunks["size"] = chunks.points.map(len) // information.kernel.POINT_DTYPE.itemsize
    assert chunks.groupby("feature")["size"].sum().tolist() == [50_000] * 3
    assert len(chunks) <= 60 and chunks.groupby("run")["size"].sum().max() < 10_000


def test_mutual_information_is_zero_when_minority_class_has_one_row(spark, planted):
    df, features = matrix_frame(spark, planted[0][:50], np.arange(50) == 0)
    assert set(mutual_information(df, features, "y", ["id"]).values()) == {0}


def test_boruta_distinguishes_signal_from_noise(spark, planted):
    df, features = matrix_frame(spark, *planted)
    results = boruta_rank(df, features, "y", ["id"])
    assert [results[name].status for name in ("x0", "x1", "x3", "x4")] == [
        "confirmed"
    ] * 3 + ["rejected"]
    assert results["x2"].status != "confirmed"
    assert results["x4"][1:3] == (0, 8) and results["x4"].rank == max(
        result.rank for result in results.values()
    )
    for result in results.values():
        assert (result.rank == 1) == (result.status == "confirmed")
        assert result.status == "tentative" or (result.hits > result.rounds / 2) == (
            result.status == "confirmed"
        )
    assert boruta_rank(df.coalesce(1), features, "y", ["id"]) == results


def test_boruta_confirms_a_weak_feature_detectable_only_on_the_full_dataset(spark):
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [
            rng.normal(size=100_000),
            rng.random(100_000) < 0.3,
            rng.normal(size=(100_000, 3)),
        ]
    )
    df, features = matrix_frame(
        spark, x, x[:, 0] + 0.3 * x[:, 1] - 0.5 + rng.logistic(size=100_000) > 0
    )
    results = boruta_rank(df, features, "y", ["id"], max_rounds=30)
    assert [result.status == "confirmed" for result in results.values()] == [
        True,
        True,
        False,
        False,
        False,
    ]
    with session_settings(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": 3000, ROWS_PER_TASK: 15_000},
    ):
        assert (
            boruta_rank(df.repartition(2), features, "y", ["id"], max_rounds=30)
            == results
        )


def test_boruta_finds_an_interaction_across_many_blocks(spark):
    x = np.random.default_rng(7).integers(0, 2, (20_000, 4))
    df, features = matrix_frame(spark, x, x[:, 0] ^ x[:, 1])
    statuses = [
        result.status
        for result in boruta_rank(df, features, "y", ["id"], max_rounds=20).values()
    ]
    assert statuses[:2] == ["confirmed"] * 2 and "confirmed" not in statuses[2:]


def test_lasso_matches_brute_force_grid_search(spark, planted):
    x = planted[0][:, :5] + [0, 1e5, 0, 0, 0]
    y = planted[1]
    fold = np.arange(900) // 300
    df, features = matrix_frame(spark, x, y, fold=fold)
    model = cross_validated_lasso(df, features, "y", "fold", folds=3, alphas=12)

    def validation_error(alpha):
        fold_weights = [
            brute_force.lasso_fit(x[fold != k], y[fold != k], alpha) for k in range(3)
        ]
        return sum(
            ((w[0] + x[fold == k] @ w[1:] - y[fold == k]) ** 2).mean()
            for k, w in enumerate(fold_weights)
        )

    alpha_max = np.abs((x - x.mean(axis=0)).T @ (y - y.mean())).max() / 900
    assert model.alpha == pytest.approx(
        min(alpha_max * np.geomspace(1, 1e-3, 12), key=validation_error)
    )
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(
        brute_force.lasso_fit(x, y, model.alpha), rel=1e-6
    )
    assert model.coefficients["x4"] == 0


def test_lasso_with_a_duplicate_column_or_a_constant_label(spark, planted):
    x, y = planted
    df, features = matrix_frame(spark, x, y, fold=np.arange(900) % 5)
    with_dup, deduped = (
        cross_validated_lasso(df, cols, "y", "fold").coefficients
        for cols in (features, features[:5])
    )
    assert with_dup["x0"] + with_dup["x5"] == pytest.approx(deduped["x0"])
    assert set(
        cross_validated_lasso(
            df.where("y = 1"), features, "y", "fold"
        ).importances.values()
    ) == {0}


def test_threshold_and_top_k_feature_selection(spark):
    variances = selection.variances(column_frame(spark, [1.0, 2.0, 4.0, 10.0]), ["x"])
    assert variances == {"x": pytest.approx(12.1875)}
    assert selection.above_threshold(
        {"on": 0.01, "above": 0.011, "unknown": None}, 0.01
    ) == ["above"]
    assert selection.above_threshold(variances, 14, exempt=["x"]) == ["x"]
    assert selection.top_features({"c": 0.1, "b": 0.5, "a": 0.1}, 2) == ["b", "a"]
