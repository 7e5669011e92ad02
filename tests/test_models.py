import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr

from tabwright.errors import ConvergenceError, InputError, SettingsError
from tabwright.operators import classifiers, metrics, quadratic
from tabwright.operators.logistic import LogisticModel, LogisticSettings, train_logistic
from tests import brute_force
from tests.support import matrix_frame, values


@pytest.fixture(scope="module")
def sample():
    """Return labelled data with two predictors (one offset), a near-duplicate, a class-1-only flag and a constant."""
    rng = np.random.default_rng(8)
    x0, x1 = rng.normal(size=(2, 600))
    y = (1.5 * x0 - x1 + rng.logistic(size=600) > 0.8).astype(int)
    rare_indicator = (y == 1) & (rng.random(600) < 0.03)
    return (
        np.column_stack(
            [x0, x1 + 20, x0 + 0.1 * rng.normal(size=600), rare_indicator, np.ones(600)]
        ),
        y,
    )


@pytest.mark.parametrize(
    "settings",
    [
        LogisticSettings(),
        LogisticSettings(100, "l2", False),
        LogisticSettings(0.05, "l1"),
        LogisticSettings(0.001, "l1", False),
    ],
    ids=str,
)
def test_logistic_fit_matches_reference_optimum(spark, sample, settings):
    x, y = sample
    df, features = matrix_frame(spark, x, y)
    model = train_logistic(df, features, "y", settings)
    expected_coefs = brute_force.logistic_fit(
        x, y, settings.c, settings.penalty, settings.balanced
    )
    assert [model.intercept, *model.coefficients] == pytest.approx(
        expected_coefs, abs=1e-4
    )
    assert values(classifiers.predict(model, df), "probability") == pytest.approx(
        brute_force.probabilities(x, expected_coefs), abs=1e-5
    )


def test_logistic_fit_matches_mllib(spark, sample):
    df, features = matrix_frame(
        spark,
        sample[0][:, :4],
        sample[1],
        weight=brute_force.balanced_weights(sample[1]),
    )
    vectors_df = df.select(
        array_to_vector(array(*features)).alias("features"),
        col("y").alias("label"),
        "weight",
    )
    mllib_model = LogisticRegression(
        regParam=1 / 600, standardization=False, weightCol="weight", tol=1e-12
    ).fit(vectors_df.coalesce(1))
    assert train_logistic(df, features, "y").coefficients == pytest.approx(
        mllib_model.coefficients.toArray(), abs=1e-4
    )
    assert mllib_model.transform(vectors_df).filter("prediction = label").count() > 400


def test_logistic_fit_handles_separable_unscaled_data(spark):
    x = np.linspace(-1e4, 1e4, 200)[:, None]
    df, features = matrix_frame(spark, x, x[:, 0] > 3000)
    assert values(
        classifiers.predict(train_logistic(df, features, "y"), df), "prediction"
    ) == values(df, "y")


@pytest.mark.parametrize(
    ("model_type", "overrides"),
    [("logistic", {"c": 0.5}), ("forest", {"trees": 10, "max_depth": 4})],
)
def test_model_save_and_load_preserves_predictions(
    spark, sample, tmp_path, model_type, overrides
):
    df, features = matrix_frame(spark, *sample)
    df = df.withColumnRenamed("x0", "home.dest_Paris, France")
    features = ["home.dest_Paris, France", *features[1:]]
    model = classifiers.train_classifier(
        df.filter("id < 400"),
        features,
        "y",
        classifiers.build_classifier_settings(model_type, **overrides),
    )
    classifiers.save_classifier(spark, model, str(tmp_path / "model"))
    loaded_model = classifiers.load_classifier(spark, str(tmp_path / "model"))
    scores = values(classifiers.predict(model, df), "probability")
    assert (loaded_model.features, loaded_model.settings) == (
        model.features,
        model.settings,
    )
    assert values(classifiers.predict(loaded_model, df), "probability") == scores
    assert brute_force.auc(sample[1][400:], np.array(scores[400:])) > 0.8


@pytest.mark.parametrize("model_type", ["logistic", "forest"])
def test_training_requires_both_classes(spark, sample, model_type):
    df, features = matrix_frame(spark, *sample)
    with pytest.raises(InputError, match="both classes"):
        classifiers.train_classifier(
            df.filter("y = 0"),
            features,
            "y",
            classifiers.build_classifier_settings(model_type),
        )


@pytest.mark.parametrize("label", ["null", "2", "-1"])
def test_training_rejects_non_binary_labels(spark, sample, label):
    df, features = matrix_frame(spark, *sample)
    with pytest.raises(InputError, match="0 or 1"):
        train_logistic(
            df.withColumn("y", expr(f"if(id = 5, {label}, y)")), features, "y"
        )


def test_wide_model_scores_complete_rows_and_returns_null_for_missing_features(spark):
    x = np.random.default_rng(12).normal(size=(4, 600))
    df, features = matrix_frame(spark, x, np.zeros(4))
    model = LogisticModel(tuple(features), (0.01,) * 600, -0.5, LogisticSettings())
    scored_df = classifiers.predict(
        model, df.withColumn("x7", expr("if(id = 3, double('nan'), x7)"))
    )
    *valid_scores, missing_score = values(
        scored_df.select("id", "probability"), "probability"
    )
    assert (
        valid_scores == pytest.approx(1 / (1 + np.exp(0.5 - 0.01 * x[:3].sum(axis=1))))
        and missing_score is None
    )


def test_training_rejects_missing_feature_values(spark, sample):
    df, features = matrix_frame(spark, *sample)
    with pytest.raises(InputError, match="missing"):
        train_logistic(df.withColumn("x0", expr("if(id = 5, null, x0)")), features, "y")


@pytest.mark.parametrize(
    ("model_type", "overrides"),
    [("boosting", {}), ("logistic", {"trees": 5}), ("logistic", {"c": 0})],
)
def test_unknown_models_and_invalid_settings_are_rejected(model_type, overrides):
    with pytest.raises(SettingsError):
        classifiers.build_classifier_settings(model_type, **overrides)


def test_metrics_match_hand_computed_values(spark):
    df = spark.createDataFrame(
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (9, 0.9), (1, float("nan"))],
        "y int, score double",
    )
    assert tuple(metrics.roc_auc(df, "y", "score").first()) == (2, 2, 0.875)
    curve = sorted(map(tuple, metrics.roc_curve(df, "y", "score").collect()))
    assert curve == [
        (0, None, 0, 0),
        (1, 0.9, 0, 0.5),
        (2, 0.5, 0.5, 1),
        (3, 0.1, 1, 1),
    ]
    all_negative_report = metrics.classification_report(
        metrics.with_prediction(df, "score", 0.95), "y", "prediction"
    )
    assert tuple(all_negative_report.filter("label = '1'").first()) == ("1", 0, 0, 0, 2)


def test_approx_auc_is_within_error_bound_at_any_score_scale(spark):
    random_df = spark.range(0, 120_000, 1, 4).selectExpr(
        "id % 4 as g", "int(rand(1) < 0.3) as y", "randn(2) as noise"
    )
    df = random_df.selectExpr(
        "g",
        "if(g = 3, 1, y) as y",
        "case g when 0 then 0.5 + 1e-9 * (y + noise) when 1 then round(y + noise) else 0.4 end as score",
    )
    auc_funcs = (metrics.roc_auc, metrics.approx_roc_auc)
    exact, approx = (
        {row.g: row for row in auc_func(df, "y", "score", ["g"]).collect()}
        for auc_func in auc_funcs
    )
    for group in (0, 1):
        assert approx[group] == pytest.approx(exact[group], abs=0.0014)
    assert (approx[2], approx[3]) == (exact[2], exact[3]) and (
        approx[2].auc,
        approx[3].auc,
    ) == (0.5, None)


def test_seeded_forest_is_independent_of_partitioning(spark, sample):
    df, features = matrix_frame(spark, *sample)
    settings = classifiers.ForestSettings(trees=5)
    forests = [
        classifiers.train_forest(data, features, "y", settings)
        for data in (df.coalesce(1), df.repartition(11))
    ]
    coalesced_probs, repartitioned_probs = (
        values(classifiers.predict(model, df), "probability") for model in forests
    )
    assert coalesced_probs == pytest.approx(repartitioned_probs)


def test_l1_solver_raises_at_iteration_limit(monkeypatch):
    monkeypatch.setattr(quadratic, "_STEPS_PER_FEATURE", 1)
    with pytest.raises(ConvergenceError):
        quadratic.minimise_quadratic(
            np.eye(2), np.full(2, 5.0), np.ones(2), np.zeros(2)
        )
