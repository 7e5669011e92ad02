"""Tests for job options and for the feature set comparison and feature selection tuning jobs."""

import pandas as pd
import pytest

from tabwright.errors import ConvergenceError, InputError, SettingsError
from tabwright.operators.classifiers import load_classifier
from tabwright.plans import classification, comparisons, features, selection, training
from tabwright.plans import passengers as px
from tests import brute_force
from tests.support import read_report
from tests.test_learning_jobs import load_imputed_features, prepared_by_sql


def test_feature_selection_options_are_applied(spark, small_tables, tmp_path):
    options = {"variance_threshold": 0.1, "max_features": 3, "rebalancing": "none"}
    report = (
        selection.select_features(spark, small_tables, str(tmp_path), **options)
        .toPandas()
        .set_index("feature")
    )
    pdf, feature_cols = load_imputed_features(small_tables)
    variances = pdf[pdf.split == "train"][feature_cols].var(ddof=0)
    assert (
        report.passed.to_dict() == (variances > 0.1).to_dict()
        and report.selected.sum() == 3
    )
    assert spark.read.parquet(f"{tmp_path}/features").count() == len(pdf)
    n_kept = (
        selection.variance_select(spark, small_tables, variance_threshold=0.1)
        .where("kept")
        .count()
    )
    assert (
        n_kept == report.passed.sum()
        and len(selection.top_features(spark, small_tables, max_features=2).columns)
        == 5
    )


def test_end_to_end_run_applies_selection_options_and_model_overrides(
    spark, small_tables, tmp_path
):
    options = {
        "max_features": 4,
        "rebalancing": "approximate",
        "class_weights": [1, 1000],
    }
    predictions = classification.classify_plain_columns(
        spark, small_tables, str(tmp_path), **options
    )
    assert (
        len(read_report(tmp_path, "selected_features")) == 4
        and predictions.where("prediction = 0").isEmpty()
    )
    assert load_classifier(spark, f"{tmp_path}/model").settings.class_weights == (
        1,
        1000,
    )
    with pytest.raises(SettingsError, match="another folder"):
        classification.classify_plain_columns(
            spark, small_tables, str(tmp_path), **{**options, "max_features": 5}
        )


@pytest.mark.parametrize(
    "wrong",
    [
        {"rebalancing": "some"},
        {"max_features": 0},
        {"class_weights": [1]},
        {"model_type": "forest", "feature_subset": "x"},
    ],
)
def test_invalid_options_are_rejected(spark, small_tables, wrong):
    with pytest.raises(SettingsError):
        classification.classify_passengers(spark, small_tables, **wrong)


def test_fit_raises_if_not_converged_within_max_passes(spark, small_tables):
    with pytest.raises(ConvergenceError, match="max_passes"):
        training.train_logistic(spark, small_tables, max_passes=2)


def test_forest_hyperparameter_overrides_are_applied(spark, small_tables, tmp_path):
    options = {
        "trees": 3,
        "min_leaf_rows": 10_000,
        "feature_subset": "all",
        "class_weights": [1, 50],
    }
    scored = training.train_forest(
        spark, small_tables, str(tmp_path), **options
    ).toPandas()
    forest = load_classifier(spark, f"{tmp_path}/model").forest
    assert (
        forest.totalNumNodes == 3
        and forest.getFeatureSubsetStrategy() == "all"
        and scored.probability.min() > 0.9
    )


@pytest.mark.parametrize(
    "job", [features.one_hot, features.prepare_features], ids=lambda job: job.__name__
)
def test_max_categories_is_configurable(spark, small_tables, job):
    with pytest.raises(InputError, match="categories"):
        job(spark, small_tables, max_categories=5)


def test_feature_set_comparison_matches_separately_fitted_models(spark, small_tables):
    actual = (
        comparisons.compare_feature_sets(spark, small_tables)
        .toPandas()
        .set_index(["feature_set", "split"])
    )
    pdf = prepared_by_sql(features.prepare_features, small_tables)
    train, val = (pdf[pdf.split == split] for split in ("train", "val"))
    base = (*px.MEASURE_COLUMNS, "embarked_", "sex_")
    prefix_sets = {
        "plain": base,
        "with_title": (*base, "title_"),
        "without_deck": (*base, "title_", "ticket_", "home_"),
    }
    for name, prefixes in prefix_sets.items():
        cols = [column for column in pdf if column.startswith(prefixes)]
        y = train.survived.to_numpy()
        model = brute_force.logistic_fit(train[cols].to_numpy(float), y)
        auc = brute_force.auc(
            val.survived.to_numpy(),
            brute_force.probabilities(val[cols].to_numpy(float), model),
        )
        row = actual.loc[name, "val"]
        assert (row.n_features, row.n_rows) == (
            len(cols),
            len(val),
        ) and row.auc == pytest.approx(auc, abs=1e-3)
        assert row.auc_gain == pytest.approx(row.auc - actual.auc["plain", "val"])
    assert len(actual) == 20


def test_tuning_saves_the_model_with_best_validation_accuracy(
    spark, small_tables, tmp_path
):
    results = comparisons.tune_feature_selection(
        spark, small_tables, str(tmp_path)
    ).toPandas()
    ranked = results.sort_values(
        ["val_accuracy", "max_features", "threshold"], ascending=[False, True, False]
    )
    assert ranked.best.tolist() == [True] + [False] * 11
    baseline = (
        selection.select_features(spark, small_tables)
        .where("selected")
        .orderBy("rank")
        .toPandas()
        .feature
    )
    assert results.query(
        "threshold == 0.01 and max_features == 15"
    ).features.item() == "|".join(baseline)

    best = ranked.iloc[0]
    metrics = pd.read_parquet(tmp_path / "metrics")
    assert (
        "|".join(load_classifier(spark, f"{tmp_path}/model").features) == best.features
    )
    assert set(metrics.split) == {"val", "test"}
    assert metrics.query(
        "split == 'val' and metric == 'accuracy'"
    ).value.item() == pytest.approx(best.val_accuracy)


def test_tuning_fits_intercept_only_model_when_no_feature_passes_threshold(
    spark, small_tables
):
    results = comparisons.tune_feature_selection(
        spark, small_tables, thresholds=[0.2, 1e9], feature_counts=[2]
    )
    assert sorted(
        (row.threshold, row.n_features, row.val_auc > 0.5) for row in results.collect()
    ) == [(0.2, 2, True), (1e9, 0, False)]
