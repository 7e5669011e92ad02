"""Jobs that fit, tune and apply classifiers on a feature table.

Missing values are imputed with the training medians, which are saved as ``medians.json`` alongside the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import classifiers, metrics, tuning
from tabwright.operators.classifiers import (
    PROBABILITY,
    Classifier,
    build_classifier_settings,
    save_classifier,
)
from tabwright.operators.metrics import PREDICTION
from tabwright.operators.splitting import SPLIT, STRATIFIED_FOLD, assign_folds
from tabwright.plans import passengers as px
from tabwright.sources.runs import Run
from tabwright.sources.tables import report_frame
from tabwright.workflow.matrix import FeatureMatrix
from tabwright.workflow.stages import MODEL


def train_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **overrides
) -> DataFrame:
    """Fit a class-balanced, L2-regularised logistic regression and return its coefficients. Writes ``model``."""
    _, model = _fit(
        spark, "train_logistic", data_dir, output_dir, "logistic", overrides
    )
    terms = [*zip(model.features, model.coefficients), ("intercept", model.intercept)]
    return report_frame(spark, terms, "term string, coefficient double")


def predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **overrides
) -> DataFrame:
    """Predict the survival probability and class of each held-out row with logistic regression. Writes ``model``."""
    return _held_out_predictions(
        *_fit(spark, "predict", data_dir, output_dir, "logistic", overrides)
    )


def train_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **overrides
) -> DataFrame:
    """Fit a class-balanced random forest of 100 trees and score the held-out rows. Writes ``model``."""
    return _held_out_predictions(
        *_fit(spark, "train_forest", data_dir, output_dir, "forest", overrides)
    )


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_type: str = "logistic",
    **overrides,
) -> DataFrame:
    """Fit a ``logistic`` or ``forest`` model and report its validation and test metrics. Writes ``model``.

    ``overrides`` replace the model's default hyperparameters, e.g. ``c=0.1`` or ``trees=300``.
    """
    scored_df = _held_out_predictions(
        *_fit(spark, "train_and_evaluate", data_dir, output_dir, model_type, overrides)
    )
    class_metrics = [
        f"{metric}_{label}"
        for label in (0, 1)
        for metric in ("precision", "recall", "f1")
    ]
    metrics_df = metrics.evaluate(scored_df, px.LABEL, PROBABILITY, [SPLIT])
    return metrics_df.selectExpr(
        SPLIT, "n_rows", "n_pos as n_survived", "accuracy", "auc", *class_metrics
    )


def grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the logistic regression's penalty, regularisation strength and class weighting on eleven features.

    Candidates are ranked by five-fold cross-validation accuracy. Writes ``model``: the best candidate, refitted on all
    training rows.
    """
    run = Run(spark, "grid_search", output_dir, data_dir=data_dir)
    features = [*px.NUMERIC_FEATURES, *px.CHOSEN_INDICATORS]
    matrix = px.read_features(spark, data_dir).only(features).filled(run)
    folds_df = assign_folds(matrix.train, px.LABEL, [px.ROW_ID])
    result = tuning.grid_search(
        folds_df, features, px.LABEL, STRATIFIED_FOLD, tuning.settings_grid(px.C_GRID)
    )
    run.save(MODEL, lambda path: save_classifier(spark, result.best, path))
    return result.table(spark)


def _fit(
    spark: SparkSession,
    job_name: str,
    data_dir: str,
    output_dir: str | None,
    model_type: str,
    overrides: dict,
) -> tuple[FeatureMatrix, Classifier]:
    """Return the imputed feature matrix and the run's model.

    If the run has no saved model, one is trained and saved with its feature order and settings.
    """
    settings = build_classifier_settings(model_type, **overrides)
    run = Run(
        spark,
        job_name,
        output_dir,
        data_dir=data_dir,
        model_type=model_type,
        **overrides,
    )
    matrix = px.read_features(spark, data_dir).filled(run)
    if run.has(MODEL):
        return matrix, classifiers.load_classifier(spark, run.path(MODEL))
    model = classifiers.train_classifier(
        matrix.train, matrix.features, px.LABEL, settings
    )
    run.save(MODEL, lambda path: save_classifier(spark, model, path))
    return matrix, model


def _held_out_predictions(matrix: FeatureMatrix, model: Classifier) -> DataFrame:
    return classifiers.predict(model, matrix.held_out).select(
        *px.ROLES.key_columns, PROBABILITY, PREDICTION
    )
