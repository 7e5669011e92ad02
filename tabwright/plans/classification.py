"""End-to-end pipelines, from raw passenger data to an evaluated classifier.

Each stage's status is appended to the run's ``actions`` log, and a failed stage stops the run. Rerunning with the same
output directory resumes the run, reusing any existing splits, features and model. Every pipeline returns each
labelled passenger's split, probability and prediction, and writes ``splits``, ``preparation``,
``features``, ``model``, ``predictions`` and ``metrics``.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import metrics, profile, selection, tuning
from tabwright.operators.classifiers import (
    PROBABILITY,
    ClassifierSettings,
    build_classifier_settings,
)
from tabwright.operators.columns import drop_columns
from tabwright.operators.correlation import Correlations
from tabwright.operators.encode import OneHotEncoder
from tabwright.operators.impute import impute_cohort_mean
from tabwright.operators.logistic import LogisticSettings
from tabwright.operators.metrics import PREDICTION
from tabwright.operators.normality import normality_test
from tabwright.operators.splitting import SPLIT, STRATIFIED_FOLD, is_train
from tabwright.plans import passengers as px
from tabwright.plans.exploration import (
    NUMERIC_COLUMNS,
    BOX_PLOT_COLUMNS,
    build_explorer,
)
from tabwright.plans.ingestion import keep_uploads, load_sheet
from tabwright.plans.preparation import Preparation, prepare
from tabwright.sources.runs import Run
from tabwright.sources.scratch import scratch_scope
from tabwright.sources.sheets import LINE_KEYS, with_positions
from tabwright.sources.tables import report_frame
from tabwright.workflow import stages
from tabwright.workflow.matrix import BalancedTrain, FeatureMatrix, SelectionSettings
from tabwright.workflow.table import TableSpec, classify_table

_BASELINE_SPEC = TableSpec(
    px.ROLES,
    standardised=("age", "fare"),
    range_scaled=("pclass", "sibsp", "parch"),
    categories=("sex", "embarked", "home_dest"),
)


@dataclass(frozen=True)
class _PipelineSettings:
    selection: SelectionSettings
    model: ClassifierSettings
    seed: int

    @classmethod
    def of(cls, model_type: str, seed: int, overrides: dict) -> _PipelineSettings:
        return cls(
            SelectionSettings.taken_from(overrides),
            build_classifier_settings(model_type, **overrides),
            seed,
        )


def classify_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = px.SEED,
    model_type: str = "logistic",
    **overrides,
) -> DataFrame:
    """Explore, split, preprocess and rebalance the data, select 15 features, then fit and evaluate a classifier.

    Reports the exploration findings and selected features. Pass the output directory to ``Scorer.load`` to score new
    passengers. ``model_type`` is ``logistic`` or ``forest``. ``overrides`` replace the default model settings or the
    feature selection settings: ``variance_threshold``, ``max_features`` and ``rebalancing``.
    """
    settings = _PipelineSettings.of(model_type, seed, overrides)
    run = Run(
        spark, "classify_passengers", output_dir, data_dir=data_dir, **asdict(settings)
    )
    with run.stage("load"):
        passengers_df = load_sheet(run, data_dir)
    return _classify_sheet(run, passengers_df, settings)


def classify_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = px.SEED,
    model_type: str = "logistic",
    **overrides,
) -> DataFrame:
    """Run the main pipeline on uploaded files, and return each prediction with its source file and line.

    Besides the outputs of :func:`classify_passengers`, writes the ingested ``rows`` and the ``quarantine`` table.
    """
    settings = _PipelineSettings.of(model_type, seed, overrides)
    run = Run(
        spark, "classify_manifests", output_dir, data_dir=data_dir, **asdict(settings)
    )
    with run.stage("load"):
        passengers_df = with_positions(keep_uploads(run, data_dir), px.ROW_ID)
    predictions_df = _classify_sheet(run, passengers_df.drop(*LINE_KEYS), settings)
    return (
        passengers_df.select(*LINE_KEYS, px.ROW_ID)
        .join(predictions_df, px.ROW_ID)
        .drop(px.ROW_ID)
    )


def classify_plain_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = px.SEED,
    model_type: str = "logistic",
    **overrides,
) -> DataFrame:
    """Run the generic table pipeline on the raw columns, as a baseline for the engineered features.

    The same seed gives the same split as :func:`classify_passengers`, so their ``metrics`` are comparable.
    """
    settings = _PipelineSettings.of(model_type, seed, overrides)
    run = Run(spark, "classify_plain_columns", output_dir, data_dir=data_dir)
    with run.stage("load"):
        passengers_df = px.read(spark, data_dir, px.SHEET)
    return classify_table(
        run, passengers_df, _BASELINE_SPEC, settings.model, seed, settings.selection
    )


def classify_with_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = px.SEED,
) -> DataFrame:
    """Profile, preprocess and rebalance the data, score the features, then tune, train and evaluate a classifier.

    Missing fares are imputed with a cohort mean. The model uses eleven manually selected features; the feature scores
    (variance, correlation and importance) and grid search are informational only. The search runs after rebalancing,
    so synthetic rows leak across folds and inflate its scores. Each stage's tables are written under ``reports``.
    """
    run = Run(spark, "classify_with_tuning", output_dir, data_dir=data_dir, seed=seed)
    with run.stage("load"):
        passengers_df = drop_columns(load_sheet(run, data_dir), px.LEAKAGE_COLUMNS)
    with run.stage("profile"):
        _write_sheet_reports(run, passengers_df)
    with run.stage("split"):
        splits_df = stages.keep_split(run, passengers_df, px.ROLES, seed)
    with run.stage("prepare"):
        matrix = stages.keep_features(
            run,
            px.ROLES,
            lambda: prepare(
                impute_cohort_mean(splits_df, "fare", px.fare_cohort(), [SPLIT]),
                passengers_df,
            ),
        )
    with run.stage("compare_splits"):
        _write_split_reports(run, passengers_df, splits_df, matrix)
    if not run.has(stages.MODEL):
        selected_features = _chosen_features(
            Preparation.load_encoder(spark, run.path(stages.PREPARATION))
        )
        with scratch_scope(spark):
            with run.stage("rebalance"):
                train = matrix.balanced(run, seed).with_folds()
            with run.stage("score_and_tune"):
                _write_selection_and_tuning_reports(run, train, selected_features)
            with run.stage("train"):
                stages.keep_model(run, train, selected_features, LogisticSettings())
    with run.stage("evaluate"):
        predictions_df = stages.keep_predictions(run, matrix)
        _write_evaluation_reports(run, predictions_df.filter(~is_train()))
    return predictions_df


def _classify_sheet(
    run: Run, passengers_df: DataFrame, settings: _PipelineSettings
) -> DataFrame:
    with run.stage("explore"):
        run.keep_document(
            "exploration",
            lambda: [
                finding._asdict()
                for finding in build_explorer(passengers_df).all_findings()
            ],
        )
    with run.stage("split"):
        splits_df = stages.keep_split(
            run,
            drop_columns(passengers_df, px.LEAKAGE_COLUMNS),
            px.ROLES,
            settings.seed,
        )
    with run.stage("prepare"):
        matrix = stages.keep_features(
            run, px.ROLES, lambda: prepare(splits_df, passengers_df)
        )
    return stages.select_train_evaluate(
        run, matrix, settings.selection, settings.model, settings.seed
    )


def _chosen_features(encoder: OneHotEncoder) -> list[str]:
    """Return the manually selected feature names.

    Categories without an indicator column are skipped, since an all-zero column would not affect the fit.
    """
    indicators = [
        encoder.output_for(source, value) for source, value in px.CHOSEN_CATEGORIES
    ]
    return [*px.NUMERIC_FEATURES, *filter(None, indicators)]


def _write_sheet_reports(run: Run, passengers_df: DataFrame) -> None:
    stages.keep_reports(
        run,
        {
            "numeric_summary": lambda: profile.describe_numeric(
                passengers_df, NUMERIC_COLUMNS
            ),
            "box_figures": lambda: profile.box_stats(passengers_df, BOX_PLOT_COLUMNS),
            "nulls": lambda: profile.null_report(
                passengers_df, passengers_df.drop(px.ROW_ID).columns
            ),
        },
    )


def _write_split_reports(
    run: Run, passengers_df: DataFrame, splits_df: DataFrame, matrix: FeatureMatrix
) -> None:
    def compute_split_statistics() -> DataFrame:
        return profile.summarise(
            px.with_ticket_count(splits_df, passengers_df), px.NUMERIC_FEATURES, [SPLIT]
        )

    stages.keep_reports(
        run,
        {
            "class_balance": lambda: profile.class_balance(
                splits_df, px.LABEL, px.ROLES.classes, SPLIT
            ),
            "split_statistics": compute_split_statistics,
            # The W statistic is invariant to linear scaling, so the test can run on the scaled features.
            "normality": lambda: normality_test(matrix.train, px.NUMERIC_FEATURES),
        },
    )


def _write_selection_and_tuning_reports(
    run: Run, train: BalancedTrain, selected_features: list[str]
) -> None:
    spark, features = run.spark, train.matrix.features

    def compute_variances() -> DataFrame:
        return report_frame(
            spark,
            selection.variances(train.rows, features).items(),
            "feature string, variance double",
        )

    def run_grid_search() -> DataFrame:
        result = tuning.grid_search(
            train.rows,
            selected_features,
            px.LABEL,
            STRATIFIED_FOLD,
            tuning.settings_grid(px.C_GRID),
        )
        best_settings = result.best.settings
        run.report(
            "best_setting",
            {
                **asdict(best_settings),
                "mean_accuracy": result.accuracies[best_settings],
            },
        )
        return result.table(spark)

    stages.keep_reports(
        run,
        {
            "variances": compute_variances,
            "correlated_pairs": lambda: Correlations.fit(
                train.rows, features
            ).strong_pairs_table(spark),
            "importance": train.importance_table,
            "grid_search": run_grid_search,
        },
    )


def _write_evaluation_reports(run: Run, holdout_df: DataFrame) -> None:
    stages.keep_reports(
        run,
        {
            "confusion_matrix": lambda: metrics.confusion_matrix(
                holdout_df, px.LABEL, PREDICTION, [SPLIT]
            ),
            "roc_curve": lambda: metrics.roc_curve(
                holdout_df, px.LABEL, PROBABILITY, [SPLIT]
            ),
            "class_report": lambda: metrics.classification_report(
                holdout_df, px.LABEL, PREDICTION, [SPLIT]
            ),
        },
    )
