"""Jobs that compare classifier performance across preprocessing variants, all else being equal.

The variants share one table, to which each adds only the columns it changes, and are fitted in the same data passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, lit, posexplode, when

from tabwright.errors import SettingsError
from tabwright.functions.columns import text_sql
from tabwright.operators import metrics, outliers
from tabwright.operators.classifiers import PROBABILITY, save_classifier
from tabwright.operators.encode import OneHotEncoder
from tabwright.operators.impute import impute_constant
from tabwright.operators.impute_similar import ClusterImputer
from tabwright.operators.logistic import FitSpec, LogisticModel, fit_logistic_models
from tabwright.operators.outliers import OutlierBounds
from tabwright.operators.quantiles import QUARTILES, column_quantiles
from tabwright.operators.scale import Scaler
from tabwright.operators.splitting import SPLIT, VAL, is_train
from tabwright.operators.training_rows import TrainingRows
from tabwright.plans import passengers as px
from tabwright.plans.preparation import Preparation, clean, prepare
from tabwright.session import run_concurrently
from tabwright.sources.runs import Run
from tabwright.sources.scratch import scratch_scope, scratch_table
from tabwright.sources.tables import report_frame
from tabwright.workflow import stages
from tabwright.workflow.matrix import SelectionSettings

_DERIVED_GROUPS = ("ticket_count", "title", "deck", "home_dest")
_WITHIN_FENCES, _BEYOND_FENCES = 0, 1
# Numeric features affected by each treatment. Removing rows changes the scaling parameters of all of them.
_FEATURES_BY_TREATMENT = {
    "none": (),
    "log": ("fare",),
    "winsorize": ("fare",),
    "clip": ("fare",),
    "remove": px.NUMERIC_FEATURES,
    "robust": ("fare",),
}


def compare_outlier_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy and ROC AUC on the validation and test splits across six fare outlier treatments.

    The treatments are none, log transform, winsorizing, clipping, removal and robust scaling. Capping and removal
    affect training rows only, and the scaler is refitted after each treatment.
    """
    cleaned = clean(px.read(spark, data_dir, px.SPLIT_SHEET))
    preparation, treated_df = run_concurrently(
        spark, lambda: Preparation.fit(cleaned), lambda: _with_treatments(cleaned.rows)
    )
    fit_specs = {
        treatment: FitSpec(
            features=[
                f"{name}_{treatment}" if name in affected_features else name
                for name in preparation.features
            ],
            parts=(
                [_WITHIN_FENCES]
                if treatment == "remove"
                else [_WITHIN_FENCES, _BEYOND_FENCES]
            ),
        )
        for treatment, affected_features in _FEATURES_BY_TREATMENT.items()
    }
    results_df = _evaluate_variants(
        scratch_table(preparation.finish(treated_df)), fit_specs, "fare_side", parts=2
    )
    return results_df.selectExpr(
        "variant as treatment", SPLIT, "n_train", "n_rows", "accuracy", "auc"
    )


def compare_deck_imputers(
    spark: SparkSession, data_dir: str, seed: int = px.SEED
) -> DataFrame:
    """Compare validation accuracy and ROC AUC for deck imputation by ``neighbours`` (KNN) and by ``clusters``."""
    cleaned = clean(px.read(spark, data_dir, px.SPLIT_SHEET))
    preparation, (clustered_df, cluster_deck_cols), (n_imputed, n_val) = (
        run_concurrently(
            spark,
            lambda: Preparation.fit(cleaned),
            lambda: _with_cluster_decks(cleaned.rows, seed),
            lambda: cleaned.rows.agg(
                count_if(col("deck").isNull()), count_if(col(SPLIT) == VAL)
            ).first(),
        )
    )
    non_deck_indicators = [
        indicator.output
        for indicator in preparation.encoder.indicators
        if indicator.source != "deck"
    ]
    fit_specs = {
        "neighbours": FitSpec(features=preparation.features),
        "clusters": FitSpec(
            features=[*px.NUMERIC_FEATURES, *non_deck_indicators, *cluster_deck_cols]
        ),
    }
    features_df = preparation.finish(
        clustered_df.filter(is_train() | (col(SPLIT) == VAL))
    )
    results_df = _evaluate_variants(scratch_table(features_df), fit_specs)
    methods_df = spark.range(0, 1, 1, 1).select(
        explode(lit(list(fit_specs))).alias("variant")
    )
    return methods_df.join(results_df, "variant", "left").selectExpr(
        "variant as method",
        f"{n_imputed}L as n_imputed",
        f"{n_val}L as n_val",
        "accuracy",
        "auc",
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation study of the ticket count, title, deck and destination feature groups.

    Each group is added to the ``plain`` baseline and removed from ``all``. ``auc_gain`` is relative to ``plain``.
    """
    preparation, features_df = prepare(px.read(spark, data_dir, px.SPLIT_SHEET))
    source_by_indicator = {
        indicator.output: indicator.source
        for indicator in preparation.encoder.indicators
    }

    def build_spec_without(*groups: str) -> FitSpec:
        return FitSpec(
            features=[
                name
                for name in preparation.features
                if source_by_indicator.get(name, name) not in groups
            ]
        )

    fit_specs = {
        "plain": build_spec_without(*_DERIVED_GROUPS),
        "all": build_spec_without(),
    }
    for group in _DERIVED_GROUPS:
        fit_specs |= {
            f"with_{group}": build_spec_without(*set(_DERIVED_GROUPS) - {group}),
            f"without_{group}": build_spec_without(group),
        }
    results_df = _evaluate_variants(scratch_table(features_df), fit_specs)
    auc_gain_expr = f"auc - max(if(variant = 'plain', auc, null)) over (partition by {SPLIT}) as auc_gain"
    return results_df.selectExpr(
        "variant as feature_set",
        SPLIT,
        "n_features",
        "n_rows",
        "accuracy",
        "auc",
        auc_gain_expr,
    )


def tune_feature_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Sequence[float] = (0, 0.01, 0.05),
    feature_counts: Sequence[int] = (5, 10, 15, 25),
    seed: int = px.SEED,
) -> DataFrame:
    """Grid-search the variance threshold and feature count, selecting by validation accuracy.

    Ties go to fewer features, then to the higher threshold. Rebalancing and feature scoring run once, and all models
    are fitted in the same data passes. For the best settings, reports ``selected_features`` and writes
    ``model``, ``predictions`` and the validation and test ``metrics``.
    """
    grid = sorted(
        {
            SelectionSettings(float(threshold), count)
            for threshold in thresholds
            for count in feature_counts
        },
        key=lambda settings: (settings.max_features, -settings.variance_threshold),
    )
    if not grid:
        raise SettingsError("name at least one threshold and one number of features")
    run = Run(
        spark,
        "tune_feature_selection",
        output_dir,
        data_dir=data_dir,
        seed=seed,
        grid=list(map(asdict, grid)),
    )
    matrix = px.read_features(spark, data_dir).filled(run)
    with scratch_scope(spark):
        train = matrix.balanced(run, seed)
        shortlist = train.shortlist(SelectionSettings(min(thresholds)))
        features_by_settings = {
            settings: tuple(shortlist.selected_under(settings)) for settings in grid
        }
        feature_sets = list(dict.fromkeys(features_by_settings.values()))
        training_rows = TrainingRows.of(
            train.rows, matrix.features, px.LABEL
        ).spread_for(len(feature_sets))
        models = fit_logistic_models(
            training_rows, [FitSpec(features=features) for features in feature_sets]
        )
        metrics_by_index = {
            row.slot: row
            for row in _evaluate_models(
                models, matrix.rows.filter(col(SPLIT) == VAL)
            ).collect()
        }

    val_metrics = dict.fromkeys(feature_sets, (0, None, None))
    val_metrics |= {
        feature_sets[index]: (row.n_rows, row.accuracy, row.auc)
        for index, row in metrics_by_index.items()
    }
    best_settings = max(
        grid, key=lambda settings: val_metrics[features_by_settings[settings]][1] or 0
    )
    run.report("selected_features", features_by_settings[best_settings])
    run.save(
        stages.MODEL,
        lambda path: save_classifier(
            spark, models[feature_sets.index(features_by_settings[best_settings])], path
        ),
    )
    stages.keep_predictions(run, matrix)
    report_rows = [
        (
            settings.variance_threshold,
            settings.max_features,
            "|".join(names),
            len(names),
            *val_metrics[names],
            settings == best_settings,
        )
        for settings, names in features_by_settings.items()
    ]
    settings_schema = (
        "threshold double, max_features int, features string, n_features int"
    )
    return report_frame(
        spark,
        report_rows,
        f"{settings_schema}, n_val bigint, val_accuracy double, val_auc double, best boolean",
    )


def _with_treatments(df: DataFrame) -> DataFrame:
    """Add a scaled ``<feature>_<treatment>`` column per affected feature, and the IQR outlier flag ``fare_side``."""
    fare_quantiles = column_quantiles(
        df.filter(is_train()), ["fare"], {"low": 0.05, **QUARTILES, "high": 0.95}
    )["fare"]
    iqr_bounds = OutlierBounds(
        "fare", fare_quantiles["q1"], fare_quantiles["q3"]
    ).widened(1.5)
    treatment_cols = {
        f"{name}_{treatment}": col(name)
        for treatment, features in _FEATURES_BY_TREATMENT.items()
        for name in features
    }
    outlier_flag = when(iqr_bounds.contains(), _WITHIN_FENCES).otherwise(_BEYOND_FENCES)
    df = df.withColumns({**treatment_cols, "fare_side": outlier_flag})
    df = impute_constant(outliers.log_transform(df, ["fare_log"]), {"fare_log": 0.0})
    df = OutlierBounds(
        "fare_winsorize", fare_quantiles["low"], fare_quantiles["high"]
    ).cap(df, is_train())
    df = replace(iqr_bounds, name="fare_clip").cap(df, is_train())

    train_df = df.filter(is_train())
    standard_cols, minmax_cols = (
        [f"{name}_remove" for name in names]
        for names in (px.STANDARDISED, px.MINMAX_SCALED)
    )
    train_scaler, inlier_scaler = run_concurrently(
        df.sparkSession,
        lambda: Scaler.fit(
            train_df, standard=["fare_log", "fare_winsorize", "fare_clip"]
        ),
        lambda: Scaler.fit(iqr_bounds.remove(train_df), standard_cols, minmax_cols),
    )
    train_scaler = train_scaler.with_column(
        "fare_robust",
        fare_quantiles["median"],
        fare_quantiles["q3"] - fare_quantiles["q1"],
    )
    return inlier_scaler.transform(train_scaler.transform(df))


def _with_cluster_decks(df: DataFrame, seed: int) -> tuple[DataFrame, Sequence[str]]:
    """One-hot encode cluster-imputed decks, and return the DataFrame and the indicator column names.

    Cluster imputation may introduce a new category.
    """
    df = df.withColumn("cluster_deck", col("deck"))
    train_df = df.filter(is_train())
    imputer = ClusterImputer.fit(
        train_df, "cluster_deck", px.DECK_PREDICTORS, default=px.UNKNOWN, seed=seed
    )
    encoder = OneHotEncoder.fit(imputer.transform(train_df), ["cluster_deck"])
    return encoder.transform(imputer.transform(df)), encoder.outputs


def _evaluate_variants(
    df: DataFrame,
    fit_specs: Mapping[str, FitSpec],
    part_col: str | None = None,
    parts: int = 1,
) -> DataFrame:
    """Fit each variant's logistic model on the training rows, and evaluate it on each holdout split."""
    features = list(
        dict.fromkeys(name for spec in fit_specs.values() for name in spec.features)
    )
    training_rows = TrainingRows.of(
        df.filter(is_train()), features, px.LABEL, part_col, parts
    )
    models = fit_logistic_models(
        training_rows.spread_for(len(fit_specs)), list(fit_specs.values())
    )
    variant_structs = [
        f"struct({text_sql(name)} as variant, {training_rows.counts[list(spec.parts)].sum()}L as n_train, "
        f"{len(spec.features)} as n_features)"
        for name, spec in fit_specs.items()
    ]
    metrics_df = _evaluate_models(models, df.filter(~is_train()))
    return metrics_df.selectExpr(
        "*", f"inline(slice(array({', '.join(variant_structs)}), slot + 1, 1))"
    )


def _evaluate_models(
    models: Sequence[LogisticModel], holdout_df: DataFrame
) -> DataFrame:
    """Compute metrics per model and split. The ``slot`` column holds the model's index in ``models``."""
    probabilities = array(*[model.probability() for model in models])
    scored_df = holdout_df.select(
        SPLIT, px.LABEL, posexplode(probabilities).alias("slot", PROBABILITY)
    )
    return metrics.evaluate(scored_df, px.LABEL, PROBABILITY, ["slot", SPLIT])
