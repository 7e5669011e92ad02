"""Jobs for training set rebalancing, feature scoring and feature selection on a feature table.

Held-out rows never influence the results. Unless noted otherwise, missing values are imputed with the training median.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import boruta, information, rebalance, selection
from tabwright.operators.correlation import Correlations
from tabwright.operators.lasso import cross_validated_lasso
from tabwright.operators.neighbours import ProbeSettings
from tabwright.operators.selection import MIN_VARIANCE, TOP_FEATURES
from tabwright.operators.splitting import PLAIN_FOLD, assign_folds
from tabwright.plans import passengers as px
from tabwright.sources.runs import Run
from tabwright.sources.tables import report_frame
from tabwright.workflow.matrix import SelectionSettings


def adasyn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = px.SEED,
) -> DataFrame:
    """Return the training rows plus synthetic ADASYN minority samples, concentrated near the majority class.

    Reports the class counts before and after oversampling.
    """
    run = Run(spark, "adasyn", output_dir, data_dir=data_dir, seed=seed)
    return px.read_features(spark, data_dir).filled().oversample(run, seed).rows


def approx_adasyn(
    spark: SparkSession, data_dir: str, seed: int = px.SEED, **probing
) -> DataFrame:
    """Run ADASYN with approximate nearest neighbours and return only the synthetic rows.

    The search covers each row's own index cell and the few nearest cells. ``probing`` may set ``probes`` and
    ``cell_rows``, which bound the cost per row.
    """
    matrix = px.read_features(spark, data_dir).filled()
    settings = ProbeSettings(seed=seed, **probing)
    return rebalance.adasyn(
        matrix.train, matrix.features, px.LABEL, px.ROW_ID, seed=seed, probing=settings
    ).synthetic


def variance_select(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variance_threshold: float = MIN_VARIANCE,
) -> DataFrame:
    """Identify low-variance features, with and without exempting the indicator columns.

    Writes ``features``: all splits with only the selected features.
    """
    run = Run(
        spark,
        "variance_select",
        output_dir,
        data_dir=data_dir,
        variance_threshold=variance_threshold,
    )
    matrix = px.read_features(spark, data_dir).filled()
    variances = selection.variances(matrix.train, matrix.features)
    selected = selection.above_threshold(variances, variance_threshold)
    indicators = [name for name in matrix.features if name not in px.NUMERIC_FEATURES]
    selected_or_exempt = selection.above_threshold(
        variances, variance_threshold, exempt=indicators
    )
    run.write_table("features", matrix.only(selected).rows)
    rows = [
        (name, variance, name in selected, name in selected_or_exempt)
        for name, variance in variances.items()
    ]
    return report_frame(
        spark,
        rows,
        "feature string, variance double, kept boolean, kept_sparing_indicators boolean",
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature correlation matrix over pairwise-complete training rows, without imputation."""
    matrix = px.read_features(spark, data_dir)
    return Correlations.fit(matrix.train, matrix.features).matrix(spark)


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated, potentially redundant feature pairs, without imputation."""
    matrix = px.read_features(spark, data_dir)
    return Correlations.fit(matrix.train, matrix.features).strong_pairs_table(spark)


def prune_correlated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """From each highly correlated pair of numeric features, drop the one less correlated with the label.

    Writes ``features``: all splits with only the remaining features.
    """
    run = Run(spark, "prune_correlated", output_dir, data_dir=data_dir)
    matrix = px.read_features(spark, data_dir).filled()
    correlations = Correlations.fit(matrix.train, [*matrix.features, px.LABEL])
    redundant = correlations.redundant(px.NUMERIC_FEATURES, px.LABEL)
    run.write_table(
        "features",
        matrix.only([name for name in matrix.features if name not in redundant]).rows,
    )
    rows = [
        (name, correlations.r(name, px.LABEL), name not in redundant)
        for name in matrix.features
    ]
    return report_frame(spark, rows, "feature string, label_r double, kept boolean")


def mutual_information(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = px.SEED,
    max_features: int = TOP_FEATURES,
) -> DataFrame:
    """Score each feature by mutual information with the label, and select the top ``max_features`` (default 15).

    Writes ``features``: all splits with only the selected features, in descending score order.
    """
    run = Run(
        spark,
        "mutual_information",
        output_dir,
        data_dir=data_dir,
        seed=seed,
        max_features=max_features,
    )
    matrix = px.read_features(spark, data_dir).filled()
    scores = information.mutual_information(
        matrix.train, matrix.features, px.LABEL, [px.ROW_ID], seed=seed
    )
    selected = selection.top_features(scores, max_features)
    run.write_table("features", matrix.only(selected).rows)
    rows = [
        (name, scores[name], rank, name in selected)
        for name, rank in selection.rank_features(scores).items()
    ]
    return report_frame(
        spark, rows, "feature string, score double, rank int, selected boolean"
    )


def top_features(
    spark: SparkSession,
    data_dir: str,
    seed: int = px.SEED,
    max_features: int = TOP_FEATURES,
) -> DataFrame:
    """Return all splits with only the top ``max_features`` (default 15) by mutual information, highest first."""
    matrix = px.read_features(spark, data_dir).filled()
    scores = information.mutual_information(
        matrix.train, matrix.features, px.LABEL, [px.ROW_ID], seed=seed
    )
    return matrix.only(selection.top_features(scores, max_features)).rows


def select_chosen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all splits with only the tuned model's eleven manually selected features, without imputation."""
    return (
        px.read_features(spark, data_dir)
        .only([*px.NUMERIC_FEATURES, *px.CHOSEN_INDICATORS])
        .rows
    )


def boruta_rank(spark: SparkSession, data_dir: str, seed: int = px.SEED) -> DataFrame:
    """Rank features with Boruta, by how often they outperform shuffled shadow features in random forests."""
    matrix = px.read_features(spark, data_dir).filled()
    results = boruta.boruta_rank(
        matrix.train, matrix.features, px.LABEL, [px.ROW_ID], seed=seed
    )
    rows = [
        (name, *result, result.rank <= px.BORUTA_MAX_RANK)
        for name, result in results.items()
    ]
    return report_frame(
        spark,
        rows,
        "feature string, status string, hits int, rounds int, rank int, selected boolean",
    )


def lasso_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances from a lasso regression on the label, with the penalty chosen by cross-validation."""
    matrix = px.read_features(spark, data_dir).filled()
    folds_df = assign_folds(matrix.train, px.LABEL, [px.ROW_ID])
    model = cross_validated_lasso(folds_df, matrix.features, px.LABEL, PLAIN_FOLD)
    rows = [
        (name, coef, abs(coef), model.alpha, model.intercept)
        for name, coef in model.coefficients.items()
    ]
    schema = "feature string, coefficient double, importance double, alpha double, intercept double"
    return report_frame(spark, rows, schema)


def importance_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = px.SEED,
) -> DataFrame:
    """Compare three importance scores per feature, computed on the same rebalanced rows, for final selection."""
    run = Run(spark, "importance_table", output_dir, data_dir=data_dir, seed=seed)
    return (
        px.read_features(spark, data_dir)
        .filled()
        .balanced(run, seed)
        .importance_table()
    )


def select_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = px.SEED,
    **overrides,
) -> DataFrame:
    """Rebalance the training rows, drop low-variance features and select the 15 most informative.

    Reports the training set size before and after rebalancing. Writes ``features``: the rebalanced training rows and
    the original held-out rows with only the selected features, in descending score order. ``overrides`` may set
    ``variance_threshold``, ``max_features`` and ``rebalancing``.
    """
    settings = SelectionSettings(**overrides)
    run = Run(
        spark,
        "select_features",
        output_dir,
        data_dir=data_dir,
        seed=seed,
        **asdict(settings),
    )
    training_set = (
        px.read_features(spark, data_dir)
        .filled()
        .balanced(run, seed, settings.rebalancing)
    )
    result = training_set.shortlist(settings)
    run.write_table("features", training_set.with_held_out(result.selected))
    ranks = selection.rank_features(result.scores)
    rows = [
        (
            name,
            variance,
            name in ranks,
            result.scores.get(name),
            ranks.get(name),
            name in result.selected,
        )
        for name, variance in result.variances.items()
    ]
    schema = "feature string, variance double, passed boolean, score double, rank int, selected boolean"
    return report_frame(spark, rows, schema)
