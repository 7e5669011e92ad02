"""Jobs that inspect and impute missing values and handle outliers in individual columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tabwright.errors import InputError
from tabwright.functions.columns import replace_nan_with_null
from tabwright.operators import columns, impute, outliers
from tabwright.operators.impute_similar import ClusterImputer
from tabwright.operators.outliers import OutlierBounds
from tabwright.operators.splitting import SPLIT, is_train
from tabwright.plans import passengers as px
from tabwright.plans.preparation import IMPUTED_COLUMNS, fit_deck_imputer, impute_splits
from tabwright.sources.runs import Run
from tabwright.sources.scratch import materialize, scratch_table
from tabwright.sources.tables import read_raw_table
from tabwright.workflow.stages import keep_split

# An approximate neighbour may be this many standard deviations further away than the exact one.
_DONOR_TOLERANCE = 0.009


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers with a missing fare or port, one row per missing column, for review before imputation."""
    missing_df = columns.list_missing(
        px.read(spark, data_dir, px.SPLIT_SHEET), ["fare", "embarked"]
    )
    context_cols = [
        "pclass",
        "sex",
        "age",
        "sibsp",
        "parch",
        "fare",
        "cabin",
        "embarked",
    ]
    return missing_df.select(px.ROW_ID, "missing_column", SPLIT, *context_cols)


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare imputation cohort: older men travelling alone in third class from the most common port."""
    cohort_df = read_raw_table(spark, data_dir, px.SPLIT_SHEET).filter(px.fare_cohort())
    return replace_nan_with_null(cohort_df.select(px.ROW_ID, SPLIT, "age", "fare"))


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ports with the default port, and missing destinations with ``Unknown``."""
    df = px.read(spark, data_dir, px.SPLIT_SHEET).select(
        px.ROW_ID, SPLIT, "embarked", "home_dest"
    )
    return impute.impute_constant(
        df, {"embarked": px.DEFAULT_PORT, "home_dest": px.UNKNOWN}
    )


def impute_from_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing destinations with the first non-null destination on the same ticket."""
    df = px.read(spark, data_dir, px.SHEET).select(px.ROW_ID, "ticket", "home_dest")
    return impute.impute_from_key(
        df, "home_dest", "ticket", px.ROW_ID, px.UNKNOWN, source="source"
    ).drop("ticket")


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the median by split, class and sex, falling back to the split median."""
    df = px.read(spark, data_dir, px.SPLIT_SHEET).select(
        px.ROW_ID, SPLIT, "age", *px.AGE_GROUP_KEYS
    )
    return impute.impute_group_median(
        df, "age", px.AGE_GROUP_KEYS, [SPLIT], source="source"
    ).drop(*px.AGE_GROUP_KEYS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the per-split median."""
    df = px.read(spark, data_dir, px.SPLIT_SHEET).select(
        px.ROW_ID, SPLIT, *px.MEASURE_COLUMNS
    )
    return impute.impute_median(df, px.MEASURE_COLUMNS, [SPLIT])


def impute_cohort_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with the cohort's mean fare in the same split, falling back to the whole split."""
    df = px.read(spark, data_dir, px.SPLIT_SHEET).select(
        px.ROW_ID, SPLIT, "sex", "embarked", *px.MEASURE_COLUMNS
    )
    imputed_df = impute.impute_cohort_mean(
        df, "fare", px.fare_cohort(), [SPLIT], source="source"
    )
    return imputed_df.select(px.ROW_ID, SPLIT, "fare", "source")


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing decks by majority vote of the five nearest training neighbours by class, fare and age."""
    df = _decks_with_predictors(spark, data_dir)
    return fit_deck_imputer(df).transform(df, flag="imputed").drop(*px.DECK_PREDICTORS)


def approx_impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing decks from approximate nearest neighbours in the training set, and list the donor IDs.

    Predictors are quantised to a fine grid, so the search cost is bounded by the grid size regardless of row count.
    """
    df = _decks_with_predictors(spark, data_dir)
    imputed_df = fit_deck_imputer(df, _DONOR_TOLERANCE).transform(
        df.filter("deck is null"), donor_ids="donors"
    )
    return imputed_df.select(
        px.ROW_ID,
        SPLIT,
        "deck",
        expr("array_join(cast(donors as array<string>), ',') as donor_ids"),
    )


def impute_cluster_mode(
    spark: SparkSession, data_dir: str, seed: int = px.SEED
) -> DataFrame:
    """Cluster passengers by class, fare and age, and impute missing decks with the cluster mode."""
    df = _decks_with_predictors(spark, data_dir)
    imputer = ClusterImputer.fit(
        df.filter(is_train()), "deck", px.DECK_PREDICTORS, default=px.UNKNOWN, seed=seed
    )
    return imputer.transform(df, "imputed", "cluster").select(
        px.ROW_ID, SPLIT, "cluster", "deck", "imputed"
    )


def impute_existing_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute class, age, fare, port and deck using the existing splits, and verify that no nulls remain."""
    df = px.read(spark, data_dir, px.SPLIT_SHEET).drop("name", "ticket", "home_dest")
    imputed_df = impute_splits(df).select(px.ROW_ID, SPLIT, px.LABEL, *IMPUTED_COLUMNS)
    materialized = materialize(
        imputed_df, **{name: count(name) for name in IMPUTED_COLUMNS}
    )
    if cols_with_nulls := [
        name
        for name, non_null_count in materialized.observed.items()
        if non_null_count < materialized.rows
    ]:
        raise InputError(f"missing values remain in {', '.join(cols_with_nulls)}")
    return materialized.frame


def split_and_impute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = px.SEED,
) -> DataFrame:
    """Create a stratified split of the raw data, then impute class, age, fare, port and deck in each split.

    Writes ``splits`` before imputation so a restart can reuse it, then ``filled``, which includes the other columns.
    """
    run = Run(spark, "split_and_impute", output_dir, data_dir=data_dir, seed=seed)
    passengers_df = px.read(spark, data_dir, px.SHEET, [px.ROW_ID, px.LABEL])
    splits_df = keep_split(
        run, columns.drop_columns(passengers_df, px.LEAKAGE_COLUMNS), px.ROLES, seed
    )
    imputed_df = run.keep_table(
        "filled", lambda: impute_splits(splits_df), partition_by=[SPLIT]
    )
    return imputed_df.select(px.ROW_ID, px.LABEL, SPLIT, *IMPUTED_COLUMNS)


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform fares to reduce right skew."""
    return outliers.log_transform(
        _read_fares(spark, data_dir), ["fare"]
    ).withColumnRenamed("fare", "log_fare")


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap training fares at their 5th and 95th percentiles, leaving holdout data unchanged."""
    fares_df = _read_fares(spark, data_dir)
    return OutlierBounds.percentiles(fares_df.filter(is_train()), "fare").cap(
        fares_df, is_train(), flag="capped"
    )


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip training fares to the IQR bounds, leaving holdout data unchanged."""
    fares_df = _read_fares(spark, data_dir)
    return OutlierBounds.fences(fares_df.filter(is_train()), "fare").cap(
        fares_df, is_train(), flag="capped"
    )


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop training rows whose fare is missing or outside the IQR bounds, keeping all holdout rows."""
    df = px.read(spark, data_dir, px.SPLIT_SHEET).select(
        px.ROW_ID, SPLIT, px.LABEL, "fare"
    )
    return OutlierBounds.fences(df.filter(is_train()), "fare").remove(df, is_train())


def _read_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.read(spark, data_dir, px.SPLIT_SHEET).select(px.ROW_ID, SPLIT, "fare")


def _decks_with_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    df = px.with_deck(px.read(spark, data_dir, px.SPLIT_SHEET)).select(
        px.ROW_ID, SPLIT, "deck", *px.DECK_PREDICTORS
    )
    return scratch_table(
        impute.impute_median(df, px.DECK_PREDICTORS, [SPLIT], default=0.0)
    )
