"""Jobs that assign passengers to splits and folds, and compare distributions across the splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import normality, profile, splitting
from tabwright.operators.splitting import SPLIT, is_train
from tabwright.plans import passengers as px
from tabwright.sources.runs import Run
from tabwright.workflow.stages import keep_split

# Pairs of (group-by keys, measure to aggregate).
_GROUPINGS = (
    (("pclass",), "age"),
    (("sex",), "age"),
    (("embarked",), "age"),
    (("embarked", "pclass"), "fare"),
)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = px.SEED,
) -> DataFrame:
    """Randomly split the labelled passengers 70/15/15, stratified by label and with exact split sizes.

    Writes ``splits`` with all columns, and reports the split sizes and the number of unlabelled rows excluded.
    """
    run = Run(spark, "stratified_split", output_dir, data_dir=data_dir, seed=seed)
    passengers_df = px.read(spark, data_dir, px.SHEET, [px.ROW_ID, px.LABEL])
    return keep_split(run, passengers_df, px.ROLES, seed).select(
        px.ROW_ID, px.LABEL, SPLIT
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cross-validation folds to the training rows: unstratified for lasso, stratified for grid search."""
    return splitting.assign_folds(
        _read_train_labels(spark, data_dir), px.LABEL, [px.ROW_ID]
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign balanced class weights to the training rows, so that both classes contribute equally to a fit."""
    return splitting.class_weights(_read_train_labels(spark, data_dir), px.LABEL)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and fraction of rows in each split, with the column count and data types."""
    return profile.table_shape(px.read(spark, data_dir, px.SPLIT_SHEET), [SPLIT])


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and class proportions per split and overall."""
    return profile.class_balance(
        px.read(spark, data_dir, px.SPLIT_SHEET), px.LABEL, px.ROLES.classes, SPLIT
    )


def compare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each numeric feature per split."""
    df = px.with_ticket_count(px.read(spark, data_dir, px.SPLIT_SHEET))
    return profile.summarise(df, px.NUMERIC_FEATURES, [SPLIT]).withColumnRenamed(
        "column_name", "feature"
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-split mean, median and count of age by class, sex and port, and of fare by port and class."""
    struct_exprs = []
    for keys, measure in _GROUPINGS:
        value_expr = " || '|' || ".join(f"string({key})" for key in keys)
        group_fields = f"'{'|'.join(keys)}' as grouped_by, {value_expr} as group_value"
        struct_exprs.append(
            f"struct({group_fields}, '{measure}' as measure, double({measure}) as amount)"
        )
    stacked_df = px.read(spark, data_dir, px.SPLIT_SHEET).selectExpr(
        SPLIT, f"inline(array({', '.join(struct_exprs)}))"
    )
    return profile.group_stats(
        stacked_df, [SPLIT, "grouped_by", "group_value", "measure"], "amount"
    )


def target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate and passenger count per deck in each split."""
    df = px.with_deck(px.read(spark, data_dir, px.SPLIT_SHEET))
    return profile.target_rate(df, "deck", px.LABEL, [SPLIT]).withColumnRenamed(
        "rate", "survival_rate"
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an age histogram with 30 equal-width bins for each split."""
    return profile.histogram(
        px.read(spark, data_dir, px.SPLIT_SHEET), "age", by=[SPLIT]
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical feature's distinct values and whether they occur in the training and held-out splits."""
    df = px.with_deck(px.read(spark, data_dir, px.SPLIT_SHEET))
    split_filters = {"in_train": is_train(), "in_holdout": ~is_train()}
    return profile.distinct_values(
        df, ["sex", "embarked", "deck", "home_dest"], split_filters
    )


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each numeric feature of the training rows for normality, to guide the choice of scaling."""
    train_df = px.with_ticket_count(px.read(spark, data_dir, px.SPLIT_SHEET)).filter(
        is_train()
    )
    return normality.normality_test(train_df, px.NUMERIC_FEATURES)


def _read_train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        px.read(spark, data_dir, px.FEATURE_ROWS)
        .filter(is_train())
        .select(px.ROW_ID, px.LABEL)
    )
