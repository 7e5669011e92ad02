"""Jobs that profile the raw passenger table."""

from __future__ import annotations

import pkgutil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabwright.operators import columns, profile, sketches
from tabwright.operators.explore import FINDINGS_SCHEMA, Adviser, Explorer
from tabwright.operators.outliers import OutlierBounds
from tabwright.operators.splitting import CLASSES
from tabwright.plans import passengers as px
from tabwright.sources.runs import Run
from tabwright.sources.tables import read_raw_table
from tabwright.sources.tables import report_frame

NUMERIC_COLUMNS = (px.LABEL, *px.MEASURE_COLUMNS)
BOX_PLOT_COLUMNS = ("age", "fare", "sibsp", "parch")
_TEXT_COLUMNS = ("name", "sex", "ticket", "cabin", "embarked", "boat", "home_dest")


def build_explorer(passengers_df: DataFrame) -> Explorer:
    return Explorer(passengers_df.drop(px.ROW_ID), px.LABEL, px.ROLES.classes, "fare")


def explore_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table's shape, missing values, numeric summary, fare outliers and class counts."""
    return report_frame(
        spark,
        build_explorer(px.read(spark, data_dir, px.SHEET)).all_findings(),
        FINDINGS_SCHEMA,
    )


def guided_exploration(
    spark: SparkSession, data_dir: str, adviser: Adviser | str | None = None
) -> DataFrame:
    """Run up to three analyses selected by a language model based on the table's shape and column names.

    ``adviser`` is a callable that takes a prompt and returns the model's response, or its ``module:function`` import
    path. If omitted, every applicable analysis is run.
    """
    adviser = pkgutil.resolve_name(adviser) if isinstance(adviser, str) else adviser
    return report_frame(
        spark,
        build_explorer(px.read(spark, data_dir, px.SHEET)).guided_findings(adviser),
        FINDINGS_SCHEMA,
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the passenger table, in source order."""
    return columns.preview(px.read(spark, data_dir, px.SHEET), px.ROW_ID)


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the passenger table."""
    return columns.select_numeric(px.read(spark, data_dir, px.SHEET))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values per column, in descending order."""
    passengers_df = px.read(spark, data_dir, px.SHEET).drop(px.ROW_ID)
    return profile.null_report(passengers_df, passengers_df.columns)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.describe_numeric(px.read(spark, data_dir, px.SHEET), NUMERIC_COLUMNS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics: quartiles, whiskers and outlier counts."""
    return profile.box_stats(px.read(spark, data_dir, px.SHEET), BOX_PLOT_COLUMNS)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram with 20 by 20 bins for each pair of numeric columns."""
    return profile.pair_density(px.read(spark, data_dir, px.SHEET), NUMERIC_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank every title, destination and ticket, to show the common values and the long tail."""
    return profile.value_counts(
        px.with_raw_title(px.read(spark, data_dir, px.SHEET)),
        ["title", "home_dest", "ticket"],
    )


def iqr_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return passengers whose fare is outside the IQR bounds, and report the outlier count."""
    run = Run(spark, "iqr_outliers", output_dir, data_dir=data_dir)
    fares_df = read_raw_table(spark, data_dir, px.SHEET).select(px.ROW_ID, "fare")
    iqr_bounds = OutlierBounds.fences(fares_df, "fare")
    outliers_df = iqr_bounds.outliers(fares_df)
    run.report(
        "outliers",
        {
            "count": outliers_df.count(),
            "lower_fence": iqr_bounds.lower,
            "upper_fence": iqr_bounds.upper,
        },
    )
    bounds_by_name = {"lower_fence": iqr_bounds.lower, "upper_fence": iqr_bounds.upper}
    return outliers_df.withColumns(
        {name: lit(bound).cast("double") for name, bound in bounds_by_name.items()}
    )


def survival_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare survival for null and non-null values of each column, to detect leakage and informative missingness."""
    labelled_df = px.read(spark, data_dir, px.SHEET).filter(
        col(px.LABEL).isin(*CLASSES)
    )
    return profile.target_by_missingness(
        labelled_df, labelled_df.drop(px.ROW_ID, px.LABEL).columns, px.LABEL
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians, quartiles and capping percentiles in a single scan, with at most 0.02% rank error."""
    return sketches.approx_quantiles(
        px.read(spark, data_dir, px.SHEET), BOX_PLOT_COLUMNS, [5, 25, 50, 75, 95]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text column's cardinality, to show which can be encoded directly and which need reducing."""
    return sketches.approx_distinct_counts(
        px.read(spark, data_dir, px.SHEET), _TEXT_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations and tickets that occur in at least 1% of rows, without counting the long tail."""
    return sketches.approx_frequent_values(
        px.read(spark, data_dir, px.SHEET), ["home_dest", "ticket"]
    )
