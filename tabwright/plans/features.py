"""Jobs that derive, encode and scale passenger features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.operators import columns, derive, impute
from tabwright.operators.encode import MAX_CATEGORIES, OneHotEncoder
from tabwright.operators.scale import Scaler
from tabwright.operators.splitting import SPLIT, is_train
from tabwright.plans import passengers as px
from tabwright.plans.preparation import (
    Preparation,
    clean,
    derive_features,
    prepare,
    build_ticket_lookup,
)
from tabwright.session import run_concurrently
from tabwright.sources.runs import Run

# A destination remains a separate category only if its row count exceeds this threshold.
_RARE_DESTINATION_ROWS = 10


def drop_leaking_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop columns that are only known after the outcome, to prevent target leakage."""
    return columns.drop_columns(px.read(spark, data_dir, px.SHEET), px.LEAKAGE_COLUMNS)


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title from each name, and group rare titles."""
    titles_df = px.with_title(
        px.with_raw_title(px.read(spark, data_dir, px.SHEET), "raw_title")
    )
    return titles_df.select(px.ROW_ID, "raw_title", "title")


def extract_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each passenger's deck from the first character of the cabin."""
    return px.with_deck(px.read(spark, data_dir, px.SPLIT_SHEET)).select(
        px.ROW_ID, SPLIT, "deck"
    )


def key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the number of passengers sharing each row's ticket."""
    return px.with_ticket_count(
        px.read(spark, data_dir, px.SHEET).select(px.ROW_ID, "ticket")
    )


def collapse_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all destinations outside a fixed allowlist into one category."""
    return px.with_common_destinations(px.read(spark, data_dir, px.SPLIT_SHEET)).select(
        px.ROW_ID, SPLIT, "home_dest"
    )


def collapse_by_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute destinations by ticket, then group rare ones using a frequency threshold instead of an allowlist.

    Writes ``kept_values``.
    """
    run = Run(spark, "collapse_by_frequency", output_dir, data_dir=data_dir)
    df = px.read(spark, data_dir, px.SHEET).select(px.ROW_ID, "ticket", "home_dest")
    imputed_df = impute.impute_from_key(
        df, "home_dest", "ticket", px.ROW_ID, px.UNKNOWN
    ).drop("ticket")
    collapsed_df, frequent_values_df = derive.collapse_by_frequency(
        imputed_df, "home_dest", _RARE_DESTINATION_ROWS, px.OTHER_DESTINATION, px.ROW_ID
    )
    run.write_table("kept_values", frequent_values_df)
    return collapsed_df


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop leakage columns, impute destinations by ticket, and replace name and ticket with title and ticket count."""
    passengers_df = px.read(spark, data_dir, px.SHEET, ["name", "ticket", "home_dest"])
    return derive_features(passengers_df, build_ticket_lookup(passengers_df))


def one_hot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """One-hot encode the five categorical features using training categories, and list each row's active indicators.

    Writes ``encoded`` with one 0/1 column per indicator, and reports the indicators in order. Raises an error if there
    are more than ``max_categories`` categories, since each becomes a column.
    """
    run = Run(spark, "one_hot", output_dir, data_dir=data_dir)
    df = px.with_common_destinations(
        px.with_deck(px.with_title(px.read(spark, data_dir, px.SPLIT_SHEET)))
    )
    encoder = OneHotEncoder.fit(
        df.filter(is_train()), px.CATEGORY_FEATURES, max_categories=max_categories
    )
    run.report("indicators", [indicator._asdict() for indicator in encoder.indicators])
    return _with_indicator_list(
        run.write_table("encoded", encoder.transform(df)), encoder, [px.ROW_ID, SPLIT]
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise age and fare using the training mean and standard deviation."""
    df = px.read(spark, data_dir, px.SPLIT_SHEET).select(
        px.ROW_ID, SPLIT, *px.STANDARDISED
    )
    return Scaler.fit(df.filter(is_train()), standard=px.STANDARDISED).transform(df)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the four count-like features using the training range."""
    df = px.with_ticket_count(px.read(spark, data_dir, px.SPLIT_SHEET)).select(
        px.ROW_ID, SPLIT, *px.MINMAX_SCALED
    )
    return Scaler.fit(df.filter(is_train()), minmax=px.MINMAX_SCALED).transform(df)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale fares using the training median and IQR, to limit the influence of outliers."""
    df = px.read(spark, data_dir, px.SPLIT_SHEET).select(px.ROW_ID, SPLIT, "fare")
    return Scaler.fit(df.filter(is_train()), robust=["fare"]).transform(df)


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Build non-null numeric features from pre-split raw data: derive, impute, group, encode and scale.

    Writes ``features`` with one column per feature for all splits, and reports the feature names in order.
    """
    run = Run(spark, "prepare_features", output_dir, data_dir=data_dir)
    preparation, prepared_df = prepare(
        px.read(spark, data_dir, px.SPLIT_SHEET), max_categories=max_categories
    )
    run.report("feature_names", preparation.features)
    features_df = run.write_table("features", prepared_df)
    return _with_indicator_list(
        features_df,
        preparation.encoder,
        [px.ROW_ID, SPLIT, px.LABEL, *px.NUMERIC_FEATURES],
    )


def prepare_new_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Apply the preprocessing fitted on the training table to new, unlabelled passengers.

    Writes ``preparation`` if it does not exist yet, then loads and applies the saved copy.
    """
    run = Run(spark, "prepare_new_rows", output_dir, data_dir=data_dir)

    def fit_and_save(path: str) -> None:
        Preparation.fit(
            clean(px.read(spark, data_dir, px.SPLIT_SHEET)), max_categories
        ).save(spark, path)

    preparation, boardings_df = run_concurrently(
        spark,
        lambda: Preparation.load(spark, run.save("preparation", fit_and_save)),
        lambda: px.distinct_boardings(spark, data_dir),
    )
    features_df = preparation.transform(boardings_df, [px.BOARDING_ID])
    return _with_indicator_list(
        features_df, preparation.encoder, [px.BOARDING_ID, *px.NUMERIC_FEATURES]
    )


def _with_indicator_list(
    encoded_df: DataFrame, encoder: OneHotEncoder, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Project encoded rows to a fixed schema that does not depend on the fitted categories."""
    n_indicators = lit(len(encoder.indicators))
    return encoded_df.select(
        *passthrough_cols,
        encoder.active_names().alias("indicators"),
        n_indicators.alias("n_indicators"),
    )
