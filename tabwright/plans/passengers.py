"""Passenger dataset definitions shared by the jobs: table names, columns and domain-specific settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tabwright.functions.columns import require_columns
from tabwright.operators.columns import cohort
from tabwright.operators.derive import (
    collapse_rare,
    extract_pattern,
    extract_prefix,
    add_key_frequency,
)
from tabwright.sources.scratch import materialize
from tabwright.sources.sheets import SheetColumn, SheetLayout
from tabwright.sources.tables import read_table
from tabwright.workflow.matrix import FeatureMatrix, ColumnRoles

# Table names within a data directory.
SHEET = "passengers"
SPLIT_SHEET = "split_passengers"
FEATURE_ROWS = "feature_rows"
MANIFEST_LINES = "manifest_lines"
BOARDINGS = "boardings"
MODEL_SCORES = "model_scores"
MODEL_RUNS = "model_runs"
# Directory of CSV files that can be used instead of the manifest lines table.
MANIFEST_FILES = "manifests"

ROW_ID = "row_id"
BOARDING_ID = "boarding_id"
LABEL = "survived"
ROLES = ColumnRoles(ROW_ID, LABEL, class_names=("died", "survived"))
SEED = 42

MANIFEST_LAYOUT = SheetLayout(
    columns=(
        SheetColumn("survived", "int", "survived"),
        SheetColumn("pclass", "int", "pclass"),
        SheetColumn("name", "string", "name"),
        SheetColumn("sex", "string", "sex"),
        SheetColumn("age", "double", "age"),
        SheetColumn("sibsp", "int", "sibsp"),
        SheetColumn("parch", "int", "parch"),
        SheetColumn("ticket", "string", "ticket"),
        SheetColumn("fare", "double", "fare"),
        SheetColumn("cabin", "string", "cabin"),
        SheetColumn("embarked", "string", "embarked"),
        SheetColumn("boat", "string", "boat"),
        SheetColumn("body", "double", "body"),
        SheetColumn("home_dest", "string", "home.dest"),
    ),
    required=("survived", "pclass", "name", "age", "ticket", "fare", "home.dest"),
)

# Columns that leak the label because they are only known after the outcome.
LEAKAGE_COLUMNS = ("boat", "body")
# Passenger attributes known at boarding time, and their numeric subset.
DETAIL_COLUMNS = (
    "pclass",
    "name",
    "sex",
    "age",
    "sibsp",
    "parch",
    "ticket",
    "fare",
    "cabin",
    "embarked",
    "home_dest",
)
MEASURE_COLUMNS = ("pclass", "age", "sibsp", "parch", "fare")

# Model features before encoding, the numeric features for each scaling method, and the columns used for imputation.
NUMERIC_FEATURES = (*MEASURE_COLUMNS, "ticket_count")
CATEGORY_FEATURES = ("embarked", "deck", "home_dest", "title", "sex")
STANDARDISED = ("age", "fare")
MINMAX_SCALED = ("pclass", "sibsp", "parch", "ticket_count")
DECK_PREDICTORS = ("pclass", "fare", "age")
AGE_GROUP_KEYS = ("pclass", "sex")

# Categorical features: the title regex, the frequent categories to keep, and defaults for missing values.
TITLE_PATTERN = r" ([A-Za-z]+)\."
COMMON_TITLES = ("Mr", "Miss", "Mrs", "Master")
RARE_TITLE = "Rare"
COMMON_DESTINATIONS = (
    "New York, NY",
    "London",
    "Paris, France",
    "Montreal, PQ",
    "Unknown",
)
OTHER_DESTINATION = "Other"
UNKNOWN = "Unknown"
DEFAULT_PORT = "S"

# Feature selection and tuning: Boruta rank cutoff, manually selected indicators, parameter grid and target AUC.
BORUTA_MAX_RANK = 4
CHOSEN_CATEGORIES = (
    ("sex", "male"),
    ("title", "Mr"),
    ("deck", "B"),
    ("deck", "G"),
    ("home_dest", "Montreal, PQ"),
)
CHOSEN_INDICATORS = ("sex_male", "title_mr", "deck_b", "deck_g", "dest_montreal")
C_GRID = (0.001, 0.01, 0.1, 1, 10, 100)
TARGET_AUC = 0.8


def read(
    spark: SparkSession, data_dir: str, table: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    df = read_table(spark, data_dir, table)
    require_columns(df, required_columns, f"this job on {table}")
    return df


def read_features(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    return FeatureMatrix(read(spark, data_dir, FEATURE_ROWS, ROLES.key_columns), ROLES)


def distinct_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and checkpoint the boarding records. Duplicates are assumed to be exact copies."""
    columns = [BOARDING_ID, *DETAIL_COLUMNS]
    return materialize(
        read(spark, data_dir, BOARDINGS, columns).select(columns).distinct()
    ).frame


def fare_cohort() -> Column:
    """Return the fare imputation cohort filter: men over 60 travelling alone in third class from the default port."""
    return cohort(
        {"pclass": 3, "sex": "male", "sibsp": 0, "parch": 0, "embarked": DEFAULT_PORT},
        above={"age": 60},
    )


def with_raw_title(df: DataFrame, output_column: str = "title") -> DataFrame:
    return extract_pattern(df, "name", TITLE_PATTERN, output_column)


def with_title(df: DataFrame) -> DataFrame:
    return collapse_rare(with_raw_title(df), "title", COMMON_TITLES, RARE_TITLE)


def with_deck(df: DataFrame) -> DataFrame:
    return extract_prefix(df, "cabin", "deck")


def with_common_destinations(df: DataFrame) -> DataFrame:
    return collapse_rare(df, "home_dest", COMMON_DESTINATIONS, OTHER_DESTINATION)


def with_ticket_count(
    df: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    return add_key_frequency(df, "ticket", "ticket_count", ROW_ID, among=reference_df)
