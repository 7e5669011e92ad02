"""Train and evaluate a classifier on any labelled table, given only the role of each column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwright.errors import SettingsError
from tabwright.functions.columns import column, require_columns
from tabwright.operators.classifiers import ClassifierSettings
from tabwright.operators.columns import select_columns
from tabwright.operators.derive import collapse_rare, find_frequent_values
from tabwright.operators.encode import OneHotEncoder
from tabwright.operators.impute import MedianImputer, impute_constant
from tabwright.operators.logistic import LogisticSettings
from tabwright.operators.scale import Scaler
from tabwright.operators.splitting import is_train
from tabwright.session import run_concurrently
from tabwright.sources import files
from tabwright.sources.runs import Run
from tabwright.workflow import stages
from tabwright.workflow.matrix import ColumnRoles, SelectionSettings

MISSING_CATEGORY = "Unknown"
RARE_CATEGORY = "Other"


@dataclass(frozen=True, kw_only=True)
class FeatureSpec:
    """The columns to standardise, min-max scale and one-hot encode. Other columns are ignored.

    Categories with a training set frequency below ``rare_share`` are merged, which bounds the number of
    one-hot columns.
    """

    standardised: Sequence[str] = ()
    range_scaled: Sequence[str] = ()
    categories: Sequence[str] = ()
    rare_share: float = 0.005

    def __post_init__(self):
        if not self.inputs or len(set(self.columns)) < len(self.columns):
            raise SettingsError(
                f"name at least one feature, and no column twice; got {', '.join(self.columns)}"
            )

    @property
    def numbers(self) -> list[str]:
        return [*self.standardised, *self.range_scaled]

    @property
    def inputs(self) -> list[str]:
        return [*self.numbers, *self.categories]

    @property
    def columns(self) -> list[str]:
        return self.inputs


@dataclass(frozen=True)
class TableSpec(FeatureSpec):
    """A feature spec that also includes the table's ID and label columns."""

    roles: ColumnRoles

    @property
    def columns(self) -> list[str]:
        return [self.roles.row_id, self.roles.label, *self.inputs]


@dataclass(frozen=True)
class TablePreparation:
    """Fitted imputation, rare category grouping, scaling and one-hot encoding.

    Uses only column expressions, so it works on both batch and streaming DataFrames.
    """

    medians: MedianImputer
    scaler: Scaler
    common: dict[str, list[str]]
    encoder: OneHotEncoder

    @classmethod
    def fit(cls, train: DataFrame, spec: FeatureSpec) -> TablePreparation:
        def fit_numeric() -> tuple[MedianImputer, Scaler]:
            imputer = MedianImputer.fit(train, spec.numbers, default=0.0)
            return imputer, Scaler.fit(
                imputer.transform(train), spec.standardised, spec.range_scaled
            )

        def fit_categorical() -> tuple[dict[str, list[str]], OneHotEncoder]:
            frequent_values = find_frequent_values(
                _as_categories(train, spec.categories), spec.categories, spec.rare_share
            )
            return frequent_values, OneHotEncoder.fit(
                _collapse_rare_categories(train, frequent_values), spec.categories
            )

        require_columns(train, spec.inputs, "preparing features")
        numeric_steps, categorical_steps = run_concurrently(
            train.sparkSession, fit_numeric, fit_categorical
        )
        return cls(*numeric_steps, *categorical_steps)

    @property
    def features(self) -> list[str]:
        """The names of the feature columns, in order."""
        return [*self.medians.medians, *self.encoder.outputs]

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [*self.medians.medians, *self.common], "preparing features")
        return self.encoder.transform(
            self.scaler.transform(
                self.medians.transform(_collapse_rare_categories(df, self.common))
            )
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        files.write_json(spark, f"{directory}/preparation.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> TablePreparation:
        return cls.from_dict(files.read_json(spark, f"{directory}/preparation.json"))

    @classmethod
    def from_dict(cls, data: dict) -> TablePreparation:
        encoder = OneHotEncoder.from_dict(data["encoder"])
        return cls(
            MedianImputer(**data["medians"]),
            Scaler(**data["scaler"]),
            data["common"],
            encoder,
        )


def classify_table(
    run: Run,
    df: DataFrame,
    spec: TableSpec,
    settings: ClassifierSettings | None = None,
    seed: int = 42,
    selection: SelectionSettings = SelectionSettings(),
) -> DataFrame:
    """Split, preprocess, rebalance, select features, train and evaluate.

    Returns the split and prediction of every labelled row. Writes ``splits``, ``preparation``, ``features``,
    ``model``, ``predictions`` and ``metrics`` to the run directory.
    """
    settings = settings or LogisticSettings()
    roles = spec.roles
    run.insist_on(
        "spec",
        {**asdict(spec), **asdict(selection), "model": asdict(settings), "seed": seed},
    )
    with run.stage("split"):
        splits_df = stages.keep_split(
            run, select_columns(df, spec.columns), roles, seed
        )

    def prepare_features() -> tuple[TablePreparation, DataFrame]:
        preparation = TablePreparation.fit(splits_df.filter(is_train()), spec)
        return preparation, preparation.transform(splits_df)

    with run.stage("prepare"):
        matrix = stages.keep_features(run, roles, prepare_features)
    return stages.select_train_evaluate(run, matrix, selection, settings, seed)


def _as_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_df = df.withColumns({name: column(name).cast("string") for name in columns})
    return impute_constant(string_df, dict.fromkeys(columns, MISSING_CATEGORY))


def _collapse_rare_categories(
    df: DataFrame, frequent_values: dict[str, list[str]]
) -> DataFrame:
    df = _as_categories(df, tuple(frequent_values))
    for name, values in frequent_values.items():
        df = collapse_rare(df, name, values, RARE_CATEGORY)
    return df
