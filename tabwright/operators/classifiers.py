"""Train, apply, save and load logistic regression and random forest classifiers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when, xxhash64

from tabwright.errors import InputError, SettingsError
from tabwright.functions.columns import quote_identifiers, column, vector
from tabwright.operators.logistic import LogisticModel, LogisticSettings, train_logistic
from tabwright.operators.metrics import with_prediction
from tabwright.operators.splitting import (
    validate_class_weights,
    class_counts,
    training_weights,
)
from tabwright.sources import files
from tabwright.sources.scratch import materialize

PROBABILITY = "probability"
_FEATURE_SUBSETS = ("sqrt", "log2", "onethird", "all")
# MLlib samples per partition, so partitioning must depend only on the data for training to be reproducible.
_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Tree depth is capped because MLlib makes one pass over the data per level and keeps all nodes in memory.
    ``feature_subset`` sets the features considered per node: ``sqrt``, ``log2``, ``onethird``, ``all``, a count or a
    fraction. ``class_weights`` optionally sets the weights of class 0 and class 1, overriding ``balanced``.
    """

    trees: int = 100
    max_depth: int = 8
    max_bins: int = 32
    balanced: bool = True
    seed: int = 42
    min_leaf_rows: int = 1
    feature_subset: str | float = "sqrt"
    class_weights: tuple[float, float] | None = None

    def __post_init__(self):
        object.__setattr__(
            self, "class_weights", validate_class_weights(self.class_weights)
        )
        subset = self.feature_subset
        if self.min_leaf_rows < 1 or not (
            subset in _FEATURE_SUBSETS if isinstance(subset, str) else subset > 0
        ):
            raise SettingsError(
                f"a leaf needs a row, and a feature subset is positive or among {_FEATURE_SUBSETS}"
            )
        if self.trees < 1 or not 0 <= self.max_depth <= 30 or self.max_bins < 2:
            raise SettingsError(
                f"a forest needs at least 1 tree and 2 bins, and a depth from 0 to 30; got {self}"
            )


@dataclass(frozen=True)
class ForestModel:
    features: tuple[str, ...]
    forest: RandomForestClassificationModel
    settings: ForestSettings

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = self.forest.transform(
            df.withColumn("_features", array_to_vector(vector(self.features)))
        )
        return scored_df.withColumn(output_col, vector_to_array("_shares")[1]).drop(
            "_features", "_shares"
        )


Classifier = LogisticModel | ForestModel
ClassifierSettings = LogisticSettings | ForestSettings


def train_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: ForestSettings | None = None,
) -> ForestModel:
    """Fit a random forest on all rows of ``df``. Features must not contain missing values.

    Rows are partitioned and sorted by a hash of all columns, which should include an ID, so the same seed produces
    the same forest regardless of the cluster or input partitioning.
    """
    settings = settings or ForestSettings()
    counts = class_counts(df, label)
    if not all(counts.values()):
        raise InputError(
            f"fitting a classifier needs rows of both classes, but the train rows have {counts}"
        )
    weights = training_weights(counts, settings.balanced, settings.class_weights)
    train_df = df.select(
        array_to_vector(vector(features)).alias("_features"),
        column(label).cast("double").alias("label"),
        when(column(label) == 1, weights[1]).otherwise(weights[0]).alias("weight"),
        xxhash64(*quote_identifiers(df.columns)).alias("place"),
    )
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(sum(counts.values()) / _ROWS_PER_PARTITION)
    )
    train_df = (
        train_df.repartition(num_partitions, "place")
        .sortWithinPartitions("place")
        .drop("place")
    )
    estimator = RandomForestClassifier(
        featuresCol="_features",
        weightCol="weight",
        probabilityCol="_shares",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(settings.feature_subset),
        seed=settings.seed,
    )
    # Materialize the input: MLlib replans it for each preprocessing pass and rereads it after an executor is lost.
    forest = estimator.fit(materialize(train_df).frame)
    # Copy the model to drop the training summary, which would otherwise be serialized with every scoring task.
    return ForestModel(
        tuple(features),
        forest.copy().setRawPredictionCol("").setPredictionCol(""),
        settings,
    )


_SETTINGS_TYPES = {"logistic": LogisticSettings, "forest": ForestSettings}


def build_classifier_settings(model_type: str, **overrides) -> ClassifierSettings:
    """Return the default ``logistic`` or ``forest`` settings with ``overrides`` applied.

    Raises ``SettingsError`` for an unknown model type or setting.
    """
    if model_type not in _SETTINGS_TYPES:
        raise SettingsError(
            f"unknown model type {model_type!r}; choose from {', '.join(_SETTINGS_TYPES)}"
        )
    settings_type = _SETTINGS_TYPES[model_type]
    valid_fields = [field.name for field in fields(settings_type)]
    if unknown_fields := [name for name in overrides if name not in valid_fields]:
        raise SettingsError(
            f"{model_type} has no setting {', '.join(unknown_fields)}; it has {', '.join(valid_fields)}"
        )
    return settings_type(**overrides)


def train_classifier(
    df: DataFrame, features: Sequence[str], label: str, settings: ClassifierSettings
) -> Classifier:
    """Fit a random forest or logistic regression model, depending on the type of ``settings``."""
    if not features:
        raise InputError("fitting a classifier needs at least one feature")
    train_fn = train_forest if isinstance(settings, ForestSettings) else train_logistic
    return train_fn(df, features, label, settings)


def predict(model: Classifier, df: DataFrame) -> DataFrame:
    """Add the class 1 ``probability`` and a ``prediction`` that is 1 when the probability exceeds 0.5."""
    return with_prediction(model.with_probability(df, PROBABILITY), PROBABILITY)


def save_classifier(spark: SparkSession, model: Classifier, model_dir: str) -> None:
    """Save the model, its feature order and its settings to a new directory."""
    metadata = {"features": model.features, "settings": asdict(model.settings)}
    if isinstance(model, ForestModel):
        model.forest.save(f"{model_dir}/forest")
        metadata["type"] = "forest"
    else:
        metadata |= {
            "type": "logistic",
            "coefficients": model.coefficients,
            "intercept": model.intercept,
        }
    files.write_json(spark, f"{model_dir}/model.json", metadata)


def load_classifier(spark: SparkSession, model_dir: str) -> Classifier:
    metadata = files.read_json(spark, f"{model_dir}/model.json")
    features = tuple(metadata["features"])
    settings = build_classifier_settings(metadata["type"], **metadata["settings"])
    if isinstance(settings, ForestSettings):
        return ForestModel(
            features,
            RandomForestClassificationModel.load(f"{model_dir}/forest"),
            settings,
        )
    return LogisticModel(
        features, tuple(metadata["coefficients"]), metadata["intercept"], settings
    )
