"""Table preprocessing as an MLlib estimator, for use with MLlib pipelines, cross-validation and persistence."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tabwright.functions.columns import vector
from tabwright.workflow.table import FeatureSpec, TablePreparation


class TablePreparer(
    Estimator, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits imputation, rare category grouping, scaling and one-hot encoding.

    Under cross-validation, it is fitted on each fold's training rows only.
    """

    standardised = Param(
        Params._dummy(),
        "standardised",
        "numbers to standardise",
        TypeConverters.toListString,
    )
    rangeScaled = Param(
        Params._dummy(),
        "rangeScaled",
        "numbers to scale to their range",
        TypeConverters.toListString,
    )
    categories = Param(
        Params._dummy(),
        "categories",
        "columns to encode as indicators",
        TypeConverters.toListString,
    )
    rareShare = Param(
        Params._dummy(),
        "rareShare",
        "rarer categories are merged",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            standardised=[],
            rangeScaled=[],
            categories=[],
            rareShare=FeatureSpec.rare_share,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> TablePreparerModel:
        spec = FeatureSpec(
            standardised=self.getOrDefault(self.standardised),
            range_scaled=self.getOrDefault(self.rangeScaled),
            categories=self.getOrDefault(self.categories),
            rare_share=self.getOrDefault(self.rareShare),
        )
        preparation_json = json.dumps(asdict(TablePreparation.fit(dataset, spec)))
        return TablePreparerModel(
            fitted=preparation_json, featuresCol=self.getFeaturesCol()
        )


class TablePreparerModel(
    Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces the input columns with feature columns and adds an assembled feature vector. Supports streaming."""

    fitted = Param(
        Params._dummy(),
        "fitted",
        "the fitted preparation, as JSON",
        TypeConverters.toString,
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    @property
    def preparation(self) -> TablePreparation:
        """The fitted preprocessing steps, whose ``features`` lists the feature names in vector order."""
        return TablePreparation.from_dict(json.loads(self.getOrDefault(self.fitted)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        preparation = self.preparation
        feature_vector = array_to_vector(vector(preparation.features))
        return preparation.transform(dataset).withColumn(
            self.getFeaturesCol(), feature_vector
        )
