"""End-to-end tests of the classification workflow on a non-passenger dataset (customer churn)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import TrainValidationSplit

from tabwright.errors import InputError, SettingsError
from tabwright.operators.classifiers import ForestSettings, load_classifier, predict
from tabwright.operators.derive import find_frequent_values
from tabwright.plans import classification
from tabwright.sources.runs import Run
from tabwright.workflow.matrix import ColumnRoles
from tabwright.workflow.mllib import TablePreparer
from tabwright.workflow.table import TablePreparation, TableSpec, classify_table
from tests import brute_force
from tests.support import assert_same_rows, column_frame, read_report, values

ROLES = ColumnRoles("account.id", "has left", ("stayed", "left"))
SPEC = TableSpec(
    ROLES,
    standardised=("monthly.spend",),
    range_scaled=("calls",),
    categories=("plan", "town", "trial"),
)


@pytest.fixture(scope="module")
def accounts(spark):
    """Synthetic accounts with missing values, a long tail of towns, unlabelled rows and a target leakage column."""
    rng = np.random.default_rng(10)
    spend = rng.normal(50, 10, 1500)
    calls = rng.poisson(2, 1500)
    plan = rng.choice(["a", "b", "B"], 1500)
    churned = (spend - 50) / 5 + 2 * (plan == "b") + rng.logistic(size=1500) > 2
    accounts_pdf = pd.DataFrame(
        {
            "account.id": np.arange(1500) - 700,
            "has left": pd.array(churned, "Int32"),
            "monthly.spend": np.where(rng.random(1500) < 0.05, np.nan, spend),
            "calls": calls,
            "plan": np.where(rng.random(1500) < 0.05, None, plan),
            "town": [f"town {town_id}" for town_id in rng.zipf(1.3, 1500)],
            "trial": rng.random(1500) < 0.3,
            "farewell": churned,
        }
    )
    accounts_pdf.loc[:9, "has left"] = None
    return spark.createDataFrame(accounts_pdf)


@pytest.mark.parametrize(
    "settings",
    [None, ForestSettings(trees=20, max_depth=4)],
    ids=["logistic", "forest"],
)
def test_run_trains_model_and_saved_artifacts_reproduce_predictions(
    spark, accounts, tmp_path, settings
):
    predictions = classify_table(
        Run(spark, "churn", str(tmp_path)), accounts, SPEC, settings
    )
    held_out = predictions.where("split != 'train'").toPandas()
    assert predictions.count() == 1490
    assert (
        0.8
        < brute_force.auc(
            held_out["has left"].to_numpy(), held_out.probability.to_numpy()
        )
        < 0.95
    )
    assert read_report(tmp_path, "selected_features")[0] == "monthly.spend"
    assert set(read_report(tmp_path, "class_counts")["after"]) == {
        "rows",
        "stayed",
        "left",
    }

    prepared = TablePreparation.load(spark, str(tmp_path / "preparation")).transform(
        accounts
    )
    rescored = predict(load_classifier(spark, str(tmp_path / "model")), prepared).where(
        "`has left` is not null"
    )
    compare_cols = ["`account.id`", "probability"]
    assert_same_rows(
        rescored.select(compare_cols).toArrow(),
        predictions.select(compare_cols).toArrow(),
    )
    with pytest.raises(SettingsError, match="another folder"):
        classify_table(
            Run(spark, "churn", str(tmp_path)), accounts, SPEC, settings, seed=1
        )


def test_preparation_is_tuned_and_saved_as_an_mllib_stage(spark, accounts, tmp_path):
    labelled = (
        accounts.withColumnRenamed("has left", "label")
        .dropna(subset="label")
        .coalesce(1)
    )
    preparer = TablePreparer(standardised=["monthly.spend"], categories=["plan"])
    search = TrainValidationSplit(
        estimator=Pipeline(stages=[preparer, LogisticRegression(maxIter=10)]),
        estimatorParamMaps=[{preparer.rareShare: share} for share in (0.9, 0.01)],
        evaluator=BinaryClassificationEvaluator(),
        seed=1,
    ).fit(labelled)
    # A rareShare of 0.9 collapses all plans into one category, which loses their signal.
    assert search.validationMetrics[0] < search.validationMetrics[1] > 0.8
    search.bestModel.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert (
        len(loaded.stages[0].preparation.features) == loaded.stages[1].numFeatures == 4
    )
    scores = [
        values(model.transform(labelled), "probability", "account.id")
        for model in (search.bestModel, loaded)
    ]
    assert scores[0] == scores[1]


def test_preparation_matches_hand_computed_values(spark):
    schema = "id int, x double, kind string"
    train_df = spark.createDataFrame(
        [(0, 1.0, "a"), (1, 5.0, "a"), (2, None, None), (3, 2.0, None), (4, 2.0, "b")],
        schema,
    )
    spec = TableSpec(
        ColumnRoles("id", "y"),
        range_scaled=("x",),
        categories=("kind",),
        rare_share=0.4,
    )
    preparation = TablePreparation.fit(train_df, spec)
    prepared = preparation.transform(
        spark.createDataFrame([(0, None, "a"), (1, 9.0, None), (2, 1.0, "new")], schema)
    )
    assert prepared.columns == ["id", "x", "kind_Unknown", "kind_a"]
    assert sorted(map(tuple, prepared.collect())) == [
        (0, 0.25, 0, 1),
        (1, 2, 1, 0),
        (2, 0, 0, 0),
    ]


@pytest.mark.parametrize("kind", ["standardised", "categories"])
def test_preparation_supports_a_single_feature_type(spark, kind):
    df = column_frame(spark, [1, 3], "int")
    prepared = TablePreparation.fit(
        df, TableSpec(ColumnRoles("id", "y"), **{kind: ("x",)})
    ).transform(df)
    assert max(prepared.collect()) == (1, 1)


def test_find_frequent_values_applies_frequency_threshold(spark):
    df = column_frame(spark, ["a"] * 5 + [""] * 2 + ["b", "c", "d", None], "string")
    assert find_frequent_values(df, ["x", "id"], 0.2) == {"x": ["", "a"], "id": []}


def test_invalid_specs_are_rejected(spark, accounts):
    for spec_kwargs in (
        {},
        {"standardised": ("has left",)},
        {"standardised": ("calls",), "categories": ("calls",)},
    ):
        with pytest.raises(SettingsError):
            TableSpec(ROLES, **spec_kwargs)
    with pytest.raises(InputError, match="calls"):
        classify_table(Run(spark, "churn"), accounts.drop("calls"), SPEC)


def test_plain_passenger_columns_reach_baseline_auc(spark, tables):
    held_out = (
        classification.classify_plain_columns(spark, tables)
        .where("split != 'train'")
        .toPandas()
    )
    assert (
        brute_force.auc(held_out.survived.to_numpy(), held_out.probability.to_numpy())
        >= 0.8
    )
