"""Test that mid-task failures do not change results and that checkpoints are written to the shared directory."""

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.logistic import train_logistic
from tabwright.operators.rebalance import adasyn
from tabwright.operators.splitting import stratified_split
from tabwright.sources.scratch import CHECKPOINT_DIR, materialize
from tests.support import assert_same_rows, matrix_frame, with_task_failure


@pytest.fixture
def labelled(spark) -> tuple[DataFrame, list[str]]:
    rng = np.random.default_rng(13)
    x = rng.normal(size=(300, 2))
    return matrix_frame(spark, x, x[:, 0] + rng.normal(size=300) > 0.8)


def test_task_retry_does_not_double_count_rows(spark):
    result = materialize(
        with_task_failure(spark.range(0, 60_000, 1, 2)), total=F.sum("id")
    )
    assert (result.rows, result.frame.count(), result.observed["total"]) == (
        60_000,
        60_000,
        sum(range(60_000)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_task_failures_do_not_change_split(labelled):
    df, _ = labelled
    assert_same_rows(
        *(
            stratified_split(data, "y", "id").rows.toArrow()
            for data in (with_task_failure(df), df)
        )
    )


def test_task_failures_do_not_change_synthetic_rows(labelled):
    df, features = labelled
    assert_same_rows(
        *(
            adasyn(data, features, "y", "id").rows.toArrow()
            for data in (with_task_failure(df), df)
        )
    )


def test_task_failures_do_not_change_model(labelled):
    df, features = labelled
    retried_model, baseline_model = (
        train_logistic(data, features, "y") for data in (with_task_failure(df), df)
    )
    assert retried_model.coefficients == pytest.approx(
        baseline_model.coefficients, rel=1e-9
    )


def test_materialize_restores_shared_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert materialize(spark.range(3)).rows == 3
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert spark.conf.get(CHECKPOINT_DIR) in checkpoint_dir and not list(
        tmp_path.rglob("part-*")
    )
    materialize(spark.range(3))
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir
