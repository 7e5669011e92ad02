"""Jobs that evaluate stored scores for each model run and split.

Rows without a 0/1 label or without a score are excluded. A score above 0.5 predicts survival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tabwright.operators import metrics
from tabwright.operators.metrics import PREDICTION
from tabwright.operators.ordering import running_totals
from tabwright.operators.splitting import SPLIT, TEST, VAL
from tabwright.plans import passengers as px
from tabwright.sources.scratch import materialize

SCORE = "score"
RUN_SPLIT_KEYS = ("run_id", SPLIT)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of correct predictions."""
    return metrics.accuracy(
        _read_predictions(spark, data_dir), px.LABEL, PREDICTION, RUN_SPLIT_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted class."""
    return metrics.confusion_matrix(
        _read_predictions(spark, data_dir), px.LABEL, PREDICTION, RUN_SPLIT_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.classification_report(
        _read_predictions(spark, data_dir), px.LABEL, PREDICTION, RUN_SPLIT_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, dropping redundant points."""
    return metrics.roc_curve(
        _read_scores(spark, data_dir), px.LABEL, SCORE, RUN_SPLIT_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return metrics.roc_auc(
        _read_scores(spark, data_dir), px.LABEL, SCORE, RUN_SPLIT_KEYS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC to within 0.0014 in a single scan, without shuffling the scores."""
    return metrics.approx_roc_auc(
        _read_scores(spark, data_dir), px.LABEL, SCORE, RUN_SPLIT_KEYS
    )


def evaluate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, ROC AUC and the classification report in one long-format table."""
    return metrics.metrics_table(
        metrics.evaluate(
            _read_scores(spark, data_dir), px.LABEL, SCORE, RUN_SPLIT_KEYS
        ),
        RUN_SPLIT_KEYS,
    )


def rank_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model runs by validation accuracy, and flag those that meet the target validation ROC AUC."""
    metric_cols = {
        f"{split}_{metric}": (split, metric)
        for split in (VAL, TEST)
        for metric in ("accuracy", "auc")
    }
    metrics_df = (
        metrics.evaluate(_read_scores(spark, data_dir), px.LABEL, SCORE, RUN_SPLIT_KEYS)
        .groupBy("run_id")
        .agg(
            *[
                F.max(when(col(SPLIT) == split, col(metric))).alias(name)
                for name, (split, metric) in metric_cols.items()
            ]
        )
    )
    runs = (
        px.read(spark, data_dir, px.MODEL_RUNS)
        .select("run_id", "model_type")
        .join(metrics_df, "run_id", "left")
    )
    # Negated accuracy lies in [-1, 0], so defaulting to 1 sorts runs with null accuracy last.
    runs = materialize(runs.withColumn("worse", expr("coalesce(-val_accuracy, 1.0D)")))
    return running_totals(
        runs.frame, runs.rows, [], ["worse", "run_id"], {"runs": "1"}
    ).select(
        "run_id",
        "model_type",
        *metric_cols,
        coalesce(col("val_auc") >= px.TARGET_AUC, lit(False)).alias("meets_target"),
        expr("int(runs_before + 1) as rank"),
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.read(spark, data_dir, px.MODEL_SCORES, [*RUN_SPLIT_KEYS, px.LABEL, SCORE])


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_prediction(_read_scores(spark, data_dir), SCORE)
