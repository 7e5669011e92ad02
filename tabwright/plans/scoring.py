"""Score new raw passenger records with a preprocessing pipeline and model that were saved together."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwright.errors import InputError
from tabwright.operators.classifiers import (
    PROBABILITY,
    Classifier,
    load_classifier,
    predict,
    save_classifier,
)
from tabwright.operators.logistic import train_logistic
from tabwright.operators.metrics import PREDICTION
from tabwright.operators.splitting import is_train
from tabwright.plans import passengers as px
from tabwright.plans.preparation import Preparation, clean
from tabwright.session import run_concurrently
from tabwright.sources import files
from tabwright.sources.runs import Run

SCORER = "scorer"


@dataclass(frozen=True)
class Scorer:
    """A classifier bundled with its preprocessing pipeline."""

    preparation: Preparation
    model: Classifier

    @classmethod
    def fit(cls, rows: DataFrame) -> Scorer:
        """Fit the pipeline, then a class-balanced logistic regression on all features of the training rows."""
        cleaned = clean(rows)
        preparation = Preparation.fit(cleaned)
        train_df = preparation.finish(cleaned.rows.filter(is_train()))
        return cls(
            preparation, train_logistic(train_df, preparation.features, px.LABEL)
        )

    def score(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Score raw passenger records, returning ``passthrough_columns``, ``probability`` and ``prediction``."""
        return predict(
            self.model, self.preparation.transform(df, passthrough_columns)
        ).select(*passthrough_columns, PROBABILITY, PREDICTION)

    def save(self, spark: SparkSession, path: str) -> None:
        self.preparation.save(spark, f"{path}/preparation")
        save_classifier(spark, self.model, f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load a saved scorer. ``path`` may also be the output directory of a classification job."""
        if not all(
            files.exists(spark, f"{path}/{subdir}")
            for subdir in ("preparation/tickets", "model")
        ):
            raise InputError(f"{path} holds no saved passenger preparation and model")
        return cls(
            Preparation.load(spark, f"{path}/preparation"),
            load_classifier(spark, f"{path}/model"),
        )


def load_or_fit_scorer(run: Run, data_dir: str, model_dir: str | None = None) -> Scorer:
    """Load the scorer from ``model_dir`` if given, otherwise from the run, fitting it on labelled data on first use."""
    spark = run.spark

    def fit_and_save(path: str) -> None:
        Scorer.fit(px.read(spark, data_dir, px.SPLIT_SHEET)).save(spark, path)

    return Scorer.load(spark, model_dir or run.save(SCORER, fit_and_save))


def score_new_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on the labelled dataset, and score each new passenger with the saved and reloaded model.

    Writes ``scorer`` (the preprocessing pipeline and model) and ``scores``. If ``model_dir`` is given, such as the
    output directory of ``classify_passengers``, the model is loaded from there and training is skipped.
    """
    run = Run(
        spark, "score_new_rows", output_dir, data_dir=data_dir, model_dir=model_dir
    )

    def score_boardings() -> DataFrame:
        scorer, boardings_df = run_concurrently(
            spark,
            lambda: load_or_fit_scorer(run, data_dir, model_dir),
            lambda: px.distinct_boardings(spark, data_dir),
        )
        return scorer.score(boardings_df, [px.BOARDING_ID])

    return run.keep_table("scores", score_boardings)
