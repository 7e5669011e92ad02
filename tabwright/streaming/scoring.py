"""Streaming inference for incoming passenger records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.operators.classifiers import PROBABILITY
from tabwright.operators.metrics import PREDICTION
from tabwright.plans import passengers as px
from tabwright.plans.scoring import load_or_fit_scorer
from tabwright.sources.runs import Run
from tabwright.sources.scratch import materialize
from tabwright.sources.tables import stream_table
from tabwright.streaming.sinks import AppendTable, with_batch_scope, run_stream

_PASSTHROUGH_COLUMNS = (px.BOARDING_ID, "boarded_at")


def stream_score_boardings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each new passenger once and append the result to the ``scores`` table.

    The ``scorer`` is fitted and saved before the stream first starts, then reloaded on every restart. If ``model_dir``
    is set, the model saved there by an earlier job is used instead. Micro-batches reuse the batch scoring code, so
    streaming and batch scores are identical.
    """
    run = Run(
        spark,
        "stream_score_boardings",
        output_dir,
        data_dir=data_dir,
        model_dir=model_dir,
    )
    scorer = load_or_fit_scorer(run, data_dir, model_dir)
    boardings_df = stream_table(
        spark, data_dir, px.BOARDINGS, files_per_batch
    ).dropDuplicates([px.BOARDING_ID])
    passthrough_schema = StructType(
        [boardings_df.schema[name] for name in _PASSTHROUGH_COLUMNS]
    )
    scores_table = AppendTable.at(
        run,
        "scores",
        passthrough_schema.add(PROBABILITY, "double").add(PREDICTION, "integer"),
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df).frame
        scores_table.append(
            batch_id, lambda: scorer.score(incoming_df, _PASSTHROUGH_COLUMNS)
        )

    run_stream(
        run, boardings_df.writeStream.foreachBatch(with_batch_scope(score_batch))
    )
    return scores_table.read()
