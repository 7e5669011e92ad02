"""Streaming monitors for the passenger feed and model scores. Late rows are attributed to their UTC event date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tabwright.functions.columns import double_literal_sql, text_sql
from tabwright.functions.numeric import to_utc_date
from tabwright.operators import metrics, profile
from tabwright.operators.outliers import OutlierBounds
from tabwright.operators.splitting import is_train
from tabwright.plans import passengers as px
from tabwright.plans.evaluation import RUN_SPLIT_KEYS, SCORE
from tabwright.plans.preparation import summarise_tickets
from tabwright.sources.runs import Run
from tabwright.sources.tables import stream_table
from tabwright.streaming.sinks import upsert_stream, run_stream

# The table has one row per ticket and each batch updates only a small fraction, so full snapshots are infrequent.
_BATCHES_PER_TICKET_SNAPSHOT = 20


def stream_null_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the passenger feed's null counts per day and column in the ``report`` table."""
    run = Run(spark, "stream_null_report", output_dir, data_dir=data_dir)
    # Only nullness matters, so replace values with flags to avoid shuffling strings during deduplication.
    not_null_flags = [
        when(col(name).isNotNull(), True).alias(name) for name in px.DETAIL_COLUMNS
    ]
    counts_df = profile.null_counts(
        _daily_boardings(spark, data_dir, files_per_batch, not_null_flags),
        px.DETAIL_COLUMNS,
        ["day"],
    )
    report_df = counts_df.withColumn("null_pct", expr("null_count / n_rows * 100"))
    return upsert_stream(run, "report", report_df, ["day", "column_name"])


def stream_feature_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compare daily numeric feature statistics against the training baseline in the ``report`` table."""
    run = Run(spark, "stream_feature_stats", output_dir, data_dir=data_dir)
    baseline = run.keep_document(
        "train_statistics",
        lambda: profile.column_statistics(
            _read_train_split(spark, data_dir),
            px.MEASURE_COLUMNS,
            profile.SUMMARY_METRICS,
        ),
    )

    def build_baseline_sql(metric: str) -> str:
        entries = [
            f"{text_sql(name)}, {double_literal_sql(stats[metric])}"
            for name, stats in baseline.items()
        ]
        return f"map({', '.join(entries)})[feature] as train_{metric}"

    daily_stats_df = profile.summarise(
        _daily_boardings(spark, data_dir, files_per_batch, px.MEASURE_COLUMNS),
        px.MEASURE_COLUMNS,
        ["day"],
    )
    report_df = daily_stats_df.withColumnRenamed("column_name", "feature").selectExpr(
        "*", build_baseline_sql("mean"), build_baseline_sql("std")
    )
    return upsert_stream(run, "report", report_df, ["day", "feature"])


def stream_fare_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming passengers with fares outside the training set's outlier bounds to the ``flagged`` table."""
    run = Run(spark, "stream_fare_outliers", output_dir, data_dir=data_dir)
    bounds = OutlierBounds(
        **run.keep_document(
            "fences",
            lambda: asdict(
                OutlierBounds.fences(_read_train_split(spark, data_dir), "fare")
            ),
        )
    )
    fares_df = stream_table(spark, data_dir, px.BOARDINGS, files_per_batch).select(
        px.BOARDING_ID, "boarded_at", "fare"
    )
    # Duplicates are identical, so filtering before deduplication is safe and keeps only outlier IDs in state.
    outliers_df = bounds.outliers(fares_df).dropDuplicates([px.BOARDING_ID])
    run_stream(
        run,
        outliers_df.writeStream.format("parquet").option("path", run.path("flagged")),
    )
    return spark.read.schema(outliers_df.schema).parquet(run.path("flagged"))


def stream_ticket_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each ticket's passenger count and first known destination into the ``tickets`` table."""
    run = Run(spark, "stream_ticket_features", output_dir, data_dir=data_dir)
    boardings_df = stream_table(
        spark, data_dir, px.BOARDINGS, files_per_batch
    ).dropDuplicates([px.BOARDING_ID])
    tickets_df = summarise_tickets(boardings_df, order=px.BOARDING_ID).select(
        "ticket",
        "ticket_count",
        coalesce("first_home_dest", lit(px.UNKNOWN)).alias("home_dest"),
    )
    return upsert_stream(
        run, "tickets", tickets_df, ["ticket"], _BATCHES_PER_TICKET_SNAPSHOT
    )


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track confusion matrix counts and accuracy per model run, split and day in the ``metrics`` table."""
    run = Run(spark, "stream_model_accuracy", output_dir, data_dir=data_dir)
    scores_df = stream_table(spark, data_dir, px.MODEL_SCORES, files_per_batch)
    predictions_df = metrics.with_prediction(scores_df, SCORE).withColumn(
        "day", to_utc_date(col("scored_at"))
    )
    group_keys = [*RUN_SPLIT_KEYS, "day"]
    counts_df = metrics.confusion_counts(
        predictions_df, px.LABEL, metrics.PREDICTION, group_keys
    )
    return upsert_stream(
        run,
        "metrics",
        counts_df.withColumn("accuracy", expr(metrics.ACCURACY_SQL)),
        group_keys,
    )


def _daily_boardings(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None,
    columns: Sequence[Column | str],
) -> DataFrame:
    event_date = to_utc_date(coalesce("boarded_at", "sent_at")).alias("day")
    boardings_df = stream_table(spark, data_dir, px.BOARDINGS, files_per_batch)
    return boardings_df.select(px.BOARDING_ID, event_date, *columns).dropDuplicates(
        [px.BOARDING_ID]
    )


def _read_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.read(spark, data_dir, px.SPLIT_SHEET).filter(is_train())
