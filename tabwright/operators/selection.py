"""Score-based feature selection. Scores are dictionaries keyed by feature name, in the table's column order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.boruta import FeatureDecision
from tabwright.operators.profile import column_statistics, dispersion_sql
from tabwright.sources.tables import report_frame

MIN_VARIANCE = 0.01
TOP_FEATURES = 15


def variances(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Compute population variances. MLlib's selector uses sample variance, so it may keep a feature rejected here."""
    statistics = column_statistics(
        df, features, {"variance": dispersion_sql("var_pop")}
    )
    return {name: statistics[name]["variance"] for name in features}


def above_threshold(
    scores: Mapping[str, float | None],
    threshold: float = MIN_VARIANCE,
    exempt: Sequence[str] = (),
) -> list[str]:
    """Return the features that score strictly above ``threshold`` or are listed in ``exempt``."""
    return [
        name
        for name, score in scores.items()
        if name in exempt or (score is not None and score > threshold)
    ]


def rank_features(scores: Mapping[str, float]) -> dict[str, int]:
    """Return one-based feature ranks, ordered by descending score with ties broken by name."""
    return {
        name: rank
        for rank, name in enumerate(
            sorted(scores, key=lambda name: (-scores[name], name)), 1
        )
    }


def top_features(scores: Mapping[str, float], count: int = TOP_FEATURES) -> list[str]:
    """Return the top ``count`` features in descending score order."""
    return list(rank_features(scores))[:count]


def importance_table(
    spark: SparkSession,
    info_gain: Mapping[str, float],
    lasso: Mapping[str, float],
    boruta: Mapping[str, FeatureDecision],
) -> DataFrame:
    """Combine the three importance scores by feature name. ``position`` is the rank by descending information gain."""
    rows = [
        (name, info_gain[name], lasso[name], boruta[name].rank, position)
        for name, position in rank_features(info_gain).items()
    ]
    schema = "feature string, info_gain double, lasso_weight double, boruta_rank int, position int"
    return report_frame(spark, rows, schema)
