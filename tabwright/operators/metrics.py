"""Binary classification metrics computed from label, prediction and score columns, per ``by`` group.

Only rows with a label of 0 or 1 and a non-missing score or prediction are counted. Class 1 is the positive class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tabwright.functions.columns import (
    quote_identifiers,
    double_literal_sql,
    number_sql,
    quote_identifier,
)
from tabwright.operators.ordering import running_totals, with_next
from tabwright.sources.scratch import materialize

THRESHOLD = 0.5
PREDICTION = "prediction"
ACCURACY_SQL = "(tp + tn) / (tp + fp + tn + fn)"

# Confusion matrix cell names, keyed by (actual, predicted) class.
_CONFUSION_CELLS = {(1, 1): "tp", (0, 1): "fp", (0, 0): "tn", (1, 0): "fn"}
_REPORT_METRICS = ("precision", "recall", "f1")
_AUC_SQL = "try_divide(sum(pos * (neg_before + neg / 2)), double(sum(pos)) * sum(neg))"


def with_prediction(
    df: DataFrame, score: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``prediction`` column: 1 if the score is strictly above ``threshold``, null if it is missing, else 0."""
    return df.withColumn(
        PREDICTION, expr(f"int({number_sql(score)} > {double_literal_sql(threshold)})")
    )


def confusion_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn`` per group. Supports streaming DataFrames."""
    actual = quote_identifier(label)
    predicted = quote_identifier(prediction)
    cell_exprs = [
        expr(f"count_if({actual} = {a} and {predicted} = {p}) as {cell}")
        for (a, p), cell in _CONFUSION_CELLS.items()
    ]
    return (
        df.filter(f"{actual} in (0, 1) and {predicted} is not null")
        .groupBy(*quote_identifiers(by))
        .agg(*cell_exprs)
    )


def accuracy(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count and the fraction of correct predictions per group."""
    counts = confusion_counts(df, label, prediction, by).filter("tp + fp + tn + fn > 0")
    return counts.selectExpr(
        *quote_identifiers(by),
        "tp + fp + tn + fn as n_rows",
        f"{ACCURACY_SQL} as accuracy",
    )


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return four rows per group, one for each (``actual``, ``predicted``) pair, including zero counts."""
    cell_exprs = [
        f"struct({a} as actual, {p} as predicted, {cell} as n)"
        for (a, p), cell in sorted(_CONFUSION_CELLS.items())
    ]
    return confusion_counts(df, label, prediction, by).selectExpr(
        *quote_identifiers(by), f"inline(array({', '.join(cell_exprs)}))"
    )


def classification_report(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, with ``macro`` and ``weighted`` averages. 0 / 0 yields 0."""
    row_exprs = [
        f"struct('{name}' as label, {', '.join(f'{sql} as {metric}' for metric, sql in metrics.items())})"
        for name, metrics in _report_sql().items()
    ]
    return confusion_counts(df, label, prediction, by).selectExpr(
        *quote_identifiers(by), f"inline(array({', '.join(row_exprs)}))"
    )


def evaluate(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per group with confusion counts, ``n_rows``, ``n_pos``, ``n_neg``, ``accuracy``, exact ``auc``,
    and ``precision_0`` to ``f1_1``. Tied scores get half credit in the AUC, which is null if either class is absent.
    """
    counts = materialize(_score_counts(df, label, score, by))
    ranked = running_totals(counts.frame, counts.rows, by, ["score"], {"neg": "neg"})
    cell_exprs = [
        expr(
            f"sum(if(int(score > {double_literal_sql(threshold)}) = {p}, {'pos' if a else 'neg'}, 0L)) as {cell}"
        )
        for (a, p), cell in _CONFUSION_CELLS.items()
    ]
    report = _report_sql()
    return (
        ranked.groupBy(*quote_identifiers(by))
        .agg(*cell_exprs, expr(f"{_AUC_SQL} as auc"))
        .selectExpr(
            "*",
            "tp + fp + tn + fn as n_rows",
            "tp + fn as n_pos",
            "tn + fp as n_neg",
            f"{ACCURACY_SQL} as accuracy",
            *[
                f"{report[name][metric]} as {metric}_{name}"
                for name in ("0", "1")
                for metric in _REPORT_METRICS
            ],
        )
    )


def metrics_table(evaluation: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert the result of :func:`evaluate` to long format, with columns ``metric``, ``label`` and ``value``."""
    metrics_by_label = {"all": {"accuracy": "accuracy", "auc": "auc"}, **_report_sql()}
    row_exprs = [
        f"struct('{metric}' as metric, '{name}' as label, double({sql}) as value)"
        for name, metrics in metrics_by_label.items()
        for metric, sql in metrics.items()
    ]
    return evaluation.selectExpr(
        *quote_identifiers(by), f"inline(array({', '.join(row_exprs)}))"
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact area under the ROC curve and the class counts."""
    return evaluate(df, label, score, by).select(
        *quote_identifiers(by), "n_pos", "n_neg", "auc"
    )


def approx_roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), points: int = 1000
) -> DataFrame:
    """Estimate AUC to within ``1.4 / points`` from evenly spaced per-class quantiles, without shuffling raw scores."""
    probabilities_sql = f"array({', '.join(double_literal_sql((i + 0.5) / points) for i in range(points))})"
    sketches = (
        _select_valid_scores(df, label, score, by)
        .groupBy(*quote_identifiers(by), "pos")
        .agg(
            expr("count(1) as size"),
            expr(
                f"percentile_approx(score, {probabilities_sql}, {5 * points}) as scores"
            ),
        )
    )
    # Each quantile represents an equal fraction of its class, and a group has at most 2 * points quantiles.
    counts = (
        sketches.selectExpr(
            *quote_identifiers(by), "pos", "size", "explode(scores) as score"
        )
        .groupBy(*quote_identifiers(by), "score")
        .agg(
            expr("sum(pos) as pos"),
            expr("sum(1 - pos) as neg"),
            expr("max(size * pos) as n_pos"),
            expr("max(size * (1 - pos)) as n_neg"),
        )
    )
    running_window = Window.partitionBy(*quote_identifiers(by)).orderBy("score")
    ranked = counts.withColumn(
        "neg_before", F.sum("neg").over(running_window) - col("neg")
    )
    return ranked.groupBy(*quote_identifiers(by)).agg(
        F.max("n_pos").alias("n_pos"),
        F.max("n_neg").alias("n_neg"),
        expr(f"{_AUC_SQL} as auc"),
    )


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact ROC curve as numbered points: the origin, then ``fpr`` and ``tpr`` by descending threshold.

    A threshold with the same class counts as the next one yields a redundant collinear point and is dropped. The
    rate for an absent class is null.
    """
    counts = materialize(
        _score_counts(df, label, score, by).withColumn("falling", -col("score"))
    )
    ranked = running_totals(
        counts.frame,
        counts.rows,
        by,
        ["falling"],
        {"step": "1", "pos": "pos", "neg": "neg"},
    )
    vertices = with_next(ranked, by, "step_before", ["pos", "neg"]).filter(
        "step_before = 0 or not (pos <=> next_pos and neg <=> next_neg)"
    )
    point_sql = (
        "struct(step_before as place, score as threshold,"
        " try_divide(neg_before + neg, neg_total) as fpr, try_divide(pos_before + pos, pos_total) as tpr)"
    )
    origin_sql = (
        "struct(-1L as place, double(null) as threshold,"
        " try_divide(0, neg_total) as fpr, try_divide(0, pos_total) as tpr)"
    )
    points = materialize(
        vertices.selectExpr(
            *quote_identifiers(by),
            f"inline(if(step_before = 0, array({origin_sql}, {point_sql}), array({point_sql})))",
        )
    )
    numbered = running_totals(points.frame, points.rows, by, ["place"], {"point": "1"})
    return numbered.selectExpr(
        *quote_identifiers(by), "point_before as point", "threshold", "fpr", "tpr"
    )


def _select_valid_scores(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    valid_df = df.filter(
        f"{quote_identifier(label)} in (0, 1) and {number_sql(score)} is not null"
    )
    return valid_df.selectExpr(
        *quote_identifiers(by),
        f"double({quote_identifier(score)}) as score",
        f"bigint({quote_identifier(label)}) as pos",
    )


def _score_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Count the rows of each class per distinct score, so that repeated scores do not cause skew."""
    grouped = _select_valid_scores(df, label, score, by).groupBy(
        *quote_identifiers(by), "score"
    )
    return grouped.agg(expr("sum(pos) as pos"), expr("sum(1 - pos) as neg"))


def _report_sql() -> dict[str, dict[str, str]]:
    """Build the classification report's SQL expressions over the confusion counts, keyed by row label and metric."""

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0.0D)"

    report = {
        name: {
            "precision": safe_divide(tp, f"{tp} + {fp}"),
            "recall": safe_divide(tp, f"{tp} + {fn}"),
            "f1": safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
            "support": f"({tp} + {fn})",
        }
        for name, tp, fp, fn in (("0", "tn", "fn", "fp"), ("1", "tp", "fp", "fn"))
    }
    negative, positive = report["0"], report["1"]
    total = f"({negative['support']} + {positive['support']})"
    report["macro"] = {
        metric: f"({negative[metric]} + {positive[metric]}) / 2"
        for metric in _REPORT_METRICS
    }
    report["weighted"] = {
        metric: safe_divide(
            f"{negative[metric]} * {negative['support']} + {positive[metric]} * {positive['support']}",
            total,
        )
        for metric in _REPORT_METRICS
    }
    return {
        name: {**metrics, "support": metrics.get("support", total)}
        for name, metrics in report.items()
    }
