"""Exact-size train/validation/test splits and cross-validation folds, and class weighting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, compress

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, struct, when

from tabwright.errors import InputError, SettingsError
from tabwright.functions.columns import column, quote_identifier
from tabwright.functions.numeric import seeded_hash
from tabwright.operators.ordering import running_totals

SPLIT = "split"
TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")
CLASSES = (0, 1)
PLAIN_FOLD = "plain_fold"
STRATIFIED_FOLD = "stratified_fold"


def is_train() -> Column:
    return col(SPLIT) == TRAIN


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Count the rows in class 0 and class 1. Raise ``InputError`` for any other label."""
    count_exprs = [
        f"count_if({quote_identifier(label)} = {value})" for value in CLASSES
    ]
    n_rows, *counts = df.selectExpr("count(1)", *count_exprs).first()
    if n_rows != sum(counts):
        raise InputError(
            f"{label} must be 0 or 1, but {n_rows - sum(counts)} rows hold something else"
        )
    return dict(zip(CLASSES, counts))


def balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Compute inverse-frequency weights that give every non-empty class the same total weight."""
    nonzero_counts = {value: count for value, count in counts.items() if count}
    return {
        value: sum(nonzero_counts.values()) / (len(nonzero_counts) * count)
        for value, count in nonzero_counts.items()
    }


def validate_class_weights(weights: Sequence[float] | None) -> tuple[float, ...] | None:
    """Validate that the weights for classes 0 and 1, if given, are two positive numbers and return them as a tuple."""
    if weights is None:
        return None
    if (
        not isinstance(weights, (list, tuple))
        or len(weights) != len(CLASSES)
        or not min(weights) > 0
    ):
        raise SettingsError(
            f"class_weights must be two positive numbers, got {weights!r}"
        )
    return tuple(map(float, weights))


def training_weights(
    counts: dict[int, int], balanced: bool, explicit_weights: Sequence[float] | None
) -> list[float]:
    """Return per-class sample weights: ``explicit_weights`` if given, balanced weights if requested, otherwise 1."""
    return list(
        explicit_weights
        or (balanced_weights(counts).values() if balanced else [1.0] * len(CLASSES))
    )


def class_weights(
    df: DataFrame, label: str, output_column: str = "weight"
) -> DataFrame:
    """Add a column of balanced class weights. The weights sum to the row count."""
    weights = balanced_weights(class_counts(df, label))
    return df.withColumn(
        output_column,
        when(column(label) == 1, weights.get(1, 0.0)).otherwise(weights.get(0, 0.0)),
    )


@dataclass(frozen=True)
class SplitResult:
    """The labelled rows with their ``split`` column, the size of each split, and the number of excluded rows."""

    rows: DataFrame
    sizes: dict[str, int]
    left_out: int


def stratified_split(
    df: DataFrame,
    label: str,
    row_id: str,
    holdout: float = 0.3,
    test: float = 0.5,
    seed: int = 42,
) -> SplitResult:
    """Hold out a fraction of each class, then assign a fraction of the holdout to ``test`` and the rest to ``val``.

    ``randomSplit`` and ``sampleBy`` only approximate the split sizes. This function orders each class by a hash of the
    unique integer ``row_id``, finds the hashes at the exact boundary ranks, and uses them as thresholds to assign rows.
    The full table is never shuffled, and the result is independent of partitioning and row order.
    """
    if not (0 <= holdout <= 1 and 0 <= test <= 1):
        raise SettingsError(
            f"holdout and test must be shares from 0 to 1, got {holdout} and {test}"
        )
    total, *class_sizes = df.selectExpr(
        "count(1)",
        *[f"count_if({quote_identifier(label)} = {value})" for value in CLASSES],
    ).first()
    counts = dict(zip(CLASSES, class_sizes))
    train_counts = _allocate_stratified_counts(counts, holdout)
    val_counts = _allocate_stratified_counts(
        {value: counts[value] - train_counts[value] for value in CLASSES}, test
    )

    labelled_df = df.filter(column(label).isin(*CLASSES))
    random_key = seeded_hash(seed, "split", [row_id])
    boundary_ranks = {
        value: (train_counts[value], train_counts[value] + val_counts[value])
        for value in CLASSES
    }
    random_keys_df = labelled_df.select(
        column(label).cast("int").alias("label"), random_key.alias("draw")
    )
    boundary_keys = _random_keys_at_ranks(
        random_keys_df, sum(class_sizes), boundary_ranks
    )

    split_expr = lit(TEST)
    for value in CLASSES:
        for name, rank in (
            (VAL, boundary_ranks[value][1]),
            (TRAIN, boundary_ranks[value][0]),
        ):
            is_before_boundary = (
                random_key < boundary_keys[value, rank]
                if rank < counts[value]
                else lit(True)
            )
            split_expr = when(
                (column(label) == value) & is_before_boundary, name
            ).otherwise(split_expr)
    sizes = {TRAIN: sum(train_counts.values()), VAL: sum(val_counts.values())}
    sizes[TEST] = sum(class_sizes) - sum(sizes.values())
    return SplitResult(
        labelled_df.withColumn(SPLIT, split_expr), sizes, total - sum(class_sizes)
    )


def assign_folds(
    df: DataFrame,
    label: str,
    order_by: Sequence[str],
    n_folds: int = 5,
    appended: Column | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Add zero-based ``plain_fold`` and ``stratified_fold`` columns, ordering rows by the integer ``order_by`` columns.

    Plain folds split all rows into contiguous ranges of nearly equal size. Stratified folds split each class so that
    both fold sizes and class proportions are nearly equal. Rows matching ``appended``, such as synthetic rows, sort
    last. If ``seed`` is given, a reproducible random order is used instead.

    Only the sort keys are ranked to find the fold boundaries. The full table is never shuffled.
    """
    if n_folds < 2:
        raise SettingsError(f"cross-validation needs at least 2 folds, got {n_folds}")
    is_positive = column(label).eqNullSafe(1)
    keys = [column(name).cast("bigint") for name in order_by]
    keys = keys if seed is None else [seeded_hash(seed, "folds", order_by), *keys]
    keys = {
        "late": lit(False) if appended is None else appended,
        **{f"key_{n}": key for n, key in enumerate(keys)},
    }
    sort_key = struct(*[key.alias(name) for name, key in keys.items()])
    boundaries = _fold_boundaries(
        df.select(sort_key.alias("place"), is_positive.cast("int").alias("label")),
        n_folds,
    )

    def build_fold_index(subset: str) -> Column:
        boundary_checks = [
            sort_key >= struct(*[lit(boundary[name]).alias(name) for name in keys])
            for boundary in boundaries[subset]
        ]
        return sum((check.cast("int") for check in boundary_checks), lit(0))

    stratified_fold = when(is_positive, build_fold_index("ones")).otherwise(
        build_fold_index("zeros")
    )
    return df.withColumns(
        {PLAIN_FOLD: build_fold_index("rows"), STRATIFIED_FOLD: stratified_fold}
    )


def _allocate_stratified_counts(
    counts: Mapping[int, int], holdout_fraction: float
) -> dict[int, int]:
    """Round the holdout size up, then allocate the remaining rows across classes by the largest remainder method."""
    total = sum(counts.values())
    n_retained = total - math.ceil(total * Fraction(str(holdout_fraction)))
    quotas = {
        value: divmod(count * n_retained, total or 1) for value, count in counts.items()
    }
    n_unallocated = n_retained - sum(base_count for base_count, _ in quotas.values())
    rounded_up = sorted(quotas, key=lambda value: -quotas[value][1])[:n_unallocated]
    return {
        value: base_count + (value in rounded_up)
        for value, (base_count, _) in quotas.items()
    }


def _random_keys_at_ranks(
    random_keys_df: DataFrame, n_rows: int, ranks: Mapping[int, Sequence[int]]
) -> dict[tuple[int, int], int]:
    rank_filter_sql = " or ".join(
        f"(label = {value} and {rank}L between n_before and n_before + n - 1)"
        for value, class_ranks in ranks.items()
        for rank in class_ranks
    )
    matched_df = running_totals(
        random_keys_df, n_rows, ["label"], ["draw"], {"n": "1"}, expr(rank_filter_sql)
    )
    return {(row.label, row.n_before): row.draw for row in matched_df.collect()}


def _fold_boundaries(sort_keys_df: DataFrame, n_folds: int) -> dict[str, list[Row]]:
    """Find the sort key (``place``) that starts each fold after the first, for ``rows``, ``zeros`` and ``ones``."""
    subset_indicators = {"rows": "1", "zeros": "1 - label", "ones": "label"}
    counts = sort_keys_df.selectExpr(
        "min_by(label, place) as first_class",
        *[
            f"count_if({indicator} = 1) as {name}"
            for name, indicator in subset_indicators.items()
        ],
        *[
            f"count_if({indicator} = 1 and not place.late) as early_{name}"
            for name, indicator in subset_indicators.items()
        ],
    ).first()
    first_class, second_class = (
        ("ones", "zeros") if counts.first_class == 1 else ("zeros", "ones")
    )
    fold_sizes = {
        name: _fold_sizes(counts[name], n_folds) for name in ("rows", first_class)
    }
    fold_sizes[second_class] = [
        total - allocated
        for total, allocated in zip(fold_sizes["rows"], fold_sizes[first_class])
    ]

    boundary_conditions = {
        (
            name,
            fold,
        ): f"{rank}L - if(late, {counts['early_' + name]}L, 0L) - {name}_before between 0 and {name} - 1"
        for name in subset_indicators
        for fold, rank in enumerate(accumulate(fold_sizes[name][:-1]))
    }
    keys = sort_keys_df.select("place.*").drop("late").columns
    is_boundary = expr(" or ".join(boundary_conditions.values()))
    ranked_df = running_totals(
        sort_keys_df.select("place", "place.*", "label"),
        counts.rows,
        ["late"],
        keys,
        subset_indicators,
        is_boundary,
    )
    boundaries = {name: [] for name in subset_indicators}
    for sort_key, matches in ranked_df.selectExpr(
        "place", f"array({', '.join(boundary_conditions.values())})"
    ).collect():
        for name, _ in compress(boundary_conditions, matches):
            boundaries[name].append(sort_key)
    return boundaries


def _fold_sizes(n_rows: int, n_folds: int) -> list[int]:
    """Return the size of each fold under round-robin assignment."""
    return [n_rows // n_folds + (fold < n_rows % n_folds) for fold in range(n_folds)]
