"""Approximate profiling with documented error bounds. Each report scans once and shuffles only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabwright.functions.columns import double_literal_sql
from tabwright.operators.profile import aggregate_per_column


def approx_quantiles(
    df: DataFrame,
    names: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles per column. Each is a value from the column whose rank is off by at most ``rank_error * n``."""
    levels_sql = ", ".join(
        double_literal_sql(percentile / 100) for percentile in percentiles
    )
    sketch_sql = (
        f"percentile_approx({{x}}, array({levels_sql}), {math.ceil(1 / rank_error)})"
    )
    return (
        aggregate_per_column(df, names, {"n": "count({x})", "found": sketch_sql})
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(str(int(p)) for p in percentiles)})) as (slot, percent)",
        )
        .selectExpr("column_name", "percent", "n", "found[slot] as value")
    )


def approx_distinct_counts(
    df: DataFrame, names: Sequence[str], log_entries: int = 14
) -> DataFrame:
    """Estimate each column's distinct count: exact up to ``2 ** log_entries``, and within about 1% above that.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    # Hash the values first because the sketch ignores empty strings.
    sketch_sql = f"theta_sketch_estimate(theta_sketch_agg(if({{c}} is null, null, xxhash64({{c}})), {log_entries}))"
    return aggregate_per_column(
        df, names, {"n": "count({c})", "n_distinct": f"bigint({sketch_sql})"}
    )


def approx_frequent_values(
    df: DataFrame, names: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find frequent items: all values in at least ``share`` of a column's non-null rows, and none below ``share / 2``.

    The count error is less than ``share / 10`` times the non-null row count.
    """
    threshold = 0.75 * share
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    top_k_sql = f"approx_top_k(string({{c}}), {k}, {max_items_tracked}) filter (where {{c}} is not null)"
    return (
        aggregate_per_column(df, names, {"n": "count({c})", "top": top_k_sql})
        .selectExpr("column_name", "n", "inline(top)")
        .filter(f"count >= {double_literal_sql(threshold)} * n")
        .selectExpr("column_name", "item as value", "count as n_estimate")
    )
