"""Data profiling reports. Each returns the aggregated data for a summary or chart, never a sample of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
)

from tabwright.functions.columns import (
    quote_identifiers,
    column,
    replace_nan_with_null,
    number,
    number_sql,
    quote_identifier,
    text_sql,
)
from tabwright.functions.numeric import equal_width_bin, rounded_ratio
from tabwright.operators.lookup import LookupTable, lookup
from tabwright.operators.ordering import running_totals
from tabwright.operators.quantiles import MEDIAN, QUARTILES, Distribution
from tabwright.sources.scratch import materialize


def dispersion_sql(aggregate: str) -> str:
    """Build variance or stddev SQL for ``{x}`` that is exactly 0 for a constant, despite rounding in partition merges."""
    return f"{aggregate}({{x}}) * int(min({{x}}) < max({{x}}))"


SUMMARY_METRICS = {
    "n": "count({x})",
    "mean": "avg({x})",
    "std": dispersion_sql("stddev_samp"),
    "min": "min({x})",
    "max": "max({x})",
}
# Spark skips whole-stage codegen for much wider aggregations, so columns are unpivoted above this limit.
_MAX_WIDE_AGGREGATES = 32


def aggregate_per_column(
    df: DataFrame,
    names: Sequence[str],
    metrics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics for all given columns in a single aggregation, returning one row per group and ``column_name``.

    ``metrics`` are SQL aggregate templates, where ``{c}`` is the column and ``{x}`` is the column cast to a number.
    """
    structs = []
    for name in names:
        fields = [
            f"{sql.format(c=quote_identifier(name), x=number_sql(name))} as {metric}"
            for metric, sql in metrics.items()
        ]
        structs.append(f"struct({text_sql(name)} as column_name, {', '.join(fields)})")
    wide_df = df.groupBy(*quote_identifiers(by)).agg(
        F.expr(f"array({', '.join(structs)}) as _columns")
    )
    return wide_df.select(*quote_identifiers(by), inline("_columns"))


def column_statistics(
    df: DataFrame, names: Sequence[str], metrics: Mapping[str, str]
) -> dict[str, dict]:
    """Collect SQL aggregates in one scan, keyed by column and metric. ``{x}`` is the column cast to a number."""
    if len(names) * len(metrics) <= _MAX_WIDE_AGGREGATES:
        return (
            {
                row.column_name: row.asDict()
                for row in aggregate_per_column(df, names, metrics).collect()
            }
            if names
            else {}
        )
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(map(number_sql, names))})) as (slot, value)"
    )
    # Pad with one null per column so that empty input still produces result rows. The aggregates ignore nulls.
    padding_df = df.sparkSession.range(0, len(names), 1, 1).selectExpr(
        "int(id) as slot", "double(null) as value"
    )
    stats_rows = aggregate_per_column(
        unpivoted_df.unionByName(padding_df), ["value"], metrics, ["slot"]
    ).collect()
    return {
        names[row.slot]: {metric: row[metric] for metric in metrics}
        for row in stats_rows
    }


def table_shape(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's row count and fraction of all rows, along with the column count and data types."""
    counts_df = df.groupBy(*quote_identifiers(by)).agg(count("*").alias("n_rows"))
    return counts_df.select(
        "*",
        try_divide("n_rows", counts_df.agg(F.sum("n_rows")).scalar()).alias(
            "row_share"
        ),
        lit(len(df.columns)).alias("n_columns"),
        lit(", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)).alias(
            "column_types"
        ),
    )


def null_counts(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``null_count`` per group and column. Supports streaming DataFrames."""
    return aggregate_per_column(
        replace_nan_with_null(df),
        names,
        {"n_rows": "count(1)", "null_count": "count(1) - count({c})"},
        by,
    )


def null_report(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    only_missing: bool = False,
) -> DataFrame:
    """Return each column's null count and percentage, ranked by descending count with ties broken by name."""
    sorted_null_counts = F.expr(
        "sort_array(collect_list(struct(-null_count, column_name, null_count, n_rows)))"
    )
    ranked_df = (
        null_counts(df, names, by)
        .groupBy(*quote_identifiers(by))
        .agg(sorted_null_counts.alias("_columns"))
    )
    report_df = ranked_df.select(*quote_identifiers(by), posexplode("_columns")).select(
        *quote_identifiers(by),
        "col.column_name",
        "col.null_count",
        rounded_ratio(col("col.null_count") * 100, col("col.n_rows"), 2).alias(
            "null_pct"
        ),
        F.expr("pos + 1 as rank"),
    )
    return report_df.filter("null_count > 0") if only_missing else report_df


def summarise(df: DataFrame, names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Return the count, mean, sample stddev, min and max per group and column. Supports streaming DataFrames."""
    return aggregate_per_column(df, names, SUMMARY_METRICS, by)


def describe_numeric(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the :func:`summarise` statistics plus exact quartiles."""
    quartiles_df = Distribution.of_columns(df, names).quantiles(QUARTILES)
    summary_df = summarise(df, names).join(
        broadcast(quartiles_df), "column_name", "left"
    )
    return summary_df.select(
        "column_name", "n", "mean", "std", "min", *QUARTILES, "max"
    )


def box_stats(
    df: DataFrame, names: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return quartiles, whiskers (the furthest values within ``iqr_multiplier`` IQRs of the box) and outlier counts."""
    distribution = Distribution.of_columns(df, names)
    fence_offset = (col("q3") - col("q1")) * iqr_multiplier
    fences_df = distribution.quantiles(QUARTILES).select(
        "*",
        (col("q1") - fence_offset).alias("lower"),
        (col("q3") + fence_offset).alias("upper"),
    )
    stats_df = (
        distribution.counts.filter("value is not null")
        .join(broadcast(fences_df), "column_name")
        .groupBy("column_name", *QUARTILES)
        .agg(
            F.expr("sum(n) as n"),
            F.expr("least(min(if(value >= lower, value, null)), q1) as whisker_low"),
            F.expr(
                "greatest(max(if(value <= upper, value, null)), q3) as whisker_high"
            ),
            F.expr("sum(if(value < lower, n, 0)) as n_below"),
            F.expr("sum(if(value > upper, n, 0)) as n_above"),
        )
    )
    all_columns_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(names))).alias("column_name")
    )
    filled_df = all_columns_df.join(broadcast(stats_df), "column_name", "left").fillna(
        0, ["n", "n_below", "n_above"]
    )
    return filled_df.select(
        "column_name",
        "n",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "n_below",
        "n_above",
    )


def unpivot_as_strings(
    df: DataFrame, names: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to strings and unpivot them into ``column_name`` and ``value``, dropping null values."""
    strings_df = df.selectExpr(
        *quote_identifiers(id_columns),
        *[f"string({name}) as {name}" for name in quote_identifiers(names)],
    )
    return strings_df.unpivot(
        quote_identifiers(id_columns), quote_identifiers(names), "column_name", "value"
    ).filter("value is not null")


def value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and frequency ``rank`` of each value per column. Ties share a rank."""
    counts = materialize(
        unpivot_as_strings(df, names)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    # Rank the distinct counts rather than the values to avoid sorting the long tail.
    distinct_counts = materialize(
        counts.frame.groupBy("column_name", "n")
        .count()
        .withColumn("_falling", -col("n"))
    )
    cumulative_df = running_totals(
        distinct_counts.frame,
        distinct_counts.rows,
        ["column_name"],
        ["_falling"],
        {"values": "count"},
    )
    ranks_df = cumulative_df.selectExpr("column_name", "n", "values_before + 1 as rank")
    return lookup(counts.frame, ranks_df, ["column_name", "n"], ["value"])


def distinct_values(
    df: DataFrame,
    names: Sequence[str],
    flag_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return distinct values per column. Each ``flag_conditions`` entry flags the values with any matching row."""
    if not flag_conditions:
        return unpivot_as_strings(df, names).distinct()
    flagged_df = df.withColumns(
        {
            flag: coalesce(condition, lit(False))
            for flag, condition in flag_conditions.items()
        }
    )
    flags = [bool_or(flag).alias(flag) for flag in flag_conditions]
    return (
        unpivot_as_strings(flagged_df, names, list(flag_conditions))
        .groupBy("column_name", "value")
        .agg(*flags)
    )


def class_balance(
    df: DataFrame,
    label: str,
    classes: Mapping[str, object],
    by: str,
    total_group: str = "all",
) -> DataFrame:
    """Return row counts and class proportions per group, plus a grand total row named ``total_group``.

    ``classes`` maps class names to label values. Each entry adds the columns ``n_<name>`` and ``<name>_share``.
    """
    count_exprs = {
        "n_rows": count("*"),
        **{f"n_{name}": count_if(column(label) == v) for name, v in classes.items()},
    }
    group_counts_df = df.groupBy(column(by).cast("string").alias(by)).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    totals_df = group_counts_df.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_exprs]
    )
    return group_counts_df.unionByName(
        totals_df.withColumn(by, lit(total_group))
    ).select(
        quote_identifier(by),
        "n_rows",
        try_divide("n_rows", totals_df.select("n_rows").scalar()).alias("row_share"),
        *[f"n_{name}" for name in classes],
        *[try_divide(f"n_{name}", "n_rows").alias(f"{name}_share") for name in classes],
    )


def group_stats(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return the count, mean and exact median of a column per group. Rows with a null key are excluded."""
    distribution = Distribution.of(
        df.dropna(subset=quote_identifiers(keys)), name, keys
    )
    non_null_count_sql = "sum(if(value is null, 0, n))"
    means_df = distribution.counts.groupBy(*quote_identifiers(keys)).agg(
        F.expr(f"{non_null_count_sql} as n"),
        F.expr(f"try_divide(sum(value * n), {non_null_count_sql}) as mean"),
    )
    return means_df.join(distribution.quantiles(MEDIAN), list(keys), "left")


def target_rate(
    df: DataFrame, name: str, label: str, by: Sequence[str] = (), decimals: int = 3
) -> DataFrame:
    """Return the labelled row count ``n`` and mean label ``rate`` per category. Null categories are excluded."""
    labelled_count = count(quote_identifier(label))
    rate = rounded_ratio(F.sum(quote_identifier(label)), labelled_count, decimals)
    non_null_df = df.filter(column(name).isNotNull())
    return non_null_df.groupBy(*quote_identifiers([*by, name])).agg(
        labelled_count.alias("n"), rate.alias("rate")
    )


def target_by_missingness(df: DataFrame, names: Sequence[str], label: str) -> DataFrame:
    """Return the count and mean label of each column's null and non-null rows. A large gap suggests target leakage."""
    escaped_label = quote_identifier(label).replace("{", "{{").replace("}", "}}")
    metrics = {
        "n_present": "count({c})",
        "n_missing": "count(1) - count({c})",
        "rate_present": f"avg(if({{c}} is null, null, {escaped_label}))",
        "rate_missing": f"avg(if({{c}} is null, {escaped_label}, null))",
    }
    return aggregate_per_column(replace_nan_with_null(df), names, metrics)


def histogram(
    df: DataFrame, name: str, bins: int = 30, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width bins over each group's own range, including empty bins."""
    group_key = struct(lit(0), *quote_identifiers(by)).alias("_group")
    counts_df = (
        Distribution.of(df, name, by)
        .counts.filter("value is not null")
        .select(group_key, "value", "n")
    )
    padding_sql = "if(min(value) = max(value), 0.5D, 0.0D)"
    bounds_df = counts_df.groupBy("_group").agg(
        F.expr(f"min(value) - {padding_sql} as low"),
        F.expr(f"max(value) + {padding_sql} as high"),
    )
    bounds_lookup = LookupTable.build(bounds_df, ["_group"])
    binned_df = bounds_lookup.attach(counts_df, ["value"]).select(
        "_group",
        "low",
        "high",
        equal_width_bin(col("value"), col("low"), col("high"), bins).alias("bin"),
        "n",
    )
    empty_bins_df = bounds_lookup.frame.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) as bin", "0L as n"
    )
    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy("_group", "low", "high", "bin")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            *[f"_group.{key}" for key in quote_identifiers(by)],
            "bin",
            f"low + bin * (high - low) / {bins} as bin_low",
            f"low + (bin + 1) * (high - low) / {bins} as bin_high",
            "n",
        )
    )


def pair_density(df: DataFrame, names: Sequence[str], bins: int = 20) -> DataFrame:
    """Compute a 2D histogram for each pair of columns, omitting empty bins."""
    bounds = column_statistics(
        df, names, {"low": "coalesce(min({x}), 0)", "high": "coalesce(max({x}), 0)"}
    )
    binned_df = df.select(
        [
            equal_width_bin(
                number(name), bounds[name]["low"], bounds[name]["high"], bins
            ).alias(f"bin_{index}")
            for index, name in enumerate(names)
        ]
    )
    pair_structs = [
        f"struct({x} as x, {y} as y, bin_{x} as bin_x, bin_{y} as bin_y)"
        for x, y in combinations(range(len(names)), 2)
    ]
    pairs_df = binned_df.selectExpr(
        f"inline(array({', '.join(pair_structs)}))"
    ).dropna()
    counts_df = pairs_df.groupBy("x", "y", "bin_x", "bin_y").count()
    names_sql = f"array({', '.join(map(text_sql, names))})"
    return counts_df.selectExpr(
        f"{names_sql}[x] as column_x",
        f"{names_sql}[y] as column_y",
        "bin_x",
        "bin_y",
        "count as n",
    )
