"""Derive features from string columns and per-key aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, min_by, when

from tabwright.errors import SettingsError
from tabwright.functions.columns import column, quote_identifier
from tabwright.functions.text import extract_first_group, prefix
from tabwright.operators.lookup import LookupTable, lookup
from tabwright.operators.profile import unpivot_as_strings


def extract_pattern(
    df: DataFrame, name: str, pattern: str, output_col: str
) -> DataFrame:
    """Add a column with the first capture group of the first regex match, or null if there is no match."""
    return df.withColumn(output_col, extract_first_group(column(name), pattern))


def extract_prefix(
    df: DataFrame, name: str, output_col: str, length: int = 1
) -> DataFrame:
    """Replace a column with its first ``length`` characters. Nulls, empty strings and absent columns yield null."""
    if name not in df.columns:
        return df.withColumn(output_col, lit(None).cast("string"))
    extracted_df = df.withColumn(output_col, prefix(column(name), length))
    return extracted_df if output_col == name else extracted_df.drop(name)


def collapse_rare(
    df: DataFrame, name: str, keep_values: Sequence[str], replacement: str
) -> DataFrame:
    """Replace every value not in ``keep_values``, including null, with ``replacement``."""
    return df.withColumn(
        name,
        when(column(name).isin(list(keep_values)), column(name)).otherwise(replacement),
    )


def find_frequent_values(
    df: DataFrame, names: Sequence[str], min_fraction: float
) -> dict[str, list[str]]:
    """Return, for each column, the sorted values that occur in at least ``min_fraction`` of its non-null rows.

    Each column yields at most ``1 / min_fraction`` values.
    """
    if not 0 < min_fraction <= 1:
        raise SettingsError(
            f"the share must be above 0 and at most 1, got {min_fraction}"
        )
    if not names:
        return {}
    counts_df = unpivot_as_strings(df, names).groupBy("column_name", "value").count()
    totals_df = counts_df.groupBy("column_name").agg(F.sum("count").alias("total"))
    frequent_rows = (
        counts_df.join(broadcast(totals_df), "column_name")
        .filter(col("count") >= min_fraction * col("total"))
        .collect()
    )
    return {
        name: sorted(row.value for row in frequent_rows if row.column_name == name)
        for name in names
    }


def collapse_by_frequency(
    df: DataFrame,
    name: str,
    threshold: int,
    replacement: str,
    row_id: str,
    output_col: str = "frequency",
) -> tuple[DataFrame, DataFrame]:
    """Replace values occurring at most ``threshold`` times with ``replacement``, and add each original value's count.

    Returns the transformed rows and the retained values. The latter stay in a DataFrame because their cardinality is
    unbounded.
    """
    counts = LookupTable.build(summarise_keys(df, name, output_col), [name])
    is_frequent = col(output_col) > threshold
    collapsed_df = counts.attach(df, [row_id]).withColumn(
        name, when(is_frequent, column(name)).otherwise(replacement)
    )
    return collapsed_df, counts.frame.filter(is_frequent)


def summarise_keys(
    df: DataFrame,
    key: str,
    count_col: str,
    first_value_cols: Sequence[str] = (),
    order_by: str | None = None,
) -> DataFrame:
    """Aggregate each non-null key to its row count and ``first_<name>``, the first non-null value by ``order_by``.

    Both use partial aggregation before the shuffle, so a hot key costs one row per task. Also supports streaming input.
    """
    first_value_aggs = [
        min_by(column(name), when(column(name).isNotNull(), column(order_by))).alias(
            f"first_{name}"
        )
        for name in first_value_cols
    ]
    return (
        df.filter(column(key).isNotNull())
        .groupBy(quote_identifier(key))
        .agg(count("*").alias(count_col), *first_value_aggs)
    )


def add_key_frequency(
    df: DataFrame,
    key: str,
    output_col: str,
    row_id: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add the number of rows with the same key, counted in ``df`` or, if given, in its superset ``among``.

    Rows with a null key get a count of 1.
    """
    joined_df = lookup(
        df,
        summarise_keys(df if among is None else among, key, output_col),
        [key],
        [row_id],
    )
    return joined_df.withColumn(output_col, coalesce(column(output_col), lit(1)))
