"""Exact quantiles in bounded memory.

Spark's ``percentile`` collects a group's distinct values in one task, and ``percentile_approx`` does not interpolate.
This module pre-aggregates values into counts to reduce skew from duplicates, then sorts only the value ranges that
contain a requested rank. Quantiles are linearly interpolated at the zero-based position ``(n - 1) * q``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabwright.errors import SettingsError
from tabwright.functions.columns import (
    quote_identifiers,
    double_literal_sql,
    number,
    number_sql,
    text_sql,
)
from tabwright.operators.ordering import running_totals
from tabwright.sources.scratch import materialize

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Distribution:
    """A per-group frequency table with the ``by`` columns, ``value`` (null if missing) and its count ``n``.

    ``size`` is the number of rows in ``counts``, and ``total`` is the sum of ``n``.
    """

    counts: DataFrame
    by: tuple[str, ...]
    size: int
    total: int

    @classmethod
    def of(cls, df: DataFrame, name: str, by: Sequence[str] = ()) -> Distribution:
        """Compute the distribution of one column."""
        return cls._computed(
            df.groupBy(*quote_identifiers(by), number(name).alias("value")).agg(
                expr("count(1) as n")
            ),
            by,
        )

    @classmethod
    def of_columns(
        cls, df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
    ) -> Distribution:
        """Compute the distributions of several columns in one scan, adding ``column_name`` as a grouping key."""
        explode_sql = f"posexplode(array({', '.join(map(number_sql, names))})) as (_column, value)"
        counts_df = (
            df.selectExpr(*quote_identifiers(by), explode_sql)
            .groupBy(*quote_identifiers(by), "_column", "value")
            .count()
        )
        column_name_sql = (
            f"array({', '.join(map(text_sql, names))})[_column] as column_name"
        )
        named_counts_df = counts_df.selectExpr(
            *quote_identifiers(by), column_name_sql, "value", "count as n"
        )
        return cls._computed(named_counts_df, [*by, "column_name"])

    @classmethod
    def _computed(cls, counts_df: DataFrame, by: Sequence[str]) -> Distribution:
        materialized = materialize(counts_df, total=F.sum("n"))
        return cls(
            materialized.frame,
            tuple(by),
            materialized.rows,
            materialized.observed["total"] or 0,
        )

    def ranked(self, predicate: Column | None = None) -> DataFrame:
        """Return non-null values with the row counts ``n_before`` (smaller values) and ``n_total`` (whole group)."""
        non_null_df = self.counts.filter("value is not null")
        return running_totals(
            non_null_df, self.size, self.by, ["value"], {"n": "n"}, predicate
        )

    def quantiles(self, levels: Mapping[str, float]) -> DataFrame:
        """Return one column per named quantile and one row per group. Groups with only null values are omitted."""
        if not all(0 <= level <= 1 for level in levels.values()):
            raise SettingsError(
                f"quantile levels must lie from 0 to 1, got {dict(levels)}"
            )
        rank_conditions, quantile_exprs = [], []
        for name, level in levels.items():
            position = f"((n_total - 1) * {double_literal_sql(level)})"
            is_lower, is_upper = (
                f"{round_func}({position}) between n_before and n_before + n - 1"
                for round_func in ("floor", "ceil")
            )
            low = f"max(if({is_lower}, value, null))"
            high = f"max(if({is_upper}, value, null))"
            rank_conditions += [is_lower, is_upper]
            quantile_exprs.append(
                expr(
                    f"{low} + ({high} - {low}) * max({position} - floor({position}))"
                ).alias(name)
            )
        return (
            self.ranked(expr(" or ".join(rank_conditions)))
            .groupBy(*quote_identifiers(self.by))
            .agg(*quantile_exprs)
        )


def column_quantiles(
    df: DataFrame, names: Sequence[str], levels: Mapping[str, float]
) -> dict[str, dict[str, float | None]]:
    """Collect the named quantiles of each column. Quantiles are ``None`` for a column with no non-null values."""
    if not names:
        return {}
    rows_by_column = {
        row.column_name: row
        for row in Distribution.of_columns(df, names).quantiles(levels).collect()
    }
    return {
        name: {
            level: rows_by_column[name][level] if name in rows_by_column else None
            for level in levels
        }
        for name in names
    }
