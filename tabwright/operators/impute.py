"""Impute missing values from constants, rows with the same key, medians and means. Existing values are preserved.

Functions that accept ``source`` add a column with that name recording where each value came from.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr, lit, struct, when

from tabwright.functions.columns import (
    quote_identifiers,
    column,
    double_literal_sql,
    replace_nan_with_null,
    number,
    number_sql,
    quote_identifier,
    text_sql,
)
from tabwright.operators.derive import summarise_keys
from tabwright.operators.lookup import LookupTable, lookup
from tabwright.operators.quantiles import MEDIAN, Distribution, column_quantiles


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Impute each column in ``values`` with its constant, skipping columns that do not exist."""
    fill_exprs = {
        name: coalesce(column(name), lit(value))
        for name, value in values.items()
        if name in df.columns
    }
    return replace_nan_with_null(df).withColumns(fill_exprs)


def impute_from_key(
    df: DataFrame,
    name: str,
    key: str,
    row_id: str,
    default: object,
    source: str | None = None,
) -> DataFrame:
    """Impute with the first non-null value for the same key, ordered by ``row_id``, falling back to ``default``."""
    first_values_df = summarise_keys(
        df.filter(column(name).isNotNull()), key, "_rows", [name], row_id
    ).drop("_rows")
    joined_df = lookup(df, first_values_df, [key], [row_id])
    candidates = {"own": column(name), key: column(f"first_{name}")}
    return _coalesce_with_source(
        joined_df, name, candidates, source, "default", default
    ).drop(f"first_{name}")


@dataclass(frozen=True)
class MedianImputer:
    """Imputes columns with the exact medians of the training data. Imputed columns are cast to double."""

    medians: dict[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], default: float | None = None
    ) -> MedianImputer:
        """Compute each column's median, using ``default`` for columns with no values."""
        medians = {
            name: quantiles["median"]
            for name, quantiles in column_quantiles(df, names, MEDIAN).items()
        }
        return cls(
            {
                name: default if median is None else median
                for name, median in medians.items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce({number_sql(name)}, {double_literal_sql(median)})"
            for name, median in self.medians.items()
        }
        return df.withColumns({name: expr(sql) for name, sql in fill_exprs.items()})


@dataclass(frozen=True)
class GroupMedianImputer:
    """Imputes columns with the exact median of each row's group. Rows with a null key belong to no group.

    Medians are kept in a lookup table, with one ``median_<name>`` column per input column, to support any number of
    groups.
    """

    medians: LookupTable
    names: tuple[str, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], keys: Sequence[str]
    ) -> GroupMedianImputer:
        medians_df = Distribution.of_columns(df, names, keys).quantiles(MEDIAN)
        pivot_exprs = [
            f"max(if(column_name = {text_sql(name)}, median, null)) as {quote_identifier('median_' + name)}"
            for name in names
        ]
        pivoted_df = medians_df.groupBy(*quote_identifiers(keys)).agg(
            *map(expr, pivot_exprs)
        )
        return cls(LookupTable.build(pivoted_df, keys), tuple(names))

    def transform(
        self,
        df: DataFrame,
        default: float | None = None,
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Impute ``names``, or all fitted columns, using ``default`` for rows whose group has no median."""
        fill_exprs = {
            name: expr(
                f"coalesce({number_sql(name)}, {quote_identifier('median_' + name)}, {double_literal_sql(default)})"
            )
            for name in names or self.names
        }
        return (
            self.medians.attach(df)
            .withColumns(fill_exprs)
            .select(quote_identifiers(df.columns))
        )

    def of_group(
        self, condition: Column, default: float | None = None
    ) -> MedianImputer:
        """Return a ``MedianImputer`` for the single group whose keys match ``condition``."""
        row = self.medians.frame.filter(condition).first()
        medians = {name: row and row[f"median_{name}"] for name in self.names}
        return MedianImputer(
            {
                name: default if median is None else median
                for name, median in medians.items()
            }
        )


def impute_median(
    df: DataFrame,
    names: Sequence[str],
    group_by: Sequence[str] = (),
    default: float | None = None,
) -> DataFrame:
    """Impute each column with its exact median, computed per ``group_by`` group or over the whole DataFrame."""
    if not group_by:
        return MedianImputer.fit(df, names, default).transform(df)
    return GroupMedianImputer.fit(df, names, group_by).transform(df, default)


def impute_group_median(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    group_by: Sequence[str] = (),
    source: str | None = None,
) -> DataFrame:
    """Impute with the median per ``keys`` within each ``group_by`` group, such as a dataset split.

    Values that are still missing fall back to the ``group_by`` group's median, which includes the newly imputed values.
    """
    original_df = df.withColumns({"_own": number(name)})
    imputed_df = impute_median(original_df, [name], [*group_by, *keys]).withColumn(
        "_group", column(name)
    )
    candidates = {
        "own": col("_own"),
        "group": col("_group"),
        _fallback_name(group_by): column(name),
    }
    return _coalesce_with_source(
        impute_median(imputed_df, [name], group_by), name, candidates, source, "none"
    ).drop("_own", "_group")


def impute_cohort_mean(
    df: DataFrame,
    name: str,
    cohort: Column,
    group_by: Sequence[str] = (),
    source: str | None = None,
) -> DataFrame:
    """Impute all missing values, including those outside the cohort, with the cohort mean per ``group_by`` group.

    Falls back to the overall group mean if the cohort has no values in that group.
    """
    value = number(name)
    keyed_df = df.withColumn("_group", struct(lit(0), *quote_identifiers(group_by)))
    means_df = keyed_df.groupBy("_group").agg(
        avg(when(cohort, value)).alias("_cohort"), avg(value).alias("_overall")
    )
    candidates = {
        "own": value,
        "cohort": col("_cohort"),
        _fallback_name(group_by): col("_overall"),
    }
    imputed_df = _coalesce_with_source(
        lookup(keyed_df, means_df, ["_group"]), name, candidates, source, "none"
    )
    return imputed_df.drop("_group", "_cohort", "_overall")


def _fallback_name(group_by: Sequence[str]) -> str:
    return "_".join(group_by) or "table"


def _coalesce_with_source(
    df: DataFrame,
    name: str,
    candidates: Mapping[str, Column],
    source: str | None,
    default_origin: str,
    default: object = None,
) -> DataFrame:
    """Set the column to the first non-null candidate, falling back to ``default``.

    If given, the ``source`` column records the selected candidate's name, or ``default_origin`` for the fallback.
    """
    updates = {name: coalesce(*candidates.values(), lit(default))}
    if source:
        origins = [
            when(candidate.isNotNull(), origin)
            for origin, candidate in candidates.items()
        ]
        updates[source] = coalesce(*origins, lit(default_origin))
    return df.withColumns(updates)
