"""Column selection and row filtering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, explode, isnan, lit, when

from tabwright.functions.columns import (
    quote_identifiers,
    column,
    replace_nan_with_null,
    numeric_columns,
    require_columns,
)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*names)


def select_columns(
    df: DataFrame,
    names: Sequence[str] = (),
    prefixes: Sequence[str] = (),
    invert: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep``, then ``names`` in the given order, then columns starting with any of ``prefixes``.

    With ``invert``, select ``keep`` followed by all columns not matched by ``names`` or ``prefixes``.
    """
    require_columns(df, [*keep, *names], "selecting columns")
    selected_cols = [
        *names,
        *(name for name in df.columns if name.startswith(tuple(prefixes))),
    ]
    if invert:
        selected_cols = [name for name in df.columns if name not in selected_cols]
    return df.select(quote_identifiers(dict.fromkeys([*keep, *selected_cols])))


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select(quote_identifiers(numeric_columns(df)))


def filter_missing(df: DataFrame, name: str, missing: bool = True) -> DataFrame:
    """Return rows where the column is null or NaN, or all other rows if ``missing`` is false.

    Empty strings do not count as missing.
    """
    return replace_nan_with_null(df).filter(
        column(name).isNull() if missing else column(name).isNotNull()
    )


def list_missing(
    df: DataFrame, names: Sequence[str], output_col: str = "missing_column"
) -> DataFrame:
    """Explode each input row into one row per column in ``names`` whose value is missing."""
    null_checks = [column(name).isNull() for name in names]
    missing_names = array(
        *[when(is_null, lit(name)) for name, is_null in zip(names, null_checks)]
    )
    return (
        replace_nan_with_null(df)
        .filter(reduce(or_, null_checks))
        .withColumn(output_col, explode(array_compact(missing_names)))
    )


def cohort(
    equal_to: Mapping[str, object], above: Mapping[str, float] | None = None
) -> Column:
    """Build a predicate requiring columns to equal or strictly exceed the given values. Missing values never match."""
    conditions = [column(name) == value for name, value in equal_to.items()]
    conditions += [
        (column(name) > value) & ~isnan(column(name))
        for name, value in (above or {}).items()
    ]
    return reduce(and_, conditions)


def preview(df: DataFrame, order_by: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``. Each task keeps only its top N rows, avoiding a full sort."""
    return df.orderBy(column(order_by)).limit(num_rows)
