"""Helpers for quoting, casting and validating columns.

Feature names often contain dots, commas or spaces (``home_dest_Paris, France``), so they are always quoted.
Helpers ending in ``_sql`` return SQL text: on a wide table, one parsed string per column is much faster to plan than
a chain of ``Column`` calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tabwright.errors import InputError


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def column(name: str) -> Column:
    return col(quote_identifier(name))


def text_sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal_sql(value: float | None) -> str:
    return "double(null)" if value is None else f"({float(value)!r}D)"


def sum_sql(terms: Sequence[str]) -> str:
    """Build the sum as a balanced tree. A linear chain takes quadratic time to plan and may overflow the stack."""
    mid = len(terms) // 2
    return (
        f"({sum_sql(terms[:mid])} + {sum_sql(terms[mid:])})" if mid else f"({terms[0]})"
    )


def number_sql(name: str) -> str:
    """Return SQL that casts the column to double and replaces NaN with null."""
    return f"nanvl(double({quote_identifier(name)}), null)"


def number(name: str) -> Column:
    """Cast the column to double and replace NaN with null."""
    return expr(number_sql(name))


def vector(names: Iterable[str]) -> Column:
    """Assemble the columns into one ``array<double>``. They must not contain missing values."""
    return expr(
        "cast(array({}) as array<double>)".format(
            ", ".join(f"double({quote_identifier(name)})" for name in names)
        )
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def floating_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Normalise missing values to null, since Spark counts, sorts and averages NaN as a regular value."""
    return df.withColumns(
        {
            name: expr(f"nanvl({quote_identifier(name)}, null)")
            for name in floating_columns(df)
        }
    )


def require_columns(df: DataFrame, names: Iterable[str], step: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise InputError(
            f"{step} needs the column(s) {', '.join(missing)}; the table has {', '.join(df.columns)}"
        )
