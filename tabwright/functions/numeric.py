"""Numeric expressions that Spark lacks, and deterministic pseudo-random values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    least,
    lit,
    rint,
    shiftrightunsigned,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from tabwright.functions.columns import quote_identifiers, double_literal_sql

# Acklam's rational approximation of the normal quantile function (relative error 1.15e-9), highest power first.
_CENTRE_NUMERATOR = (
    -39.69683028665376,
    220.9460984245205,
    -275.9285104469687,
    138.3577518672690,
    -30.66479806614716,
    2.506628277459239,
)
_CENTRE_DENOMINATOR = (
    -54.47609879822406,
    161.5858368580409,
    -155.6989798598866,
    66.80131188771972,
    -13.28068155288572,
    1.0,
)
_TAIL_NUMERATOR = (
    -0.007784894002430293,
    -0.3223964580411365,
    -2.400758277161838,
    -2.549732539343734,
    4.374664141464968,
    2.938163982698783,
)
_TAIL_DENOMINATOR = (
    0.007784695709041462,
    0.3224671290700398,
    2.445134137142996,
    3.754408661907416,
    1.0,
)
_TAIL_THRESHOLD = 0.02425


def seeded_hash(seed: int, salt: str, keys: Sequence[str]) -> Column:
    """Return a pseudo-random bigint per row that, unlike ``rand``, is stable across retries and repartitioning.

    Hashes with a different ``salt`` are independent. Distinct values of a single bigint key get distinct hashes.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *quote_identifiers(keys))


def seeded_uniform(seed: int, salt: str, keys: Sequence[str]) -> Column:
    """Return a deterministic uniform sample from [0, 1) per row."""
    return shiftrightunsigned(seeded_hash(seed, salt, keys), 11) / float(2**53)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the ratio rounded half to even, or null for a zero denominator. Scaling first keeps ties exact."""
    scale = 10.0**decimals
    return rint(try_divide(numerator * scale, denominator)) / scale


def lower_normal_quantile(probability: str) -> Column:
    """Return the standard normal quantile of the column ``probability``, whose values must lie in (0, 0.5]."""
    tail = f"sqrt(-2 * ln({probability}))"
    offset = f"({probability} - 0.5D)"
    square = f"({offset} * {offset})"
    return F.expr(
        f"if({probability} < {double_literal_sql(_TAIL_THRESHOLD)},"
        f" {_polynomial_sql(_TAIL_NUMERATOR, tail)} / {_polynomial_sql(_TAIL_DENOMINATOR, tail)},"
        f" {offset} * {_polynomial_sql(_CENTRE_NUMERATOR, square)} / {_polynomial_sql(_CENTRE_DENOMINATOR, square)})"
    )


def _polynomial_sql(coefficients: Sequence[float], variable: str) -> str:
    expr = double_literal_sql(coefficients[0])
    for coefficient in coefficients[1:]:
        expr = f"({expr} * {variable} + {double_literal_sql(coefficient)})"
    return expr


def equal_width_bin(
    value: Column, low: Column | float, high: Column | float, num_bins: int
) -> Column:
    """Return the zero-based bin index. The last bin includes the maximum, and a zero-width range maps to bin 0."""
    bin_index = floor(try_divide((value - low) * num_bins, lit(high) - low))
    return when(
        value.isNotNull(), least(coalesce(bin_index, lit(0)), lit(num_bins - 1))
    ).cast("int")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))
