"""Outlier detection and treatment using bounds that are fitted once and then applied as simple comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, isnan, least, lit, log1p, when

from tabwright.functions.columns import column, number
from tabwright.operators.quantiles import column_quantiles


@dataclass(frozen=True)
class OutlierBounds:
    """Outlier bounds for the column ``name``. Both are ``None`` if there were no values to fit on.

    Bounds are inclusive, and missing values are never outliers. ``among`` restricts a treatment to matching rows,
    usually the train split, so that held-out data is left unchanged.
    """

    name: str
    lower: float | None
    upper: float | None

    @classmethod
    def fences(
        cls, df: DataFrame, name: str, iqr_multiplier: float = 1.5
    ) -> OutlierBounds:
        """Compute Tukey's fences, ``iqr_multiplier`` interquartile ranges beyond the quartiles."""
        return cls.percentiles(df, name, 0.25, 0.75).widened(iqr_multiplier)

    @classmethod
    def percentiles(
        cls, df: DataFrame, name: str, lower: float = 0.05, upper: float = 0.95
    ) -> OutlierBounds:
        """Compute bounds at the ``lower`` and ``upper`` quantiles. Capping at these winsorizes the column."""
        return cls(
            name, **column_quantiles(df, [name], {"lower": lower, "upper": upper})[name]
        )

    def widened(self, multiplier: float) -> OutlierBounds:
        """Return bounds extended on each side by ``multiplier`` times the interval width."""
        if self.lower is None:
            return self
        margin = multiplier * (self.upper - self.lower)
        return OutlierBounds(self.name, self.lower - margin, self.upper + margin)

    def outliers(self, df: DataFrame) -> DataFrame:
        """Return out-of-bounds rows with a ``side`` column of ``low`` or ``high``. Supports streaming DataFrames."""
        # Compare the stored value directly to allow predicate pushdown.
        value, (lower, upper) = column(self.name).cast("double"), self._ends()
        outliers_df = df.filter(((value < lower) | (value > upper)) & ~isnan(value))
        return outliers_df.withColumn(
            "side", when(value < lower, "low").otherwise("high")
        )

    def cap(
        self, df: DataFrame, among: Column | None = None, flag: str | None = None
    ) -> DataFrame:
        """Clip outliers to the nearest bound. ``flag`` names an optional boolean column marking the capped rows."""
        value, (lower, upper) = number(self.name), self._ends()
        is_outlier = (value < lower) | (value > upper)
        is_capped = coalesce(
            is_outlier if among is None else among & is_outlier, lit(False)
        )
        updates = {
            self.name: when(is_capped, greatest(lower, least(value, upper))).otherwise(
                value
            )
        }
        return df.withColumns({**updates, flag: is_capped} if flag else updates)

    def remove(self, df: DataFrame, among: Column | None = None) -> DataFrame:
        """Drop rows with out-of-bounds or missing values. Rows not matching ``among`` are always kept."""
        return df.filter(
            self.contains()
            if among is None
            else self.contains() | ~coalesce(among, lit(False))
        )

    def contains(self) -> Column:
        """Return whether the value is within the bounds, or null if it is missing."""
        return number(self.name).between(*self._ends())

    def _ends(self) -> tuple[Column, Column]:
        return lit(self.lower).cast("double"), lit(self.upper).cast("double")


def log_transform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with ``ln(1 + x)``, which is null for ``x <= -1``."""
    return df.withColumns({name: log1p(number(name)) for name in columns})
