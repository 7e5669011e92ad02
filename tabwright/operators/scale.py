"""Standard, min-max and robust scaling of numeric columns.

MLlib's scalers operate on vectors, use the sample standard deviation and approximate quartiles, and map a constant
column to 0.5. These scalers operate on named columns and preserve nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.functions.columns import double_literal_sql, number_sql
from tabwright.operators.profile import column_statistics, dispersion_sql
from tabwright.operators.quantiles import QUARTILES, column_quantiles

SCALING_STATISTICS = {
    # Clamp to [min, max] so that the mean of a constant column is exactly that constant.
    "mean": "least(greatest(avg({x}), min({x})), max({x}))",
    "std": dispersion_sql("stddev_pop"),
    "min": "min({x})",
    "range": "max({x}) - min({x})",
}


@dataclass(frozen=True)
class Scaler:
    """Scales each column to ``(x - centre) / spread``, without clipping. A column fitted on no values becomes null."""

    centres: dict[str, float | None]
    spreads: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        standard: Sequence[str] = (),
        minmax: Sequence[str] = (),
        robust: Sequence[str] = (),
    ) -> Scaler:
        """Compute the mean and population standard deviation of ``standard`` columns, the minimum and range of
        ``minmax`` columns, and the median and IQR of ``robust`` columns. A spread of 0 is replaced with 1.
        """
        scaler = cls.from_statistics(
            column_statistics(df, [*standard, *minmax], SCALING_STATISTICS),
            standard,
            minmax,
        )
        for name, quartiles in (
            column_quantiles(df, robust, QUARTILES) if robust else {}
        ).items():
            iqr = (
                None
                if quartiles["median"] is None
                else quartiles["q3"] - quartiles["q1"]
            )
            scaler = scaler.with_column(name, quartiles["median"], iqr)
        return scaler

    @classmethod
    def from_statistics(
        cls,
        statistics: Mapping[str, Mapping],
        standard: Sequence[str] = (),
        minmax: Sequence[str] = (),
    ) -> Scaler:
        """Build a scaler from each column's precomputed :data:`SCALING_STATISTICS`."""
        scaler = cls({}, {})
        for names, centre_key, spread_key in (
            (standard, "mean", "std"),
            (minmax, "min", "range"),
        ):
            for name in names:
                scaler = scaler.with_column(
                    name, statistics[name][centre_key], statistics[name][spread_key]
                )
        return scaler

    def with_column(
        self, name: str, centre: float | None, spread: float | None
    ) -> Scaler:
        return Scaler(
            {**self.centres, name: centre}, {**self.spreads, name: spread or 1.0}
        )

    def scaled_sql(self, name: str) -> str:
        return f"({number_sql(name)} - {double_literal_sql(self.centres[name])}) / {double_literal_sql(self.spreads[name])}"

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr(self.scaled_sql(name)) for name in self.centres}
        )
