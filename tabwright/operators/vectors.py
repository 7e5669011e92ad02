"""Feature vectors with bit-packed binary dimensions.

After one-hot encoding, most dimensions are 0/1 indicators. Stored as doubles, they would dominate the sort, shuffle,
storage and serialisation costs of a neighbour search. Packing is lossless: ``kernels.arrays.to_points`` restores every
dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from tabwright.functions.columns import quote_identifiers

_BITS = 63


@dataclass(frozen=True)
class VectorLayout:
    """Storage layout for vectors with ``width`` dimensions, where the bitmask ``flags`` marks the binary ones.

    If ``flags`` is 0, a vector is an array. Otherwise it is a struct of ``numbers`` (the unpacked dimensions),
    ``bits`` and ``flags``.
    """

    width: int
    flags: int = 0

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> VectorLayout:
        """Detect which of the first 63 columns are binary, in one scan."""
        binary_checks = [
            f"bool_and(double({name}) <=> 0D or double({name}) <=> 1D)"
            for name in quote_identifiers(names[:_BITS])
        ]
        (binary_mask,) = df.selectExpr(f"array({', '.join(binary_checks)})").first()
        return cls(
            len(names),
            sum(1 << axis for axis, is_binary in enumerate(binary_mask) if is_binary),
        )

    @classmethod
    def of(cls, vector: Row | list[float]) -> VectorLayout:
        """Infer the layout from a collected vector."""
        if isinstance(vector, Row):
            return cls(len(vector.numbers) + vector.flags.bit_count(), vector.flags)
        return cls(len(vector))

    def pack(self, names: Sequence[str]) -> Column:
        """Pack the columns into a single vector column."""
        values = [f"double({name})" for name in quote_identifiers(names)]
        bit_exprs = [
            f"if({value} <=> 1D, {1 << axis}L, 0L)"
            for axis, value in enumerate(values)
            if self.flags >> axis & 1
        ]
        return expr(
            self._vector_sql(
                [values[axis] for axis in self._number_axes], " | ".join(bit_exprs)
            )
        )

    def axes_sql(self, vector: str) -> list[str]:
        """Build SQL expressions that extract each dimension of the ``vector`` column as a double."""
        array_sql = f"{vector}.numbers" if self.flags else vector
        numeric_exprs = {
            axis: f"{array_sql}[{index}]"
            for index, axis in enumerate(self._number_axes)
        }
        return [
            numeric_exprs.get(axis, f"double(shiftright({vector}.bits, {axis}) & 1)")
            for axis in range(self.width)
        ]

    def box_sql(self, vector: str) -> list[str]:
        """Build SQL aggregates for the min and max corners of the vectors' bounding box."""
        axis_exprs = self.axes_sql(vector)
        return [
            self._vector_sql(
                [f"{numeric_agg}({axis_exprs[axis]})" for axis in self._number_axes],
                f"{bitwise_agg}({vector}.bits)",
            )
            for numeric_agg, bitwise_agg in (("min", "bit_and"), ("max", "bit_or"))
        ]

    @property
    def _number_axes(self) -> list[int]:
        return [axis for axis in range(self.width) if not self.flags >> axis & 1]

    def _vector_sql(self, numeric_exprs: Sequence[str], bits_sql: str) -> str:
        array_sql = f"cast(array({', '.join(numeric_exprs)}) as array<double>)"
        return (
            f"named_struct('numbers', {array_sql}, 'bits', {bits_sql}, 'flags', {self.flags}L)"
            if self.flags
            else array_sql
        )
