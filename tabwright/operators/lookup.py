"""Skew-tolerant left joins from a large DataFrame to a lookup table with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tabwright.functions.columns import quote_identifiers, column, quote_identifier
from tabwright.session import broadcast_bytes, rows_per_task
from tabwright.sources.scratch import materialize

# Any key outside the 10,000 most frequent has under 0.01% of the rows, which a regular shuffle can handle.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000
_SAMPLED_ROWS_PER_TASK = 50
_ROW_OVERHEAD_BYTES = 24
_MAX_IN_FILTER_KEYS = 1000


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with unique join ``keys`` and an estimated ``size`` in bytes."""

    frame: DataFrame
    keys: tuple[str, ...]
    size: int

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Materialize ``df`` and estimate its size in the same pass."""
        materialized = materialize(df, size=_total_bytes(df))
        return cls(materialized.frame, tuple(keys), materialized.observed["size"])

    def join_side(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small enough. Use only for joins without key skew."""
        return broadcast(self.frame) if self._is_small() else self.frame

    def narrowed_to(self, df: DataFrame) -> LookupTable:
        """Prune a large table to the keys in ``df``, without shuffling it, if those keys can be broadcast.

        Very small key sets are also applied as an IN filter, so that predicate pushdown limits reads of a saved table.
        """
        if self._is_small():
            return self
        distinct_keys = LookupTable.build(
            df.select(quote_identifiers(self.keys)).distinct(), self.keys
        )
        if not distinct_keys._is_small():
            return self
        first_key = column(self.keys[0])
        lookup_df = self.frame
        key_values = [
            value
            for value, in distinct_keys.frame.select(first_key).take(
                _MAX_IN_FILTER_KEYS + 1
            )
        ]
        if len(key_values) <= _MAX_IN_FILTER_KEYS:
            lookup_df = lookup_df.filter(
                first_key.isin([value for value in key_values if value is not None])
            )
        return LookupTable.build(
            lookup_df.join(distinct_keys.join_side(), list(self.keys), "semi"),
            self.keys,
        )

    def save(self, path: str) -> None:
        """Write the table as Parquet, sorted by key if it is too large to broadcast."""
        (
            self.frame
            if self._is_small()
            else self.frame.orderBy(quote_identifiers(self.keys))
        ).write.parquet(path)

    def attach(
        self, df: DataFrame, spread_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Left join the table's non-key columns onto ``df``. Null keys never match.

        A small table is broadcast. Otherwise rows with hot keys are salted by ``spread_by``, which should distinguish
        rows (all columns by default), and only the lookup rows for those keys are replicated per salt.
        """
        value_cols = [name for name in self.frame.columns if name not in self.keys]
        if self._is_small():
            joined = df.join(broadcast(self.frame), list(self.keys), "left")
        else:
            joined = salted_join(df, self.frame, self.keys, spread_by or df.columns)
        return joined.select(quote_identifiers([*df.columns, *value_cols]))

    def _is_small(self) -> bool:
        return self.size <= broadcast_bytes(self.frame.sparkSession)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left join ``lookup_df`` onto ``df``; see :meth:`LookupTable.attach`."""
    return LookupTable.build(lookup_df, keys).attach(df, spread_by)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join with a shuffle, salting hot keys by ``spread_by`` to distribute their rows across tasks."""
    key_hash = xxhash64(*quote_identifiers(keys))
    hot_keys = broadcast(_find_hot_keys(df.select(key_hash.alias("_key_hash"))))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_salts")

    row_salt = pmod(
        xxhash64(lit("salt"), *quote_identifiers(spread_by)), num_salts
    ).cast("int")
    salted = with_salt(df, when(num_salts > 1, row_salt).otherwise(0))
    replicated = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Return key hashes with too many rows for one task, and their salt counts. Sampling only affects partitioning."""
    max_rows = rows_per_task(key_hashes.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / max_rows)
    num_salts = least(ceil(count("*") / (fraction * max_rows)), lit(_MAX_SALTS)).cast(
        "int"
    )
    hot_keys = (
        key_hashes.sample(fraction, seed=0)
        .groupBy("_key_hash")
        .agg(num_salts.alias("_salts"))
        .filter("_salts > 1")
    )
    return materialize(hot_keys.orderBy(desc("_salts")).limit(_MAX_HOT_KEYS)).frame


def _total_bytes(df: DataFrame) -> Column:
    row_bytes_sql = " + ".join(
        _bytes_sql(quote_identifier(field.name), field.dataType) for field in df.schema
    )
    return expr(f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {row_bytes_sql}), 0L)")


def _bytes_sql(value: str, data_type: DataType) -> str:
    nested_types = (ArrayType, MapType, StructType)
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = [
            _bytes_sql(f"{value}.{quote_identifier(field.name)}", field.dataType)
            for field in data_type
        ]
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, (StringType, BinaryType, *nested_types)
    ):
        return f"24 + 8 * coalesce(array_size({value}), 0)"
    if isinstance(data_type, nested_types):
        return f"24 + 4 * coalesce(octet_length(string({value})), 0)"
    return "8"
