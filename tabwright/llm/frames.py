"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
)

from tabwright.functions.columns import column
from tabwright.llm.kernels.words import iter_slices
from tabwright.session import task_slots

# Spark does not create file splits smaller than this, even when task slots are idle.
_MIN_SPLIT_BYTES = 4 * 2**20
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def url_host(name: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return translate(
        regexp_extract(sanitize_text(name), _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(name: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(sanitize_text(name), _URL_PATTERN, 2)


def is_held_out(id_col: str, one_in: int) -> Column:
    """Flag one in ``one_in`` ids as held out. Uses the CRC-32 of the id string so other tools can reproduce it."""
    return crc32(column(id_col).cast("string")) % one_in == 0


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that calls it on chunks holding about 1 MB of the first argument."""

    @arrow_udf(return_type)
    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(array[chunk] for array in arrays))
                for chunk in iter_slices(arrays[0])
            ]
        )

    # Mark as nondeterministic, or a filter on the result makes the optimizer evaluate the kernel twice.
    return apply_in_chunks.asNondeterministic()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any column of the same name."""
    tmp_col = unique_column_name(df, "fields")
    df = df.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {name: col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is too small for its scan to use every task slot; otherwise return it unchanged."""
    n_slots = task_slots(df.sparkSession)
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(n_slots) if estimated_bytes < n_slots * _MIN_SPLIT_BYTES else df
    )
