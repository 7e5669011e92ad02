"""Batch and streaming readers for input tables. NaN values are converted to null on read."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.errors import InputError, SettingsError
from tabwright.functions.columns import replace_nan_with_null

_READER_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {"header": "true", "inferSchema": "true", "escape": '"'},
}


def load_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a file or directory. If ``schema`` is omitted it is inferred, which takes an extra pass for text formats."""
    return replace_nan_with_null(_read_files(spark, path, file_format, schema))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, which contains one ``<name>.parquet`` file or directory per table."""
    return load_table(spark, table_path(data_dir, name))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without converting NaN to null. The conversion prevents predicate pushdown on float columns."""
    return _read_files(spark, table_path(data_dir, name), "parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read table ``name`` as a streaming file source."""
    reader = spark.readStream.schema(
        _read_files(spark, table_path(data_dir, name), "parquet").schema
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    return replace_nan_with_null(
        reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")
    )


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{file_format}"


def report_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted statistics, e.g. one row per feature. Uses Arrow to avoid a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    if file_format not in _READER_OPTIONS:
        raise SettingsError(
            f"unknown format {file_format!r}; choose from {', '.join(_READER_OPTIONS)}"
        )
    try:
        return spark.read.load(
            path, file_format, schema, **_READER_OPTIONS[file_format]
        )
    except AnalysisException as error:
        if re.match(
            "PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA", error.getCondition() or ""
        ):
            raise InputError(f"there is no {file_format} table at {path}") from error
        raise
