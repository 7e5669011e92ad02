"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily set Spark config options. Use only for options not already set, as they are unset on exit."""
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and float rounding. Null and NaN are distinct."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values = actual[name]
        expected_values = expected[name]
        if name in float_columns:
            assert actual_values.is_null().equals(expected_values.is_null()), name
            actual_values = actual_values.drop_null().to_numpy()
            expected_values = expected_values.drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-9,
                atol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                np.array(actual_values.to_pylist(), object),
                np.array(expected_values.to_pylist(), object),
                name,
            )


def values(df: DataFrame, column: str, order_by: str = "id") -> list:
    """Collect the values of ``column``, sorted by the ``order_by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def column_frame(
    spark: SparkSession, data: list, data_type: str = "double"
) -> DataFrame:
    """Create a DataFrame with the values in ``x`` and their indices in ``id``."""
    return spark.createDataFrame(list(enumerate(data)), f"id bigint, x {data_type}")


def matrix_frame(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, **extra_columns: np.ndarray
) -> tuple[DataFrame, list[str]]:
    """Return a multi-partition DataFrame of ``id``, label ``y`` and one column per feature, plus the feature names."""
    feature_names = [f"x{index}" for index in range(x.shape[1])]
    columns = {
        "id": np.arange(len(y)),
        "y": y.astype(np.int32),
        **extra_columns,
        **dict(zip(feature_names, x.T.astype(float))),
    }
    return spark.createDataFrame(pd.DataFrame(columns)).repartition(3), feature_names


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but force a retry on every evaluation by failing one task after it emits its rows."""

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == 0 and task_context.attemptNumber() == 0:
            raise RuntimeError("lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def read_report(report_dir: Path, name: str):
    return json.loads((report_dir / f"{name}.json").read_text())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
