"""Distributed summation of array-valued functions over record batches, used by every linear fit in this library."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from tabwright.functions.columns import vector
from tabwright.kernels.arrays import to_list_array
from tabwright.operators.profile import column_statistics
from tabwright.session import batches_of, broadcast_bytes

_ORIGIN_SAMPLE_ROWS = 100
# A single row may be a packed block of several megabytes, so a row limit alone does not bound the batch size.
_BYTES_PER_BATCH = 2 * 2**20


def sum_over_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``summarise`` over all record batches of ``df`` in one pass. Each partition yields one partial sum."""
    size = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (summarise(batch).ravel() for batch in batches if batch.num_rows),
            np.zeros(size),
        )
        yield pa.record_batch(
            {"total": to_list_array(pa.array(total), np.array([size]))}
        )

    partials = df.mapInArrow(sum_partition, "total array<double>")
    with batches_of(df.sparkSession, _BYTES_PER_BATCH):
        # Get the partition count from partials rather than df, so the collect reuses any shuffle this triggers.
        if partials.rdd.getNumPartitions() * size * 8 <= broadcast_bytes(
            df.sparkSession
        ):
            return (
                partials.toArrow()["total"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, *shape)
                .sum(axis=0)
            )
        # Too many partial sums to collect to the driver, so aggregate them element-wise in Spark first.
        totals = (
            partials.select(posexplode("total"))
            .groupBy("pos")
            .agg(F.sum("col").alias("total"))
            .toArrow()
        )
    return np.bincount(
        totals["pos"].to_numpy(), totals["total"].to_numpy(), size
    ).reshape(shape)


def sample_origin(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return an observed value from each column to use as a centring offset.

    Centring on it preserves precision in sums of products, and makes them exactly zero for a constant column. The
    choice of value does not affect results, so the first rows suffice. Only columns missing in all of them need a scan.
    """
    sample = np.array(
        [values for values, in df.select(vector(columns)).take(_ORIGIN_SAMPLE_ROWS)],
        float,
    )
    observed = {
        name: np.sort(values[~np.isnan(values)])
        for name, values in zip(columns, sample.reshape(-1, len(columns)).T)
    }
    origin = {
        name: values[len(values) // 2]
        for name, values in observed.items()
        if len(values)
    }
    fallback = column_statistics(
        df,
        [name for name in columns if name not in origin],
        {"min": "coalesce(min({x}), 0)"},
    )
    return np.array(
        [origin[name] if name in origin else fallback[name]["min"] for name in columns]
    )
