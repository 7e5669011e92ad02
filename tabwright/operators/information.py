"""Mutual information between numeric features and a class label, using the nearest-neighbour estimator of Ross (2014).

Each row needs the distance to its k-th nearest same-class neighbour and the number of values closer than that.
Each feature is range-partitioned into roughly task-sized ranges; tie-breaking jitter spreads even a constant feature
across them. A single shuffle co-locates each range's values, packed as binary blobs, which are then sorted into a run.
The few rows whose neighbourhood crosses a run boundary are resolved from the runs' boundary values, so the result does
not depend on where the boundaries fall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, last, log
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions.columns import column, vector
from tabwright.functions.numeric import seeded_hash
from tabwright.kernels import information as kernel
from tabwright.kernels.arrays import from_blobs, coalesce_batches
from tabwright.operators.ordering import bounded_sample
from tabwright.operators.profile import column_statistics, dispersion_sql
from tabwright.operators.splitting import class_counts
from tabwright.session import run_concurrently, rows_per_task, task_slots
from tabwright.sources.scratch import scratch_table

# Values closer than this many standard deviations count as tied.
_JITTER_SCALE = 1e-10
_RUNS_PER_TASK = 16
_MAX_RUNS_PER_FEATURE = 10_000
_SAMPLES_PER_RUN = 20
_BYTES_PER_BATCH = 8 * 2**20
_RUN_SCHEMA = (
    "run int, feature int, value double, noise double, size bigint, total double, "
    "rim array<struct<value: double, noise: double, label: int, is_open: boolean>>, margin binary"
)


def mutual_information(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    keys: Sequence[str],
    k: int = 3,
    seed: int = 42,
) -> dict[str, float]:
    """Estimate the mutual information, in nats, between each feature and the 0/1 label.

    All features are treated as continuous and must not contain missing values. ``keys`` uniquely identify rows and
    seed the jitter.
    """
    if not features:
        return {}
    counts, stats = run_concurrently(
        df.sparkSession,
        lambda: class_counts(df, label),
        lambda: column_statistics(df, features, {"std": dispersion_sql("stddev_pop")}),
    )
    # A single-row class has no neighbours and is ignored, leaving at most one class and zero mutual information.
    if min(counts.values()) < 2:
        return dict.fromkeys(features, 0.0)
    num_rows = sum(counts.values())
    k_by_class = {value: min(k, count - 1) for value, count in counts.items()}
    # Round down to a power of two so floating-point error in the standard deviation does not change the step.
    jitter_steps = [
        2.0 ** math.floor(math.log2(_JITTER_SCALE * (stats[name]["std"] or 1)))
        for name in features
    ]
    vectors_df = df.select(
        vector(features).alias("vector"),
        column(label).cast("tinyint").alias("label"),
        seeded_hash(seed, "ties", keys).alias("hash"),
    )
    fits_in_one_task = num_rows <= rows_per_task(df.sparkSession)
    totals = (
        _sum_digamma_by_feature(vectors_df, jitter_steps, k_by_class)
        if fits_in_one_task
        else _sum_digamma_by_runs(vectors_df, num_rows, jitter_steps, k_by_class)
    )
    totals = dict(totals.collect())
    constant = kernel.digamma(num_rows) + sum(
        count / num_rows * (kernel.digamma(k_by_class[value]) - kernel.digamma(count))
        for value, count in counts.items()
    )
    return {
        name: max(0.0, float(constant - totals[index] / num_rows))
        for index, name in enumerate(features)
    }


def _sum_digamma_by_feature(
    df: DataFrame, jitter_steps: Sequence[float], k_by_class: dict[int, int]
) -> DataFrame:
    """Sum digamma(number of values closer than the k-th same-class neighbour) over all rows, for each feature."""

    def split_by_feature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for feature, points in kernel.iter_feature_points(batches, jitter_steps):
            yield pa.record_batch({"feature": [feature], "points": [points.tobytes()]})

    def sum_feature_terms(chunks: pa.Table) -> pa.Table:
        points = kernel.sort_points(from_blobs(chunks["points"], kernel.POINT_DTYPE))
        return pa.table(
            {
                "feature": chunks["feature"][:1],
                "total": [kernel.sum_interior_digamma_terms(points, k_by_class, True)],
            }
        )

    chunks_df = df.mapInArrow(split_by_feature, "feature bigint, points binary")
    return chunks_df.groupBy("feature").applyInArrow(
        sum_feature_terms, "feature bigint, total double"
    )


def _sum_digamma_by_runs(
    df: DataFrame,
    num_rows: int,
    jitter_steps: Sequence[float],
    k_by_class: dict[int, int],
) -> DataFrame:
    """Compute the same sums as :func:`_sum_digamma_by_feature`, using sorted runs to scale to any row count."""
    schema = StructType.fromDDL(_RUN_SCHEMA)
    run_type = pa.struct(to_arrow_schema(schema))

    def summarise_run(chunks: pa.Table) -> pa.Table:
        points = kernel.sort_points(from_blobs(chunks["points"], kernel.POINT_DTYPE))
        start = points["at"][0]
        total = kernel.sum_interior_digamma_terms(points, k_by_class, False)
        ids = chunks["run"][0].as_py(), chunks["feature"][0].as_py()
        summary = (
            *ids,
            start.real,
            start.imag,
            len(points),
            total,
            *kernel.get_run_boundaries(points, k_by_class),
        )
        return pa.Table.from_struct_array(pa.array([summary], run_type))

    runs_df = scratch_table(
        _partition_into_runs(df, num_rows, jitter_steps)
        .groupBy("run")
        .applyInArrow(summarise_run, schema)
    )
    terms_df = runs_df.select("feature", "total").unionByName(
        _compute_boundary_terms(runs_df, k_by_class)
    )
    return terms_df.groupBy("feature").agg(F.sum("total"))


def _partition_into_runs(
    df: DataFrame, num_rows: int, jitter_steps: Sequence[float]
) -> DataFrame:
    """Pack all values into binary ``points`` blobs, each for a single ``feature``, and partition them by ``run``.

    Sampling is only used to choose the run boundaries.
    """
    spark = df.sparkSession
    runs_per_feature = min(
        _MAX_RUNS_PER_FEATURE, math.ceil(num_rows / rows_per_task(spark))
    )
    sample = bounded_sample(df, num_rows, _SAMPLES_PER_RUN * runs_per_feature).toArrow()
    boundary_indices = (
        np.arange(1, runs_per_feature) * sample.num_rows // runs_per_feature
    )
    boundaries = [
        np.sort(points["at"])[boundary_indices]
        for _, points in kernel.iter_feature_points([sample], jitter_steps)
    ]

    def split_by_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for feature, points in kernel.iter_feature_points(
            coalesce_batches(batches, _BYTES_PER_BATCH), jitter_steps
        ):
            range_ids, blobs = kernel.partition_by_range(points, boundaries[feature])
            run_ids = (feature * runs_per_feature + range_ids).astype(np.int32)
            yield pa.record_batch(
                {
                    "run": run_ids,
                    "feature": np.full_like(run_ids, feature),
                    "points": blobs,
                }
            )

    num_partitions = max(
        task_slots(spark), runs_per_feature * len(jitter_steps) // _RUNS_PER_TASK
    )
    return df.mapInArrow(
        split_by_run, "run int, feature int, points binary"
    ).repartitionById(num_partitions, "run")


def _get_unresolved_endpoints(
    runs_df: DataFrame, k_by_class: dict[int, int]
) -> DataFrame:
    """Return both neighbourhood endpoints for each ``point`` that could not be resolved within its run.

    ``sign`` is the multiplier for the endpoint's rank: -1 for the lower endpoint and 1 for the upper.
    """

    def distance_sql(offset: int) -> str:
        """Build SQL for the distance to the same-class point at ``offset``, as a sortable ``(value, noise)`` struct."""
        template = (
            "lead({name}, {n}) over ({kin}) - {name}"
            if offset >= 0
            else "{name} - lag({name}, {n}) over ({kin})"
        )
        params = {
            "n": abs(offset),
            "kin": "partition by feature, label order by value, noise",
        }
        fields = [
            f"coalesce({template.format(name=name, **params)}, double('inf')) as {name}"
            for name in ("value", "noise")
        ]
        return f"struct({', '.join(fields)})"

    def radius_sql(k: int) -> str:
        candidates = [
            f"greatest({distance_sql(-lag)}, {distance_sql(k - lag)})"
            for lag in range(k + 1)
        ]
        return f"least({', '.join(candidates)})"

    radius_cases = " ".join(
        f"when {label} then {radius_sql(k)}" for label, k in k_by_class.items()
    )
    boundary_df = runs_df.select("feature", inline("rim")).withColumn(
        "radius", expr(f"case label {radius_cases} end")
    )
    # Add one unit of noise to convert the exclusive lower bound to an inclusive one.
    lower = "struct(value - radius.value as value, noise - radius.noise + 1 as noise, -1 as sign)"
    upper = "struct(value + radius.value as value, noise + radius.noise as noise, 1 as sign)"
    return boundary_df.where("is_open").selectExpr(
        "feature", "struct(value, noise) as point", f"inline(array({lower}, {upper}))"
    )


def _compute_boundary_terms(
    runs_df: DataFrame, k_by_class: dict[int, int]
) -> DataFrame:
    """Compute the digamma term of each unresolved point from the global ranks of its neighbourhood endpoints."""
    run_starts_df = runs_df.select("feature", "value", "noise", "size", "run")
    running_window = (
        Window.partitionBy("feature")
        .orderBy("value", "noise", "sign")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_offset = F.sum("size").over(running_window) - last(
        "size", ignorenulls=True
    ).over(running_window)
    endpoints_df = (
        run_starts_df.unionByName(
            _get_unresolved_endpoints(runs_df, k_by_class), allowMissingColumns=True
        )
        .withColumns(
            {
                "in_run": last("run", ignorenulls=True).over(running_window),
                "offset": run_offset,
            }
        )
        .where("sign is not null and in_run is not null")
    )

    def rank_endpoints(endpoints: pa.Table, run: pa.Table) -> pa.Table:
        margin = from_blobs(run["margin"], kernel.RANKED_POINT_DTYPE)
        indices = np.searchsorted(
            margin["at"],
            endpoints["value"].to_numpy() + 1j * endpoints["noise"].to_numpy(),
        )
        signed_ranks = (
            endpoints["offset"].to_numpy() + margin["rank"][indices]
        ) * endpoints["sign"].to_numpy()
        return endpoints.select(["feature", "point"]).append_column(
            "rank", [signed_ranks]
        )

    cogrouped = endpoints_df.groupBy("in_run").cogroup(
        runs_df.selectExpr("run as number", "margin").groupBy("number")
    )
    ranks_df = cogrouped.applyInArrow(
        rank_endpoints,
        "feature int, point struct<value: double, noise: double>, rank bigint",
    )
    neighbour_counts_df = ranks_df.groupBy("feature", "point").agg(
        expr("greatest(sum(rank), 1) as closer")
    )
    return neighbour_counts_df.select(
        "feature", kernel.digamma(col("closer"), log).alias("total")
    )
