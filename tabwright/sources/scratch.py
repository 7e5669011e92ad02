"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive any executor.

Those made inside :func:`scratch_scope` are removed when the scope ends.
"""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from tabwright.errors import SettingsError
from tabwright.session import rows_per_task, shuffle_partitions
from tabwright.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
_ROWS_PER_ROW_GROUP = 2**17
_SCRATCH_ROOT_LOCK = threading.Lock()
_SCOPE_FOLDERS: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


@dataclass(frozen=True)
class Materialized:
    """A checkpointed DataFrame with its row count and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    observed: dict[str, int | None] = field(default_factory=dict)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, resetting the checkpoint directory to it if other code changed it.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    with _SCRATCH_ROOT_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not current_dir or not current_dir.startswith(
                f"{files.qualify_path(spark, configured_dir).rstrip('/')}/"
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if sc.master.partition("[")[0] != "local":
                raise SettingsError(
                    f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabwright-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's checkpoints and scratch tables on exit. DataFrames that read them are invalid afterwards."""
    cleanup_paths: list[str] = []
    token = _SCOPE_FOLDERS.set(cleanup_paths)
    try:
        yield
    finally:
        _SCOPE_FOLDERS.reset(token)
        for path in cleanup_paths:
            files.remove(spark, path)


def splittable_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that limits Parquet row group size so files can be split across tasks.

    Each row group is read by one task, and features compress so well that the default size would hold millions of rows.
    """
    return df.write.option("parquet.block.row.count.limit", _ROWS_PER_ROW_GROUP)


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which is several times smaller than a checkpoint and supports column pruning."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        _write_temporary(spark, splittable_writer(df).parquet)
    )


def bucketed_table(df: DataFrame, bucket_key: str) -> DataFrame:
    """Write a scratch table bucketed by ``bucket_key`` so joins and aggregations on that key do not shuffle it."""
    spark = df.sparkSession
    name = f"tabwright_{uuid.uuid4().hex}"
    num_buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = df.write.bucketBy(num_buckets, bucket_key)
    _write_temporary(
        spark,
        lambda path: writer.saveAsTable(name, "parquet", path=path, compression="zstd"),
    )
    bucketed_df = spark.table(name)
    # The DataFrame retains the bucket spec. The table is external, so dropping it only removes the catalog entry.
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


def materialize(df: DataFrame, **counts: Column) -> Materialized:
    """Checkpoint ``df``, collecting the row count and the integer aggregates in ``counts`` in the same pass."""
    scratch_root(df.sparkSession)
    observation_name = f"sizes-{uuid.uuid4().hex}"
    size_exprs = [
        expr("count(1) as _rows"),
        expr("max(spark_partition_id()) as _last_partition"),
    ]
    observed_df = df.observe(
        observation_name,
        *size_exprs,
        *[count.alias(key) for key, count in counts.items()],
    )
    checkpointed_df = observed_df.checkpoint()
    _register_scope_cleanup(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    # Avoid Observation: it waits on the listener bus, which may drop events, and in Spark 4.1 it makes the
    # session unserializable, which breaks every MLlib model that has a training summary.
    metrics = json.loads(
        observed_df._jdf.queryExecution()
        .observedMetrics()
        .apply(observation_name)
        .json()
    )
    row_count = metrics.pop("_rows")
    max_partition_id = metrics.pop("_last_partition")
    # A small single-partition result can be grouped without a shuffle, but the planner needs coalesce(1) to know that.
    is_small = (
        max_partition_id == 0 and row_count <= rows_per_task(df.sparkSession) // 4
    )
    return Materialized(
        checkpointed_df.coalesce(1) if is_small else checkpointed_df, row_count, metrics
    )


def _write_temporary(spark: SparkSession, write_fn: Callable[[str], None]) -> str:
    """Call ``write_fn`` with a new temporary path and return the path. It is deleted on scope or application exit."""
    path = new_folder(spark, "temporary")
    write_fn(path)
    files.remove_at_exit(spark, path)
    _register_scope_cleanup(path)
    return path


def _register_scope_cleanup(path: str) -> None:
    cleanup_paths = _SCOPE_FOLDERS.get()
    if cleanup_paths is not None:
        cleanup_paths.append(path)
