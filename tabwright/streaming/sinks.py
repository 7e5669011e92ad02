"""Streaming append and upsert sinks for Parquet tables, with exactly-once semantics.

Each micro-batch is written atomically to the partition ``batch=<id>``. After a failure, Spark replays the batch with
the same ID and rows, so existing partitions are skipped. Snapshots and changes expire once two newer snapshots exist,
but those written by a previous run of the stream are not deleted automatically.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tabwright.functions.columns import quote_identifiers
from tabwright.session import trigger_interval, unless_set
from tabwright.sources import files
from tabwright.sources.runs import Run
from tabwright.sources.scratch import materialize, scratch_scope

_BATCH_COLUMN = "batch"
# The state holds every ID seen so far, which the default state store would keep on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one partition per micro-batch."""

    spark: SparkSession
    folder: str
    schema: StructType
    _written: dict[int, str] = field(default_factory=dict, compare=False)

    @classmethod
    def at(cls, run: Run, name: str, schema: StructType) -> AppendTable:
        return cls(run.spark, run.path(name), schema)

    def batches(self, before: float = math.inf) -> list[int]:
        names = files.list_child_names(self.spark, self.folder)
        batch_ids = [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_BATCH_COLUMN}=")
        ]
        return sorted(batch_id for batch_id in batch_ids if batch_id < before)

    def append(self, batch_id: int, build_fn: Callable[[], DataFrame]) -> None:
        path = f"{self.folder}/{_BATCH_COLUMN}={batch_id}"
        if not files.exists(self.spark, path):
            files.write_atomically(
                self.spark,
                path,
                build_fn().select(quote_identifiers(self.schema.names)).write.parquet,
            )
            self._written[batch_id] = path

    def expire(self, before: int) -> None:
        """Delete partitions with a batch ID less than ``before``, but only those written by this instance."""
        for batch_id in [
            written_id for written_id in self._written if written_id < before
        ]:
            files.remove(self.spark, self._written.pop(batch_id))

    def read(
        self, batch_ids: Sequence[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches, or all batches by default. Set ``numbered`` to include the ``batch`` column."""
        paths = [
            f"{self.folder}/{_BATCH_COLUMN}={batch_id}"
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        schema = StructType(list(self.schema)).add(_BATCH_COLUMN, "long")
        if paths:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.folder)
                .parquet(*paths)
            )
        else:
            df = self.spark.range(0).select(
                [lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
        return df if numbered else df.drop(_BATCH_COLUMN)


@dataclass(frozen=True)
class CompactedTable:
    """A table that a stream appends to and reads in every batch.

    Rows that are still needed are periodically compacted into a snapshot. Readers combine the latest snapshot with
    subsequent ``changes``, so the number of partitions read stays bounded however long the stream runs.
    """

    snapshots: AppendTable
    changes: AppendTable
    snapshot_every: int

    @classmethod
    def at(
        cls, run: Run, name: str, schema: StructType, snapshot_every: int
    ) -> CompactedTable:
        return cls(*_snapshot_and_change_tables(run, name, schema), snapshot_every)

    def add(
        self,
        batch_id: int,
        batch_df: DataFrame,
        compaction_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append a batch. ``compaction_filter`` selects the rows a snapshot retains; the rest stay visible until then."""
        batch_df = batch_df.select(quote_identifiers(self.changes.schema.names))
        if (batch_id + 1) % self.snapshot_every:
            self.changes.append(batch_id, lambda: batch_df)
        else:
            self.snapshots.append(
                batch_id,
                lambda: compaction_filter(
                    self.read(before=batch_id).unionByName(batch_df)
                ),
            )
            _expire_history(self.snapshots, self.changes)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table's current state, or its state prior to batch ID ``before``."""
        snapshot_ids, change_ids = _current_batches(
            self.snapshots, self.changes, before
        )
        return self.snapshots.read(snapshot_ids).unionByName(
            self.changes.read(change_ids)
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key. Batches write only changed rows, with periodic full snapshots.

    Readers merge the latest snapshot with subsequent ``changes`` and ignore older partitions.
    """

    snapshots: AppendTable
    changes: AppendTable
    keys: tuple[str, ...]
    snapshot_every: int

    @classmethod
    def at(
        cls,
        run: Run,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 1,
    ) -> UpsertTable:
        return cls(
            *_snapshot_and_change_tables(run, name, schema), tuple(keys), snapshot_every
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Intended for ``foreachBatch`` in update mode."""
        # A replayed batch must be computed even if the write is skipped, or its state would not be committed.
        updates_df = materialize(updates_df).frame
        if batch_id % self.snapshot_every:
            self.changes.append(batch_id, lambda: updates_df)
        elif self.snapshots.batches():
            self.snapshots.append(
                batch_id, lambda: self._merged(self.read(), updates_df)
            )
            _expire_history(self.snapshots, self.changes)
        else:
            self.snapshots.append(batch_id, lambda: updates_df)

    def read(self) -> DataFrame:
        snapshot_ids, change_ids = _current_batches(self.snapshots, self.changes)
        snapshot_df = self.snapshots.read(snapshot_ids)
        if not change_ids:
            return snapshot_df
        latest_record = max_by(
            struct(*quote_identifiers(snapshot_df.columns)), _BATCH_COLUMN
        ).alias("newest")
        updates_df = (
            self.changes.read(change_ids, numbered=True)
            .groupBy(*quote_identifiers(self.keys))
            .agg(latest_record)
            .select("newest.*")
        )
        return self._merged(snapshot_df, updates_df)

    def _merged(self, target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # Grouping keys can be null, so wrap them in a struct for a null-safe join.
        join_key = struct(*quote_identifiers(self.keys))
        return target_df.join(
            updates_df.select(join_key.alias("_key")), join_key == col("_key"), "anti"
        ).unionByName(updates_df)


def with_batch_scope(
    batch_fn: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` function so its intermediate results are deleted after each batch."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    return wrapper


def run_stream(run: Run, writer: DataStreamWriter) -> None:
    """Process all data available since the run's last checkpoint.

    If ``spark.tabwright.triggerInterval`` is set, keep triggering at that interval until the query is stopped.
    """
    interval = trigger_interval(run.spark)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with unless_set(run.spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.option("checkpointLocation", run.path("checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    run: Run,
    name: str,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    snapshot_every: int = 1,
) -> DataFrame:
    """Upsert a streaming aggregation into the run's table ``name``, and return that table."""
    table = UpsertTable.at(run, name, aggregated_df.schema, keys, snapshot_every)
    run_stream(
        run,
        aggregated_df.writeStream.outputMode("update").foreachBatch(
            with_batch_scope(table.upsert)
        ),
    )
    return table.read()


def _snapshot_and_change_tables(
    run: Run, name: str, schema: StructType
) -> list[AppendTable]:
    return [
        AppendTable.at(run, f"{name}/{subdir}", schema)
        for subdir in ("snapshots", "changes")
    ]


def _expire_history(snapshots: AppendTable, changes: AppendTable) -> None:
    """Expire old partitions, retaining the previous snapshot and its changes for replays and in-flight reads."""
    for previous_snapshot_id in snapshots.batches()[-2:-1]:
        snapshots.expire(before=previous_snapshot_id)
        changes.expire(before=previous_snapshot_id)


def _current_batches(
    snapshots: AppendTable, changes: AppendTable, before: float = math.inf
) -> tuple[list[int], list[int]]:
    """Return the batch IDs of the latest snapshot, if any, and of the subsequent changes."""
    snapshot_ids = snapshots.batches(before)[-1:]
    return snapshot_ids, [
        batch_id
        for batch_id in changes.batches(before)
        if batch_id > max(snapshot_ids, default=-1)
    ]
