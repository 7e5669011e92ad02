"""Labelled training data stored in dense blocks for iterative model fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from tabwright.errors import InputError
from tabwright.functions.columns import column, vector
from tabwright.kernels.arrays import to_matrix
from tabwright.operators.blockwise import sum_over_batches
from tabwright.operators.splitting import CLASSES
from tabwright.session import task_slots
from tabwright.sources.scratch import materialize

_ROWS_PER_BLOCK = 5000
_ROW_FITS_PER_TASK = 200_000


@dataclass(frozen=True)
class TrainingRows:
    """Features and binary labels in numbered parts, such as folds. ``counts`` holds row counts by part and class.

    Rows are checkpointed as dense binary blocks to avoid per-value serialisation on every pass.
    """

    blocks: DataFrame
    features: tuple[str, ...]
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        part_column: str | None = None,
        n_parts: int = 1,
    ) -> TrainingRows:
        """Pack ``df`` into blocks in one pass. ``part_column``, if given, holds a zero-based index below ``n_parts``."""
        # The cell index encodes a row's (part, class) pair. One extra cell counts the invalid rows.
        n_cells = n_parts * len(CLASSES)
        part_index = column(part_column) if part_column else lit(0)
        is_valid = column(label).isin(*CLASSES) & part_index.between(0, n_parts - 1)
        cell_index = (
            when(is_valid, part_index * len(CLASSES) + column(label))
            .otherwise(n_cells)
            .cast("int")
        )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _ROWS_PER_BLOCK):
                    block = batch.slice(start, _ROWS_PER_BLOCK)
                    x = to_matrix(block["x"])
                    cell_indices = block["cell"].to_numpy()
                    cell_counts = np.bincount(cell_indices, minlength=n_cells + 1)
                    yield pa.record_batch(
                        {
                            "x": [x.tobytes("F")],
                            "cell": [cell_indices.tobytes()],
                            "tally": [cell_counts],
                        }
                    )

        vectors_df = df.select(vector(features).alias("x"), cell_index.alias("cell"))
        count_metrics = {
            str(index): expr(f"coalesce(sum(tally[{index}]), 0)")
            for index in range(n_cells + 1)
        }
        materialized = materialize(
            vectors_df.mapInArrow(
                pack_blocks, "x binary, cell binary, tally array<bigint>"
            ),
            **count_metrics,
        )
        *counts, n_invalid = (materialized.observed[index] for index in count_metrics)
        if n_invalid:
            raise InputError(
                f"the label must be 0 or 1 and any fold below {n_parts}, but {n_invalid} rows break that"
            )
        return cls(
            materialized.frame.drop("tally"),
            tuple(features),
            np.reshape(counts, (n_parts, len(CLASSES))),
        )

    def spread_for(self, n_models: int) -> TrainingRows:
        """Repartition the blocks if fitting ``n_models`` models would otherwise underutilise the cluster."""
        n_rows = int(self.counts.sum())
        n_partitions = min(
            task_slots(self.blocks.sparkSession),
            n_rows * n_models // _ROW_FITS_PER_TASK,
            n_rows // _ROWS_PER_BLOCK,
        )
        if n_partitions < 2 or n_partitions < 2 * self.blocks.rdd.getNumPartitions():
            return self
        return replace(
            self, blocks=materialize(self.blocks.repartition(n_partitions)).frame
        )

    def sum(
        self, aggregate_func: Callable[..., np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``aggregate_func(x, y, part)`` over all blocks in one pass."""

        def aggregate_block(
            x: pa.BinaryScalar, cell_indices: pa.BinaryScalar
        ) -> np.ndarray:
            part, y = np.divmod(
                np.frombuffer(cell_indices.as_py(), np.int32).astype(np.intp),
                len(CLASSES),
            )
            return aggregate_func(
                np.frombuffer(x.as_py()).reshape(len(y), -1, order="F"), y, part
            )

        return sum_over_batches(
            self.blocks,
            lambda batch: sum(map(aggregate_block, batch["x"], batch["cell"])),
            shape,
        )
