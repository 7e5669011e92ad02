"""Hierarchical spatial partitioning into cells of bounded size.

A level is a table with one row per oversized cell. The row holds the cell's splits and, for each child cell, its
bounding box and a few delegates (representative points, those with the lowest ids). The first level is a single row of
bounded size that is shipped in the task closure. Later levels grow with the data and are cogrouped with it by shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions.columns import quote_identifiers
from tabwright.functions.numeric import seeded_uniform
from tabwright.kernels.arrays import to_points
from tabwright.kernels.levels import CELL, move_down
from tabwright.kernels.neighbours import SplitTree
from tabwright.operators.lookup import LookupTable
from tabwright.operators.vectors import VectorLayout
from tabwright.session import rows_per_task, task_slots
from tabwright.sources.scratch import materialize, scratch_table
from tabwright.sources.tables import report_frame

Level = pa.Table | DataFrame
CellFunction = Callable[[pa.Table, pa.Table], pa.Table]

SAMPLES_PER_CELL = 40

_CELLS_PER_CUT = 1024
_MAX_OVERFILL_FACTOR = 3
_MIN_ROWS_PER_TASK = 8000
# A worker holds one block and all of its results in memory at a time.
_MAX_ROWS_PER_BLOCK = 50_000
_MAX_CELLS_PER_FILTER = 1000
_LOAD_ROW_BYTES = 40


def partition_space(
    points: DataFrame, size: int, cell_rows: int, delegates: int, seed: int
) -> tuple[DataFrame, tuple[Level, ...]]:
    """Assign each of the ``size`` points to a cell, and return the assigned points and the levels.

    The result is deterministic for the same points and parameters.
    """
    points = points.withColumn(CELL, lit(0).cast("bigint"))
    levels = []
    max_cell_rows = _MAX_OVERFILL_FACTOR * cell_rows
    if size <= max_cell_rows:
        return points, ()
    oversized = LookupTable(
        report_frame(points.sparkSession, [(0, size)], f"{CELL} bigint, _rows bigint"),
        (CELL,),
        1,
    )

    def fit_splits(sample: pa.Table) -> pa.Table:
        tree = SplitTree.of(to_points(sample.sort_by("id")["vector"]), SAMPLES_PER_CELL)
        return pa.table(
            {
                CELL: sample[CELL][:1],
                **{name: [values] for name, values in tree._asdict().items()},
            }
        )

    while oversized.size:
        to_split = points.join(oversized.join_side(), CELL)
        fraction = (
            least(lit(1 / cell_rows), _CELLS_PER_CUT / col("_rows")) * SAMPLES_PER_CELL
        )
        sample = to_split.where(
            seeded_uniform(seed, f"level {len(levels)}", ["id"]) < fraction
        ).select(CELL, "id", "vector")
        splits_schema = f"{CELL} bigint, axes array<bigint>, places array<double>, children array<bigint>"
        splits = materialize(
            sample.groupBy(CELL).applyInArrow(fit_splits, splits_schema)
        ).frame
        to_split = to_split.drop("_rows").withColumn("_parent", col(CELL))
        reassigned = scratch_table(
            cogroup_with_level(
                to_split, splits if levels else splits.toArrow(), move_down
            )
        )
        cells = materialize(_describe_cells(reassigned, delegates)).frame
        child_delegates = cells.groupBy(col("_parent").alias(CELL)).agg(
            collect_list("delegate").alias("delegates")
        )
        level = splits.join(child_delegates, CELL)
        levels.append(materialize(level).frame if levels else level.toArrow())
        unchanged = points.join(oversized.join_side(), CELL, "anti")
        points = (
            reassigned.drop("_parent").unionByName(unchanged)
            if len(levels) > 1
            else reassigned.drop("_parent")
        )
        oversized = LookupTable.build(
            cells.where(col("_rows") > max_cell_rows).select(CELL, "_rows").distinct(),
            [CELL],
        )
    return points, tuple(levels)


def cogroup_with_level(rows: DataFrame, level: Level, func: CellFunction) -> DataFrame:
    """Apply ``func`` to each cell's rows together with the level's row for that cell, if any."""
    schema = rows.schema.toNullable()
    if isinstance(level, DataFrame):
        return scratch_table(cogroup_by_cell(rows, level, func, schema))

    def apply_first_level(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(pa.table(batch), level).to_batches()

    return rows.mapInArrow(apply_first_level, schema)


def cogroup_by_cell(
    rows: DataFrame,
    table: DataFrame,
    func: CellFunction,
    schema: StructType,
    single_cell_size: int | None = None,
) -> DataFrame:
    """Apply ``func`` to blocks of each cell's ``rows``, together with all rows of ``table`` for that cell.

    Large cells are salted across several blocks, and cells with no rows are not read. If all rows are in one cell,
    pass the row count as ``single_cell_size`` to skip counting them.
    """
    spark = rows.sparkSession
    row_columns = rows.columns
    table_columns = table.columns
    arrow_schema = to_arrow_schema(schema)
    # Both sides may derive from the same DataFrame, so alias one side's columns to avoid an ambiguous self-join.
    table = table.toDF(*table_columns)
    if single_cell_size is None:
        cell_sizes = materialize(
            rows.groupBy(CELL).agg(count("*").alias("_load")), total=F.sum("_load")
        )
        num_cells, num_rows = cell_sizes.rows, cell_sizes.observed["total"] or 0
        if num_cells <= _MAX_CELLS_PER_FILTER:
            table = table.where(
                col(CELL).isin([cell for cell, _ in cell_sizes.frame.collect()])
            )
        size_lookup = LookupTable(
            cell_sizes.frame, (CELL,), num_cells * _LOAD_ROW_BYTES
        ).join_side()
        rows, table = rows.join(size_lookup, CELL), table.join(size_lookup, CELL)
    else:
        num_cells, num_rows = 1, single_cell_size
        rows, table = (
            df.withColumn("_load", lit(max(num_rows, 1))) for df in (rows, table)
        )

    num_slots = task_slots(spark)
    task_rows = min(
        rows_per_task(spark), max(_MIN_ROWS_PER_TASK, num_rows // num_slots + 1)
    )
    num_tasks = max(1, min(num_cells, num_slots), math.ceil(num_rows / task_rows))
    num_salts = ceil(col("_load") / min(task_rows, _MAX_ROWS_PER_BLOCK))

    def group_by_block(df: DataFrame, salt: Column) -> GroupedData:
        salted = df.withColumn("_salt", salt)
        with_block_id = salted.withColumn(
            "_block", shiftright(xxhash64(CELL), 1) + col("_salt")
        )
        # Blocks are compute-heavy for their size, so adaptive query execution must not coalesce these partitions.
        with_task_id = with_block_id.withColumn(
            "_task", pmod("_block", num_tasks).cast("int")
        ).drop("_load", "_salt")
        return with_task_id.repartitionById(num_tasks, "_task").groupBy(
            "_task", "_block"
        )

    def process_block(block: pa.Table, cell_table: pa.Table) -> pa.Table:
        if not block.num_rows:
            return arrow_schema.empty_table()
        return func(block.select(row_columns), cell_table.select(table_columns)).cast(
            arrow_schema
        )

    row_blocks = group_by_block(
        rows, pmod(xxhash64(*quote_identifiers(row_columns)), num_salts)
    )
    table_blocks = group_by_block(
        table, explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    )
    return row_blocks.cogroup(table_blocks).applyInArrow(process_block, schema)


def _describe_cells(points: DataFrame, delegates: int) -> DataFrame:
    """Return one row per ``delegate``, with its cell, the parent cell and the cell's point count."""
    low, high = VectorLayout.of(points.select("vector").first()[0]).box_sql("vector")
    agg_exprs = ["count(1) as _rows", f"{low} as low", f"{high} as high"]
    bounding_boxes = points.groupBy(CELL).agg(*map(expr, agg_exprs))
    ranked = points.withColumn(
        "_place", row_number().over(Window.partitionBy(CELL).orderBy("id"))
    )
    delegate_points = ranked.where(col("_place") <= delegates).join(
        bounding_boxes, CELL
    )
    return delegate_points.select(
        "_parent",
        CELL,
        "_rows",
        struct("id", "vector", "low", "high").alias("delegate"),
    )
