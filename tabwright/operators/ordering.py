"""Ranks and running sums over groups of any size.

A window partitioned by group sorts the whole group in one task. To avoid that, large inputs are range-partitioned:
each range is sorted independently, and the totals of the preceding ranges are added as an offset.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lead, struct

from tabwright.functions.columns import quote_identifiers, quote_identifier
from tabwright.operators.lookup import LookupTable
from tabwright.session import rows_per_task, task_slots

_MAX_RANGES = 50_000
_SAMPLED_PER_RANGE = 20
_REPEATS_PER_CHUNK = 4096
_MAX_GROWTH_FACTOR = 4


def running_totals(
    df: DataFrame,
    num_rows: int,
    by: Sequence[str],
    order_by: Sequence[str],
    weights: Mapping[str, str],
    predicate: Column | None = None,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each SQL expression in ``weights``.

    These sum the expression over the preceding rows of the ``by`` group and over the whole group; a weight of ``"1"``
    gives zero-based ranks. ``order_by`` must be unique within a group. Its first column must be numeric, with no
    missing values or long runs of ties, so pre-aggregate repeated values. ``df`` has ``num_rows`` rows and is scanned
    up to three times, so it should be a table or a checkpoint.

    ``predicate`` filters the result on ``<name>_before``, ``<name>`` and ``<name>_total``. It must hold for a range
    whenever it holds for any row in that range, because ranges that fail it are pruned before the shuffle.
    """
    weighted = df.withColumns(
        {name: expr(f"bigint({weight})") for name, weight in weights.items()}
    )
    boundaries = _range_boundaries(df, num_rows, order_by[0])
    if not boundaries:
        result = _with_window_sums(weighted, by, order_by, weights)
        return result if predicate is None else result.filter(predicate)

    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_position",
        outputCol="_range",
    )
    bucketed = bucketizer.transform(
        weighted.withColumn("_position", _position(order_by[0]))
    ).drop("_position")
    range_totals = bucketed.groupBy(*quote_identifiers(by), "_range").agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    offsets = _with_window_sums(range_totals, by, ["_range"], weights)
    # Structs compare null fields as equal, so the join keeps groups with null keys.
    partition_key = struct(*quote_identifiers(by), "_range").alias("_part")
    offsets = (offsets if predicate is None else offsets.filter(predicate)).select(
        partition_key,
        *[col(f"{name}_before").alias(f"_{name}_offset") for name in weights],
        *[f"{name}_total" for name in weights],
    )
    joined = bucketed.select("*", partition_key).join(
        LookupTable.build(offsets, ["_part"]).join_side(), "_part"
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*quote_identifiers(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = joined.select(
        *quote_identifiers(weighted.columns),
        *[
            (F.sum(name).over(running_window) + expr(f"_{name}_offset - {name}")).alias(
                f"{name}_before"
            )
            for name in weights
        ],
        *[f"{name}_total" for name in weights],
    )
    return result if predicate is None else result.filter(predicate)


def with_next(
    df: DataFrame, by: Sequence[str], rank_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<name>``, each column's value in the group's next row. ``rank_col`` must be zero-based and gapless."""
    block_size = rows_per_task(df.sparkSession)
    block_sql = f"{quote_identifier(rank_col)} div {block_size}"
    # Replicate each block's first row into the previous block, so lead() works across block boundaries.
    blocks = expr(
        f"if({quote_identifier(rank_col)} % {block_size} = 0, array({block_sql}, {block_sql} - 1), array({block_sql}))"
    )
    block_window = Window.partitionBy(*quote_identifiers(by), "_block").orderBy(
        quote_identifier(rank_col)
    )
    return (
        df.withColumn("_block", explode(blocks))
        .withColumns(
            {
                f"next_{name}": lead(quote_identifier(name)).over(block_window)
                for name in columns
            }
        )
        .filter(f"_block = {block_sql}")
        .drop("_block")
    )


def repeat_rows(
    df: DataFrame,
    count_col: str,
    output_col: str,
    total_rows: int,
    max_task_rows: int | None = None,
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 1 in ``output_col``, producing ``total_rows`` rows.

    ``max_task_rows`` is an optional upper bound on the rows any one task of ``df`` would expand to. If that is too
    many for a task, the repeats are chunked and repartitioned according to ``total_rows`` before being exploded.
    """
    spark = df.sparkSession
    count_sql = f"bigint({quote_identifier(count_col)})"
    last_chunk_sql = f"({count_sql} - 1) div {_REPEATS_PER_CHUNK}"
    chunks = df.filter(f"{count_sql} > 0").withColumn(
        "_run", expr(f"explode(sequence(0L, {last_chunk_sql}))")
    )
    if min(
        total_rows, max_task_rows or total_rows
    ) > _MAX_GROWTH_FACTOR * rows_per_task(spark):
        chunks = chunks.repartition(math.ceil(total_rows / rows_per_task(spark)))
    sequence_sql = f"sequence(_run * {_REPEATS_PER_CHUNK} + 1, least((_run + 1) * {_REPEATS_PER_CHUNK}, {count_sql}))"
    return chunks.withColumn(output_col, expr(f"explode({sequence_sql})")).drop("_run")


def bounded_sample(df: DataFrame, num_rows: int, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows, capped at twice that, for choosing partition boundaries."""
    return df.sample(min(1.0, sample_size / max(num_rows, 1)), seed=0).limit(
        2 * sample_size
    )


def _with_window_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weights: Mapping[str, str],
) -> DataFrame:
    """Add running sums and group totals using window functions. Each group must fit in a single task."""
    group_window = Window.partitionBy(*quote_identifiers(by)).orderBy(
        *quote_identifiers(order_by)
    )
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[
            (F.sum(name).over(running_window) - col(name)).alias(f"{name}_before")
            for name in weights
        ],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in weights],
    )


def _position(name: str) -> Column:
    # Adding zero normalises -0.0 to 0.0; the bucket search would otherwise treat them as different values.
    return expr(f"double({quote_identifier(name)}) + 0.0D")


def _range_boundaries(df: DataFrame, num_rows: int, name: str) -> list[float]:
    """Return boundaries for ranges of about one task each. They are literals, so they are stable across retries."""
    spark = df.sparkSession
    if num_rows <= rows_per_task(spark):
        return []
    num_ranges = min(
        _MAX_RANGES,
        max(math.ceil(num_rows / rows_per_task(spark)), 2 * task_slots(spark)),
    )
    sample = (
        bounded_sample(
            df.select(_position(name)), num_rows, _SAMPLED_PER_RANGE * num_ranges
        )
        .toArrow()
        .column(0)
    )
    boundaries = np.unique(
        np.sort(sample.to_numpy())[_SAMPLED_PER_RANGE::_SAMPLED_PER_RANGE]
    )
    return boundaries[np.isfinite(boundaries)].tolist()
