"""Bin-pack tokenised documents into as few training sequences as possible, splitting only those that exceed one.

Pieces of equal length are interchangeable, so the packing is planned for the whole corpus from a length histogram
with at most ``capacity`` rows. Bins that provably dominate all alternatives are fixed first, and the rest are packed
with best-fit decreasing. Each piece is then joined to the plan on its length and its rank within that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    pmod,
    reduce,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tabwright.errors import InputError, SettingsError
from tabwright.functions.columns import quote_identifiers, column
from tabwright.llm.kernels.bins import BinGroup, best_fit_decreasing, fix_dominant_bins
from tabwright.operators.lookup import LookupTable
from tabwright.sources.scratch import scratch_table
from tabwright.sources.tables import report_frame

_PLAN_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, per_sequence bigint, "
    "first_offset bigint, fixed boolean"
)
_PLAN_ROW_BYTES = 80
_ID_BYTES = 4


def split_into_pieces(
    encoded: DataFrame,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Append ``end_id`` to each document and split it into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``id_col``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, which keeps its input type: an array
    or little-endian 32-bit binary. Null or empty token ids produce a single piece containing only ``end_id``.
    Duplicate rows and null document ids are split normally, and other columns are ignored.
    """
    if capacity < 1:
        raise SettingsError("a sequence must hold at least one token")
    if isinstance(encoded.schema[ids_col].dataType, BinaryType):
        eos = lit(end_id.to_bytes(_ID_BYTES, "little"))
        width = _ID_BYTES
        size_fn = F.length
        slice_fn = substring
    else:
        eos = array(lit(end_id))
        width = 1
        size_fn = size
        slice_fn = F.slice
    with_eos = encoded.select(
        column(id_col).alias("id"),
        coalesce(concat(column(ids_col), eos), eos).alias("ids"),
    )
    n_tokens = (size_fn("ids") / width).cast("int")
    start = col("piece") * capacity
    return with_eos.withColumn(
        "piece", explode(sequence(lit(0), ((n_tokens - 1) / capacity).cast("int")))
    ).select(
        col("id").alias(id_col),
        "piece",
        start.cast("bigint").alias("start"),
        least(n_tokens - start, lit(capacity)).cast("bigint").alias("length"),
        slice_fn("ids", start * width + 1, capacity * width).alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add each piece's ``sequence_id``, its ``offset`` in it, and ``fixed`` (whether the sequence is a dominant bin).

    The plan depends only on ``length``. Ties are broken by ``keys``, so the result is independent of partitioning;
    duplicate rows and rows with null keys each get their own position. Pieces with a null length or a length below 1
    are dropped, and a piece longer than ``capacity`` raises :class:`InputError`. Empty input produces empty output.
    Other columns are preserved, except that existing columns named like the new ones are overwritten.
    """
    pieces = pieces.drop("sequence_id", "offset", "fixed")
    staged = scratch_table(
        pieces.select(
            col("length").cast("bigint").alias("length"),
            xxhash64(*quote_identifiers(keys)).alias("order"),
            struct(*quote_identifiers(pieces.columns)).alias("piece"),
        )
    ).filter("length > 0")
    histogram = dict(
        staged.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise InputError(
            f"{histogram[capacity + 1]} piece(s) are longer than a sequence of {capacity} tokens"
        )

    fixed_bins, remainder = fix_dominant_bins(histogram, capacity)
    placements = list(
        _iter_placements(fixed_bins, best_fit_decreasing(remainder, capacity))
    )
    plan = report_frame(pieces.sparkSession, placements, _PLAN_SCHEMA)
    plan = LookupTable(
        plan, ("length", "first_rank"), len(placements) * _PLAN_ROW_BYTES
    ).join_side()
    assigned = (
        _rank_within_length(staged, histogram)
        .join(plan, "length")
        .filter("rank >= first_rank and rank < end_rank")
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length as offset",
        "fixed",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with the pieces' start ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    token_ids = reduce(
        F.slice("parts.ids", 2, size("parts")),
        col("parts.ids")[0],
        lambda a, b: concat(a, b),
    )
    return grouped.select(
        "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _iter_placements(
    fixed_bins: list[BinGroup], best_fit_bins: list[BinGroup]
) -> Iterator[tuple]:
    """Yield a plan row for each piece length in each group of identical bins, with the rank range assigned to it."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for index, group in enumerate([*fixed_bins, *best_fit_bins]):
        offset = 0
        for length, per_sequence in group.contents:
            first_rank = next_rank[length]
            next_rank[length] += group.count * per_sequence
            yield length, first_rank, next_rank[
                length
            ], first_sequence, per_sequence, offset, index < len(fixed_bins)
            offset += length * per_sequence
        first_sequence += group.count


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. To limit skew, n equal-length pieces are salted into ~sqrt(n) groups."""
    counts = broadcast(
        report_frame(
            pieces.sparkSession, histogram.items(), "length bigint, pieces bigint"
        )
    )
    salted = pieces.join(counts, "length").withColumn(
        "salt", pmod("order", ceil(sqrt("pieces")))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("earlier"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("order")) - 1
    )
    ranked = salted.withColumn("within", local_rank).join(offsets, ["length", "salt"])
    return ranked.select(
        "length", "piece", (col("earlier") + col("within")).alias("rank")
    )
