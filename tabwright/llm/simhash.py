"""Detect near-duplicate documents by the Hamming distance between their 64-bit SimHash fingerprints.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping a bit changes one
coordinate by 1, so the Manhattan distance between points is a lower bound on the Hamming distance. Candidates come
from a grid-based range join: the axes are grouped into ``max_distance + k`` bands, two points in range agree on at
least ``k`` of them, and so they share a cell in the grid over those bands. Within a cell, pairs in Manhattan range are
verified exactly.

There are no false negatives. Fingerprints are deduplicated before the join, oversized cells are split with finer
grids, and each task returns a spanning set of its edges instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
)

from tabwright.errors import SettingsError
from tabwright.functions.columns import column
from tabwright.llm.components import connected_components
from tabwright.llm.frames import (
    spread,
    make_text_udf,
    sanitize_text,
    unique_column_name,
)
from tabwright.llm.kernels.fingerprints import compute_simhashes, find_spanning_edges
from tabwright.llm.kernels.runs import rebatch_by_key
from tabwright.operators.lookup import LookupTable, salted_join
from tabwright.sources.scratch import materialize, scratch_table

_FINGERPRINT_BITS = 64
# Shuffling a point into one more grid costs about as much as this many comparisons within a cell.
_COMPARISONS_PER_SHUFFLED_ROW = 100
_SAMPLED_ROWS_PER_FULL_CELL = 32


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprinting and near-duplicate matching.

    ``segment_bits`` and ``cell_rows`` only affect performance. Popcounts of wider segments concentrate around their
    mean, which weakens the lower bound. Cells with more than ``cell_rows`` fingerprints are split.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    segment_bits: int = 2
    cell_rows: int = 4096

    def __post_init__(self):
        if (
            min(self.shingle_words, self.segment_bits, self.cell_rows) < 1
            or _FINGERPRINT_BITS % self.segment_bits
        ):
            raise SettingsError(
                f"sizes must be positive, and segment_bits must divide {_FINGERPRINT_BITS}"
            )
        if not 0 <= self.max_distance <= _FINGERPRINT_BITS // self.segment_bits - 2:
            raise SettingsError(
                "max_distance must be at least 0, and at least 2 below the number of segments"
            )

    def fingerprint(self, text_col: str) -> Column:
        """Compute the SimHash: the bits set in over half the XXH64 hashes of the ASCII-lowercased word shingles.

        A text shorter than a shingle is treated as a single shingle. Null texts and texts with no words hash to 0.
        """
        shingle_words = self.shingle_words
        seed = self.seed
        return make_text_udf(
            lambda texts: compute_simhashes(texts, shingle_words, seed), "bigint"
        )(sanitize_text(text_col))

    def components(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's ``id_col``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

        Texts are not truncated. Null and empty texts have fingerprint 0, which is matched like any other.
        Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null.
        Empty input produces empty output, and other columns are ignored.
        """
        hashed = spread(docs).select(
            column(id_col).alias("id"), self.fingerprint(text_col).alias("fingerprint")
        )
        hashed = scratch_table(hashed)
        distinct = materialize(
            hashed.groupBy("fingerprint").agg(F.min("id").alias("id"))
        )
        roots = connected_components(
            self.links(distinct.frame, distinct.rows)
        ).withColumnRenamed("node", "fingerprint")
        nodes = distinct.frame.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        nodes = materialize(nodes).frame
        component_ids = nodes.groupBy("root").agg(F.min("id").alias("component_id"))
        labelled_nodes = salted_join(
            nodes.drop("id"), component_ids, ["root"], spread_by=["fingerprint"]
        )
        labelled_docs = salted_join(
            hashed, labelled_nodes, ["fingerprint"], spread_by=["id"]
        )
        return labelled_docs.select(
            col("id").alias(id_col), "fingerprint", "component_id"
        )

    def drop_near_duplicates(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Keep the document with the smallest id in each connected component, preserving all its columns.

        Rows that share an id are deduplicated to one. Rows with a null id cannot represent a component and are dropped.
        """
        representatives = self.components(docs, id_col, text_col).filter(
            column(id_col) == col("component_id")
        )
        row_number_col = unique_column_name(docs, "copy")
        id_window = Window.partitionBy(column(id_col)).orderBy(column(id_col))
        ranked = docs.join(representatives, id_col, "semi").withColumn(
            row_number_col, row_number().over(id_window)
        )
        return ranked.filter(col(row_number_col) == 1).select(
            [column(name) for name in docs.columns]
        )

    def links(self, fingerprints: DataFrame, count: int) -> DataFrame:
        """Return edges ``(a, b)`` that span each near-duplicate component of the ``count`` distinct fingerprints."""
        points = fingerprints.select("fingerprint", self._point().alias("point"))
        masks = array(*[lit(mask).cast("bigint") for mask in self._grids(count)])
        assigned = points.withColumn("mask", explode(masks)).withColumn(
            "cell", expr("xxhash64(mask, point & mask)")
        )
        cells = self._divide_full_cells(assigned).select("cell", "point", "fingerprint")
        max_distance = self.max_distance

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in rebatch_by_key(batches, "cell"):
                edges = find_spanning_edges(
                    *(values.to_numpy() for values in table.columns), max_distance
                )
                yield pa.record_batch(list(edges), names=["a", "b"])

        return (
            cells.repartition("cell")
            .sortWithinPartitions("cell")
            .mapInArrow(find_edges, "a bigint, b bigint")
        )

    def _point(self) -> Column:
        """Replace each fingerprint segment with its popcount, encoded in unary."""
        segment_mask = 2**self.segment_bits - 1
        popcount_exprs = [
            f"shiftleft(shiftleft(1L, bit_count(shiftright(fingerprint, {start}) & {segment_mask})) - 1, {start})"
            for start in range(0, _FINGERPRINT_BITS, self.segment_bits)
        ]
        return expr(" | ".join(popcount_exprs))

    def _grids(self, count: int) -> list[int]:
        """Return a bitmask of each grid's axes. Finer grids have fewer rows per cell, but more grids are needed."""
        n_axes = _FINGERPRINT_BITS // self.segment_bits
        collision_probability = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )

        def estimate_cost(n_bands: int) -> float:
            rows_per_cell = count * collision_probability ** (
                n_axes * (1 - self.max_distance / n_bands)
            )
            return math.comb(n_bands, self.max_distance) * (
                _COMPARISONS_PER_SHUFFLED_ROW + rows_per_cell / 2
            )

        n_bands = min(range(self.max_distance + 2, n_axes + 1), key=estimate_cost)
        band_masks = [0] * n_bands
        for bit in range(_FINGERPRINT_BITS):
            band_masks[bit // self.segment_bits % n_bands] += (
                -(2**bit) if bit == _FINGERPRINT_BITS - 1 else 2**bit
            )
        return [
            sum(subset)
            for subset in combinations(band_masks, n_bands - self.max_distance)
        ]

    def _divide_full_cells(self, points: DataFrame) -> DataFrame:
        """Recursively split oversized cells into finer cells with single-bit segments, until none is oversized.

        Two near-duplicate fingerprints agree on some grid's bits and, by the pigeonhole principle, on one of any
        ``max_distance + 1`` parts of the remaining bits. Oversized cells are detected by sampling, which only affects
        where rows are compared, never whether they are.
        """
        n_parts = self.max_distance + 1
        free_bits = f"filter(sequence(0, {_FINGERPRINT_BITS - 1}), bit -> getbit(mask, bit) = 0)"
        finer_masks = expr(
            f"transform(sequence(0, {n_parts - 1}), part -> aggregate("
            f"filter({free_bits}, (bit, place) -> place % {n_parts} = part), mask, (m, bit) -> m | shiftleft(1L, bit)))"
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_FULL_CELL / self.cell_rows)
        sizes = points.sample(fraction, seed=0).groupBy("cell", "mask").count()
        oversized = sizes.filter(
            (col("count") > fraction * self.cell_rows)
            & (_FINGERPRINT_BITS - bit_count("mask") >= n_parts)
        )
        oversized = LookupTable.build(
            oversized.select("cell", "mask", finer_masks.alias("finer")),
            ["cell", "mask"],
        )
        if not oversized.size:
            return points
        reassigned = (
            points.join(oversized.join_side(), ["cell", "mask"])
            .withColumn("mask", explode("finer"))
            .drop("finer")
        )
        reassigned = materialize(
            reassigned.withColumn("cell", expr("xxhash64(mask, fingerprint & mask, 0)"))
        ).frame
        return points.join(oversized.join_side(), ["cell", "mask"], "anti").unionByName(
            self._divide_full_cells(reassigned)
        )
