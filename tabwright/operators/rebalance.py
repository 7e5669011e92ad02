"""Minority class oversampling for binary labels using ADASYN (He et al., 2008)."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod

from tabwright.functions.columns import column, quote_identifier
from tabwright.functions.numeric import seeded_hash, seeded_uniform
from tabwright.operators.neighbours import NeighbourIndex, ProbeSettings, reduce_copies
from tabwright.operators.ordering import repeat_rows
from tabwright.operators.splitting import CLASSES, class_counts
from tabwright.operators.vectors import VectorLayout
from tabwright.session import run_concurrently, rows_per_task
from tabwright.sources.scratch import Materialized, materialize

logger = logging.getLogger("tabwright")

COPY_NO = "copy_no"
_POINT_COLUMNS = ("id", "vector", "tag")


@dataclass(frozen=True)
class RebalanceResult:
    """Real and synthetic rows with the same schema, and the class counts before and after oversampling.

    A synthetic row has its source row's id and label, a one-based ``copy_no``, the ``neighbour_id`` it is interpolated
    towards and the interpolation factor ``gap``. A real row has ``copy_no`` 0.
    """

    real: DataFrame
    synthetic: DataFrame
    before: dict[int, int]
    after: dict[int, int]

    @property
    def rows(self) -> DataFrame:
        return self.real.unionByName(self.synthetic)


def adasyn(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    row_id: str,
    k: int = 5,
    seed: int = 42,
    probing: ProbeSettings | None = None,
) -> RebalanceResult:
    """Oversample the minority class by interpolating between neighbouring minority rows.

    Each minority row generates samples in proportion to the majority rows among its ``k`` nearest neighbours, so the
    classes end up only approximately balanced. Pass only training rows, with no missing values. The input is scanned
    several times, so it should be a table or a checkpoint. ``probing`` enables approximate nearest neighbour search,
    which suits data with many continuous features.
    """
    spark = df.sparkSession
    counts_before = class_counts(df, label)
    minority, majority = sorted(CLASSES, key=counts_before.get)

    def pack_features(layout: VectorLayout) -> DataFrame:
        return df.select(
            column(row_id).cast("bigint"), layout.pack(features), column(label)
        ).toDF(*_POINT_COLUMNS)

    def unpack_features(
        packed_df: DataFrame,
        copy_no: str,
        neighbour_id: str,
        gap: str,
        feature_exprs: Sequence[str],
    ) -> DataFrame:
        return packed_df.selectExpr(
            f"id as {quote_identifier(row_id)}",
            f"int({copy_no}) as {COPY_NO}",
            f"tag as {quote_identifier(label)}",
            f"bigint({neighbour_id}) as neighbour_id",
            f"double({gap}) as gap",
            *[
                f"{expr} as {quote_identifier(name)}"
                for expr, name in zip(feature_exprs, features)
            ],
        )

    dense_layout = VectorLayout(len(features))
    real_df = unpack_features(
        pack_features(dense_layout),
        "0",
        "null",
        "null",
        dense_layout.axes_sql("vector"),
    )
    samples_needed = counts_before[majority] - counts_before[minority]
    if not samples_needed or counts_before[minority] <= k:
        logger.warning("adasyn: nothing to add to classes of sizes %s", counts_before)
        return RebalanceResult(real_df, real_df.limit(0), counts_before, counts_before)

    layout = VectorLayout.fit(df, features)
    points_df = pack_features(layout)
    minority_points = Materialized(
        points_df.filter(f"tag = {minority}"), counts_before[minority]
    )
    # Request k + 1 neighbours because each row also matches itself.
    candidates = materialize(
        reduce_copies(points_df, k + 1, per_tag=True),
        kin=F.expr(f"count_if(tag = {minority})"),
    )
    minority_candidates_df = candidates.frame.filter(f"tag = {minority}").withColumn(
        "tag", col("vector")
    )
    (borderline_df, rows_by_majority_count), minority_index = run_concurrently(
        spark,
        lambda: _count_majority_neighbours(
            minority_points,
            NeighbourIndex.of_reduced(
                candidates.frame, candidates.rows, k + 1, probing
            ),
        ),
        lambda: NeighbourIndex.of_reduced(
            minority_candidates_df, candidates.observed["kin"], k + 1, probing
        ),
    )
    total_majority_neighbours = sum(
        n_majority * n_rows for n_majority, n_rows in rows_by_majority_count.items()
    )
    if not total_majority_neighbours:
        logger.warning(
            "adasyn: no minority row has a majority row among its %d nearest", k
        )
        return RebalanceResult(real_df, real_df.limit(0), counts_before, counts_before)

    samples_per_row = {
        n_majority: round(
            Fraction(samples_needed * n_majority, total_majority_neighbours)
        )
        for n_majority in rows_by_majority_count
    }
    n_synthetic = sum(
        samples_per_row[n_majority] * n_rows
        for n_majority, n_rows in rows_by_majority_count.items()
    )
    sample_count_sql = f"array({', '.join(f'{count}L' for count in samples_per_row.values())})[rivals - 1] as yield"
    parents = Materialized(
        borderline_df.selectExpr("id", "vector", "tag", sample_count_sql).filter(
            "yield > 0"
        ),
        sum(
            n_rows
            for n_majority, n_rows in rows_by_majority_count.items()
            if samples_per_row[n_majority]
        ),
    )
    sampled_df = _sample_neighbours(
        parents, max(samples_per_row.values()), n_synthetic, minority_index, seed
    )
    endpoints = zip(layout.axes_sql("vector"), layout.axes_sql("neighbour.tag"))
    interpolation_exprs = [
        f"{source} + gap * ({target} - {source})" for source, target in endpoints
    ]
    counts_after = {**counts_before, minority: counts_before[minority] + n_synthetic}
    return RebalanceResult(
        real_df,
        unpack_features(
            sampled_df, COPY_NO, "neighbour.id", "gap", interpolation_exprs
        ),
        counts_before,
        counts_after,
    )


def _count_majority_neighbours(
    minority_points: Materialized, index: NeighbourIndex
) -> tuple[DataFrame, dict[int, int]]:
    """Return the points with a non-zero majority neighbour count (``rivals``), and the number of points per count."""
    majority_count_sql = f"size(filter({_neighbours_excluding_self_sql(index)}, neighbour -> neighbour.tag != tag)) as rivals"
    counts_df = index.search(minority_points).selectExpr(
        "id", "vector", "tag", majority_count_sql
    )
    count_metrics = {
        str(n_majority): count_if(col("rivals") == n_majority)
        for n_majority in range(1, index.k)
    }
    materialized = materialize(counts_df.filter("rivals > 0"), **count_metrics)
    return materialized.frame, {
        int(n_majority): materialized.observed[n_majority]
        for n_majority in count_metrics
    }


def _sample_neighbours(
    parents: Materialized, most: int, total: int, kin: NeighbourIndex, seed: int
) -> DataFrame:
    """Expand each parent into ``yield`` numbered rows (up to ``most``), each with a random ``neighbour`` and ``gap``."""
    max_task_output_rows = most * min(
        parents.rows, rows_per_task(parents.frame.sparkSession)
    )
    neighbours_df = kin.search(parents).selectExpr(
        "id", "vector", "tag", "yield", f"{_neighbours_excluding_self_sql(kin)} as kin"
    )
    hash_keys = ["id", COPY_NO]
    neighbour_position = pmod(
        seeded_hash(seed, "neighbour", hash_keys), lit(kin.k - 1)
    ).cast("int")
    return repeat_rows(
        neighbours_df, "yield", COPY_NO, total, max_task_output_rows
    ).select(
        "id",
        "vector",
        "tag",
        COPY_NO,
        col("kin")[neighbour_position].alias("neighbour"),
        seeded_uniform(seed, "gap", hash_keys).alias("gap"),
    )


def _neighbours_excluding_self_sql(index: NeighbourIndex) -> str:
    return (
        f"slice(filter(neighbours, neighbour -> neighbour.id != id), 1, {index.k - 1})"
    )
