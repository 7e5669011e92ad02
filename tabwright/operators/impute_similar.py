"""Impute missing categories from similar rows, using a k-nearest neighbours (KNN) vote or the k-means cluster mode.

Similarity is Euclidean distance over standardised numeric ``features``, which must not contain missing values.
A category counts as missing when it is null or equals the imputer's ``default``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, when

from tabwright.errors import InputError
from tabwright.functions.columns import quote_identifiers, column, double_literal_sql
from tabwright.operators.lookup import lookup
from tabwright.operators.neighbours import NeighbourIndex
from tabwright.operators.scale import Scaler
from tabwright.sources.scratch import materialize

_MIN_DONORS = 2


@dataclass(frozen=True)
class NeighbourImputer:
    """Imputes the most frequent category among the k nearest donors, breaking ties by the smallest category.

    Donors are training rows with a known category. With fewer than two donors, all missing values get ``default``.
    """

    name: str
    default: str
    scaler: Scaler
    donors: NeighbourIndex
    tolerance: float = 0.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        name: str,
        features: Sequence[str],
        row_id: str,
        k: int = 5,
        default: str = "Unknown",
        tolerance: float = 0.0,
    ) -> NeighbourImputer:
        """Fit the scaler and build the nearest-neighbour index of donors.

        A non-zero ``tolerance`` snaps points to a grid, so search cost stops growing with the row count. A selected
        donor may then be up to ``tolerance`` further away than the true neighbour.
        """
        scaler = Scaler.fit(df, standard=features)
        donors_df = df.filter(_is_known(name, default)).select(
            column(row_id).cast("bigint").alias("id"),
            _point(scaler, tolerance).alias("vector"),
            column(name).alias("tag"),
        )
        return cls(name, default, scaler, NeighbourIndex.build(donors_df, k), tolerance)

    @property
    def can_vote(self) -> bool:
        """Whether there are enough donors for a majority vote. Voting only yields categories seen during fitting."""
        return self.donors.size >= _MIN_DONORS

    def transform(
        self, df: DataFrame, flag: str | None = None, donor_ids: str | None = None
    ) -> DataFrame:
        """Impute missing categories by majority vote of the nearest donors.

        ``flag`` names an optional column marking imputed rows, and ``donor_ids`` one listing their sorted donor IDs.
        Points are deduplicated before the search. ``df`` is read twice.
        """
        is_missing = ~_is_known(self.name, self.default)
        # Use one column per coordinate: Spark codegen supports scalar grouping and join keys, but not arrays.
        axes = {
            f"_axis_{index}": expr(sql)
            for index, sql in enumerate(_coordinates_sql(self.scaler, self.tolerance))
        }
        if self.can_vote:
            keyed_df = df.withColumns(
                {
                    axis: when(is_missing, coordinate)
                    for axis, coordinate in axes.items()
                }
            )
            queries_df = (
                keyed_df.filter(is_missing)
                .select(*axes)
                .distinct()
                .select(array(*axes).alias("vector"))
            )
            votes_df = self.donors.search(materialize(queries_df)).selectExpr(
                *[f"vector[{index}] as {axis}" for index, axis in enumerate(axes)],
                f"{_majority_vote_sql(min(self.donors.k, self.donors.size))} as _vote",
                *(["sort_array(neighbours.id) as _donors"] if donor_ids else []),
            )
            with_votes_df = lookup(keyed_df, votes_df, list(axes))
        else:
            with_votes_df = df.withColumns(
                {"_vote": lit(self.default), "_donors": array().cast("array<bigint>")}
            )
        updates = {
            self.name: when(is_missing, col("_vote")).otherwise(column(self.name))
        }
        updates |= {flag: is_missing} if flag else {}
        updates |= {donor_ids: when(is_missing, col("_donors"))} if donor_ids else {}
        return with_votes_df.withColumns(updates).drop(*axes, "_vote", "_donors")


@dataclass(frozen=True)
class ClusterImputer:
    """Imputes the mode of the row's k-means cluster, or ``default`` if the cluster has no known category."""

    name: str
    default: str
    scaler: Scaler
    centres: tuple[tuple[float, ...], ...]
    modes: dict[int, str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        name: str,
        features: Sequence[str],
        clusters: int = 4,
        default: str = "Unknown",
        seed: int = 42,
    ) -> ClusterImputer:
        scaler = Scaler.fit(df, standard=features)
        # K-means makes many passes over its input, so deduplicate the points and weight them by count.
        weighted_df = df.groupBy(*quote_identifiers(features)).agg(
            expr("double(count(1)) as _weight")
        )
        points = materialize(
            weighted_df.select(
                array_to_vector(_point(scaler)).alias("features"), "_weight"
            )
        )
        if not points.rows:
            raise InputError(f"there are no rows to cluster for filling {name}")
        if points.rows <= clusters:
            # Each point is its own cluster. Skip MLlib, which would fail on a single point.
            raw_centres = sorted(
                row.features.toArray().tolist() for row in points.frame.collect()
            )
        else:
            k_means = KMeans(
                k=clusters, seed=seed, weightCol="_weight", maxIter=100, tol=1e-3
            )
            raw_centres = [
                centre.tolist() for centre in k_means.fit(points.frame).clusterCenters()
            ]
        centres = tuple(map(tuple, raw_centres))
        modes_df = (
            df.filter(_is_known(name, default))
            .groupBy(
                _nearest_centre(scaler, centres).alias("cluster"),
                column(name).alias("category"),
            )
            .count()
            .groupBy("cluster")
            .agg(expr("min_by(category, struct(-count, category))"))
        )
        return cls(name, default, scaler, centres, dict(modes_df.collect()))

    def transform(
        self, df: DataFrame, flag: str | None = None, cluster_col: str | None = None
    ) -> DataFrame:
        """Impute missing categories with the mode of the nearest cluster.

        ``flag`` names an optional column marking imputed rows, and ``cluster_col`` one holding each row's cluster ID.
        """
        is_missing = ~_is_known(self.name, self.default)
        nearest_cluster = _nearest_centre(self.scaler, self.centres)
        modes = lit(
            [
                self.modes.get(cluster_id, self.default)
                for cluster_id in range(len(self.centres))
            ]
        )
        updates = {
            self.name: when(is_missing, modes[nearest_cluster]).otherwise(
                column(self.name)
            )
        }
        updates |= {flag: is_missing} if flag else {}
        updates |= {cluster_col: nearest_cluster} if cluster_col else {}
        return df.withColumns(updates)


def _is_known(name: str, default: str) -> Column:
    return column(name).isNotNull() & (column(name) != default)


def _coordinates_sql(scaler: Scaler, tolerance: float = 0.0) -> list[str]:
    coordinates = [scaler.scaled_sql(name) for name in scaler.centres]
    if not tolerance:
        return coordinates
    grid_step = double_literal_sql(tolerance / (2 * math.sqrt(len(coordinates))))
    return [
        f"rint({coordinate} / {grid_step}) * {grid_step}" for coordinate in coordinates
    ]


def _point(scaler: Scaler, tolerance: float = 0.0) -> Column:
    return expr(f"array({', '.join(_coordinates_sql(scaler, tolerance))})")


def _majority_vote_sql(num_neighbours: int) -> str:
    """Build SQL for the most frequent ``tag`` in ``neighbours``, breaking ties by the smallest tag."""
    vote_count = " + ".join(
        f"int(neighbours[{index}].tag = tag)" for index in range(num_neighbours)
    )
    return f"array_min(transform(neighbours.tag, tag -> named_struct('against', -({vote_count}), 'tag', tag))).tag"


def _nearest_centre(scaler: Scaler, centres: Sequence[Sequence[float]]) -> Column:
    candidates = []
    for cluster_id, centre in enumerate(centres):
        squared_diffs = [
            f"pow({scaler.scaled_sql(name)} - {double_literal_sql(coordinate)}, 2)"
            for name, coordinate in zip(scaler.centres, centre)
        ]
        candidates.append(
            f"named_struct('distance', {' + '.join(squared_diffs)}, 'cluster', {cluster_id})"
        )
    return expr(f"array_min(array({', '.join(candidates)})).cluster")
