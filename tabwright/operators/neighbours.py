"""Distributed k-nearest neighbour search without an all-pairs comparison.

The space is partitioned into cells of bounded size. Each query first searches its home cell (the one containing it) to
get an upper bound on its neighbours' distances, then probes only the cells within that bound. Few queries are close
enough to a boundary to need this, and a probe returns only points that could displace a home-cell neighbour.

Task sizes stay bounded under skew: duplicate points are capped at the ``k`` that could be selected, cells with too
many points are split recursively, and cells with many queries are salted across tasks.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, expr, lit, row_number, xxhash64
from pyspark.sql.types import ArrayType, StructType

from tabwright.errors import SettingsError
from tabwright.functions.columns import quote_identifiers
from tabwright.kernels.levels import (
    CELL,
    HOME,
    SEARCH_BOUND_COLUMNS,
    move_down,
    search_cell,
    search_home,
    visit_below,
)
from tabwright.kernels.neighbours import MAX_ID
from tabwright.operators.cells import (
    SAMPLES_PER_CELL,
    Level,
    partition_space,
    cogroup_by_cell,
    cogroup_with_level,
)
from tabwright.session import rows_per_task
from tabwright.sources import files
from tabwright.sources.scratch import Materialized, materialize

_CELLS_PER_TASK = 5


@dataclass(frozen=True)
class ProbeSettings:
    """Settings for approximate search, which bounds the cost per query regardless of dimensionality.

    Besides its home cell of about ``cell_rows`` points, a query probes only the ``probes`` closest cells per split.
    Cells depend only on the points and the ``seed``, so results are independent of partitioning and session settings.
    """

    probes: int = 3
    cell_rows: int = 20_000
    seed: int = 42

    def __post_init__(self):
        if self.probes < 0 or self.cell_rows < 1:
            raise SettingsError(
                f"probes must not be negative, and cell_rows must be positive; got {self}"
            )


@dataclass(frozen=True)
class NeighbourIndex:
    """An index for finding up to ``k`` neighbours among points with a unique bigint ``id``, ``vector`` and ``tag``.

    Tags may be of any type. Point and query vectors must all be arrays, or all be packed by the same ``VectorLayout``.
    """

    points: DataFrame
    size: int
    k: int
    levels: tuple[Level, ...] = ()
    probing: ProbeSettings | None = None

    @classmethod
    def build(
        cls, points: DataFrame, k: int, probing: ProbeSettings | None = None
    ) -> NeighbourIndex:
        reduced = materialize(reduce_copies(points, k))
        return cls.of_reduced(reduced.frame, reduced.rows, k, probing)

    @classmethod
    def of_reduced(
        cls,
        points: DataFrame,
        num_points: int,
        k: int,
        probing: ProbeSettings | None = None,
    ) -> NeighbourIndex:
        """Build an index from ``num_points`` materialized ``points`` already processed by :func:`reduce_copies`."""
        cell_rows = (
            probing.cell_rows
            if probing
            else rows_per_task(points.sparkSession) // _CELLS_PER_TASK
        )
        seed = probing.seed if probing else 0
        partitioned, levels = partition_space(
            points, num_points, max(cell_rows, SAMPLES_PER_CELL, 4 * k), k, seed
        )
        return cls(partitioned, num_points, k, levels, probing)

    def search(self, queries: Materialized) -> DataFrame:
        """Add ``neighbours``, an array of ``(distance, id, tag)``, to distinct query rows with a ``vector`` column.

        Neighbours are sorted nearest first. Distances are squared and rounded to 9 decimals; the lower id breaks ties.
        """
        keys = quote_identifiers(queries.frame.columns)
        home_results = self._search_at_home(queries)
        if not self.levels:
            return home_results.select(*keys, "neighbours")
        probes = self._visitors(home_results)
        probe_results = cogroup_by_cell(
            probes,
            self.points,
            partial(search_cell, k=self.k),
            self._with_neighbours(probes),
        )
        candidates = (
            home_results.filter("size(_visits) > 0")
            .drop("_visits")
            .unionByName(probe_results.filter("size(neighbours) > 0"))
        )
        top_k = expr(
            f"slice(sort_array(flatten(collect_list(neighbours))), 1, {self.k}) as neighbours"
        )
        home_only_results = home_results.filter("size(_visits) = 0").select(
            *keys, "neighbours"
        )
        return home_only_results.unionByName(candidates.groupBy(*keys).agg(top_k))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index to a new directory. Points are clustered by cell, so small searches can skip other cells."""
        clustered = (
            self.points.repartitionByRange(CELL).sortWithinPartitions(CELL)
            if self.levels
            else self.points
        )
        clustered.write.parquet(f"{path}/points")
        for depth, level in enumerate(self.levels):
            level_df = (
                spark.createDataFrame(level) if isinstance(level, pa.Table) else level
            )
            level_df.write.parquet(f"{path}/level-{depth}")
        probing = self.probing and asdict(self.probing)
        metadata = {
            "size": self.size,
            "k": self.k,
            "levels": len(self.levels),
            "probing": probing,
        }
        files.write_json(spark, f"{path}/index.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourIndex:
        metadata = files.read_json(spark, f"{path}/index.json")
        level_dfs = [
            spark.read.parquet(f"{path}/level-{depth}")
            for depth in range(metadata["levels"])
        ]
        levels = tuple(
            level_df if depth else level_df.toArrow()
            for depth, level_df in enumerate(level_dfs)
        )
        probing = metadata["probing"] and ProbeSettings(**metadata["probing"])
        return cls(
            spark.read.parquet(f"{path}/points"),
            metadata["size"],
            metadata["k"],
            levels,
            probing,
        )

    def _search_at_home(self, queries: Materialized) -> DataFrame:
        """Search each query's home cell. If there are other cells, ``_visits`` lists the first-level ones to probe."""
        initial_bounds = dict(
            zip(SEARCH_BOUND_COLUMNS, (lit(float("inf")), lit(MAX_ID)))
        )
        query_df = queries.frame.withColumns(
            {CELL: lit(0).cast("bigint"), **initial_bounds}
        )
        if not self.levels:
            return cogroup_by_cell(
                query_df,
                self.points,
                partial(search_cell, k=self.k),
                self._with_neighbours(query_df),
                queries.rows,
            )
        for level in self.levels:
            query_df = cogroup_with_level(query_df, level, move_down)
        query_df = query_df.withColumn(HOME, col(CELL))
        search = partial(
            search_home, first_level=self.levels[0], k=self.k, most=self._probes
        )
        return materialize(
            cogroup_by_cell(
                query_df,
                self.points,
                search,
                self._with_neighbours(query_df, "_visits array<bigint>"),
            )
        ).frame

    def _visitors(self, home_results: DataFrame) -> DataFrame:
        """Return one row per query and additional cell to probe."""
        probes = home_results.withColumn(CELL, explode("_visits")).drop(
            "_visits", "neighbours"
        )
        for level in self.levels[1:]:
            probes = cogroup_with_level(
                probes, level, partial(visit_below, k=self.k, most=self._probes)
            )
        return probes

    @property
    def _probes(self) -> int | None:
        return self.probing.probes if self.probing else None

    def _with_neighbours(
        self, df: DataFrame, extra_fields_ddl: str | None = None
    ) -> StructType:
        neighbour_type = (
            StructType()
            .add("distance", "double")
            .add("id", "long")
            .add(self.points.schema["tag"])
        )
        schema = StructType(list(df.schema)).add(
            "neighbours", ArrayType(neighbour_type)
        )
        return StructType(
            [
                *schema,
                *(StructType.fromDDL(extra_fields_ddl) if extra_fields_ddl else []),
            ]
        ).toNullable()


def reduce_copies(points: DataFrame, k: int, per_tag: bool = False) -> DataFrame:
    """Keep the ``k`` lowest-id points per distinct vector, since no other duplicate can be among the ``k`` nearest.

    With ``per_tag``, the limit applies within each tag, so that a single tag's points can also be searched separately.
    """
    # Spark applies this limit in each task before the shuffle, so heavily duplicated points do not cause skew.
    # Sorting by the hash first avoids most array comparisons.
    duplicate_window = Window.partitionBy(
        xxhash64("vector"), "vector", *(["tag"] if per_tag else [])
    ).orderBy("id")
    numbered = points.select(
        "id", "vector", "tag", row_number().over(duplicate_window).alias("copy")
    )
    return numbered.filter(f"copy <= {k}").drop("copy")
