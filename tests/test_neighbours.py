import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tabwright.kernels import levels
from tabwright.kernels import neighbours as kernel
from tabwright.kernels.arrays import to_points
from tabwright.kernels.neighbours import TopKNeighbours, KDTree
from tabwright.operators import cells, rebalance
from tabwright.operators.impute_similar import ClusterImputer, NeighbourImputer
from tabwright.operators.neighbours import NeighbourIndex, ProbeSettings
from tabwright.operators.rebalance import adasyn
from tabwright.operators.vectors import VectorLayout
from tabwright.plans import cleaning, selection
from tabwright.session import ROWS_PER_TASK
from tabwright.sources.scratch import materialize
from tests import brute_force
from tests.support import matrix_frame, physical_plan, session_settings, values


def make_edge_case_points(rng: np.random.Generator, num_points: int) -> np.ndarray:
    """Generate points with tied distances, a binary feature, extreme outliers and a third of the rows identical."""
    points = np.column_stack(
        [
            rng.integers(0, 8, num_points) / 10,
            rng.normal(size=num_points).round(1),
            rng.random(num_points) < 0.2,
        ]
    )
    points[: num_points // 3] = [0.3, 0.0, 0]
    points[-3:, 1] = [1e4, -3e3, 50]
    return points


def nearest_ids(
    points: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int
) -> list[list[int]]:
    return (
        KDTree.of(points, ids)
        .search(queries, TopKNeighbours.within(len(queries), k))
        .ids[:, : len(points)]
        .tolist()
    )


def point_frame(spark, points: np.ndarray, ids: np.ndarray | None = None):
    ids = range(len(points)) if ids is None else ids.tolist()
    return spark.createDataFrame(
        zip(ids, points.tolist(), ids), "id bigint, vector array<double>, tag bigint"
    )


def search_ids(index: NeighbourIndex, queries_df) -> list[list[int]]:
    return [
        [neighbour.id for neighbour in row]
        for row in values(index.search(materialize(queries_df)), "neighbours")
    ]


def visits_per_query(index: NeighbourIndex, queries_df) -> float:
    materialized_queries = materialize(queries_df)
    return (
        index._visitors(index._search_at_home(materialized_queries)).count()
        / materialized_queries.rows
    )


@settings(deadline=None, max_examples=40, database=None)
@given(
    arrays(
        np.float64,
        st.tuples(st.integers(1, 400), st.just(3)),
        elements=st.integers(-6, 6).map(lambda n: n / 4),
        fill=st.nothing(),
    ),
    st.integers(1, 7),
)
def test_search_within_cell_matches_brute_force(points, k):
    ids = np.arange(len(points))[::-1]
    queries = np.vstack([points[:20], [[9, 9, 9], [0.125, 0, 0]]])
    actual_ids = nearest_ids(points, ids, queries, k)
    assert actual_ids == [
        brute_force.nearest(points, ids, query, k)[0].tolist() for query in queries
    ]


def test_search_distance_bound_is_inclusive():
    points = np.array([[0.0], [1.0], [-1.0], [2.0], [5.0]])
    ids = np.array([4, 3, 2, 1, 0])
    queries = np.array([[0.0], [3.5], [9.0]])
    bounds = np.array([1.0, 2.0, np.inf])
    neighbours = KDTree.of(points, ids).search(
        queries, TopKNeighbours.within(3, 4, bounds)
    )
    matches = np.nonzero(neighbours.positions >= 0)
    assert list(zip(matches[0], neighbours.ids[matches])) == [
        (0, 4),
        (0, 2),
        (0, 3),
        (2, 0),
        (2, 1),
        (2, 3),
        (2, 4),
    ]
    assert neighbours.distances[matches] == pytest.approx([0, 1, 1, 16, 49, 64, 81])


@pytest.mark.parametrize("noise", [1e-12, 1e-7, 1e-5])
def test_search_avoids_all_pairs_comparison_for_near_duplicates(noise, monkeypatch):
    pair_counts = []
    original = kernel._estimate_distances
    monkeypatch.setattr(
        kernel,
        "_estimate_distances",
        lambda a, b: pair_counts.append(len(a) * len(b)) or original(a, b),
    )
    rng = np.random.default_rng(12)
    points = np.vstack(
        [1 + noise * rng.normal(size=(20_000, 2)), rng.normal(size=(500, 2))]
    )
    ids = rng.permutation(len(points))
    actual_ids = nearest_ids(points, ids, points, 5)
    assert actual_ids[::47] == [
        brute_force.nearest(points, ids, query, 5)[0].tolist() for query in points[::47]
    ]
    assert sum(pair_counts) < 1500 * len(points)


def test_search_deduplicates_queries_by_vector_and_bound(monkeypatch):
    query_counts = []
    original = kernel._estimate_distances
    monkeypatch.setattr(
        kernel,
        "_estimate_distances",
        lambda a, b: query_counts.append(len(a)) or original(a, b),
    )
    queries = np.tile([[0.0], [9.0], [0.0]], (1000, 1))
    bounds = np.tile([np.inf, np.inf, 0.5], 1000)
    result = KDTree.of(np.arange(10.0)[:, None], np.arange(10)).search(
        queries, TopKNeighbours.within(3000, 2, bounds)
    )
    assert result.positions.tolist() == [[0, 1], [9, 8], [0, -1]] * 1000
    assert sum(query_counts) == 3


@pytest.mark.usefixtures("at_any_size")
def test_distributed_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    points = make_edge_case_points(rng, 900)
    queries = make_edge_case_points(rng, 600)
    ids = rng.permutation(900)
    index = NeighbourIndex.build(point_frame(spark, points, ids), 5)
    results = values(
        index.search(materialize(point_frame(spark, queries))), "neighbours"
    )
    for query, neighbours in zip(queries, results, strict=True):
        expected_ids, expected_distances = brute_force.nearest(points, ids, query, 5)
        assert (
            [item.id for item in neighbours]
            == [item.tag for item in neighbours]
            == expected_ids.tolist()
        )
        assert np.sqrt([item.distance for item in neighbours]) == pytest.approx(
            expected_distances, abs=1e-6
        )


def test_skewed_cell_is_processed_in_small_blocks(spark):
    large_df, small_df = (
        spark.range(size).selectExpr("id", "0L as _cell") for size in (600_000, 1)
    )
    sizes_df = cells.cogroup_by_cell(
        large_df,
        small_df,
        lambda block, _: pa.table({"id": [block.num_rows]}),
        spark.range(0).schema,
    )
    block_sizes = values(sizes_df, "id")
    assert sum(block_sizes) == 600_000 and max(block_sizes) < 52_000


def test_index_keeps_at_most_k_duplicates_per_point(spark):
    duplicates_df = spark.range(10_000).selectExpr(
        "id", "array(1.0D, 2.0D) as vector", "id as tag"
    )
    assert values(NeighbourIndex.build(duplicates_df, 3).points, "id") == [0, 1, 2]


@pytest.mark.parametrize(
    ("decks", "expected"),
    [
        ([None, None, None], "Unknown"),
        (["B", None, None], "Unknown"),
        (["B", "A", None], "A"),
        (["B", "A", "B", "Unknown"], "B"),
        (["\U0001f6a2", "～", None], "～"),
    ],
)
def test_knn_imputer_handles_few_donors(spark, decks, expected):
    df = spark.createDataFrame(
        [(id_, deck, 1.0) for id_, deck in enumerate(decks)],
        "id bigint, deck string, x double",
    )
    imputed_df = NeighbourImputer.fit(df, "deck", ["x"], "id").transform(
        df, flag="imputed"
    )
    assert values(imputed_df, "deck") == [
        expected if deck in (None, "Unknown") else deck for deck in decks
    ]
    assert values(imputed_df, "imputed") == [
        deck in (None, "Unknown") for deck in decks
    ]


def test_cluster_imputer_uses_per_cluster_mode(spark):
    rows = [
        (0.0, "B"),
        (0.1, "A"),
        (0.2, None),
        (50.0, "C"),
        (50.1, "D"),
        (50.2, "D"),
        (50.3, None),
        (99.0, None),
    ]
    df = spark.createDataFrame(
        [(id_, *row) for id_, row in enumerate(rows)],
        "id bigint, x double, deck string",
    )
    imputed_df = ClusterImputer.fit(df, "deck", ["x"], clusters=3).transform(df)
    assert values(imputed_df, "deck") == ["B", "A", "A", "C", "D", "D", "D", "Unknown"]


@pytest.mark.parametrize(("last", "expected"), [(1.0, "A"), (2.0, "Unknown")])
def test_cluster_imputer_handles_fewer_points_than_clusters(spark, last, expected):
    df = spark.createDataFrame(
        [(0, 1.0, "A"), (1, 1.0, None), (2, last, None)],
        "id bigint, x double, deck string",
    )
    assert values(ClusterImputer.fit(df, "deck", ["x"]).transform(df), "deck") == [
        "A",
        "A",
        expected,
    ]


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("minority", [0, 1])
def test_adasyn_matches_reference_algorithm(spark, minority):
    rng = np.random.default_rng(3)
    x = make_edge_case_points(rng, 500)
    y = np.where(rng.random(500) < 0.15 + 0.3 * x[:, 2], minority, 1 - minority)
    df, features = matrix_frame(spark, x, y)
    result = adasyn(df, features, "y", "id")
    synthetic = result.synthetic.toPandas()
    sample_counts, neighbours = brute_force.adasyn_sample_counts(x, y, np.arange(500))

    assert sorted(zip(synthetic.id, synthetic.copy_no)) == [
        (id_, n + 1) for id_ in sorted(sample_counts) for n in range(sample_counts[id_])
    ]
    assert all(
        row.neighbour_id in neighbours[row.id][0] for row in synthetic.itertuples()
    )
    source_points = x[synthetic.id]
    neighbour_points = x[synthetic.neighbour_id]
    np.testing.assert_array_equal(
        synthetic[features],
        source_points
        + synthetic.gap.to_numpy()[:, None] * (neighbour_points - source_points),
    )
    assert set(synthetic.y) == {minority}
    assert (
        0 <= synthetic.gap.min()
        and synthetic.gap.max() < 1
        and abs(synthetic.gap.mean() - 0.5) < 0.06
    )
    assert result.after == dict(result.rows.groupBy("y").count().collect())


@pytest.mark.parametrize(
    ("width", "numbers"), [(3, []), (3, [0, 1, 2]), (6, [1, 4]), (70, [0, 65])]
)
def test_packed_vectors_preserve_values_and_axis_order(spark, width, numbers):
    x = np.random.default_rng(15).integers(0, 2, (20, width)).astype(float)
    x[-1, numbers] = 0.5
    df, features = matrix_frame(spark, x, np.zeros(20))
    layout = VectorLayout.fit(df, features)
    packed_df = materialize(
        df.select("id", layout.pack(features).alias("vector"))
    ).frame.orderBy("id")
    assert layout.flags == sum(
        1 << axis for axis in range(min(width, 63)) if axis not in numbers
    )
    assert VectorLayout.of(packed_df.first().vector) == layout
    np.testing.assert_array_equal(to_points(packed_df.toArrow()["vector"]), x)
    np.testing.assert_array_equal(
        packed_df.selectExpr(*layout.axes_sql("vector")).collect(), x
    )
    bounds = (
        packed_df.where("id >= 18")
        .selectExpr(*layout.box_sql("vector"))
        .toArrow()
        .columns
    )
    np.testing.assert_array_equal(
        np.vstack(list(map(to_points, bounds))),
        [x[18:].min(axis=0), x[18:].max(axis=0)],
    )


def test_adasyn_search_uses_bit_packed_indicators(spark, monkeypatch):
    captured_dfs = []
    original = rebalance.reduce_copies
    monkeypatch.setattr(
        rebalance,
        "reduce_copies",
        lambda df, *args, **kwargs: captured_dfs.append(df)
        or original(df, *args, **kwargs),
    )
    rng = np.random.default_rng(16)
    x = np.column_stack([rng.normal(size=100), rng.random((100, 30)) < 0.2])
    y = rng.random(100) < 0.3
    df, features = matrix_frame(spark, x, y)
    sample_counts, _ = brute_force.adasyn_sample_counts(
        x, y.astype(int), np.arange(100)
    )
    actual_counts = dict(
        adasyn(df, features, "y", "id").synthetic.groupBy("id").count().collect()
    )
    assert actual_counts == {
        id_: count for id_, count in sample_counts.items() if count
    }
    assert captured_dfs[0].toArrow()["vector"].nbytes < x.nbytes / 4


def test_adasyn_depends_on_seed_but_not_partitioning(spark):
    rng = np.random.default_rng(4)
    df, features = matrix_frame(spark, rng.normal(size=(120, 2)), rng.random(120) < 0.3)

    def collect_samples(input_df, seed):
        return sorted(
            adasyn(input_df, features, "y", "id", seed=seed).synthetic.collect()
        )

    assert (
        collect_samples(df, 1)
        == collect_samples(df.orderBy(desc("id")).coalesce(1), 1)
        != collect_samples(df, 2)
    )


@pytest.mark.parametrize(
    "labels",
    [[0, 1] * 10, [0] * 15 + [1] * 5, [0] * 20, [0] * 12 + [1] * 8],
    ids=["balanced", "tiny minority", "one class", "far apart"],
)
def test_adasyn_is_noop_for_balanced_or_degenerate_data(spark, labels):
    y = np.array(labels)
    df, features = matrix_frame(spark, (100.0 * y + np.arange(20))[:, None], y)
    result = adasyn(df, features, "y", "id")
    assert result.before == result.after
    assert values(result.rows, "copy_no") == [0] * 20


@pytest.mark.usefixtures("as_if_large")
def test_oversized_cells_are_subdivided_and_reloaded_index_is_exact(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(cells, "_CELLS_PER_CUT", 2)
    rng = np.random.default_rng(11)
    points = rng.normal(size=(1200, 3)).round(1)
    queries = make_edge_case_points(rng, 200)
    index = NeighbourIndex.build(point_frame(spark, points), 5)
    assert (
        len(index.levels) > 1
        and index.points.groupBy("_cell").count().agg(F.max("count")).first()[0] <= 120
    )
    index.save(spark, str(tmp_path))
    loaded_index = NeighbourIndex.load(spark, str(tmp_path))
    expected_ids = [
        brute_force.nearest(points, np.arange(1200), query, 5)[0].tolist()
        for query in queries
    ]
    assert search_ids(loaded_index, point_frame(spark, queries)) == expected_ids
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        assert "In(_cell" in physical_plan(
            loaded_index.search(materialize(point_frame(spark, queries[-40:])))
        )


@pytest.mark.parametrize("spread", [1.0, 1e-8], ids=["scattered", "nearly equal"])
def test_cell_visits_per_query_stay_bounded_as_index_grows_tenfold(
    spark, monkeypatch, spread
):
    monkeypatch.setattr(cells, "_CELLS_PER_CUT", 16)
    points_df = point_frame(
        spark, spread * np.random.default_rng(13).random((30_000, 2))
    )
    with session_settings(spark, {ROWS_PER_TASK: 1000}):
        indexes = [
            NeighbourIndex.build(points_df.where(f"id < {size}"), 5)
            for size in (3000, 30_000)
        ]
        visits_small, visits_large = (
            visits_per_query(index, points_df.where("id < 1000")) for index in indexes
        )
    assert (
        [len(index.levels) for index in indexes] == [1, 2]
        and visits_large < 1.6 * visits_small
        and visits_large <= 5
    )


@pytest.mark.parametrize(("last", "visits"), [(9.9, [3]), (5.0, [])])
def test_only_boundary_queries_search_representatives_of_other_cells(
    monkeypatch, last, visits
):
    query_counts, original = [], KDTree.search
    monkeypatch.setattr(
        KDTree,
        "search",
        lambda tree, x, top_k: query_counts.append(len(x)) or original(tree, x, top_k),
    )
    lower, upper = [[0.0], [10.0]], [[9.0], [19.0]]
    representatives = pa.StructArray.from_arrays(
        [[0, 10], lower, lower, upper], ["id", "vector", "low", "high"]
    )
    tree_splits = {
        "axes": [[0, -1, -1]],
        "places": [[9.95, 0, 0]],
        "children": [[1, 0, 0]],
    }
    level = pa.table(
        {
            levels.CELL: [0],
            **tree_splits,
            "delegates": pa.ListArray.from_arrays([0, 2], representatives),
        }
    )
    points = pa.table(
        {"id": range(10), "vector": [[float(x)] for x in range(10)], "tag": range(10)}
    )
    unbounded_fields = {
        levels.HOME: 2,
        **dict(zip(levels.SEARCH_BOUND_COLUMNS, (np.inf, kernel.MAX_ID))),
    }
    queries = pa.Table.from_pylist(
        [{"vector": [x], **unbounded_fields} for x in (1.2, 2.2, 3.2, last)]
    )
    assert levels.search_home(queries, points, level, 1, None)[
        "_visits"
    ].to_pylist() == [[], [], [], visits]
    assert query_counts == [4, len(visits)]


def test_probing_limits_cell_visits_in_high_dimensions(spark):
    points = np.random.default_rng(14).normal(size=(4000, 25))
    points_df = point_frame(spark, points)
    index = NeighbourIndex.build(points_df, 6, ProbeSettings(probes=3, cell_rows=200))
    assert visits_per_query(index, points_df.where("id < 200")) == 3
    kth_ids = [ids[-1] for ids in search_ids(index, points_df.where("id < 200"))]
    exact_distances = [
        brute_force.nearest(points, np.arange(4000), query, 6)[1][-1]
        for query in points[:200]
    ]
    assert (
        np.mean(
            np.linalg.norm(points[kth_ids] - points[:200], axis=1)
            <= 1.2 * np.array(exact_distances)
        )
        > 0.95
    )


@pytest.mark.parametrize(
    ("job", "table", "options"),
    [
        (selection.approx_adasyn, "feature_rows", {"probes": 1, "cell_rows": 300}),
        (cleaning.approx_impute_knn, "split_passengers", {}),
    ],
    ids=["adasyn", "impute"],
)
def test_approx_jobs_are_independent_of_task_size_and_data_layout(
    spark, tables, tmp_path, job, table, options
):
    spark.read.parquet(f"{tables}/{table}.parquet").repartition(3).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )
    expected = sorted(job(spark, tables, **options).collect())
    other_session = spark.newSession()
    other_session.conf.set(ROWS_PER_TASK, 2000)
    other_session.conf.set("spark.sql.shuffle.partitions", 7)
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert sorted(job(other_session, str(tmp_path), **options).collect()) == expected
