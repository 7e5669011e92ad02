import numpy as np
import pandas as pd
import pytest

from tabwright.llm import graph_index, jobs
from tabwright.llm.graph_index import GraphIndex
from tabwright.llm.kernels.graph import build_graph
from tests.llm.corpus import read_pandas_table, with_conflicting_columns


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def recall_at_k(results: pd.DataFrame, vectors: np.ndarray, k: int) -> float:
    """Return the mean recall@k, asserting that each query's scores are exact and correctly ranked."""
    recalls = []
    for query_id, matches in results.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert matches["rank"].tolist() == list(range(1, k + 1))
        np.testing.assert_allclose(matches.score, scores[matches.id], rtol=1e-12)
        assert (
            matches.id.tolist()
            == matches.sort_values(["score", "id"], ascending=[False, True]).id.tolist()
        )
        recalls.append(
            np.isin(np.argsort(-scores, kind="stable")[:k], matches.id).mean()
        )
    return np.mean(recalls)


def make_edge_case_vectors(kind: str, rng: np.random.Generator) -> np.ndarray:
    vectors = rng.normal(size=(3000, 32))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    elif kind == "far clusters":
        vectors += 20 * rng.normal(size=(60, 32))[rng.integers(0, 60, 3000)]
    elif kind == "copies":
        vectors[:1000] = vectors[0]
        vectors[1000:1800] = vectors[1000] + 0.01 * rng.normal(size=(800, 32))
    return vectors


@pytest.mark.parametrize(
    "kind", ["uniform", "uneven lengths", "far clusters", "copies"]
)
def test_recall_against_brute_force(spark, kind, monkeypatch):
    monkeypatch.setattr(graph_index, "_QUERIES_PER_BLOCK", 100)
    vectors = make_edge_case_vectors(kind, np.random.default_rng(0))
    df = embeddings(spark, enumerate(vectors.tolist()))
    results = GraphIndex.build(df).search(df.where("vec_id % 20 = 0"), 10).toPandas()
    assert (
        results.query_id.nunique() == 150 and recall_at_k(results, vectors, 10) >= 0.95
    )


def test_beam_width_increases_to_meet_target_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(1400, 48))
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = GraphIndex.build(df, degree=6, beam=12)
    queries_df = df.where("vec_id < 200")
    narrow, widened = (
        index.search(queries_df, 5, beam=1, recall=target).toPandas()
        for target in (0, 0.95)
    )
    assert (
        recall_at_k(narrow, vectors, 5) < 0.7
        and recall_at_k(widened, vectors, 5) >= 0.9
    )


def test_pruning_preserves_edge_diversity_and_reachability():
    collinear_points = np.arange(1.0, 101)[:, None]
    strict, relaxed = (
        build_graph(collinear_points, 16, 32, relaxation, seed=0)
        for relaxation in (1.0, 2.0)
    )
    assert (strict.edges < 100).sum() < 0.7 * (relaxed.edges < 100).sum()
    sparse = build_graph(
        np.random.default_rng(2).normal(size=(500, 16)), 1, 2, 1.0, seed=0
    )
    assert sorted(sparse.search(sparse.points[:1], 500)[0]) == list(range(500))


def test_handles_invalid_vectors_ties_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (1, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (4, [-1e300, 1.0]),
    ]
    df = embeddings(
        spark,
        [
            *valid_rows,
            *enumerate(invalid_vectors, 10),
            (None, [9.0, 9.0]),
            (20, [1.0, 1.0, 1.0]),
        ],
    )
    df = with_conflicting_columns(df, "id vector shard block rank score query_id")
    results_df = GraphIndex.build(df).search(df.where("vec_id not in (2, 3, 4)"), 20)
    assert sorted(map(tuple, results_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
        (0, 4, 4, -1e300),
        (1, 1, 2, 4.0),
        (1, 2, 3, 4.0),
        (1, 3, 0, 2.0),
        (1, 4, 4, -2e300),
    ]


def test_empty_index_or_no_queries(spark):
    empty_df = embeddings(spark, [])
    one_row_df = embeddings(spark, [(1, [1.0])])
    for indexed_df, queries_df in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert GraphIndex.build(indexed_df).search(queries_df, 3).collect() == []


def test_persisted_index_contains_all_rows_and_matches_job_output(
    spark, small_tables, tmp_path
):
    df = spark.read.parquet(f"{small_tables}/embeddings.parquet")
    GraphIndex.build(df.repartition(5)).nodes.write.parquet(f"{tmp_path}/index")
    index = GraphIndex(spark.read.parquet(f"{tmp_path}/index"))
    assert index.nodes.selectExpr("explode(ids)").distinct().count() == df.count()
    results_df = index.search(df.where("vec_id % 20 = 0"), 20)
    assert sorted(results_df.collect()) == sorted(
        jobs.search_embeddings(spark, small_tables).collect()
    )
    vectors = np.vstack(read_pandas_table(small_tables, "embeddings").embedding).astype(
        float
    )
    assert recall_at_k(results_df.toPandas(), vectors, 20) >= 0.95
