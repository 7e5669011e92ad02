import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tabwright.llm import jobs
from tabwright.llm.kernels.postings import BlockMaxIndex, KnnClassifier
from tabwright.llm.kernels.runs import lengths_to_run_ids
from tabwright.llm.kernels.terms import SparseVectors, count_terms
from tabwright.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_pandas_table,
    with_conflicting_columns,
)

# These insults are synthetic test data.
INSULTS = ["grumblewart", "snotgoblin", "blörg", "muckraven", "dreckling", "fustwit"]


def to_sparse(matrix: np.ndarray) -> SparseVectors:
    return SparseVectors.summed(*np.nonzero(matrix), matrix[matrix > 0], len(matrix))


def to_dense(vectors: SparseVectors, n_terms: int) -> np.ndarray:
    matrix = np.zeros((len(vectors.lengths), n_terms))
    matrix[lengths_to_run_ids(vectors.lengths), vectors.terms] = vectors.values
    return matrix


def insulting(random: np.random.Generator, words: int) -> str:
    return f"{prose(random, words)} {' '.join(random.choice(INSULTS, 2 + words // 50))}"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels for 400 texts (every eighth is toxic) and 200 near-duplicates of one toxic text."""
    random = np.random.default_rng(0)
    texts = [
        (prose if i % 8 else insulting)(random, random.integers(20, 200))
        for i in range(400)
    ]
    docs = documents(spark, [*texts, *(f"{texts[0]} copy{i}" for i in range(200))])
    return docs, docs.selectExpr(
        "doc_id", "int(doc_id % 8 = 0 or doc_id >= 400) as toxic"
    )


@pytest.fixture(scope="module")
def model(labelled) -> ToxicityModel:
    return ToxicityModel.fit(*labelled)


def test_block_max_search_matches_brute_force_and_skips_blocks(monkeypatch):
    random = np.random.default_rng(1)
    vectors, queries = (
        to_sparse(
            random.integers(1, 9, (count, 40)) * (random.random((count, 40)) < 0.06)
        ).tf_idf(1 + random.random(40))
        for count in (6000, 200)
    )
    vectors, _ = vectors.distinct()
    index = BlockMaxIndex(vectors, 40)
    scored_block_counts = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda query_batch, blocks: scored_block_counts.append(len(blocks))
        or original_score(query_batch, blocks),
    )
    neighbor_ids, cosines = index.nearest(queries, 5)
    dot_products = to_dense(queries, 40) @ to_dense(vectors, 40).T
    np.testing.assert_allclose(
        cosines, -np.sort(-dot_products, axis=1)[:, :5], atol=1e-12
    )
    np.testing.assert_allclose(
        np.take_along_axis(dot_products, neighbor_ids, axis=1) * (neighbor_ids >= 0),
        cosines,
        atol=1e-12,
    )
    assert sum(scored_block_counts) < 0.8 * 200 * index.blocks


def test_votes_are_distance_weighted_and_duplicate_examples_share_rank():
    counts = np.array([[1, 0], [1, 0], [1, 1], [0, 1]])
    classifier = KnnClassifier(to_sparse(counts), np.array([1, 0, 1, 1]), np.ones(2))
    near_weight = 1 / 0.1
    far_weight = 1 / (1.1 - 0.5**0.5)
    queries = to_sparse(np.array([[1, 0], [0, 0]]))
    assert classifier.vote(queries, 4).share == pytest.approx(
        [(near_weight + far_weight) / (2 * near_weight + far_weight), 0]
    )
    assert classifier.vote(queries, 1).share == pytest.approx([0.5, 0])


def test_term_counts_ignore_case_and_punctuation():
    counts = count_terms(
        pa.array(["«BLÖRG», blörg…x—y", "", "¡a-b!"]), pa.array(["a", "blörg"])
    )
    assert to_dense(counts, 3).tolist() == [[0, 2, 2], [0, 0, 0], [1, 0, 1]]


def test_near_duplicates_do_not_create_spurious_markers(model):
    assert (
        set(INSULTS) <= set(model.markers.to_pylist())
        and len(model.markers) < len(INSULTS) + 15
    )
    assert len(model.example_ids) < 410


def test_classifies_unseen_texts_and_returns_evidence(spark, labelled, model):
    random = np.random.default_rng(2)
    texts = [
        (prose if i % 2 else insulting)(random, words)
        for i, words in enumerate([10, 80, 300] * 20)
    ]
    scored = collect_sorted_by_id(model.score(documents(spark, texts)))
    assert [row.score >= 0.5 for row in scored] == [True, False] * 30
    nearest = scored[0].evidence[0]
    labels = dict(labelled[1].collect())
    assert (
        set(scored[0].markers) & set(INSULTS)
        and labels[nearest.example] == nearest.toxic == 1
    )
    cosines = [neighbor.cosine for neighbor in scored[0].evidence]
    assert cosines == sorted(cosines, reverse=True) and 0 < cosines[-1]


def test_handles_edge_case_and_long_texts_duplicates_and_conflicting_columns(
    spark, model
):
    text_with_toxic_suffix = "calm " * 300_000 + " ".join(INSULTS * 200)
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, text_with_toxic_suffix]),
        "score markers fields toxic",
    )
    filtered_df = model.drop_toxic(docs.union(docs))
    assert filtered_df.columns == docs.columns
    assert [
        (row.doc_id, row.score) for row in collect_sorted_by_id(filtered_df)[::2]
    ] == [(doc_id, "theirs") for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert (
        collect_sorted_by_id(model.score(docs))[0].evidence == []
        and model.score(docs.limit(0)).collect() == []
    )


def test_ids_partitioning_and_invalid_labels_do_not_change_scores(
    spark, labelled, model
):
    docs, labels = (
        df.withColumn("doc_id", -col("doc_id")).repartition(5) for df in labelled
    )
    invalid_labels = spark.createDataFrame(
        [(None, 1), (-1, None), (-2, 9), (5000, 1), (-8, 0)], labels.schema.toNullable()
    )
    refitted_model = ToxicityModel.fit(
        with_conflicting_columns(docs, "id toxic key row terms"),
        labels.union(invalid_labels),
    )
    original_scores, refitted_scores = (
        [row.score for row in collect_sorted_by_id(fitted.score(labelled[0]))]
        for fitted in (model, refitted_model)
    )
    assert original_scores == pytest.approx(refitted_scores)


def test_fit_respects_max_examples(labelled):
    assert len(ToxicityModel.fit(*labelled, max_examples=50).example_ids) <= 50


@pytest.mark.parametrize(
    "usable", ["false", "toxic = 0"], ids=["no labels", "one class"]
)
def test_keeps_all_documents_when_trained_without_toxic_examples(labelled, usable):
    docs, labels = labelled
    assert (
        ToxicityModel.fit(docs, labels.where(usable)).drop_toxic(docs).count()
        == docs.count()
    )


def test_held_out_recall_precision_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = (
        jobs.score_toxicity(spark, data_dir)
        .where("held_out")
        .toPandas()
        .set_index("doc_id")
    )
    held_out = scored.join(read_pandas_table(data_dir, "labels"), how="inner")
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives / held_out.toxic.sum() > 0.85
        and true_positives / held_out.predicted.sum() > 0.95
    )
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.015)
