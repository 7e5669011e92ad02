import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from tabwright.errors import SettingsError
from tabwright.llm import jobs
from tabwright.llm.kernels.bilinear import LogBilinear, build_context_windows
from tabwright.llm.language_model import ModelSettings, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_sorted_by_id,
    documents,
    prose,
    with_conflicting_columns,
)

SMALL_SETTINGS = ModelSettings(
    symbols=64, dimensions=8, context=2, shard_tokens=6000, rounds=3
)


def make_random_model(rng: np.random.Generator) -> LogBilinear:
    model = LogBilinear(
        rng.random(16) * (np.arange(16) < 11), dimensions=3, context=2, seed=0
    )
    model.state[0] = rng.normal(size=model.state.shape[1])
    return model


def make_sequential_texts(rng: np.random.Generator, count: int) -> list[str]:
    """Generate texts over a 60-word vocabulary in which each word always has the same successor."""
    return [
        " ".join(f"w{(start + step) % 60}" for step in range(60))
        for start in rng.integers(0, 60, count)
    ]


def test_probabilities_sum_to_one_for_any_context():
    model = make_random_model(np.random.default_rng(0))
    for context in ([0, 0], [3, 9], [10, 1]):
        log_probs = model.log_probabilities(
            np.repeat(np.array(context)[:, None], 16, axis=1), np.arange(16)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences_of_nce_objective():
    rng = np.random.default_rng(1)
    model = make_random_model(rng)
    symbols = rng.integers(0, 11, 8)
    noise = rng.integers(0, 11, (2, 5))
    contexts = build_context_windows(symbols, np.array([5, 3]), 2)

    def nce_objective(params: np.ndarray) -> float:
        inputs, weights, rows, outputs = model._parts(params)
        total = 0.0
        for position, symbol in enumerate(symbols):
            predicted = (inputs[contexts[:, position]] * weights).sum(axis=0)
            for vectors, width in ((outputs, 1), (rows, 4)):
                odds = np.exp(vectors @ predicted) / 5
                total -= (
                    math.log1p(1 / odds[symbol // width])
                    + np.log1p(odds[noise[position // 4] // width]).sum()
                )
        return total

    base_params = model.state[0].astype(float)
    deltas = 1e-5 * np.eye(model.state.shape[1])
    numerical_gradient = [
        (nce_objective(base_params + delta) - nce_objective(base_params - delta)) / 2e-5
        for delta in deltas
    ]
    assert model.gradient(contexts, symbols, noise) == pytest.approx(
        numerical_gradient, abs=1e-3
    )


def test_learns_word_order_from_training_rows_only(spark):
    rng = np.random.default_rng(2)
    ordered, *train_texts = make_sequential_texts(rng, 601)
    shuffled = " ".join(rng.permutation(ordered.split()))
    train_filter = col("doc_id") >= 2
    scored = collect_sorted_by_id(
        score_documents(
            documents(spark, [ordered, shuffled, *train_texts]),
            train_filter,
            SMALL_SETTINGS,
        )
    )
    assert scored[0].unigram_score == pytest.approx(scored[1].unigram_score)
    assert (
        scored[0].score
        > 0.8 * scored[0].unigram_score
        > scored[1].unigram_score
        > scored[1].score
    )

    changed_holdout_df = documents(
        spark, [ordered, prose(rng, 5000), *train_texts]
    ).repartition(7)
    rescored = collect_sorted_by_id(
        score_documents(changed_holdout_df, train_filter, SMALL_SETTINGS)
    )
    assert [row.score for row in rescored[2:]] == pytest.approx(
        [row.score for row in scored[2:]], rel=1e-6
    )


def test_handles_edge_case_texts_duplicates_null_ids_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, prose(np.random.default_rng(3), 80_000)]
    docs = documents(spark, texts).withColumn("doc_id", nullif("doc_id", lit(0)))
    docs = with_conflicting_columns(
        docs.union(docs), "id key learned score symbols block word count"
    )
    scored = collect_sorted_by_id(
        score_documents(docs, col("doc_id") % 2 == 0, ModelSettings(symbols=64))
    )
    assert [row.n_tokens for row in scored[::2]] == [
        len(WORD.findall(text or "")) + 1 for text in texts
    ]
    assert [row.score for row in scored[::2]] == pytest.approx(
        [row.score for row in scored[1::2]]
    )
    assert not scored[0].learned and all(-math.inf < row.score < 0 for row in scored)
    assert scored[0].train_tokens == sum(row.n_tokens for row in scored if row.learned)


def test_empty_training_set_empty_input_and_invalid_settings(spark):
    (row,) = score_documents(
        documents(spark, ["two words"]), lit(False), SMALL_SETTINGS
    ).collect()
    assert (
        row.n_tokens,
        row.n_known,
        row.train_tokens,
        row.unigram_score,
        row.score,
    ) == (3, 0, 0, 0, 0)
    assert (
        score_documents(documents(spark, []), lit(True), SMALL_SETTINGS).collect() == []
    )
    with pytest.raises(SettingsError):
        ModelSettings(symbols=1000)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, tables):
    held_out = jobs.score_language(spark, tables).where("held_out").toPandas()
    assert held_out.score.sum() > 0.95 * held_out.base_score.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.9
