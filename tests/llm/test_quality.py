import numpy as np
import pytest

from tabwright.llm import jobs
from tabwright.llm.kernels.signals import SIGNALS
from tabwright.llm.quality import (
    RULES,
    QualityModel,
    Rule,
    drop_low_quality,
    estimate_accuracies,
    with_signals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_pandas_table,
    with_conflicting_columns,
)


def make_corrupted_texts(text: str) -> list[str]:
    """Return deliberately corrupted variants of a text as synthetic test data."""
    words = text.split()
    return [
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word} " * 5 for word in words[:30]),
        " ".join(str(1000 + i) for i in range(80)),
    ]


def test_estimates_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.6])
    true_labels = np.where(rng.random(200_000) < 0.7, 1, -1)
    votes = (
        np.where(rng.random((len(true_labels), 5)) < accuracies, 1, -1)
        * true_labels[:, None]
    )
    votes *= rng.random(votes.shape) < [0.4, 0.9, 0.6, 1.0, 0.8]
    estimated, class_prior = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(
        accuracies, abs=0.01
    ) and class_prior == pytest.approx(0.7, abs=0.01)


def test_quality_is_posterior_probability_given_rule_votes(spark):
    model = QualityModel(
        (Rule("a", bad="x < 0", good="x > 0"), Rule("b", bad="y < 0")),
        (0.9, 0.6),
        good_share=0.5,
    )
    signals = spark.createDataFrame(
        [(0, 1, -1), (1, 0, 0), (2, -1, -1), (3, None, None)],
        "doc_id int, x int, y int",
    )
    scored = collect_sorted_by_id(model.judge(signals, floor="false"))
    assert [row.quality for row in scored] == pytest.approx(
        [0.36 / 0.42, 0.5, 0.04 / 0.58, 0.5]
    )
    assert [row.kept for row in scored] == [True, True, False, True]


def test_signals_match_hand_computed_values(spark):
    text = "The the cat sat.\nWOW!! 12 # é\n\nThe the cat sat.\nno no"
    (row,) = with_signals(documents(spark, [text])).select(*SIGNALS).collect()
    assert row.asDict() == {
        "n_words": 14,
        "word_chars": 39,
        "n_symbols": 1,
        "n_dup_lines": 1,
        "n_repeat_words": 0,
        "n_lines": 4,
        "n_sentence_lines": 2,
        "n_distinct_words": 9,
        "n_doubled_words": 1,
        "n_plain_words": 11,
        "n_stop_words": 6,
        "n_capital_words": 1,
        "n_letterless_words": 2,
        "n_punctuation": 5,
        "n_exclamations": 2,
    }


def test_drops_corrupted_texts_but_tolerates_one_failed_rule(spark):
    rng = np.random.default_rng(1)
    clean_texts = [
        prose(rng, n_words) for n_words in [*rng.integers(30, 400, 60), 100_000]
    ]
    duplicate_lines_text = "\n".join(
        f"{prose(rng, 24)}\nAnd so it was." for _ in range(8)
    )
    corrupted_texts = [
        text for source in clean_texts[:3] for text in make_corrupted_texts(source)
    ]
    docs = documents(
        spark,
        [*clean_texts, duplicate_lines_text, *corrupted_texts, None, "", "Too short."],
    )
    docs = with_conflicting_columns(docs, "row kept quality n_words fields below_floor")
    filtered_df = drop_low_quality(docs.union(docs.where("doc_id = 0")))
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.n_words) for row in collect_sorted_by_id(filtered_df)] == [
        (doc_id, "theirs") for doc_id in [0, *range(len(clean_texts) + 1)]
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = np.random.default_rng(2)
    assert (
        drop_low_quality(documents(spark, [prose(rng, 60) for _ in range(40)])).count()
        == 40
    )


def test_handles_edge_case_texts_and_empty_input(spark):
    assert drop_low_quality(documents(spark, EDGE_CASE_TEXTS)).collect() == []
    assert drop_low_quality(documents(spark, [])).collect() == []
    assert QualityModel.fit(with_signals(documents(spark, []))) == QualityModel(
        RULES, (0.8,) * len(RULES), 0.5
    )


def test_predictions_match_unseen_labels(spark, tables):
    scored = (
        jobs.judge_quality(spark, tables)
        .where("not base_failed")
        .toPandas()
        .set_index("doc_id")
    )
    labelled = scored[["kept"]].join(read_pandas_table(tables, "labels"), how="inner")
    assert (labelled.kept == labelled.quality).mean() > 0.99
