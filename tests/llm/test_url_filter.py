import numpy as np
import pytest
from pyspark.sql.functions import col

from tabwright.errors import SettingsError
from tabwright.llm import url_filter
from tabwright.llm.jobs import URL_RULES
from tabwright.llm.url_filter import (
    UrlClassifier,
    UrlRule,
    classify_urls,
    get_seed_labels,
)
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns
from tests.support import physical_plan


@pytest.fixture(scope="module")
def classifier(spark) -> UrlClassifier:
    return UrlClassifier.fit(get_seed_labels(spark))


def pages(spark, urls):
    """Create a DataFrame of URLs with sequential IDs. All URLs in these tests are synthetic."""
    return spark.createDataFrame(list(enumerate(urls)), "doc_id bigint, url string")


def test_logistic_regression_matches_newtons_method():
    rng = np.random.default_rng(0)
    x = rng.random((80, 6))
    y = rng.random(80) < x[:, 0]
    expected = np.zeros(6)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-x @ expected))
        hessian = (x.T * probs * (1 - probs)) @ x / 80 + 0.01 * np.eye(6)
        expected -= np.linalg.solve(hessian, x.T @ (probs - y) / 80 + 0.01 * expected)
    assert url_filter._fit_logistic_regression(
        *np.nonzero(x), x.ravel(), y, 0.01
    ) == pytest.approx(expected, abs=1e-3)


def test_classifies_unseen_hosts_by_url_keywords(spark):
    rng = np.random.default_rng(1)
    topics = [
        ["garden", "library", "recipes", "physics"],
        ["casino", "pills", "jackpot", "warez"],
    ]
    rows = []
    for i in range(600):
        topic = rng.choice(topics[i % 2])
        filler = "".join(rng.choice(list("bcdfghklmn"), 6))
        host, path = (
            (f"{filler}{topic}", i) if rng.random() < 0.5 else (filler, f"{topic}/{i}")
        )
        rows.append((f"https://{host}.example.com/{path}", i % 2))
    train_df, held_out_df = (
        spark.createDataFrame(split, "url string, blocked int")
        for split in (rows[:300], rows[300:])
    )
    classified = classify_urls(held_out_df, UrlClassifier.fit(train_df))
    assert classified.filter("(verdict = 'block') = (blocked = 1)").count() >= 294


def test_applies_longest_matching_rule_and_falls_back_to_classifier(spark, classifier):
    cases = [
        ("https://WWW.Example.NET/en/casino", "example.net/en/", "allow"),
        ("https://example.net/EN/1", "net/", "block"),
        ("https://notexample.net/en/1", "net/", "block"),
        ("https://library.example.com/de/1?x=1", "example.com/de/", "block"),
        ("https://casino.example.org/fr/#top", "org/fr/", "allow"),
        ("https://library.example.net?to=/en/", None, "allow"),
        ("https://town-library.example.org/history", None, "allow"),
        ("https://mega-casino-slots.example.org/bonus", None, "block"),
    ]
    classified = classify_urls(
        pages(spark, [url for url, _, _ in cases]), classifier, URL_RULES
    )
    assert [
        (row.url, row.rule, row.verdict) for row in collect_sorted_by_id(classified)
    ] == cases
    assert "Exchange" not in physical_plan(classified)


def test_first_rule_takes_precedence_on_length_tie(spark, classifier):
    rules = [UrlRule("a.org", "/", "block"), UrlRule("org", "/b/", "allow")]
    assert (
        classify_urls(pages(spark, ["x://a.org/b/"]), classifier, rules).first().verdict
        == "block"
    )
    with pytest.raises(SettingsError):
        UrlRule("org", "/", "maybe")


def test_handles_edge_case_urls_duplicates_and_conflicting_columns(spark, classifier):
    urls = [None, "", "example.net/", "x://", "x://é.example.org/" + "漢" * 200_000]
    pages_df = with_conflicting_columns(
        pages(spark, urls), "host path rule verdict other"
    )
    classified = collect_sorted_by_id(
        classify_urls(pages_df.union(pages_df), classifier, URL_RULES)
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in classified[:8]] == [
        ("", "", None, "allow")
    ] * 8
    assert (
        classified[8] == classified[9]
        and len(classified[9].path) == 200_001
        and classified[9].other == "theirs"
    )
    assert classify_urls(pages_df.limit(0), classifier).collect() == []


def test_fit_ignores_invalid_and_duplicate_labels(spark, classifier):
    invalid_labels = spark.createDataFrame(
        [(None, 1), ("x://a/", None), ("x://b/", 7)], "url string, blocked int"
    )
    labels = get_seed_labels(spark)
    np.testing.assert_array_equal(
        UrlClassifier.fit(labels.union(invalid_labels).union(labels)).weights,
        classifier.weights,
    )
    untrained_predictions = classify_urls(labels, UrlClassifier.fit(invalid_labels))
    assert untrained_predictions.filter(
        (col("block_probability") != 0.5) | (col("verdict") != "allow")
    ).isEmpty()
