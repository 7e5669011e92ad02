"""Tests of the approximate jobs against exact results on edge-case tables."""

import pandas as pd
import pytest

from tabwright.plans import evaluation, exploration, splits
from tests import brute_force


@pytest.fixture(scope="module")
def sheet(awkward_tables) -> pd.DataFrame:
    return pd.read_parquet(f"{awkward_tables}/passengers.parquet")


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, awkward_tables, sheet
):
    actual = exploration.approx_quantiles(spark, awkward_tables).collect()
    assert len(actual) == 20
    for row in actual:
        non_null = sheet[row.column_name].dropna()
        rank = row.percent / 100 * row.n
        assert row.n == len(non_null) and (non_null == row.value).any()
        assert (
            (non_null < row.value).sum() - 1
            <= rank
            <= (non_null <= row.value).sum() + 1
        )


def test_approx_distinct_counts_are_exact_at_low_cardinality(
    spark, awkward_tables, sheet
):
    actual = exploration.approx_distinct_counts(spark, awkward_tables).collect()
    assert len(actual) == 7
    for column, n, n_distinct in actual:
        assert (n, n_distinct) == (sheet[column].count(), sheet[column].nunique())


def test_approx_frequent_values_include_frequent_and_exclude_rare(
    spark, awkward_tables, sheet
):
    actual = exploration.approx_frequent_values(spark, awkward_tables).collect()
    for column in ("home_dest", "ticket"):
        estimates = {
            row.value: row.n_estimate for row in actual if row.column_name == column
        }
        counts = sheet[column].value_counts()
        n = sheet[column].count()
        assert (
            set(counts.index[counts >= 0.01 * n])
            <= set(estimates)
            <= set(counts.index[counts >= 0.005 * n])
        )
        assert estimates == pytest.approx(
            counts[list(estimates)].to_dict(), abs=0.001 * n
        )


def test_approx_roc_auc_is_within_error_bound(spark, awkward_tables):
    scores = pd.read_parquet(f"{awkward_tables}/model_scores.parquet").dropna(
        subset=["survived", "score"]
    )
    groups = scores.groupby(["run_id", "split"])
    actual = evaluation.approx_roc_auc(spark, awkward_tables).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        y, score = (
            groups.get_group((row.run_id, row.split))[["survived", "score"]]
            .to_numpy()
            .T
        )
        assert (row.n_pos, row.n_neg) == ((y == 1).sum(), (y == 0).sum())
        assert row.auc == (
            pytest.approx(brute_force.auc(y, score), abs=0.0014)
            if row.n_pos and row.n_neg
            else None
        )


@pytest.mark.usefixtures("at_any_size")
def test_normality_statistic_matches_brute_force_shapiro_wilk(spark, awkward_tables):
    pdf = pd.read_parquet(f"{awkward_tables}/split_passengers.parquet")
    train = pdf.assign(
        ticket_count=pdf.ticket.map(pdf.ticket.value_counts()).fillna(1)
    )[pdf.split == "train"]
    actual = splits.normality_test(spark, awkward_tables).collect()
    assert len(actual) == 6
    for row in actual:
        assert row.w == pytest.approx(
            brute_force.shapiro_wilk(train[row.feature].dropna().to_numpy()), abs=1e-7
        )
