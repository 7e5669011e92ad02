"""Check that physical plans avoid unnecessary shuffles, unused columns and Python UDFs in row-wise jobs."""

import re

import pytest

from tabwright.plans import (
    cleaning,
    evaluation,
    exploration,
    features,
    splits,
    training,
)
from tests.support import physical_plan, session_settings

ROW_WISE_JOBS = [
    splits.assign_folds,
    splits.class_weights,
    cleaning.filter_missing,
    cleaning.winsorize,
    cleaning.clip_outliers,
    cleaning.remove_outliers,
    exploration.iqr_outliers,
    features.extract_title,
    features.standard_scale,
    features.robust_scale,
    training.predict,
]


def full_plan(df) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}
    ):
        return physical_plan(df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", ROW_WISE_JOBS, ids=lambda job: job.__name__)
def test_row_wise_jobs_use_single_scan_without_shuffles_or_udfs(
    spark, small_tables, job
):
    plan = physical_plan(job(spark, small_tables))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Join|Window|Python|InArrow", plan)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (splits.target_rate, {"split", "survived", "cabin"}),
        (features.key_frequency, {"row_id", "ticket"}),
        (features.extract_title, {"row_id", "name"}),
        (evaluation.confusion_matrix, {"run_id", "split", "survived", "score"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_scans_prune_unused_columns(spark, small_tables, job, columns):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", full_plan(job(spark, small_tables))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_cohort_filters_are_pushed_down(spark, small_tables):
    (filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]",
        full_plan(cleaning.filter_cohort(spark, small_tables)),
    )
    assert (
        "EqualTo(pclass,3)" in filters
        and "EqualTo(sex,male)" in filters
        and "GreaterThan(age,60.0)" in filters
    )


def test_iqr_filters_are_pushed_down(spark, small_tables):
    (filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]",
        full_plan(exploration.iqr_outliers(spark, small_tables)),
    )
    assert re.search(r"Or\(LessThan\(fare,.+\),GreaterThan\(fare,.+\)\)", filters)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [evaluation.roc_curve, evaluation.roc_auc], ids=lambda job: job.__name__
)
def test_large_groups_use_range_partitioned_windows(spark, small_tables, job):
    partition_keys = re.findall(
        r"windowspecdefinition\((\w+)", physical_plan(job(spark, small_tables))
    )
    assert set(partition_keys) == {"_part"}
