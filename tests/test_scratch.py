"""Tests that intermediate results are cleaned up when the step that uses them finishes."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabwright.plans import classification
from tabwright.session import run_concurrently
from tabwright.sources.runs import Run
from tabwright.sources.scratch import (
    bucketed_table,
    materialize,
    scratch_root,
    scratch_scope,
    scratch_table,
)
from tabwright.streaming import monitors, scoring
from tests.support import assert_same_rows, physical_plan, session_settings


def intermediate_results(spark) -> set[Path]:
    root = Path(scratch_root(spark))
    return {*root.glob("temporary-*"), *root.glob("*/rdd-*")}


@pytest.fixture(scope="module")
def ten_deliveries(small_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("deliveries")
    shutil.copy(Path(small_tables, "split_passengers.parquet"), data_dir)
    boardings = pq.read_table(Path(small_tables, "boardings.parquet"))
    (data_dir / "boardings.parquet").mkdir()
    for file_index in range(10):
        batch = boardings.take(list(range(file_index, boardings.num_rows, 10)))
        pq.write_table(batch, data_dir / f"boardings.parquet/{file_index}.parquet")
    return str(data_dir)


def test_scratch_scope_cleans_up_only_its_own_results(spark):
    df = spark.range(5)
    existing_df = materialize(df).frame.union(scratch_table(df))
    paths_before = intermediate_results(spark)
    with pytest.raises(RuntimeError), scratch_scope(spark):
        results = run_concurrently(
            spark, lambda: materialize(df), lambda: scratch_table(df)
        )
        assert len(intermediate_results(spark) - paths_before) == len(results)
        raise RuntimeError("failed halfway")
    assert intermediate_results(spark) <= paths_before and existing_df.count() == 10


def test_bucketed_table_avoids_shuffle_and_leaves_no_catalog_entry(spark):
    counts_df = (
        bucketed_table(spark.range(100).selectExpr("id % 7 as key"), "key")
        .groupBy("key")
        .count()
    )
    assert "Exchange" not in physical_plan(counts_df) and counts_df.count() == 7
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_full_run_cleans_up_intermediate_results(spark, small_tables, tmp_path):
    paths_before = intermediate_results(spark)
    predictions_df = classification.classify_passengers(
        spark, small_tables, str(tmp_path)
    )
    assert intermediate_results(spark) <= paths_before and predictions_df.count() > 1000


def test_stream_scoring_cleans_up_intermediate_results(spark, ten_deliveries, tmp_path):
    paths_before = intermediate_results(spark)
    scoring.stream_score_boardings(
        spark, ten_deliveries, str(tmp_path), files_per_batch=1
    )
    assert (
        len(list(tmp_path.glob("scores/batch=*"))) == 10
        and intermediate_results(spark) <= paths_before
    )


def test_retains_only_latest_two_snapshots(
    spark, small_tables, ten_deliveries, tmp_path
):
    report_df = monitors.stream_null_report(
        spark, ten_deliveries, str(tmp_path), files_per_batch=1
    )
    assert sorted(path.name for path in tmp_path.glob("report/*/batch=*")) == [
        "batch=8",
        "batch=9",
    ]
    assert_same_rows(
        report_df.toArrow(), monitors.stream_null_report(spark, small_tables).toArrow()
    )


def test_single_partition_output_is_read_as_multiple_partitions(spark, tmp_path):
    df = spark.range(0, 600_000, 1, 1)
    with session_settings(spark, {"spark.sql.files.openCostInBytes": 1}):
        for table in (
            scratch_table(df),
            Run(spark, "job", str(tmp_path)).write_table("rows", df),
        ):
            counts = dict(
                table.selectExpr("spark_partition_id() as task")
                .groupBy("task")
                .count()
                .collect()
            ).values()
            assert sum(counts) == 600_000 and max(counts) < 300_000
