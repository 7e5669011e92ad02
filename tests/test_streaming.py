"""Tests that streaming results match batch results regardless of arrival order, restarts and failures."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabwright.catalogue import load_job_sql
from tabwright.plans import passengers as px
from tabwright.plans.scoring import Scorer
from tabwright.session import TRIGGER_INTERVAL
from tabwright.sources.runs import Run
from tabwright.streaming import ingestion, monitors, scoring
from tabwright.streaming.sinks import AppendTable, UpsertTable
from tests.support import assert_same_rows, run_sql, session_settings

SOURCE_TABLES = {
    ingestion.stream_load_manifests: px.MANIFEST_LINES,
    monitors.stream_null_report: px.BOARDINGS,
    monitors.stream_feature_stats: px.BOARDINGS,
    monitors.stream_fare_outliers: px.BOARDINGS,
    monitors.stream_ticket_features: px.BOARDINGS,
    monitors.stream_model_accuracy: px.MODEL_SCORES,
}


class StreamingFileSource:
    """Simulate a file stream by writing a table's rows, in random order, to a directory as three Parquet files."""

    def __init__(self, source: str, table: str, data_dir: Path):
        self.data_dir = str(data_dir)
        self._target = data_dir / f"{table}.parquet"
        self._target.mkdir(parents=True)
        shutil.copy(Path(source) / f"{px.SPLIT_SHEET}.parquet", data_dir)
        rows = pq.read_table(Path(source) / f"{table}.parquet")
        shuffled_indices = random.Random(9).sample(range(rows.num_rows), rows.num_rows)
        self._parts = [rows.take(shuffled_indices[start::3]) for start in range(3)]

    def deliver(self, *file_indices: int) -> None:
        for file_index in file_indices:
            # Write to a temporary file and rename it so a running stream never reads a partial file.
            pq.write_table(self._parts[file_index], self._target / "_arriving")
            (self._target / "_arriving").rename(self._target / f"{file_index}.parquet")


def inject_failure_after_batch_write(monkeypatch) -> None:
    """Raise after a batch is written but before Spark commits it, forcing a replay on restart."""
    original_append = AppendTable.append

    def append_then_fail(self, batch_id, build):
        original_append(self, batch_id, build)
        raise RuntimeError("lost")

    monkeypatch.setattr(AppendTable, "append", append_then_fail)


@pytest.mark.parametrize("job", SOURCE_TABLES, ids=lambda job: job.__name__)
def test_resumed_stream_matches_batch_result(spark, awkward_tables, tmp_path, job):
    source = StreamingFileSource(awkward_tables, SOURCE_TABLES[job], tmp_path / "data")
    out_dir = str(tmp_path / "out")
    source.deliver(0)
    assert_same_rows(
        job(spark, source.data_dir, out_dir).toArrow(),
        run_sql(load_job_sql(job), source.data_dir),
    )
    source.deliver(1, 2)
    result_df = job(spark, source.data_dir, out_dir, files_per_batch=1)
    assert_same_rows(result_df.toArrow(), run_sql(load_job_sql(job), awkward_tables))


@pytest.mark.parametrize(
    "job",
    [ingestion.stream_load_manifests, monitors.stream_ticket_features],
    ids=lambda job: job.__name__,
)
def test_batch_replay_is_idempotent(spark, awkward_tables, tmp_path, monkeypatch, job):
    source = StreamingFileSource(awkward_tables, SOURCE_TABLES[job], tmp_path / "data")
    out_dir = str(tmp_path / "out")
    source.deliver(0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        inject_failure_after_batch_write(patch)
        job(spark, source.data_dir, out_dir)
    source.deliver(2)
    assert_same_rows(
        job(spark, source.data_dir, out_dir).toArrow(),
        run_sql(load_job_sql(job), awkward_tables),
    )


def test_snapshots_evict_loaded_lines_and_tolerate_replay(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingestion, "_BATCHES_PER_SNAPSHOT", 2)
    job = ingestion.stream_load_manifests
    out_dir = str(tmp_path / "out")
    source = StreamingFileSource(awkward_tables, px.MANIFEST_LINES, tmp_path / "data")
    loader = ingestion.SheetLoader.at(
        Run(spark, job.__name__, out_dir, data_dir=source.data_dir), px.MANIFEST_LAYOUT
    )
    source.deliver(0)
    job(spark, source.data_dir, out_dir)
    source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        inject_failure_after_batch_write(patch)
        job(spark, source.data_dir, out_dir)
    assert (
        loader.waiting.read(before=1).join(loader.headers.read(), "file_id").count() > 0
    )
    assert (
        loader.waiting.read().join(loader.headers.read(), "file_id").count()
        == 0
        < loader.waiting.read().count()
    )
    assert all(
        "/snapshots/batch=1/" in path for path in loader.waiting.read().inputFiles()
    )
    source.deliver(2)
    assert_same_rows(
        job(spark, source.data_dir, out_dir).toArrow(),
        run_sql(load_job_sql(job), awkward_tables),
    )


def test_stream_scores_match_batch_scores_from_saved_model(
    spark, awkward_tables, tmp_path
):
    source = StreamingFileSource(awkward_tables, px.BOARDINGS, tmp_path / "data")
    out_dir = tmp_path / "out"
    source.deliver(0)
    scoring.stream_score_boardings(spark, source.data_dir, str(out_dir))
    # Truncate the labelled table so the restarted stream has to use the saved model.
    labelled_path = tmp_path / "data" / f"{px.SPLIT_SHEET}.parquet"
    empty_table = pq.read_table(labelled_path).slice(0, 0)
    labelled_path.chmod(0o644)
    pq.write_table(empty_table, labelled_path)
    source.deliver(1, 2)
    stream_scores_df = scoring.stream_score_boardings(
        spark, source.data_dir, str(out_dir)
    )
    boardings_df = px.read(spark, awkward_tables, px.BOARDINGS).distinct()
    batch_scores_df = Scorer.load(spark, str(out_dir / "scorer")).score(
        boardings_df, [px.BOARDING_ID, "boarded_at"]
    )
    assert_same_rows(stream_scores_df.toArrow(), batch_scores_df.toArrow())


def test_upserts_keep_one_row_per_key_across_snapshots(spark, tmp_path):
    batches = [{"a": 1, "b": 1}, {"a": 2}, {"a": 3, "c": 1}, {"b": 2}, {}, {"c": 2}]
    schema = spark.createDataFrame([], "key string, n int").schema
    table = UpsertTable.at(
        Run(spark, "job", str(tmp_path)), "table", schema, ["key"], snapshot_every=3
    )
    expected = {}
    assert table.read().count() == 0
    for batch_id, updates in enumerate(batches):
        table.upsert(spark.createDataFrame(updates.items(), schema), batch_id)
        expected |= updates
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())


def test_upserts_replace_row_with_null_key(spark, tmp_path):
    schema = spark.createDataFrame([], "key string, n int").schema
    table = UpsertTable.at(Run(spark, "job", str(tmp_path)), "table", schema, ["key"])
    for batch_id, updates in enumerate([[(None, 1), ("a", 1)], [(None, 2)]]):
        table.upsert(spark.createDataFrame(updates, schema), batch_id)
    assert table.read().orderBy("n").collect() == [("a", 1), (None, 2)]


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, awkward_tables, tmp_path
):
    job = monitors.stream_model_accuracy
    source = StreamingFileSource(awkward_tables, px.MODEL_SCORES, tmp_path / "data")

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "out" / "checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    source.deliver(0, 1)
    with session_settings(
        spark, {TRIGGER_INTERVAL: "200 milliseconds"}
    ), ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, source.data_dir, str(tmp_path / "out"))
        try:
            wait_for_batch(0)
            source.deliver(2)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        future.result().toArrow(), run_sql(load_job_sql(job), awkward_tables)
    )
    assert "RocksDB" in (tmp_path / "out" / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
