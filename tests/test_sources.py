import math
from types import SimpleNamespace

import pytest

from tabwright.errors import InputError, SettingsError
from tabwright.sources import files, sheets
from tabwright.sources.runs import Run
from tabwright.sources.scratch import materialize, scratch_root, scratch_table
from tabwright.sources.tables import load_table
from tests.support import column_frame, session_settings, values


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_load_table_converts_nan_to_null(spark, tmp_path, file_format):
    df = column_frame(spark, [1.5, math.nan, None]).selectExpr(
        "*", """'a "b", c' as `home.dest`"""
    )
    df.write.save(str(tmp_path / "table"), file_format, header=True, escape='"')
    # JSON serializes NaN as a string, so reading it as a number requires an explicit schema.
    loaded_df = load_table(
        spark,
        str(tmp_path / "table"),
        file_format,
        df.schema if file_format == "json" else None,
    )
    assert (values(loaded_df, "x"), values(loaded_df, "home.dest")) == (
        [1.5, None, None],
        ['a "b", c'] * 3,
    )


def test_load_table_rejects_missing_input_and_unknown_format(spark, tmp_path):
    with pytest.raises(InputError, match="no parquet table"):
        load_table(spark, str(tmp_path / "absent"))
    with pytest.raises(SettingsError):
        load_table(spark, str(tmp_path), "paper")


def test_checkpoints_use_shared_directory(spark):
    materialized = materialize(spark.range(7))
    assert materialized.rows == 7
    assert scratch_root(spark) == spark.conf.get("spark.checkpoint.dir")
    assert scratch_root(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_does_not_commit_partial_output(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(1).write.parquet(path)
        raise OSError("disk full")

    run = Run(spark, "job", str(tmp_path))
    with pytest.raises(OSError):
        run.save("table", write_then_fail)
    assert not run.has("table")
    assert run.write_table("table", spark.range(3)).count() == 3


def test_outputs_are_never_overwritten(spark, tmp_path):
    Run(spark, "job", str(tmp_path), seed=1).write_table("table", spark.range(3))
    assert (
        Run(spark, "job", str(tmp_path), seed=1)
        .keep_table("table", pytest.fail)
        .count()
        == 3
    )
    with pytest.raises(SettingsError, match="another folder"):
        Run(spark, "job", str(tmp_path), seed=2)
    with pytest.raises(FileExistsError):
        files.write_json(spark, str(tmp_path / "run.json"), {})


def test_scratch_tables_use_shared_directory(spark):
    scratch_df = scratch_table(spark.range(7).selectExpr("id as `a.b, c`"))
    assert (
        scratch_df.columns,
        scratch_df.count(),
        scratch_table(scratch_df.limit(0)).count(),
    ) == (["a.b, c"], 7, 0)
    assert all(scratch_root(spark) in path for path in scratch_df.inputFiles())


@pytest.mark.usefixtures("at_any_size")
def test_line_numbers_are_consecutive_across_partitions(spark, tmp_path):
    texts = {
        "long.csv": [f"line {line_no}" * (line_no % 4) for line_no in range(1, 900)],
        "short.csv": ["a", "", "Üb"],
    }
    (tmp_path / "long.csv").write_text("\n".join(texts["long.csv"]) + "\n")
    (tmp_path / "short.csv").write_bytes(
        "\r\n".join(texts["short.csv"]).encode("utf-8-sig")
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines_df = sheets.read_lines(spark, str(tmp_path))
    assert sorted(
        map(tuple, lines_df.select("file_name", "line_no", "line").collect())
    ) == [
        (name, line_no, line)
        for name in texts
        for line_no, line in enumerate(texts[name], 1)
    ]
    indexed_rows = (
        sheets.with_positions(lines_df, "position")
        .select("file_id", "line_no", "position")
        .collect()
    )
    assert [row.position for row in sorted(indexed_rows)] == list(range(1, 903))
