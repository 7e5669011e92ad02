"""File utilities for any Hadoop-compatible file system. Pre-existing files are never modified."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write ``path`` atomically by calling ``write_fn`` on a hidden temporary sibling and then renaming it.

    A restarted job can therefore assume that any output at a final path is complete.
    """
    parent_dir, name = path.rstrip("/").rsplit("/", 1)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    write_fn(temp_path)
    fs, target_path = _get_filesystem_and_path(spark, f"{parent_dir}/{name}")
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(
            f"{path} was written by another job; this job's copy is in {temp_path}"
        )


def remove_at_exit(spark: SparkSession, directory: str) -> None:
    """Mark a directory created by this application for deletion when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that this application created and no longer needs."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    def write_document(temp_path: str) -> None:
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write((json.dumps(document) + "\n").encode())
        finally:
            stream.close()

    write_atomically(spark, path, write_document)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
