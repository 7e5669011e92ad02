"""Manage the output directory for a job run, including its tables, models, reports and action log."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabwright.errors import SettingsError
from tabwright.sources import files
from tabwright.sources.scratch import new_folder, scratch_scope, splittable_writer

logger = logging.getLogger("tabwright")

ACTION_SCHEMA = (
    "at timestamp, stage string, outcome string, detail string, seconds double"
)


class Run:
    """A job run with write-once outputs. Rerunning a job in the same directory resumes it.

    If ``folder`` is omitted, a new directory under ``spark.checkpoint.dir`` is used. ``settings`` identify the run:
    a directory initialized with different settings is rejected because its outputs belong to another run.

    Intermediate results are deleted as soon as the output that depends on them is written.
    """

    def __init__(
        self, spark: SparkSession, job: str, folder: str | None = None, **settings: Any
    ):
        self.spark = spark
        self.job = job
        self.folder = (folder or new_folder(spark, job)).rstrip("/")
        self.insist_on("run", {"job": job, **settings})
        logger.info("%s: outputs are in %s", job, self.folder)

    def insist_on(self, name: str, settings: Any) -> None:
        """Save ``settings`` to ``<name>.json``, or raise ``SettingsError`` if they differ from those already saved."""
        requested = json.loads(json.dumps(settings))
        if not self.has(f"{name}.json"):
            files.write_json(self.spark, self.path(f"{name}.json"), requested)
        elif (existing := self.read_document(name)) != requested:
            raise SettingsError(
                f"{self.folder} holds the {name} {existing}; use another folder for {requested}"
            )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def save(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write an output atomically with ``write_fn`` unless it already exists, and return its path."""
        if not self.has(name):
            with scratch_scope(self.spark):
                files.write_atomically(self.spark, self.path(name), write_fn)
        return self.path(name)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        path = self.save(
            name,
            lambda staging_path: splittable_writer(df).parquet(
                staging_path, partitionBy=list(partition_by) or None
            ),
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_table(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Like :meth:`write_table`, but only call ``build_fn`` if the table does not exist yet."""
        if self.has(name):
            return self.spark.read.parquet(self.path(name))
        with scratch_scope(self.spark):
            return self.write_table(name, build_fn(), partition_by)

    def report(self, name: str, document: Any) -> None:
        """Log a small result and save it to ``<name>.json`` unless that file already exists."""
        logger.info("%s: %s = %s", self.job, name, document)
        if not self.has(f"{name}.json"):
            files.write_json(self.spark, self.path(f"{name}.json"), document)

    def keep_document(self, name: str, build_fn: Callable[[], Any]) -> Any:
        """Build and save a report for downstream steps. On restart, load it instead of calling ``build_fn``."""
        if not self.has(f"{name}.json"):
            with scratch_scope(self.spark):
                self.report(name, build_fn())
        return self.read_document(name)

    def read_document(self, name: str) -> Any:
        return files.read_json(self.spark, self.path(f"{name}.json"))

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Record the block's outcome in the action log. Exceptions are re-raised so later stages do not run.

        Spark jobs started in the block are labeled with the stage name so they can be found in the event log.
        """
        start_time = time.monotonic()
        sc = self.spark.sparkContext
        previous_description = sc.getLocalProperty("spark.job.description")
        sc.setJobDescription(f"{self.job}: {name}")
        try:
            yield
        except Exception as error:
            self._log_action(
                name, "failed", f"{type(error).__name__}: {error}", start_time
            )
            raise
        finally:
            sc.setJobDescription(previous_description)
        self._log_action(name, "done", None, start_time)

    def actions(self) -> DataFrame:
        """Return the action log for all attempts of this run."""
        return self.spark.read.schema(ACTION_SCHEMA).json(self.path("actions"))

    def _log_action(
        self, stage: str, outcome: str, detail: str | None, start_time: float
    ) -> None:
        now = datetime.now(timezone.utc)
        seconds = round(time.monotonic() - start_time, 3)
        logger.info("%s: stage %s %s after %.1f s", self.job, stage, outcome, seconds)
        entry = {
            "at": now.isoformat(),
            "stage": stage,
            "outcome": outcome,
            "detail": detail,
            "seconds": seconds,
        }
        files.write_json(
            self.spark, self.path(f"actions/{now:%Y%m%dT%H%M%S%f}-{stage}.json"), entry
        )
