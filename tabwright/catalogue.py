"""Job registry, with the reference SQL for jobs whose results can be expressed in SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    "plans.classification",
    "plans.ingestion",
    "plans.exploration",
    "plans.splits",
    "plans.cleaning",
    "plans.features",
    "plans.selection",
    "plans.training",
    "plans.evaluation",
    "plans.comparisons",
    "plans.scoring",
    "streaming.ingestion",
    "streaming.monitors",
    "streaming.scoring",
)


def jobs() -> dict[str, Job]:
    """Return the batch and streaming jobs on the passenger tables, keyed by name."""
    return discover_jobs(*[import_module(f"tabwright.{name}") for name in _JOB_MODULES])


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in ``modules`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def load_job_sql(job: Job) -> str | None:
    """Read ``sql/<job>.sql`` from the job's package: DuckDB SQL over views named after the input tables.

    A streaming job without its own file falls back to the batch job of the same name. Return None if neither exists.
    """
    job_path = (
        resources.files(job.__module__.rpartition(".")[0] or __package__)
        / "sql"
        / f"{job.__name__}.sql"
    )
    batch_path = (
        resources.files("tabwright.plans")
        / "sql"
        / f"{job.__name__.removeprefix('stream_')}.sql"
    )
    return next(
        (path.read_text() for path in (job_path, batch_path) if path.is_file()), None
    )
