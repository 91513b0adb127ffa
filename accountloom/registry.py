"""Discovery of jobs and of the independent reference SQL used to cross-check their results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
"""A function that takes a SparkSession and an input location; other parameters have defaults."""

SUBJECTS = (
    "plans",
    "ingest",
    "model",
    "identity",
    "companies",
    "health",
    "insights",
    "activity",
    "governance",
    "streaming",
    "learning",
    "synthetic",
)

_USES_PREFIX = "-- uses:"


def discover_jobs() -> dict[str, Job]:
    """Return the jobs in every subject area's ``jobs`` module, keyed by name."""
    return collect_module_jobs(
        *(import_module(f"{__package__}.{subject}.jobs") for subject in SUBJECTS)
    )


def collect_module_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def load_sql_statements() -> dict[str, str]:
    """Load the text of every file in the subject areas' ``sql`` directories, keyed by name."""
    sql_dirs = (files(__package__) / subject / "sql" for subject in SUBJECTS)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def cross_check_sql(job_name: str) -> str:
    """Build a DuckDB query over the raw tables that must return the same rows as the named job.

    Each statement declares its dependencies in a ``-- uses:`` line. They are prepended as common
    table expressions, in dependency order.
    """
    statements = load_sql_statements()
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        for line in statements[name].splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(name, f"{name} AS (\n{statements[name]})")

    add_cte(job_name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {job_name}"
