"""Discovery of jobs that run on a data directory, and of the SQL definitions of their results."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("ledgermatch.plans", "ledgermatch.streaming")


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job packages that take `(spark, data_dir, ...)`, keyed by name."""
    registry = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    registry[name] = function
    return registry


def sql_names() -> list[str]:
    """Return the sorted names of all SQL definitions, including shared subqueries."""
    return sorted(_sql_files())


def load_sql_definition(name: str) -> str:
    """Load the DuckDB query in `<name>.sql`, recursively inlining each `${other}` reference as a subquery."""
    template = _sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )


@cache
def _sql_files() -> dict[str, Traversable]:
    def walk(directory: Traversable) -> Iterator[Traversable]:
        for entry in directory.iterdir():
            yield from walk(entry) if entry.is_dir() else [entry]

    entries = (
        entry for package in JOB_PACKAGES for entry in walk(resources.files(package))
    )
    return {
        entry.name.removesuffix(".sql"): entry
        for entry in entries
        if entry.name.endswith(".sql")
    }
