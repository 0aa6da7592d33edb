"""Discovery of the library's jobs and their reference SQL queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from panelcast import plans, streaming

Job = Callable[..., DataFrame]


def _import_submodules(package: ModuleType) -> list[ModuleType]:
    entries = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    return [importlib.import_module(entry.name) for entry in entries]


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions in the job packages whose first parameters are `spark` and `data_dir`."""
    plan_packages = [
        submodule
        for submodule in _import_submodules(plans)
        if hasattr(submodule, "__path__")
    ]
    jobs = {}
    for module in (
        module
        for package in (*plan_packages, streaming)
        for module in _import_submodules(package)
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def load_reference_sql(job: Job) -> str | None:
    """Load the DuckDB query for a job's expected output under default options from the job's directory, if present."""
    sql_path = Path(inspect.getfile(inspect.unwrap(job))).with_name(
        f"{job.__name__}.sql"
    )
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
