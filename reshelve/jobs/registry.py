"""Registry for looking up jobs by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "selection",
    "migrations",
    "versions",
    "splits",
    "enrichment",
    "changes",
    "traffic",
    "dumps",
    "catalog",
    "verification",
    "streams",
)


def all_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take `spark` and `data_dir` first, by name."""
    modules = (importlib.import_module(f"{__package__}.{name}") for name in JOB_MODULES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
