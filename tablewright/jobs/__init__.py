"""Built-in jobs that run on a directory of Parquet tables.

Every job is a public function that takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is
read-only; jobs write to a new directory under ``spark.checkpoint.dir``. Constants ending in ``_SQL`` are DuckDB
reference queries for the adjacent job, and the tests compare their results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return discover_jobs(
        *(
            import_module(f"{__name__}.{module.name}")
            for module in pkgutil.iter_modules(__path__)
        )
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
