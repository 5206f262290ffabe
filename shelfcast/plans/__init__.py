"""Predefined jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that also persist output take an `output_dir`, which defaults to a new directory under
`spark.shelfcast.outputDir` whose path is logged. For jobs that can be expressed in plain SQL,
`sql/<job>.sql` holds a straightforward DuckDB reference query that the tests compare results against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in this package's modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = job
    return jobs


def get_job_sql() -> dict[str, str]:
    """Return the available reference SQL queries, keyed by job name."""
    scripts = (resources.files(__name__) / "sql").iterdir()
    return {
        script.name.removesuffix(".sql"): script.read_text("utf-8")
        for script in sorted(scripts, key=str)
    }
