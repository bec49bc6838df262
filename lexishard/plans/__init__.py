"""Named jobs that run on a folder of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also take
``output``, which defaults to a new folder in the cluster's shared scratch space.

Where a job can be expressed in SQL, an adjacent ``..._SQL`` constant holds the equivalent DuckDB
query. The tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def all_jobs() -> dict[str, Callable]:
    """Return all jobs by name: the public functions of this package's modules except ``inputs``."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__) if info.name != "inputs"
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
