"""Entry points for running every job and report against a directory of tables.

Each takes `(spark, data_dir)` and returns a DataFrame. The directory is never modified: jobs write
tables to a new catalog under `spark.checkpoint.dir`, and calls to external services replay
recorded responses. The `*_sql` modules define equivalent queries in plain SQL for DuckDB.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def available() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's query functions, keyed by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    modules = (
        import_module(name) for name in module_names if not name.endswith("_sql")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
