"""Named queries over a snapshot folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that run a job use a scratch copy of the required stores and return the job's output, so the
snapshot is never modified. Where a query can be expressed in SQL, ``sql/<name>.sql`` contains the DuckDB
equivalent, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries (the public functions of this package's public modules), keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.name.startswith("_")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return the available SQL by query name, replacing each ``{{name}}`` placeholder with that file's SQL."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in (resources.files(__name__) / "sql").iterdir()
    }

    def render_template(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_template(match[1])})",
            templates[name],
        )

    return {
        name: render_template(name)
        for name in sorted(templates)
        if not name.startswith("_")
    }
