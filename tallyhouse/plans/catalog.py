"""Discovery of named queries and their SQL definitions."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each subpackage's ``queries`` module, keyed by name."""
    queries = {}
    for file in sorted(_PLANS_DIR.glob("*/queries.py")):
        module = import_module(f"{__package__}.{file.parent.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_sql_definitions() -> dict[str, str]:
    """Load the available DuckDB SQL definitions, keyed by query name."""
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(_PLANS_DIR.glob("*/*.sql"))
    }
