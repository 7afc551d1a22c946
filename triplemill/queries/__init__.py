"""Predefined queries over a folder of the register's Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files accept
an ``output`` folder, which defaults to scratch space. Each query module has a matching ``*_sql``
module that computes the same results in DuckDB SQL as an independent check.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

MODULES = (
    "exports",
    "registry",
    "formats",
    "graphs",
    "lookups",
    "inference",
    "ontology",
    "validation",
    "reports",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.getmodule(query) is module and not name.startswith("_")
    }
