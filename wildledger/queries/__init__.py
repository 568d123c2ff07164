"""Built-in queries over a folder of Parquet tables.

Each query takes a SparkSession and the folder, applies the defaults in ``common`` and returns a DataFrame.
Queries that write tables use a scratch warehouse, so they preview a job without modifying the input
folder. The ``sql`` directory contains reference SQL that the tests compare query results against.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from wildledger.queries import (
    geography,
    harmonisation,
    identifiers,
    imports,
    parsing,
    people,
    publishing,
    quality,
    storage,
    streams,
    taxonomy,
)

Query = Callable[[SparkSession, str], DataFrame]

THEMES = (
    imports,
    people,
    harmonisation,
    identifiers,
    taxonomy,
    geography,
    publishing,
    quality,
    streams,
    storage,
    parsing,
)


def get_query_catalogue() -> dict[str, Query]:
    """Return all query functions keyed by name, in ``THEMES`` order."""
    return {
        name: function
        for module in THEMES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_shared_sql(statement: str) -> str:
    """Prepend the CTEs shared by all reference SQL to a DuckDB statement."""
    shared_ctes = (files(__name__) / "sql" / "shared.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{statement})"


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if its result is non-deterministic or approximate."""
    sql_file = files(__name__) / "sql" / f"{name}.sql"
    return (
        with_shared_sql(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
