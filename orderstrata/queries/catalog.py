"""Registry of queries by name, and the reference SQL that defines the expected results for most of them."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from orderstrata.queries import (
    audits,
    buyers,
    history,
    ingest,
    lake,
    layered,
    live,
    reports,
    serving_chain,
    validation,
)

QUERY_MODULES = (
    serving_chain,
    layered,
    lake,
    reports,
    live,
    validation,
    ingest,
    history,
    audits,
    buyers,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FOLDER = resources.files(__package__) / "sql"


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load a single DuckDB statement over the input tables that reproduces a query's result with default parameters."""
    shared_sql, query_sql = (
        (_SQL_FOLDER / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("shared_tables", name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
