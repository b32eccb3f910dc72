"""Registry of queries by name, and the reference SQL that defines their results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from stocktide.queries import (
    dashboard,
    demand,
    feed,
    knowledge,
    marts,
    pages,
    planning,
    quality,
    streams,
)
from stocktide.sources.inputs import DataFolder

Query = Callable[[SparkSession, DataFolder], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        feed,
        marts,
        quality,
        dashboard,
        demand,
        planning,
        pages,
        knowledge,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FOLDER = resources.files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and generated text have none."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def defining_sql(name: str) -> str:
    """Return the query's DuckDB SQL over the input tables, written independently of the Spark code.

    Each `{{other}}` placeholder is expanded recursively into a subquery from `other.sql`.
    """
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{defining_sql(match[1])})", sql)
