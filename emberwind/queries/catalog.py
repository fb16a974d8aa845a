"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from emberwind.queries import QUERY_GROUPS

Query = Callable[..., DataFrame]


def get_group_queries(group: str) -> dict[str, Query]:
    """Return a group's queries by name, in definition order."""
    module = import_module(f"emberwind.queries.{group}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name."""
    return {
        name: query
        for group in QUERY_GROUPS
        for name, query in get_group_queries(group).items()
    }


def find_sql_files() -> dict[str, Path]:
    """Return SQL file paths by name: one per query expressible in SQL, plus shared subqueries."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def load_sql(name: str) -> str:
    """Load DuckDB SQL over the input tables, inlining each `${other}` file as a subquery."""
    template = Template(find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        identifier: f"(\n{load_sql(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
