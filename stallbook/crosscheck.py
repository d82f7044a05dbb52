"""Reference SQL for cross-checking query results against a second engine.

Each query's SQL is stored next to its module, in `sql/<function>.sql`. It targets DuckDB and expects
every table to be registered as a view of the same name. `$name` expands to the common table
expressions in `plans/sql/<name>.sql`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_file(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"


def _expand_sql_includes(sql_file: Traversable) -> str:
    include_dir = files("stallbook.plans") / "sql"
    return re.sub(
        r"\$(\w+)",
        lambda match: _expand_sql_includes(include_dir / f"{match[1]}.sql"),
        sql_file.read_text("utf-8").strip(),
    )


def has_sql(query: Callable) -> bool:
    """Return whether the query has reference SQL. Estimates and models don't, as SQL cannot reproduce them exactly."""
    return _get_sql_file(query).is_file()


def get_sql(query: Callable) -> str:
    """Return the SQL equivalent of the query called with its default arguments."""
    return _expand_sql_includes(_get_sql_file(query))
