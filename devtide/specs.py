"""Reference SQL that specifies the expected results of queries.

Each query that can be expressed in SQL has a `<function name>.sql` file next to its module. The files use DuckDB's
dialect and favour clarity over speed. Tests compare the Spark results against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_spec_sql(query: Callable) -> str | None:
    """Return the reference SQL for `query`, or None if it has none."""
    return _read_sibling_sql(query, query.__name__)


def load_exact_sql(query: Callable) -> str | None:
    """Return the `exact_...` SQL that computes the exact values an `approx_...` query estimates."""
    return _read_sibling_sql(query, query.__name__.replace("approx_", "exact_", 1))


def _read_sibling_sql(query: Callable, name: str) -> str | None:
    path = Path(inspect.getfile(query)).with_name(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
