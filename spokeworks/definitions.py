"""Reference SQL for the exact (non-approximate) queries, in the DuckDB dialect.

Each statement is stored in ``sql/<function name>.sql`` next to the query's module and may use the shared CTEs in
``terms.sql``. Statements are written for clarity rather than scale, and the tests validate the queries against them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("terms.sql")


def get_query_sql(query: Callable) -> str | None:
    """Return a query's full reference SQL over the input table views, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Wrap a statement so that it can reference the shared CTEs, such as ``trips`` and ``riders``."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
