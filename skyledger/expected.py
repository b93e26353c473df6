"""What each query should return, stated a second time in plain SQL for DuckDB.

The SQL lies beside the queries, in ``<package>/sql/<query>.sql``, and reads the snapshot's tables by
name. ``${name}`` stands for a shared subquery from ``operators/sql``. The tests compare both results.
"""

import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_expected_sql(query: Callable) -> bool:
    """Whether SQL can state the query's result. That of models, estimates and samples is open."""
    return _get_sql_path(query).exists()


def load_expected_sql(query: Callable) -> str:
    """The SQL for a function from one of the ``queries`` modules, as one self-contained statement."""
    return _expand_subqueries(_get_sql_path(query))


def _get_sql_path(query: Callable) -> Path:
    return (
        _PACKAGE_DIR / query.__module__.split(".")[-2] / "sql" / f"{query.__name__}.sql"
    )


def _expand_subqueries(path: Path) -> str:
    def subquery(match: re.Match) -> str:
        return (
            "(\n"
            + _expand_subqueries(_PACKAGE_DIR / "operators" / "sql" / f"{match[1]}.sql")
            + ")"
        )

    return _SUBQUERY_PATTERN.sub(subquery, path.read_text(encoding="utf-8"))
