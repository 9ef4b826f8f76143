"""SQL statements of the queries that plain SQL can state over the raw tables.

Each ``.sql`` file sits beside the operator it checks and reads the raw
tables by name, so any SQL engine with those tables registered as views can
recompute the query independently.
"""

from __future__ import annotations

import os

_PACKAGE = os.path.dirname(os.path.abspath(__file__))
# folder of each statement: beside the code of the query it checks
_FOLDERS = {"read_catalog": "sources"}

SQL_QUERIES = (
    "project_posts",
    "refetched_posts",
    "previous_month_bounds",
    "extra_hashtags",
    "search_posts",
    "cap_posts_per_month",
    "approx_distinct_authors_monthly",
    "read_catalog",
)


def statement(name: str) -> str:
    """The SQL text of one query."""
    folder = os.path.join(_PACKAGE, _FOLDERS.get(name, "operators"))
    with open(os.path.join(folder, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def statements() -> dict:
    """All SQL texts, keyed by query name."""
    return {name: statement(name) for name in SQL_QUERIES}
