"""Reference DuckDB SQL for each query, written against views named after the shop's tables.

The statements favour clarity over performance and share no code with the Spark jobs, so tests can
use them as an independent check. All timestamps are timezone-naive UTC.
"""

import re
from importlib.resources import files

# CTEs shared by several statements. Each must be listed after its dependencies.
SHARED_CTES = (
    "archived_sales",
    "unique_sales",
    "purchase_steps",
    "trading_hours",
    "timed_checkouts",
    "priced_checkouts",
    "decoded_sales",
    "output_keys",
    "decoded_totals",
    "usable_totals",
)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def build_statement(query: str) -> str:
    """Build a self-contained SELECT for a query, prepending the shared CTEs it depends on."""
    body = _read_resource(f"{query}.sql")
    ctes: list[str] = []
    for name in reversed(SHARED_CTES):
        if any(re.search(rf"(FROM|JOIN) {name}\b", sql) for sql in (body, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read_resource('shared', name + '.sql')})")
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})"


def _read_resource(*path: str) -> str:
    return files(__name__).joinpath(*path).read_text(encoding="utf-8")
