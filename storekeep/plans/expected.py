"""DuckDB reference queries that compute the jobs' expected results from the same tables, independently of Spark."""

import re
from pathlib import Path


def read_expected_sql(name: str) -> str:
    """Read and expand the reference query in ``<name>.sql``, located next to the code it verifies."""
    (path,) = Path(__file__).parents[1].rglob(f"{name}.sql")
    return expand_sql_references(path.read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named query as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{read_expected_sql(match[1])})", sql
    )
