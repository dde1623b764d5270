"""DuckDB SQL reference implementations that the tests use to verify query results.

Each file is named for what it computes, and may include another as a subquery with ``{{name}}``.
Rounding uses integer arithmetic: ``(2 * a + b) // (2 * b)`` is ``a / b`` rounded half up, and
subtracting ``(2 * a % (4 * b) = b)`` rounds half to even instead.
"""

import re
from importlib import resources


def duckdb_sql(name: str) -> str:
    """Load the named SQL and expand its subqueries. The SQL expects the input tables as views."""
    template = resources.files(__package__).joinpath(f"{name}.sql").read_text("utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{duckdb_sql(match.group(1))})", template
    )
