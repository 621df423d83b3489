"""Reference queries in DuckDB SQL that define the expected output of the jobs.

Each package stores its queries in its `sql` folder. They favour clarity over speed, and the tests
compare the Spark jobs' output against them. Queries reference input tables by name, and a
`{{name}}` placeholder expands to the text of another query.
"""

from __future__ import annotations

import re
from pathlib import Path


def duckdb_sql(name: str) -> str:
    """Load the SQL statement called `name` and expand its placeholders."""
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return expand_placeholders(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL statement is called {name!r}")


def expand_placeholders(statement: str) -> str:
    """Replace each `{{name}}` placeholder with the SQL statement it references."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: duckdb_sql(match[1]), statement)
