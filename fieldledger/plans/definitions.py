"""Load the reference SQL definitions stored alongside the jobs.

Each ``<name>.sql`` defines an expected result in DuckDB SQL, over views named after the input tables. It is
written for clarity rather than scale, and independently of the job. ``@name`` includes another file as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition, recursively inlining its ``@name`` references."""
    (path,) = Path(__file__).parent.parent.rglob(f"{name}.sql")
    return re.sub(
        r"@(\w+)",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        path.read_text("utf-8"),
    )
