"""Reference SQL that the queries are tested against."""

from __future__ import annotations

import re
from pathlib import Path

PLANS = Path(__file__).parent


def find_sql_files() -> dict[str, Path]:
    """Return the path of each reference SQL file, keyed by query name."""
    return {path.stem: path for path in sorted(PLANS.glob("*/*.sql"))}


def load_expected_sql(name: str) -> str:
    """Load the DuckDB SQL for an expected result. It reads from views named after the input tables."""
    return expand_subqueries(find_sql_files()[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
