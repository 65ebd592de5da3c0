"""Reference SQL statements for validating query results against DuckDB."""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Load the SQL in `NAME.sql` from this package or `extra_dirs`.

    Each `{{other}}` placeholder is recursively replaced with the named statement as a subquery.
    """
    (path,) = [
        path
        for folder in (SQL_DIR, *extra_dirs)
        for path in folder.rglob(f"{name}.sql")
    ]
    sql = path.read_text("utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_statement(match[1], *extra_dirs)}\n)",
        sql,
    )
