"""Reference SQL, in DuckDB's dialect, for the jobs that produce exact results.

``sql/JOB.sql`` defines a job's expected output over the input tables and is not tuned for scale.
Tests compare each job against it. ``{{name}}`` expands to the subquery in ``sql/parts/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its subquery."""

    def load_subquery(placeholder: re.Match) -> str:
        subquery_path = _SQL_DIR / "parts" / f"{placeholder[1]}.sql"
        return f"(\n{expand_subqueries(subquery_path.read_text())})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, sql)


def load_job_definitions() -> dict[str, str]:
    """Return the expanded SQL of each job that has a definition, keyed by job name."""
    return {
        sql_file.name.removesuffix(".sql"): expand_subqueries(sql_file.read_text())
        for sql_file in _SQL_DIR.iterdir()
        if sql_file.is_file()
    }
