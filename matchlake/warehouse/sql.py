"""Query warehouse tables by name with Spark SQL."""

import re

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators.integrity import Tables

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT_RE = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)


def register_views(tables: Tables) -> None:
    """Register the tables as temporary views for ``SELECT``, ``SHOW TABLES`` and ``DESCRIBE``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_script(spark: SparkSession, script: str) -> DataFrame:
    """Run semicolon-separated SQL statements in order and return the result of the last one."""
    statements = [
        statement
        for statement in _STATEMENT_RE.findall(script)
        if re.sub(_COMMENT_PATTERN, "", statement, flags=re.DOTALL).strip()
    ]
    if not statements:
        raise ValueError("The script holds no statement")
    for statement in statements[:-1]:
        spark.sql(statement)
    return spark.sql(statements[-1])
