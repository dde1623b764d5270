"""Ad hoc SQL scripts run against the stored table.

A script consists of semicolon-terminated Spark SQL statements. The table and its derived columns
are exposed as the ``complaints`` view, and scripts may define their own temporary views. Each query
is written as a CSV report, named by a ``-- report: name`` comment or else by its sequence number.
"""

import re
from collections import Counter
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plaintscope.runtime.filesystem import PathType, join
from plaintscope.runtime.session import create_child_session, run_concurrently
from plaintscope.sources.files import write_report_csv
from plaintscope.sources.tables import register_view

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])++", re.DOTALL)
_PREAMBLE = re.compile(rf"(?:{_COMMENT}|\s)*+", re.DOTALL)
_REPORT_NAME = re.compile(r"^\s*--\s*report:\s*(.*?)\s*$", re.MULTILINE)
_VALID_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_-]*")
_VIEW_DEFINITION = re.compile(
    r"CREATE\s+(OR\s+REPLACE\s+)?TEMP(ORARY)?\s+VIEW\b", re.IGNORECASE
)


def load_default_script() -> str:
    """Load the bundled SQL script, which serves as an example and a starting point."""
    return (
        resources.files(__package__).joinpath("stock_analyses.sql").read_text("utf-8")
    )


def split_statements(script: str) -> list[tuple[str | None, str]]:
    """Split a script into ``(report name or None, SQL)`` pairs, ignoring quoted semicolons."""
    statements = []
    for text in _STATEMENT.findall(script):
        preamble = _PREAMBLE.match(text).group()
        if body := text[len(preamble) :].strip():
            name_match = _REPORT_NAME.search(preamble)
            statements.append((name_match and name_match.group(1), body))
    return statements


def _prepare_for_csv(name: str, report: DataFrame) -> DataFrame:
    """Fail fast on duplicate column names, and cast untyped ``NULL`` columns to string for CSV."""
    name_counts = Counter(column.lower() for column in report.columns)
    if duplicates := sorted(
        column for column, count in name_counts.items() if count > 1
    ):
        raise ValueError(
            f"The report {name!r} has more than one column named {duplicates}"
        )
    void_columns = (column for column, dtype in report.dtypes if dtype == "void")
    return report.withColumns(dict.fromkeys(void_columns, lit(None).cast("string")))


def run_script(
    spark: SparkSession, table: PathType, script: str, out: PathType
) -> dict[str, DataFrame]:
    """Run a script, write its reports under ``out`` and return them reloaded, keyed by name.

    The whole script is validated before anything is written. Statements other than queries and
    temporary view definitions are rejected, to prevent accidental changes to stored data.
    """
    session = create_child_session(spark)
    register_view(session, table)

    results: dict[str, DataFrame] = {}
    for name, statement in split_statements(script):
        if _VIEW_DEFINITION.match(statement):
            session.sql(statement)
            continue
        name = name or f"report_{len(results) + 1}"
        if name in results or not _VALID_NAME.fullmatch(name):
            raise ValueError(
                f"The report name {name!r} is taken or is not a plain word"
            )
        # Only a query is valid inside parentheses, so Spark's parser rejects every command.
        results[name] = _prepare_for_csv(name, session.sql(f"({statement}\n)"))

    write_tasks = (
        partial(write_report_csv, df, join(out, name)) for name, df in results.items()
    )
    return dict(zip(results, run_concurrently(session, *write_tasks)))
