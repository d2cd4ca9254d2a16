"""Reference SQL implementations of the jobs.

Each job's statement is stored next to its code, in ``sql/<job>.sql``. Statements target DuckDB,
assume the default settings and favour clarity over scalability. The tests compare each job's
output with that of its statement.
"""

import re
from functools import cache
from importlib.resources import files

from pipewatch.jobs import JOB_PACKAGES

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _load_sql_templates() -> dict[str, str]:
    folders = (files("pipewatch") / package / "sql" for package in JOB_PACKAGES)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def has_statement(name: str) -> bool:
    """Return whether the job has a reference SQL statement. Estimates and models have none."""
    return name in _load_sql_templates()


def render_statement(name: str) -> str:
    """Render the named statement, recursively expanding each ``${other}`` into a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1])})", _load_sql_templates()[name]
    )
