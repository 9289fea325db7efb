"""Load the DuckDB reference queries used to cross-check job results independently of the Spark code."""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_sql(sql: str) -> str:
    """Replace each ``$name`` placeholder in ``sql`` with the bundled ``name.sql`` as a subquery."""
    template = Template(sql)
    subqueries = {
        name: f"(\n{load_crosscheck_sql(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)


def load_crosscheck_sql(name: str) -> str:
    """Load and expand the query in ``name.sql``, which expects views named after the input tables."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_crosscheck(job_name: str) -> bool:
    """Return whether a SQL cross-check query exists for ``job_name``."""
    return job_name in _SQL_FILES
