"""Reference SQL definitions of job results.

Each package stores them in its `sql` directory, one file per result. They query the raw tables in
DuckDB's dialect and ignore performance and skew, which makes them the shortest exact specification
of a job. The tests validate the Spark code against them. `${name}` in a statement expands to
another definition as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the result `name` has a SQL definition. Estimates and models do not."""
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load the SQL definition of the result `name`, with all references expanded."""
    return expand_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_references(statement: str) -> str:
    """Replace each `${name}` in `statement` with that definition in parentheses."""
    template = Template(statement)
    return template.substitute(
        {name: f"(\n{load_definition(name)})" for name in template.get_identifiers()}
    )
