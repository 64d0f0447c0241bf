"""Declarative summary table specs, each consisting of a query and its data quality checks.

A spec can be defined in Python or loaded from a JSON or Python-literal file:

    {
        "table": "sessions_per_channel",
        "schema": "analytics",
        "main_sql": "SELECT channel, count(*) AS sessions FROM {user_session_channel} GROUP BY 1",
        "input_check": [{"sql": "SELECT count(*) FROM {user_session_channel}", "count": 1000}],
        "output_check": [{"sql": "SELECT count(*) FROM {schema}.temp_{table}", "count": 1}]
    }

Queries use Spark SQL and may reference any catalog table. A raw table name in braces resolves to
that table in the run's source. `{schema}` and `{table}` resolve to the spec's target. During output
checks, the view `{schema}.temp_{table}` exposes the staged rows.

Date patterns must also use Spark syntax. PostgreSQL-style patterns such as `'yyyy-mm'` or
`'YYYY-MM'` are rejected, because in Spark `mm` means minutes and `YYYY` means week-based year.
"""

import ast
import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame

from tallyhouse.sources.raw import RawTables

_IDENTIFIER_PATTERN = re.compile(r"\w+", re.ASCII)
_FROM_TABLE_PATTERN = re.compile(r"\bFROM\s+(?:[\w{}]+\.)*([\w{}]+)", re.IGNORECASE)

# Match whole SQL comments and string literals, capturing only literals that follow another argument.
_STRING_ARGUMENT_PATTERN = re.compile(
    r"""--[^\n]*|/\*.*?\*/|,\s*('[^']*'|"[^"]*")(?=\s*[,)])|'(?:\\.|[^'\\])*'""",
    re.DOTALL,
)
_DATE_PATTERN = re.compile(
    r"(?:yy(?:yy)?|mm|dd)(?:[-/. ]?(?:yy(?:yy)?|mm|dd))*", re.IGNORECASE
)


class InvalidSpec(ValueError):
    """Raised when a spec is incomplete or inconsistent. The summary is not published."""


@dataclass(frozen=True)
class CountCheck:
    """A scalar query whose result must be at least `minimum`. `name` labels it in reports."""

    sql: str
    minimum: int = 1
    name: str | None = None

    def __post_init__(self):
        if not isinstance(self.sql, str) or not self.sql.strip():
            raise InvalidSpec("a check needs a query")
        _validate_spark_date_patterns(self.sql)
        if type(self.minimum) is not int or self.minimum < 0:
            raise InvalidSpec(
                f"a check needs a count of 0 or more, not {self.minimum!r}"
            )

    @property
    def label(self) -> str:
        """The check's name, defaulting to the first table name in its query."""
        table_match = _FROM_TABLE_PATTERN.search(self.sql)
        return self.name or (table_match[1] if table_match else self.sql)

    @classmethod
    def from_mapping(cls, config: Mapping) -> Self:
        """Create a check from a mapping with the keys `sql`, `count` and optionally `name`."""
        _validate_keys(config, {"sql", "count"}, {"name"})
        return cls(config["sql"], config["count"], config.get("name"))


@dataclass(frozen=True)
class SummarySpec:
    """A summary table definition. `query` is SQL or a function that takes the raw tables.

    If `schema` is not set, the table is published to the run's schema.
    """

    table: str
    query: str | Callable[[RawTables], DataFrame]
    input_checks: Sequence[CountCheck] = ()
    output_checks: Sequence[CountCheck] = ()
    schema: str | None = None

    def __post_init__(self):
        for name in [self.table] if self.schema is None else [self.table, self.schema]:
            if not isinstance(name, str) or not _IDENTIFIER_PATTERN.fullmatch(name):
                raise InvalidSpec(
                    f"{name!r} is not a name of letters, digits and underscores"
                )
        if not (
            callable(self.query) or (isinstance(self.query, str) and self.query.strip())
        ):
            raise InvalidSpec(f"{self.table} needs a query")
        if isinstance(self.query, str):
            _validate_spark_date_patterns(self.query)

    @classmethod
    def from_mapping(cls, config: Mapping) -> Self:
        """Create a spec from a mapping with the keys shown in the module docstring."""
        _validate_keys(
            config, {"table", "main_sql"}, {"schema", "input_check", "output_check"}
        )
        return cls(
            config["table"],
            config["main_sql"],
            _parse_checks(config.get("input_check", [])),
            _parse_checks(config.get("output_check", [])),
            config.get("schema"),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a spec from a `.json` file. Other files are parsed as Python literals, not run."""
        parse = json.loads if Path(path).suffix == ".json" else ast.literal_eval
        try:
            return cls.from_mapping(parse(Path(path).read_text(encoding="utf-8")))
        except (SyntaxError, ValueError) as error:
            raise InvalidSpec(f"{path}: {error}") from error


def _validate_spark_date_patterns(sql: str) -> None:
    for literal in filter(None, _STRING_ARGUMENT_PATTERN.findall(sql)):
        match = _DATE_PATTERN.match(literal, 1)
        if match and "yy" in match[0].lower() and not literal[match.end()].isalpha():
            spark_pattern = match[0].lower().replace("mm", "MM")
            if match[0] != spark_pattern:
                raise InvalidSpec(
                    f"'{match[0]}' is no calendar date in Spark; write '{spark_pattern}'"
                )


def _parse_checks(check_configs: object) -> tuple[CountCheck, ...]:
    if not isinstance(check_configs, list | tuple):
        raise InvalidSpec(f"expected a list of checks, not {check_configs!r}")
    return tuple(map(CountCheck.from_mapping, check_configs))


def _validate_keys(config: object, required: set[str], optional: set[str]) -> None:
    if not isinstance(config, Mapping):
        raise InvalidSpec(f"expected a mapping, not {config!r}")
    if missing := required - config.keys():
        raise InvalidSpec(f"missing keys: {sorted(missing)}")
    if unknown := config.keys() - required - optional:
        raise InvalidSpec(f"unknown keys: {sorted(unknown)}")
