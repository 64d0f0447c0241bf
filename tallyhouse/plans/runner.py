"""Build summary tables from specs: validate inputs, then stage, validate and publish the output."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joining import sampling_once
from tallyhouse.plans.specs import CountCheck, InvalidSpec, SummarySpec
from tallyhouse.sources.literal import create_literal_df
from tallyhouse.sources.raw import SCHEMAS, RawTables
from tallyhouse.tables.checks import CheckFailed, require
from tallyhouse.tables.relation import quote_name
from tallyhouse.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "summary_name string, phase string, checked_table string, observed bigint, minimum bigint, "
    "passed boolean, published boolean"
)

_RAW_TABLE_PLACEHOLDER = re.compile(r"\{(" + "|".join(SCHEMAS) + r")\}")


@dataclass
class CheckResult:
    """The result of a count check. `observed` stays None if the check never ran."""

    phase: str
    name: str
    check: CountCheck
    observed: int | None = None

    @property
    def passed(self) -> bool:
        """Whether the check ran and met its minimum count."""
        return self.observed is not None and self.observed >= self.check.minimum

    def __str__(self) -> str:
        return f"{self.name} counts {self.observed} but needs {self.check.minimum}"


class SummaryBuild:
    """A single build of a summary spec. Check results are retained even if the build fails."""

    def __init__(self, spec: SummarySpec, raw: RawTables, warehouse: Warehouse):
        target_warehouse = (
            Warehouse(raw.spark, spec.schema) if spec.schema else warehouse
        )
        self.spec = spec
        self.raw = raw
        self.target = target_warehouse.published(spec.table)
        self.published = False
        self.results = [
            CheckResult(
                phase,
                _RAW_TABLE_PLACEHOLDER.sub(r"\1", self._named(check.label)),
                check,
            )
            for phase, checks in (
                ("input", spec.input_checks),
                ("output", spec.output_checks),
            )
            for check in checks
        ]

    def run(self) -> DataFrame:
        """Publish the summary and read it back. On failure, raise and keep the existing table."""
        spark, query = self.raw.spark, self.spec.query
        self._check("input")
        summary_df = query(self.raw) if callable(query) else self._sql(query)
        staging_view = quote_name(self.target.schema, f"temp_{self.target.name}")
        with self.target.staging(summary_df) as staged:
            spark.sql(f"CREATE OR REPLACE VIEW {staging_view} AS {staged.query}")
            try:
                self._check("output")
            finally:
                spark.sql(f"DROP VIEW {staging_view}")
        self.published = True
        return self.target.read()

    def _check(self, phase: str) -> None:
        results = [result for result in self.results if result.phase == phase]
        for result in results:
            rows = self._sql(result.check.sql).take(2)
            if len(rows) != 1 or len(rows[0]) != 1:
                raise InvalidSpec(
                    f"{self.target}: the check {result.name} is not a single number"
                )
            result.observed = None if rows[0][0] is None else int(rows[0][0])
        failures = [str(result) for result in results if not result.passed]
        require(not failures, f"{self.target} is not published: {'; '.join(failures)}")

    def _named(self, template: str) -> str:
        return template.replace("{schema}", self.target.schema).replace(
            "{table}", self.target.name
        )

    def _sql(self, query: str) -> DataFrame:
        query = self._named(query)
        tables = {
            name: self.raw.read(name) for name in _RAW_TABLE_PLACEHOLDER.findall(query)
        }
        if tables:
            # Escape all braces, then unescape the table placeholders for Spark to substitute.
            query = _RAW_TABLE_PLACEHOLDER.sub(
                r"\1", query.replace("{", "{{").replace("}", "}}")
            )
        return self.raw.spark.sql(query, **tables)


@sampling_once()
def run_specs(
    specs: Sequence[SummarySpec], raw: RawTables, warehouse: Warehouse
) -> list[SummaryBuild]:
    """Build each spec in order, continuing past failures.

    Failed checks are recorded in the returned builds. Other errors are raised together at the end.
    """
    builds = [SummaryBuild(spec, raw, warehouse) for spec in specs]
    if len({str(build.target).lower() for build in builds}) < len(builds):
        raise InvalidSpec("two specs declare the same table")
    errors = []
    for build in builds:
        try:
            build.run()
        except CheckFailed as failure:
            log.error("%s", failure)
        except Exception as error:
            error.add_note(f"while building {build.target}")
            errors.append(error)
    if errors:
        raise ExceptionGroup("some summaries could not be built", errors)
    return builds


def build_check_report(
    spark: SparkSession, builds: Sequence[SummaryBuild]
) -> DataFrame:
    """Return one row per check, with its result and whether its summary was published."""
    rows = [
        (
            b.spec.table,
            r.phase,
            r.name,
            r.observed,
            r.check.minimum,
            r.passed,
            b.published,
        )
        for b in builds
        for r in b.results
    ]
    return create_literal_df(spark, rows, REPORT_SCHEMA)
