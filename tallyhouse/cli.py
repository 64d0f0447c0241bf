"""Run a Tallyhouse job, with its parameters as options. A failed job exits with status 1."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from tallyhouse.jobs import JOBS
from tallyhouse.plans.specs import SummarySpec
from tallyhouse.session import session_builder
from tallyhouse.sources.jdbc import Database
from tallyhouse.tables.warehouse import Warehouse, drop_scratch_schemas

_PARSERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Database: Database.from_file,
    SummarySpec: SummarySpec.from_file,
}

_OPTION_HELP = {
    "source": "a folder of Parquet tables, or catalog:<schema>; name jobs also take text:<folder>",
    "schema": "the schema to write to, created if absent",
    "database": "a JSON file of connection settings",
    "specs": "files that each declare a summary",
    "model_path": "the folder of a saved model",
    "files_per_batch": "how many landed files to load at a time; all by default",
    "loaded_at": "the load time to stamp rows with, such as 2023-06-09T10:00",
    "run_date": "the day that the run is for, such as 2023-06-09; today by default",
    "symbols": "the tickers to read; all by default",
    "split_by": "an integer, date or timestamp column by which to divide the read",
    "columns": "column definitions, such as 'id bigint, score smallint'",
    "through": "the last day for which rows are expected; the latest in any table by default",
    "buckets": "the number of buckets; that of the shuffle partitions by default",
    "strict": "fail instead of only reporting",
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--into", type=_parse_table_name, help="publish the result as SCHEMA.TABLE"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print, 20 by default"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Callable] = JOBS,
) -> None:
    """Run the job named in `argv`, by default in a new session with a persistent catalog."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    target_table = options.pop("into")
    rows_to_show = options.pop("show")
    with _managed_session(job_name) if spark is None else nullcontext(spark) as session:
        result = jobs[job_name](session, **options)
        if target_table is not None:
            schema, table = target_table
            result = Warehouse(session, schema).publish(table, result)
        if rows_to_show:
            result.show(rows_to_show, truncate=False)


@contextmanager
def _managed_session(job: str) -> Iterator[SparkSession]:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    with session_builder(
        f"tallyhouse {job}"
    ).enableHiveSupport().getOrCreate() as spark:
        try:
            yield spark
        finally:
            drop_scratch_schemas(spark)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        argument_kwargs = {"action": "store_true"}
    elif get_origin(param_type) is Sequence:
        argument_kwargs = {
            "type": _with_usage_errors(_PARSERS[get_args(param_type)[0]]),
            "nargs": "+",
        }
    else:
        argument_kwargs = {"type": _with_usage_errors(_PARSERS[param_type])}
    # Scratch schemas are dropped when the command exits, so an explicit schema is required.
    required = parameter.default is parameter.empty or parameter.name == "schema"
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=required,
        default=argparse.SUPPRESS,
        help=_option_help(parameter),
        **argument_kwargs,
    )


def _option_help(parameter: inspect.Parameter) -> str | None:
    if type(parameter.default) in (str, int, date, datetime):
        return f"{parameter.default} by default"
    return _OPTION_HELP.get(parameter.name)


def _with_usage_errors(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap `parse` so that its exception message appears in the argparse usage error."""

    def wrapper(text: str) -> object:
        try:
            return parse(text)
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return wrapper


def _parse_table_name(text: str) -> tuple[str, str]:
    schema, _, table = text.partition(".")
    if not (schema and table):
        raise argparse.ArgumentTypeError("expected SCHEMA.TABLE")
    return schema, table
