"""Test the CLI in the current Spark session and in subprocesses sharing a persistent catalog."""

import os
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pytest

import tallyhouse
from tallyhouse.cli import build_parser, main
from tallyhouse.definitions import load_definition
from tallyhouse.jobs import JOBS
from tests.comparing import assert_matches_sql
from tests.inputs import make_fetched_bar, write_raw_file

PROJECT_ROOT = Path(tallyhouse.__file__).parents[1]


def test_parses_options_using_parameter_types():
    command = "price_version_check --source a --schema b --load-times 2023-05-05 2023-06-06T10:30"
    options = build_parser().parse_args(command.split())
    assert options.load_times == [datetime(2023, 5, 5), datetime(2023, 6, 6, 10, 30)]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("mau_summary_build --source in", "--schema"),
        ("daily_run --source in --schema out --run-date tomorrow", "tomorrow"),
        (
            "summary_spec_runner --source in --schema out --specs absent.json",
            "absent.json",
        ),
        ("first_last_channel --source in --into unqualified", "SCHEMA.TABLE"),
    ],
)
def test_invalid_command_prints_error(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_prints_and_publishes_report(spark, awkward, warehouse, capsys):
    main(
        [
            "top_users_by_revenue",
            "--source",
            awkward,
            "--into",
            f"{warehouse.schema}.top",
        ],
        spark,
    )
    assert "revenue_rank" in capsys.readouterr().out
    published_df = warehouse.published("top").read()
    assert_matches_sql(published_df, awkward, load_definition("top_users_by_revenue"))


def test_readme_lists_every_job():
    readme = (PROJECT_ROOT / "README.md").read_text(encoding="utf-8")
    assert [job for job in JOBS if f"`{job}`" not in readme] == []


def test_scheduled_load_resumes_in_new_process(tmp_path):
    command = [sys.executable, "-m", "tallyhouse", "price_daily_stream_upsert"]
    command += ["--source", str(tmp_path), "--schema", "markets"]
    environment = os.environ | {
        "PYTHONPATH": str(PROJECT_ROOT),
        "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell",
    }

    def run_cli():
        result = subprocess.run(
            command,
            cwd=tmp_path,
            env=environment,
            capture_output=True,
            text=True,
            timeout=600,
        )
        assert result.returncode == 0, result.stderr
        return result.stdout

    fetched_at = datetime(2023, 6, 2, 10)
    first_file = write_raw_file(
        tmp_path,
        "price_history",
        [make_fetched_bar(date(2023, 5, 31), 31.25, fetched_at)],
    )
    assert "31.25" in run_cli()

    # Corrupt the processed file so that the second run fails if it reads it again.
    first_file.write_text("no longer Parquet")
    write_raw_file(
        tmp_path,
        "price_history",
        [make_fetched_bar(date(2023, 6, 1), 32.75, fetched_at)],
    )
    stdout = run_cli()
    assert "31.25" in stdout
    assert "32.75" in stdout
