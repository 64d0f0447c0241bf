"""Tests for running the operators from the command line."""

from tallyhouse.cli import main
from tallyhouse.llm.__main__ import JOBS


def test_command_applies_options_and_publishes_result(spark, data_dir, warehouse):
    options = ["--source", f"{data_dir}/sf0.001", "--limit", "0", "--show", "0"]
    main(
        ["token_counts", *options, "--into", f"{warehouse.schema}.counts"], spark, JOBS
    )
    counts_df = warehouse.published("counts").read()
    assert (
        counts_df.filter("over_limit").count()
        == counts_df.filter("n_bytes > 0").count()
        > 0
    )
