"""Test column expressions against Python's date, fraction and string operations."""

import sys
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations
from math import floor

from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers, text
from tallyhouse.functions.evaluation import pushdown_barrier
from tallyhouse.functions.ordering import nulls_last_key
from tests.comparing import assert_rows, get_physical_plan


def assert_expression_results(spark, expression, data_type, expected):
    """Assert that `expression` on column `value` maps each key of `expected` to its value."""
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    assert_rows(df.select("value", expression), expected.items())


def test_parse_date_prefix_is_strict_and_ignores_utc_offset(spark):
    expected = {
        "2023-06-01 00:00:00+09:00": date(2023, 6, 1),
        "2023-06-01 23:00:00-11:00": date(2023, 6, 1),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2023-6-1", " 2023-06-01", "2023-06", "NaT", "", None]
        ),
    }
    assert_expression_results(
        spark, dates.parse_date_prefix("value"), "string", expected
    )


def test_extract_timestamp_prefix_requires_full_timestamp(spark):
    expected = {
        "2023-03-12 02:30:00-05:00": "2023-03-12 02:30:00",
        **dict.fromkeys(
            ["2023-06-01", "2023-06-01T00:00:00", "2023-06-01 24:00:00", None]
        ),
    }
    assert_expression_results(
        spark, dates.extract_timestamp_prefix("value"), "string", expected
    )


def test_date_formatting_preserves_wall_clock_time(spark):
    value = F.col("value")
    labels = F.array(
        dates.format_timestamp(value),
        dates.format_month(value),
        dates.format_quarter(value),
    )
    expected = {
        datetime(2023, 3, 12, 2, 30): ["2023-03-12 02:30:00", "2023-03", "2023-Q1"],
        datetime(2022, 12, 31, 23, 59, 59, 999999): [
            "2022-12-31 23:59:59",
            "2022-12",
            "2022-Q4",
        ],
        None: [None, None, None],
    }
    assert_expression_results(spark, labels, "timestamp_ntz", expected)


def test_weekdays_between_matches_brute_force_count(spark):
    days = [date(2000, 12, 20) + timedelta(days=offset) for offset in range(25)]
    expected = [
        (start, end, sum(start < day < end and day.weekday() < 5 for day in days))
        for start, end in combinations(days, 2)
    ]
    pairs_df = spark.createDataFrame(
        [row[:2] for row in expected], "earlier date, later date"
    )
    assert_rows(
        pairs_df.select("*", dates.weekdays_between("earlier", "later")), expected
    )


def test_rounded_ratio_rounds_exact_fraction_half_up(spark):
    pairs = [(num, denom) for denom in range(201) for num in range(denom + 1)]
    expected = [
        (
            num,
            denom,
            floor(Fraction(100 * num, denom) + Fraction(1, 2)) / 100 if denom else None,
        )
        for num, denom in pairs
    ]
    counts_df = spark.createDataFrame(pairs, "part bigint, whole bigint")
    assert_rows(
        counts_df.select("*", numbers.rounded_ratio(F.col("part"), F.col("whole"))),
        expected,
    )


def test_white_space_matches_unicode_property():
    python_only_separators = set("\x1c\x1d\x1e\x1f")
    python_whitespace = set(filter(str.isspace, map(chr, range(sys.maxunicode))))
    assert set(text.WHITE_SPACE) == python_whitespace - python_only_separators


def test_strip_white_space_preserves_inner_spaces_and_bom(spark):
    bom = "\N{BYTE ORDER MARK}"
    padded = f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}"
    expected = {padded: "a b", f" {bom} a": f"{bom} a", " ": ""}
    assert_expression_results(
        spark, text.strip_white_space("value"), "string", expected
    )


def test_line_count_includes_unterminated_line(spark):
    expected = {"": 0, "a": 1, "a\n": 1, "a\r\nb": 2, "\n\n": 2, "a\rb": 1, None: None}
    assert_expression_results(
        spark, text.line_count(F.col("value")), "string", expected
    )


def test_lower_ascii_preserves_non_ascii_letters(spark):
    assert_expression_results(
        spark, text.lower_ascii(F.col("value")), "string", {"RÉSEAU": "rÉseau"}
    )


def test_nulls_last_key_orders_field_by_field(spark):
    expected = [(1, "a"), (1, None), (2, "a"), (None, "a"), (None, None)]
    df = spark.createDataFrame(expected[::-1], "number int, word string")
    sort_key = nulls_last_key(number=F.col("number"), word=F.col("word"))
    assert_rows(df.orderBy(sort_key), expected, ordered=True)


def test_pushdown_barrier_prevents_duplicate_evaluation_in_filter(spark):
    digests_df = spark.range(3).select(
        pushdown_barrier(F.md5(F.col("id").cast("string"))).alias("digest")
    )
    assert get_physical_plan(digests_df.filter(F.col("digest") > "c")).count("md5") == 1
