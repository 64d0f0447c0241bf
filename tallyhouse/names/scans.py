"""Scan raw downloads as whole files, comma-split lines or parsed CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import line_count
from tallyhouse.names.downloads import FIELDS, read_downloads
from tallyhouse.operators import delimited
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.raw import Source


def scan_text_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw download's size, first line and the lowest file id with identical content.

    Files are compared by SHA-256 digest, so each body is read once and never shuffled.
    """
    body = F.col("body")
    file_stats = materialize(
        read_downloads(spark, source).select(
            "file_id",
            "source_path",
            F.octet_length(body).cast("long").alias("byte_count"),
            F.char_length(body).cast("long").alias("char_count"),
            line_count(body).alias("line_count"),
            F.substring_index(body, "\n", 1).alias("first_line"),
            F.unhex(F.sha2(body, 256)).alias("digest"),
        )
    )
    files_with_body = file_stats.filter(F.isnotnull("digest"))
    first_copies = files_with_body.groupBy("digest").agg(
        F.min("file_id").alias("first_copy_id")
    )
    return skew_aware_join(file_stats, first_copies, ["digest"]).drop("digest")


def split_text_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Number each line after the header and split it on every comma, without quote handling."""
    documents = read_downloads(spark, source).select("file_id", "body")
    return delimited.split_literally(documents, "body", FIELDS)


def scan_csv_records(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Parse all downloads as CSV, supporting quoted fields and any line ending.

    Malformed lines are skipped (see `malformed_csv_lines`), or fail the job if `strict` is set.
    """
    lines = _read_csv_lines(spark, source, strict)
    return lines.filter(F.isnull("malformed_line")).select("file_id", *FIELDS)


def malformed_csv_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return CSV lines with invalid quoting or a field count other than two, with their file."""
    lines = _read_csv_lines(spark, source, strict=False)
    return lines.filter(F.isnotnull("malformed_line")).drop(*FIELDS)


def _read_csv_lines(spark: SparkSession, source: Source, strict: bool) -> DataFrame:
    documents = read_downloads(spark, source).select("file_id", "source_path", "body")
    return delimited.split_csv(documents, "body", FIELDS, strict)
