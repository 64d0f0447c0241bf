"""Test that WARC archives round-trip losslessly. All pages and file corruption are synthetic."""

import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException

from tallyhouse.definitions import load_definition
from tallyhouse.llm import warc
from tallyhouse.llm.seekable import SeekableReader
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def make_pages_df(spark, bodies):
    rows = [
        (page_id, f"http://example.com/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


@pytest.fixture
def archive(spark, tmp_path):
    """Write 300 pages as several multi-frame bundles to a directory with a space in its name."""
    archive_dir = tmp_path / "my archive"
    pages_df = make_pages_df(spark, map(prose, range(300))).coalesce(1)
    warc_date = datetime(2023, 6, 1, tzinfo=UTC)
    warc.write_archive(
        pages_df, str(archive_dir), warc_date, frame_bytes=5_000, bundle_bytes=40_000
    )
    return archive_dir


def test_edge_case_and_duplicate_payloads_match_sql(spark, tmp_path, as_if_large):
    duplicates = ["é" * 50, "x" * 99, None, ""] * 20
    bodies = [*EDGE_CASE_TEXTS, FAKE_WARC_HEADER, prose(0, 500_000), *duplicates]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, bodies), "digest", "payload", "refers_to"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    result_df = warc.warc_round_trip(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), load_definition("warc_round_trip"))
    assert result_df.filter("record_type = 'revisit'").count() == 19


def test_sample_pages_match_sql(spark, sample):
    assert_matches_sql(
        warc.warc_round_trip(spark, sample), sample, load_definition("warc_round_trip")
    )


def test_handles_null_ids_duplicate_ids_and_header_unsafe_urls(spark, tmp_path):
    body = "x" * 100
    rows = [(None, None), (1, "a b\r\nX: é"), (1, ""), (2, "u"), (2, "u")]
    warc.write_archive(
        spark.createDataFrame([(*r, body) for r in rows], PAGE_SCHEMA), str(tmp_path)
    )
    records_df = warc.read_archive(spark, str(tmp_path))
    expected = [
        (None, "about:blank", body.encode(), None),
        (1, "a%20b%0D%0AX:%20%C3%A9", body.encode(), None),
        (1, "about:blank", body.encode(), None),
        *[(2, "u", None, 1)] * 2,
    ]
    assert_rows(records_df.select("page_id", "url", "payload", "refers_to"), expected)
    records_by_page = {row.page_id: row for row in records_df.collect()}
    assert records_by_page[2].refers_to_record == records_by_page[1].record_id
    assert (
        records_by_page[2].payload_digest == hashlib.sha256(body.encode()).hexdigest()
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert warc.write_archive(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert warc.read_archive(spark, str(tmp_path)).select("payload").isEmpty()


def test_bundle_is_standard_zstd_with_independent_frames(archive):
    bundles = list(archive.glob("bundles/*"))
    assert len(bundles) > 1 and all(path.name.endswith(".warc.zst") for path in bundles)
    largest_bundle = max(bundles, key=lambda path: path.stat().st_size).read_bytes()
    stream = zstandard.ZstdDecompressor().stream_reader(
        largest_bundle, read_across_frames=True
    )
    reader = SeekableReader(pa.BufferReader(largest_bundle))
    frames = [reader.frame(i) for i in range(len(reader))]
    assert len(frames) > 1 and b"".join(frames) == stream.read()
    assert {(frame[:10], frame[-4:]) for frame in frames} == {
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    }
    assert b"\r\nWARC-Date: 2023-06-01T00:00:00Z\r\n" in frames[0]
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(largest_bundle[:-1]))


def test_fetches_record_without_reading_other_frames(spark, archive):
    index_df = (
        warc.read_archive_index(spark, str(archive))
        .filter("frame = 2 AND offset > 0")
        .limit(1)
    )
    entry = index_df.first()
    with open(archive / "bundles" / entry.bundle, "r+b") as bundle:
        bundle.seek(100)
        bundle.write(b"damage to the first frame")
    fetched_df = warc.read_archive(spark, str(archive), index_df)
    assert_rows(fetched_df.select("payload"), [(prose(entry.page_id).encode(),)])
    with pytest.raises(PySparkException, match="ZstdError"):
        warc.read_archive(spark, str(archive)).collect()


def test_ignores_orphaned_bundle_from_failed_task_attempt(spark, archive):
    duplicate_bundle = next(archive.glob("bundles/*")).read_bytes()
    (archive / "bundles" / "lost.warc.zst").write_bytes(duplicate_bundle)
    assert warc.read_archive(spark, str(archive)).count() == 300
