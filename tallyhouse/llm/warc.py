"""WARC archives stored as seekable Zstandard bundles, indexed by record id.

An archive is a folder. `bundles/*.warc.zst` contain WARC 1.1 records, batched into frames for
better compression. `index` is a Parquet table with each record's bundle, frame and offset in the
frame, so reading a record decompresses a single frame regardless of archive size.

Each task attempt uses unique bundle names, and Spark commits the index rows of only one attempt.
Orphaned files from a lost executor are not referenced by the index, so they are never read.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.filesystem import qualify_path
from tallyhouse.functions.numbers import int_div
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.seekable import SeekableReader, SeekableWriter
from tallyhouse.llm.tasks import sanitize_text
from tallyhouse.operators.skew import salted_join_by_counts
from tallyhouse.scratch import materialize, make_scratch_path
from tallyhouse.settings import SHUFFLE_PARTITIONS
from tallyhouse.shipping import ship_library

# WARC 1.1 profile URI for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_NO_URI = "about:blank"

_FRAMES_PER_RUN = 16

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)


def warc_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to a scratch archive, read it back and return each record's metadata."""
    archive_path = make_scratch_path(spark, "archive")
    write_archive(read_table(spark, source, "pages"), archive_path)
    return read_archive(spark, archive_path).select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def write_archive(
    pages: DataFrame,
    archive_path: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new archive and return its index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes a
    `response` and the others become `revisit` records that refer to it. Null html is written as an
    empty payload. A page with a null id is always a response. Duplicate rows are all written, with
    the same record id. URLs are percent-encoded as needed for the header and default to
    `about:blank`. Other columns are ignored, and empty input produces an empty index.

    Records are dated `fetched_at`, which defaults to now. A frame or bundle is closed only after
    reaching its target size, so a large record is never split. `archive_path` can be any URI
    accessible to both Spark and Arrow.
    """
    spark = pages.sparkSession
    ship_library(spark)
    archive_path = qualify_path(spark.sparkContext, archive_path)
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _build_frames(
            (_build_record(page, warc_date) for page in _rows(batches)), frame_bytes
        )
        for first_frame in frames:
            yield from _write_bundle(
                archive_path, chain([first_frame], frames), bundle_bytes
            )

    annotated_pages = hashed_pages.join(
        _find_revisits(hashed_pages, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    annotated_pages.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{archive_path}/index")
    return read_archive_index(spark, archive_path)


def read_archive_index(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read each record's `record_id`, `page_id`, `bundle`, `frame`, frame `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_path}/index"
    )


def read_archive(
    spark: SparkSession, archive_path: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records in an archive, or only those whose `record_id` is in `record_ids`.

    A revisit has a null `payload` but keeps the original's `payload_bytes` and `payload_digest`. It
    references its response by page id in `refers_to` and by record id in `refers_to_record`. Only
    frames containing a requested record are read. A corrupt frame or bundle fails the job.
    """
    ship_library(spark)
    archive_path = qualify_path(spark.sparkContext, archive_path)
    index = read_archive_index(spark, archive_path)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, bundle_dir = _resolve_bundle_folder(archive_path)
        for bundle, entries in groupby(_rows(batches), itemgetter("bundle")):
            with filesystem.open_input_file(f"{bundle_dir}/{bundle}") as file:
                reader = SeekableReader(file)
                for frame_index, frame_entries in groupby(entries, itemgetter("frame")):
                    frame = reader.frame(frame_index)
                    records = [
                        frame[e["offset"] : e["offset"] + e["length"]]
                        for e in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, records)), _RECORD_SCHEMA
                    )

    frame_bucket = int_div(F.col("frame"), _FRAMES_PER_RUN)
    locations = index.select("bundle", "frame", "offset", "length")
    repartitioned = locations.repartition(
        SHUFFLE_PARTITIONS.get(spark), "bundle", frame_bucket
    )
    sorted_locations = repartitioned.sortWithinPartitions(*locations.columns)
    return sorted_locations.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's `page_id` and `digest`, with the original page id in `refers_to`."""
    eligible = pages.where(
        F.isnotnull("page_id") & (F.octet_length("payload") >= min_bytes)
    )
    digests = materialize(eligible.select("page_id", "digest"))
    digest_counts = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    duplicate_digests = materialize(digest_counts.where(F.col("copies") > 1))
    duplicate_pages = salted_join_by_counts(
        digests, duplicate_digests, "digest", "copies"
    )
    return materialize(
        duplicate_pages.where(F.col("page_id") > F.col("refers_to")).distinct()
    )


def _rows(batches: Iterable[pa.RecordBatch], chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _build_record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    """Return the index entry and serialised WARC record for a page."""
    headers = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION) or _NO_URI,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + _BLANK_LINE
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"])
        headers["Refers-To-Page-ID"] = page["refers_to"]
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    entry = {"record_id": headers["WARC-Record-ID"], "page_id": page["page_id"]}
    return entry, warc_header + _BLANK_LINE + block + _BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _parse_record(record: bytes) -> dict:
    warc_header, _, body = record.partition(_BLANK_LINE)
    version, *lines = warc_header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("the index does not point at a WARC record")
    headers = dict(line.split(": ", 1) for line in lines)
    http_header, _, payload = body[: int(headers["Content-Length"])].partition(
        _BLANK_LINE
    )
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "record_id": headers["WARC-Record-ID"],
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "payload": payload if headers["WARC-Type"] == "response" else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http_header)[1]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("WARC-Refers-To"),
    }


def _build_frames(
    records: Iterable[tuple[dict, bytes]], target_bytes: int
) -> Iterator[tuple[list[dict], bytes]]:
    """Batch `records` into frames, yielding index entries (with `offset`, `length`) and content."""
    entries, content = [], bytearray()
    for entry, record in records:
        entries.append(entry | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= target_bytes:
            yield entries, content
            entries, content = [], bytearray()
    if entries:
        yield entries, content


def _write_bundle(
    archive_path: str, frames: Iterable[tuple[list[dict], bytes]], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write `frames` to a temporary file until it reaches `target_bytes`; rename on completion."""
    filesystem, bundle_dir = _resolve_bundle_folder(archive_path)
    filesystem.create_dir(bundle_dir)
    name = f"{uuid.uuid4().hex}.warc.zst"
    with filesystem.open_output_stream(
        f"{bundle_dir}/{name}.open", compression=None
    ) as file:
        writer = SeekableWriter(file)
        for entries, content in frames:
            location = {"bundle": name, "frame": writer.add_frame(content)}
            yield pa.RecordBatch.from_pylist(
                [entry | location for entry in entries], _INDEX_SCHEMA
            )
            if file.tell() >= target_bytes:
                break
        writer.finish()
    filesystem.move(f"{bundle_dir}/{name}.open", f"{bundle_dir}/{name}")


def _resolve_bundle_folder(archive_path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and bundle directory for a Hadoop-style `archive_path`."""
    if archive_path.startswith("file:"):
        return fs.LocalFileSystem(), f"{archive_path.removeprefix('file:')}/bundles"
    return fs.FileSystem.from_uri(
        quote(re.sub(r"\As3a:", "s3:", f"{archive_path}/bundles"), "/:@")
    )
