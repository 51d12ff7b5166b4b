"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles, and read them back.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id
to its bundle, frame and offset within the frame. Tasks write bundles under new random names, and
only index rows from successful tasks are committed, so orphaned bundles from failed or retried
tasks are never read. Bundles are accessed through Arrow file systems, so the folder can be on a
shared mount, HDFS, S3 or Google Cloud Storage.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clinicrelay.llm.arrays import slice_by_bytes
from clinicrelay.llm.frames import sanitize_text
from clinicrelay.llm.seekable import SeekableReader, SeekableWriter
from clinicrelay.sources.files import qualify_path
from clinicrelay.storage import scratch_tables

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

# Profile URI defined by the WARC standard for revisit records with an identical payload.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DEFAULT_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class ArchiveLayout:
    """Frames roll over at ``frame_bytes`` uncompressed, and bundles at ``bundle_bytes`` on disk."""

    frame_bytes: int = 1 << 18
    bundle_bytes: int = 1 << 30
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per (page_id, url, html) row to a new archive, with html as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id is stored as a response and the rest as revisits of it. Smaller ones are always responses.

    Null html becomes an empty payload, and null ids sort lowest. Duplicate rows produce identical
    records, so rows tied for the highest id are all responses. Control characters and spaces in
    URLs are percent-encoded, and missing URLs become ``about:blank``. Other columns are ignored.
    """
    spark = pages.sparkSession
    bundles_uri = f"{qualify_path(spark, folder)}/bundles"
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["payload"])
        )
        records = (
            _format_record(row, warc_date)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        return _write_bundles(
            _group_into_frames(records, layout.frame_bytes), bundles_uri, layout
        )

    with scratch_tables(spark) as materialize:
        digest_groups = (
            captures.where(F.length("payload") >= min_revisit_bytes)
            .select("sha1", F.struct("page_id", "url").alias("page"))
            .groupBy("sha1")
            .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        )
        # Materialize so both join sides are plain shuffles, letting Spark split a skewed digest.
        originals = materialize(digest_groups.where(F.col("copies") > 1).drop("copies"))
        joined = captures.join(originals, "sha1", "left")
        joined.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: one (record_id, page_id, bundle, frame, offset) row per record."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all records back from the bundles. See :func:`fetch_records`."""
    return fetch_records(read_index(spark, folder), folder, payloads)


def fetch_records(index_df: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records for the given index rows, decompressing only the frames that contain them.

    The output follows ``RECORD_SCHEMA``. Size and digest (base32 SHA-1) describe the full payload,
    even for a revisit, which stores no payload and references its response by record and page id.
    Every payload read is verified against its digest, but only returned if ``payloads`` is true.
    """
    bundles_uri = f"{qualify_path(index_df.sparkSession, folder)}/bundles"

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(bundles_uri)
        for batch in batches:
            for bundle, locations in zip(batch["bundle"].to_pylist(), batch["places"]):
                with fs.open_input_file(f"{path}/{bundle}") as file:
                    records = list(
                        _read_records(SeekableReader(file), locations.as_py(), payloads)
                    )
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    frame_bucket = F.floor(F.col("frame") / _FRAMES_PER_READ)
    locations = F.sort_array(F.collect_list(F.struct("frame", "offset"))).alias(
        "places"
    )
    splits = (
        index_df.groupBy("bundle", frame_bucket)
        .agg(locations)
        .select("bundle", "places")
    )
    # These rows are tiny but expensive to process, so Spark must not coalesce their partitions.
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return splits.repartition(num_partitions).mapInArrow(
        fetch_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _format_record(row: dict, warc_date: str) -> tuple[dict, bytes]:
    """Return the index entry and serialized WARC record for a page."""
    original = row["original"]
    payload = row["payload"]
    is_revisit = original is not None and original["page_id"] != row["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(row, row["sha1"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
        "Page-ID": row["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": _record_id(original, row["sha1"]),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    entry = {"record_id": fields["WARC-Record-ID"], "page_id": row["page_id"]}
    return entry, _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _record_id(page: dict, sha1: str) -> str:
    name = f"{page['url']} {page['page_id']} {sha1}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(url: str) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url) or _DEFAULT_URL
    )


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _group_into_frames(
    records: Iterable[tuple[dict, bytes]], frame_bytes: int
) -> Iterator[tuple[list[dict], bytes]]:
    """Pack whole records into frame buffers, adding each record's offset to its index entry."""
    entries, content = [], bytearray()
    for entry, record in records:
        entries.append(entry | {"offset": len(content)})
        content += record
        if len(content) >= frame_bytes:
            yield entries, content
            entries, content = [], bytearray()
    if entries:
        yield entries, content


def _write_bundles(
    frames: Iterator[tuple[list[dict], bytes]], bundles_uri: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    """Write frames to bundles, rolling over at the size limit, and yield their index rows."""
    fs, path = _resolve_file_system(bundles_uri)
    frame = next(frames, None)
    while frame:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{bundle_name}", compression=None) as stream:
            writer = SeekableWriter(stream, layout.level)
            while frame and stream.tell() < layout.bundle_bytes:
                entries, content = frame
                location = {"bundle": bundle_name, "frame": writer.write_frame(content)}
                yield pa.RecordBatch.from_pylist(
                    [entry | location for entry in entries], INDEX_SCHEMA
                )
                frame = next(frames, None)
            writer.finish()


def _read_records(
    reader: SeekableReader, locations: list[dict], payloads: bool
) -> Iterator[dict]:
    frame_index, content = None, b""
    for location in locations:
        if location["frame"] != frame_index:
            frame_index = location["frame"]
            content = reader.read_frame(location["frame"])
        record = _parse_record(content, location["offset"])
        yield record if payloads else record | {"payload": None}


def _parse_record(content: bytes, offset: int) -> dict:
    fields, block_start = _parse_header(content, offset)
    http_headers, payload_start = _parse_header(content, block_start)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = content[payload_start : block_start + int(fields["Content-Length"])]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} has another digest"
            )
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": (
            int(http_headers["Content-Length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "refers_to": refers_to and int(refers_to),
        "payload": payload,
    }


def _parse_header(content: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at ``start`` and return its fields and the offset of the body."""
    end = content.index(_BLANK_LINE, start)
    lines = content[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)
