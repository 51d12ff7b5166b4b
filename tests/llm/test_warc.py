"""Tests for WARC archives, using synthetic pages. One mimics a WARC record to test record framing."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pyarrow as pa
import pytest
import zstandard

from clinicrelay.llm.seekable import SeekableReader
from clinicrelay.llm.warc import (
    ArchiveLayout,
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from tests.llm.support import generate_text

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
PAGE_ROWS = [
    (n, f"https://example.org/{n}", f"<p>{generate_text(n % 70, 300)}")
    for n in range(100)
] + [
    (100, None, None),
    (101, "https://example.org/a b\r\nWARC-Type: revisit", ""),
    (102, "https://example.org/é", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n😀"),
    (103, "https://example.org/long", generate_text("long", 200_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    pages_df = spark.createDataFrame(PAGE_ROWS, PAGE_SCHEMA).selectExpr(
        "*", "1 AS sha1", "2 AS payload"
    )
    write_archive(
        pages_df,
        str(archive_dir),
        layout=ArchiveLayout(frame_bytes=6000, bundle_bytes=9000),
    )
    # Simulate a partial file left behind by a failed task.
    (archive_dir / "bundles" / "orphan.tmp").write_bytes(b"cut short")
    return archive_dir


def count_record_types(spark, tmp_path, rows, **options):
    write_archive(spark.createDataFrame(rows, PAGE_SCHEMA), str(tmp_path), **options)
    records_df = read_archive(spark, str(tmp_path)).select(
        "page_id", "record_type", "refers_to"
    )
    return Counter(records_df.collect())


def test_archive_round_trips_all_pages(spark, archive):
    records = {row.page_id: row for row in read_archive(spark, str(archive)).collect()}
    last_page_id_by_html = {html or "": page_id for page_id, _, html in PAGE_ROWS}
    assert len(records) == len(PAGE_ROWS)
    for page_id, _, html in PAGE_ROWS:
        payload = (html or "").encode()
        record = records[page_id]
        response = records[last_page_id_by_html[html or ""]]
        assert record.payload_bytes == len(payload) and response.payload == payload
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        revisit_fields = ("revisit", response.page_id, response.record_id)
        expected = ("response", None, None) if record is response else revisit_fields
        assert (
            record.record_type,
            record.refers_to,
            record.refers_to_record,
        ) == expected
    assert [records[n].url for n in (100, 101, 102)] == [
        "about:blank",
        "https://example.org/a%20b%0D%0AWARC-Type:%20revisit",
        "https://example.org/é",
    ]


def test_index_and_seek_table_locate_each_record(spark, archive):
    entries = read_index(spark, str(archive)).collect()
    assert (
        max(entry.frame for entry in entries)
        > 1
        < max(entry.offset for entry in entries)
    )
    for entry in entries:
        data = (archive / "bundles" / entry.bundle).read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = list(struct.iter_unpack("<II", data[-9 - 8 * num_frames : -9]))
        start = sum(
            compressed_size for compressed_size, _ in frame_sizes[: entry.frame]
        )
        content = zstandard.decompress(
            data[start : start + frame_sizes[entry.frame][0]]
        )
        assert (magic, len(content)) == (0x8F92EAB1, frame_sizes[entry.frame][1])
        header_lines = (
            content[entry.offset :].partition(b"\r\n\r\n")[0].decode().split("\r\n")
        )
        assert (
            header_lines[0] == "WARC/1.1"
            and f"WARC-Record-ID: {entry.record_id}" in header_lines
        )


def test_standard_zstd_decoder_reads_entire_bundle(archive):
    def decompress_bundle(path):
        stream = io.BytesIO(path.read_bytes())
        return (
            zstandard.ZstdDecompressor()
            .stream_reader(stream, read_across_frames=True)
            .read()
        )

    contents = [decompress_bundle(path) for path in archive.glob("bundles/*.warc.zst")]
    assert len(contents) > 4 and all(
        content.endswith(b"\r\n\r\n") for content in contents
    )
    assert sum(content.count(b"\r\nWARC-Record-ID: ") for content in contents) == len(
        PAGE_ROWS
    )


def test_fetches_single_record(spark, archive):
    index_df = read_index(spark, str(archive)).where("page_id = 77")
    assert (
        fetch_records(index_df, str(archive)).first().payload
        == PAGE_ROWS[77][2].encode()
    )


def test_detects_corrupt_bundles(archive):
    data = next(archive.glob("bundles/*.warc.zst")).read_bytes()
    for truncated in (data[:-1], data[1:], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(pa.BufferReader(truncated))
    bit_flipped = data[:99] + bytes([data[99] ^ 1]) + data[100:]
    with pytest.raises(zstandard.ZstdError):
        SeekableReader(pa.BufferReader(bit_flipped)).read_frame(0)


def test_handles_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (None, "u", "abc"), *[(0, "u", "abc")] * 2]
    assert count_record_types(spark, tmp_path, rows, min_revisit_bytes=3) == {
        (1, "response", None): 1,
        (2, "response", None): 1,
        (0, "response", None): 2,
        (None, "revisit", 0): 1,
    }


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert not count_record_types(spark, tmp_path, [])
