import gzip
import random
from datetime import datetime
from itertools import pairwise

import pyarrow as pa
import pytest

from orderstrata.llm import warc
from orderstrata.llm.queries import archive_round_trip
from orderstrata.llm.warc_members import GZIP_MAGIC, ArchiveReader, compress_record
from tests.llm.corpus import (
    create_documents,
    run_reference_sql,
    table,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 1, 15, 12)


def record(block: bytes, level: int = 6) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(data: bytes, split_size: int) -> list:
    reader = ArchiveReader(pa.BufferReader(data))
    boundaries = [*range(0, len(data), split_size), len(data)]
    return [
        member
        for start, end in pairwise(boundaries)
        for member in reader.members(start, end)
    ]


@pytest.mark.parametrize("size", [997, 8_192, 70_001, 10**9])
def test_split_reads_return_each_record_once_and_ignore_nested_records(size):
    rng = random.Random(1)
    nested_archive = b"".join(record(rng.randbytes(9_000)) for _ in range(20))
    blocks = [
        b"",
        GZIP_MAGIC * 50,
        nested_archive,
        gzip.compress(b"plain"),
        record(b"inner"),
        rng.randbytes(80_000),
        b"end",
    ]
    members = read_in_ranges(b"".join(record(block, level=0) for block in blocks), size)
    assert [member.block for member in members] == blocks


@pytest.mark.parametrize("size", [1, 50, 10**9])
def test_reports_corruption_and_preserves_valid_records(size):
    # Simulated corruption: garbage bytes, an invalid checksum and a truncated final record.
    valid_records = [record(b"record %d" % i) for i in range(4)]
    data = (
        b"junk"
        + valid_records[0]
        + valid_records[1]
        + valid_records[0][:-6]
        + b"\xff" * 6
        + valid_records[2]
        + valid_records[3]
        + valid_records[1][:-9]
    )
    members = read_in_ranges(data, size)
    blocks = [member.headers and member.block for member in members]
    assert blocks == [
        None,
        b"record 0",
        b"record 1",
        None,
        b"record 2",
        b"record 3",
        None,
    ]
    assert b"".join(data[member.offset : member.end] for member in members) == data


def test_edge_case_pages_round_trip_regardless_of_split_size(spark, tmp_path):
    duplicate_html = "é" * 500
    long_html = random.Random(2).randbytes(400_000).hex()
    rows = [
        (1, "http://a/\r\nWARC-Type: revisit", duplicate_html),
        (1, "http://a/", duplicate_html),
        (9, "http://é/", duplicate_html),
        (None, None, duplicate_html),
        (2, "", None),
        (3, "http://c/", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (4, "http://d/", long_html),
    ]
    folder = str(tmp_path / "with space")
    warc.write_archives(
        with_clashing_columns(table(spark, rows, PAGES_SCHEMA)), folder, CAPTURED_AT
    )
    unsplit_rows, split_rows = (
        warc.read_archives(spark, folder, size).sort("file", "offset").collect()
        for size in (10**9, 5_000)
    )
    assert unsplit_rows == split_rows
    assert {
        row.url: (row.record_type, row.payload, row.payload_bytes)
        for row in unsplit_rows
    } == {
        "http://a/%0D%0AWARC-Type:%20revisit": ("revisit", None, 1_000),
        "http://a/": ("revisit", None, 1_000),
        **{
            url: ("response", (html or "").encode(), len((html or "").encode()))
            for _, url, html in rows[2:]
        },
    }
    headers = {row.url: row.headers for row in unsplit_rows}
    assert (
        headers["http://a/"]["warc-refers-to"] == headers["http://é/"]["warc-record-id"]
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1")
        for file in tmp_path.glob("*/*")
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, rows, PAGES_SCHEMA), folder, CAPTURED_AT)


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(
        table(spark, [], PAGES_SCHEMA), str(tmp_path / "none"), CAPTURED_AT
    )
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []


def test_round_trip_matches_reference_sql(spark, data_root, tmp_path):
    payloads = ["x" * 999, "x" * 1_000, "y" * 5_000, None, ""]
    pages = table(
        spark,
        [
            (page_id, f"http://a/{page_id}", payloads[page_id % 5])
            for page_id in range(40)
        ],
        PAGES_SCHEMA,
    )
    pages.toPandas().to_parquet(tmp_path / "pages.parquet")
    create_documents(spark, []).toPandas().to_parquet(tmp_path / "documents.parquet")
    for folder in (tmp_path, data_root / "sf0.01"):
        assert sorted(
            archive_round_trip(spark, str(folder)).collect()
        ) == run_reference_sql(folder, "archive_round_trip")
