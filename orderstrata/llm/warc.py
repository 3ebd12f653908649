"""Write pages as WARC archives, and read archives in byte-range splits so that large files are read in parallel.

Tasks open the files directly through PyArrow. Folders may be on a shared mount, HDFS, S3 or GCS.
"""

import base64
import itertools
import math
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.llm.tables import scratch_tables, sanitize_utf8
from orderstrata.llm.tasks import Batches, Columns, slice_batches, map_batches
from orderstrata.llm.warc_members import (
    ArchiveReader,
    GzipMember,
    compress_record,
    content_length,
    format_headers,
    parse_message,
)
from orderstrata.operators.joins import null_safe_join

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"
REFERRED_PAGE_ID_FIELD = "WARC-Refers-To-Page-ID"
CORRUPT_RECORD_TYPE = "damaged"

RECORD_COLUMNS = {
    "file": "string",
    "offset": "long",
    "length": "long",
    "record_type": "string",
    "url": "string",
    "headers": "map<string, string>",
    "payload": "binary",
    "payload_bytes": "long",
    "declared_sha1": "string",
}

TASK_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1_000,
    level: int = 3,
) -> None:
    """Write one record per ``(page_id, url, html)`` row into a new folder. ``captured_at`` is in UTC.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes
    a response record and the others become revisit records that refer to it. Null HTML is written as an empty payload,
    and the header for a null URL or id is omitted. Rows without an id are always responses, and duplicate rows produce
    duplicate records. Control characters in URLs are percent-encoded.

    Each task writes to a hidden temporary file and renames it on completion, so tasks are safe to retry.
    """
    filesystem, path = _resolve_filesystem(folder)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.create_dir(path)

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        sanitize_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    rows = rows.withColumns(
        {"sha1": F.unhex(F.sha1("payload")), "bytes": F.length("payload")}
    )
    with scratch_tables(pages.sparkSession) as store:
        originals = store(
            rows.filter(f"bytes >= {min_revisit_bytes}")
            .groupBy("sha1", "bytes")
            .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
            .filter("first < original")
            .drop("first")
        )
        records = null_safe_join(rows, originals, ["sha1", "bytes"], "left").selectExpr(
            "page_id",
            "url",
            "payload",
            "sha1",
            "IF(page_id < original, original, NULL) AS original",
        )
        write_partition = partial(
            _write_file,
            folder=folder,
            date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
            level=level,
        )
        map_batches(records, write_partition, "file string").write.format("noop").mode(
            "append"
        ).save()


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 4 << 20
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``folder`` into one row per record, with the ``RECORD_COLUMNS`` schema.

    Files are divided into splits of ``split_bytes``. A task scans its split for the gzip magic bytes, validates a
    candidate by decoding it, and reads the records that start in the split. ``split_bytes`` does not affect the result.

    ``headers`` holds the WARC fields keyed by lowercase name. ``payload`` is the undecoded block after any HTTP
    headers. For a revisit it is null, and ``payload_bytes`` is the declared HTTP Content-Length. A corrupt byte range
    produces a row of type ``damaged``, and reading resumes after it. Empty files and folders produce no rows.
    """
    if split_bytes < 1:
        raise ValueError("A split needs at least one byte")
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(folder)
    )
    files = files.select("path", "length").filter("length > 0")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    splits = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start", "length"
    )
    splits = splits.selectExpr(
        "path", "start", f"least(start + {split_bytes}L, length) AS end"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / TASK_BYTES)
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items()
    )
    return map_batches(splits.repartition(num_partitions), _read_splits, schema)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe="/:@"))


def _write_file(
    batches: Batches, folder: str, date: str, level: int
) -> Iterator[Columns]:
    rows = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    first_row = next(rows, None)
    if first_row is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():05}.warc.gz"
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for row in itertools.chain([first_row], rows):
            file.write(_build_record(date=date, level=level, **row))
    filesystem.move(temp_path, f"{path}/{filename}")
    yield {"file": [filename]}


def _build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    original: int | None,
    date: str,
    level: int,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, sha1, date),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if original is None:
        return compress_record(fields, http_headers + payload, level)
    reference_fields = {
        "WARC-Refers-To": _record_id(original, sha1, date),
        REFERRED_PAGE_ID_FIELD: original,
    }
    return compress_record(
        fields | {"WARC-Profile": REVISIT_PROFILE} | reference_fields,
        http_headers,
        level,
    )


def _record_id(page_id: int | None, sha1: bytes, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{sha1.hex()}').urn}>"


def _read_splits(batches: Batches) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = _resolve_filesystem(split["path"])
        with filesystem.open_input_file(path) as file:
            for member in ArchiveReader(file).members(split["start"], split["end"]):
                rows.append(
                    (
                        split["path"],
                        member.offset,
                        member.end - member.offset,
                        *_parse_member(member),
                    )
                )
                buffered_bytes += len(member.block) + 1_024
                if buffered_bytes > _BATCH_BYTES:
                    yield dict(
                        zip(RECORD_COLUMNS, zip(*rows, strict=True), strict=True)
                    )
                    rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(RECORD_COLUMNS, zip(*rows, strict=True), strict=True))


def _parse_member(member: GzipMember) -> tuple:
    """Parse a member into values for the ``RECORD_COLUMNS`` from ``record_type`` onwards."""
    headers = member.headers
    if headers is None:
        return CORRUPT_RECORD_TYPE, None, None, None, None, None
    is_http = headers.get("content-type", "").startswith("application/http")
    http_fields, payload = (
        parse_message(member.block) if is_http else ({}, member.block)
    )
    size = len(payload)
    if headers["warc-type"] == "revisit":
        payload, size = None, content_length(http_fields)
    return (
        headers["warc-type"],
        headers.get("warc-target-uri"),
        headers,
        payload,
        size,
        _parse_payload_sha1(headers),
    )


def _parse_payload_sha1(headers: dict[str, str]) -> str | None:
    """Return the payload digest as lowercase hex, or None if it is not a base32- or hex-encoded SHA-1."""
    digest = re.fullmatch(
        "(?ai)sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))",
        headers.get("warc-payload-digest", ""),
    )
    if digest is None:
        return None
    return base64.b32decode(digest[1].upper()).hex() if digest[1] else digest[2].lower()
