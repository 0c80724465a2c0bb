"""Write pages to WARC archives with revisit records, and read any WARC archive as a table of chunks.

The reader streams each payload as rows of (`record_id`, `chunk_no`, `data`), each with the running
length and SHA-256 of the payload. A task can therefore process a record of any size in constant
memory, and the last chunk carries the checksum of the full payload. The writer also compresses each
payload in chunks directly from its buffer, without assembling the record in memory.

Tasks access the archives through `pyarrow.fs`: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import count
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_files
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.ragged import RaggedArray
from ledgermatch.llm.tasks import Columns, map_batches, slices
from ledgermatch.operators.joins import broadcast_if_small, lookup_join, salted_join
from ledgermatch.session import get_shuffle_partitions
from ledgermatch.sources.folders import Folder
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import write_table

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**30
MIN_REVISIT_BYTES = 100
MAX_HEADER_BYTES = 2**20
BATCH_BYTES = 2**22

CHUNK_FIELDS = {
    "path": "string",
    "record_id": "string",
    "chunk_no": "long",
    "data": "binary",
    "bytes_so_far": "long",
    "sha256_so_far": "string",
    "is_last": "boolean",
    "headers": "map<string, string>",
}

# Profile URI defined by the WARC 1.1 standard for a revisit whose payload matches an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed, or contains a payload that does not match its digest."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) and return the `path` of each archive.

    Payloads of 100 bytes or more are deduplicated: the page with the smallest id is written as a response
    and the others as revisits. A null `html` becomes an empty payload and a null `url` becomes
    `about:blank`. A page with a null id is always a response, duplicate rows are each written, and other
    columns are ignored.

    Each record is a separate gzip member. The returned table is also saved as `manifest` and lists only
    the output of successful tasks, so orphaned files from lost executors are never read.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    records = lookup_join(
        records, broadcast_if_small(_find_revisits(records)), ["page_id", "digest"]
    )
    archive_dir = Folder(spark, f"{output_dir}/archives").create().qualified_path()
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        members = (
            _compress_record(page, data, warc_date)
            for batch in slices(batches, "payload")
            for page, data in zip(
                batch.drop_columns("payload").to_pylist(),
                RaggedArray.of_bytes(batch["payload"]).rows(),
            )
        )
        for path in _write_members(members, archive_dir, archive_bytes):
            yield {"path": [path]}

    return write_table(
        map_batches(records, write_partition, "path string"), output_dir, "manifest"
    )


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """List the `path` of each `.warc` and `.warc.gz` file at `location`, for archives without a manifest."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(location)
        .select("path")
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all record payloads from the files in `archives.path` as rows with the `CHUNK_FIELDS` schema.

    An empty payload produces one empty chunk. The last chunk of a record carries its `headers`, with
    lowercase names. HTTP headers are excluded from the payload. A corrupt archive fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered_rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record_id, chunk_no, data, *metadata in _read_archive_chunks(
                path, chunk_bytes
            ):
                buffered_rows.append((path, record_id, chunk_no, data, *metadata))
                buffered_bytes += len(data) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield dict(zip(CHUNK_FIELDS, zip(*buffered_rows)))
                    buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield dict(zip(CHUNK_FIELDS, zip(*buffered_rows)))

    paths = archives.select("path").repartition(
        get_shuffle_partitions(archives.sparkSession), "path"
    )
    return map_batches(
        paths, read_partition, ", ".join(map(" ".join, CHUNK_FIELDS.items()))
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record in `chunks`, with the payload length and digest computed while reading.

    A revisit takes these values from the response it `refers_to`, or nulls if that response is not in `chunks`.
    """
    headers = F.col("headers")
    records = materialize(
        chunks.filter("is_last").select(
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("sha256_so_far").alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            F.lit(None).cast("long").alias("refers_to"),
            headers["warc-target-uri"].alias("url"),
            "record_id",
            (F.col("chunk_no") + 1).alias("n_chunks"),
            headers["warc-refers-to"].alias("original"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_metadata = F.struct(
        "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to")
    )
    originals = (
        records.filter(~is_revisit)
        .groupBy("record_id")
        .agg(F.min(payload_metadata).alias("payload"))
    )
    revisits = records.filter(is_revisit).drop(
        "payload_bytes", "payload_digest", "refers_to"
    )
    resolved_revisits = salted_join(
        revisits,
        originals.select(F.col("record_id").alias("original"), "payload.*"),
        ["original"],
    )
    return records.filter(~is_revisit).unionByName(resolved_revisits).drop("original")


def _find_revisits(records: DataFrame) -> DataFrame:
    """Return (`page_id`, `digest`, `original`) for pages that duplicate another, without shuffling payloads."""
    candidates = records.filter(
        (F.length("payload") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()
    )
    digests = materialize(candidates.select("page_id", "digest"))
    digest_groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    duplicates = salted_join(
        digests,
        digest_groups.filter(F.col("pages") > 1).drop("pages"),
        ["digest"],
        "inner",
    )
    return materialize(
        duplicates.filter(F.col("page_id") != F.col("original")).distinct()
    )


def _compress_record(
    page: Mapping, payload: np.ndarray, warc_date: str
) -> Iterator[bytes]:
    """Yield the gzip-compressed WARC record for one page in chunks."""

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join([str(page_id), page['digest']])).urn}>"

    is_revisit = page["original"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = payload[:0] if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URL_SAFE_CHARS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(body),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
    yield compressor.compress(f"WARC/1.1\r\n{warc_header}\r\n{http_header}".encode())
    for start in range(0, len(body), CHUNK_BYTES):
        yield compressor.compress(body[start : start + CHUNK_BYTES])
    yield compressor.compress(b"\r\n\r\n") + compressor.flush()


def _write_members(
    members: Iterator[Iterator[bytes]], archive_dir: str, archive_bytes: int
) -> Iterator[str]:
    """Write gzip members to archives of about `archive_bytes`, yielding each path once the file is closed."""
    for first_member in members:
        path = f"{archive_dir}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        fs, fs_path = _locate(path)
        with fs.open_output_stream(
            fs_path, compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            bytes_written = sum(map(archive.write, first_member))
            while bytes_written < archive_bytes and (member := next(members, None)):
                bytes_written += sum(map(archive.write, member))
        yield path


def _locate(path: str) -> tuple[arrow_files.FileSystem, str]:
    """Resolve a Hadoop-style path, which is not URL-encoded, to a PyArrow filesystem and a path within it."""
    if path.startswith(("/", "file:")):
        return arrow_files.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return arrow_files.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), ":/@")
    )


def _read_archive_chunks(path: str, chunk_bytes: int) -> Iterator[tuple]:
    fs, fs_path = _locate(path)
    with fs.open_input_stream(fs_path, compression="detect") as source:
        stream = io.BufferedReader(source, CHUNK_BYTES)
        try:
            while line := stream.readline(MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record_chunks(stream, chunk_bytes)
                elif line.strip():
                    raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from None


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield the chunks of one record. `stream` must be positioned just after the WARC version line."""
    headers = _fields(_read_header_lines(stream, MAX_HEADER_BYTES))
    record_id = headers.get("warc-record-id")
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError(f"record {record_id} has no valid Content-Length")
    payload_length = int(headers["content-length"])
    if headers.get("content-type", "").startswith("application/http"):
        payload_length -= sum(
            map(len, _read_header_lines(stream, min(payload_length, MAX_HEADER_BYTES)))
        )

    hasher, bytes_read = hashlib.sha256(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_length - bytes_read)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise CorruptArchiveError(f"record {record_id} is cut short")
        hasher.update(data)
        bytes_read += read_size
        if bytes_read == payload_length:
            _check_digest(headers, hasher.digest())
            yield record_id, chunk_no, data, bytes_read, hasher.hexdigest(), True, headers
            return
        yield record_id, chunk_no, data, bytes_read, hasher.hexdigest(), False, None


def _read_header_lines(stream: BinaryIO, max_bytes: int) -> Iterator[bytes]:
    """Yield lines up to and including the next empty line, reading at most `max_bytes`."""
    while max_bytes:
        line = stream.readline(max_bytes)
        if not line:
            raise CorruptArchiveError("a header is cut short")
        yield line
        max_bytes = max_bytes - len(line) if line.strip(b"\r\n") else 0


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", b"".join(lines).decode(errors="replace"))
    parsed_lines = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip()
        for name, colon, value in parsed_lines
        if colon
    }


def _check_digest(headers: Mapping[str, str], digest: bytes) -> None:
    """Validate `digest` against the declared SHA-256 (hex or base32), skipping records without a full payload."""
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    is_partial = (
        headers.get("warc-type") == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    if algorithm == "sha256" and not is_partial and expected_digest != digest.hex():
        if expected_digest.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptArchiveError(
                f"record {headers.get('warc-record-id')} does not match its digest"
            )
