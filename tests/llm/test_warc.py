"""Test writing and reading WARC archives. The pages and corrupt archives are synthetic."""

import gzip
import tracemalloc
import zlib
from hashlib import sha256
from pathlib import Path

import pytest

from ledgermatch.llm.warc import (
    _read_archive_chunks,
    list_archives,
    read_chunks,
    build_record_index,
    write_archives,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, records, with_clashing_columns
from tests.support.rows import sort_rows, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
INDEX_COLUMNS = "page_id payload_bytes payload_digest record_type refers_to"


def expected_index_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        sha256(payload).hexdigest(),
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    sliced_spark, tmp_path
):
    large_html, small_html = "é" * 50, "x" * 99
    pages = [
        (7, large_html, 3),
        (3, large_html),
        (9, large_html, 3),
        (9, large_html, 3),
        (3, large_html),
        (None, large_html),
        (1, small_html),
        (2, small_html),
    ]
    pages += [
        (20 + n, html)
        for n, html in enumerate(
            [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"]
        )
    ]
    urls = ["https://example.com/ä b\r\nWARC-Type: forged", None, ""]
    pages_df = make_df(
        sliced_spark,
        [(page[0], urls[n % 3], page[1]) for n, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    index_df = build_record_index(
        read_chunks(
            write_archives(with_clashing_columns(pages_df), str(tmp_path / "a b%20"))
        )
    )
    assert collect_tuples(index_df, INDEX_COLUMNS) == sort_rows(
        expected_index_row(*page) for page in pages
    )


def test_reads_large_payload_in_chunks_with_running_digests(spark, tmp_path):
    payload = "".join(map(str, range(200_000))).encode()
    archives_df = write_archives(
        make_df(spark, [(1, "u", payload.decode())], PAGES_SCHEMA), str(tmp_path)
    )
    chunks = sorted(
        records(read_chunks(archives_df, chunk_bytes=100_000)),
        key=lambda chunk: chunk["chunk_no"],
    )
    assert b"".join(chunk["data"] for chunk in chunks) == payload
    assert [chunk["is_last"] for chunk in chunks] == [False] * 10 + [True]
    assert all(
        chunk["sha256_so_far"] == sha256(payload[: chunk["bytes_so_far"]]).hexdigest()
        for chunk in chunks
    )


def test_reader_peak_memory_is_far_below_record_size(tmp_path):
    size, path = 2**26, tmp_path / "huge.warc.gz"
    path.write_bytes(
        gzip.compress(
            b"WARC/1.0\r\nContent-Length: %d\r\n\r\n" % size
            + bytes(size)
            + b"\r\n\r\n",
            1,
        )
    )
    tracemalloc.start()
    bytes_read = sum(
        len(data) for _, _, data, *_ in _read_archive_chunks(str(path), 2**16)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak < size / 50


def test_archives_roll_over_and_only_manifest_files_are_read(spark, tmp_path):
    pages_df = make_df(spark, [(n, "u", f"page {n}") for n in range(6)], PAGES_SCHEMA)
    write_archives(pages_df, str(tmp_path))
    archives_df = write_archives(pages_df, str(tmp_path), archive_bytes=1)
    assert collect_tuples(build_record_index(read_chunks(archives_df)), "page_id") == [
        (n,) for n in range(6)
    ]
    for (path,) in collect_tuples(archives_df):
        decompressor = zlib.decompressobj(wbits=31)
        assert decompressor.decompress(
            Path(path.removeprefix("file:")).read_bytes()
        ).startswith(b"WARC/1.1\r\n")
        assert decompressor.eof and not decompressor.unused_data


def test_reads_third_party_archives(spark, tmp_path):
    warcinfo = b"WARC/1.0\nwarc-type:\n  warcinfo\nCONTENT-LENGTH: 2\n\nhi\n\n"
    orphan_revisit = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <elsewhere>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(warcinfo + orphan_revisit)
    index_df = build_record_index(read_chunks(list_archives(spark, str(tmp_path))))
    assert collect_tuples(index_df, "record_type payload_bytes") == [
        ("revisit", None),
        ("warcinfo", 2),
    ]


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", "cut short"),
        (
            b"WARC/1.1\r\nContent-Length: 1\r\nWARC-Payload-Digest: sha256:00\r\n\r\nx\r\n\r\n",
            "digest",
        ),
        (b"WARC/1.1\r\nContent-Length: -1\r\n\r\n", "Content-Length"),
        (b"<html>", "expected a record"),
    ],
)
def test_corrupt_archive_raises_error(tmp_path, content, problem):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(ValueError, match=f"bad.warc: .*{problem}"):
        list(_read_archive_chunks(str(tmp_path / "bad.warc"), 4))


def test_empty_input(spark, tmp_path):
    assert build_record_index(
        read_chunks(write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path)))
    ).isEmpty()
