"""Tests for reading and writing WARC archives as chunk tables. Corrupt archives are synthetic."""

import gzip
import io
import tracemalloc
import zlib
from collections import Counter
from datetime import datetime, timezone
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderloom.llm.warc_files import (
    CorruptArchiveError,
    gzip_members,
    header_field,
    read_archives,
    stream_chunks,
    write_archives,
)
from orderloom.llm.warc_pages import list_records, pages_to_chunks
from tests.llm.support import PAGE_SCHEMA, with_clashing_columns
from tests.support import make_df, collect_rows

LONG_HTML = "".join(f"<p>é{n}</p>" for n in range(3000))


def header(record_id, length):
    return f"WARC/1.0\r\nwarc-record-id: {record_id}\r\ncontent-length:{length}\r\n\r\n"


def round_trip_archives(spark, archive_dir, rows, **options):
    pages = with_clashing_columns(make_df(spark, rows, PAGE_SCHEMA))
    write_archives(
        pages_to_chunks(pages, **options).coalesce(1), str(archive_dir), in_order=True
    )
    return read_archives(spark, str(archive_dir), chunk_bytes=1000)


def test_writes_standard_warc_with_one_gzip_member_per_record(spark, tmp_path):
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    rows = [(n, f"http://example.org/{n} x\r\n", LONG_HTML) for n in (1, 2)]
    round_trip_archives(spark, tmp_path, rows, captured_at=captured_at, chunk_bytes=777)
    (file,) = tmp_path.glob("*.warc.gz")
    remaining, records = file.read_bytes(), {}
    while remaining:
        decompressor = zlib.decompressobj(31)
        raw_header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
        version, *lines = raw_header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        remaining = decompressor.unused_data
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-05-06T07:08:09Z")
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        records[fields["WARC-Type"]] = fields | {
            "payload": block[:-4].split(b"\r\n\r\n", 1)[1]
        }
    response = records["response"]
    revisit = records["revisit"]
    assert (response["payload"], revisit["payload"]) == (LONG_HTML.encode(), b"")
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "http://example.org/1%20x"


def test_chunks_include_cumulative_payload_digest(spark, tmp_path):
    chunks = round_trip_archives(spark, tmp_path / "a folder%20", [(1, "u", LONG_HTML)])
    chunks = chunks.orderBy("chunk_no").collect()
    payload = LONG_HTML.encode()
    assert [chunk.is_last for chunk in chunks] == [False] * (len(payload) // 1000) + [
        True
    ]
    for chunk_no, chunk in enumerate(chunks):
        prefix = payload[: 1000 * (chunk_no + 1)]
        assert chunk.data == prefix[1000 * chunk_no :]
        assert chunk.bytes_so_far == len(prefix)
        assert chunk.digest_so_far == sha256(prefix).hexdigest()


def test_round_trip_handles_out_of_order_and_duplicate_chunks(spark, tmp_path):
    chunks = round_trip_archives(
        spark, tmp_path / "first", [(n, "u", LONG_HTML[n:]) for n in range(5)]
    )
    write_archives(chunks.union(chunks).orderBy(F.rand(1)), str(tmp_path / "second"))
    reloaded = read_archives(spark, str(tmp_path / "second"), chunk_bytes=1000)
    assert sorted(collect_rows(reloaded.drop("archive"))) == sorted(
        collect_rows(chunks.drop("archive"))
    )


def test_large_record_streams_with_bounded_memory(tmp_path):
    size, count = 2**16, 1000
    warc_header = header("r", size * count)
    chunks = (
        ("r", n, n == count - 1, warc_header, b"", bytes(size)) for n in range(count)
    )
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as file:
        file.writelines(gzip_members(chunks, level=1))
    with gzip.open(tmp_path / "huge.warc.gz") as file:
        total_bytes = sum(len(chunk[5]) for chunk in stream_chunks(file, size))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total_bytes == size * count > 30 * peak_memory


def test_reads_uncompressed_third_party_archive(spark, tmp_path):
    records = f"{header('a', 3)}x\ny\r\n\r\n{header('b', 0)}"
    (tmp_path / "other.warc").write_bytes(records.encode())
    chunks = read_archives(spark, str(tmp_path))
    assert collect_rows(
        chunks.select("record_id", "data", header_field("Content-Length"))
    ) == [("a", b"x\ny", "3"), ("b", b"", "0")]


def test_corrupt_archives_and_incomplete_records_raise(spark, tmp_path):
    for corrupt in (header("a", 9) + "short", "<html>\r\n\r\n", header("a", "many")):
        with pytest.raises(CorruptArchiveError):
            list(stream_chunks(io.BytesIO(corrupt.encode()), 4))
    first, third = (("a", n, n == 2, header("a", 3), b"", b"x") for n in (0, 2))
    for incomplete in ([first], [first, third], [("a", 0, True, *first[3:])]):
        with pytest.raises(CorruptArchiveError):
            list(gzip_members(incomplete, level=1))
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress((header("a", 9) + LONG_HTML).encode())[:30]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_archives(spark, str(tmp_path)).count()


def test_truncated_header_raises_even_with_empty_payload():
    full_header = b"WARC/1.0\r\nContent-Length: 0\r\nWARC-Record-ID: a\r\n\r\n"
    for length in range(1, len(full_header)):
        with pytest.raises(CorruptArchiveError):
            list(stream_chunks(io.BytesIO(full_header[:length]), 4))
    for valid_header in (full_header, full_header.replace(b"\r", b"")):
        assert [chunk[0] for chunk in stream_chunks(io.BytesIO(valid_header), 4)] == [
            "a"
        ]


def test_write_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "part-000000.warc.gz").write_text("someone's")
    with pytest.raises(FileExistsError):
        round_trip_archives(spark, tmp_path, [(1, "u", "x")])
    assert (tmp_path / "part-000000.warc.gz").read_text() == "someone's"


def test_handles_edge_case_rows(spark, tmp_path):
    size = len(LONG_HTML.encode())
    rows = [
        (1, None, None),
        (None, "u", LONG_HTML),
        (2, "u", LONG_HTML),
        (2, "u", LONG_HTML),
        (3, "", LONG_HTML),
    ]
    chunks = round_trip_archives(spark, tmp_path, rows)
    columns = [
        "page_id",
        "url",
        "record_type",
        "payload_bytes",
        "refers_to",
        "verified",
    ]
    assert Counter(collect_rows(list_records(chunks).select(columns))) == {
        (1, "about:blank", "response", 0, None, True): 1,
        (2, "u", "response", size, None, True): 2,
        (None, "u", "revisit", size, 2, True): 1,
        (3, "about:blank", "revisit", size, 2, True): 1,
    }
    orphan_df = list_records(chunks.filter(header_field("WARC-Page-ID") == "3"))
    assert collect_rows(orphan_df.select(columns)) == [
        (3, "about:blank", "revisit", None, None, None)
    ]
