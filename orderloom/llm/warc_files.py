"""Read and write WARC files as a DataFrame of chunks, without loading whole records into memory.

Each record is split into rows keyed by ``record_id`` and a zero-based ``chunk_no``. Every row
repeats the record's ``header`` and ``http_header``, and ``data`` holds one chunk of the payload. A
record with no payload has one empty chunk. This makes a multi-gigabyte video as easy to filter,
shuffle and store as a small page.

Tasks open the files through PyArrow, which supports shared mounts, HDFS and common object stores.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom import filesystem
from orderloom.llm.batches import iter_rows, to_batches

CHUNK_BYTES = 64 * 1024
MAX_HEADER_BYTES = 16 * 1024**2

_GZIP_WBITS = 31
_LINE_ENDS = (b"\r\n", b"\n")
_HEADER_ENDS = (b"\n\r\n", b"\n\n")
_WRITE_COLUMNS = ["record_id", "chunk_no", "is_last", "header", "http_header", "data"]
_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "header": pa.string(),
        "http_header": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "archive": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when a file or chunk DataFrame contains incomplete or malformed WARC records."""


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*)"


def header_field(name: str, header_col: str = "header") -> Column:
    """Extract a field value from the record header, or null if the field is missing."""
    return F.nullif(F.regexp_extract(header_col, _field_pattern(name), 1), F.lit(""))


def _parse_field(header: str, name: str) -> str:
    match = re.search(_field_pattern(name), header)
    return match[1].strip() if match else ""


def _block_length(header: str) -> int:
    length = _parse_field(header, "Content-Length")
    if not header.startswith("WARC/") or not length.isdecimal():
        raise CorruptArchiveError(f"Expected a record header, found {header[:80]!r}.")
    return int(length)


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, stopping at ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in _LINE_ENDS:
            break
    return bytes(header)


def stream_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield chunks from an uncompressed WARC stream, with the running payload length and digest."""
    while raw_header := _read_header(stream, MAX_HEADER_BYTES):
        if raw_header in _LINE_ENDS:
            continue
        header = raw_header.decode(errors="replace")
        http_header = b""
        if not raw_header.endswith(_HEADER_ENDS):
            raise CorruptArchiveError(
                f"The header {header[:80]!r} is cut short or too long."
            )
        record_id = _parse_field(header, "WARC-Record-ID")
        block_length = _block_length(header)
        if _parse_field(header, "Content-Type").lower().startswith("application/http"):
            http_header = _read_header(stream, min(block_length, MAX_HEADER_BYTES))
        payload_size = block_length - len(http_header)
        pos = 0
        digest = hashlib.sha256()
        for chunk_no in count():
            read_size = min(chunk_bytes, payload_size - pos)
            data = stream.read(read_size)
            if len(data) < read_size:
                raise CorruptArchiveError(f"Record {record_id} is cut short.")
            digest.update(data)
            pos += read_size
            is_last = pos == payload_size
            yield record_id, chunk_no, is_last, header, http_header, data, pos, digest.hexdigest()
            if is_last:
                break


def gzip_members(chunks: Iterable[tuple], level: int) -> Iterator[bytes]:
    """Compress ordered chunks into archive bytes, with one gzip member per record."""
    expected_key = None
    for record_id, chunk_no, is_last, header, http_header, data in chunks:
        if (record_id, chunk_no) != (expected_key or (record_id, 0)):
            raise CorruptArchiveError(
                f"Chunk {chunk_no} of {record_id} is out of turn."
            )
        if not chunk_no:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            remaining_bytes = _block_length(header) - len(http_header)
            yield compressor.compress(header.encode() + http_header)
        yield compressor.compress(data)
        remaining_bytes -= len(data)
        expected_key = None if is_last else (record_id, chunk_no + 1)
        if is_last:
            if remaining_bytes:
                raise CorruptArchiveError(
                    f"Record {record_id} does not have its stated length."
                )
            yield compressor.compress(b"\r\n\r\n") + compressor.flush()
    if expected_key:
        raise CorruptArchiveError(f"Record {expected_key[0]} lacks its last chunk.")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    *,
    in_order: bool = False,
    compression_level: int = 1,
) -> None:
    """Write chunks to a new or empty directory, one ``.warc.gz`` file per partition.

    Chunks are first repartitioned by record, deduplicated and sorted. Pass ``in_order`` to skip
    that shuffle if each record's chunks are already contiguous and ordered.

    Each task writes a hidden temporary file and renames it on completion, so failed or retried
    tasks leave no partial or duplicate archives. Missing chunks fail the job.
    """
    spark = chunks.sparkSession
    hadoop_fs, hadoop_path = filesystem.resolve(spark, output_dir)
    if hadoop_fs.exists(hadoop_path) and len(hadoop_fs.listStatus(hadoop_path)):
        raise FileExistsError(f"{output_dir} is not empty.")
    hadoop_fs.mkdirs(hadoop_path)
    output_uri = filesystem.qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _resolve_filesystem(output_uri)
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1024**2
        ) as stream:
            for compressed in gzip_members(chain([first_row], rows), compression_level):
                stream.write(compressed)
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch({"name": [filename]})

    chunks = chunks.select(*_WRITE_COLUMNS)
    if not in_order:
        keys = ["record_id", "chunk_no"]
        chunks = (
            chunks.repartition("record_id")
            .dropDuplicates(keys)
            .sortWithinPartitions(*keys)
        )
    chunks.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
    filesystem.write_text(spark, f"{output_dir}/_SUCCESS", "")


def read_archives(
    spark: SparkSession, path: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files from a file path, directory or glob into chunks.

    Each chunk also has ``is_last``, its source ``archive``, and the payload's ``bytes_so_far`` and
    SHA-256 ``digest_so_far``; on the last chunk, these cover the full payload. Each task holds one
    batch of chunks in memory at a time. A corrupt file fails the job with an error naming the file,
    so no records are silently dropped. An empty directory gives an empty DataFrame.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1.")

    def read_chunks(archive: str) -> Iterator[tuple]:
        fs, file_path = _resolve_filesystem(archive)
        with io.BufferedReader(fs.open_input_stream(file_path), 1024**2) as stream:
            try:
                yield from (
                    (*chunk, archive) for chunk in stream_chunks(stream, chunk_bytes)
                )
            except (CorruptArchiveError, OSError) as error:
                raise CorruptArchiveError(f"{archive}: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for (archive,) in iter_rows(batches) for chunk in read_chunks(archive)
        )
        return to_batches(
            chunks, _CHUNK_ARROW_SCHEMA, size=lambda chunk: sum(map(len, chunk[3:6]))
        )

    # Select only the path so Spark lists the files and assigns them to tasks without reading them.
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path")
    return files.mapInArrow(read_partition, from_arrow_schema(_CHUNK_ARROW_SCHEMA))
