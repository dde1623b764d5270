"""Serialize and index WARC (ISO 28500) records, with recovery from corrupt files."""

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    octet_length,
    translate,
)

from plaintscope.llm.corpus import Batches, map_batches
from plaintscope.runtime.filesystem import PathType, to_qualified_uri, list_files
from plaintscope.runtime.session import create_local_df
from plaintscope.sources.zip_tasks import resolve_filesystem

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_INFLATE_BYTES = 2**14
_BLOCK_BYTES = 8 * 2**20
_BATCH_RECORDS = 10_000
_HEADER_BYTES = 2**16
_RECORD_START = re.compile(rb"WARC/1\.\d\r\n|" + _GZIP_MAGIC)
_HEADER = re.compile(rb"WARC/1\.\d\r\n(?:[^\r\n]++\r\n)++\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_TARGET_URI = re.compile(rb"\nwarc-target-uri:[ \t]*([^\r]*)", re.IGNORECASE)


def build_resource_record(
    record_id: Column, url: Column, fetched_at: Column, html: Column
) -> Column:
    """Serialize a ``resource`` record. ``fetched_at`` is an ISO string; nulls become empty."""

    def sanitize_header_value(value: Column) -> Column:
        return translate(coalesce(value, lit("")), "\r\n", "")

    body = coalesce(html, lit(""))
    header = format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%s>\r\nWARC-Target-URI: %s\r\n"
        "WARC-Date: %s\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n",
        *map(sanitize_header_value, (record_id, url, fetched_at)),
        octet_length(body),
    )
    return concat(header.cast("binary"), body.cast("binary"), lit(_BLANK_LINE))


def read_archives(spark: SparkSession, directory: PathType) -> DataFrame:
    """List ``file`` (relative to ``directory``) and ``path`` for each ``.warc`` and ``.warc.gz``.

    Executors stream the files through ``pyarrow.fs``, so there is no file size limit.
    """
    base_uri = to_qualified_uri(spark, directory).rstrip("/") + "/"
    files = [
        (unquote(file.uri.removeprefix(base_uri)), file.uri)
        for file in list_files(spark, directory, recursive=True)
        if file.name.endswith((".warc", ".warc.gz"))
    ]
    num_partitions = min(max(len(files), 1), 16 * spark.sparkContext.defaultParallelism)
    return create_local_df(spark, files, "file STRING, path STRING").repartition(
        num_partitions
    )


class _BufferedFileView:
    """A view of an open file that supports byte slicing and buffers one block at a time."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._origin, self._block = 0, memoryview(b"")

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> memoryview:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._origin or stop > self._origin + len(self._block):
            block = self._file.read_at(max(stop - start, _BLOCK_BYTES), start)
            self._origin, self._block = start, memoryview(block)
        return self._block[start - self._origin : stop - self._origin]


Content = memoryview | _BufferedFileView


def index_records(archives: DataFrame) -> DataFrame:
    """Build an index with one row per WARC record.

    The columns are ``file``, ``offset``, ``length``, ``readable``, ``target_uri`` and ``digest``,
    the SHA-256 of the stored bytes.

    ``archives`` needs a ``file`` column and either ``content`` (preferred) or ``path``. Records may
    be uncompressed or gzip members. Each byte belongs to exactly one row: corrupt data produces an
    unreadable row that extends to the start of the next record. Null or empty content produces one
    unreadable row, and a null file name becomes ''.
    """
    source_col = "content" if "content" in archives.columns else "path"

    def index_batches(batches: Batches) -> Iterator:
        for batch in batches:
            for name, value in zip(batch["file"].to_pylist(), batch[source_col]):
                if source_col == "content" or not value.is_valid:
                    yield from _index_archive(
                        name, memoryview(value.as_buffer() or b"").cast("B")
                    )
                    continue
                filesystem, path = resolve_filesystem(value.as_py())
                with filesystem.open_input_file(path) as file:
                    yield from _index_archive(name, _BufferedFileView(file))

    return map_batches(
        archives.select(coalesce("file", lit("")).alias("file"), source_col),
        index_batches,
        "file string, offset long, length long, readable boolean, target_uri string, digest binary",
    )


def _index_archive(name: str, content: Content) -> Iterator:
    def build_index_row(start: int, stop: int, header: bytes | None) -> tuple:
        digest = hashlib.sha256()
        for offset in range(start, stop, _BLOCK_BYTES):
            digest.update(content[offset : min(offset + _BLOCK_BYTES, stop)])
        return (
            name,
            start,
            stop - start,
            header is not None,
            _target(header),
            digest.digest(),
        )

    for rows in batched(
        (build_index_row(*record) for record in split_records(content)), _BATCH_RECORDS
    ):
        yield map(list, zip(*rows))


def split_records(content: Content) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield ``(start, stop, header)`` per record. Unreadable byte ranges have a ``None`` header."""
    start = 0
    while True:
        parse = (
            _parse_gzip_record
            if content[start : start + 3] == _GZIP_MAGIC
            else _parse_plain_record
        )
        stop, header = parse(content, start) or (
            _find_next_record_start(content, start + 1),
            None,
        )
        yield start, stop, header
        if (start := stop) >= len(content):
            return


def _find_next_record_start(content: Content, search_start: int) -> int:
    # Search windows overlap by half so that a marker spanning a window boundary is not missed.
    for offset in range(search_start, len(content), _HEADER_BYTES // 2):
        if match := _RECORD_START.search(content[offset : offset + _HEADER_BYTES]):
            return offset + match.start()
    return len(content)


def _parse_plain_record(content: Content, start: int) -> tuple[int, bytes] | None:
    header = _HEADER.match(content[start : start + _HEADER_BYTES])
    if not header or not (length := _CONTENT_LENGTH.search(header[0])):
        return None
    stop = start + header.end() + int(length[1]) + len(_BLANK_LINE)
    return (
        (stop, header[0])
        if content[stop - len(_BLANK_LINE) : stop] == _BLANK_LINE
        else None
    )


def _parse_gzip_record(content: Content, start: int) -> tuple[int, bytes] | None:
    """Decompress one gzip member in small chunks, keeping only a prefix to parse the header."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    prefix = b""
    offset = start
    while not decompressor.eof and (chunk := content[offset : offset + _INFLATE_BYTES]):
        try:
            prefix += decompressor.decompress(chunk)[: _HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
        offset += len(chunk)
    header = _HEADER.match(prefix)
    return (
        (offset - len(decompressor.unused_data), header[0])
        if decompressor.eof and header
        else None
    )


def _target(header: bytes | None) -> str | None:
    match = _TARGET_URI.search(header or b"")
    return match[1].decode(errors="replace") if match else None
