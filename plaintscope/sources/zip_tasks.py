"""Executor-side Python functions for processing ZIP files, for which Spark has no codec.

The public functions run inside ``mapInArrow``, each in bounded memory. Casting, validating and
deduplicating the records is left to Spark.
"""

import io
import lzma
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, chain
from typing import IO

import numpy as np
import pyarrow as pa
from pyarrow import fs

from plaintscope.schema import FIELDS, to_stored_name
from plaintscope.sources.csv_blocks import (
    parse_block_columns,
    read_header,
    iter_record_blocks,
)

OK = "ok"
NO_CSV = "no_csv"
UNREADABLE = "unreadable"

_BLOCKS_PER_BATCH = 64

# Raised by the standard library for corrupt or encrypted archives, or unsupported compression.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)

# Each row is either a block of ``records`` or, if ``status`` is set, an archive's status row.
UNPACKED_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "status": pa.string(),
        "problem": pa.string(),
        "header": pa.list_(pa.string()),
        "columns": pa.list_(pa.string()),
        "record_count": pa.int64(),
        "records": pa.binary(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "record_no": pa.int64(),
        **dict.fromkeys(FIELDS, pa.string()),
        "extras": pa.map_(pa.string(), pa.string()),
    }
)
INSPECTED_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_zip": pa.bool_(),
        "csv_member": pa.string(),
    }
)
PUBLISHED_SCHEMA = pa.schema({"landed_name": pa.string(), "written": pa.bool_()})


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _BLOCKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _open(archive: dict) -> IO[bytes]:
    if "path" not in archive:
        return io.BytesIO(archive["content"] or b"")
    filesystem, path = resolve_filesystem(archive["path"])
    return filesystem.open_input_file(path)


def _get_corruption_errors(archive: dict) -> tuple[type[Exception], ...]:
    """Return the errors that reject an archive. Filesystem errors propagate so Spark retries."""
    return (
        _CORRUPTION_ERRORS
        if "path" in archive
        else (*_CORRUPTION_ERRORS, OSError, OverflowError)
    )


def _find_first_csv(zip_file: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    members = (
        member
        for member in zip_file.infolist()
        if member.filename.lower().endswith(".csv")
    )
    return next(members, None)


def _unpack(archive: dict) -> Iterator[dict]:
    metadata = {name: archive[name] for name in ("archive_id", "file_name")} | {
        "record_count": 0
    }
    try:
        with _open(archive) as stream, zipfile.ZipFile(stream) as zip_file:
            csv_member = _find_first_csv(zip_file)
            if csv_member is None:
                yield {
                    **metadata,
                    "status": NO_CSV,
                    "problem": "No member ends in .csv",
                }
                return
            with zip_file.open(csv_member) as csv_stream:
                metadata["header"] = read_header(csv_stream)
                metadata["columns"] = [
                    to_stored_name(name) for name in metadata["header"]
                ]
                for block, count in iter_record_blocks(csv_stream):
                    # Invalid UTF-8 must reject the archive here rather than fail a later task.
                    block.decode()
                    yield {**metadata, "header": None, "records": block}
                    metadata["record_count"] += count
    except _get_corruption_errors(archive) as error:
        yield {
            **metadata,
            "status": UNREADABLE,
            "problem": f"{type(error).__name__}: {error}",
        }
    else:
        yield {**metadata, "status": OK}


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each archive's record blocks, followed by its status row.

    On a block row, ``record_count`` is the number of preceding records in the archive.
    """
    return _to_record_batches(
        chain.from_iterable(map(_unpack, _rows(batches))), UNPACKED_SCHEMA
    )


def verdicts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield only the status rows of :func:`unpack`."""
    rows = chain.from_iterable(map(_unpack, _rows(batches)))
    return _to_record_batches((row for row in rows if "status" in row), UNPACKED_SCHEMA)


def _to_map_array(columns: Mapping[str, pa.Array], num_rows: int) -> pa.MapArray:
    """Build one map per row, from column name to value."""
    by_column = pa.concat_arrays([pa.array([], pa.string()), *columns.values()])
    by_row = by_column.take(
        np.arange(len(by_column)).reshape(len(columns), num_rows).T.ravel()
    )
    offsets = np.arange(num_rows + 1, dtype=np.int32) * len(columns)
    return pa.MapArray.from_arrays(
        offsets, pa.array(list(columns) * num_rows, pa.string()), by_row
    )


def _parse_records(block: dict) -> pa.Table:
    """Parse a block into :data:`RECORDS_SCHEMA`, keeping the first of any duplicate columns."""
    columns = parse_block_columns(block["records"], len(block["columns"]))
    num_rows = len(columns[0])
    by_name = {}
    for name, column in zip(block["columns"], columns):
        by_name.setdefault(name, column)
    null_column = pa.nulls(num_rows, pa.string())
    fields = [by_name.pop(name, null_column) for name in FIELDS]
    keys = [
        np.full(num_rows, block["archive_id"]),
        block["record_count"] + np.arange(1, num_rows + 1),
    ]
    return pa.table(
        [*keys, *fields, _to_map_array(by_name, num_rows)], schema=RECORDS_SCHEMA
    )


def split_fields(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Parse blocks into records, selecting the :data:`RECORDS_SCHEMA` columns in ``schema``."""
    for blocks in batched(_rows(batches), _BLOCKS_PER_BATCH):
        records = pa.concat_tables(map(_parse_records, blocks))
        yield from records.select(schema.names).combine_chunks().to_batches()


def _inspect(archive: dict) -> dict:
    try:
        with _open(archive) as stream, zipfile.ZipFile(stream) as zip_file:
            member = _find_first_csv(zip_file)
    except _get_corruption_errors(archive):
        return {**archive, "content": None, "is_zip": False}
    return {
        **archive,
        "content": None,
        "is_zip": True,
        "csv_member": member and member.filename,
    }


def inspect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Check whether each archive opens and find its first CSV member, without decompressing."""
    return _to_record_batches(map(_inspect, _rows(batches)), INSPECTED_SCHEMA)


def publish(
    batches: Iterable[pa.RecordBatch], folder_uri: str, force: bool
) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` to its ``landed_name``, which is visible only once fully written.

    Each attempt writes to a unique temporary file, so task retries and speculation are safe.
    """
    filesystem, folder = resolve_filesystem(folder_uri)

    def write_archive(archive: dict) -> dict:
        target_path = posixpath.join(folder, archive["landed_name"])
        should_write = (
            force or filesystem.get_file_info(target_path).type == fs.FileType.NotFound
        )
        if should_write:
            temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.draft")
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(archive["content"])
            filesystem.move(temp_path, target_path)
        return {"landed_name": archive["landed_name"], "written": should_write}

    return _to_record_batches(map(write_archive, _rows(batches)), PUBLISHED_SCHEMA)
