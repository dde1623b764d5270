"""Split a CSV stream into blocks of complete records that separate tasks can parse.

The dialect is UTF-8 and comma-delimited, with quotes escaped by doubling. Records end in LF or
CRLF, and may have fewer or more fields than the header. Empty lines are skipped.
"""

import codecs
import csv
import io
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain, islice, repeat, zip_longest
from typing import IO

import pyarrow as pa
import pyarrow.csv as arrow_csv

from plaintscope.functions.text import MISSING_MARKERS

BLOCK_BYTES = 128 * 1024
# Thousands of times the longest narrative. A longer record indicates an unterminated quote.
LONGEST_RECORD_BYTES = 64 * 2**20

_MAX_FIELD_SIZE = 2**31 - 1
_NULL_MARKERS = frozenset(MISSING_MARKERS)

# Matches a quoted field, even if unterminated. The opening quote must be at the start of a field.
_QUOTED_FIELD_PATTERN = re.compile(rb'"(?<![^,\n]")[^"]*+(?:""[^"]*+)*+"?')

# A bare carriage return is ordinary text, but CSV libraries treat it as a record terminator.
# Decoded UTF-8 never contains a lone surrogate, so one is a safe placeholder during parsing.
_BARE_CR_PATTERN = r"\r(?!\n|\Z)"
_CR_PLACEHOLDER = chr(0xD800)


def iter_record_blocks(
    stream: IO[bytes], size: int = BLOCK_BYTES
) -> Iterator[tuple[bytes, int]]:
    """Yield blocks and their record counts, splitting at the first record end after ``size`` bytes.

    Never reads past the yielded block. A record that does not end within
    ``LONGEST_RECORD_BYTES`` raises ``ValueError`` instead of exhausting the task's memory.
    """
    while block := bytearray(stream.read(size)) + _read_line(
        stream, LONGEST_RECORD_BYTES
    ):
        masked = _QUOTED_FIELD_PATTERN.sub(b'"', block)
        lines = masked.split(b"\n")
        # If masking removed the final newline, it is inside quotes and the record continues.
        while not masked.endswith(b"\n") and (
            line := _read_line(stream, size + LONGEST_RECORD_BYTES - len(block))
        ):
            block += line
            masked = _QUOTED_FIELD_PATTERN.sub(b'"', b'"' + line)
        yield bytes(block), len(lines) - lines.count(b"") - lines.count(b"\r")


def _read_line(stream: IO[bytes], max_bytes: int) -> bytes:
    line = stream.readline(max_bytes + 1)
    if len(line) > max_bytes:
        raise ValueError(f"A record does not end within {LONGEST_RECORD_BYTES} bytes")
    return line


def read_header(stream: io.BufferedReader) -> list[str]:
    """Consume and return the first record of a stream, skipping any byte-order mark."""
    if stream.peek(len(codecs.BOM_UTF8)).startswith(codecs.BOM_UTF8):
        stream.read(len(codecs.BOM_UTF8))
    return next(
        (
            parse_block(line)[0]
            for line, count in iter_record_blocks(stream, 0)
            if count
        ),
        [],
    )


def parse_block(block: bytes) -> list[list[str]]:
    """Parse a block into rows of raw field values."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    text, bare_cr_count = re.subn(_BARE_CR_PATTERN, _CR_PLACEHOLDER, block.decode())
    rows = [row for row in csv.reader(io.StringIO(text, newline="\n")) if row]
    if bare_cr_count:
        return [[field.replace(_CR_PLACEHOLDER, "\r") for field in row] for row in rows]
    return rows


def parse_block_columns(block: bytes, num_columns: int) -> list[pa.Array]:
    """Parse the first ``num_columns`` columns. Missing fields and null markers become null."""
    # Arrow is several times faster, but requires the same number of fields in every record.
    if _is_simple_csv(block):
        with suppress(pa.ArrowInvalid):
            return _parse_regular_columns(block, num_columns)
    rows = parse_block(block)
    columns = chain(zip_longest(*rows), repeat([None] * len(rows)))
    return [
        pa.array(
            [None if field in _NULL_MARKERS else field for field in column], pa.string()
        )
        for column in islice(columns, num_columns)
    ]


def _is_simple_csv(block: bytes) -> bool:
    """Return whether a block is free of characters that CSV libraries handle inconsistently."""
    has_bare_cr = re.search(_BARE_CR_PATTERN.encode(), block)
    return not (has_bare_cr or b"\0" in block or block.startswith(codecs.BOM_UTF8))


def _parse_regular_columns(block: bytes, num_columns: int) -> list[pa.Array]:
    names = [str(position) for position in range(num_columns)]
    table = arrow_csv.read_csv(
        pa.BufferReader(block),
        arrow_csv.ReadOptions(
            column_names=names, block_size=len(block) + 1, use_threads=False
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            null_values=MISSING_MARKERS,
            strings_can_be_null=True,
        ),
    )
    return [column.combine_chunks() for column in table.columns]
