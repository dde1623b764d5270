"""In-memory archive reader built on the standard library, as a reference for the Spark reader."""

import csv
import io
import zipfile
from pathlib import Path

import pyarrow as pa

from plaintscope.functions.text import MISSING_MARKERS
from plaintscope.schema import EXPORT_NAMES, FIELDS, to_stored_name
from plaintscope.sources.catalog import SCHEMAS
from tests.builders import write_input
from tests.comparing import run_reference_query


def read_reference_rows(content: bytes | None) -> list[list[str]] | None:
    """Return the header and records of the first CSV member, or None if missing or unreadable."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(content or b""))
        member = next(
            name for name in zip_file.namelist() if name[-4:].upper() == ".CSV"
        )
        text = zip_file.read(member).decode("utf-8-sig")
    except (zipfile.BadZipFile, StopIteration, UnicodeDecodeError):
        return None
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def read_reference_records(archives: list[dict]) -> list[tuple]:
    """Return ``(archive_id, record_no, *fields, extras)`` for every record, in source order."""
    records = []
    for archive in sorted(archives, key=lambda archive: archive["archive_id"]):
        header, *rows = read_reference_rows(archive["content"]) or [[]]
        for record_no, row in enumerate(rows, start=1):
            values = {}
            for name, value in zip(header, row + [""] * len(header)):
                values.setdefault(
                    to_stored_name(name), None if value in MISSING_MARKERS else value
                )
            fields = [values.pop(name, None) for name in FIELDS]
            records.append(
                (archive["archive_id"], record_no, *fields, list(values.items()))
            )
    return records


def build_reference_table(archives: list[dict], folder: Path) -> pa.Table:
    """Clean the archive records with DuckDB and return the eligible complaints."""
    columns = [EXPORT_NAMES.get(name, name) for name in FIELDS]
    rows = [
        {"feed_row": position, **dict(zip(columns, record[2:]))}
        for position, record in enumerate(read_reference_records(archives))
    ]
    for table in SCHEMAS:
        write_input(folder, table, rows if table == "complaint_feed" else [])
    return run_reference_query(folder, "received_since")
