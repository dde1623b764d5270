"""Builders for test rows and files. All companies, complaints and narratives are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from plaintscope.sources.catalog import SCHEMAS, get_table_path

RELIEF = "Closed with monetary relief"
EXPLANATION = "Closed with explanation"
OPEN = "Awaiting reply"

HEADER = "Complaint ID,Date received,Product,Company"


def make_timestamp(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2026-07-01 00:00 UTC."""
    return datetime(2026, 7, 1, tzinfo=UTC) + timedelta(hours=hours)


def complaint(complaint_id: int | None, **fields) -> dict:
    """Build a valid complaint row, with ``fields`` overriding the defaults."""
    defaults = {
        "date_received": date(2025, 6, 30),
        "product": "Card",
        "company": "Acme",
    }
    return {
        "complaint_id": complaint_id,
        **defaults,
        "timely_response": "Yes",
        **fields,
    }


def make_complaint_rows(groups: Iterable[tuple[int, dict]]) -> list[dict]:
    """Build ``count`` complaints for each ``(count, fields)`` pair, all with unique IDs."""
    rows = (fields for count, fields in groups for _ in range(count))
    return [
        complaint(complaint_id, **fields)
        for complaint_id, fields in enumerate(rows, start=1)
    ]


def update(
    update_id: int, complaint_id: int | None, hours: float = 0, **fields
) -> dict:
    """Build a usable update row whose delivery date equals its revision date."""
    revised_at = make_timestamp(hours)
    version = {
        "update_id": update_id,
        "revised_at": revised_at,
        "delivery_date": revised_at.date(),
    }
    return {**version, **complaint(complaint_id, **fields)}


def feed(*rows: dict) -> list[dict]:
    """Build raw feed rows in source order, using valid defaults for omitted fields."""
    defaults = {
        "source_file": "a.csv",
        "date_received": "2025-01-05",
        "product": "Card",
    }
    return [
        {
            "feed_row": row_num,
            "complaint_id": str(row_num),
            "company": "Acme",
            **defaults,
            **row,
        }
        for row_num, row in enumerate(rows, start=1)
    ]


def zipped(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Return the bytes of a ZIP file containing ``members`` in the given order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def archive(archive_id: int, content: str | bytes | None, **fields) -> dict:
    """Build an archive row. String content is zipped as a single member; bytes are used as is."""
    if isinstance(content, str):
        content = zipped({"records.csv": content})
    metadata = {
        "file_name": f"export-{archive_id}.zip",
        "fetched_at": make_timestamp(archive_id),
    }
    return {"archive_id": archive_id, "content": content, **metadata, **fields}


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def make_input_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted fields are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_input(
    data_dir: Path, table: str, rows: Sequence[dict], name: str | None = None
) -> str:
    """Write rows of an input table as one Parquet file, and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    path = get_table_path(data_dir, name or table)
    pq.write_table(_to_arrow_table(table, rows), path)
    return path


def read_input(data_dir: Path | str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()
