"""Tests for the Merkle tree audit, using small archives with synthetic records and corruption."""

import gzip
import hashlib

import pytest
from pyspark.sql.functions import col, lit

from plaintscope.llm.fixity import audit_replicas
from plaintscope.llm.warc import (
    index_records,
    read_archives,
    build_resource_record,
    split_records,
)
from tests.llm.samples import to_sorted_tuples, generate_text

SCHEMA = "file string, content binary"


def record(record_id, body=None):
    body = generate_text(record_id, 40).encode() if body is None else body
    header = f"WARC/1.0\r\nWARC-Target-URI: page:{record_id}\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def offset(records, index):
    return sum(map(len, records[:index]))


def corrupt_record(records, index, byte_offset):
    content = bytearray(b"".join(records))
    content[offset(records, index) + byte_offset] ^= 1
    return bytes(content)


UNCOMPRESSED_RECORDS = [record(record_id) for record_id in range(60)]
GZIPPED_RECORDS = [
    gzip.compress(raw_record, mtime=0) for raw_record in UNCOMPRESSED_RECORDS
]


def test_audit_locates_corruption_at_record_level(spark):
    uncompressed = b"".join(UNCOMPRESSED_RECORDS)
    gzipped = b"".join(GZIPPED_RECORDS)
    intact_files = {
        "fine": uncompressed,
        "body": uncompressed,
        "magic": uncompressed,
        "zipped": gzipped,
        "grown": uncompressed,
    }
    intact_files |= {
        "cut": uncompressed,
        "lost": uncompressed,
        None: None,
        "two": uncompressed,
    }
    corrupted_files = intact_files | {
        "body": corrupt_record(UNCOMPRESSED_RECORDS, 41, 100),
        "magic": corrupt_record(UNCOMPRESSED_RECORDS, 7, 0),
        "zipped": corrupt_record(GZIPPED_RECORDS, 30, 50),
        "grown": uncompressed + record(60),
        "cut": b"".join(UNCOMPRESSED_RECORDS[:-1]),
        "two": corrupt_record(UNCOMPRESSED_RECORDS, 0, 100),
    }

    def make_replica_df(files, excluded_file):
        rows = [item for item in files.items() if item[0] != excluded_file]
        return spark.createDataFrame(rows + rows[:1], SCHEMA).withColumn(
            "replica", lit("clash")
        )

    replicas = {
        "a": make_replica_df(corrupted_files, "lost"),
        "b": make_replica_df(intact_files, "-"),
        "c": make_replica_df(intact_files, "two"),
    }
    audit_rows = audit_replicas(replicas, range_bytes=1024, fan_out=4).collect()
    findings = [
        (row.file, row.replica, row.status, row.offset, row.target_uri, row.repair_from)
        for row in audit_rows
        if row.status != "intact"
    ]
    assert to_sorted_tuples(findings) == to_sorted_tuples(
        [
            ("body", "a", "corrupt", offset(UNCOMPRESSED_RECORDS, 41), "page:41", "b"),
            ("magic", "a", "corrupt", offset(UNCOMPRESSED_RECORDS, 7), "page:7", "b"),
            ("zipped", "a", "corrupt", offset(GZIPPED_RECORDS, 30), "page:30", "b"),
            ("grown", "a", "unexpected", len(uncompressed), "page:60", "b"),
            ("cut", "a", "missing", offset(UNCOMPRESSED_RECORDS, 59), "page:59", "b"),
            ("lost", "a", "absent", None, None, None),
            ("two", "a", "disputed", 0, "page:0", None),
            ("two", "b", "disputed", 0, "page:0", None),
            ("two", "c", "absent", None, None, None),
        ]
    )
    assert len(audit_rows) == 3 * len(intact_files)
    assert len({row.root for row in audit_rows if row.file == "fine"}) == 1


def test_empty_replicas(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert audit_replicas({"a": empty_df, "b": empty_df}).collect() == []


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_split_records_covers_every_byte_once(pack):
    nested_record = pack(record(0, record(1)))
    large_record = pack(record(2, bytes(3_000_000)))
    parts = [nested_record, b"noise", large_record, b"WARC/1.0\r\n"]
    spans = list(split_records(memoryview(b"".join(parts))))
    assert [stop - start for start, stop, _ in spans] == list(map(len, parts))
    assert [header is not None for *_, header in spans] == [True, False, True, False]


def test_records_round_trip_through_archive_directory(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [("a\r\nb", "<p>é</p>"), (None, None)], "url string, html string"
    )
    record_col = build_resource_record(
        lit("urn:x"), col("url"), lit("2020-01-01"), col("html")
    )
    content = b"".join(row[0] for row in pages_df.select(record_col).collect())
    large_record = record(0, bytes(20 * 2**20))
    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "a.warc").write_bytes(
        content + large_record + bytes(100_000) + content
    )
    (tmp_path / "_empty.warc.gz").touch()
    (tmp_path / "notes.txt").write_text("not an archive")
    rows = (
        index_records(read_archives(spark, tmp_path))
        .orderBy("file", "offset")
        .collect()
    )
    assert [row.file for row in rows] == ["_empty.warc.gz"] + ["day 1/a.warc"] * 6
    assert [row.readable for row in rows] == [
        False,
        True,
        True,
        True,
        False,
        True,
        True,
    ]
    assert (rows[1].target_uri, rows[3].digest) == (
        "ab",
        hashlib.sha256(large_record).digest(),
    )
