"""Tests for reading and landing zipped exports. The corrupt archives are synthetic."""

import csv
import io
import random
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plaintscope.plans.landing import land_archives
from plaintscope.queries import ingest as queries
from plaintscope.schema import FEED_SCHEMA, FIELDS, to_stored_name
from plaintscope.sources import csv_blocks, zip_tasks
from plaintscope.sources.archives import (
    RejectedArchiveError,
    read_archives,
    unpack_archives,
)
from plaintscope.sources.csv_blocks import (
    parse_block_columns,
    parse_block,
    iter_record_blocks,
)
from tests.builders import (
    HEADER,
    archive,
    make_input_df,
    make_timestamp,
    read_input,
    write_input,
    zipped,
)
from tests.comparing import assert_same_rows
from tests.plain_archives import read_reference_records, read_reference_rows


def parse(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(['"', '""', ",", "\n", "\r\n", "a", "\\", " "])),
    st.integers(1, 9),
)
def test_record_boundaries_match_csv_reader_at_any_block_size(tokens, block_size):
    text = "".join(tokens)
    blocks = iter_record_blocks(io.BytesIO(text.encode()), block_size)
    assert [record for block, _ in blocks for record in parse_block(block)] == parse(
        text
    )


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.text('",\n\ra\xe9'), st.integers(0, 9))
def test_block_record_counts_match_parsed_records(text, block_size):
    blocks = list(iter_record_blocks(io.BytesIO(text.encode()), block_size))
    assert [len(parse_block(block)) for block, _ in blocks] == [
        count for _, count in blocks
    ]
    assert sum(count for _, count in blocks) == len(parse_block(text.encode()))


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(st.text('"",\n\ra \x00\N{BOM}', max_size=12), st.integers(1, 3))
def test_column_parser_matches_row_parser_on_regular_and_ragged_blocks(text, width):
    rows = [(row + [""] * width)[:width] for row in parse_block(text.encode())]
    columns = [
        column.to_pylist() for column in parse_block_columns(text.encode(), width)
    ]
    assert list(zip(*columns)) == [
        tuple(field or None for field in row) for row in rows
    ]


def unpack(spark, tmp_path, *archives):
    return unpack_archives(
        make_input_df(spark, "complaint_archives", archives), tmp_path / "unpacked"
    )


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_records_and_headers_match_standard_library(spark, request, data):
    data_dir = request.getfixturevalue(data)
    archives = read_input(data_dir, "complaint_archives")
    assert_same_rows(
        queries.read_zipped_csv(spark, data_dir), read_reference_records(archives)
    )

    headers = []
    for fetch in archives:
        if rows := read_reference_rows(fetch["content"]):
            columns = dict.fromkeys(FIELDS, ("added", None, None))
            for position, raw_name in reversed(list(enumerate(rows[0], start=1))):
                status = "canonical" if to_stored_name(raw_name) in FIELDS else "extra"
                columns[to_stored_name(raw_name)] = (status, raw_name, position)
            headers += [
                (fetch["archive_id"], name, *details)
                for name, details in columns.items()
            ]
    assert_same_rows(queries.conform_headers(spark, data_dir), headers)


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_feed_numbers_all_records_in_source_order(spark, request, as_if_large, data):
    data_dir = request.getfixturevalue(data)
    archives = read_input(data_dir, "complaint_archives")
    file_names = {fetch["archive_id"]: fetch["file_name"] for fetch in archives}
    records = enumerate(read_reference_records(archives), start=1)

    feed_df = queries.unzip_to_feed(spark, data_dir)
    assert feed_df.schema == FEED_SCHEMA
    assert_same_rows(
        feed_df,
        [(row, file_names[record[0]], *record[2:-1]) for row, record in records],
    )


def test_malformed_quote_handling_matches_standard_library(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "a",
        "NA",
        "\\",
        " ",
        "$1",
        "\U0001f4b3",
    ]
    archives = [
        archive(
            archive_id,
            "Issue,Tags,ISSUE,Desk,desk\n" + "".join(rng.choices(tokens, k=60)),
        )
        for archive_id in range(300)
    ]
    assert_same_rows(
        unpack(spark, tmp_path, *archives).records(), read_reference_records(archives)
    )


def test_bare_carriage_return_and_nul_are_parsed_as_text(spark, tmp_path):
    export = 'Issue,Tags,Desk\rNo\r\na\rb,"c\r",\x00\r\n'
    records_df = unpack(spark, tmp_path, archive(1, export)).records(
        ["issue", "tags", "extras"]
    )
    assert_same_rows(records_df, [(1, 1, "a\rb", "c\r", [("desk\rno", "\x00")])])


def test_unpack_handles_bom_leading_blank_lines_and_missing_header(spark, tmp_path):
    exports = [
        '\N{BOM}"Desk,\nshift",Issue\nx,a',
        "\N{BOM}\r\n\nIssue\n\nb\n\n",
        "",
        "\n",
    ]
    unpacked = unpack(
        spark, tmp_path, *(archive(*export) for export in enumerate(exports))
    )
    assert_same_rows(unpacked.records(["issue"]), [(0, 1, "a"), (1, 1, "b")])
    assert unpacked.rejected_count() == 0


def test_large_archive_is_parsed_by_multiple_tasks(spark, tmp_path):
    lines = (f'{i},2025-01-01,"two\nlines, ""quoted""",Acme' for i in range(30_000))
    large_archive = archive(1, "\n".join([HEADER, *lines, f'0,,"{"long " * 60_000}"']))
    records_df = unpack(spark, tmp_path, large_archive).records()

    assert (
        records_df.filter("record_no != complaint_id + 1").first().product
        == "long " * 60_000
    )
    summary_df = records_df.selectExpr("*", "spark_partition_id() AS task").selectExpr(
        "count_if(record_no = complaint_id + 1)",
        "count(DISTINCT product)",
        "count(DISTINCT task) > 1",
    )
    assert tuple(summary_df.first()) == (30_000, 2, True)


def test_corrupt_archives_are_rejected_and_yield_no_records(spark, tmp_path):
    export = "\n".join([HEADER, *(f"{i},2025-01-01,Card,Acme" for i in range(20_000))])
    bad_checksum = zipped({"a.csv": export}, zipfile.ZIP_STORED).replace(
        b"19999,", b"77777,"
    )
    unpacked = unpack(
        spark,
        tmp_path,
        archive(1, None),
        archive(2, zipped({"a.csv": export})[:-40]),
        archive(3, bad_checksum),
        archive(4, zipped({"a.csv": export.encode() + b"\xff"})),
        archive(5, zipped({"notes.txt": "", "a.csv.bak": export})),
        archive(6, zipped({"notes.txt": "", "A.CSV": f"{HEADER}\n5", "b.csv": export})),
    )
    assert_same_rows(
        unpacked.rejected().select("archive_id", "status"),
        [*((archive_id, "unreadable") for archive_id in range(1, 5)), (5, "no_csv")],
    )
    assert_same_rows(
        unpacked.records().select("archive_id", "complaint_id"), [(6, "5")]
    )
    assert unpacked.record_count() == 1
    with pytest.raises(RejectedArchiveError, match="export-1.zip"):
        unpacked.require_readable()


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
)
def test_single_byte_corruption_does_not_fail_task(method):
    content = zipped({"a.csv": f"{HEADER}\n1,2025-01-01,Card,Acme"}, method)
    corrupt_archives = [
        {
            "archive_id": i,
            "file_name": "a.zip",
            "content": content[:i] + byte + content[i + 1 :],
        }
        for i in range(len(content))
        for byte in (b"", b"\x00", b"\x01", b"\xff")
    ]
    status_batches = zip_tasks.verdicts([pa.RecordBatch.from_pylist(corrupt_archives)])
    assert sum(batch.num_rows for batch in status_batches) == len(corrupt_archives)


def test_zip_files_are_read_from_directory_in_name_order(spark, tmp_path):
    input_dir = tmp_path / "exports 2025"
    input_dir.mkdir()
    for name, complaint_id in {"b 50%+.ZIP": 2, "a.csv.zip": 1, "c.zip": 3}.items():
        (input_dir / name).write_bytes(
            zipped({"records.csv": f"{HEADER}\n{complaint_id}"})
        )

    unpacked = unpack_archives(read_archives(spark, input_dir), tmp_path / "all")
    assert_same_rows(
        unpacked.records()
        .join(unpacked.verdicts, "archive_id")
        .select("archive_id", "file_name"),
        [(1, "a.csv.zip"), (2, "b 50%+.ZIP"), (3, "c.zip")],
    )
    single_archive = unpack_archives(
        read_archives(spark, input_dir / "c.zip"), tmp_path / "one"
    )
    assert [row.complaint_id for row in single_archive.records().collect()] == ["3"]
    with pytest.raises(FileNotFoundError):
        read_archives(spark, input_dir / "absent.zip")


def read_files(directory):
    return {path.name: path.read_bytes() for path in directory.iterdir()}


def test_every_archive_in_directory_is_validated(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, content in {
        "a.zip": zipped({"a.csv": f"{HEADER}\n1,2025-01-01,Card,Acme"}),
        "b.zip": b"",
        "_c.zip": zipped({"c.csv": f"{HEADER}\n3,2025-01-01,Card,Acme"}),
        "_SUCCESS": b"",
    }.items():
        (landing_dir / name).write_bytes(content)
    unpacked = unpack_archives(read_archives(spark, landing_dir), tmp_path / "unpacked")
    assert_same_rows(unpacked.records().select("complaint_id"), [("1",), ("3",)])
    assert_same_rows(unpacked.rejected().select("file_name"), [("b.zip",)])
    with pytest.raises(RejectedArchiveError, match="b.zip"):
        unpacked.require_readable()


@pytest.mark.parametrize("rest", [b"more\n", b"x"])
def test_unterminated_quote_fails_at_record_size_limit(monkeypatch, rest):
    monkeypatch.setattr(csv_blocks, "LONGEST_RECORD_BYTES", 1000)
    stream = io.BytesIO(b'1,"' + rest * 9000)
    with pytest.raises(ValueError, match="does not end"):
        list(iter_record_blocks(stream, 100))
    assert stream.tell() < 1200


def test_earliest_valid_fetch_per_file_name_lands_once(spark, tmp_path):
    first = zipped({"d/a.CSV": "1"})
    second = zipped({"a.csv": "2"})
    no_csv = zipped({"a.txt": ""})
    fetches = [
        archive(1, b"error page", file_name="a.zip", fetched_at=make_timestamp(0)),
        archive(2, second, file_name="a.zip", fetched_at=make_timestamp(2)),
        archive(3, first, file_name="a.zip", fetched_at=make_timestamp(1)),
        archive(4, second, file_name="a.zip", fetched_at=make_timestamp(1)),
        archive(5, no_csv, file_name="b.zip.gz"),
        archive(6, None, file_name="c.zip"),
    ]
    source_path = write_input(tmp_path, "complaint_archives", fetches)
    landing_dir = tmp_path / "landing zone"

    report_df = land_archives(spark, source_path, landing_dir)
    assert_same_rows(
        report_df.select("archive_id", "status", "size_bytes", "csv_member"),
        [
            (1, "invalid", 10, None),
            (2, "skipped", len(second), "a.csv"),
            (3, "landed", len(first), "d/a.CSV"),
            (4, "skipped", len(second), "a.csv"),
            (5, "landed", len(no_csv), None),
            (6, "invalid", None, None),
        ],
    )
    assert read_files(landing_dir) == {"a.zip": first, "b.zip.gz": no_csv}

    (landing_dir / "a.zip").write_bytes(b"landed earlier")
    land_archives(spark, source_path, landing_dir)
    assert read_files(landing_dir)["a.zip"] == b"landed earlier"
    land_archives(spark, source_path, landing_dir, force=True)
    assert read_files(landing_dir) == {"a.zip": first, "b.zip.gz": no_csv}


def test_unsafe_file_names_cannot_escape_landing_directory(
    spark, tmp_path, as_if_large
):
    names = [
        "../escape.zip",
        "/escape.zip",
        "..",
        "",
        "_hidden.zip",
        "a\x00b",
        "x" * 400,
    ]
    fetches = [
        archive(i, f"{HEADER}\n{i}", file_name=name) for i, name in enumerate(names)
    ]
    landing_dir = tmp_path / "out" / "landing"
    land_archives(
        spark, write_input(tmp_path, "complaint_archives", fetches), landing_dir
    )

    assert list(landing_dir.parent.iterdir()) == [landing_dir]
    assert sorted(read_files(landing_dir).values()) == sorted(
        fetch["content"] for fetch in fetches
    )
    assert read_archives(spark, landing_dir).count() == len(names)


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_landing_statuses_match_reference_implementation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fetches = read_input(data_dir, "complaint_archives")
    landed_names, expected = set(), []
    for fetch in sorted(
        fetches, key=lambda fetch: (fetch["fetched_at"], fetch["archive_id"])
    ):
        status = "invalid"
        if zipfile.is_zipfile(io.BytesIO(fetch["content"] or b"")):
            status = "skipped" if fetch["file_name"] in landed_names else "landed"
            landed_names.add(fetch["file_name"])
        expected.append((fetch["archive_id"], status))
    report_df = queries.land_archives(spark, data_dir)
    assert_same_rows(report_df.select("archive_id", "status"), expected)
