"""Round-trip tests for report and export files."""

import csv
import gzip
import json
import random
from datetime import date, timedelta

import pytest

from plaintscope.runtime.session import create_local_df
from plaintscope.schema import TABLE_FIELDS
from plaintscope.sources import files
from tests.builders import complaint, make_input_df
from tests.comparing import as_tuples, assert_same_rows


def test_report_round_trip_preserves_text_nulls_and_empty_strings(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        *'",\\\n\r \t#\x00\x85\ufeff\u2028\U0001f4b3a',
        "\r\n",
        '""',
        "NA",
        "null",
    ]
    random_texts = (
        "".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(900)
    )
    texts = [None, "", *tokens, *random_texts]
    rows = [("a", "b"), (None, None), ("", ""), *zip(texts, reversed(texts))]
    report_df = create_local_df(spark, rows, "a STRING, b STRING")
    assert_same_rows(files.write_report_csv(report_df, tmp_path / "report"), rows)


def test_single_column_report_preserves_null_and_blank_rows(spark, tmp_path):
    rows = [("x",), (None,), ("",), (" ",), (None,)]
    report_df = create_local_df(spark, rows, "issue STRING")
    assert_same_rows(files.write_report_csv(report_df, tmp_path / "report"), rows)


def test_empty_report_overwrites_previous_report(spark, tmp_path):
    files.write_report_csv(spark.range(100), tmp_path / "report")
    assert files.write_report_csv(spark.range(0), tmp_path / "report").count() == 0
    assert [part.read_text() for part in (tmp_path / "report").glob("part-*")] == [
        "id\n"
    ]


def test_writer_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            files.write_parquet(spark.range(1), path)
    assert notes_path.read_text() == "keep me"


def test_append_if_absent_is_idempotent(spark, tmp_path):
    for end in (2, 3, 3):
        files.append_if_absent(
            spark.range(end).union(spark.range(end)), tmp_path / "list", "id"
        )
    assert_same_rows(spark.read.parquet(str(tmp_path / "list")), [(0,), (1,), (2,)])


def test_summary_json_is_single_flat_object_with_nulls_preserved(spark, tmp_path):
    row = (3, None, date(2025, 1, 5))
    summary_df = create_local_df(
        spark, [row], "complaints BIGINT, share DOUBLE, latest DATE"
    )
    assert as_tuples(files.write_summary_json(summary_df, tmp_path / "summary")) == [
        row
    ]
    (part,) = (tmp_path / "summary").glob("part-*")
    assert json.loads(part.read_text()) == {
        "complaints": 3,
        "share": None,
        "latest": "2025-01-05",
    }


def test_export_is_standard_gzip_csv_sorted_across_files(spark, tmp_path, as_if_large):
    narrative = ' He said "no",\r\nthen \\ left '
    days = [
        date(2025, 1, 1) + timedelta(days=max(0, i * 37 % 90 - 45)) for i in range(400)
    ]
    rows = [
        complaint(i, date_received=day, narrative=narrative)
        for i, day in enumerate(days)
    ]
    files.write_clean_csv(make_input_df(spark, "complaints", rows), tmp_path / "export")

    records_per_file = []
    for path in sorted((tmp_path / "export").glob("*.csv.gz")):
        with gzip.open(path, "rt", newline="") as csv_file:
            records_per_file.append(list(csv.DictReader(csv_file)))
    records = sum(records_per_file, [])
    assert tuple(records[0]) == TABLE_FIELDS
    assert [record["date_received"] for record in records] == sorted(
        map(date.isoformat, days)
    )
    assert {record["narrative"] for record in records} == {narrative}
    assert max(map(len, records_per_file)) < days.count(min(days))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_export_columns_are_resolved_by_header(spark, tmp_path, line_end):
    lines = [
        "product,response_days,desk,complaint_id",
        'None,2.0,"a ""b""",7',
        "Card,,NA,8",
    ]
    path = tmp_path / "complaints.csv"
    path.write_bytes(line_end.join(lines).encode())
    expected = [(None, 2, 'a "b"', 7), ("Card", None, None, 8)]
    assert_same_rows(files.read_clean_csv(spark, path), expected)


def test_export_respects_max_ordered_files(spark, tmp_path, as_if_large, monkeypatch):
    monkeypatch.setattr(files, "MAX_ORDERED_FILES", 3)
    files.write_clean_csv(
        make_input_df(spark, "complaints", map(complaint, range(200))), tmp_path
    )
    assert len(list(tmp_path.glob("part-*"))) == 3
    assert files.read_clean_csv(spark, tmp_path).count() == 200
