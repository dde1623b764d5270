"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import os
from contextlib import nullcontext

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from plaintscope import cli
from plaintscope.plans.maintenance import clone_table
from plaintscope.plans.training import train_model
from plaintscope.queries import streams as queries
from plaintscope.schema import FIELDS, TABLE_FIELDS
from plaintscope.sources.catalog import load, get_table_path
from plaintscope.sources.tables import ComplaintTable, read_table, write_table
from plaintscope.sources.versioned import VersionedTable
from plaintscope.streaming import reports, scoring, tables
from plaintscope.streaming.source import FileStreamSource
from plaintscope.streaming.state import deduplicate_map_side
from tests.builders import (
    HEADER,
    archive,
    complaint,
    make_input_df,
    read_input,
    update,
    write_input,
)
from tests.comparing import as_tuples, assert_same_rows, sample_key, run_reference_query
from tests.faults import fail_on_call, fail_before_commit
from tests.plain_archives import build_reference_table


@pytest.fixture
def arrivals(tmp_path):
    """Return a streaming source that reads one file per micro-batch."""
    return FileStreamSource(
        tmp_path / "inbox", tmp_path / "checkpoint", bytes_per_batch=1
    )


@pytest.fixture
def deliver_all(odd_data, arrivals, monkeypatch):
    """Return a function that streams the edge-case updates to a job in three overlapping files.

    The job is restarted for the last file, whose modification time is backdated by a year.
    ``stop_at_commit`` injects a single mid-batch failure before the given commit.
    """
    monkeypatch.setattr(ComplaintTable, "COMPACT_AFTER_WRITES", 2)
    updates = read_input(odd_data, "complaint_updates")

    def run(start_job, stop_at_commit=None):
        write_input(arrivals.path, "complaint_updates", updates[600:], "a")
        write_input(arrivals.path, "complaint_updates", updates[300:700], "b")
        if stop_at_commit:
            with fail_before_commit(stop_at_commit):
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    start_job().awaitTermination()
        start_job().awaitTermination()
        late_file = write_input(arrivals.path, "complaint_updates", updates[:400], "c")
        os.utime(late_file, (0, os.stat(late_file).st_mtime - 365 * 86_400))
        start_job().awaitTermination()

    return run


def test_upserts(spark, odd_data, tmp_path, arrivals, deliver_all):
    table = clone_table(
        spark, get_table_path(odd_data, "complaints"), tmp_path / "table"
    )
    deliver_all(
        lambda: tables.upsert_updates(spark, arrivals, table.path, tmp_path / "aside"),
        2,
    )

    assert_same_rows(
        table.read().select(*FIELDS, "update_id"),
        run_reference_query(odd_data, "upsert_updates"),
    )
    update_ids = {row["update_id"] for row in read_input(odd_data, "complaint_updates")}
    invalid_count = (
        len(update_ids) - run_reference_query(odd_data, "usable_updates").num_rows
    )
    assert spark.read.parquet(str(tmp_path / "aside")).count() == invalid_count


def test_monthly_trends(spark, odd_data, tmp_path, arrivals, deliver_all):
    deliver_all(lambda: reports.monthly_trends(spark, arrivals, tmp_path / "out"), 8)
    report_table = VersionedTable(spark, tmp_path / "out")
    assert_same_rows(
        report_table.read(), run_reference_query(odd_data, "stream_monthly_trends")
    )
    assert int(os.path.basename(report_table.current().folder)) >= 3


def test_emerging_risks(spark, odd_data, tmp_path, arrivals, deliver_all):
    paths = (tmp_path / "out", get_table_path(odd_data, "complaints"))
    deliver_all(lambda: reports.emerging_risks(spark, arrivals, *paths), 6)
    report_df = VersionedTable(spark, tmp_path / "out").read()
    assert_same_rows(report_df, run_reference_query(odd_data, "stream_emerging_risks"))


def test_streaming_counts_ignore_stale_updates_and_are_idempotent_on_replay(
    spark, tmp_path, arrivals
):
    merged_updates = [
        update(1, 1, 5, product="Merged"),
        update(2, 2, 5, product="Merged"),
    ]
    write_table(
        make_input_df(spark, "complaint_updates", merged_updates), tmp_path / "table"
    )
    incoming_updates = [
        update(3, 1, 4, product="Older"),
        update(4, 2, 6, product="Newer"),
    ]
    write_input(arrivals.path, "complaint_updates", incoming_updates)
    paths = (tmp_path / "out", tmp_path / "table")

    with fail_on_call(ComplaintTable, "put"), pytest.raises(StreamingQueryException):
        reports.monthly_trends(spark, arrivals, *paths).awaitTermination()
    reports.monthly_trends(spark, arrivals, *paths).awaitTermination()
    report_df = VersionedTable(spark, tmp_path / "out").read()
    assert_same_rows(
        report_df.select("product", "complaints"), [("Merged", 1), ("Newer", 1)]
    )


def test_daily_activity(spark, odd_data, tmp_path, arrivals, deliver_all):
    deliver_all(lambda: reports.daily_activity(spark, arrivals, tmp_path / "out"), 3)
    report_df = VersionedTable(spark, tmp_path / "out").read()
    assert_same_rows(report_df, run_reference_query(odd_data, "stream_daily_activity"))


def test_deduplicate_map_side_removes_duplicates_within_each_partition(spark):
    df = spark.range(0, 8000, 1, 4).selectExpr(
        "if(id % 2 = 0, NULL, id) AS id", "'' AS text"
    )
    counts_df = deduplicate_map_side(df).selectExpr(
        "count(DISTINCT id)", "count_if(id IS NULL)"
    )
    assert tuple(counts_df.first()) == (4000, 4)


def test_sample_evicts_at_capacity_and_keeps_latest_versions(
    spark, odd_data, tmp_path, arrivals, deliver_all
):
    deliver_all(
        lambda: tables.maintain_sample(spark, arrivals, tmp_path / "out", [60, 5]), 3
    )
    latest_updates = as_tuples(run_reference_query(odd_data, "winning_updates"))
    latest_updates.sort(key=lambda row: sample_key(row[0]))
    sample_df = VersionedTable(spark, tmp_path / "out").read()
    assert_same_rows(
        sample_df.select("max_rows", *FIELDS, "update_id"),
        [(size, *row) for size in (60, 5) for row in latest_updates[:size]],
    )


def test_each_version_is_scored_once_and_matches_batch_scoring(
    spark, odd_data, tmp_path, arrivals, deliver_all
):
    model = train_model(
        spark, get_table_path(odd_data, "complaints"), tmp_path / "model"
    )

    def start_job():
        # Deleting a commit marker makes Spark replay that micro-batch, as it would after a crash.
        for marker in (arrivals.checkpoint / "commits").glob("*1*"):
            marker.unlink()
        return scoring.score_updates(
            spark, arrivals, tmp_path / "model", tmp_path / "scores"
        )

    deliver_all(start_job)
    valid_ids_df = spark.createDataFrame(
        run_reference_query(odd_data, "usable_updates").select(["update_id"])
    )
    versions_df = (
        load(spark, odd_data, "complaint_updates")
        .distinct()
        .join(valid_ids_df, "update_id")
    )
    expected_df = model.score(versions_df).select(*scoring.SCORE_SCHEMA.names)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "scores")).drop("batch"), expected_df
    )


def test_scoring_distributes_single_company_across_tasks(
    spark, odd_data, tmp_path, arrivals, request
):
    train_model(spark, get_table_path(odd_data, "complaints"), tmp_path / "model")
    request.getfixturevalue("as_if_large")
    write_input(
        arrivals.path, "complaint_updates", [update(n, n) for n in range(2000)] * 2
    )
    scoring.score_updates(
        spark, arrivals, tmp_path / "model", tmp_path / "out"
    ).awaitTermination()
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path / "out")).groupBy(input_file_name()).count()
    )
    row_counts = [count for _, count in rows_per_file_df.collect()]
    assert sum(row_counts) == 2000 and max(row_counts) < 600


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_streamed_archives_match_unsampled_reference_table(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    expected = build_reference_table(
        read_input(data_dir, "complaint_archives"), tmp_path
    )
    table_df = queries.stream_ingest_archives(spark, data_dir)
    assert_same_rows(table_df.select(*TABLE_FIELDS), expected)


def test_earlier_archive_takes_precedence_regardless_of_arrival_order(
    spark, tmp_path, arrivals, monkeypatch
):
    monkeypatch.setattr(ComplaintTable, "COMPACT_AFTER_WRITES", 2)
    table_path = tmp_path / "table"
    rejected_path = tmp_path / "rejected"

    def ingest_archive(archive_id, year_by_id, fault_context=None):
        lines = [
            f"{complaint_id},{year}-01-01,Card,Acme"
            for complaint_id, year in year_by_id.items()
        ]
        archives = [
            archive(archive_id, "\n".join([HEADER, *lines])),
            archive(99, b"cut off"),
        ]
        write_input(arrivals.path, "complaint_archives", archives, str(archive_id))
        with fault_context or nullcontext():
            tables.ingest_archives(
                spark, arrivals, table_path, rejected_path
            ).awaitTermination()
        return read_table(spark, table_path, ["complaint_id", "archive_id"])

    assert_same_rows(ingest_archive(5, {1: 2025, 2: 2025, 3: 2020}), [(1, 5), (2, 5)])
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest_archive(
            4, {1: 2025, 2: 2020, 3: 2025}, fail_on_call(ComplaintTable, "compact")
        )
    assert_same_rows(
        ingest_archive(6, {1: 2020, 2: 2025, 4: 2025}), [(1, 4), (3, 4), (4, 6)]
    )
    assert spark.read.parquet(str(rejected_path)).count() == 1


def test_archive_does_not_overwrite_bulk_loaded_row(spark, tmp_path, arrivals):
    table_path = tmp_path / "table"
    write_table(
        make_input_df(spark, "complaints", [complaint(1, company="Bulk")]), table_path
    )
    csv_text = f"{HEADER}\n1,2025-01-01,Card,Acme\n2,2025-01-01,Card,Acme"
    write_input(arrivals.path, "complaint_archives", [archive(1, csv_text)])
    tables.ingest_archives(
        spark, arrivals, table_path, tmp_path / "rejected"
    ).awaitTermination()
    table_df = read_table(spark, table_path, ["complaint_id", "company"])
    assert_same_rows(table_df, [(1, "Bulk"), (2, "Acme")])


def test_stream_without_input_files_publishes_empty_report(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    cli.main(
        ["stream-trends", *(str(tmp_path / name) for name in ("inbox", "run", "out"))]
    )
    report_df = VersionedTable(spark, tmp_path / "out").read()
    assert report_df.columns == ["year_month", "product", "complaints", "untimely_pct"]
    assert report_df.count() == 0
