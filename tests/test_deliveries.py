"""Tests for merging update batches into the stored table and refreshing downstream outputs."""

from datetime import date

import pytest

from plaintscope.operators import reports, revisions
from plaintscope.plans import ingest, maintenance
from plaintscope.schema import FIELDS
from plaintscope.sources import files
from plaintscope.sources.catalog import get_table_path
from plaintscope.sources.tables import ComplaintTable, read_table, write_table
from tests.builders import (
    complaint,
    feed,
    make_input_df,
    make_timestamp,
    read_input,
    update,
    write_input,
)
from tests.comparing import as_tuples, assert_same_rows, run_reference_query
from tests.faults import Stopped, fail_on_call, fail_before_commit


def test_upsert_is_unaffected_by_order_batching_duplicates_and_retries(
    spark, odd_data, tmp_path
):
    updates = read_input(odd_data, "complaint_updates")
    newest_first = sorted(updates, key=lambda row: row["revised_at"], reverse=True)
    first_batch_path = write_input(
        tmp_path, "complaint_updates", newest_first[:600], "first"
    )
    second_batch_path = write_input(
        tmp_path, "complaint_updates", newest_first[400:], "second"
    )
    table_path = tmp_path / "table"
    quarantine_path = tmp_path / "quarantine"
    maintenance.clone_table(spark, get_table_path(odd_data, "complaints"), table_path)

    with fail_on_call(ComplaintTable, "compact"), pytest.raises(Stopped):
        maintenance.upsert_updates(
            spark, first_batch_path, table_path, quarantine_path, rewrite=True
        )
    maintenance.upsert_updates(
        spark, first_batch_path, table_path, quarantine_path, rewrite=True
    )
    merged_df = maintenance.upsert_updates(
        spark, second_batch_path, table_path, quarantine_path
    )

    assert_same_rows(
        merged_df.select(*FIELDS, "update_id"),
        run_reference_query(odd_data, "upsert_updates"),
    )
    valid_ids = set(
        run_reference_query(odd_data, "usable_updates")["update_id"].to_pylist()
    )
    quarantined_df = spark.read.parquet(str(quarantine_path)).select("update_id")
    assert_same_rows(
        quarantined_df, zip({row["update_id"] for row in updates} - valid_ids)
    )


def test_update_recomputes_derived_columns(spark, tmp_path):
    table = ComplaintTable(spark, tmp_path / "table")
    table.replace(
        make_input_df(spark, "complaints", [complaint(1, narrative="one two")])
    )
    updates = [update(1, 1, date_received=date(2024, 2, 1), timely_response=None)]
    maintenance.apply_update_batch(
        table, make_input_df(spark, "complaint_updates", updates), tmp_path / "bad"
    )
    derived_df = table.read().select("year_month", "is_timely", "narrative_word_count")
    assert as_tuples(derived_df) == [("2024-02", 0, 0)]


def test_append_new_complaints_is_idempotent(spark, tmp_path):
    write_table(
        make_input_df(spark, "complaints", [complaint(1, issue="stored")]),
        tmp_path / "table",
    )
    source_path = write_input(
        tmp_path, "complaint_feed", feed({"issue": "differs"}, {"issue": "new"})
    )
    with fail_before_commit(), pytest.raises(Stopped):
        ingest.append_new_complaints(spark, source_path, tmp_path / "table")
    for _ in range(2):
        table_df = ingest.append_new_complaints(spark, source_path, tmp_path / "table")
        actual_df = table_df.select("complaint_id", "issue", "year_month")
        assert_same_rows(actual_df, [(1, "stored", "2025-06"), (2, "new", "2025-01")])


@pytest.fixture
def trend_paths(spark, tmp_path):
    """Return the paths of an update batch, the table and its saved trends report.

    The update moves February's only complaint to March.
    """
    stored_rows = [
        complaint(month, date_received=date(2025, month, 1)) for month in (1, 2, 3)
    ]
    march_update = update(1, 2, date_received=date(2025, 3, 9), timely_response="No")
    table_path = tmp_path / "table"
    report_path = tmp_path / "report"
    write_table(make_input_df(spark, "complaints", stored_rows), table_path)
    maintenance.save_monthly_trends(spark, table_path, report_path)
    return (
        write_input(tmp_path, "complaint_updates", [march_update]),
        table_path,
        report_path,
    )


def test_refresh_rewrites_affected_partitions_and_clears_empty_months(
    spark, trend_paths
):
    report_path = trend_paths[-1]
    january_files = sorted(report_path.glob("year_month=2025-01/*"))
    assert_same_rows(
        maintenance.refresh_monthly_trends(spark, *trend_paths),
        [("2025-01", "Card", 1, 0.0, 1, False), ("2025-03", "Card", 2, 50.0, 1, True)],
    )
    assert (
        january_files
        and sorted(report_path.glob("year_month=2025-01/*")) == january_files
    )
    assert (
        maintenance.refresh_monthly_trends(spark, *trend_paths)
        .filter("refreshed")
        .count()
        == 0
    )


def test_interrupted_refresh_recovers_on_retry(spark, trend_paths):
    for fault in (fail_on_call(files, "write_partitions"), fail_before_commit()):
        with fault, pytest.raises(Stopped):
            maintenance.refresh_monthly_trends(spark, *trend_paths)
    maintenance.refresh_monthly_trends(spark, *trend_paths)

    _, table_path, report_path = trend_paths
    saved_df = maintenance.read_monthly_trends(spark, report_path)
    assert_same_rows(
        saved_df, [("2025-01", "Card", 1, 0.0), ("2025-03", "Card", 2, 50.0)]
    )
    assert_same_rows(
        saved_df, reports.monthly_product_trends(read_table(spark, table_path))
    )


def test_recurring_status_starts_new_history_interval(spark):
    responses = [(0, "open"), (1, None), (1, None), (1, "open"), (5, "closed")]
    updates = [
        update(i, 1, hour, company_response=r) for i, (hour, r) in enumerate(responses)
    ]
    history_df = revisions.build_response_history(
        make_input_df(
            spark, "complaints", [complaint(1, company_response="open"), complaint(2)]
        ),
        make_input_df(spark, "complaint_updates", updates[::-1] * 2),
    )
    assert_same_rows(
        history_df,
        [
            (1, 1, "open", None, make_timestamp(1), 2),
            (1, 2, None, make_timestamp(1), make_timestamp(1), 2),
            (1, 3, "open", make_timestamp(1), make_timestamp(5), 1),
            (1, 4, "closed", make_timestamp(5), None, 1),
            (2, 1, None, None, None, 1),
        ],
    )
    assert_same_rows(
        revisions.count_response_transitions(history_df),
        [("open", None, 1, None), (None, "open", 1, 0.0), ("open", "closed", 1, 4.0)],
    )


def test_history_interval_can_span_multiple_partitions(spark, as_if_large):
    updates = [update(i, 1, i, company_response=str(i > 0)) for i in range(400)]
    history_df = revisions.build_response_history(
        make_input_df(spark, "complaints", []),
        make_input_df(spark, "complaint_updates", updates),
    )
    assert_same_rows(
        history_df,
        [
            (1, 1, "False", make_timestamp(0), make_timestamp(1), 1),
            (1, 2, "True", make_timestamp(1), None, 399),
        ],
    )


def test_reconcile_lists_changed_columns(spark):
    stored_rows = [
        complaint(1),
        complaint(2, issue="", zip_code="1", tags="a"),
        complaint(3),
    ]
    export_rows = [complaint(1), complaint(2, zip_code="01", tags="A"), complaint(4)]
    input_dfs = (
        make_input_df(spark, "complaints", rows) for rows in (stored_rows, export_rows)
    )
    expected = [
        (2, "changed", "issue,tags,zip_code"),
        (3, "removed", None),
        (4, "added", None),
    ]
    assert_same_rows(revisions.reconcile(*input_dfs), expected)
