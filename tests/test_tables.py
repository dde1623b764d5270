"""Tests for table overwrites, upserts, compaction and recovery from interrupted writes."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from plaintscope import cli
from plaintscope.operators.keyed import DuplicateKeyError
from plaintscope.plans import maintenance
from plaintscope.runtime import filesystem
from plaintscope.schema import TABLE_SCHEMA
from plaintscope.sources.tables import (
    HIDDEN,
    ComplaintTable,
    read_table,
    register_view,
    write_table,
)
from plaintscope.sources.versioned import VersionedTable
from tests.builders import complaint, make_input_df, update, write_input
from tests.comparing import assert_same_rows
from tests.faults import Stopped, fail_before_commit


def rows(spark, *complaints):
    return make_input_df(spark, "complaints", complaints)


def test_overwrite_leaves_no_stale_partitions(spark, tmp_path):
    write_table(rows(spark, complaint(1, date_received=date(2024, 1, 9))), tmp_path)
    ComplaintTable(spark, tmp_path).put(rows(spark, complaint(3)))
    write_table(rows(spark, complaint(2)), tmp_path)
    assert_same_rows(
        read_table(spark, tmp_path, ["complaint_id", "year_month"]), [(2, "2025-06")]
    )

    empty_df = write_table(rows(spark), tmp_path)
    assert empty_df.schema == TABLE_SCHEMA and empty_df.count() == 0


def test_duplicate_key_raises_and_preserves_existing_table(spark, tmp_path):
    duplicates = [complaint(2), complaint(2, product="Loan")]
    write_table(rows(spark, complaint(1)), tmp_path / "table")
    with pytest.raises(DuplicateKeyError, match="such as 2"):
        write_table(rows(spark, *duplicates), tmp_path / "table")
    assert_same_rows(read_table(spark, tmp_path / "table", ["complaint_id"]), [(1,)])

    with pytest.raises(DuplicateKeyError):
        ComplaintTable(spark, tmp_path / "clone").clone(
            write_input(tmp_path, "complaints", duplicates)
        )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_table(spark, tmp_path / "absent")


def test_uncommitted_initial_write_is_not_readable(spark, tmp_path):
    with fail_before_commit(), pytest.raises(Stopped):
        write_table(rows(spark, complaint(1)), tmp_path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path)


def test_read_returns_latest_write_per_key_across_compaction(spark, tmp_path):
    table = ComplaintTable(spark, tmp_path)
    table.replace(rows(spark, *(complaint(n, issue="bulk") for n in (1, 2, 3))))
    table.put(rows(spark, complaint(1, issue="first")).withColumn("edition", lit(1)))
    table.put(rows(spark, complaint(3)).withColumn(HIDDEN, lit(True)))
    table.compact()
    table.put(rows(spark, complaint(4, issue="added")))
    table.put(rows(spark, complaint(4, issue="revised")))

    current_df = read_table(spark, tmp_path, ["complaint_id", "issue", "edition"])
    assert_same_rows(
        current_df, [(1, "first", 1), (2, "bulk", None), (4, "revised", None)]
    )
    assert table.read(with_hidden=True).count() == 4


def test_small_change_set_does_not_trigger_full_table_rewrite(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ComplaintTable, "COMPACT_AFTER_WRITES", 1)
    table = ComplaintTable(spark, tmp_path / "table")
    table.clone(write_input(tmp_path, "complaints", [complaint(n) for n in range(100)]))
    for changed_count, snapshot_count in ((2, 1), (3, 2)):
        table.put(rows(spark, *map(complaint, range(changed_count))))
        table.compact_if_due()
        assert len(VersionedTable(spark, table.path).folders()) == snapshot_count


def test_failure_before_commit_leaves_table_unchanged(spark, tmp_path):
    write_table(rows(spark, complaint(1)), tmp_path)
    table = ComplaintTable(spark, tmp_path)
    for write in (table.put, table.replace):
        with fail_before_commit(), pytest.raises(Stopped):
            write(rows(spark, complaint(2)))
        assert_same_rows(table.read().select("complaint_id"), [(1,)])

    table.put(rows(spark, complaint(2)))
    assert_same_rows(table.read().select("complaint_id"), [(1,), (2,)])


def test_writer_deletes_only_own_snapshots_and_retains_previous_for_readers(
    spark, tmp_path
):
    VersionedTable(spark, tmp_path).replace(spark.range(1))
    table = VersionedTable(spark, tmp_path)
    for _ in range(4):
        previous_df = table.read()
        table.replace(previous_df.withColumn("id", col("id") + 1))

    assert (previous_df.first().id, table.read().first().id) == (3, 4)
    assert [int(Path(folder).name) for folder in table.superseded_folders()] == [1, 4]


def test_directory_and_marker_creation_is_exclusive(spark, tmp_path):
    filesystem.OwnFolder(spark, tmp_path / "1")
    filesystem.create_text(spark, tmp_path / "1" / "marker", "first")
    with pytest.raises(FileExistsError):
        filesystem.OwnFolder(spark, tmp_path / "1")
    with pytest.raises(FileExistsError):
        filesystem.create_text(spark, tmp_path / "1" / "marker", "second")
    assert filesystem.read_text(spark, tmp_path / "1" / "marker") == "first"


def test_retention_deletes_old_versions_from_current_run_and_lists_others(
    spark, tmp_path, capsys
):
    (tmp_path / "00000001").mkdir()
    for complaint_id in (1, 2, 3):
        write_table(rows(spark, complaint(complaint_id)), tmp_path)
    retention_report = maintenance.apply_retention(spark, tmp_path).collect()
    assert [row.removed for row in retention_report] == [False, True, True]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["00000001", "00000004"]
    assert_same_rows(read_table(spark, tmp_path, ["complaint_id"]), [(3,)])
    cli.main(["retention", str(tmp_path)])
    assert capsys.readouterr().out == f"{tmp_path / '00000001'}\n"


def test_uncompacted_changes_appear_in_sql_view_and_parquet_export(spark, tmp_path):
    table_path = tmp_path / "table"
    write_table(rows(spark, complaint(1), complaint(2)), table_path)
    updates_path = write_input(
        tmp_path, "complaint_updates", [update(1, 2, issue="revised")]
    )
    maintenance.upsert_updates(spark, updates_path, table_path, tmp_path / "aside")
    assert len(VersionedTable(spark, table_path).folders()) == 1

    expected = [(1, None), (2, "revised")]
    register_view(spark, table_path, "current_rows")
    assert_same_rows(
        spark.sql("SELECT complaint_id, issue FROM current_rows"), expected
    )
    maintenance.publish_table(spark, table_path, tmp_path / "plain")
    assert_same_rows(
        pq.read_table(tmp_path / "plain", columns=["complaint_id", "issue"]), expected
    )
    with pytest.raises(ValueError, match="apart"):
        maintenance.publish_table(spark, table_path, table_path / "00000001")
