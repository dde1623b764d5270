"""End-to-end tests for batch job outputs, failure handling and restarts."""

import json
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import ParseException

from plaintscope import cli
from plaintscope.model.relief import ReliefModel
from plaintscope.plans import adhoc, analysis, ingest, training
from plaintscope.plans.stages import CARDS, MODEL, StagedRun
from plaintscope.queries import ingest as queries
from plaintscope.schema import FEED_SCHEMA
from plaintscope.sources import files
from plaintscope.sources.catalog import load, get_table_path
from plaintscope.sources.tables import read_table
from tests.builders import HEADER, archive, complaint, read_input, write_input, zipped
from tests.comparing import as_tuples, assert_same_rows, sample_key, run_reference_query
from tests.faults import Stopped, fail_on_call
from tests.plain_archives import build_reference_table


def read_saved_summary(summary_dir):
    return json.loads("".join(part.read_text() for part in summary_dir.glob("part-*")))


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_build_dataset_matches_reference_table(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    expected = build_reference_table(
        read_input(data_dir, "complaint_archives"), tmp_path
    )
    assert_same_rows(queries.build_dataset(spark, data_dir), expected)


def test_build_dataset_samples_preserves_unknown_columns_and_overwrites_outputs(
    spark, tmp_path
):
    lines = [f"{i},{2023 + i % 3}-05-01,Card,Acme,Desk {i}" for i in range(30)]
    csv_text = "\n".join([f"{HEADER},Intake desk", *lines])
    archives = [
        archive(1, csv_text),
        archive(2, csv_text),
        archive(3, b"not an archive"),
    ]
    source = write_input(tmp_path, "complaint_archives", archives)
    output_dir = tmp_path / "out"

    ingest.build_dataset(spark, source, output_dir, "2020-01-01", None)
    complaints_df = ingest.build_dataset(spark, source, output_dir, max_rows=5)

    sampled_ids = sorted((i for i in range(30) if i % 3), key=sample_key)[:5]
    expected = [(complaint_id, f"Desk {complaint_id}") for complaint_id in sampled_ids]
    assert_same_rows(
        complaints_df.select("complaint_id", "extras.intake_desk"), expected
    )
    exported_df = files.read_clean_csv(spark, output_dir / ingest.EXPORT)
    desk_expr = "json_tuple(extras, 'intake_desk')"
    assert_same_rows(exported_df.selectExpr("complaint_id", desk_expr), expected)
    assert (
        files.read_report_csv(spark, output_dir / ingest.REJECTED_ARCHIVES)
        .first()
        .archive_id
        == "3"
    )

    profile = read_saved_summary(output_dir / ingest.PROFILE)
    counts = [
        profile[name] for name in ("rows_scanned", "eligible_rows", "sample_rows")
    ]
    assert counts == [60, 20, 5]
    assert profile["source"] == source and profile["start_date_filter"] == "2024-01-01"
    assert datetime.fromisoformat(profile["pipeline_run_utc"]).tzinfo == UTC


def test_feed_rows_are_stored_or_quarantined_unchanged(spark, odd_data, tmp_path):
    source = get_table_path(odd_data, "complaint_feed")
    ingest.build_full_table(spark, source, tmp_path / "table", tmp_path / "quarantine")
    assert_same_rows(
        read_table(spark, tmp_path / "table"),
        run_reference_query(odd_data, "received_since"),
    )

    quarantined_ids = {
        row[0] for row in as_tuples(run_reference_query(odd_data, "quarantine_rows"))
    }
    raw_rows = [
        row
        for row in as_tuples(load(spark, odd_data, "complaint_feed"))
        if row[0] in quarantined_ids
    ]
    assert_same_rows(
        files.read_parquet(spark, tmp_path / "quarantine", FEED_SCHEMA), raw_rows
    )


def test_dashboard_publishes_model_summary_filter_options_and_risks(
    spark, odd_data, tmp_path
):
    table_path = get_table_path(odd_data, "complaints")
    views_path = get_table_path(odd_data, "dashboard_views")
    metrics_df = spark.sql(
        "SELECT 0.5D AS f1, 0.75D AS roc_auc, 40L AS test_rows, 2L AS classes"
    )
    files.write_summary_json(metrics_df, tmp_path / "metrics")
    published = analysis.refresh_dashboard(
        spark, table_path, views_path, tmp_path, tmp_path / "metrics"
    )
    assert as_tuples(published["model_summary"]) == [(40, 0.75, 0.5)]
    for name in ("filter_options", "emerging_risks"):
        assert_same_rows(published[name], run_reference_query(odd_data, name))


@pytest.mark.parametrize(
    ("job", "paths"),
    [
        (ingest.build_dataset, 2),
        (ingest.build_full_table, 3),
        (analysis.run_reports, 2),
        (analysis.refresh_dashboard, 3),
        (analysis.build_preview, 4),
    ],
)
def test_job_fails_on_missing_input_before_writing(spark, tmp_path, job, paths):
    with pytest.raises(FileNotFoundError, match="path-0"):
        job(spark, *(tmp_path / f"path-{i}" for i in range(paths)))
    assert not list(tmp_path.iterdir())


def test_interrupted_run_resumes_and_reruns_only_stale_stages(
    spark, odd_data, tmp_path
):
    output_dir = tmp_path / "out"
    pipeline = StagedRun(
        spark, get_table_path(odd_data, "complaint_archives"), output_dir
    )

    def list_output_files(*outputs):
        return [sorted((output_dir / name).iterdir()) for name in outputs]

    with pytest.raises(
        FileNotFoundError, match="Stage analyze needs the outputs of stage build"
    ):
        pipeline.run(["analyze"])
    with fail_on_call(training, "fit_patterns"), pytest.raises(Stopped):
        pipeline.run()
    assert not (output_dir / "preview").exists()

    completed_files = list_output_files(ingest.EXPORT, analysis.OVERVIEW)
    actual_counts = {row.output: row.row_count for row in pipeline.run().collect()}
    assert list_output_files(ingest.EXPORT, analysis.OVERVIEW) == completed_files

    reference_table = build_reference_table(
        read_input(odd_data, "complaint_archives"), tmp_path / "plain"
    )
    write_input(tmp_path / "plain", "complaints", reference_table.to_pylist())
    expected_counts = {
        name: run_reference_query(tmp_path / "plain", name).num_rows
        for name in (*analysis.CSV_REPORTS, "overview", "build_preview")
    }
    indicator_count = ReliefModel.load(spark, output_dir / MODEL).indicators().count()
    assert actual_counts == {
        "preview": expected_counts.pop("build_preview") + 5,
        **dict.fromkeys(
            ["complaints_csv", "complaints_table"], reference_table.num_rows
        ),
        **dict.fromkeys(["data_profile", "model_metrics"], 1),
        "classification_report": 5,
        "top_model_features": 2 * min(15, indicator_count),
        **expected_counts,
    }

    card_values = [
        float(row.value)
        for row in files.read_report_csv(spark, output_dir / CARDS).collect()
    ]
    overview = read_saved_summary(output_dir / analysis.OVERVIEW)
    assert card_values == [
        read_saved_summary(output_dir / ingest.PROFILE)["rows_scanned"],
        overview["companies"],
        overview["timely_pct"],
        read_saved_summary(output_dir / training.METRICS)["roc_auc"],
    ]

    metrics_files, preview_files = list_output_files(training.METRICS, "preview")
    pipeline.run(["analyze"], force=True)
    pipeline.run(["model", "report"])
    assert list_output_files(training.METRICS) == [metrics_files] and list_output_files(
        "preview"
    ) != [preview_files]

    with fail_on_call(ingest, "build_dataset"), pytest.raises(Stopped):
        StagedRun(spark, pipeline.source, output_dir, max_rows=10).run()
    with pytest.raises(FileNotFoundError):
        pipeline.run(["report"])


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = """
        -- A comment; not a statement.
        -- report: first
        SELECT ';', "a;\\"", `b;`, r'\\' /* ; */ -- it's; fine
        ;;
        SELECT 2; -- the end
    """
    statements = adhoc.split_statements(script)
    assert [name for name, _ in statements] == ["first", None]
    assert statements[0][1].endswith("fine") and statements[1][1] == "SELECT 2"


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_default_script_reports_match_duckdb(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    table_path = get_table_path(data_dir, "complaints")
    reports = adhoc.run_script(spark, table_path, adhoc.load_default_script(), tmp_path)
    assert len(reports) == 4 and not spark.catalog.tableExists("complaints")

    with duckdb.connect() as connection:
        connection.register(
            "complaints", run_reference_query(data_dir, "derived_complaints")
        )
        for name, statement in adhoc.split_statements(adhoc.load_default_script()):
            expected = connection.execute(statement).fetchall()
            if name:
                assert as_tuples(reports[name]) == expected


def test_script_preserves_row_order_and_is_read_only(spark, odd_data, tmp_path):
    table_path = get_table_path(odd_data, "complaints")
    query = (
        "SELECT DISTINCT year_month, array(1) AS nested FROM complaints ORDER BY 1 DESC"
    )
    months = as_tuples(
        adhoc.run_script(spark, table_path, query, tmp_path / "good")["report_1"]
    )
    assert months == sorted(months, reverse=True) and months[0] == ("2025-06", "[1]")

    overwrite_sql = f"WITH x AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}' USING csv TABLE x"
    for command in (overwrite_sql, "DROP VIEW complaints"):
        with pytest.raises(ParseException):
            adhoc.run_script(
                spark, table_path, f"SELECT 1; {command}", tmp_path / "bad"
            )
    with pytest.raises(ValueError, match="report name"):
        adhoc.run_script(
            spark, table_path, "-- report: ../up\nSELECT 1", tmp_path / "bad"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["good"]


def test_cli_builds_from_zip_file_and_reports_errors(spark, tmp_path, capsys):
    source = tmp_path / "export.csv.zip"
    csv_text = f"{HEADER}\n1,2022-01-01,Card,Acme\n2,2020-01-01,Card,Zenith"
    source.write_bytes(zipped({"a.csv": csv_text}))
    options = ["--start-date=2021-01-01", "--max-rows=all"]
    cli.main(["build", str(source), str(tmp_path / "out"), *options])
    stdout = capsys.readouterr().out
    assert "Acme" in stdout and "Zenith" not in stdout

    Path(source).write_bytes(zipped({"notes.txt": ""}))
    with pytest.raises(SystemExit, match="No member ends in .csv"):
        cli.main(["build", str(source), str(tmp_path / "out"), "--strict"])


def test_script_with_duplicate_column_names_fails_before_writing(
    spark, odd_data, tmp_path
):
    script = "SELECT NULL AS nothing; SELECT product, issue AS Product FROM complaints"
    with pytest.raises(ValueError, match="product"):
        adhoc.run_script(
            spark, get_table_path(odd_data, "complaints"), script, tmp_path
        )
    assert not list(tmp_path.iterdir())


def test_cli_runs_select_and_preview_as_standalone_commands(spark, tmp_path):
    product = "Credit reporting or other personal consumer reports"
    rows = [
        complaint(1, product=product, state="BF"),
        complaint(2, product=product),
        complaint(3),
    ]
    table_path = write_input(tmp_path, "complaints", rows)
    filters = [
        "--product",
        product,
        "--state",
        "BF",
        "--dates",
        "2025-06-01",
        "2025-06-30",
    ]
    cli.main(["select", table_path, str(tmp_path / "panels"), *filters])
    trend_df = spark.read.parquet(str(tmp_path / "panels")).filter("panel = 'trend'")
    assert_same_rows(trend_df.select("label", "complaints"), [("2025-06", 1)])

    cli.main(["analyze", table_path, str(tmp_path)])
    (tmp_path / "metrics.json").write_text('{"roc_auc": 0.75}')
    paths = (
        str(tmp_path / name) for name in (analysis.RISKS, "metrics.json", "charts")
    )
    cli.main(["preview", table_path, *paths])
    points_df = files.read_report_csv(spark, tmp_path / "charts").select(
        "label", "value"
    )
    chart_values = dict(points_df.collect())
    assert (chart_values[product], chart_values["ROC AUC"]) == ("2.0", "0.75")
