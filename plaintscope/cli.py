"""Run the complaint analytics jobs. Each job prints the first rows of its output."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plaintscope.model.encoding import MIN_FREQUENCY
from plaintscope.operators.cleaning import START_DATE
from plaintscope.operators.sampling import SAMPLE_ROWS
from plaintscope.plans import (
    adhoc,
    analysis,
    ingest,
    landing,
    maintenance,
    retraining,
    training,
)
from plaintscope.plans.stages import STAGES, StagedRun
from plaintscope.queries import get_builtin_queries
from plaintscope.runtime.session import get_session
from plaintscope.sources.files import write_parquet
from plaintscope.streaming import reports, scoring, tables
from plaintscope.streaming.source import FileStreamSource

_CELL_WIDTH = 40

# Help text for path arguments shared by several commands.
_ARCHIVES_HELP = "a ZIP file, a folder of them, or a Parquet table of their bytes"
_FEED_HELP = "Parquet table of raw feed rows"
_UPDATES_HELP = "Parquet table of delivered versions"
_TABLE_HELP = "stored complaint table"
_COMPLAINTS_HELP = "stored complaint table or CSV export"
_OUTPUT_HELP = "output folder"
_MODEL_HELP = "model folder"
_QUARANTINE_HELP = "folder for rows that are set aside"
_TRENDS_HELP = "folder of the saved monthly trends"


def _parse_row_limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _run_stages(
    spark: SparkSession, stages: list[str] | None, force: bool, **run
) -> DataFrame:
    """Build, analyze, model and report in order, reusing the stages that are up to date."""
    return StagedRun(spark, **run).run(stages or STAGES, force=force)


def _run_sql(spark: SparkSession, table: str, out: str, script: Path | None) -> dict:
    """Run a SQL script over the stored table, and write each result as a CSV report."""
    sql_text = script.read_text("utf-8") if script else adhoc.load_default_script()
    return adhoc.run_script(spark, table, sql_text, out)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, out: str | None
) -> DataFrame:
    """Run a built-in query against a directory of input tables."""
    result_df = get_builtin_queries()[name](spark, data_dir)
    return write_parquet(result_df, out) if out else result_df


def _list_superseded(spark: SparkSession, target: str) -> None:
    """List superseded version directories that can be deleted without affecting current data."""
    for row in (
        maintenance.apply_retention(spark, target).filter("NOT removed").collect()
    ):
        print(row.folder)


class _CommandRegistry:
    """Registry of subcommands whose parsed arguments are passed to jobs as keyword arguments."""

    def __init__(self, parser: argparse.ArgumentParser):
        self._commands = parser.add_subparsers(required=True, metavar="command")

    def add(self, name: str, job: Callable, /, **paths: str) -> argparse.ArgumentParser:
        """Register a subcommand. ``paths`` maps positional argument names to their help text."""
        summary = job.__doc__.splitlines()[0].replace("`", "")
        command = self._commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        for arg_name, help_text in paths.items():
            command.add_argument(arg_name, help=help_text)
        return command

    def add_stream(
        self, name: str, job: Callable, /, **paths: str
    ) -> argparse.ArgumentParser:
        """Register a subcommand for a streaming job with a file source."""

        def start_stream(
            spark: SparkSession,
            source: str,
            checkpoint: str,
            every: str | None,
            **kwargs,
        ):
            return job(spark, FileStreamSource(source, checkpoint, every), **kwargs)

        start_stream.__doc__ = job.__doc__
        command = self.add(
            name,
            start_stream,
            source="folder of arriving files",
            checkpoint="progress folder",
            **paths,
        )
        command.add_argument(
            "--every", help="keep running at this interval, such as '10 minutes'"
        )
        return command


def _add_start_date_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--start-date",
        dest="start",
        type=date.fromisoformat,
        default=START_DATE,
        help="earliest date of receipt to keep (default: %(default)s)",
    )


def _add_max_rows_option(command: argparse.ArgumentParser, default: int | None) -> None:
    help_text = f"sample size, or 'all' (default: {default or 'all'})"
    command.add_argument(
        "--max-rows", type=_parse_row_limit, default=default, help=help_text
    )


def _add_ingest_commands(commands: _CommandRegistry) -> None:
    run = commands.add("run", _run_stages, source=_ARCHIVES_HELP, out=_OUTPUT_HELP)
    run.add_argument("--stage", dest="stages", action="append", choices=STAGES)
    run.add_argument(
        "--force", action="store_true", help="rerun stages that are up to date"
    )
    _add_start_date_option(run)
    _add_max_rows_option(run, None)

    land = commands.add(
        "land",
        landing.land_archives,
        source="Parquet table of fetches",
        folder="landing folder",
    )
    land.add_argument(
        "--force", action="store_true", help="replace files that have landed"
    )

    build = commands.add(
        "build", ingest.build_dataset, source=_ARCHIVES_HELP, out=_OUTPUT_HELP
    )
    build.add_argument(
        "--strict", action="store_true", help="fail on an unreadable archive"
    )
    _add_start_date_option(build)
    _add_max_rows_option(build, SAMPLE_ROWS)

    commands.add(
        "unzip",
        ingest.unzip_to_feed,
        source=_ARCHIVES_HELP,
        target=_FEED_HELP,
        rejected=_QUARANTINE_HELP,
    )
    feed_args = {"source": _FEED_HELP, "target": _TABLE_HELP}
    _add_start_date_option(
        commands.add(
            "build-full",
            ingest.build_full_table,
            **feed_args,
            quarantine=_QUARANTINE_HELP,
        )
    )
    _add_start_date_option(
        commands.add("append", ingest.append_new_complaints, **feed_args)
    )


def _add_maintenance_commands(commands: _CommandRegistry) -> None:
    commands.add(
        "clone",
        maintenance.clone_table,
        source="plain Parquet complaints",
        target=_TABLE_HELP,
    )
    commands.add("compact", maintenance.compact_table, target=_TABLE_HELP)

    update_args = {"updates": _UPDATES_HELP, "target": _TABLE_HELP}
    upsert = commands.add(
        "upsert", maintenance.upsert_updates, **update_args, quarantine=_QUARANTINE_HELP
    )
    upsert.add_argument(
        "--rewrite", action="store_true", help="write a new snapshot at once"
    )
    commands.add(
        "publish", maintenance.publish_table, table=_TABLE_HELP, path=_OUTPUT_HELP
    )
    commands.add(
        "retention", _list_superseded, target="stored table, model or published report"
    )
    commands.add(
        "save-trends",
        maintenance.save_monthly_trends,
        table=_TABLE_HELP,
        report=_TRENDS_HELP,
    )
    commands.add(
        "refresh-trends",
        maintenance.refresh_monthly_trends,
        **update_args,
        report=_TRENDS_HELP,
    )


def _add_report_commands(commands: _CommandRegistry) -> None:
    commands.add("analyze", analysis.run_reports, table=_TABLE_HELP, out=_OUTPUT_HELP)
    commands.add(
        "forecast", analysis.forecast_volume, table=_TABLE_HELP, out=_OUTPUT_HELP
    )

    dashboard = commands.add(
        "dashboard",
        analysis.refresh_dashboard,
        table=_TABLE_HELP,
        views="saved views",
        out=_OUTPUT_HELP,
    )
    dashboard.add_argument("--metrics", help="saved model metrics to show as well")

    select = commands.add(
        "select", analysis.write_selection_panels, table=_TABLE_HELP, path=_OUTPUT_HELP
    )
    select.add_argument("--product", dest="products", action="append", default=[])
    select.add_argument("--state", dest="states", action="append", default=[])
    select.add_argument(
        "--dates",
        dest="date_range",
        nargs=2,
        type=date.fromisoformat,
        default=(),
        metavar=("FIRST", "LAST"),
    )

    report_args = {
        "risks": "risk report saved by analyze",
        "metrics": "metrics saved by train",
    }
    commands.add(
        "preview",
        analysis.build_preview,
        table=_TABLE_HELP,
        **report_args,
        path=_OUTPUT_HELP,
    )

    sql = commands.add("sql", _run_sql, table=_TABLE_HELP, out=_OUTPUT_HELP)
    sql.add_argument(
        "--script", type=Path, help="SQL file (default: the stock analyses)"
    )

    query = commands.add("query", _run_query)
    query.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="name",
        help="%(choices)s",
    )
    query.add_argument("data_dir", help="folder of input tables")
    query.add_argument("--out", help="also write the whole result there, as Parquet")


def _add_model_commands(commands: _CommandRegistry) -> None:
    model_args = {"source": _COMPLAINTS_HELP, "model_path": _MODEL_HELP}
    train = commands.add(
        "train", training.train_and_evaluate, **model_args, out=_OUTPUT_HELP
    )
    _add_max_rows_option(train, None)
    train.add_argument(
        "-c", type=float, default=1.0, help="inverse strength of the penalty"
    )
    train.add_argument(
        "--min-frequency",
        type=int,
        default=MIN_FREQUENCY,
        help="training rows that a category needs for its own indicator (default: %(default)s)",
    )

    commands.add("score", training.score_complaints, **model_args, path=_OUTPUT_HELP)
    commands.add(
        "tune", training.tune_regularization, source=_COMPLAINTS_HELP, out=_OUTPUT_HELP
    )
    commands.add(
        "retrain",
        retraining.retrain_on_drift,
        table=_TABLE_HELP,
        updates=_UPDATES_HELP,
        prediction_log="Parquet table of logged predictions",
        registry_path="folder of model versions and checks",
    )


def _add_stream_commands(commands: _CommandRegistry) -> None:
    add = commands.add_stream
    _add_start_date_option(
        add(
            "stream-ingest",
            tables.ingest_archives,
            target=_TABLE_HELP,
            rejected=_QUARANTINE_HELP,
        )
    )
    add(
        "stream-upsert",
        tables.upsert_updates,
        target=_TABLE_HELP,
        quarantine=_QUARANTINE_HELP,
    )
    add("stream-sample", tables.maintain_sample, target=_OUTPUT_HELP)
    add(
        "stream-score",
        scoring.score_updates,
        model_path=_MODEL_HELP,
        target=_OUTPUT_HELP,
    )
    add("stream-activity", reports.daily_activity, target=_OUTPUT_HELP)
    for name, job in {
        "trends": reports.monthly_trends,
        "risks": reports.emerging_risks,
    }.items():
        command = add(f"stream-{name}", job, target=_OUTPUT_HELP)
        command.add_argument("--complaints", help="complaints to start from")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the ``plaintscope`` CLI."""
    parser = argparse.ArgumentParser(prog="plaintscope", description=__doc__)
    commands = _CommandRegistry(parser)
    _add_ingest_commands(commands)
    _add_maintenance_commands(commands)
    _add_report_commands(commands)
    _add_model_commands(commands)
    _add_stream_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("plaintscope").setLevel(logging.INFO)
    try:
        result = options.pop("job")(get_session(), **options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        raise SystemExit(f"plaintscope: {error}") from error

    match result:
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame():
            result.show(truncate=_CELL_WIDTH)
        case dict():
            for name, report_df in result.items():
                print(name)
                report_df.show(truncate=_CELL_WIDTH)
