"""Tests that each CLI command passes arguments matching its job's signature."""

import inspect
import re
from pathlib import Path

import pytest

from plaintscope import cli
from plaintscope.queries import get_builtin_queries
from tests.comparing import assert_same_rows, run_reference_query

# Number of positional path arguments for each command.
PATH_ARG_COUNTS = {
    "compact": 1,
    "retention": 1,
    "preview": 4,
    "unzip": 3,
    **dict.fromkeys(["run", "land", "build", "append", "clone", "save-trends"], 2),
    **dict.fromkeys(["analyze", "sql", "tune", "publish", "select", "forecast"], 2),
    **dict.fromkeys(
        ["build-full", "upsert", "refresh-trends", "dashboard", "train", "score"], 3
    ),
    **dict.fromkeys(
        ["stream-sample", "stream-activity", "stream-trends", "stream-risks"], 3
    ),
    **dict.fromkeys(["retrain", "stream-ingest", "stream-upsert", "stream-score"], 4),
}


def test_help_lists_every_command():
    listed_commands = re.findall(
        r"(?m)^    ([a-z-]+)", cli.build_parser().format_help()
    )
    assert sorted(listed_commands) == sorted([*PATH_ARG_COUNTS, "query"])


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert set(get_builtin_queries()) <= set(re.findall(r"(?m)^\| `(\w+)` \|", text))


@pytest.mark.parametrize("command", PATH_ARG_COUNTS)
def test_parsed_arguments_match_job_signature(command):
    options = vars(
        cli.build_parser().parse_args([command, *["path"] * PATH_ARG_COUNTS[command]])
    )
    inspect.signature(options.pop("job")).bind("session", **options)


def test_builtin_query_result_is_printed_and_saved(spark, odd_data, tmp_path, capsys):
    cli.main(["query", "overview", odd_data, "--out", str(tmp_path)])
    assert "timely_pct" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), run_reference_query(odd_data, "overview")
    )
