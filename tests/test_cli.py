from datetime import UTC, datetime, time, timedelta
from pathlib import Path

import pytest

from pipewatch import cli
from pipewatch.jobs import discover_jobs
from pipewatch.settings import Deadline
from pipewatch.streaming.runner import Streaming
from tests.support import assert_same_rows, run_named_statement, utc

PARSER = cli.build_parser()


def options(command: str) -> dict:
    return cli.get_job_options(PARSER.parse_args(command.split()))


@pytest.mark.parametrize("name", discover_jobs())
def test_subcommand_uses_job_defaults_except_for_current_time(name):
    parsed = options(f"{name} inputs")
    defaults = dict(discover_jobs()[name].__kwdefaults__ or {})
    if defaults.pop("as_of", None):
        assert datetime.now(UTC) - parsed.pop("as_of") < timedelta(days=1)
    if defaults.pop("learn_before", None):
        assert (datetime.now(UTC) - parsed.pop("learn_before")).days == 7
    assert parsed == defaults


def test_options_are_parsed_by_type():
    parsed = options(
        "deadline_alerts in --as-of 2024-04-08T10:30+01:00 --cutoff 06:30 --once"
    )
    assert (parsed["as_of"], parsed["once"]) == (utc("2024-04-08 09:30"), True)
    assert parsed["deadline"] == Deadline(cutoff=time(6, 30))
    parsed = options("stream_availability in --databases a b --every 1.5m")
    assert parsed["databases"] == ("a", "b")
    assert parsed["stream"] == Streaming(every=timedelta(seconds=90))
    assert PARSER.parse_args(["task_order", "in", "--conf", "a=-Db=c"]).conf == [
        ("a", "-Db=c")
    ]


@pytest.mark.parametrize(
    "command", ["", "task_history_load in --mode x", "stuck_tasks in --grace 5"]
)
def test_rejects_invalid_commands(command):
    with pytest.raises(SystemExit):
        options(command)


def test_cli_runs_job_end_to_end(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    output_args = [
        "--outbox",
        str(tmp_path / "outbox"),
        "--output",
        str(tmp_path / "result"),
    ]
    job_args = ["--as-of", "2024-04-08T09:30", "--subject-prefix", "!"]
    cli.main(["monitor_alerts", awkward, *job_args, *output_args])
    expected = run_named_statement(awkward, "monitor_alerts")
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected)
    prefixed_df = spark.read.parquet(str(tmp_path / "outbox")).filter(
        "startswith(subject, '!')"
    )
    assert prefixed_df.count() == expected.num_rows
