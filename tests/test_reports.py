"""Test reports on small inputs against hand-computed results."""

from datetime import date, timedelta

import pytest

from pipewatch.plans.resolutions import alert_resolutions
from pipewatch.reports import audits, errors, limits, scheduler
from pipewatch.settings import EXPORT_TIME as NOW
from tests.support import utc, to_sorted_tuples, write_inputs

MINUTE = timedelta(minutes=1)


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that collects a job's rows. DAG ``d`` has two tasks and a one-hour limit."""

    def run_job(job, **tables) -> list[tuple]:
        default_tables = dict(
            dag_config=[dict(dag_id="d", max_execution_minutes=60)],
            dag_definitions=[dict(dag_id="d", task_ids=["a", "b"])],
            monitored_databases=[dict(database_name="db")],
        )
        return to_sorted_tuples(
            job(spark, write_inputs(tmp_path, default_tables | tables)), "*"
        )

    return run_job


def at(time_str: str | None):
    return time_str and utc(f"2024-04-08 {time_str}")


def run(run_id: str, scheduled_time: str, state: str) -> dict:
    return dict(
        dag_id="d",
        run_id=run_id,
        execution_date=at(scheduled_time),
        state=state,
        is_backfill=False,
    )


def task(run_id: str, task_id: str | None, state: str, start=None, end=None) -> dict:
    timestamps = dict(start_date=at(start), end_date=at(end))
    return run(run_id, "00:00", state) | dict(task_id=task_id) | timestamps


def feed(*updates: tuple[str, dict]) -> list[dict]:
    return [
        dict(update_id=i, attempt=1, observed_at=at(time_str), received_at=at(time_str))
        | update
        for i, (time_str, update) in enumerate(updates)
    ]


def test_queue_wait_ends_at_task_start_even_without_running_update(result):
    updates = feed(
        ("01:00", task("r", "lost", "queued")),
        ("03:00", task("r", "lost", "success", "01:02", "03:00")),
        ("01:10", task("r", "slow", "queued")),
        ("01:18", task("r", "slow", "running", "01:18")),
        ("01:20", task("r", "waiting", "queued")),
    )
    actual = result(scheduler.queue_wait_hourly, state_updates=updates * 2)
    assert actual == [(at("01:00"), 2, 1, 1, 5.0, 8.0)]


def test_every_active_run_has_finish_estimate(result):
    tasks = [
        task("past", "a", "success", "01:00", "01:10"),
        task("past", "b", "success", "01:10", "01:40"),
        task("all done", "a", "success"),
        task("all done", "b", "skipped"),
        task("retrying", "a", "up_for_retry", "09:00", "09:05"),
        task("working", "a", "skipped"),
        task("working", "b", "running", "09:20"),
    ]
    runs = [
        run(run_id, "09:00", "running")
        for run_id in ("all done", "retrying", "working")
    ]
    assert result(limits.run_finish_estimates, dag_runs=runs, task_instances=tasks) == [
        ("d", "all done", 0, 0, NOW, 60, False),
        ("d", "retrying", 2, 0, NOW + 40 * MINUTE, 60, True),
        ("d", "working", 1, 0, NOW + 20 * MINUTE, 60, False),
    ]


def test_response_after_midnight_leaves_history_gap_on_poll_date(result):
    # The response payloads are synthetic.
    poll = dict(
        poll_id=1, dag_id="d", run_id="r", payload='{"dag_runs": [{"dag_run_id": "r"}]}'
    )
    polls = [poll | dict(fetched_at=utc("2024-04-07 23:58"))]
    polls += [poll | dict(poll_id=2, fetched_at=NOW)]
    responses = [poll | dict(fetched_at=at("00:03"), payload="[{}]")]
    actual = result(audits.history_gaps, run_payloads=polls, task_payloads=responses)
    assert actual == [("d", date(2024, 4, 7), 1, 0, 0, 0, 1)]


def test_outage_impact_counts_failures_from_first_failed_probe_until_recovery(result):
    outcomes = {
        "01:00": True,
        "01:15": False,
        "01:30": None,
        "01:45": True,
        "02:00": False,
    }
    table = dict(database_name="db", table_name="t")
    probes = [
        table | dict(probed_at=at(time_str), ok=ok) for time_str, ok in outcomes.items()
    ]
    jobs = [
        task(time_str, "a", "failed")
        | dict(error="cannot read `db`.`t`", finished_at=at(time_str))
        for time_str in ("01:14", "01:15", "01:44", "01:45")
    ]
    actual = result(errors.outage_impact, catalog_probes=probes, job_results=jobs * 2)
    assert actual == [("db", "t", at("01:15"), at("01:45"), 2, 1, at("01:15"))]


def test_feed_lateness_counts_updates_strictly_over_ten_minutes(result):
    arrival_times = ("01:01", "01:10", "01:30")
    updates = feed(
        *(
            ("01:00", dict(dag_id="d", received_at=at(time_str)))
            for time_str in arrival_times
        )
    )
    actual = result(audits.feed_lateness, state_updates=updates * 2)
    assert actual == [(at("01:00"), 3, 1, 1, 10.0, 30.0)]


def test_suggested_gap_limit_is_based_on_successful_runs(result):
    state_by_start = {"01:05": "success", "01:25": "success", "05:00": "failed"}
    runs = [run(start, "00:00", state) for start, state in state_by_start.items()]
    tasks = [task(start, "a", "success", "00:50", "01:00") for start in state_by_start]
    tasks += [task(start, "b", "success", start) for start in state_by_start]
    actual = result(limits.gap_limit_backtest, dag_runs=runs, task_instances=tasks)
    assert actual == [("d", 2, 1, 25.0, 24)]


def test_alerts_are_classified_as_recovered_superseded_or_open(result):
    tasks = [task("r", "a", "running", "08:00"), task("r", "b", "queued")]
    jobs = [
        task("old", task_id, "failed") | dict(error="", finished_at=at("07:00"))
        for task_id in "az"
    ]
    updates = feed(
        ("09:40", task("r", "a", "success", "08:00", "09:40")),
        ("10:00", task("r", "b", "failed", "09:41", "10:00")),
        ("10:00", run("next", "10:00", None)),
        ("10:05", run("r", "08:00", None) | dict(run_state="success")),
    )
    tables = dict(task_instances=tasks, job_results=jobs, state_updates=updates)
    assert result(
        alert_resolutions, dag_runs=[run("r", "08:00", "running")], **tables
    ) == [
        ("deadline", "d", "r", None, "recovered", at("10:00")),
        ("job_failure", "d", "old", "a", "recovered", at("09:40")),
        ("job_failure", "d", "old", "z", "open", None),
        ("runtime", "d", "r", None, "superseded", at("10:00")),
    ]
