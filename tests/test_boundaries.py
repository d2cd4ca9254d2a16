"""Boundary tests for reports, with rows exactly at each threshold and one microsecond from it."""

from datetime import timedelta

import pytest

from pipewatch.plans.alerts import pending_start_alerts
from pipewatch.plans.availability import table_availability_report
from pipewatch.reports import durations, errors, failures, limits, runs, tables
from pipewatch.settings import EXPORT_TIME as NOW
from tests.support import utc, to_sorted_tuples, write_inputs

TICK, MINUTE, HOUR, DAY = (
    timedelta(seconds=seconds) for seconds in (1e-6, 60, 3600, 86400)
)


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a function that runs a job on given rows, monitoring one DAG and one database."""

    def run_job(job, **relations):
        config_tables = dict(
            dag_config=[dict(dag_id="d", max_execution_minutes=60)],
            monitored_databases=[dict(database_name="db")],
        )
        return job(spark, write_inputs(tmp_path, config_tables | relations))

    return run_job


def run(run_id="r", execution_date=NOW, state="success", **overrides) -> dict:
    key_fields = dict(dag_id="d", run_id=run_id, execution_date=execution_date)
    return key_fields | dict(state=state, is_backfill=False) | overrides


def task(task_id, start, end, **overrides) -> dict:
    return run() | dict(task_id=task_id, start_date=start, end_date=end) | overrides


def probe(table, probed_at, ok=True) -> dict:
    return dict(database_name="db", table_name=table, ok=ok, probed_at=probed_at)


def test_unstarted_and_missing_task_instances_are_pending(run_on):
    tasks = [task("a", None, NOW - HOUR), task("b", None, NOW - 5 * MINUTE - TICK)]
    definition = dict(dag_id="d", task_ids=["a", "b", "c"])
    result_df = run_on(
        pending_start_alerts,
        dag_runs=[run()],
        dag_definitions=[definition],
        task_instances=tasks,
    )
    assert to_sorted_tuples(result_df, "task_id", "pending") == [
        ("b", True),
        ("c", True),
    ]


def test_sweep_window_includes_start_and_excludes_end(run_on):
    probe_times = {
        "before": NOW - 15 * MINUTE - TICK,
        "start": NOW - 15 * MINUTE,
        "end": NOW,
    }
    probes = [probe(table, probed_at) for table, probed_at in probe_times.items()]
    result_df = run_on(
        table_availability_report, catalog_tables=probes, catalog_probes=probes
    )
    assert to_sorted_tuples(result_df.filter("status = 'AVAILABLE'"), "table_name") == [
        ("start",)
    ]


def test_table_is_stale_strictly_after_one_hour(run_on):
    probes = [probe("on", NOW - HOUR), probe("over", NOW - HOUR - TICK)]
    result_df = run_on(
        tables.catalog_drift, catalog_tables=probes, catalog_probes=probes
    )
    assert to_sorted_tuples(result_df, "table_name", "finding") == [("over", "stale")]


def test_failure_matches_probes_in_inclusive_30_minute_lookback(run_on):
    ages = {
        "later": -TICK,
        "now": 0 * TICK,
        "old": 30 * MINUTE,
        "too old": 30 * MINUTE + TICK,
    }
    trace = " ".join(f"`db`.`{table}`" for table in ages)
    result_df = run_on(
        errors.job_failures_table_status,
        job_results=[run(task_id="t", error=trace, finished_at=NOW)],
        catalog_probes=[probe(table, NOW - age) for table, age in ages.items()],
    )
    assert to_sorted_tuples(result_df.filter("status = 'AVAILABLE'"), "table_name") == [
        ("now",),
        ("old",),
    ]


def test_slowdown_window_start_is_inclusive_and_threshold_is_exclusive(run_on):
    window_start = NOW - 7 * DAY
    recent_durations = {"on": 15 * MINUTE, "over": 15 * MINUTE + TICK}
    tasks = [
        task(task_id, start, start + duration, run_id=f"{start} {index}")
        for task_id in recent_durations
        for start, duration in (
            (window_start - TICK, 10 * MINUTE),
            (window_start, recent_durations[task_id]),
        )
        for index in range(3)
    ]
    result_df = run_on(durations.task_slowdowns, task_instances=tasks)
    assert to_sorted_tuples(
        result_df, "task_id", "earlier_instances", "recent_instances"
    ) == [("over", 3, 3)]


def test_task_is_stuck_strictly_after_grace_period_and_three_times_median(run_on):
    ages = {
        "new on": HOUR,
        "new over": HOUR + TICK,
        "on": 3 * HOUR,
        "over": 3 * HOUR + TICK,
    }
    tasks = [
        task(task_id, NOW - age, None, state="running") for task_id, age in ages.items()
    ]
    tasks += [
        task(task_id, NOW - HOUR, NOW, run_id="past") for task_id in ("on", "over")
    ]
    result_df = run_on(durations.stuck_tasks, task_instances=tasks)
    assert to_sorted_tuples(result_df, "task_id", "usual_minutes") == [
        ("new over", None),
        ("over", 60.0),
    ]


def test_run_ending_at_deadline_complies_and_run_scheduled_at_deadline_is_exempt(
    run_on,
):
    deadline = utc("2024-04-07 09:00")
    result_df = run_on(
        limits.deadline_compliance,
        dag_runs=[
            run("on", deadline - HOUR),
            run("over", deadline - TICK),
            run("due", deadline),
        ],
        task_instances=[
            task("t", None, deadline, run_id="on"),
            task("t", None, deadline + TICK, run_id="over"),
            task("t", None, None, run_id="due"),
        ],
    )
    assert to_sorted_tuples(result_df, "runs", "missed", "never_finished") == [
        (2, 1, 0)
    ]


def test_success_suppresses_replay_alerts_from_end_date_or_immediately_if_null(run_on):
    result_df = run_on(
        limits.runtime_alert_replay,
        dag_runs=[
            run("end lost", NOW - 6 * HOUR),
            run("late", NOW - 4 * HOUR, end_date=NOW - 3 * HOUR + 15 * MINUTE),
            run("failed", NOW - HOUR - 5 * MINUTE, "failed"),
        ],
    )
    assert to_sorted_tuples(result_df, "run_id", "alerts") == [
        ("failed", 1),
        ("late", 2),
    ]


def test_missed_run_requires_gap_over_one_and_a_half_intervals(run_on):
    ages = [5 * HOUR, 4 * HOUR, 3 * HOUR, 1.5 * HOUR]
    scheduled_runs = [run(f"scheduled__{age}", NOW - age - TICK) for age in ages]
    result_df = run_on(runs.missed_runs, dag_runs=scheduled_runs)
    assert to_sorted_tuples(result_df, "last_date", "next_date") == [
        (NOW - 1.5 * HOUR - TICK, None)
    ]


def test_spike_detection_starts_exactly_one_week_after_first_hour(run_on):
    first_hour = utc("2024-03-01 05:00")
    hours = [first_hour, first_hour + 7 * DAY - HOUR, first_hour + 7 * DAY]
    failure_rows = [
        run(str(hour), task_id="t", attempt=attempt, failed_at=hour + attempt * MINUTE)
        for hour in hours
        for attempt in (1, 2, 3)
    ]
    result_df = run_on(failures.failure_spikes, task_failures=failure_rows)
    assert to_sorted_tuples(result_df, "hour_start", "usual_failures") == [
        (hours[2], 0)
    ]
