"""Tests for each check's thresholds and null handling, using hand-written rows."""

from datetime import timedelta

import pytest

from pipewatch import schemas
from pipewatch.operators import checks
from pipewatch.operators.tasks import compute_task_gaps, build_task_slots
from pipewatch.settings import Deadline
from tests.support import frame, utc, to_sorted_tuples

NOW = utc("2024-01-15 10:30")
TICK = timedelta(microseconds=1)
URL = "https://flow.example"


def at(time_of_day: str):
    return utc(f"2024-01-15 {time_of_day}")


def run(
    run_id="r", scheduled_time="09:00", state="running", is_backfill=False, dag_id="d"
) -> dict:
    return dict(
        dag_id=dag_id,
        run_id=run_id,
        execution_date=at(scheduled_time),
        state=state,
        is_backfill=is_backfill,
    )


def task(task_id, start=None, end=None, **overrides) -> dict:
    timestamps = dict(start_date=start and at(start), end_date=end and at(end))
    return run() | dict(task_id=task_id, max_retries=2, **timestamps) | overrides


@pytest.fixture
def slots(spark):
    def make_slots(*tasks: dict):
        return build_task_slots(
            frame(spark, schemas.DAG_RUNS, run()),
            frame(
                spark,
                schemas.DAG_DEFINITIONS,
                dict(dag_id="d", task_ids=["a", "b", "c"]),
            ),
            frame(spark, schemas.TASK_INSTANCES, *tasks),
        )

    return make_slots


def test_start_gap_alerts_only_above_threshold(slots):
    slots_df = slots(
        task("a", end="09:00"),
        task("b", "09:05", "09:10"),
        task("c", "09:15:00.000001"),
    )
    alerts_df = checks.start_gap_alerts(slots_df)
    assert to_sorted_tuples(alerts_df, "previous_task_id", "task_id", "threshold") == [
        ("b", "c", 5.0)
    ]
    assert checks.start_gap_alerts(slots_df, max_gap_minutes=5.5).isEmpty()


def test_overlapping_consecutive_tasks_have_negative_gap(slots):
    gaps_df = compute_task_gaps(slots(task("a", end="09:00"), task("b", "08:58:30")))
    assert to_sorted_tuples(gaps_df, "task_id", "gap_minutes") == [("b", -1.5)]


def test_missing_task_yields_no_gap_but_can_be_pending(slots):
    slots_df = slots(task("a", end="09:00"), task("c", "10:00"))
    assert checks.start_gap_alerts(slots_df).isEmpty()
    pending_df = checks.start_gap_alerts(slots_df, pending_as_of=NOW)
    assert to_sorted_tuples(pending_df, "task_id", "observed", "pending") == [
        ("b", 90.0, True)
    ]


def test_deadline_alerts_once_per_run_strictly_after_cutoff(spark):
    tasks_df = frame(
        spark,
        schemas.TASK_INSTANCES,
        task("a", state="success"),
        task("b"),
        task("c", end="09:00"),
        task("check_dag_status"),
        task("check_dag_status", run_id="only the check is open"),
    )
    assert checks.deadline_alerts(tasks_df, at("10:00")).isEmpty()
    alerts_df = checks.deadline_alerts(tasks_df, at("10:00") + TICK)
    assert to_sorted_tuples(alerts_df, "run_id", "observed", "detail") == [
        ("r", 2, "10:00 Europe/London")
    ]
    unfiltered_alerts_df = checks.deadline_alerts(
        tasks_df, NOW, Deadline(ignored_tasks=())
    )
    assert to_sorted_tuples(unfiltered_alerts_df, "observed") == [(1,), (3,)]


def test_runtime_threshold_is_exclusive_and_disabled_when_null_or_zero(spark):
    limits = {"limited": 60, "zero": 0, "null": None}
    config = [
        dict(dag_id=dag, max_execution_minutes=limit) for dag, limit in limits.items()
    ]
    config = frame(spark, schemas.DAG_CONFIG, *config)
    runs_df = frame(
        spark, schemas.DAG_RUNS, *(run(dag_id=dag) for dag in [*limits, "unwatched"])
    )
    assert checks.runtime_alerts(runs_df, config, at("10:00")).isEmpty()
    alerts_df = checks.runtime_alerts(runs_df, config, at("10:00") + TICK)
    assert to_sorted_tuples(alerts_df, "dag_id", "threshold") == [("limited", 60)]


@pytest.mark.parametrize(
    ("rule", "reported"), [("attempts", "quick"), ("duration", "slow")]
)
def test_retry_alerts_apply_attempts_or_duration_rule(spark, rule, reported):
    task_ids = ("slow", "quick", "unrecorded")
    tasks_df = frame(
        spark,
        schemas.TASK_INSTANCES,
        *(task(task_id, state="failed") for task_id in task_ids),
    )
    failures_df = frame(
        spark,
        schemas.TASK_FAILURES,
        task("slow", attempt=1, duration=30.0),
        task("quick", attempt=2, duration=30.0),
        task("quick", attempt=3, duration=0.5),
    )
    assert to_sorted_tuples(
        checks.retry_alerts(tasks_df, failures_df, URL, rule), "task_id"
    ) == [(reported,)]


def test_rejects_unknown_retry_rule(spark):
    with pytest.raises(ValueError, match="retry rule"):
        checks.find_exhausted_retries(
            frame(spark, schemas.TASK_INSTANCES), URL, "never"
        )


def test_monitor_selects_latest_run_before_filtering_by_state(spark):
    runs = [
        run("regular", dag_id="backfilled"),
        run("backfill", "09:10", "success", is_backfill=True, dag_id="backfilled"),
        run("old", state="failed", dag_id="recovered"),
        run("new", "09:10", "success", dag_id="recovered"),
        run("a", state="success", dag_id="tied"),
        run("b", state=None, dag_id="tied"),
        run(dag_id="unwatched"),
    ]
    dag_ids = ("backfilled", "recovered", "tied", "never ran")
    exhausted_task = task(
        "t", dag_id="recovered", run_id="old", state="failed", attempt=3
    )
    alerts_df = checks.monitor_alerts(
        frame(spark, schemas.DAG_RUNS, *runs),
        frame(spark, schemas.DAG_DEFINITIONS),
        frame(spark, schemas.TASK_INSTANCES, exhausted_task),
        frame(spark, schemas.TASK_FAILURES, exhausted_task, exhausted_task),
        frame(
            spark,
            schemas.DAG_CONFIG,
            *(dict(dag_id=d, max_execution_minutes=60) for d in dag_ids),
        ),
        NOW,
        URL,
    )
    assert to_sorted_tuples(alerts_df, "alert_type", "dag_id", "run_id") == [
        ("retries_exhausted", "recovered", "old"),
        ("runtime", "backfilled", "regular"),
        ("runtime", "tied", "b"),
    ]
