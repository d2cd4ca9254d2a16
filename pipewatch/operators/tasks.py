"""Transformations for task ordering, gaps between consecutive tasks, and task failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag

from pipewatch.functions.times import elapsed_micros, micros_to_minutes
from pipewatch.operators.groups import salted_join
from pipewatch.operators.joins import lookup, prefiltered_semi_join
from pipewatch.schemas import DAG_KEY, INSTANCE_KEY, RUN_KEY, TASK_KEY, TASK_FAILURES
from pipewatch.settings import DEFAULT_DEADLINE

_TASK_POSITIONS_EXPR = "posexplode(task_ids) AS (task_index, task_id)"


def task_order(definitions: DataFrame) -> DataFrame:
    """Return one row per declared task, with its zero-based index in the task list."""
    return definitions.selectExpr("dag_id", _TASK_POSITIONS_EXPR)


def filter_tasks_by_runs(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the task instances of ``runs``, which should be a small subset of all runs."""
    return prefiltered_semi_join(tasks, runs, RUN_KEY)


def get_declared_tasks(tasks: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the instances of declared tasks, with their ``task_index``."""
    return lookup(tasks, task_order(definitions), TASK_KEY)


def get_expected_tasks(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return one row per run and declared task, with its ``task_index``."""
    return salted_join(runs.selectExpr(*RUN_KEY), definitions, DAG_KEY).selectExpr(
        *RUN_KEY, _TASK_POSITIONS_EXPR
    )


def build_task_slots(
    runs: DataFrame, definitions: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Left join instance state and timestamps to expected tasks. ``has_instance`` flags matches."""
    instances = tasks.selectExpr(
        *INSTANCE_KEY, "state", "start_date", "end_date", "true AS found"
    )
    return (
        get_expected_tasks(runs, definitions)
        .join(instances, list(INSTANCE_KEY), "left")
        .withColumn("has_instance", expr("found IS NOT NULL"))
        .drop("found")
    )


def compute_task_gaps(slots: DataFrame, run_key: Sequence[str] = RUN_KEY) -> DataFrame:
    """Compute the gap between each task's start and the end of the previous declared task.

    Adds ``previous_task_id``, ``gap_micros`` and ``gap_minutes``. Gaps are negative when tasks
    overlap. Pairs with a missing task or timestamp are dropped. Each window partition holds one
    task list, which is small enough to have been read as a single value.
    """
    run_window = Window.partitionBy(*run_key).orderBy("task_index")
    previous_task = lag(expr("struct(task_index, task_id, end_date)")).over(run_window)
    gap = elapsed_micros("before.end_date", "start_date")
    return (
        slots.withColumn("before", previous_task)
        .withColumns(
            {
                "previous_task_id": col("before.task_id"),
                "gap_micros": gap,
                "gap_minutes": micros_to_minutes(gap),
            }
        )
        .filter("before.task_index = task_index - 1 AND gap_micros IS NOT NULL")
        .drop("before")
    )


def get_task_sequences(
    runs: DataFrame, definitions: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return the runs' declared task instances, for ``compute_task_gaps`` over most of the history.

    Undeclared instances are filtered out first. This bounds each run's size by its task list, so
    both the join with the runs and the per-run window can share one shuffle on the run key.
    """
    return get_declared_tasks(tasks, definitions).join(
        runs.selectExpr(*RUN_KEY), list(RUN_KEY)
    )


def filter_deadline_tasks(
    tasks: DataFrame, ignored_tasks: Sequence[str] = DEFAULT_DEADLINE.ignored_tasks
) -> DataFrame:
    """Keep the tasks that are subject to the deadline."""
    return tasks.filter(~col("task_id").isin(list(ignored_tasks)).eqNullSafe(True))


def unfinished_tasks(
    tasks: DataFrame, ignored_tasks: Sequence[str] = DEFAULT_DEADLINE.ignored_tasks
) -> DataFrame:
    """Return tasks subject to the deadline that have no ``end_date``, regardless of state."""
    return filter_deadline_tasks(tasks, ignored_tasks).filter("end_date IS NULL")


def count_unfinished_by_run(
    tasks: DataFrame,
    ignored_tasks: Sequence[str] = DEFAULT_DEADLINE.ignored_tasks,
    run_key: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Count ``unfinished_tasks`` per run, omitting runs that have none."""
    unfinished = unfinished_tasks(tasks, ignored_tasks)
    return unfinished.groupBy(*run_key).agg(expr("count(*) AS unfinished_tasks"))


def timed_tasks(tasks: DataFrame) -> DataFrame:
    """Return successful instances with valid timestamps, adding their duration as ``micros``."""
    valid_tasks = tasks.filter("state = 'success' AND end_date >= start_date")
    return valid_tasks.withColumn("micros", elapsed_micros("start_date", "end_date"))


def filter_succeeded_or_failed(df: DataFrame) -> DataFrame:
    """Keep runs or task instances that have either succeeded or failed."""
    return df.filter("state IN ('success', 'failed')")


def failed_tasks(tasks: DataFrame) -> DataFrame:
    """Return task instances in the terminal ``failed`` state, across all runs."""
    return tasks.filter("state = 'failed'")


def deduplicate_failures(failures: DataFrame) -> DataFrame:
    """Keep one record per failed attempt."""
    return failures.dropDuplicates(list(TASK_FAILURES.key))


def get_latest_failures(failures: DataFrame) -> DataFrame:
    """Return the latest failed attempt for each task instance."""
    return failures.groupBy(*INSTANCE_KEY).agg(
        expr("max(attempt) AS attempt"),
        expr("max_by(duration, attempt) AS duration"),
        expr("max_by(failed_at, attempt) AS failed_at"),
    )


def get_failed_task_records(tasks: DataFrame, failures: DataFrame) -> DataFrame:
    """Join failed instances to their latest failure record, dropping unmatched instances."""
    return failed_tasks(tasks).join(get_latest_failures(failures), list(INSTANCE_KEY))


def filter_failed_jobs(job_results: DataFrame) -> DataFrame:
    """Keep failed job results, including duplicates. An empty stack trace counts as a failure."""
    return job_results.filter("error IS NOT NULL")
