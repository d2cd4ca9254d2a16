"""Views of the scheduler records used as input to the checks."""

from pyspark.sql import DataFrame, SparkSession

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.links import log_relative_path, log_url
from pipewatch.operators import runs, tasks
from pipewatch.schemas import INSTANCE_KEY, RUN_KEY
from pipewatch.settings import BASE_URL, DEFAULT_DEADLINE, LOG_FOLDER
from pipewatch.sources.inputs import Inputs, Source


def task_order(spark: SparkSession, source: Source) -> DataFrame:
    """Index each DAG's declared tasks from 0, in the order used by the start-gap check."""
    return tasks.task_order(Inputs(spark, source).definitions)


def latest_run(spark: SparkSession, source: Source) -> DataFrame:
    """Return each DAG's current run: the non-backfill run with the latest execution date."""
    return runs.current_runs(Inputs(spark, source).runs)


def last_failure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest failed attempt for each task instance with a recorded failure."""
    return tasks.get_latest_failures(Inputs(spark, source).failures)


def unfinished_by_run(
    spark: SparkSession,
    source: Source,
    *,
    ignored_tasks: tuple[str, ...] = DEFAULT_DEADLINE.ignored_tasks
) -> DataFrame:
    """Count tasks with no ``end_date`` in each run that has any, regardless of the run's age."""
    return tasks.count_unfinished_by_run(Inputs(spark, source).tasks, ignored_tasks)


def task_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per run and declared task, with its index and any matching instance."""
    inputs = Inputs(spark, source)
    return tasks.build_task_slots(
        inputs.runs, inputs.definitions, inputs.tasks
    ).selectExpr(
        *RUN_KEY,
        "task_index",
        "task_id",
        "has_instance",
        "state",
        "start_date",
        "end_date"
    )


def task_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minutes between each task's end and the next declared task's start, in every run.

    Gaps are negative when tasks overlap. Pairs with a missing instance or timestamp are skipped.
    """
    inputs = Inputs(spark, source)
    gaps = tasks.compute_task_gaps(
        tasks.get_task_sequences(inputs.runs, inputs.definitions, inputs.tasks)
    )
    return gaps.selectExpr(
        *RUN_KEY, "task_index", "task_id", "previous_task_id", "gap_minutes"
    )


def task_log_links(
    spark: SparkSession,
    source: Source,
    *,
    base_url: str = BASE_URL,
    log_folder: str = LOG_FOLDER
) -> DataFrame:
    """Return each task instance's log URL and its log path relative to ``log_folder``."""
    link_cols = alias_columns(
        log_url=log_url(base_url),
        relative_path=log_relative_path("log_filepath", log_folder),
    )
    return Inputs(spark, source).tasks.select(*INSTANCE_KEY, *link_cols)
