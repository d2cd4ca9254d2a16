"""Reports on scheduler load and delays between tasks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, greatest, least, lit, sequence

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import (
    HOUR,
    ceil_tick,
    effective_end,
    elapsed_micros,
    floor_to_tick,
    tick_to_timestamp,
    micros_to_minutes,
)
from pipewatch.operators.delays import aggregate_hourly_delays
from pipewatch.operators.occupancy import compute_occupancy
from pipewatch.operators.tasks import get_task_sequences, compute_task_gaps
from pipewatch.schemas import INSTANCE_KEY, RUN_KEY
from pipewatch.settings import EXPORT_TIME, MAX_GAP_MINUTES
from pipewatch.sources.inputs import Inputs, Source


def run_time_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Split each run's wall-clock time into busy time (at least one task running) and idle time.

    Also reports the total task duration and peak task concurrency.
    """
    finished_tasks = Inputs(spark, source).tasks.filter("end_date > start_date")
    return compute_occupancy(finished_tasks, RUN_KEY).select(
        *RUN_KEY,
        *alias_columns(
            wall_minutes=micros_to_minutes("span"),
            busy_minutes=micros_to_minutes(expr("span - idle")),
            idle_minutes=micros_to_minutes("idle"),
            task_minutes=micros_to_minutes("work"),
            peak_tasks="peak",
        ),
    )


def task_concurrency(
    spark: SparkSession, source: Source, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Report the active task count, total task time and peak concurrency per UTC hour.

    Tasks that are still running are counted up to ``as_of``.
    """
    task_intervals = (
        Inputs(spark, source)
        .tasks.filter("end_date IS NOT NULL OR state = 'running'")
        .withColumn("end_date", effective_end("end_date", as_of))
        .filter("end_date > start_date")
    )
    hours = sequence(floor_to_tick("start_date", HOUR), ceil_tick("end_date", HOUR) - 1)
    hourly_intervals = task_intervals.withColumn("hour", explode(hours)).select(
        "hour",
        *alias_columns(
            start_date=greatest("start_date", tick_to_timestamp("hour", HOUR)),
            end_date=least("end_date", tick_to_timestamp(col("hour") + 1, HOUR)),
        ),
    )
    return compute_occupancy(hourly_intervals, ["hour"]).select(
        *alias_columns(
            hour_start=tick_to_timestamp("hour", HOUR),
            active_tasks="intervals",
            task_minutes=micros_to_minutes("work"),
            peak_tasks="peak",
        )
    )


def scheduler_delay_hourly(
    spark: SparkSession, source: Source, *, max_gap_minutes: float = MAX_GAP_MINUTES
) -> DataFrame:
    """Report the scheduling delay between consecutive tasks per UTC hour.

    Simultaneous delays across many DAGs indicate a scheduler problem rather than a DAG problem.
    Tasks that overlap their predecessor are excluded.
    """
    inputs = Inputs(spark, source)
    gaps = compute_task_gaps(
        get_task_sequences(inputs.runs, inputs.definitions, inputs.tasks)
    )
    delays = gaps.selectExpr("dag_id", "start_date AS at", "gap_micros AS micros")
    return aggregate_hourly_delays(delays.filter("micros >= 0"), max_gap_minutes).toDF(
        "hour_start",
        "handovers",
        "late_handovers",
        "late_dags",
        "median_gap",
        "max_gap",
    )


def queue_wait_hourly(
    spark: SparkSession, source: Source, *, max_gap_minutes: float = MAX_GAP_MINUTES
) -> DataFrame:
    """Report the queue wait times of task attempts, grouped by the UTC hour they started in.

    Uses the change feed because gaps between consecutive tasks do not cover a run's first task.
    The wait runs from the attempt's first ``queued`` update to its ``start_date``. Any later update
    carries that value, so a missing ``running`` update does not affect the result. Attempts that
    have not started are excluded.
    """
    latest_start_expr = "max_by(start_date, struct(observed_at, update_id))"
    started_attempts = (
        Inputs(spark, source)
        .updates.filter("task_id IS NOT NULL")
        .groupBy(*INSTANCE_KEY, "attempt")
        .agg(
            *alias_columns(
                queued_at="min(observed_at) FILTER (WHERE state = 'queued')",
                at=f"{latest_start_expr} FILTER (WHERE state <> 'queued' AND start_date IS NOT NULL)",
            )
        )
        .dropna(subset=["queued_at", "at"])
    )
    # Clamp to zero: updates have one-second precision, so a fast start can yield a negative wait.
    wait_columns = alias_columns(
        at="at", micros=greatest(elapsed_micros("queued_at", "at"), lit(0))
    )
    return aggregate_hourly_delays(
        started_attempts.select("dag_id", *wait_columns), max_gap_minutes
    ).toDF(
        "hour_start",
        "attempts",
        "late_attempts",
        "late_dags",
        "median_wait",
        "max_wait",
    )
