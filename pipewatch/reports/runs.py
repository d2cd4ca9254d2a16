"""Reports on the current status and history of each DAG's runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, trunc

from pipewatch.folders import materialize
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import (
    effective_end,
    elapsed_micros,
    elapsed_minutes,
    to_timestamp_column,
    micros_to_minutes,
    to_utc_date,
)
from pipewatch.operators.joins import lookup
from pipewatch.operators.ordering import find_streaks, with_neighbours
from pipewatch.operators.runs import exclude_backfills
from pipewatch.operators.tasks import filter_succeeded_or_failed, filter_tasks_by_runs
from pipewatch.schemas import DAG_KEY, RUN_ORDER
from pipewatch.settings import EXPORT_TIME
from pipewatch.sources.inputs import Inputs, Source

_SCHEDULED_PREFIX = "scheduled__"


def dag_status_board(spark: SparkSession, source: Source) -> DataFrame:
    """Report the latest run, its task progress and the last success date per monitored DAG.

    ``needs_check`` flags the runs that the monitor checks. DAGs with no runs are included.
    """
    inputs = Inputs(spark, source)
    latest_run_aggs = alias_columns(
        run=F.max(struct(*RUN_ORDER, "state")),
        last_success_date="max(execution_date) FILTER (WHERE state = 'success')",
    )
    latest_runs = materialize(
        exclude_backfills(inputs.runs).groupBy(*DAG_KEY).agg(*latest_run_aggs),
        "standing",
    )
    count_exprs = dict(
        tasks="count(*)",
        ended_tasks="count(end_date)",
        failed_tasks="count_if(state = 'failed')",
    )
    current_tasks = filter_tasks_by_runs(
        inputs.tasks, latest_runs.select("dag_id", "run.run_id")
    )
    task_counts = current_tasks.groupBy(*DAG_KEY).agg(*alias_columns(**count_exprs))
    return (
        inputs.config.join(latest_runs, "dag_id", "left")
        .join(task_counts, "dag_id", "left")
        .selectExpr(
            "dag_id",
            "run.run_id",
            "run.execution_date",
            "run.state",
            *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
            "last_success_date",
            "run IS NOT NULL AND run.state IS DISTINCT FROM 'success' AS needs_check",
        )
    )


def run_outcome_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report run outcomes and success rates per DAG and UTC week, with subtotals and a grand total.

    A null DAG or week marks a total row. Backfills are counted separately and excluded from the
    success rate.
    """
    count_exprs = dict(
        succeeded="count_if(NOT is_backfill AND state = 'success')",
        failed="count_if(NOT is_backfill AND state = 'failed')",
        undecided="count_if(NOT is_backfill AND (state IN ('success', 'failed')) IS NOT TRUE)",
        backfills="count_if(is_backfill)",
    )
    week_start = trunc(to_utc_date("execution_date"), "week").alias("week_start")
    # Pre-aggregate by week, because the cube quadruples its input rows.
    weekly_counts = (
        Inputs(spark, source)
        .runs.groupBy("dag_id", week_start)
        .agg(*alias_columns(**count_exprs))
    )
    return (
        weekly_counts.cube("dag_id", "week_start")
        .agg(*alias_columns(**{name: f"sum({name})" for name in count_exprs}))
        .withColumn("success_rate", expr("try_divide(succeeded, succeeded + failed)"))
    )


def missed_runs(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    factor: float = 1.5,
) -> DataFrame:
    """Find schedule gaps and DAGs that have stopped running.

    A DAG's usual interval is the mode of the intervals between its scheduled runs, with ties going
    to the shortest. Inferring it requires at least three runs. A gap is an interval longer than
    ``factor`` times the usual one. Gaps still open at ``as_of`` have a null ``next_date``.
    """
    scheduled_runs = Inputs(spark, source).runs.filter(
        col("run_id").startswith(_SCHEDULED_PREFIX)
        & (col("execution_date") < to_timestamp_column(as_of))
    )
    run_dates = scheduled_runs.selectExpr("dag_id", "execution_date AS last_date")
    run_intervals = with_neighbours(
        run_dates, DAG_KEY, ["last_date"], ["last_date"]
    ).select(
        "dag_id",
        "last_date",
        *alias_columns(
            next_date="next.last_date",
            length=elapsed_micros("last_date", effective_end("next.last_date", as_of)),
        ),
    )
    usual_intervals = (
        run_intervals.filter("next_date IS NOT NULL")
        .groupBy("dag_id", "length")
        .count()
        .groupBy("dag_id")
        .agg(
            *alias_columns(
                usual="min_by(length, (-count, length))", intervals="sum(count)"
            )
        )
        .filter("intervals >= 2")
    )
    return (
        lookup(run_intervals, usual_intervals, DAG_KEY)
        .filter(col("length") > col("usual") * factor)
        .select(
            "dag_id",
            "last_date",
            "next_date",
            *alias_columns(
                usual_minutes=micros_to_minutes("usual"),
                hole_minutes=micros_to_minutes("length"),
            ),
        )
    )


def failure_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find streaks of consecutive failed runs per DAG, with the time to recovery.

    Backfills and runs that have neither succeeded nor failed do not extend or end a streak.
    Ongoing streaks have null recovery columns.
    """
    runs = filter_succeeded_or_failed(exclude_backfills(Inputs(spark, source).runs))
    failed_streaks = find_streaks(runs, DAG_KEY, RUN_ORDER, ["state"]).filter(
        "state = 'failed'"
    )
    return failed_streaks.select(
        "dag_id",
        *alias_columns(
            first_run_id="first.run_id",
            first_date="first.execution_date",
            failed_runs="length",
            recovered_run_id="next.run_id",
            recovery_minutes=elapsed_minutes(
                "first.execution_date", "next.execution_date"
            ),
        ),
    )
