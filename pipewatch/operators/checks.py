"""Monitoring checks. Each returns findings, which ``operators.alerts`` formats as messages.

A finding has the ``schemas.FINDINGS`` columns that apply to its alert type, plus the remaining
columns of its source row.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from pipewatch.functions.links import log_url
from pipewatch.functions.times import (
    TimestampLike,
    elapsed_minutes,
    to_timestamp_column,
    past_local_cutoff,
)
from pipewatch.operators.joins import union_by_name
from pipewatch.operators.runs import (
    current_runs,
    join_run_limits,
    filter_unsuccessful_runs,
    filter_watched_dags,
)
from pipewatch.operators.tasks import (
    get_declared_tasks,
    filter_failed_jobs,
    get_failed_task_records,
    filter_tasks_by_runs,
    compute_task_gaps,
    count_unfinished_by_run,
)
from pipewatch.schemas import FINDINGS, RUN_KEY
from pipewatch.settings import DEFAULT_DEADLINE, MAX_GAP_MINUTES, Deadline

RetryRule = Literal["attempts", "duration"]


def finding(rows: DataFrame, alert_type: str, **alert_fields: Column) -> DataFrame:
    """Convert rows to findings by adding ``alert_type`` and the fields for the alert message."""
    return rows.withColumns({"alert_type": lit(alert_type), **alert_fields})


def union_findings(*dfs: DataFrame) -> DataFrame:
    """Union findings of any type, conforming each input to the ``schemas.FINDINGS`` schema."""

    def align_to_schema(df: DataFrame) -> DataFrame:
        input_columns = df.columns
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {dtype.simpleString()}) AS {name}"
                for name, dtype in FINDINGS.columns.items()
            )
        )

    return union_by_name(*map(align_to_schema, dfs))


def find_missed_deadlines(unfinished_runs: DataFrame, deadline: Deadline) -> DataFrame:
    """Build findings from runs and their ``unfinished_tasks`` counts at the deadline."""
    alert_fields = {"observed": col("unfinished_tasks"), "detail": lit(str(deadline))}
    return finding(unfinished_runs, "deadline", **alert_fields)


def deadline_alerts(
    tasks: DataFrame,
    as_of: TimestampLike,
    deadline: Deadline = DEFAULT_DEADLINE,
    run_key: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Return one finding per run with unfinished tasks if ``as_of`` is past the daily cutoff."""
    overdue = tasks.filter(past_local_cutoff(as_of, deadline))
    return find_missed_deadlines(
        count_unfinished_by_run(overdue, deadline.ignored_tasks, run_key), deadline
    )


def find_late_starts(gaps: DataFrame, max_gap_minutes: float) -> DataFrame:
    """Return findings for task gaps whose ``gap_minutes`` strictly exceeds the threshold."""
    gap = col("gap_minutes")
    limit = lit(float(max_gap_minutes))
    return finding(gaps.filter(gap > limit), "start_gap", observed=gap, threshold=limit)


def start_gap_alerts(
    declared_tasks: DataFrame,
    max_gap_minutes: float = MAX_GAP_MINUTES,
    pending_as_of: TimestampLike | None = None,
    run_key: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Return one finding per task that started too long after the previous declared task ended.

    If ``pending_as_of`` is set, tasks that have not started are flagged as ``pending`` and
    evaluated as if they started at that time. Otherwise they are skipped.
    """
    if pending_as_of is not None:
        declared_tasks = declared_tasks.withColumns(
            {
                "pending": expr("start_date IS NULL"),
                "start_date": coalesce(
                    "start_date", to_timestamp_column(pending_as_of)
                ),
            }
        )
    return find_late_starts(compute_task_gaps(declared_tasks, run_key), max_gap_minutes)


def find_overruns(runs_with_limits: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return findings for runs scheduled strictly more than ``limit_minutes`` before ``as_of``."""
    elapsed = elapsed_minutes("execution_date", as_of)
    limit = col("limit_minutes")
    overdue = runs_with_limits.filter(elapsed > limit)
    return finding(overdue, "runtime", observed=elapsed, threshold=limit)


def runtime_alerts(
    runs: DataFrame, config: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Return one finding per input run that exceeds its DAG's runtime limit.

    Elapsed time is measured from the scheduled time rather than the actual start, and keeps
    accruing after a failure, because the run's output is late in either case.
    """
    return find_overruns(join_run_limits(runs, config), as_of)


def find_exhausted_retries(
    failed_tasks: DataFrame, base_url: str, rule: RetryRule = "attempts"
) -> DataFrame:
    """Return findings, with log URLs, for failed tasks that have exhausted their retries.

    The ``attempts`` rule checks whether the failed attempt number exceeds the retry limit. The
    ``duration`` rule instead compares the attempt's duration in seconds with that limit.
    """
    limit = col("max_retries")
    if rule == "attempts":
        observed = col("attempt")
        exhausted = failed_tasks.filter(observed > limit)
    elif rule == "duration":
        observed = col("duration")
        exhausted = failed_tasks.filter(observed >= limit)
    else:
        raise ValueError(f"unknown retry rule {rule!r}")
    alert_fields = {
        "observed": observed,
        "threshold": limit,
        "detail": log_url(base_url),
    }
    return finding(exhausted, "retries_exhausted", **alert_fields)


def retry_alerts(
    tasks: DataFrame, failures: DataFrame, base_url: str, rule: RetryRule = "attempts"
) -> DataFrame:
    """Return one finding per failed task whose latest failure record shows exhausted retries."""
    return find_exhausted_retries(
        get_failed_task_records(tasks, failures), base_url, rule
    )


def job_failure_alerts(job_results: DataFrame) -> DataFrame:
    """Return one finding per failed cluster job, including the full stack trace."""
    return finding(
        filter_failed_jobs(job_results).distinct(), "job_failure", detail=col("error")
    )


def monitor_alerts(
    runs: DataFrame,
    definitions: DataFrame,
    tasks: DataFrame,
    failures: DataFrame,
    config: DataFrame,
    as_of: TimestampLike,
    base_url: str,
    max_gap_minutes: float = MAX_GAP_MINUTES,
    retry_rule: RetryRule = "attempts",
) -> DataFrame:
    """Run one monitoring pass over the watchlist and return the findings.

    Each DAG's current run is checked for late starts and runtime overruns unless it has succeeded.
    Exhausted retries are reported across all runs.
    """
    runs_to_check = filter_watched_dags(
        filter_unsuccessful_runs(current_runs(runs)), config
    )
    return union_findings(
        start_gap_alerts(
            get_declared_tasks(filter_tasks_by_runs(tasks, runs_to_check), definitions),
            max_gap_minutes,
        ),
        runtime_alerts(runs_to_check, config, as_of),
        filter_watched_dags(
            retry_alerts(tasks, failures, base_url, retry_rule), config
        ),
    )
