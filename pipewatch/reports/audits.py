"""Audit the monitor's inputs for data quality issues that would cause missed or false alerts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from pipewatch.folders import materialize
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import (
    MINUTE,
    elapsed_micros,
    to_timestamp_column,
    to_utc_date,
)
from pipewatch.operators.delays import aggregate_hourly_delays
from pipewatch.operators.joins import lookup, bitmap_prefilter, union_by_name
from pipewatch.operators.ordering import newest, find_streaks
from pipewatch.operators.runs import exclude_backfills
from pipewatch.operators.tasks import get_expected_tasks, failed_tasks
from pipewatch.schemas import (
    DAG_KEY,
    INSTANCE_KEY,
    RESPONSE_KEY,
    RUN_KEY,
    TASK_KEY,
    UPDATE_ORDER,
)
from pipewatch.settings import EXPORT_TIME, FEED_LATENESS
from pipewatch.sources.inputs import Inputs, Source
from pipewatch.sources.payloads import (
    FIRST_RUN_ID,
    decode_run_payloads,
    decode_task_payloads,
)


def _explode_findings(**conditions: str) -> Column:
    """Return a ``finding`` column that explodes to one row per named SQL condition that is true."""
    finding_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return expr(f"explode(array_compact(array({finding_exprs}))) AS finding")


def watchlist_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in monitoring coverage.

    These are DAGs that run ``unwatched``, and watched DAGs on which some check can never fire
    because they have ``no_runs``, ``no_limit`` or ``no_task_list``. Backfills do not count as runs.
    """
    inputs = Inputs(spark, source)
    run_counts = (
        exclude_backfills(inputs.runs)
        .groupBy(*DAG_KEY)
        .agg(*alias_columns(runs="count(*)", failed_runs="count_if(state = 'failed')"))
    )
    watchlist = inputs.config.join(inputs.definitions, "dag_id", "left").selectExpr(
        "dag_id",
        "(max_execution_minutes <> 0) IS TRUE AS has_limit",
        "(array_size(task_ids) > 0) IS TRUE AS has_tasks",
    )
    return run_counts.join(watchlist, "dag_id", "full").select(
        "dag_id",
        _explode_findings(
            unwatched="has_limit IS NULL",
            no_runs="runs IS NULL",
            no_limit="NOT has_limit",
            no_task_list="NOT has_tasks",
        ),
        *alias_columns(
            runs="coalesce(runs, 0)", failed_runs="coalesce(failed_runs, 0)"
        ),
    )


def definition_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find mismatches between a DAG's declared tasks and the task instances in its runs.

    A task is ``missing`` from a run if it is declared but has no instance, and ``undeclared`` if
    it has an instance but is not declared. The start-gap check skips both.
    """
    inputs = Inputs(spark, source)
    instances = inputs.tasks.selectExpr(*INSTANCE_KEY, "true AS found")
    unmatched = (
        get_expected_tasks(inputs.runs, inputs.definitions)
        .join(instances, list(INSTANCE_KEY), "full")
        .select(
            *INSTANCE_KEY,
            _explode_findings(missing="found IS NULL", undeclared="task_index IS NULL"),
        )
    )
    drift = (
        lookup(unmatched, inputs.runs, RUN_KEY)
        .groupBy(*TASK_KEY, "finding")
        .agg(
            *alias_columns(
                runs="count(*)",
                first_date="min(execution_date)",
                last_date="max(execution_date)",
            )
        )
    )
    return lookup(drift, inputs.definitions.selectExpr(*DAG_KEY), DAG_KEY)


def metadata_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-check run, task and failure records for inconsistencies.

    For runs: ``run_missing`` (it has instances but no record) and ``run_empty``. For tasks:
    ``instance_missing`` (it has failure records but no instance), ``failure_unrecorded``,
    ``failed_in_successful_run``, ``end_missing`` and ``ends_before_start``.
    """
    inputs = Inputs(spark, source)
    runs_with_tasks = (
        inputs.tasks.select(*RUN_KEY).distinct().withColumn("has_tasks", lit(True))
    )
    run_findings = inputs.runs.join(runs_with_tasks, list(RUN_KEY), "full").select(
        _explode_findings(
            run_missing="execution_date IS NULL", run_empty="has_tasks IS NULL"
        ),
        *RUN_KEY,
    )
    timestamp_findings = inputs.tasks.filter(
        "(end_date >= start_date) IS NOT TRUE"
    ).select(
        _explode_findings(
            end_missing="state IN ('success', 'failed') AND end_date IS NULL",
            ends_before_start="end_date < start_date",
        ),
        *INSTANCE_KEY,
    )
    join_key = list(INSTANCE_KEY)
    failed_instances = failed_tasks(inputs.tasks)
    failure_keys = inputs.failures.select(*join_key).distinct()
    successful_runs = inputs.runs.filter("state = 'success'")
    mismatches = dict(
        instance_missing=failure_keys.join(
            bitmap_prefilter(inputs.tasks, failure_keys, join_key),
            join_key,
            "left_anti",
        ),
        failure_unrecorded=failed_instances.join(failure_keys, join_key, "left_anti"),
        failed_in_successful_run=lookup(
            failed_instances, successful_runs, RUN_KEY, "left_semi"
        ),
    )
    return union_by_name(
        run_findings,
        timestamp_findings,
        *(
            df.selectExpr(f"'{name}' AS finding", *join_key)
            for name, df in mismatches.items()
        ),
    )


def feed_reconciliation(
    spark: SparkSession, source: Source, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Reconcile each task instance in the change feed with the export taken at ``as_of``.

    Mismatches would make streaming and batch checks disagree. ``difference`` is the first that
    applies of ``not_exported``, ``state`` and ``times``.
    """
    inputs = Inputs(spark, source)
    value_cols = ("state", "start_date", "end_date")
    updates = inputs.updates.filter(
        col("task_id").isNotNull() & (col("observed_at") <= to_timestamp_column(as_of))
    )
    latest_updates = newest(
        updates.selectExpr(*INSTANCE_KEY, *UPDATE_ORDER, *value_cols),
        INSTANCE_KEY,
        UPDATE_ORDER,
    )
    candidate_tasks = bitmap_prefilter(inputs.tasks, updates, INSTANCE_KEY)
    exported = candidate_tasks.select(
        *INSTANCE_KEY, struct(*value_cols).alias("exported")
    )
    difference = """
        CASE WHEN exported IS NULL THEN 'not_exported'
             WHEN state IS DISTINCT FROM exported.state THEN 'state'
             WHEN start_date IS DISTINCT FROM exported.start_date
               OR end_date IS DISTINCT FROM exported.end_date THEN 'times'
        END"""
    comparison = latest_updates.join(exported, list(INSTANCE_KEY), "left").select(
        *INSTANCE_KEY,
        *alias_columns(
            difference=difference, feed_state="state", exported_state="exported.state"
        ),
    )
    return comparison.filter("difference IS NOT NULL")


def task_state_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each task instance's state and attempt from the change feed.

    An instance's periods are contiguous and numbered from 1. The last has a null ``valid_to``.
    """
    tracked_cols = ("state", "attempt")
    updates = Inputs(spark, source).updates.filter("task_id IS NOT NULL")
    return find_streaks(updates, INSTANCE_KEY, UPDATE_ORDER, tracked_cols).selectExpr(
        *INSTANCE_KEY,
        "int(number) AS period_no",
        *tracked_cols,
        "first.observed_at AS valid_from",
        "next.observed_at AS valid_to",
    )


def history_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the UTC days on which a polled DAG has no task history, and report the causes.

    The history dates tasks by the day of their response. For a day without a usable response,
    polls are counted by outcome: no run was returned, no task response arrived for that run, the
    response had no usable tasks, or the response arrived on another day.
    """
    inputs = Inputs(spark, source)
    polls = decode_run_payloads(inputs.run_payloads).select(
        "poll_id",
        "dag_id",
        *alias_columns(run_id=FIRST_RUN_ID, day=to_utc_date("fetched_at")),
    )
    responses = decode_task_payloads(inputs.task_payloads).select(
        *RESPONSE_KEY,
        *alias_columns(usable="fault IS NULL", filed_on=to_utc_date("fetched_at")),
    )
    outcomes = materialize(
        polls.join(responses, list(RESPONSE_KEY), "left"), "poll-outcomes"
    )
    days_with_history = (
        outcomes.filter("usable").selectExpr("dag_id", "filed_on AS day").distinct()
    )
    metrics = alias_columns(
        polls="count(*)",
        without_run="count_if(run_id IS NULL)",
        unanswered="count_if(run_id IS NOT NULL AND usable IS NULL)",
        unusable_answers="count_if(NOT usable)",
        answered_another_day="count_if(usable)",
    )
    daily_counts = outcomes.groupBy("dag_id", "day").agg(*metrics)
    return daily_counts.join(days_with_history, ["dag_id", "day"], "left_anti")


def feed_lateness(
    spark: SparkSession, source: Source, *, lateness: timedelta = FEED_LATENESS
) -> DataFrame:
    """Report the arrival delay of change feed updates per UTC hour.

    The streaming checks drop updates delayed by more than ``lateness``, and wait that long before
    they alert. This shows how many updates the setting drops and how many DAGs are affected.
    """
    updates = Inputs(spark, source).updates.selectExpr(
        *UPDATE_ORDER, "dag_id", "received_at"
    )
    delay = elapsed_micros("observed_at", "received_at")
    delays = updates.distinct().select(
        "dag_id", *alias_columns(at="observed_at", micros=delay)
    )
    return aggregate_hourly_delays(delays, lateness / MINUTE).toDF(
        "hour_start",
        "updates",
        "late_updates",
        "late_dags",
        "median_minutes",
        "max_minutes",
    )
