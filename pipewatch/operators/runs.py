"""Filters and lookups that select the DAGs and runs to check."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lead, least, timestamp_micros

from pipewatch.folders import materialize
from pipewatch.functions.times import (
    MINUTE,
    TimestampLike,
    ceil_tick,
    floor_to_tick,
    to_micros,
    micros,
)
from pipewatch.operators.joins import lookup, union_by_name
from pipewatch.operators.ordering import newest, running_max
from pipewatch.schemas import DAG_KEY, RUN_KEY, RUN_ORDER


def filter_watched_dags(df: DataFrame, config: DataFrame) -> DataFrame:
    """Keep only rows whose DAG is on the watchlist."""
    return lookup(df, config, DAG_KEY, "left_semi")


def exclude_backfills(runs: DataFrame) -> DataFrame:
    """Filter out backfill runs, which start late by design and are exempt from time limits."""
    return runs.filter("NOT is_backfill")


def filter_unsuccessful_runs(runs: DataFrame) -> DataFrame:
    """Keep runs whose state is not ``success``, including null states."""
    return runs.filter("state IS DISTINCT FROM 'success'")


def latest_run(runs: DataFrame) -> DataFrame:
    """Return the ID, execution date and state of each DAG's latest run."""
    return newest(
        runs.selectExpr("dag_id", "run_id", "execution_date", "state"),
        DAG_KEY,
        RUN_ORDER,
    )


def current_runs(runs: DataFrame) -> DataFrame:
    """Return each DAG's latest non-backfill run, even if a newer backfill exists."""
    return latest_run(exclude_backfills(runs))


def find_superseded_runs(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return superseded runs, with ``superseded_at`` set to when updates first show a newer run.

    Scans each DAG's runs from newest to oldest to avoid a pairwise join. An update may have a later
    execution date than the run's own record, but a run must not supersede itself. The scan therefore
    tracks both the earliest observation and a runner-up: the earliest from any other run.
    """
    run_cols = [*RUN_KEY, "execution_date"]
    first_seen = updates.groupBy(*run_cols).agg(
        expr("-unix_micros(min(observed_at)) AS earliness")
    )
    # Step 1 compares an observation with those of newer runs; step 2 adds it to the running max.
    stack_expr = "stack(2, 1, NULL, 2, (earliness, run_id)) AS (step, earliest)"
    timeline = union_by_name(
        runs.selectExpr(*run_cols, "0 AS step"), first_seen.selectExpr("*", stack_expr)
    )
    order_by = desc("execution_date"), desc("run_id"), "step"
    scanned = running_max(
        materialize(timeline, "sightings"), DAG_KEY, order_by, "earliest"
    ).filter("step < 2")
    runner_up_expr = "if(step = 1 AND earliest.run_id <> run_id, least(earliness, earliest.earliness), NULL)"
    scanned = running_max(
        scanned.withColumn("runner_up", expr(runner_up_expr)),
        DAG_KEY,
        order_by,
        "runner_up",
    )
    earliest_other_expr = "if(earliest.run_id = run_id, runner_up, earliest.earliness)"
    superseded = scanned.filter(f"step = 0 AND {earliest_other_expr} IS NOT NULL")
    return superseded.selectExpr(
        *RUN_KEY, f"timestamp_micros(-{earliest_other_expr}) AS superseded_at"
    )


def join_run_limits(df: DataFrame, config: DataFrame, how: str = "inner") -> DataFrame:
    """Join each DAG's ``limit_minutes``. Null or zero means no limit, as for an unwatched DAG."""
    limits = config.selectExpr("dag_id", "max_execution_minutes AS limit_minutes")
    return lookup(df, limits.filter("limit_minutes <> 0"), DAG_KEY, how)


def limit_reached_at() -> Column:
    """Return the timestamp at which a run reaches its ``limit_minutes``."""
    limit_micros = col("limit_minutes").cast("long") * to_micros(MINUTE)
    return timestamp_micros(micros("execution_date") + limit_micros)


def first_tick_over_limit(step: timedelta) -> Column:
    """Return the first tick at which a run strictly exceeds its limit."""
    return floor_to_tick(limit_reached_at(), step) + 1


def get_latest_run_intervals(
    runs: DataFrame, step: timedelta, as_of: TimestampLike
) -> DataFrame:
    """Return the runs that were their DAG's latest at any tick up to ``as_of``.

    Adds ``from_tick`` (inclusive) and ``until_tick`` (exclusive). Only the latest run scheduled
    between two ticks can be current, so the window processes at most one row per DAG and tick.
    """
    runs_with_tick = runs.withColumn("from_tick", ceil_tick("execution_date", step))
    next_run_tick = lead("from_tick").over(
        Window.partitionBy(*DAG_KEY).orderBy("from_tick")
    )
    return (
        newest(runs_with_tick, [*DAG_KEY, "from_tick"], RUN_ORDER)
        .withColumn("until_tick", least(next_run_tick, floor_to_tick(as_of, step) + 1))
        .filter("from_tick < until_tick")
    )
