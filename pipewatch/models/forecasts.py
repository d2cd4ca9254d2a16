"""Forecasts for runs and tasks that have not started yet.

Each job trains on rows scheduled before ``learn_before`` and predicts the rest using only their
ids, scheduled time and settings. The actual outcome is also returned, to measure accuracy.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, expr, greatest, lit, log1p

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import (
    to_timestamp_column,
    micros_to_minutes,
    to_utc_date,
)
from pipewatch.models.track_record import predict_from_history
from pipewatch.operators.runs import (
    exclude_backfills,
    limit_reached_at,
    join_run_limits,
)
from pipewatch.operators.tasks import filter_succeeded_or_failed, timed_tasks
from pipewatch.schemas import DAG_KEY, INSTANCE_KEY, RUN_KEY, TASK_KEY
from pipewatch.settings import EXPORT_TIME, LAST_WEEK_START
from pipewatch.sources.inputs import Inputs, Source


def _weekday() -> Column:
    return F.weekday(to_utc_date("execution_date"))


def _weekday_effect(durations: DataFrame, learn_before: datetime) -> Column:
    """Return the mean deviation from per-task mean duration on a row's weekday, in log minutes."""
    task_window = Window.partitionBy(*TASK_KEY)
    effects = (
        durations.filter(col("execution_date") < to_timestamp_column(learn_before))
        .groupBy(*TASK_KEY, _weekday().alias("weekday"))
        .agg(*alias_columns(rows="count(*)", total="sum(log1p(minutes))"))
        .withColumn(
            "usual", F.sum("total").over(task_window) / F.sum("rows").over(task_window)
        )
        .groupBy("weekday")
        .agg(expr("sum(total - rows * usual) / sum(rows)"))
    )
    effect_by_weekday = dict(effects.collect())
    return lit([effect_by_weekday.get(weekday, 0.0) for weekday in range(7)])[
        _weekday()
    ]


def task_duration_forecast(
    spark: SparkSession, source: Source, *, learn_before: datetime = LAST_WEEK_START
) -> DataFrame:
    """Predict each successful task instance's duration in minutes, to anticipate late finishes.

    Durations are log-transformed to limit the influence of hung tasks, and platform-wide weekly
    seasonality is removed before training. A new task is predicted from its DAG and from tasks of
    the same name in other DAGs.
    """
    durations = timed_tasks(Inputs(spark, source).tasks).withColumn(
        "minutes", micros_to_minutes("micros")
    )
    seasonality = _weekday_effect(durations, learn_before)
    groupings = [["task_id"], DAG_KEY, TASK_KEY]
    predictions = predict_from_history(
        durations,
        log1p("minutes") - seasonality,
        groupings,
        learn_before,
        "gaussian",
        prior_weight=0.1,
    )
    minutes = greatest(expm1(col("prediction") + seasonality), lit(0.0))
    return predictions.select(
        *INSTANCE_KEY,
        *alias_columns(actual_minutes="minutes", predicted_minutes=minutes),
    )


def run_overrun_risk(
    spark: SparkSession,
    source: Source,
    *,
    learn_before: datetime = LAST_WEEK_START,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Predict, as of its scheduled time, each run's risk of not succeeding within its limit.

    Only runs whose limit has passed at ``as_of`` are used, since only their outcome is known.
    """
    inputs = Inputs(spark, source)
    succeeded_in_time = (col("state") == "success") & (
        col("end_date") <= limit_reached_at()
    )
    runs = (
        join_run_limits(exclude_backfills(inputs.runs), inputs.config)
        .filter(
            (col("limit_minutes") > 0)
            & (limit_reached_at() <= to_timestamp_column(as_of))
        )
        .withColumn("overran", ~succeeded_in_time.eqNullSafe(True))
        .withColumn("weekday", _weekday())
    )
    groupings = [["weekday"], ["limit_minutes"], ["limit_minutes", "dag_id"]]
    predictions = predict_from_history(
        runs, col("overran"), groupings, learn_before, "binomial", prior_weight=4.0
    )
    return predictions.selectExpr(*RUN_KEY, "overran", "prediction AS risk")


def task_failure_risk(
    spark: SparkSession, source: Source, *, learn_before: datetime = LAST_WEEK_START
) -> DataFrame:
    """Predict the probability that each task instance has at least one failed attempt."""
    inputs = Inputs(spark, source)
    failure_flags = (
        inputs.failures.select(*INSTANCE_KEY)
        .distinct()
        .withColumn("recorded", lit(True))
    )
    tasks = (
        filter_succeeded_or_failed(inputs.tasks)
        .join(failure_flags, list(INSTANCE_KEY), "left")
        .withColumn("had_failure", expr("recorded IS NOT NULL"))
    )
    groupings = [["max_retries"], ["task_id"], DAG_KEY, TASK_KEY]
    predictions = predict_from_history(
        tasks,
        col("had_failure"),
        groupings,
        learn_before,
        "binomial",
        prior_weight=10.0,
    )
    return predictions.selectExpr(*INSTANCE_KEY, "had_failure", "prediction AS risk")
