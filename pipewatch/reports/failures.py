"""Reports on task failure and retry patterns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    lit,
    pmod,
    sort_array,
)

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import HOUR, floor_to_tick, tick_to_timestamp
from pipewatch.operators.joins import bitmap_prefilter
from pipewatch.operators.tasks import (
    filter_succeeded_or_failed,
    deduplicate_failures,
    get_latest_failures,
)
from pipewatch.schemas import INSTANCE_KEY, RUN_KEY, TASK_KEY
from pipewatch.sources.inputs import Inputs, Source

_BASELINE_DAYS = 7


def flaky_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Find tasks that fail and then succeed on a retry. They raise no alert, but they cost time.

    ``flaky_rate`` is the fraction of a task's successful or failed instances that succeeded on a
    retry, and ``lost_seconds`` is the time those recovered instances spent on failed attempts.
    """
    inputs = Inputs(spark, source)
    failure_durations = (
        deduplicate_failures(inputs.failures)
        .groupBy(*INSTANCE_KEY)
        .agg(*alias_columns(lost="coalesce(sum(duration), 0)"))
    )
    retry_successes = (
        bitmap_prefilter(
            inputs.tasks.filter("state = 'success'"), inputs.failures, INSTANCE_KEY
        )
        .join(failure_durations, list(INSTANCE_KEY))
        .groupBy(*TASK_KEY)
        .agg(*alias_columns(rescued="count(*)", lost_seconds="sum(lost)"))
    )
    metrics = alias_columns(instances="count(*)", failed="count_if(state = 'failed')")
    totals = filter_succeeded_or_failed(inputs.tasks).groupBy(*TASK_KEY).agg(*metrics)
    return totals.join(retry_successes, list(TASK_KEY)).selectExpr(
        *TASK_KEY,
        "instances",
        "rescued",
        "failed",
        "rescued / instances AS flaky_rate",
        "lost_seconds",
    )


def retry_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Report the success rate by retry limit and attempt for instances that failed at least once.

    Of the instances that ``reached`` an attempt, ``succeeded`` counts those that succeeded on it
    and ``gave_up`` those that failed on it with no further retry.
    """
    inputs = Inputs(spark, source)
    outcome_counts = (
        bitmap_prefilter(
            filter_succeeded_or_failed(inputs.tasks), inputs.failures, INSTANCE_KEY
        )
        .join(get_latest_failures(inputs.failures), list(INSTANCE_KEY))
        .groupBy("max_retries", expr("attempt + int(state = 'success') AS attempts"))
        .agg(
            *alias_columns(
                succeeded="count_if(state = 'success')",
                gave_up="count_if(state = 'failed')",
            )
        )
    )
    cumulative_window = Window.partitionBy("max_retries").orderBy(desc("attempts"))
    reached = expr("sum(succeeded + gave_up)").over(cumulative_window)
    return outcome_counts.select(
        "max_retries", "attempts", reached.alias("reached"), "succeeded", "gave_up"
    ).withColumn("success_rate", expr("succeeded / reached"))


def run_first_failure(spark: SparkSession, source: Source) -> DataFrame:
    """Find the first failed task in each failed run, and count the run's failed and blocked tasks.

    A failed run with no failed task is included with a null ``task_id``.
    """
    inputs = Inputs(spark, source)
    failure_summary = (
        inputs.tasks.filter("state IN ('failed', 'upstream_failed')")
        .groupBy(*RUN_KEY)
        .agg(
            *alias_columns(
                first="min((end_date IS NULL, end_date, task_id)) FILTER (WHERE state = 'failed')",
                failed="count_if(state = 'failed')",
                blocked="count_if(state = 'upstream_failed')",
            )
        )
        .withColumn("task_id", col("first.task_id"))
    )
    failure_details = failure_summary.join(
        get_latest_failures(inputs.failures), list(INSTANCE_KEY), "left"
    )
    return (
        inputs.runs.filter("state = 'failed'")
        .join(failure_details, list(RUN_KEY), "left")
        .selectExpr(
            *INSTANCE_KEY,
            "first.end_date AS failed_at",
            "attempt AS attempts",
            "coalesce(failed, 0) AS failed_tasks",
            "coalesce(blocked, 0) AS blocked_tasks",
        )
    )


def failure_spikes(
    spark: SparkSession, source: Source, *, factor: float = 3.0, min_failures: int = 3
) -> DataFrame:
    """Find hours in which failed attempts spike above the baseline, suggesting a platform issue.

    The baseline is the median for the same UTC hour over the previous seven days, so hours in the
    first week after the earliest record are not evaluated.
    """
    failures = Inputs(spark, source).failures
    hourly_counts = (
        deduplicate_failures(failures)
        .groupBy(floor_to_tick("failed_at", HOUR).alias("hour"))
        .agg(*alias_columns(failures="count(*)", dags="count(DISTINCT dag_id)"))
    )
    baseline_hours = 24 * _BASELINE_DAYS
    baseline_window = (
        Window.partitionBy(pmod("hour", 24))
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -24)
    )
    # Hours without failures have no row. Sort descending so they act as implicit trailing zeros.
    counts = sort_array(collect_list("failures").over(baseline_window), asc=False)
    baseline = coalesce(get(counts, _BASELINE_DAYS // 2), lit(0))
    first_hour = failures.agg(floor_to_tick(F.min("failed_at"), HOUR)).scalar()
    return (
        hourly_counts.withColumn("usual_failures", baseline)
        .filter(col("hour") >= first_hour + baseline_hours)
        .filter(col("failures") >= min_failures)
        .filter(col("failures") > col("usual_failures") * factor)
        .select(
            tick_to_timestamp("hour", HOUR).alias("hour_start"),
            "failures",
            "usual_failures",
            "dags",
        )
    )
