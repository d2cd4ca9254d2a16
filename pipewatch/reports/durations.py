"""Task duration statistics and slow task detection.

Baseline durations come from *timed* instances: those that succeeded with ``end_date >= start_date``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, try_divide

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import (
    elapsed_micros,
    elapsed_minutes,
    to_micros,
    to_timestamp_column,
    micros_to_minutes,
    to_utc_date,
)
from pipewatch.operators.clipping import clip_outliers
from pipewatch.operators.joins import lookup, bitmap_prefilter
from pipewatch.operators.quantiles import compute_exact_stats
from pipewatch.operators.tasks import timed_tasks
from pipewatch.schemas import INSTANCE_KEY, TASK_KEY
from pipewatch.settings import EXPORT_TIME
from pipewatch.sources.inputs import Inputs, Source


def task_duration_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each task's duration: mean, maximum, and the exact median and 95th percentile."""
    durations = timed_tasks(Inputs(spark, source).tasks)
    return compute_exact_stats(
        durations, TASK_KEY, "micros", median=0.5, p95=0.95
    ).select(
        *TASK_KEY,
        *alias_columns(instances="count"),
        *(
            micros_to_minutes(name).alias(f"{name}_minutes")
            for name in ("mean", "median", "p95", "max")
        ),
    )


def task_slowdowns(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    recent: timedelta = timedelta(days=7),
    factor: float = 1.5,
    min_instances: int = 3,
) -> DataFrame:
    """Find tasks whose recent median duration is more than ``factor`` times their earlier median.

    Both periods need ``min_instances`` timed instances, so that one outlier is not reported as a trend.
    """
    durations = timed_tasks(Inputs(spark, source).tasks).withColumn(
        "recent", col("start_date") >= to_timestamp_column(as_of - recent)
    )
    period_stats = compute_exact_stats(
        durations, [*TASK_KEY, "recent"], "micros", median=0.5
    )
    comparison = (
        period_stats.filter(col("count") >= min_instances)
        .groupBy(*TASK_KEY)
        .agg(
            *alias_columns(
                earlier_instances="max(count) FILTER (WHERE NOT recent)",
                recent_instances="max(count) FILTER (WHERE recent)",
                earlier_median="max(median) FILTER (WHERE NOT recent)",
                recent_median="max(median) FILTER (WHERE recent)",
            )
        )
        .withColumn("slowdown", try_divide("recent_median", "earlier_median"))
    )
    return comparison.filter(col("slowdown") > factor).withColumns(
        {name: micros_to_minutes(name) for name in ("earlier_median", "recent_median")}
    )


def slowest_tasks_daily(
    spark: SparkSession, source: Source, *, top_n: int = 10
) -> DataFrame:
    """List the ``top_n`` longest task instances per UTC day across all DAGs, regardless of state.

    Spark also applies the rank limit before the shuffle, so the Spark task for a day receives only
    the top rows from each input partition.
    """
    finished_tasks = Inputs(spark, source).tasks.filter("end_date >= start_date")
    durations = finished_tasks.select(
        *INSTANCE_KEY,
        *alias_columns(
            day=to_utc_date("start_date"),
            minutes=elapsed_minutes("start_date", "end_date"),
        ),
    )
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc("minutes"), *INSTANCE_KEY)
    )
    ranked = durations.select("day", rank.alias("place"), *INSTANCE_KEY, "minutes")
    return ranked.filter(col("place") <= top_n)


def stuck_tasks(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    grace: timedelta = timedelta(hours=1),
    factor: float = 3.0,
) -> DataFrame:
    """Find running tasks that have exceeded both ``grace`` and ``factor`` times their median duration.

    A task with no timed instances is checked against ``grace`` only.
    """
    tasks = Inputs(spark, source).tasks
    candidates = (
        tasks.filter("state = 'running' AND end_date IS NULL")
        .withColumn("running", elapsed_micros("start_date", as_of))
        .filter(col("running") > to_micros(grace))
    )
    baselines = compute_exact_stats(
        bitmap_prefilter(timed_tasks(tasks), candidates, TASK_KEY),
        TASK_KEY,
        "micros",
        median=0.5,
    )
    return (
        lookup(candidates, baselines, TASK_KEY, "left")
        .filter(col("median").isNull() | (col("running") > col("median") * factor))
        .select(
            *INSTANCE_KEY,
            *alias_columns(
                running_minutes=micros_to_minutes("running"),
                usual_minutes=micros_to_minutes("median"),
            ),
        )
    )


def task_duration_baselines(
    spark: SparkSession, source: Source, *, deviations: float = 3.0
) -> DataFrame:
    """Compute each task's baseline duration, for use in setting per-task limits.

    Iterative sigma clipping drops durations more than ``deviations`` standard deviations from the
    mean until convergence, so a single hung task cannot mask smaller outliers.
    """
    durations = timed_tasks(Inputs(spark, source).tasks)
    return clip_outliers(durations, TASK_KEY, "micros", deviations).select(
        *TASK_KEY,
        "kept",
        "dropped",
        *alias_columns(
            mean_minutes=micros_to_minutes("mean"), max_minutes=micros_to_minutes("max")
        ),
    )
