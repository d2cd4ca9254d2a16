"""Hourly delay statistics across all DAGs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pipewatch.folders import materialize
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import HOUR, floor_timestamp, micros_to_minutes
from pipewatch.operators.quantiles import compute_exact_stats


def aggregate_hourly_delays(delays: DataFrame, limit_minutes: float) -> DataFrame:
    """Aggregate delays (``dag_id``, ``at``, ``micros``) by UTC hour.

    Returns the total count, the number of delays strictly over the limit and of DAGs they affect,
    and the exact median and maximum of all delays in minutes.
    """
    late_dag = when(micros_to_minutes("micros") > limit_minutes, col("dag_id"))
    # This projection is scanned several times, so materializing it is cheaper than recomputing it.
    projected = delays.select(
        "micros",
        *alias_columns(hour_start=floor_timestamp("at", HOUR), late_dag=late_dag),
    )
    projected = materialize(projected, "delays")
    late_counts = (
        projected.filter("late_dag IS NOT NULL")
        .groupBy("hour_start")
        .agg(*alias_columns(late="count(*)", late_dags="count(DISTINCT late_dag)"))
    )
    hourly_stats = compute_exact_stats(projected, ["hour_start"], "micros", median=0.5)
    return hourly_stats.join(late_counts, "hour_start", "left").select(
        "hour_start",
        "count",
        *alias_columns(
            late="coalesce(late, 0)",
            late_dags="coalesce(late_dags, 0)",
            median=micros_to_minutes("median"),
            max=micros_to_minutes("max"),
        ),
    )
