"""Concurrency and idle time of intervals, computed with a sweep-line algorithm."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lead, lit

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import to_micros
from pipewatch.operators.groups import apply_by_group_size

_SLICE_DURATION = timedelta(seconds=30)
_CHANGE_EVENTS_EXPR = (
    "stack(2, unix_micros(start_date), 1, unix_micros(end_date), -1) AS (at, change)"
)


def compute_occupancy(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-key occupancy of non-empty, half-open intervals ``[start_date, end_date)``.

    Returns the interval count (``intervals``), the maximum concurrency (``peak``) and three
    durations in microseconds: first start to last end (``span``), time within that span with no
    active interval (``idle``) and the sum of all interval lengths (``work``).
    """
    intervals = intervals.select(*keys, "start_date", "end_date")
    return apply_by_group_size(
        intervals,
        keys,
        partial(_sweep_intervals, keys=keys),
        partial(_sweep_in_slices, keys=keys),
    )


def _with_concurrency_levels(
    changes: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add the concurrency after each change (``level``) and its duration (``held``).

    End events sort before start events with the same timestamp.
    """
    window = Window.partitionBy(*partition_cols).orderBy("at", "change")
    level = F.sum("change").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return changes.withColumns(
        {"level": level, "held": lead("at").over(window) - col("at")}
    )


def _sweep_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    levels = _with_concurrency_levels(
        intervals.repartition(*keys).selectExpr(*keys, _CHANGE_EVENTS_EXPR), keys
    )
    return levels.groupBy(*keys).agg(
        *alias_columns(
            intervals="count_if(change = 1)",
            peak="max(level)",
            span="sum(held)",
            idle="coalesce(sum(held) FILTER (WHERE level = 0), 0)",
            work="sum(double(level) * held)",
        )
    )


def _sweep_in_slices(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute occupancy by aggregating each time slice independently, starting from level zero.

    Each slice is then offset by the number of intervals active at its start. Changes with the same
    timestamp are summed first, so slice size and slice count are both bounded by time alone.
    """
    changes = (
        intervals.selectExpr(*keys, _CHANGE_EVENTS_EXPR)
        .groupBy(*keys, "at")
        .agg(*alias_columns(change="sum(change)", opened="count_if(change = 1)"))
        .withColumn("slice", floor(col("at") / to_micros(_SLICE_DURATION)))
    )
    min_level = F.min("level").over(Window.partitionBy(*keys, "slice"))
    levels = _with_concurrency_levels(changes, [*keys, "slice"]).withColumn(
        "low", min_level
    )
    slice_stats = levels.groupBy(*keys, "slice").agg(
        *alias_columns(
            first_at="min(at)",
            last_at="max(at)",
            opened="sum(opened)",
            net="sum(change)",
            high="max(level)",
            low="min(level)",
            time_at_low="coalesce(sum(held) FILTER (WHERE level = low), 0)",
            area="coalesce(sum(double(level) * held), 0)",
        )
    )

    window = Window.partitionBy(*keys).orderBy("slice")
    slices_with_offsets = slice_stats.withColumns(
        {
            "carried": F.sum("net").over(window) - col("net"),
            "lull": coalesce(lead("first_at").over(window) - col("last_at"), lit(0)),
        }
    )
    return slices_with_offsets.groupBy(*keys).agg(
        *alias_columns(
            intervals="sum(opened)",
            peak="max(carried + high)",
            span="max(last_at) - min(first_at)",
            idle="sum(if(carried + low = 0, time_at_low, 0) + if(carried + net = 0, lull, 0))",
            work="sum(area + double(carried) * (last_at - first_at + lull) + double(net) * lull)",
        )
    )
