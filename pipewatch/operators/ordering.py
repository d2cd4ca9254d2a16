"""Ordered per-key operations that tolerate heavy skew, such as one key with a third of all rows.

Normal-sized keys use a regular window. Hot keys are range-partitioned into equal-sized slices,
which are processed independently and then combined using one or two rows from each slice, so no
task receives all rows of a hot key.

``order_by`` lists the sort columns within each key. Rows with the same key and sort values must be
exact duplicates, and are deduplicated.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pipewatch.folders import materialize
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import elapsed_micros, floor_to_tick, to_micros
from pipewatch.operators.groups import (
    Transformation,
    apply_by_group_size,
    get_shuffle_partitions,
)
from pipewatch.operators.joins import lookup, union_by_name


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    non_key_cols = ", ".join(name for name in df.columns if name not in keys)
    selected_row = expr(
        f"{agg_func}(struct({non_key_cols}), struct({', '.join(order_by)})) AS _picked"
    )
    return df.groupBy(*keys).agg(selected_row).selectExpr(*keys, "_picked.*")


def newest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest record per key, using partial aggregation before the shuffle."""
    return _pick_row_per_key(df, keys, order_by, "max_by")


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest record per key, using partial aggregation before the shuffle."""
    return _pick_row_per_key(df, keys, order_by, "min_by")


def _apply_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    apply_window: Callable[[DataFrame, Sequence[str]], DataFrame],
    merge_slices: Transformation,
) -> DataFrame:
    """Run ``apply_window`` per key, or for hot keys per ``_slice`` followed by ``merge_slices``."""

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        return apply_window(small_df.repartition(*keys).distinct(), keys)

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        num_partitions = get_shuffle_partitions(large_df.sparkSession)
        sliced = (
            large_df.distinct()
            .repartitionByRange(num_partitions, *keys, *order_by)
            .withColumn("_slice", spark_partition_id())
            .repartitionById(num_partitions, "_slice")
        )
        # Materialize because range boundaries are sampled and could change if recomputed.
        return merge_slices(
            materialize(apply_window(sliced, [*keys, "_slice"]), "slices")
        ).drop("_slice")

    return apply_by_group_size(df, keys, process_small_groups, process_large_groups)


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the adjacent rows' ``columns``, null if absent."""

    def build_lag_lead(partition_cols: Sequence[str]) -> dict[str, Column]:
        values = struct(*columns)
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return {"previous": lag(values).over(window), "next": lead(values).over(window)}

    def merge_slices(sliced: DataFrame) -> DataFrame:
        is_boundary = expr("previous IS NULL OR next IS NULL")
        filled = {
            name: coalesce(name, neighbour)
            for name, neighbour in build_lag_lead(keys).items()
        }
        return sliced.filter(~is_boundary).union(
            sliced.filter(is_boundary).withColumns(filled)
        )

    return _apply_ordered(
        df,
        keys,
        order_by,
        lambda part, cols: part.withColumns(build_lag_lead(cols)),
        merge_slices,
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], column: str
) -> DataFrame:
    """Replace ``column`` with its running maximum within each key."""

    def apply_window(part: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return part.withColumn(column, F.max(column).over(cumulative_window))

    def merge_slices(sliced: DataFrame) -> DataFrame:
        slice_window = Window.partitionBy(*keys).orderBy("_slice")
        preceding_max = F.max("_greatest").over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_maxima = sliced.groupBy(*keys, "_slice").agg(
            F.max(column).alias("_greatest")
        )
        joined = lookup(
            sliced,
            slice_maxima.withColumn("_greatest", preceding_max),
            [*keys, "_slice"],
        )
        return joined.withColumn(column, greatest(column, "_greatest")).drop(
            "_greatest"
        )

    return _apply_ordered(df, keys, order_by, apply_window, merge_slices)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
) -> DataFrame:
    """Add an ``event`` struct with the key's latest event at or before each row's time, or null.

    Rows and events are unioned into a single timeline to avoid a many-to-many join.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, event_time)]
    timeline = union_by_name(
        df.selectExpr("*", f"{row_time} AS _at", "true AS _asks"),
        events.withColumn("event", struct(event_time, *payload_cols)).selectExpr(
            *keys, "event", f"{event_time} AS _at", "false AS _asks"
        ),
    )
    # Break ties with a row hash so rows with the same timestamp can span multiple slices.
    timeline = timeline.withColumn("_row", xxhash64(*df.columns))
    forward_filled = running_max(timeline, keys, ["_at", "_asks", "_row"], "event")
    return forward_filled.filter("_asks").drop("_at", "_asks", "_row")


def _merge_adjacent_streaks(
    segments: DataFrame, partition_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent segments with equal values. Input and output use the ``find_streaks`` schema.

    Segments are single rows or streaks at slice boundaries. Only a segment with ``number`` 1 can
    extend the previous segment, since any other follows a streak in its own slice.
    """
    group_window = Window.partitionBy(*partition_cols)
    ordered_window = group_window.orderBy("first")
    value = struct(*value_cols)
    streak_starts = segments.withColumns(
        {
            "_continues": (col("number") == 1)
            & lag(value).over(ordered_window).eqNullSafe(value),
            "_before": F.sum("length").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - col("length"),
            "_all": F.sum("length").over(group_window),
            # Interior segments may be omitted, so prefer the previous segment's ``next`` value.
            "_follower": coalesce(lag("next").over(ordered_window), col("first")),
        }
    ).filter("NOT _continues")
    return streak_starts.withColumns(
        {
            "length": coalesce(lead("_before").over(ordered_window), "_all")
            - col("_before"),
            "next": lead("_follower").over(ordered_window),
            "number": row_number().over(ordered_window).cast("long"),
        }
    ).drop("_continues", "_before", "_all", "_follower")


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per streak of consecutive rows with equal values, using null-safe equality.

    Each streak has its keys and values, a 1-based ``number``, a ``length``, and the sort columns of
    its ``first`` row and of the ``next`` row after it (null for the last streak).
    """

    def apply_window(part: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        sort_key = struct(*order_by)
        segment_cols = alias_columns(
            first=sort_key, next=when(lit(False), sort_key), length="1L", number="1L"
        )
        return _merge_adjacent_streaks(
            part.select(*partition_cols, *value_cols, *segment_cols),
            partition_cols,
            value_cols,
        )

    def merge_slices(sliced: DataFrame) -> DataFrame:
        is_boundary = expr("number = 1 OR next IS NULL")
        boundaries = sliced.filter(is_boundary).withColumn("_local", col("number"))
        merged = (
            _merge_adjacent_streaks(boundaries, keys, value_cols)
            .withColumn("number", col("_local"))
            .drop("_local")
        )
        streaks = sliced.filter(~is_boundary).unionByName(merged)
        # Numbers are consecutive per slice, starting at 2 if its first streak extended an earlier one.
        slice_stats = streaks.groupBy(*keys, "_slice").agg(
            *alias_columns(begun="count(*)", last="max(number)")
        )
        running_count = F.sum("begun").over(Window.partitionBy(*keys).orderBy("_slice"))
        offsets = slice_stats.select(
            *keys, "_slice", (running_count - col("last")).alias("_shift")
        )
        # Use a left join so the optimizer can eliminate it when ``number`` is unused.
        joined = lookup(streaks, offsets, [*keys, "_slice"], "left")
        return joined.withColumn("number", expr("number + _shift")).drop("_shift")

    return _apply_ordered(
        df.selectExpr(*keys, *order_by, *value_cols),
        keys,
        order_by,
        apply_window,
        merge_slices,
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    last: str | None = None,
) -> DataFrame:
    """Add ``session_start``, starting a new session after more than ``gap`` of inactivity.

    Events in the same time slice of length ``gap`` always share a session, so session boundaries
    depend only on each slice's earliest and latest timestamps. For the same reason, an input row
    may represent several pre-aggregated events in one slice, from ``time_col`` to ``last``.
    """
    sliced = events.withColumn("_slice", floor_to_tick(time_col, gap))
    window = Window.partitionBy(*keys).orderBy("_slice")
    idle_micros = elapsed_micros(lag("latest").over(window), "earliest")
    session_starts = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.min(time_col).alias("earliest"), F.max(last or time_col).alias("latest"))
        .withColumn("opens", coalesce(idle_micros > to_micros(gap), lit(True)))
        .withColumn(
            "session_start", expr("max(if(opens, earliest, NULL))").over(window)
        )
        .select(*keys, "_slice", "session_start")
    )
    return lookup(sliced, session_starts, [*keys, "_slice"]).drop("_slice")
