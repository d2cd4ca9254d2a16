"""Event throttling: emit at most one event per key in each cooldown period."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_set,
    element_at,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from pipewatch.folders import materialize
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import floor_to_tick, micros, add_duration
from pipewatch.operators.groups import apply_by_group_size
from pipewatch.operators.joins import lookup
from pipewatch.operators.ordering import as_of_join


def throttle(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str], cooldown: timedelta
) -> DataFrame:
    """Return the key and sort columns of emitted events, with the count ``suppressed`` after each.

    ``order_by`` must start with the event time. Events are deduplicated on ``keys`` and ``order_by``.
    A key's first event is emitted and starts a cooldown, as does the first event after each cooldown.
    Because each period depends on the previous one, small groups are scanned sequentially within a
    single row. Large groups use a distributed algorithm.
    """
    return apply_by_group_size(
        events.selectExpr(*keys, *order_by),
        keys,
        whole=lambda small_groups: _throttle_in_memory(
            small_groups, keys, order_by, cooldown
        ),
        split=lambda large_groups: _throttle_distributed(
            large_groups, keys, order_by, cooldown
        ),
        balance=False,
    ).selectExpr(*keys, "passed.*", "suppressed")


def _throttle_in_memory(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str], cooldown: timedelta
) -> DataFrame:
    """Throttle each key by reducing its sorted event array to the indices of the events to emit."""
    sorted_events = col("events")
    time_col = order_by[0]

    def append_if_emitted(acc: Column, index: Column) -> Column:
        cooldown_end = add_duration(
            sorted_events[element_at(acc, -1)][time_col], cooldown
        )
        should_emit = sorted_events[index][time_col] >= cooldown_end
        return when(should_emit, array_append(acc, index)).otherwise(acc)

    def build_period(start: Column, end: Column) -> Column:
        return struct(
            *alias_columns(
                passed=sorted_events[start], suppressed=(end - start - 1).cast("long")
            )
        )

    def build_periods(starts: Column) -> Column:
        ends = F.slice(array_append(starts, size(sorted_events)), 2, size(starts))
        return zip_with(starts, ends, build_period)

    events_agg = sort_array(collect_set(struct(*order_by))).alias("events")
    indices = sequence(lit(0), size(sorted_events) - 1)
    periods = aggregate(indices, lit([0]), append_if_emitted, build_periods)
    return events.groupBy(*keys).agg(events_agg).select(*keys, inline(periods))


def _throttle_distributed(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str], cooldown: timedelta
) -> DataFrame:
    """Find the cooldown periods, then assign events to them with a bucketed range join."""
    events = materialize(events.distinct(), "throttled-events")
    event_time = col(order_by[0])
    starts = _find_period_starts(
        events.select(*keys, event_time.alias("at")).distinct(), keys, cooldown
    )
    # Buckets are one cooldown long: at most two buckets per period and two periods per bucket.
    first_bucket = floor_to_tick("at", cooldown)
    periods = starts.withColumn(
        "_slice", explode(array(first_bucket, first_bucket + 1))
    )
    return (
        lookup(
            events.withColumn("_slice", floor_to_tick(event_time, cooldown)),
            periods,
            [*keys, "_slice"],
        )
        .filter((event_time >= col("at")) & (event_time < add_duration("at", cooldown)))
        .groupBy(*keys, "at")
        .agg(*alias_columns(passed=F.min(struct(*order_by)), suppressed="count(*) - 1"))
        .drop("at")
    )


def _find_period_starts(
    event_times: DataFrame, keys: Sequence[str], cooldown: timedelta
) -> DataFrame:
    """Find each key's chain of period starts by pointer doubling, in log2(chain length) iterations.

    Each timestamp points to the one that would start the next period. Each iteration follows the
    pointers from all known starts, doubling both the number of starts and the pointer distance.
    Chains merge quickly, and non-start timestamps with no incoming pointer are pruned.
    """

    def reverse_time_key(timestamp: Column | str) -> Column:
        """Negate a timestamp so a backward as-of join finds the first event at or after it."""
        return (-micros(timestamp)).alias("countdown")

    period_ends = event_times.select(
        "*", reverse_time_key(add_duration("at", cooldown))
    )
    successors = as_of_join(
        period_ends,
        event_times.select("*", reverse_time_key("at")),
        keys,
        "countdown",
        "countdown",
    )
    first_times = event_times.groupBy(*keys).agg(*alias_columns(first="min(at)"))
    pointers = lookup(successors, first_times, keys).selectExpr(
        *keys, "at", "event.at AS target", "at = first AS is_start"
    )
    while True:
        pointers = materialize(pointers, "throttle-pointers")
        edges = pointers.filter("target IS NOT NULL")
        if edges.filter("is_start").isEmpty():
            return pointers.filter("is_start").selectExpr(*keys, "at")
        incoming = edges.groupBy(*keys, col("target").alias("at")).agg(
            *alias_columns(from_start="bool_or(is_start)")
        )
        candidates = pointers.join(incoming, [*keys, "at"], "left").filter(
            "is_start OR from_start IS NOT NULL"
        )
        next_hops = edges.selectExpr(*keys, "at AS target", "target AS beyond")
        pointers = lookup(candidates, next_hops, [*keys, "target"], "left").selectExpr(
            *keys, "at", "beyond AS target", "is_start OR from_start AS is_start"
        )
