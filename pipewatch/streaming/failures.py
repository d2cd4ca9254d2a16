"""Streaming aggregations of failed task attempts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    window,
)

from pipewatch.folders import cached
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import (
    floor_to_tick,
    to_micros,
    micros,
    add_duration,
    tick_to_timestamp,
    to_utc_date,
)
from pipewatch.operators.joins import (
    lookup,
    prefiltered_semi_join,
    bitmap_prefilter,
    union_by_name,
)
from pipewatch.operators.ordering import sessionize
from pipewatch.operators.tasks import deduplicate_failures
from pipewatch.schemas import (
    DAG_KEY,
    DATE,
    DOUBLE,
    LONG,
    STATE_UPDATES,
    STRING,
    TASK_FAILURES,
    TIMESTAMP,
    Relation,
)
from pipewatch.settings import FEED_LATENESS
from pipewatch.sources.inputs import Source
from pipewatch.storage.tables import open_table
from pipewatch.storage.upsert import KeyedTable, latest_value_aggs
from pipewatch.streaming.feed import drop_late_updates
from pipewatch.streaming.runner import AVAILABLE_NOW, Streaming

FAILURE_WINDOWS = Relation(
    "failure_windows",
    dict(window_start=TIMESTAMP, succeeded=LONG, failed=LONG, retried=LONG, day=DATE),
    key=("window_start",),
    partition="day",
)

ATTEMPT_OUTCOMES = Relation(
    "attempt_outcomes",
    dict(update_id=LONG, state=STRING, observed_at=TIMESTAMP, day=DATE),
    key=("update_id", "observed_at", "day"),
    partition="day",
)

FAILURE_RECORDS = Relation(
    "failure_records",
    dict(**TASK_FAILURES.columns, slot=LONG, day=DATE),
    key=(*TASK_FAILURES.key, "slot", "day"),
    partition="day",
)

FAILURE_BURSTS = Relation(
    "failure_bursts",
    dict(
        dag_id=STRING,
        slot=LONG,
        burst_start=TIMESTAMP,
        burst_end=TIMESTAMP,
        failures=LONG,
        tasks=LONG,
        lost_seconds=DOUBLE,
        day=DATE,
    ),
    key=("dag_id", "slot"),
    partition="day",
)


def stream_failure_windows(
    spark: SparkSession,
    source: Source,
    *,
    window_duration: timedelta = timedelta(minutes=15),
    slide_duration: timedelta = timedelta(minutes=5),
    lateness: timedelta = FEED_LATENESS,
    table: str | None = None,
    stream: Streaming = AVAILABLE_NOW,
) -> DataFrame:
    """Track the task attempt failure rate across all DAGs in sliding windows.

    Updates delayed by more than ``lateness`` are dropped. The rest are counted exactly once,
    regardless of file arrival order: they are stored, and each batch recomputes the windows it
    affects. A watermark would drop the updates in a delayed file. Returns the stored windows.
    """
    outcome_states = {
        "succeeded": "success",
        "failed": "failed",
        "retried": "up_for_retry",
    }
    count_aggs = alias_columns(
        **{
            name: f"count_if(state = '{state}')"
            for name, state in outcome_states.items()
        }
    )
    # A window's counts never decrease, so the maximum is the latest value.
    merge_aggs = alias_columns(**{name: f"max({name})" for name in outcome_states})
    windows_table = KeyedTable(open_table(spark, FAILURE_WINDOWS, table), merge_aggs)
    outcomes_table = open_table(
        spark,
        ATTEMPT_OUTCOMES,
        (windows_table.table.folder / "_state" / "outcomes").path,
    )

    def assign_windows(df: DataFrame) -> DataFrame:
        durations = (
            f"{duration.total_seconds()} seconds"
            for duration in (window_duration, slide_duration)
        )
        return df.withColumn("window_start", window("observed_at", *durations)["start"])

    def update_window_counts(batch_df: DataFrame, _: int) -> None:
        deduped_df = batch_df.dropDuplicates(["update_id"]).withColumn(
            "day", to_utc_date("observed_at")
        )
        outcomes_table.append_new(deduped_df)
        min_micros, max_micros = batch_df.agg(
            micros(F.min("observed_at")), micros(F.max("observed_at"))
        ).first()
        if min_micros is None:
            return
        window_micros = to_micros(window_duration)
        time_bounds = (
            timestamp_micros(lit(bound))
            for bound in (min_micros - window_micros, max_micros + window_micros)
        )
        date_range = sequence(
            *(
                to_utc_date(add_duration("observed_at", sign * window_duration))
                for sign in (-1, 1)
            )
        )
        partitions = outcomes_table.partitions_of(
            batch_df.select(explode(date_range).alias("day"))
        )
        outcomes_df = outcomes_table.read_partitions(partitions).filter(
            col("observed_at").between(*time_bounds)
        )
        # Boundary windows get only partial counts, so the max merge keeps their stored counts.
        counts_df = assign_windows(outcomes_df).groupBy("window_start").agg(*count_aggs)
        windows_table.upsert(counts_df.withColumn("day", to_utc_date("window_start")))

    attempts_df = drop_late_updates(
        stream.read(spark, source, STATE_UPDATES), lateness
    ).filter(col("task_id").isNotNull() & col("state").isin(*outcome_states.values()))
    checkpoint = stream.checkpoint_of("failure_windows", windows_table.table)
    stream.run(
        attempts_df.select("update_id", "state", "observed_at"),
        update_window_counts,
        checkpoint,
    )
    return windows_table.read().selectExpr(
        "window_start",
        *outcome_states,
        "(failed + retried) / (succeeded + failed + retried) failure_share",
    )


class _BurstSessionizer:
    """Sessionizes failures into bursts that arbitrarily late records can extend or merge.

    Time is bucketed into slots the length of the session gap, so a slot belongs to at most one
    burst per DAG. A burst is keyed by its first slot. If its start moves to an earlier slot, the old
    row also gets the new totals and is filtered out on read. Bursts only grow, so the version with
    the most failures is the latest, and no row ever has to be deleted.
    """

    TOTALS = ("burst_start", "burst_end", "failures", "tasks", "lost_seconds")

    def __init__(self, spark: SparkSession, location: str | None, gap: timedelta):
        merge_aggs = latest_value_aggs(self.TOTALS, order=["failures"])
        self.gap = gap
        self.stored = KeyedTable(
            open_table(spark, FAILURE_BURSTS, location), merge_aggs
        )
        state_dir = self.stored.table.folder / "_state"
        self.records = open_table(spark, FAILURE_RECORDS, (state_dir / "records").path)

    def read(self, pushdown_filter: Column | None = None) -> DataFrame:
        return self.stored.read(pushdown_filter).filter(
            col("slot") == self._slot("burst_start")
        )

    def absorb(self, batch_df: DataFrame, _: int) -> None:
        """Store a batch's new records and recompute only the bursts they could affect."""
        deduped_df = deduplicate_failures(batch_df).withColumn(
            "slot", self._slot("failed_at")
        )
        self.records.append_new(self._dated(deduped_df))
        if self.stored.table.is_empty():
            totals_df = self._totals(self.records.read())
            self.stored.upsert(
                self._dated(totals_df.withColumn("slot", self._slot("burst_start")))
            )
        else:
            self._recompute_near(deduped_df.selectExpr(*FAILURE_BURSTS.key).distinct())

    def _recompute_near(self, slots_df: DataFrame) -> None:
        key_cols = list(FAILURE_BURSTS.key)
        candidate_slots_df = slots_df.selectExpr(
            "dag_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
        )
        start_slot, end_slot = slots_df.agg(
            F.min("slot") - 1, F.max("slot") + 2
        ).first()
        if start_slot is None:
            return
        start, end = (
            tick_to_timestamp(lit(slot).cast("long"), self.gap)
            for slot in (start_slot, end_slot)
        )
        overlaps_range = (col("burst_end") >= start) & (col("burst_start") < end)
        bursts_df = self.read(overlaps_range).select(
            "dag_id", "burst_start", "burst_end"
        )
        affected_bursts_df = (
            prefiltered_semi_join(
                self._per_slot(bursts_df), candidate_slots_df, key_cols
            )
            .drop("slot")
            .distinct()
        )
        affected_slots_df = (
            union_by_name(slots_df, self._per_slot(affected_bursts_df))
            .groupBy(*key_cols)
            .agg(bool_or(col("slot") == self._slot("burst_start")).alias("has_row"))
        )
        with cached(affected_slots_df):
            records_df = self.records.read_partitions(
                self.records.partitions_of(self._dated(affected_slots_df))
            )
            totals_df = self._per_slot(
                self._totals(records_df, affected_slots_df)
            ).join(affected_slots_df, key_cols)
            should_upsert = col("has_row") | (col("slot") == self._slot("burst_start"))
            self.stored.upsert(self._dated(totals_df.filter(should_upsert)))

    def _totals(
        self, records_df: DataFrame, slots_df: DataFrame | None = None
    ) -> DataFrame:
        """Compute burst totals, pre-aggregating by slot and task to avoid shuffling long bursts."""
        slot_aggs = alias_columns(
            first="min(failed_at)",
            last="max(failed_at)",
            rows="count(*)",
            lost="sum(duration)",
        )
        candidates_df = (
            records_df
            if slots_df is None
            else bitmap_prefilter(records_df, slots_df, FAILURE_BURSTS.key)
        )
        slot_totals_df = candidates_df.groupBy(*FAILURE_BURSTS.key, "task_id").agg(
            *slot_aggs
        )
        if slots_df is not None:
            slot_totals_df = lookup(
                slot_totals_df, slots_df, FAILURE_BURSTS.key, "left_semi"
            )
        return (
            sessionize(slot_totals_df, DAG_KEY, "first", self.gap, last="last")
            .groupBy("dag_id", col("session_start").alias("burst_start"))
            .agg(
                *alias_columns(
                    burst_end="max(last)",
                    failures="sum(rows)",
                    tasks="count(DISTINCT task_id)",
                    lost_seconds="coalesce(sum(lost), 0)",
                )
            )
        )

    def _slot(self, timestamp_col: str) -> Column:
        return floor_to_tick(timestamp_col, self.gap)

    def _per_slot(self, bursts_df: DataFrame) -> DataFrame:
        slots = sequence(self._slot("burst_start"), self._slot("burst_end"))
        return bursts_df.withColumn("slot", explode(slots))

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", to_utc_date(tick_to_timestamp("slot", self.gap)))


def stream_failure_bursts(
    spark: SparkSession,
    source: Source,
    *,
    gap: timedelta = timedelta(minutes=30),
    table: str | None = None,
    stream: Streaming = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally group each DAG's failed attempts into bursts, for one notification per burst.

    Consecutive failures at most ``gap`` apart share a burst. Each record counts once, however late,
    and may merge two bursts; Spark's session windows would drop records behind the watermark.
    """
    sessionizer = _BurstSessionizer(spark, table, gap)
    checkpoint = stream.checkpoint_of("failure_bursts", sessionizer.stored.table)
    stream.run(
        stream.read(spark, source, TASK_FAILURES), sessionizer.absorb, checkpoint
    )
    return sessionizer.read().drop("slot", "day")
