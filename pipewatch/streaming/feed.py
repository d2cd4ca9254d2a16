"""Evaluate checks on the change feed at fixed times, as if a monitor were polling the scheduler.

Evaluation times are numbered as ticks. A *state interval* is the latest update of a run or task,
together with the ticks for which it is valid: ``from_tick`` (inclusive) to ``until_tick``
(exclusive). A check is an ordinary DataFrame query over state intervals. It evaluates all ticks of
a micro-batch at once, including those at which a DAG sent no updates.

State that a check is likely to need again is carried between batches as a table, and the rest is
archived (see ``memory``). Keyed state per DAG would need less code, but would cause skew by routing
all updates of a busy DAG through one task.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
)

from pipewatch.folders import Folder, OwnFolder
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import add_duration
from pipewatch.operators.joins import lookup, bitmap_prefilter
from pipewatch.operators.runs import filter_watched_dags
from pipewatch.schemas import (
    DAG_KEY,
    DAG_CONFIG,
    INSTANCE_KEY,
    STATE_UPDATES,
    UPDATE_ORDER,
)
from pipewatch.sources.inputs import Source, scan
from pipewatch.streaming.memory import StateArchive, RunSelector
from pipewatch.streaming.runner import Streaming

_CLOCK = "_CLOCK"

# Receives the state intervals clipped to a tick range, the watchlist, and the exclusive end tick.
CheckCallback = Callable[[DataFrame, DataFrame, int], object]


def watch_feed(
    source: Source,
    stream: Streaming,
    checkpoint: Folder,
    next_tick: Callable[[Column], Column],
    lateness: timedelta,
    check: CheckCallback,
    run_selector: RunSelector,
    feed_ended: bool,
) -> None:
    """Stream the watched DAGs' updates and run ``check`` on each tick once the watermark passes it.

    ``next_tick`` returns the first tick at or after a timestamp. After a failure, ``check`` may
    receive the same ticks again. Updates should arrive in ``received_at`` order; an out-of-order
    update still takes effect, but only from the first tick that is still open.

    Stopping only pauses the stream, unless ``feed_ended`` is set. In that case, ticks that are only
    waiting for later arrivals are evaluated as well.
    """
    archive = StateArchive(checkpoint / "retired", run_selector)
    sink = _FeedSink(
        source, checkpoint / "standings", next_tick, lateness, check, archive
    )
    stream.run(stream.read(checkpoint.spark, source, STATE_UPDATES), sink, checkpoint)
    if feed_ended:
        sink.finish()


def drop_late_updates(updates_df: DataFrame, lateness: timedelta) -> DataFrame:
    """Keep only updates received at most ``lateness`` after they were observed."""
    return updates_df.filter(
        col("received_at") <= add_duration("observed_at", lateness)
    )


def max_over_intervals(
    intervals_df: DataFrame, keys: Sequence[str], value_expr: str, end_tick: int
) -> DataFrame:
    """Return non-overlapping intervals per key with the maximum active ``value_expr``, a SQL struct.

    Intervals that extend to ``end_tick`` use a running maximum; only shorter ones are exploded into
    individual ticks. Both are aggregated to one row per key and tick before the window is applied.
    """
    values_df = intervals_df.selectExpr(
        "*", f"{value_expr} AS value", f"until_tick >= {end_tick} AS lasts"
    )
    candidates_df = (
        values_df.withColumn(
            "from_tick",
            expr("explode(sequence(from_tick, if(lasts, from_tick, until_tick)))"),
        )
        .groupBy(*keys, "from_tick")
        .agg(
            *alias_columns(
                lasting="max(value) FILTER (WHERE lasts)",
                passing="max(value) FILTER (WHERE NOT lasts AND from_tick < until_tick)",
            )
        )
    )
    tick_window = Window.partitionBy(*keys).orderBy("from_tick")
    return (
        candidates_df.withColumn(
            "value", greatest(F.max("lasting").over(tick_window), "passing")
        )
        .withColumn("same", lag("value").over(tick_window).eqNullSafe(col("value")))
        .filter("NOT same")
        .withColumn("until_tick", lead("from_tick", default=end_tick).over(tick_window))
        .filter("value IS NOT NULL")
        .selectExpr(*keys, "value.*", "from_tick", "until_tick")
    )


def overlap(
    intervals_df: DataFrame,
    timeline_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Intersect intervals with a timeline that has at most one interval per key and tick.

    With ``how="left"``, intervals whose key is missing from the timeline keep their bounds.
    """
    right_df = timeline_df.withColumnsRenamed(
        {"from_tick": "_from", "until_tick": "_until"}
    )
    overlap_bounds = {
        "from_tick": greatest("from_tick", "_from"),
        "until_tick": least("until_tick", "_until"),
    }
    joined_df = (
        lookup(intervals_df, right_df, keys, how)
        .withColumns(overlap_bounds)
        .filter("from_tick < until_tick")
    )
    return joined_df.drop("_from", "_until")


@dataclass(frozen=True)
class _Watermark:
    """The first tick that on-time updates can still change, in event time and in ingestion time."""

    observed: int
    received: int

    @property
    def first_open_tick(self) -> int:
        """Return the lower watermark, so a single future-dated update cannot close any ticks."""
        return min(self.observed, self.received)


@dataclass
class _FeedSink:
    """Micro-batch sink for ``watch_feed``. Stores one snapshot of state intervals per batch."""

    source: Source
    folder: Folder
    next_tick: Callable[[Column], Column]
    lateness: timedelta
    check: CheckCallback
    archive: StateArchive
    _own_snapshot: OwnFolder | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        prefix = f"{batch_id:012d}"
        snapshot_name, previous_watermark = self._last_snapshot()
        if snapshot_name.startswith(prefix):
            return
        observation = Observation()
        updates_df = self._usable(batch.observe(observation, *self._open_ticks()))
        first_tick = None
        if previous_watermark:
            first_tick = previous_watermark.first_open_tick
            previous_states_df = self.archive.carry(
                self._read(snapshot_name), self._usable(batch), first_tick
            )
            updates_df = updates_df.unionByName(previous_states_df)
        snapshot = OwnFolder(self.folder, prefix)
        states_df = snapshot.save(
            filter_watched_dags(_compact_updates(updates_df), self._watchlist())
        )
        watermark = self._advance(previous_watermark, observation, batch)
        if watermark is None:
            snapshot.remove()
            return
        self._settle(states_df, first_tick, watermark.first_open_tick)
        snapshot.mark(_CLOCK, json.dumps(asdict(watermark)))

        if self._own_snapshot:
            self._own_snapshot.remove()
        self._own_snapshot = snapshot

    def finish(self) -> None:
        """Evaluate the ticks that were only waiting for later arrivals, once the feed has ended."""
        snapshot_name, watermark = self._last_snapshot()
        if watermark and watermark.first_open_tick < watermark.observed:
            self._settle(
                self._read(snapshot_name), watermark.first_open_tick, watermark.observed
            )

    def _last_snapshot(self) -> tuple[str, _Watermark | None]:
        for name in reversed(self.folder.names()):
            snapshot = self.folder / name
            if _CLOCK in snapshot.names():
                return name, _Watermark(**json.loads(snapshot.read_mark(_CLOCK)))
        return "", None

    def _watchlist(self) -> DataFrame:
        return scan(self.folder.spark, self.source, DAG_CONFIG)

    def _read(self, snapshot_name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / snapshot_name).path)

    def _usable(self, batch: DataFrame) -> DataFrame:
        """Return on-time updates, dropping nearly all those of unwatched DAGs at scan time."""
        return bitmap_prefilter(
            drop_late_updates(batch, self.lateness), self._watchlist(), DAG_KEY
        ).withColumns(
            {
                "from_tick": self.next_tick(col("observed_at")),
                "due": expr("if(is_backfill, NULL, execution_date)"),
            }
        )

    def _open_ticks(self) -> list[Column]:
        """Build the watermark aggregates. Late updates and unwatched DAGs also advance it."""
        return [
            self.next_tick(add_duration(F.max(name), -self.lateness)).alias(name)
            for name in ("observed_at", "received_at")
        ]

    def _advance(
        self, watermark: _Watermark | None, observation: Observation, batch: DataFrame
    ) -> _Watermark | None:
        try:
            observed_tick, received_tick = (
                observation.get["observed_at"],
                observation.get["received_at"],
            )
        except Py4JJavaError:
            # Spark discards the observed metrics of a plan whose result turns out to be empty.
            observed_tick, received_tick = batch.agg(*self._open_ticks()).first()
        if observed_tick is None:
            return None
        if watermark is None:
            return _Watermark(observed_tick, received_tick)
        return _Watermark(
            max(observed_tick, watermark.observed),
            max(received_tick, watermark.received),
        )

    def _settle(
        self, states_df: DataFrame, first_tick: int | None, end_tick: int
    ) -> None:
        if first_tick == end_tick:
            return
        clipped_bounds = {
            "from_tick": greatest("from_tick", lit(first_tick)),
            "until_tick": least("until_tick", lit(end_tick)),
        }
        clipped_df = states_df.withColumns(clipped_bounds).filter(
            "from_tick < until_tick"
        )
        self.check(clipped_df, self._watchlist(), end_tick)


def _compact_updates(updates_df: DataFrame) -> DataFrame:
    """Keep the latest update per run or task and tick, so the window size is bounded by time.

    ``due`` is the running maximum execution date of the run or task, excluding backfills.
    """
    value_cols = [name for name in STATE_UPDATES.columns if name not in INSTANCE_KEY]
    tick_window = Window.partitionBy(*INSTANCE_KEY).orderBy("from_tick")
    return (
        updates_df.groupBy(*INSTANCE_KEY, "from_tick")
        .agg(
            *alias_columns(
                newest=max_by(struct(*value_cols), struct(*UPDATE_ORDER)),
                due="max(due)",
            )
        )
        .select(
            *INSTANCE_KEY,
            "newest.*",
            "from_tick",
            *alias_columns(
                until_tick=lead("from_tick").over(tick_window),
                due=F.max("due").over(tick_window),
            ),
        )
    )
