"""Alerts from the change feed. Each is written to the outbox once and never retracted.

The watchlist is reloaded for every micro-batch. Each job returns the outbox alerts of its own types.

Stopping a job only pauses it: ticks that later arrivals could still affect stay open until restart.
``feed_ended`` signals that no more updates will arrive. This is also assumed for a dry run, which
has neither an outbox nor a checkpoint to resume from.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, greatest, lit, unix_date

from pipewatch.functions.times import (
    HOUR,
    ceil_tick,
    deadline_on,
    elapsed_minutes,
    floor_to_tick,
    to_local_date,
    add_duration,
    tick_to_timestamp,
)
from pipewatch.operators import checks
from pipewatch.operators.joins import lookup, union_by_name
from pipewatch.operators.ordering import get_earliest_records
from pipewatch.operators.runs import (
    exclude_backfills,
    first_tick_over_limit,
    join_run_limits,
    filter_unsuccessful_runs,
    filter_watched_dags,
)
from pipewatch.operators.tasks import (
    failed_tasks,
    count_unfinished_by_run,
    unfinished_tasks,
)
from pipewatch.schemas import (
    DAG_KEY,
    DAG_CONFIG,
    FINDINGS,
    INSTANCE_KEY,
    RUN_KEY,
    STATE_UPDATES,
    UPDATE_ORDER,
)
from pipewatch.settings import (
    BASE_URL,
    DEFAULT_DEADLINE,
    FEED_LATENESS,
    DEFAULT_EMAIL_CONFIG,
    MAX_GAP_MINUTES,
    MONITOR_INTERVAL,
    Deadline,
    EmailConfig,
)
from pipewatch.sources.inputs import Inputs, Source, scan
from pipewatch.storage.outbox import Outbox
from pipewatch.streaming.feed import max_over_intervals, overlap, watch_feed
from pipewatch.streaming.memory import ActiveRunSelector, CurrentRunSelector
from pipewatch.streaming.runner import AVAILABLE_NOW, Streaming

# How long the stall check keeps an idle run in active state before it must be read from the archive.
_QUIET_TIME = 6 * HOUR


def _is_feed_complete(feed_ended: bool, outbox: str | None, stream: Streaming) -> bool:
    return feed_ended or not (outbox or stream.checkpoint)


def _get_handover_intervals(tasks_df: DataFrame, end_tick: int) -> DataFrame:
    """Return intervals in which a task has started and a task at the previous index has ended."""
    earliest_end_expr = (
        "struct(-unix_micros(end_date) AS earliness,"
        " end_date AS previous_end, task_id AS previous_task_id)"
    )
    join_keys = [*RUN_KEY, "position"]
    ended_df = tasks_df.selectExpr("*", "task_index AS position").dropna(
        subset=["end_date", "position"]
    )
    started_df = tasks_df.selectExpr("*", "task_index - 1 AS position").filter(
        "start_date IS NOT NULL"
    )
    pairs_df = overlap(
        started_df,
        max_over_intervals(ended_df, join_keys, earliest_end_expr, end_tick),
        join_keys,
    )
    return pairs_df.withColumn(
        "gap_minutes", elapsed_minutes("previous_end", "start_date")
    )


def stream_monitor_alerts(
    spark: SparkSession,
    source: Source,
    *,
    interval: timedelta = MONITOR_INTERVAL,
    lateness: timedelta = FEED_LATENESS,
    max_gap_minutes: float = MAX_GAP_MINUTES,
    base_url: str = BASE_URL,
    outbox: str | None = None,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
    stream: Streaming = AVAILABLE_NOW,
    feed_ended: bool = False,
) -> DataFrame:
    """Run the start-gap, runtime and retry checks on the change feed at every ``interval`` tick.

    A tick is evaluated once the feed has advanced more than ``lateness`` past it, and updates
    delayed by more than that are dropped. The watermark is global, so a run that has stopped
    sending updates is still reported when it overruns. ``raised_at`` is an alert's first tick.
    """
    alert_outbox = Outbox(spark, outbox, mailing)

    def run_checks(states_df: DataFrame, config_df: DataFrame, end_tick: int) -> None:
        tasks_df = states_df.filter("task_id IS NOT NULL")
        runs_df = exclude_backfills(states_df.filter("task_id IS NULL"))
        latest_run_expr = "struct(execution_date, run_id, run_state AS state)"
        unsuccessful_runs_df = filter_unsuccessful_runs(
            max_over_intervals(runs_df, DAG_KEY, latest_run_expr, end_tick)
        )
        over_limit_df = (
            join_run_limits(unsuccessful_runs_df, config_df)
            .withColumn(
                "from_tick", greatest("from_tick", first_tick_over_limit(interval))
            )
            .filter("from_tick < until_tick")
        )
        late_starts_df = checks.find_late_starts(
            _get_handover_intervals(tasks_df, end_tick), max_gap_minutes
        )
        raised_at = tick_to_timestamp("from_tick", interval)
        check_results = (
            overlap(
                late_starts_df,
                unsuccessful_runs_df.drop("execution_date", "state"),
                RUN_KEY,
            ),
            checks.find_overruns(over_limit_df, raised_at),
            checks.find_exhausted_retries(failed_tasks(tasks_df), base_url),
        )
        findings_df = checks.union_findings(
            *(df.withColumn("raised_at", raised_at) for df in check_results)
        )
        alert_outbox.send(
            get_earliest_records(findings_df, FINDINGS.key, ["raised_at"]),
            config_df,
            "raised_at",
            once=True,
        )

    checkpoint = stream.checkpoint_of("monitor_alerts", alert_outbox.table)
    rank_expr = "if(task_id IS NULL AND NOT is_backfill, execution_date, NULL)"
    run_selector = CurrentRunSelector(rank_expr, can_fall=True)
    next_tick = partial(ceil_tick, step=interval)
    feed_complete = _is_feed_complete(feed_ended, outbox, stream)
    watch_feed(
        source,
        stream,
        checkpoint,
        next_tick,
        lateness,
        run_checks,
        run_selector,
        feed_complete,
    )
    alerts_df = alert_outbox.of_types("start_gap", "runtime", "retries_exhausted")
    return alerts_df.selectExpr(*FINDINGS.key, "raised_at")


def stream_deadline_alerts(
    spark: SparkSession,
    source: Source,
    *,
    deadline: Deadline = DEFAULT_DEADLINE,
    lateness: timedelta = FEED_LATENESS,
    outbox: str | None = None,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
    stream: Streaming = AVAILABLE_NOW,
    feed_ended: bool = False,
) -> DataFrame:
    """Alert daily on watched DAGs whose current run has unfinished tasks at the deadline.

    A deadline is evaluated once the feed has advanced more than ``lateness`` past it, and updates
    delayed by more than that are dropped. A hung run is reported again every day.
    """
    alert_outbox = Outbox(spark, outbox, mailing)

    def next_deadline_tick(timestamp: Column) -> Column:
        local_date = to_local_date(timestamp, deadline.zone)
        return unix_date(local_date) + (
            timestamp > deadline_on(local_date, deadline)
        ).cast("long")

    def check_deadlines(
        states_df: DataFrame, config_df: DataFrame, end_tick: int
    ) -> None:
        known_runs_df = states_df.filter("due IS NOT NULL").withColumn(
            "until_tick", lit(end_tick)
        )
        current_runs_df = max_over_intervals(
            known_runs_df, DAG_KEY, "struct(due, run_id)", end_tick
        ).drop("due")
        tasks_df = unfinished_tasks(
            states_df.filter("task_id IS NOT NULL"), deadline.ignored_tasks
        )
        daily_tasks_df = overlap(tasks_df, current_runs_df, RUN_KEY).selectExpr(
            "*", "explode(sequence(int(from_tick), int(until_tick) - 1)) AS tick"
        )
        unfinished_counts_df = count_unfinished_by_run(
            daily_tasks_df, deadline.ignored_tasks, [*RUN_KEY, "tick"]
        )
        deadline_at = deadline_on(date_from_unix_date("tick"), deadline)
        findings_df = checks.find_missed_deadlines(unfinished_counts_df, deadline)
        alert_outbox.send(
            findings_df, config_df, deadline_at, once=True, distinguish=["raised_at"]
        )

    checkpoint = stream.checkpoint_of("deadline_alerts", alert_outbox.table)
    run_selector = CurrentRunSelector("due", can_fall=False)
    feed_complete = _is_feed_complete(feed_ended, outbox, stream)
    watch_feed(
        source,
        stream,
        checkpoint,
        next_deadline_tick,
        lateness,
        check_deadlines,
        run_selector,
        feed_complete,
    )
    return alert_outbox.of_types("deadline").selectExpr(
        "dag_id",
        "raised_at AS deadline_at",
        "run_id",
        "bigint(observed) AS unfinished_tasks",
    )


def stream_stall_alerts(
    spark: SparkSession,
    source: Source,
    *,
    interval: timedelta = MONITOR_INTERVAL,
    lateness: timedelta = FEED_LATENESS,
    max_gap_minutes: float = MAX_GAP_MINUTES,
    outbox: str | None = None,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
    stream: Streaming = AVAILABLE_NOW,
    feed_ended: bool = False,
) -> DataFrame:
    """Alert when a task has not started ``max_gap_minutes`` after the previous listed task ended.

    The start-gap check fires only after the task starts. This check needs no further updates from
    the run, so it also detects a stalled scheduler. In any run of a watched DAG, a task counts as
    waiting if it is missing from the feed, has a null state or is queued. Ticks and ``lateness``
    work as in ``stream_monitor_alerts``.
    """
    alert_outbox = Outbox(spark, outbox, mailing)

    def first_overdue_tick() -> Column:
        return (
            floor_to_tick(
                add_duration("end_date", timedelta(minutes=max_gap_minutes)), interval
            )
            + 1
        )

    def check_stalls(states_df: DataFrame, config_df: DataFrame, end_tick: int) -> None:
        tasks_df = states_df.filter("task_id IS NOT NULL")
        successors_df = Inputs(spark, source).definitions.selectExpr(
            "dag_id",
            "inline(transform(task_ids, (id, n) ->"
            " struct(id AS previous_task_id, get(task_ids, n + 1) AS task_id)))",
        )
        ended_df = (
            tasks_df.filter("end_date IS NOT NULL")
            .withColumn("from_tick", greatest("from_tick", first_overdue_tick()))
            .selectExpr(
                *RUN_KEY,
                "task_id AS previous_task_id",
                "end_date",
                "from_tick",
                "until_tick",
            )
        )
        due_tasks_df = lookup(
            ended_df,
            successors_df.filter("task_id IS NOT NULL"),
            [*DAG_KEY, "previous_task_id"],
        )
        waiting_df = union_by_name(
            tasks_df.groupBy(*INSTANCE_KEY).agg(F.min("from_tick").alias("until_tick")),
            tasks_df.filter("state IS NULL OR state = 'queued'"),
        ).select(*INSTANCE_KEY, "from_tick", "until_tick")
        stalls_df = (
            get_earliest_records(
                overlap(due_tasks_df, waiting_df, INSTANCE_KEY, "left"),
                INSTANCE_KEY,
                ["from_tick"],
            )
            .withColumn("raised_at", tick_to_timestamp("from_tick", interval))
            .withColumn("observed", elapsed_minutes("end_date", "raised_at"))
        )
        findings_df = checks.finding(stalls_df, "stall", threshold=lit(max_gap_minutes))
        alert_outbox.send(findings_df, config_df, "raised_at", once=True)

    def last_active_tick() -> Column:
        return greatest(
            col("from_tick") + _QUIET_TIME // interval, first_overdue_tick()
        )

    checkpoint = stream.checkpoint_of("stall_alerts", alert_outbox.table)
    run_selector = ActiveRunSelector(last_active_tick)
    next_tick = partial(ceil_tick, step=interval)
    feed_complete = _is_feed_complete(feed_ended, outbox, stream)
    watch_feed(
        source,
        stream,
        checkpoint,
        next_tick,
        lateness,
        check_stalls,
        run_selector,
        feed_complete,
    )
    return alert_outbox.of_types("stall").selectExpr(
        *INSTANCE_KEY, "previous_task_id", "raised_at", "observed AS waiting_minutes"
    )


def stream_retry_alerts(
    spark: SparkSession,
    source: Source,
    *,
    base_url: str = BASE_URL,
    outbox: str | None = None,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
    stream: Streaming = AVAILABLE_NOW,
) -> DataFrame:
    """Alert immediately, with a log link, when a watched task fails with no retries left.

    Updates are processed however late they arrive, and a later success does not retract the alert.
    """
    alert_outbox = Outbox(spark, outbox, mailing)

    def send_alerts(batch_df: DataFrame, _: int) -> None:
        config_df = scan(spark, source, DAG_CONFIG)
        findings_df = filter_watched_dags(
            get_earliest_records(
                batch_df, [*INSTANCE_KEY, "execution_date"], UPDATE_ORDER
            ),
            config_df,
        )
        alert_outbox.send(
            findings_df,
            config_df,
            "received_at",
            once=True,
            distinguish=["execution_date"],
        )

    updates_df = stream.read(spark, source, STATE_UPDATES).filter("task_id IS NOT NULL")
    exhausted_df = checks.find_exhausted_retries(failed_tasks(updates_df), base_url)
    stream.run(
        exhausted_df,
        send_alerts,
        stream.checkpoint_of("retry_alerts", alert_outbox.table),
    )
    alerts_df = alert_outbox.of_types("retries_exhausted")
    return alerts_df.selectExpr(*INSTANCE_KEY, "execution_date", "detail AS log_url")
