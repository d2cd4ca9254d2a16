"""Deadline compliance, alert replays, limit backtests and run completion estimates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    timestamp_micros,
    when,
)

from pipewatch.folders import materialize
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import (
    HOUR,
    ceil_tick,
    deadline_on,
    elapsed_micros,
    elapsed_minutes,
    to_timestamp_column,
    to_local_date,
    micros,
    past_local_cutoff,
    tick_to_timestamp,
    micros_to_minutes,
)
from pipewatch.operators.joins import lookup, bitmap_prefilter
from pipewatch.operators.quantiles import compute_exact_stats
from pipewatch.operators.runs import (
    exclude_backfills,
    first_tick_over_limit,
    limit_reached_at,
    join_run_limits,
    get_latest_run_intervals,
    filter_watched_dags,
)
from pipewatch.operators.tasks import (
    filter_deadline_tasks,
    get_task_sequences,
    compute_task_gaps,
    build_task_slots,
    timed_tasks,
)
from pipewatch.schemas import DAG_KEY, RUN_KEY, TASK_KEY
from pipewatch.settings import (
    DEFAULT_DEADLINE,
    EXPORT_TIME,
    MAX_GAP_MINUTES,
    MONITOR_INTERVAL,
    Deadline,
)
from pipewatch.sources.inputs import Inputs, Source


def _get_run_completion(tasks: DataFrame, deadline: Deadline) -> DataFrame:
    """Return the ``last_end`` of each run's deadline tasks, and whether any is ``unfinished``."""
    return (
        filter_deadline_tasks(tasks, deadline.ignored_tasks)
        .groupBy(*RUN_KEY)
        .agg(
            *alias_columns(
                last_end="max(end_date)", unfinished="bool_or(end_date IS NULL)"
            )
        )
    )


def deadline_compliance(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    deadline: Deadline = DEFAULT_DEADLINE,
) -> DataFrame:
    """Report how many watched runs missed the deadline on each local day, and the maximum delay.

    A day covers the non-backfill runs scheduled between its midnight and its deadline. Runs that
    never finished are also counted separately and excluded from the maximum delay.
    """
    inputs = Inputs(spark, source)
    due_runs = (
        filter_watched_dags(exclude_backfills(inputs.runs), inputs.config)
        .withColumn("day", to_local_date("execution_date", deadline.zone))
        .withColumn("deadline", deadline_on("day", deadline))
        .filter(
            expr("execution_date < deadline")
            & (col("deadline") < to_timestamp_column(as_of))
        )
    )
    return (
        due_runs.join(
            _get_run_completion(inputs.tasks, deadline), list(RUN_KEY), "left"
        )
        .withColumn("delay", elapsed_minutes("deadline", "last_end"))
        .groupBy("day")
        .agg(
            *alias_columns(
                runs="count(*)",
                missed="count_if(unfinished OR delay > 0)",
                never_finished="count_if(unfinished)",
                worst_delay_minutes="max(delay) FILTER (WHERE delay > 0 AND NOT unfinished)",
            )
        )
    )


def hourly_deadline_replay(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    deadline: Deadline = DEFAULT_DEADLINE,
) -> DataFrame:
    """Replay an hourly deadline check, to show which runs would have alerted and how often.

    A run is checked at the start of every UTC hour while it is its DAG's latest run, which may be
    for days. It alerts whenever that hour is past the cutoff and one of its tasks is unfinished.
    """
    inputs = Inputs(spark, source)
    runs = exclude_backfills(inputs.runs).selectExpr(*RUN_KEY, "execution_date")
    completion_tick = when(~col("unfinished"), ceil_tick("last_end", HOUR))
    unfinished_hours = (
        filter_watched_dags(get_latest_run_intervals(runs, HOUR, as_of), inputs.config)
        .join(_get_run_completion(inputs.tasks, deadline), list(RUN_KEY))
        .withColumn("until_tick", least("until_tick", completion_tick))
        .filter("from_tick < until_tick")
        .selectExpr(*RUN_KEY, "explode(sequence(from_tick, until_tick - 1)) AS tick")
        .withColumn("hour", tick_to_timestamp("tick", HOUR))
    )
    return (
        unfinished_hours.filter(past_local_cutoff("hour", deadline))
        .groupBy(*RUN_KEY)
        .agg(
            *alias_columns(
                alerts="count(*)", first_alert_at="min(hour)", last_alert_at="max(hour)"
            )
        )
    )


def runtime_alert_replay(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    interval: timedelta = MONITOR_INTERVAL,
) -> DataFrame:
    """Replay the periodic runtime check, to show when each overrun is reported and how often.

    Once over its limit, a run alerts on every check until it succeeds or a newer run is due. Those
    checks are consecutive, so they are counted from the tick range without exploding it.
    """
    inputs = Inputs(spark, source)
    runs = exclude_backfills(inputs.runs).selectExpr(
        *RUN_KEY,
        "execution_date",
        "if(state = 'success', coalesce(end_date, execution_date), NULL) AS succeeded_at",
    )
    alert_intervals = join_run_limits(
        get_latest_run_intervals(runs, interval, as_of), inputs.config
    ).withColumns(
        {
            "from_tick": greatest("from_tick", first_tick_over_limit(interval)),
            "until_tick": least("until_tick", ceil_tick("succeeded_at", interval)),
        }
    )
    return alert_intervals.filter("from_tick < until_tick").select(
        *RUN_KEY,
        *alias_columns(
            alerts="until_tick - from_tick",
            first_alert_at=tick_to_timestamp("from_tick", interval),
            last_alert_at=tick_to_timestamp(expr("until_tick - 1"), interval),
        ),
    )


def runtime_limit_backtest(
    spark: SparkSession,
    source: Source,
    *,
    limits: tuple[int, ...] = (60, 120, 180),
    runs_per_false_alarm: int = 20,
) -> DataFrame:
    """Backtest candidate runtime limits against each DAG's successful runs, and suggest one.

    The suggestion is the lowest limit exceeded by at most one in ``runs_per_false_alarm`` runs.
    """
    inputs = Inputs(spark, source)
    limits = sorted(set(limits))
    successful_runs = exclude_backfills(inputs.runs).filter(
        "state = 'success' AND end_date IS NOT NULL"
    )
    overrun_exprs = {
        f"over_{limit}": f"count_if(minutes > {limit})" for limit in limits
    }
    counts = (
        successful_runs.withColumn(
            "minutes", elapsed_minutes("execution_date", "end_date")
        )
        .groupBy("dag_id")
        .agg(*alias_columns(runs="count(*)", **overrun_exprs))
    )
    eligible_limits = [
        when(col(f"over_{limit}") * runs_per_false_alarm <= col("runs"), limit)
        for limit in limits
    ]
    return counts.join(inputs.config, "dag_id", "left").select(
        *counts.columns,
        *alias_columns(
            current_limit="nullif(max_execution_minutes, 0)",
            suggested_limit=coalesce(*eligible_limits),
        ),
    )


def gap_limit_backtest(
    spark: SparkSession,
    source: Source,
    *,
    max_gap_minutes: float = MAX_GAP_MINUTES,
    quantile: float = 0.95,
) -> DataFrame:
    """Backtest the start-gap limit against each DAG's successful runs, and suggest a limit.

    ``alerting_runs`` counts the successful runs that would have triggered an alert. The suggestion
    is the given ``quantile`` of each run's longest gap, rounded up to whole minutes.
    """
    inputs = Inputs(spark, source)
    successful_runs = exclude_backfills(inputs.runs).filter("state = 'success'")
    gaps = compute_task_gaps(
        get_task_sequences(successful_runs, inputs.definitions, inputs.tasks)
    )
    longest_gaps = (
        gaps.groupBy(*RUN_KEY)
        .agg(*alias_columns(micros="max(gap_micros)"))
        .drop("run_id")
    )
    longest_gaps = materialize(longest_gaps, "longest-gaps")
    alerting_runs = count_if(micros_to_minutes("micros") > max_gap_minutes).alias(
        "alerting_runs"
    )
    return (
        compute_exact_stats(longest_gaps, DAG_KEY, "micros", usual=quantile)
        .join(longest_gaps.groupBy(*DAG_KEY).agg(alerting_runs), "dag_id")
        .select(
            "dag_id",
            *alias_columns(
                runs="count",
                alerting_runs="alerting_runs",
                max_gap_minutes=micros_to_minutes("max"),
                suggested_limit=greatest(ceil(micros_to_minutes("usual")), lit(1)),
            ),
        )
    )


def run_finish_estimates(
    spark: SparkSession, source: Source, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Estimate when each active run will finish, to warn before its runtime limit is reached.

    A declared task is open until it reaches a terminal state, including while it awaits a retry.
    Open tasks are assumed to run sequentially, each for its median duration, minus the elapsed time
    if it is running. Tasks with no timed instances add no time and are counted in ``untimed_tasks``.
    A run without open tasks is expected to end at ``as_of``. ``will_overrun`` is null without a limit.
    """
    inputs = Inputs(spark, source)
    active_runs = exclude_backfills(inputs.runs).filter("state = 'running'")
    task_slots = build_task_slots(
        active_runs,
        inputs.definitions,
        bitmap_prefilter(inputs.tasks, active_runs, RUN_KEY),
    )
    baselines = compute_exact_stats(
        bitmap_prefilter(timed_tasks(inputs.tasks), active_runs, DAG_KEY),
        TASK_KEY,
        "micros",
        median=0.5,
    )
    elapsed = when(col("state") == "running", elapsed_micros("start_date", as_of))
    clamped_elapsed = greatest(elapsed, lit(0))
    is_open = (
        "(state IN ('success', 'failed', 'skipped', 'upstream_failed')) IS NOT TRUE"
    )
    remaining_work = (
        lookup(task_slots.filter(is_open), baselines, TASK_KEY, "left")
        .groupBy(*RUN_KEY)
        .agg(
            *alias_columns(
                open_tasks="count(*)",
                untimed_tasks="count_if(median IS NULL)",
                remaining=F.sum(greatest(ceil("median") - clamped_elapsed, lit(0))),
            )
        )
    )
    estimates = (
        active_runs.join(remaining_work, list(RUN_KEY), "left")
        .fillna(0, ["open_tasks", "untimed_tasks", "remaining"])
        .withColumn("expected_end", timestamp_micros(micros(as_of) + col("remaining")))
    )
    return join_run_limits(estimates, inputs.config, "left").select(
        *RUN_KEY,
        "open_tasks",
        "untimed_tasks",
        "expected_end",
        "limit_minutes",
        *alias_columns(will_overrun=col("expected_end") > limit_reached_at()),
    )
