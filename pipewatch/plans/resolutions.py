"""Job that detects and closes resolved alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pipewatch.folders import materialize, create_scratch_folder
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.times import (
    to_timestamp_column,
    micros,
    add_duration,
    to_utc_date,
)
from pipewatch.operators.joins import (
    lookup,
    prefiltered_semi_join,
    bitmap_prefilter,
    union_by_name,
)
from pipewatch.operators.ordering import as_of_join, get_earliest_records
from pipewatch.operators.runs import exclude_backfills, find_superseded_runs
from pipewatch.operators.tasks import (
    filter_failed_jobs,
    get_latest_failures,
    filter_tasks_by_runs,
    unfinished_tasks,
)
from pipewatch.plans.alerts import render_alerts
from pipewatch.schemas import (
    DAG_KEY,
    DATE,
    FINDINGS,
    INSTANCE_KEY,
    RUN_KEY,
    STRING,
    TASK_KEY,
    TIMESTAMP,
    Relation,
)
from pipewatch.settings import DEFAULT_DEADLINE, EXPORT_TIME, Deadline
from pipewatch.sources.inputs import Inputs, Source
from pipewatch.storage.outbox import Outbox
from pipewatch.storage.tables import open_table

ALERT_CLOSINGS = Relation(
    "alert_closings",
    dict(alert_id=STRING, resolution=STRING, resolved_at=TIMESTAMP, day=DATE),
    key=("alert_id",),
    partition="day",
)

_RUN_ALERT_TYPES = ("runtime", "start_gap", "deadline")
_TASK_ALERT_TYPES = ("retries_exhausted", "job_failure")


def alert_resolutions(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    deadline: Deadline = DEFAULT_DEADLINE,
    outbox: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Determine the resolution status and time of each outbox alert, and close the resolved ones.

    Uses the snapshot exported at ``as_of`` and the subsequent change feed. A run alert is
    ``recovered`` when the run succeeds or, for deadline alerts, when all unfinished tasks end. It is
    ``superseded`` if a newer non-backfill run appears first. A task failure alert is ``recovered``
    when that task next succeeds in any run. All other alerts remain ``open``.

    Resolutions are appended to ``table`` and are final; the outbox is not modified. A dry run (no
    ``outbox``) uses the alerts raised by all checks at ``as_of``.
    """
    if outbox is None:
        outbox = create_scratch_folder(spark, "outbox").path
        render_alerts(spark, source, as_of=as_of, deadline=deadline, outbox=outbox)
    inputs = Inputs(spark, source)
    resolution_table = open_table(spark, ALERT_CLOSINGS, table)
    posted = Outbox(spark, outbox).of_types(*_RUN_ALERT_TYPES, *_TASK_ALERT_TYPES)
    posted = posted.select("alert_id", *FINDINGS.key).distinct()
    open_alerts = materialize(
        posted.join(resolution_table.read(), "alert_id", "left_anti"), "open-alerts"
    )

    updates = inputs.updates.filter(col("observed_at") > to_timestamp_column(as_of))
    run_alerts = open_alerts.filter(col("alert_type").isin(*_RUN_ALERT_TYPES))
    recoveries = union_by_name(
        _resolve_by_run_success(run_alerts.filter("alert_type <> 'deadline'"), updates),
        _resolve_by_task_completion(
            run_alerts.filter("alert_type = 'deadline'"), updates, inputs, deadline
        ),
        _resolve_by_task_success(open_alerts, updates, inputs),
    )
    events = union_by_name(
        recoveries.withColumn("resolution", lit("recovered")),
        _resolve_by_newer_run(run_alerts, updates, inputs).withColumn(
            "resolution", lit("superseded")
        ),
    )
    # On timestamp ties, "recovered" takes precedence because it sorts before "superseded".
    resolutions = get_earliest_records(
        events, ["alert_id"], ["resolved_at", "resolution"]
    )
    resolution_table.append(resolutions.withColumn("day", to_utc_date("resolved_at")))
    return posted.join(resolution_table.read(), "alert_id", "left").selectExpr(
        *FINDINGS.key, "coalesce(resolution, 'open') AS resolution", "resolved_at"
    )


def _get_resolution_times(updates: DataFrame, *keys: str) -> DataFrame:
    return updates.groupBy(*keys).agg(*alias_columns(resolved_at="min(observed_at)"))


def _dated(alerts: DataFrame, resolved_runs: DataFrame) -> DataFrame:
    return lookup(alerts, resolved_runs, RUN_KEY).select("alert_id", "resolved_at")


def _resolve_by_run_success(alerts: DataFrame, updates: DataFrame) -> DataFrame:
    successes = updates.filter("task_id IS NULL AND run_state = 'success'")
    return _dated(alerts, _get_resolution_times(successes, *RUN_KEY))


def _resolve_by_task_completion(
    alerts: DataFrame, updates: DataFrame, inputs: Inputs, deadline: Deadline
) -> DataFrame:
    unfinished = unfinished_tasks(
        filter_tasks_by_runs(inputs.tasks, alerts), deadline.ignored_tasks
    )
    completions = _get_resolution_times(
        bitmap_prefilter(updates.filter("end_date IS NOT NULL"), alerts, RUN_KEY),
        *INSTANCE_KEY,
    )
    tasks_by_run = unfinished.join(completions, list(INSTANCE_KEY), "left").groupBy(
        *RUN_KEY
    )
    agg_exprs = alias_columns(
        resolved_at="max(resolved_at)", all_ended="count(resolved_at) = count(*)"
    )
    return _dated(alerts, tasks_by_run.agg(*agg_exprs).filter("all_ended"))


def _resolve_by_newer_run(
    alerts: DataFrame, updates: DataFrame, inputs: Inputs
) -> DataFrame:
    non_backfill_updates = bitmap_prefilter(exclude_backfills(updates), alerts, DAG_KEY)
    superseded = find_superseded_runs(
        prefiltered_semi_join(inputs.runs, alerts, RUN_KEY), non_backfill_updates
    )
    return _dated(alerts, superseded.withColumnRenamed("superseded_at", "resolved_at"))


def _resolve_by_task_success(
    alerts: DataFrame, updates: DataFrame, inputs: Inputs
) -> DataFrame:
    """Resolve each failure alert at the task's next success.

    Uses an as-of join on negated timestamps to avoid joining every failure to every success.
    """
    failures = union_by_name(
        get_latest_failures(inputs.failures).selectExpr(
            "'retries_exhausted' AS alert_type", "*"
        ),
        filter_failed_jobs(inputs.job_results)
        .selectExpr(
            "'job_failure' AS alert_type", *INSTANCE_KEY, "finished_at AS failed_at"
        )
        .distinct(),
    )
    min_success_time = add_duration("failed_at", timedelta.resolution)
    failure_alerts = alerts.join(failures, list(FINDINGS.key)).withColumn(
        "back", -micros(min_success_time)
    )
    successes = union_by_name(
        updates.filter("state = 'success'").select(
            *TASK_KEY, *alias_columns(back=-micros("observed_at"))
        ),
        inputs.tasks.filter("state = 'success'").select(
            *TASK_KEY, *alias_columns(back=-micros("end_date"))
        ),
    )
    successes = bitmap_prefilter(successes.dropna(), alerts, TASK_KEY)
    joined = as_of_join(
        failure_alerts.select("alert_id", *TASK_KEY, "back"),
        successes,
        TASK_KEY,
        "back",
        "back",
    )
    return joined.filter("event IS NOT NULL").selectExpr(
        "alert_id", "timestamp_micros(-event.back) AS resolved_at"
    )
