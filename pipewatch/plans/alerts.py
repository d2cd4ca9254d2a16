"""Jobs that check scheduler records and post alerts.

Jobs that accept an ``outbox`` append one message per alert to that table and return the posted rows.
Each execution reports all findings. Set ``once`` to skip alerts that are already in the outbox.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pipewatch.folders import cached, materialize
from pipewatch.functions.times import DAY, to_timestamp_column
from pipewatch.operators import checks
from pipewatch.operators.checks import RetryRule
from pipewatch.operators.joins import bitmap_prefilter
from pipewatch.operators.runs import (
    current_runs,
    exclude_backfills,
    filter_unsuccessful_runs,
    filter_watched_dags,
)
from pipewatch.operators.tasks import (
    get_task_sequences,
    filter_tasks_by_runs,
    build_task_slots,
)
from pipewatch.schemas import FINDINGS, INSTANCE_KEY, RUN_KEY
from pipewatch.settings import (
    BASE_URL,
    DEFAULT_DEADLINE,
    EXPORT_TIME,
    DEFAULT_EMAIL_CONFIG,
    MAX_GAP_MINUTES,
    Deadline,
    EmailConfig,
)
from pipewatch.sources.inputs import Inputs, Source
from pipewatch.storage.outbox import Outbox

_MESSAGE_COLUMNS = ("recipients", "subject", "html_content")


def _get_monitor_findings(
    inputs: Inputs,
    as_of: datetime,
    base_url: str,
    max_gap_minutes: float,
    retry_rule: RetryRule,
) -> DataFrame:
    input_dfs = (
        inputs.runs,
        inputs.definitions,
        inputs.tasks,
        inputs.failures,
        inputs.config,
    )
    return checks.monitor_alerts(
        *input_dfs, as_of, base_url, max_gap_minutes, retry_rule
    )


def _get_deadline_findings(
    inputs: Inputs, as_of: datetime, deadline: Deadline
) -> DataFrame:
    runs = filter_watched_dags(current_runs(inputs.runs), inputs.config)
    return checks.deadline_alerts(
        filter_tasks_by_runs(inputs.tasks, runs), as_of, deadline
    )


def _get_retry_findings(
    inputs: Inputs, base_url: str, retry_rule: RetryRule = "attempts"
) -> DataFrame:
    findings = checks.retry_alerts(inputs.tasks, inputs.failures, base_url, retry_rule)
    return filter_watched_dags(findings, inputs.config)


def monitor_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    max_gap_minutes: float = MAX_GAP_MINUTES,
    base_url: str = BASE_URL,
    retry_rule: RetryRule = "attempts",
    outbox: str | None = None,
    once: bool = False,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
) -> DataFrame:
    """Check watched DAGs for late starts, runtime overruns and exhausted retries.

    Each watched DAG's current run is checked for late starts (``start_gap``) and against its
    runtime limit (``runtime``), unless it has succeeded. Failed tasks with no retries left
    (``retries_exhausted``) are reported across all runs, with a log link.
    """
    inputs = Inputs(spark, source)
    findings = _get_monitor_findings(
        inputs, as_of, base_url, max_gap_minutes, retry_rule
    )
    posted = Outbox(spark, outbox, mailing).post(
        findings, inputs.config, as_of, once=once
    )
    return posted.selectExpr(*FINDINGS.key, "previous_task_id", "observed", "threshold")


def deadline_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    deadline: Deadline = DEFAULT_DEADLINE,
    outbox: str | None = None,
    once: bool = False,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
) -> DataFrame:
    """Alert on each watched DAG whose current run has unfinished tasks after the daily cutoff.

    A task with no ``end_date`` is unfinished regardless of state. Nothing is posted before the cutoff.
    """
    inputs = Inputs(spark, source)
    findings = _get_deadline_findings(inputs, as_of, deadline)
    posted = Outbox(spark, outbox, mailing).post(
        findings, inputs.config, as_of, once=once
    )
    return posted.selectExpr(
        *RUN_KEY, "bigint(observed) AS unfinished_tasks", "raised_at"
    )


def start_gap_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    max_gap_minutes: float = MAX_GAP_MINUTES,
    outbox: str | None = None,
    once: bool = False,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
) -> DataFrame:
    """Alert on tasks that started too long after their predecessor ended, across all DAGs and runs.

    The predecessor is the previous task in the DAG's task list. A gap equal to the limit is allowed.
    """
    inputs = Inputs(spark, source)
    sequences = get_task_sequences(inputs.runs, inputs.definitions, inputs.tasks)
    findings = checks.start_gap_alerts(sequences, max_gap_minutes)
    posted = Outbox(spark, outbox, mailing).post(
        findings, inputs.config, as_of, once=once
    )
    return posted.selectExpr(
        *INSTANCE_KEY, "previous_task_id", "observed AS gap_minutes"
    )


def pending_start_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    max_gap_minutes: float = MAX_GAP_MINUTES,
    outbox: str | None = None,
    once: bool = False,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
) -> DataFrame:
    """Alert on late starts in every DAG's current run, including tasks that have not started yet.

    Unstarted tasks are flagged ``pending``, with the gap measured up to ``as_of``. A pending alert
    shares its ID with the eventual late-start alert, so ``once`` deduplicates the two.
    """
    inputs = Inputs(spark, source)
    runs = materialize(current_runs(inputs.runs), "current-runs")
    slots = build_task_slots(
        runs, inputs.definitions, bitmap_prefilter(inputs.tasks, runs, RUN_KEY)
    )
    findings = checks.start_gap_alerts(slots, max_gap_minutes, pending_as_of=as_of)
    findings = findings.withColumn("detail", expr("if(pending, 'pending', NULL)"))
    posted = Outbox(spark, outbox, mailing).post(
        findings, inputs.config, as_of, once=once
    )
    return posted.selectExpr(
        *INSTANCE_KEY,
        "previous_task_id",
        "observed AS gap_minutes",
        "detail IS NOT NULL AS pending",
    )


def runtime_alerts(
    spark: SparkSession, source: Source, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Find non-backfill runs that have not succeeded and exceed their DAG's runtime limit.

    Unlike ``monitor_alerts``, this includes runs that a newer run has superseded.
    """
    inputs = Inputs(spark, source)
    runs = filter_unsuccessful_runs(exclude_backfills(inputs.runs))
    return checks.runtime_alerts(runs, inputs.config, as_of).selectExpr(
        *RUN_KEY, "state", "observed AS elapsed_minutes", "limit_minutes"
    )


def retry_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    base_url: str = BASE_URL,
    outbox: str | None = None,
    once: bool = False,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
) -> DataFrame:
    """Post an alert with a log link for each watched task that has exhausted its retries."""
    inputs = Inputs(spark, source)
    findings = _get_retry_findings(inputs, base_url)
    posted = Outbox(spark, outbox, mailing).post(
        findings, inputs.config, as_of, once=once
    )
    return posted.selectExpr(
        *INSTANCE_KEY,
        "int(observed) AS attempt",
        "int(threshold) AS max_retries",
        "detail AS log_url",
    )


def retry_alerts_by_duration(spark: SparkSession, source: Source) -> DataFrame:
    """List watched tasks flagged by the ``duration`` retry rule, for comparison with the default.

    The rule fires when the latest failure's duration in seconds reaches the retry limit.
    ``retries_used_up`` indicates whether the default ``attempts`` rule also fires.
    """
    return _get_retry_findings(Inputs(spark, source), BASE_URL, "duration").selectExpr(
        *INSTANCE_KEY,
        "attempt",
        "duration",
        "max_retries",
        "attempt > max_retries AS retries_used_up",
    )


def job_failure_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    outbox: str | None = None,
    once: bool = False,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
) -> DataFrame:
    """Alert on every failed cluster job, watched or not, with its full stack trace as HTML."""
    inputs = Inputs(spark, source)
    findings = checks.job_failure_alerts(inputs.job_results)
    posted = Outbox(spark, outbox, mailing).post(
        findings, inputs.config, as_of, once=once
    )
    return posted.selectExpr(*INSTANCE_KEY, *_MESSAGE_COLUMNS)


def render_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = EXPORT_TIME,
    max_gap_minutes: float = MAX_GAP_MINUTES,
    base_url: str = BASE_URL,
    retry_rule: RetryRule = "attempts",
    deadline: Deadline = DEFAULT_DEADLINE,
    outbox: str | None = None,
    once: bool = False,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
) -> DataFrame:
    """Run the monitor, deadline and job failure checks, and post all messages in one write."""
    inputs = Inputs(spark, source)
    findings = checks.union_findings(
        _get_monitor_findings(inputs, as_of, base_url, max_gap_minutes, retry_rule),
        _get_deadline_findings(inputs, as_of, deadline),
        checks.job_failure_alerts(inputs.job_results),
    )
    posted = Outbox(spark, outbox, mailing).post(
        findings, inputs.config, as_of, once=once
    )
    return posted.selectExpr("alert_id", *FINDINGS.key, "raised_at", *_MESSAGE_COLUMNS)


def alert_outbox_merge(
    spark: SparkSession,
    source: Source,
    *,
    passes: Sequence[datetime] | None = None,
    as_of: datetime = EXPORT_TIME,
    base_url: str = BASE_URL,
    outbox: str | None = None,
    mailing: EmailConfig = DEFAULT_EMAIL_CONFIG,
) -> DataFrame:
    """Replay the failure checks at each timestamp in ``passes``, posting each failure only once.

    Each pass covers exhausted retries and failed jobs up to its timestamp and inserts those missing
    from the outbox, so an alert has the timestamp of the first pass that detected it. By default,
    passes run at ``as_of`` minus two days, minus one day, and then twice at ``as_of``.
    Returns the full outbox.
    """
    if passes is None:
        passes = (as_of - 2 * DAY, as_of - DAY, as_of, as_of)
    inputs = Inputs(spark, source)
    alert_outbox = Outbox(spark, outbox, mailing)
    failures = checks.union_findings(
        _get_retry_findings(inputs, base_url).withColumnRenamed(
            "failed_at", "raised_at"
        ),
        checks.job_failure_alerts(inputs.job_results).withColumnRenamed(
            "finished_at", "raised_at"
        ),
    )
    with cached(inputs.config), cached(failures):
        for previous_time, pass_time in pairwise([None, *passes]):
            batch = failures.filter(col("raised_at") <= to_timestamp_column(pass_time))
            if previous_time is not None:
                # Failures up to the previous pass are already in the outbox, so skip their lookup.
                batch = batch.filter(
                    col("raised_at") > to_timestamp_column(previous_time)
                )
            alert_outbox.send(batch, inputs.config, pass_time, once=True)
    return alert_outbox.table.read().selectExpr("alert_id", *FINDINGS.key, "raised_at")
