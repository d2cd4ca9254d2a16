"""Reduce alert noise with per-recipient digests and a per-DAG cooldown."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from pipewatch.functions.columns import alias_columns
from pipewatch.functions.text import normalize_emails, default_if_empty
from pipewatch.functions.times import HOUR, to_utc_date
from pipewatch.operators import checks
from pipewatch.operators.joins import lookup, union_by_name
from pipewatch.operators.runs import filter_watched_dags
from pipewatch.operators.tasks import filter_failed_jobs
from pipewatch.operators.throttle import throttle
from pipewatch.schemas import DAG_KEY, INSTANCE_KEY
from pipewatch.settings import BASE_URL, DEFAULT_EMAIL_CONFIG
from pipewatch.sources.inputs import Inputs, Source


def alert_digest(
    spark: SparkSession,
    source: Source,
    *,
    fallback_recipients: tuple[str, ...] = DEFAULT_EMAIL_CONFIG.fallback_recipients,
) -> DataFrame:
    """Summarize exhausted-retry and failed-job alerts for watched DAGs per recipient and UTC day.

    Addresses are trimmed and lowercased, so that a recipient listed twice is notified once.
    ``noisiest_dag`` is the DAG with the most alerts for that recipient and day.
    """
    inputs = Inputs(spark, source)
    retry_alerts = checks.retry_alerts(inputs.tasks, inputs.failures, BASE_URL)
    failed_jobs = filter_failed_jobs(inputs.job_results).dropDuplicates(
        list(INSTANCE_KEY)
    )
    alerts = union_by_name(
        retry_alerts.selectExpr("dag_id", "failed_at", "false AS is_job"),
        failed_jobs.selectExpr("dag_id", "finished_at AS failed_at", "true AS is_job"),
    )
    # Aggregate per DAG first, so that only the counts fan out to the recipients.
    daily_counts = alerts.groupBy("dag_id", to_utc_date("failed_at").alias("day")).agg(
        *alias_columns(retries="count_if(NOT is_job)", jobs="count_if(is_job)")
    )
    recipients = default_if_empty(normalize_emails("recipients"), fallback_recipients)
    return (
        lookup(daily_counts, inputs.config, DAG_KEY)
        .withColumn("recipient", explode(recipients))
        .groupBy("recipient", "day")
        .agg(
            *alias_columns(
                retry_alerts="sum(retries)",
                job_alerts="sum(jobs)",
                dags="count(*)",
                noisiest_dag="min_by(dag_id, (-(retries + jobs), dag_id))",
            )
        )
    )


def alert_cooldown(
    spark: SparkSession, source: Source, *, cooldown: timedelta = HOUR
) -> DataFrame:
    """Throttle failure notifications to at most one per watched DAG per ``cooldown`` period.

    Returns one row per notification sent, with the number of failed attempts ``suppressed`` after
    it. Suppressed failures do not extend the cooldown.
    """
    inputs = Inputs(spark, source)
    order_cols = ("failed_at", "run_id", "task_id", "attempt")
    notifications = filter_watched_dags(
        throttle(inputs.failures, DAG_KEY, order_cols, cooldown), inputs.config
    )
    return notifications.withColumnRenamed("failed_at", "sent_at")
