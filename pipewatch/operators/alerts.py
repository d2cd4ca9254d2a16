"""Convert findings into alerts with an id, recipients, a subject and an HTML body."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from pipewatch.functions.text import (
    escape_html,
    default_if_empty,
    format_compact_number,
)
from pipewatch.functions.times import (
    ISO_UTC_OPTIONS,
    TimestampLike,
    to_timestamp_column,
)
from pipewatch.operators.checks import union_findings
from pipewatch.operators.joins import lookup
from pipewatch.schemas import DAG_KEY, FINDINGS
from pipewatch.settings import DEFAULT_EMAIL_CONFIG, EmailConfig

# Subject and HTML body templates by alert type. Placeholders refer to columns of the finding.
MESSAGE_TEMPLATES = {
    "deadline": (
        "{dag_id} missed its daily deadline",
        "<p>Run {run_id} of {dag_id} still has {observed} open task(s) after {detail}.</p>",
    ),
    "start_gap": (
        "Late start of {task_id} in {dag_id}",
        "<p>In run {run_id} of {dag_id}, {task_id} had still not started {threshold} minutes"
        " after {previous_task_id} ended.</p>",
    ),
    "stall": (
        "{task_id} in {dag_id} is not starting",
        "<p>In run {run_id} of {dag_id}, {task_id} is still waiting more than {threshold} minutes"
        " after {previous_task_id} ended.</p>",
    ),
    "runtime": (
        "{dag_id} is over its run-time limit",
        "<p>Run {run_id} of {dag_id} has not succeeded within {threshold} minutes"
        " of falling due.</p>",
    ),
    "retries_exhausted": (
        "{task_id} in {dag_id} has no retries left",
        "<p>In run {run_id} of {dag_id}, {task_id} failed and will not be tried again."
        ' <a href="{detail}">Open its log</a>.</p>',
    ),
    "job_failure": ("A cluster job failed", "<pre>{detail}</pre>"),
    "table_down": (
        "{detail} went down",
        "<p>The table {detail} is now UNAVAILABLE.</p>",
    ),
    "table_back": ("{detail} is back", "<p>The table {detail} is now AVAILABLE.</p>"),
}

# Fallback template for alert types not listed above, such as those from custom checks.
_DEFAULT_TEMPLATE = ("{alert_type} in {dag_id}", "<p>{detail}</p>")

_NUMERIC_FIELDS = ("observed", "threshold")


def _render_template(template: str, fields: dict[str, Column]) -> Column:
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts += [lit(text), fields[field]] if field else [lit(text)]
    return concat(*parts)


def _render_subject_and_body() -> tuple[Column, Column]:
    text_fields = (
        "alert_type",
        "dag_id",
        "run_id",
        "task_id",
        "previous_task_id",
        "detail",
    )
    plain = {name: expr(f"coalesce({name}, '')") for name in text_fields}
    plain |= {
        name: coalesce(format_compact_number(col(name)), lit(""))
        for name in _NUMERIC_FIELDS
    }
    escaped = plain | {name: escape_html(plain[name]) for name in text_fields}

    subject = _render_template(_DEFAULT_TEMPLATE[0], plain)
    body = _render_template(_DEFAULT_TEMPLATE[1], escaped)
    for alert_type, (subject_template, body_template) in MESSAGE_TEMPLATES.items():
        matches_type = plain["alert_type"] == alert_type
        subject = when(
            matches_type, _render_template(subject_template, plain)
        ).otherwise(subject)
        body = when(matches_type, _render_template(body_template, escaped)).otherwise(
            body
        )
    return subject, body


def build_alerts(
    findings: DataFrame, raised_at: TimestampLike, extra_key_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``raised_at`` and a deterministic ``alert_id`` to each finding.

    The id depends only on the alert type, DAG, run and task, plus ``extra_key_cols`` for checks
    that can report the same task more than once.
    """
    key_json = to_json(struct(*FINDINGS.key, *extra_key_cols), ISO_UTC_OPTIONS)
    alerts = union_findings(
        findings.withColumn("raised_at", to_timestamp_column(raised_at))
    )
    return alerts.withColumn("alert_id", sha2(key_json, 256))


def render_alerts(
    alerts: DataFrame,
    config: DataFrame | None,
    email_config: EmailConfig = DEFAULT_EMAIL_CONFIG,
) -> DataFrame:
    """Add ``recipients``, ``subject`` and ``html_content`` to each alert.

    If ``config`` provides no watchlist, all alerts go to the fallback recipients.
    """
    recipients = lit(list(email_config.fallback_recipients))
    if config is not None:
        alerts = lookup(
            alerts, config.selectExpr("dag_id", "recipients"), DAG_KEY, "left"
        )
        recipients = default_if_empty(
            col("recipients"), email_config.fallback_recipients
        )
    subject, body = _render_subject_and_body()
    return alerts.withColumns(
        {
            "recipients": recipients,
            "subject": concat(lit(email_config.subject_prefix), subject),
            "html_content": body,
        }
    )
